"""Vector near-copies against all pairs, and URL rules against trying every rule."""

from __future__ import annotations

import math

import numpy as np
import pytest

from churnlens.llm.components import components
from churnlens.llm.url_rules import Rule, judge_urls
from churnlens.llm.vector_copies import vector_links


@pytest.mark.parametrize("block", [2048, 7])
def test_links_match_all_pairs(spark, block):
    random = np.random.default_rng(1)
    centre = random.normal(size=32)
    near = [centre + random.normal(size=32) * 0.12 for _ in range(40)]
    x = [*random.normal(size=(200, 32)), *near, *[near[0]] * 5, near[1] * 3]
    odd = [None, [], [0.0] * 32, [math.nan] * 32, [math.inf] + [1.0] * 31, [None] + [1.0] * 31]
    rows = [(k, v if v is None else [None if c is None else float(c) for c in v], 1, 2)
            for k, v in enumerate([*x, *odd, [1.0, 2.0], [1.0, 2.1]])]
    unit = np.array(x) / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = np.arange(len(x))
    for _ in x:
        group = np.where(linked, group, len(x)).min(1)
    found = vector_links(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, n_links int, component_id int"), block=block)
    got = {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}
    wrong = [k for k in range(len(x)) if got[k] != (linked[k].sum() - 1, group[k])]
    assert not wrong and len(got) == len(rows)
    assert all(got[k] == (0, k) for k in range(len(x), len(x) + len(odd)))
    assert got[len(rows) - 1] == (1, len(rows) - 2)


def test_no_vectors(spark):
    assert vector_links(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_components_of_chains(spark):
    links = [(k, k + 1) for k in range(30)] + [(102, 101), (101, 102), (103, 101), (5, 5)]
    got = components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {tuple(r) for r in got} == {(k, 0) for k in range(1, 31)} | {(102, 101), (103, 101)}


def test_url_rules(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    cases = {
        "http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "x://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://b.net": ("b.net", "", None, "allow"),
        "http://b.net?a=/": ("b.net", "", None, "allow"),
        "http://b.org/fr/2": ("b.org", "/fr/2", "org/fr/", "allow"),
        "http://big-spamword.org/": ("big-spamword.org", "/", "spamword", "block"),
        "http://a.org/http://b.net/": ("a.org", "/http://b.net/", None, "allow"),
        "b.net/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, "h") for k, u in enumerate([*cases, *cases])],
                                  "page_id long, url string, host string")
    other = (Rule("spamword", r"^[^/]*\bspamword\b", "block", ("spamword",)),)
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules, other).collect()}
    assert got == dict(enumerate([*cases.values(), *cases.values()]))
    assert judge_urls(pages.limit(0), rules).count() == 0
