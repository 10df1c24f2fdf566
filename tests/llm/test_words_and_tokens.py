"""Spelling variants, periodic runs and prefix-table BPE, against brute force and round trips."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest

from churnlens.llm.periodic_runs import CommonExtensions, find_runs, periodic_runs
from churnlens.llm.prefix_bpe import SPLIT, PrefixTable, TextEncoder, Vocabulary, decode, encode, read_ranks
from churnlens.llm.spelling import choose_pivots, spelling_variants

# Made up for the tests: texts at the edges of what the operators take.
ODD = [None, "", "   ", "!?", "one", "ÜnÏ çödé çödé", "a\x0bb c <|endoftext|> d", "x " * 3000, "日本 日本", "aaaaaa" * 50]
DOCS = "doc_id long, text string, word string, runs string, ids string"


def documents(spark, texts):
    """Rows with extra columns named like the operators' own."""
    return spark.createDataFrame([(k, t, "a", "b", "c") for k, t in enumerate(texts)], DOCS)


def one_letter_apart(x, y):
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) == 1
    x, y = sorted((x, y), key=len)
    return len(y) == len(x) + 1 and any(y[:i] + y[i + 1:] == x for i in range(len(y)))


def test_spelling_variants_match_all_pairs(spark):
    random = np.random.default_rng(1)
    words = ["".join(random.choice([*"abné"], random.integers(4, 8))) for _ in range(250)] + ["aaaaa", "aaaaaa", "aaaaaaa"]
    often = random.permutation(1 / np.arange(1, len(words) + 1))
    texts = [" ".join(random.choice(words, 60, p=often / often.sum())) for _ in range(120)] + ["Aaaaa,AAAAA-aaaaa É" + "a" * 4] + ODD
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in counts.items() if len(w) >= 5 and k >= 3}
    near = {w: [v for v in n if one_letter_apart(w, v)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if n[v] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    got = {tuple(r) for r in spelling_variants(documents(spark, texts)).collect()}
    assert got == {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    assert len(form) > 20 and spelling_variants(documents(spark, ODD[:4])).count() == 0


def test_pivots_are_the_cheapest_disjoint_pair():
    random = np.random.default_rng(2)
    for _ in range(300):
        places = sorted(random.choice(12, random.integers(3, 9), replace=False).tolist())
        left, right = random.random((2, 12)).tolist()
        a, b = choose_pivots(places, left, right)
        assert left[a] + right[b] == min(left[x] + right[y] for x in places for y in places if y >= x + 2)


def runs_of(words):
    """All runs, by walking along each period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(12, 2 * period):
                found.setdefault((start, at + period - start), period)
            at += 1
    return sorted((start, period, length) for (start, length), period in found.items())


def test_runs_match_a_walk_along_each_period():
    random = np.random.default_rng(3)
    for _ in range(200):
        texts = []
        for size in random.integers(0, 150, random.integers(0, 7)):
            text = random.integers(0, random.integers(1, 6), size)
            if size and random.random() < 0.5:
                first, parts = random.integers(size), random.integers(2, 9)
                text[first:] = np.resize(text[first:first + 1 + (size - first) // parts], size - first)
            texts.append(text)
        got = [[(s, p, n) for s, n, p in runs.tolist()] for runs in find_runs(texts)]
        assert got == [runs_of(t.tolist()) for t in texts]


def test_common_extensions_match_word_by_word():
    random = np.random.default_rng(4)
    words = np.resize(random.integers(0, 2, 170), 500)
    i, j = random.integers(0, 500, (2, 2000))
    i, j = i[i != j], j[i != j]
    expected = [next((d for d in range(500) if max(a, b) + d == 500 or words[a + d] != words[b + d]), 500)
                for a, b in zip(i.tolist(), j.tolist())]
    assert CommonExtensions(words)(i, j).tolist() == expected


def test_periodic_runs_of_documents(spark):
    texts = ["start " + "a b c " * 5 + "a end", "x " * 11, "x\n" * 12, *ODD]
    rows = {r.doc_id: r for r in periodic_runs(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = runs_of(words)
        assert rows[k].n_words == len(words)
        assert [(r.start, r.period, r.length) for r in rows[k].runs] == runs
    assert rows[0].collapsed == "start a b c end" and rows[2].collapsed == "x" and rows[3].collapsed == ""
    assert periodic_runs(documents(spark, texts).limit(0)).count() == 0


RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
SIGNS = [*"abzéİ ,.'!|-#1\n\t", "  ", "   ", " I'll", "ß", "Σ", "́", "\r\n", " ", "　", "日本", "\x1c", "the",
         "tion", "½", "Ⅷ", "🙂", "_"]


@pytest.fixture(scope="module")
def reference():
    import tiktoken
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(RANKS), special_tokens={})


def test_ids_equal_those_of_merging(reference):
    encoder, random = TextEncoder(RANKS, cache_size=200), np.random.default_rng(5)
    for _ in range(3000):
        text = "".join(random.choice(SIGNS, random.integers(0, 30)))
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == reference.encode_ordinary(text), repr(text)


def test_prefixes_grow_and_change_exactly():
    vocabulary, random = Vocabulary.read(RANKS), np.random.default_rng(6)
    for _ in range(60):
        table = PrefixTable(vocabulary, "".join(random.choice(SIGNS, 40)).encode())
        for _ in range(4):
            start = int(random.integers(len(table.data) + 1))
            new = "".join(random.choice(SIGNS, random.integers(0, 4))).encode()
            table.replace(start, min(len(table.data), start + int(random.integers(5))), new)
            table.append(new)
            fresh = PrefixTable(vocabulary, table.data)
            assert table.last == fresh.last
            assert table.tokens(start) == PrefixTable(vocabulary, table.data[:start]).tokens()
    long = PrefixTable(vocabulary, b"the same words again " * 200)
    assert long.replace(2000, 2004, b"new") < 200


def test_documents_decode_to_their_texts(spark, reference):
    rows = documents(spark, ODD).select("doc_id", encode("text", RANKS).alias("found")).select(
        "doc_id", "found", decode("found", RANKS).alias("data")).collect()
    assert {r.doc_id: (r.found, bytes(r.data).decode()) for r in rows} == {
        k: (reference.encode_ordinary(t or ""), t or "") for k, t in enumerate(ODD)}
