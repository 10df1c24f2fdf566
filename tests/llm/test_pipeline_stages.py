"""Which documents the stages of the corpus pipeline keep."""

from __future__ import annotations

import numpy as np

from corpus_pipeline import drop_near_copies, drop_unknown_languages

DOCS = "doc_id long, text string, lang string"


def test_texts_in_no_language_are_dropped(spark):
    # Made-up languages, each with syllables of its own, and made-up gibberish without a label.
    random = np.random.default_rng(8)
    parts = {"aa": ["tion", "the", "ing"], "bb": ["ung", "sch", "ei"], "cc": ["çe", "aux", "é"]}
    clean = [(k, " ".join("".join(random.choice(parts[lang], 3)) for _ in range(40)), lang)
             for k in range(1500) for lang in [list(parts)[k % 3]]]
    odd = ["xkjq zzvw qpfk wwzx kkjd vvbq " * 4, "<td>{1}</td> ## 0x3f; " * 6, "Вчера мы пошли в кино. " * 5,
           "昨日の夜、映画を見に行きました。" * 4, "12 34", "", None]
    docs = spark.createDataFrame(clean + [(2000 + k, t, None) for k, t in enumerate(odd)], DOCS)
    kept = {r.doc_id for r in drop_unknown_languages(spark, docs, "").collect()}
    assert kept == set(range(1500))


def test_texts_with_letters_stay_without_known_languages(spark):
    docs = spark.createDataFrame([(0, "some words", None), (1, "12", None), (2, None, None)], DOCS)
    assert [r.doc_id for r in drop_unknown_languages(spark, docs, "").collect()] == [0]


def test_one_row_of_each_group_of_copies_stays(spark):
    one, two, three, four = ("first text of all", "another one here", "something else again", "the last of them")
    rows = [(5, one, "a"), (5, one, "a"), (3, one, "b"), (3, two, "c"), (None, three, "d"), (None, three, "d"),
            (None, two, "e"), (7, four, "f"), (7, four, "g")]
    kept = drop_near_copies(spark, spark.createDataFrame(rows, DOCS), "")
    assert kept.columns == ["doc_id", "text", "lang"]
    found = sorted((r.text, r.doc_id) for r in kept.collect())
    assert found == sorted([(one, 3), (two, 3), (three, None), (four, 7)])


def test_dropping_copies_broadcasts_no_table(spark, capsys):
    drop_near_copies(spark, spark.createDataFrame([(1, "one text", "a"), (2, "another", "a")], DOCS), "").explain()
    assert "Broadcast" not in capsys.readouterr().out
