"""Finding benchmark passages in training documents by winnowed fingerprints."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from churnlens.llm.shared import stored

# Digits, letters and everything beyond ASCII make up words; capitals are lower-cased first.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_OR_CAPITAL = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# A fingerprint holds the word position in its lower bits, the hash above them.
POSITION_BITS = 28


def words(text: Column) -> Column:
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Mark the words of documents that lie in a ``window``-word passage of a benchmark item.

    An item shorter than the window counts whole, if it has any word. Returns one row for each
    row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any shared passage) and
    ``item_ids`` (the items found, distinct, sorted as text).

    Winnowing: of the hashes of short word runs inside each window, only the smallest is kept.
    A shared window keeps the same one on both sides, so joining the kept hashes misses none.
    Around each hit the full windows are then compared word by word, so none is found wrongly.

    Null texts have no words. Items without an id mark words but are not listed; repeated
    items count once. Rows that share a ``doc_id`` stay apart unless their texts are equal.
    Other columns of either table are ignored.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(
        F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window)))
    passages = stored(
        items.select("item_id", F.explode(_windows(F.col("length"))).alias("passage"))
        .groupBy("passage").agg(F.collect_set("item_id").alias("items")), "passages")
    lengths = [row.length for row in items.select("length").distinct().collect()]
    keys = stored(
        items.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .select(F.explode(F.flatten(F.array(F.array().cast("array<struct<length:int,at:bigint>>"), *[
            F.when(F.col("length") == n, _fingerprints(n)).otherwise(F.array()) for n in lengths])))
            .alias("print"))
        .select(_key().alias("key")).distinct(), "benchmark-fingerprints")

    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text")).alias("doc"), "text")
    prints = (texts.withColumn("words", words(F.col("text")))
              .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
              .select("doc", F.explode(F.flatten(F.array(
                  F.array().cast("array<struct<length:int,at:bigint>>"), *map(_fingerprints, lengths))))
                  .alias("print"))
              .withColumn("key", _key()))
    hits = stored(prints.join(keys, "key").groupBy("doc").agg(F.collect_set("print").alias("hits")),
                  "fingerprint-hits")
    # Hits grow with the documents, so this join is planned for the large case at every size.
    found = (texts.join(hits.hint("merge"), "doc").select("doc", "hits", words(F.col("text")).alias("words"))
             .select("doc", F.explode(_windows_around_hits(window)).alias("w"))
             .select("doc", F.col("w.at").alias("at"), F.col("w.passage").alias("passage"))
             .join(passages, "passage")
             .groupBy("doc").agg(F.collect_set("at").alias("at"), F.collect_set("items").alias("items"))
             .select("doc", _covered(window).alias("n_hit"),
                     F.array_sort(F.array_distinct(F.transform(
                         F.flatten("items"), lambda i: i.cast("string")))).alias("item_ids")))
    counted = texts.select("doc", F.coalesce(F.regexp_count("text", F.lit(WORD_OR_CAPITAL)), F.lit(0))
                           .cast("long").alias("n_words"))
    return counted.join(found, "doc", "left").select(
        "doc.doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def _passage(start: Column, length: Column) -> Column:
    return F.array_join(F.slice("words", start + 1, length), " ")


def _windows(length: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.size("words") - length),
                       lambda start: _passage(start, length))


def _run_and_span(length: int) -> tuple[int, int]:
    """Words in a hashed run, and how many runs a window of ``length`` words holds."""
    run = (length + 1) // 2
    return run, length - run + 1


def _fingerprints(length: int) -> Column:
    """The kept run hashes, with positions, for windows of ``length`` words."""
    run, span = _run_and_span(length)
    size = F.size("hashes")

    def at(values: Column | str, i: Column, more: int) -> list[Column]:
        return [F.get(values, i + k) for k in range(1, more)]

    def hashed(first: Column, i: Column) -> Column:
        whole = F.xxhash64(F.lit(length), first, *at(F.col("hashes"), i, run))
        return F.shiftleft(F.shiftright(whole, POSITION_BITS), POSITION_BITS).bitwiseOR(i.cast("long"))

    runs = F.transform(F.slice("hashes", 1, F.greatest(size - run + 1, F.lit(0))), hashed)
    # The outer step over a one-element array names the runs, so that they are computed once.
    kept = F.flatten(F.transform(F.array(runs), lambda values: F.transform(
        F.slice(values, 1, F.greatest(F.size(values) - span + 1, F.lit(0))),
        lambda first, i: F.least(first, *at(values, i, span)) if span > 1 else first)))
    return F.transform(F.array_distinct(kept), lambda value: F.struct(
        F.lit(length).alias("length"), value.alias("at")))


def _key() -> Column:
    return F.shiftright("print.at", POSITION_BITS)


def _windows_around_hits(window: int) -> Column:
    """Start and text of every window that holds a hit; ``at`` is start * (window + 1) + length."""
    def starts(hit: Column) -> Column:
        length = hit["length"]
        run = F.floor((length + 1) / 2)
        position = hit["at"].bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
        first = F.greatest(position - (length - run), F.lit(0))
        last = F.least(position, F.size("words") - length)
        return F.transform(F.sequence(first, last), lambda s: s * (window + 1) + length)

    return F.transform(F.array_distinct(F.flatten(F.transform("hits", starts))), lambda at: F.struct(
        at.alias("at"), _passage(F.floor(at / (window + 1)).cast("int"),
                                 (at % (window + 1)).cast("int")).alias("passage")))


def _covered(window: int) -> Column:
    """Words covered by the windows in ``at``, counting overlaps once."""
    def extend(state: Column, at: Column) -> Column:
        start = F.floor(at / (window + 1))
        end = start + at % (window + 1)
        return F.struct((state["total"] + F.greatest(end - F.greatest(start, state["end"]), F.lit(0)))
                        .alias("total"), F.greatest(end, state["end"]).alias("end"))

    zero = F.lit(0).cast("long")
    return F.aggregate(F.array_sort("at"), F.struct(zero.alias("total"), zero.alias("end")),
                       extend, lambda state: state["total"])
