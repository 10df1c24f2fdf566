"""Near-copies of texts by 64-bit SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from churnlens.llm.components import components
from churnlens.llm.shared import stored

HASH_SEED = 42
SEGMENTS = 2
SEGMENT_BITS = 64 // SEGMENTS


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles; 0 for a null text or one without words.

    A-Z are lower-cased and words split at ASCII white space. A bit is set when more than half
    of the shingle hashes (XXH64, repeats included) have it set.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    pieces = [joined[a:b] for a, b in zip(starts[:len(words) - width + 1].tolist(),
                                          ends[width - 1:].tolist())]
    hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(HASH_SEED)), ">u8", len(pieces))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at:at + 65_536].view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Every row's ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    Fingerprints that differ in at most ``max_bits`` bits are linked; ``component_id`` is the
    smallest ``doc_id`` reachable over links. Equal fingerprints are reduced to one entry
    before the search, so copies cost one row each. A fingerprint is cut into segments, and
    two linked ones differ by at most ``max_bits // SEGMENTS`` bits in one of them: the small
    Hamming ball around each segment is looked up among all segments, and the whole distance
    of every match is checked.

    Null texts, and texts without words, share fingerprint 0. A null ``doc_id`` keeps its row
    and never names a component. Other columns of ``docs`` are ignored.
    """
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    prints = stored(docs.select("doc_id", simhash("text").alias("fingerprint")), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("rep"))
                     .where("rep IS NOT NULL"), "fingerprint-classes")
    found = components(_links(classes, max_bits), "a", "b")
    # Classes, links and probes grow with the documents, so none of these joins may broadcast a side.
    named = classes.join(found.hint("merge"), classes.rep == found.node, "left").select(
        "fingerprint", F.coalesce("component", "rep").alias("component_id"))
    return prints.join(named.hint("merge"), "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def _links(classes: DataFrame, max_bits: int) -> DataFrame:
    radius = max_bits // SEGMENTS
    ball = [sum(1 << bit for bit in flipped) for size in range(radius + 1)
            for flipped in combinations(range(SEGMENT_BITS), size)]
    low = (1 << SEGMENT_BITS) - 1
    segments = F.array(*[
        F.shiftrightunsigned("fingerprint", SEGMENT_BITS * i).bitwiseAND(F.lit(low))
        .bitwiseOR(F.lit(i << SEGMENT_BITS)) for i in range(SEGMENTS)])
    entries = classes.select("fingerprint", "rep", F.explode(segments).alias("segment"))
    probes = entries.select(
        F.col("fingerprint").alias("other"), F.col("rep").alias("other_rep"),
        F.explode(F.transform(F.array(*map(F.lit, ball)),
                              lambda flip: F.col("segment").bitwiseXOR(flip.cast("long"))))
        .alias("segment"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    return (entries.join(probes.hint("merge"), (entries.segment == probes.segment)
                         & (F.col("fingerprint") < F.col("other")) & (distance <= max_bits))
            .select(F.col("rep").alias("a"), F.col("other_rep").alias("b")))
