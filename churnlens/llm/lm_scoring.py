"""Scoring documents by the cross-entropy difference of two matched word-pair models.

The table of all words and word pairs grows with the corpus and is never in one place. Documents
are dealt into blocks. Each block lists its distinct n-grams, sorted by hash and cut into parts;
whoever has a part of all lists adds up the counts and answers every block; and a block scores
its documents with the answers. So an n-gram costs one entry for each block that holds it,
however common it is. Parts of which a block has nothing send it nothing, and the sums over the
whole corpus, three numbers, reach the blocks by themselves.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 8 << 20
PART_BYTES = 64 << 20
LEAST_PARTS = 256
SPACE, IN_WORD, ALONE, CONTINUED = range(4)
FACTOR = 0x9E3779B97F4A7C15
ONE = np.uint64(1)


def _kinds() -> np.ndarray:
    """What each byte of UTF-8 is to a word.

    Words are runs of digits and of letters up to U+07FF, such as Latin, Greek, Cyrillic, Hebrew
    and Arabic ones. Signs, and characters of the later scripts, many of which leave no spaces
    between words, stand alone.
    """
    kind = np.full(256, ALONE, np.uint8)
    kind[:33] = kind[127] = SPACE
    kind[list((string.ascii_letters + string.digits).encode())] = IN_WORD
    kind[0x80:0xC0] = CONTINUED
    kind[0xC3:0xE0] = IN_WORD
    return kind


KINDS = _kinds()
VALUES = np.random.default_rng(5).integers(1, 2 ** 63, 257, np.uint64)
END = VALUES[256]
VALUES = np.where(KINDS == SPACE, np.uint64(0), VALUES[:256])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each token, one for the end of each text included, and tokens per text."""
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    kind = np.concatenate(([SPACE, SPACE], KINDS[data]))
    before = (kind[1:-1] == IN_WORD) | (kind[1:-1] == CONTINUED) & (kind[:-2] == IN_WORD)
    first = (kind[2:] == ALONE) | (kind[2:] == IN_WORD) & ~before
    first[ends] = True
    starts = np.flatnonzero(first)
    # A polynomial over the bytes of each token: space adds nothing, so it may follow the token.
    cuts = np.concatenate(([0], starts))
    place = np.arange(len(data)) - np.repeat(cuts, np.diff(cuts, append=len(data)))
    powers = np.multiply.accumulate(np.full(int(place.max()) + 1, FACTOR, np.uint64))
    values = VALUES[data]
    values[ends] = END
    return (_mixed(np.add.reduceat(values * powers[place], starts)),
            np.diff(np.searchsorted(starts, ends, "right"), prepend=0))


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each token (even) and of it with the one before (odd), and tokens per text.

    The token before the first one of a text is an end.
    """
    found, size, at = [], 0, 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size >= 1 << 19 or k == len(texts) - 1:
            found.append(_tokens(texts[at:k + 1]))
            size, at = 0, k + 1
    words = np.concatenate([w for w, _ in found]) & ~ONE
    pairs = _mixed(np.roll(words, 1) * np.uint64(FACTOR) + words) | ONE
    return words, pairs, np.concatenate([n for _, n in found])


def _packed(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, as runs of zeros compress well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _counted(texts: list[str | None], block: int | None, parts: int) -> pa.Table:
    """The distinct n-grams of the texts with their counts, one row for each part of all hashes that has any."""
    words, pairs, _ = ngrams(texts)
    grams, counts = np.unique(np.concatenate((words, pairs)), return_counts=True)
    part = (grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    held, starts = np.unique(part, return_index=True)
    pieces = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(part)])]
    return pa.table({
        "part": pa.array(held.astype(np.int32)), "block": pa.array([block] * len(held), pa.int64()),
        "grams": pa.array([_packed(np.diff(grams[p], prepend=np.uint64(0))) for p in pieces], pa.binary()),
        "counts": pa.array([_packed(counts[p]) for p in pieces], pa.binary())})


def _summed(lists: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """The n-grams of one part, the place of each list entry among them, where each list starts,
    and how often all target texts and all documents have each n-gram."""
    pieces = [np.cumsum(_unpacked(x), dtype=np.uint64) for x in lists["grams"].to_pylist()]
    counts = np.concatenate([_unpacked(x) for x in lists["counts"].to_pylist()])
    cuts = np.cumsum([0, *map(len, pieces)])
    grams, which = np.unique(np.concatenate(pieces), return_inverse=True)
    targeted = np.repeat([b is None for b in lists["block"].to_pylist()], np.diff(cuts))
    return grams, which, cuts, [np.bincount(which, counts * own, len(grams)) for own in (targeted, ~targeted)]


def _answered(lists: pa.Table) -> pa.Table:
    """For each block's list of one part: how often all documents and all target texts have its n-grams."""
    _, which, cuts, sums = _summed(lists)
    rows = [(b, *(_packed(s[which[cuts[k]:cuts[k + 1]]]) for s in sums))
            for k, b in enumerate(lists["block"].to_pylist()) if b is not None]
    return pa.table({
        "block": pa.array([r[0] for r in rows], pa.int64()),
        "part": pa.array(lists["part"].to_pylist()[:len(rows)], pa.int32()),
        "target": pa.array([r[1] for r in rows], pa.binary()),
        "background": pa.array([r[2] for r in rows], pa.binary())})


def _share(lists: pa.Table) -> pa.Table:
    """One part's share of the totals: distinct words, and words in the target and in the documents."""
    grams, _, _, sums = _summed(lists)
    word = grams & ONE == 0
    return pa.table({"vocabulary": [int(word.sum())], "target": [int(sums[0][word].sum())],
                     "background": [int(sums[1][word].sum())]})


def _scored(docs: pa.Table, answers: pa.Table, prior: float) -> pa.Table:
    words, pairs, sizes = ngrams(docs["text"].to_pylist())
    grams, which = np.unique(np.concatenate((words, pairs)), return_inverse=True)
    answers = answers.sort_by("part")
    vocabulary, *totals = answers["totals"][0].as_py()
    firsts = np.cumsum(sizes) - sizes
    found = {"doc_id": docs["doc_id"], "n_tokens": pa.array(sizes, pa.int64())}
    # Every text has one end, so that ends are counted as often as they come before a first token.
    for name, total in zip(("target", "background"), totals):
        n = np.concatenate([_unpacked(x) for x in answers[name].to_pylist()]).astype(np.float64)[which]
        word, pair = n[:len(words)], n[len(words):]
        chance = (pair + prior * (word + 1) / (total + vocabulary)) / (np.roll(word, 1) + prior)
        found[f"{name}_loss"] = pa.array(np.add.reduceat(-np.log(chance), firsts) / sizes)
    return pa.table(found)


def cross_entropy_difference(docs: DataFrame, target: DataFrame, prior: float = 50.0) -> DataFrame:
    """How much more like ``target`` than like ``docs`` as a whole each document reads.

    Two models of words and word pairs with one vocabulary and one smoothing are counted over
    every ``text`` of ``target`` and of ``docs``. The chance of a word after another one backs
    off to that of the word with the weight of ``prior`` sightings, and each word of the
    vocabulary counts once more than seen. Returns ``doc_id``, ``n_tokens``, ``target_loss``
    and ``background_loss`` (nats per token) and their ``difference``; the lower, the closer to
    the target. A null or empty text has only its end as a token. Without target texts that
    model is uniform. Rows are scored one by one, and other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(LEAST_PARTS, size // PART_BYTES)

    def count_target(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, held = [], 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                texts.append(text)
                held += len(text or "") + 1
                if held >= BLOCK_BYTES:
                    yield from _counted(texts, None, parts).to_batches()
                    texts, held = [], 0
        if texts:
            yield from _counted(texts, None, parts).to_batches()

    def count(block: pa.Table) -> pa.Table:
        return _counted(block["text"].to_pylist(), block["block"][0].as_py(), parts)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        return _scored(texts, answers, prior)

    lists = "part int, block long, grams binary, counts binary"
    blocks = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1))
                         .alias("block")).groupBy("block")
    by_part = (blocks.applyInArrow(count, lists).union(target.select("text").mapInArrow(count_target, lists))
               .groupBy("part"))
    shares = by_part.applyInArrow(_share, "vocabulary long, target long, background long")
    totals = shares.agg(F.array(F.sum("vocabulary"), F.sum("target"), F.sum("background"))).scalar()
    answers = by_part.applyInArrow(_answered, "block long, part int, target binary, background binary").withColumn(
        "totals", totals)
    columns = StructType([*docs.select("doc_id").schema]).add("n_tokens", "long").add(
        "target_loss", "double").add("background_loss", "double")
    return (blocks.cogroup(answers.groupBy("block")).applyInArrow(score, columns)
            .withColumn("difference", F.col("target_loss") - F.col("background_loss")))
