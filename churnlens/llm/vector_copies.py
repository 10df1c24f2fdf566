"""Near-copies of embedding vectors by cross-polytope hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from churnlens.llm.components import components
from churnlens.llm.shared import stored

ROUNDS = 3  # sign flips and Hadamard transforms that make up one random rotation
EMPTY = np.iinfo(np.int64).max


class CrossPolytope:
    """Bucket codes of vectors: ``tables`` independent ones, each with its nearest neighbours.

    A vector is rotated at random (sign flips and fast Hadamard transforms) and hashed to the
    closest of the signed unit vectors. A table joins ``hashes`` of these. Besides its own
    bucket a vector probes ``probes`` more per table: those reached by the coordinates that
    come closest to winning.
    """

    def __init__(self, dimensions: int, tables: int, hashes: int, probes: int, seed: int = 17):
        self.width = 1 << max(1, (dimensions - 1).bit_length())
        self.tables, self.hashes = tables, hashes
        self.probes = min(probes, hashes * (self.width - 1))
        self.signs = np.random.default_rng(seed).choice(
            np.array([-1.0, 1.0], np.float32), (tables * hashes, ROUNDS, self.width))

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """``(vectors, tables, 1 + probes)`` codes; the vector's own bucket comes first."""
        count = len(vectors)
        padded = np.zeros((count, self.width), np.float32)
        padded[:, :vectors.shape[1]] = vectors
        out = np.empty((count, self.tables, 1 + self.probes), np.int64)
        every, base = np.arange(count), 2 * self.width
        for table in range(self.tables):
            own, other, loss = np.zeros(count, np.int64), [], []
            for k in range(self.hashes):
                x = self._rotate(padded, self.signs[table * self.hashes + k])
                size = np.abs(x)
                near = np.argpartition(-size, min(self.probes, self.width - 1), axis=1)[:, :self.probes + 1]
                near = np.take_along_axis(near, np.argsort(-np.take_along_axis(size, near, 1), 1), 1)
                corner = near + self.width * (np.take_along_axis(x, near, 1) < 0)
                scale = base ** k
                own += corner[:, 0] * scale
                other.append((corner[:, 1:] - corner[:, :1]) * scale)
                loss.append(size[every, near[:, 0]][:, None] - np.take_along_axis(size, near[:, 1:], 1))
            order = np.argsort(np.concatenate(loss, 1), axis=1)[:, :self.probes]
            out[:, table, 0] = own
            out[:, table, 1:] = own[:, None] + np.take_along_axis(np.concatenate(other, 1), order, 1)
        return out

    def _rotate(self, vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
        x = vectors
        for flips in signs:
            x, half = x * flips, 1
            while half < self.width:
                pairs = x.reshape(len(x), -1, 2, half)
                x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]),
                             axis=2).reshape(len(x), self.width)
                half *= 2
        return x


def tables_needed(dimensions: int, threshold: float, hashes: int, probes: int,
                  recall: float = 0.995) -> int:
    """Tables with which a pair exactly at ``threshold`` is found with chance ``recall``.

    Measured on random pairs with that cosine, so it depends on no data.
    """
    random = np.random.default_rng(5)
    a, b = random.normal(size=(2, 2000, dimensions))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-12)
    b = threshold * a + math.sqrt(max(0.0, 1 - threshold ** 2)) * b
    hasher = CrossPolytope(dimensions, 4, hashes, probes)
    met = _meetings(hasher.codes(a), hasher.codes(b)) != EMPTY
    chance = min(max(float(met.mean()), 1e-3), 1 - 1e-6)
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - chance)))


def _meetings(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest bucket in each table where one of a pair is at home and the other calls."""
    first = np.where((b == a[:, :, :1]).any(2), a[:, :, 0], EMPTY)
    second = np.where((a == b[:, :, :1]).any(2), b[:, :, 0], EMPTY)
    return np.minimum(first, second)


def vector_links(vectors: DataFrame, threshold: float = 0.9, probes: int = 3,
                 block: int = 2048) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row of ``vec_id``, ``embedding``.

    Two vectors are linked when their cosine, in double precision, is at least ``threshold``.
    Equal vectors are searched as one, with their number. Pairs meet in the hash buckets that
    one of them is in and the other is in or probes; each pair counts only in the first of
    these, so a vector's links are summed without listing pairs. Buckets of more than
    ``block`` vectors are compared in blocks by many tasks. The hashes joined per table grow
    with the logarithm of the number of vectors, which keeps buckets small.

    ``component_id`` is the smallest ``vec_id`` reachable over links. Vectors that are null,
    empty or zero, or hold a null or non-finite value, link with nothing, and vectors link
    only with those of the same length. Other columns are ignored.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    valid = rows.where("vec_id IS NOT NULL").where(usable)
    classes = stored(valid.groupBy("embedding").agg(F.min("vec_id").alias("rep"),
                                                    F.count(F.lit(1)).alias("copies")), "vectors")
    counts = dict(classes.groupBy(F.size("embedding")).count().collect())
    hashers = {}
    for size, count in counts.items():
        hashes = max(2, math.ceil(math.log(max(count, 2) / 64) / math.log(2 * max(size, 2))))
        hashers[size] = CrossPolytope(size, tables_needed(size, threshold, hashes, probes),
                                      hashes, probes)
    found = stored(_compare(_dealt(classes, hashers, block), hashers, threshold), "vector-links")
    sums = found.groupBy("rep").agg(F.sum("links").alias("links"))
    named = components(found.where("rep != least").distinct(), "rep", "least")
    result = classes.join(sums, "rep", "left").join(named, F.col("rep") == F.col("node"), "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"))
    linked = rows.withColumn("usable", F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
    return (linked.join(result.withColumn("usable", F.lit(True)), ["embedding", "usable"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))


def _dealt(classes: DataFrame, hashers: dict[int, CrossPolytope], block: int) -> DataFrame:
    """A row for each vector and block pair of the buckets that hold more than one vector."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = batch.column(0).flatten().to_numpy(), batch.column(0).offsets.to_numpy()
            sizes = np.diff(offsets)
            for size in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == size)
                x = values[(offsets[at] - offsets[0])[:, None] + np.arange(size)]
                codes = hashers[size].codes(x / np.linalg.norm(x, axis=1, keepdims=True))
                _, tables, places = codes.shape
                each = tables * places
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at) * each, size, np.int32)),
                     pa.array(np.tile(np.repeat(np.arange(tables, dtype=np.int32), places), len(at))),
                     pa.array(codes.reshape(-1)),
                     batch.column(1).take(pa.array(np.repeat(at, each)))],
                    ["size", "table_no", "bucket", "rep"])

    spots = stored(classes.select("embedding", "rep").mapInArrow(
        place, "size int, table_no int, bucket long, rep long"), "vector-buckets")
    bucket = ["size", "table_no", "bucket"]
    blocks = (spots.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select(*bucket, F.ceil(F.col("n") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    cells = (spots.join(blocks, bucket).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(*bucket, "rep", "own", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))
    return cells.join(classes, "rep").select(*bucket, "low", "high", "own", "rep", "copies", "embedding")


def _compare(dealt: DataFrame, hashers: dict[int, CrossPolytope], threshold: float) -> DataFrame:
    """``rep``, ``links`` counted in one cell, and ``least``, the smallest one reached there."""
    cell = ["size", "table_no", "bucket", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(k).to_numpy() for k in range(5)], 1)
            starts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            if held:
                last = [held[-1].column(k)[held[-1].num_rows - 1].as_py() for k in range(5)]
                if last != keys[0].tolist():
                    yield from _cells(held, hashers, threshold)
                    held = []
            if len(starts):
                held.append(batch.slice(0, starts[-1]))
                yield from _cells(held, hashers, threshold)
                held = []
            held.append(batch.slice(starts[-1] if len(starts) else 0))
        if held:
            yield from _cells(held, hashers, threshold)

    return (dealt.repartition(*cell).sortWithinPartitions(*cell, "rep")
            .mapInArrow(compare, "rep long, links long, least long"))


def _cells(held: list[pa.RecordBatch], hashers: dict[int, CrossPolytope],
           threshold: float) -> Iterator[pa.RecordBatch]:
    """Compare the vectors of each whole cell in ``held``, which is sorted by cell."""
    table = pa.Table.from_batches(held).combine_chunks()
    keys = np.stack([table.column(k).to_numpy() for k in range(5)], 1)
    own, rep, copies = (table.column(k).to_numpy() for k in (5, 6, 7))
    embedding = table.column(8).combine_chunks()
    embedding = embedding.chunk(0) if isinstance(embedding, pa.ChunkedArray) else embedding
    values, offsets = embedding.flatten().to_numpy(), embedding.offsets.to_numpy()
    edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for a, b in zip(edges, edges[1:]):
        size, table_no, bucket, low, high = keys[a].tolist()
        x = values[offsets[a] - offsets[0]:offsets[b] - offsets[0]].reshape(b - a, size)
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        i, j = np.nonzero(np.triu(x @ x.T >= threshold, 1))
        if low != high:
            across = own[a + i] != own[a + j]
            i, j = i[across], j[across]
        if not len(i):
            continue
        codes = hashers[size].codes(x)
        counted = np.empty(len(i), bool)
        for at in range(0, len(i), 100_000):
            part = slice(at, at + 100_000)
            met = _meetings(codes[i[part], :table_no + 1], codes[j[part], :table_no + 1])
            counted[part] = (met[:, :-1] == EMPTY).all(1) & (met[:, -1] == bucket)
        i, j = i[counted], j[counted]
        weights = copies[a:b]
        links = (np.bincount(i, weights[j], b - a) + np.bincount(j, weights[i], b - a)).astype(np.int64)
        linked = np.flatnonzero(links)
        out.append((rep[a + linked], links[linked], rep[a + _least(i, j, b - a)[linked]]))
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)],
                                         ["rep", "links", "least"])


def _least(i: np.ndarray, j: np.ndarray, count: int) -> np.ndarray:
    """The smallest index reachable from each, over links ``i`` to ``j``."""
    least = np.arange(count)
    while True:
        lower = least.copy()
        np.minimum.at(lower, i, least[j])
        np.minimum.at(lower, j, least[i])
        lower = lower[lower]
        if (lower == least).all():
            return least
        least = lower
