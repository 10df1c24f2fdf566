"""Dealing documents into shards of even bytes by differencing partial partitions."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from churnlens.llm.shared import numbered, stored

ROW_BYTES = 8


def difference(loads: np.ndarray) -> np.ndarray:
    """Merge partial partitions into one; returns the final shard of each of their bins.

    ``loads`` has a row of bin sizes for each partial partition. The two with the largest
    spread are combined again and again, the fullest bins of one with the emptiest of the
    other, until one partition is left.
    """
    count, shards = loads.shape
    # A partition is its sorted bin sizes and, for each bin, the (row, bin) pairs in it.
    heap = []
    for row, sizes in enumerate(loads.tolist()):
        order = sorted(range(shards), key=sizes.__getitem__)
        ranked = [sizes[b] for b in order]
        heap.append((ranked[0] - ranked[-1], row, ranked, [[row * shards + b] for b in order]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie, sizes, bins = heapq.heappop(heap)
        _, _, others, other_bins = heapq.heappop(heap)
        merged = []
        for a, b, x, y in zip(sizes, reversed(others), bins, reversed(other_bins)):
            if len(x) < len(y):
                x, y = y, x
            x.extend(y)
            merged.append((a + b, x))
        merged.sort(key=lambda pair: pair[0])
        ranked = [size for size, _ in merged]
        heapq.heappush(heap, (ranked[0] - ranked[-1], tie, ranked, [x for _, x in merged]))
    shard_of = np.zeros(count * shards, np.int64)
    for shard, members in enumerate(heap[0][3] if heap else []):
        shard_of[members] = shard
    return shard_of.reshape(count, shards)


def difference_items(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The bin of each item, by the same rule; an item starts as a partition with one full bin."""
    heap = [(-size, at, [(size, [at])]) for at, size in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    # Bins are kept fullest first, and empty ones are left out.
    while len(heap) > 1:
        _, tie, bins = heapq.heappop(heap)
        _, _, others = heapq.heappop(heap)
        gap = shards - len(others)
        merged = bins[:gap]
        for at in range(gap, len(bins)):
            size, members = bins[at]
            other, more = others[shards - 1 - at]
            if len(members) < len(more):
                members, more = more, members
            members.extend(more)
            merged.append((size + other, members))
        merged.extend(others[:max(0, shards - max(gap, len(bins)))])
        merged.sort(key=lambda pair: -pair[0])
        least = merged[-1][0] if len(merged) == shards else 0
        heapq.heappush(heap, (least - merged[0][0], tie, merged))
    bin_of = np.zeros(len(sizes), np.int64)
    for at, (_, members) in enumerate(heap[0][2] if heap else []):
        bin_of[members] = at
    return bin_of


def shard_by_bytes(docs: DataFrame, shards: int = 24, groups_per_task: int = 50_000) -> DataFrame:
    """Give every document a shard, keeping equal texts together and shard sizes even.

    A document's size is its UTF-8 bytes and 8 more. Documents with equal texts form a group
    that is never split, so one huge group bounds how even the shards can be. Each task
    differences the groups of one slice of the text hashes into a partial partition; these
    (``shards`` numbers a slice) are then differenced the same way into the final one.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (0, 1, ... within
    the shard). A null text counts as an empty one. Repeated rows take a slot each; other
    columns of ``docs`` are ignored; no rows give an empty table.
    """
    text = F.coalesce("text", F.lit(""))
    digests = stored(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("text_key")),
        "document-sizes")
    groups = stored(digests.groupBy("text_key").agg(F.sum("size").alias("bytes")), "text-groups")
    slices = groups.count() // groups_per_task + 1

    def partition(frame: pd.DataFrame) -> pd.DataFrame:
        return frame.assign(bin=difference_items(frame.bytes.to_numpy(), shards))

    binned = stored(
        groups.withColumn("slice", F.pmod(F.xxhash64("text_key"), F.lit(slices)))
        .groupBy("slice").applyInPandas(partition, "text_key binary, bytes long, slice long, bin long"),
        "binned-groups")
    loads = np.zeros((slices, shards), np.int64)
    for slice_, bin_, size in binned.groupBy("slice", "bin").agg(F.sum("bytes")).collect():
        loads[slice_, bin_] = size
    final = docs.sparkSession.createDataFrame(
        [(s, b, int(shard)) for (s, b), shard in np.ndenumerate(difference(loads))],
        "slice long, bin long, shard int")
    placed = binned.join(final, ["slice", "bin"]).select("text_key", "shard")
    dealt = stored(digests.join(placed, "text_key").drop("text_key"), "dealt-documents")
    return numbered(dealt, "shard", ["doc_id", "size", "text_crc32"], "slot",
                    slices=dealt.count() // (shards * 10_000) + 64)
