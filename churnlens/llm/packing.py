"""Packing documents into training sequences by power-of-two decomposition."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from churnlens.llm.tokens import encoder

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long"


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Cut a length into pieces of ``longest`` and then the powers of two that its rest sums up."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [
        1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(docs: DataFrame, tokenizer_path: str, longest: int = 4096) -> DataFrame:
    """Cut every document's token ids into sequences whose lengths are powers of two.

    Each piece is a sequence of its own, so no sequence crosses documents and none is padded;
    ``bucket`` is the logarithm of its length, by which training batches of equal lengths are
    formed (``write_buckets``). Columns: ``doc_id``, ``start`` (ids of the document before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with the end
    id), ``bucket``, ``sequence_id`` (unique) and ``offset`` (0). ``longest`` must be a power
    of two. A null or empty text gives one sequence with the end id. Rows are independent:
    repeated rows are packed each, and other columns of ``docs`` are ignored.
    """
    if longest < 1 or longest & longest - 1:
        raise ValueError("the longest sequence must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                ids, start = encode(text), 0
                for length in piece_lengths(len(ids) // 4, longest):
                    rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)],
                                 len(ids) // 4))
                    start += length
            if rows:
                types = pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), types)],
                    ["doc_id", "start", "length", "ids", "doc_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)
            .withColumn("bucket", F.log2("length").cast("int"))
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))


def write_buckets(packed: DataFrame, path: str) -> None:
    """Store packed sequences with one folder for each length."""
    packed.write.partitionBy("bucket").parquet(path)
