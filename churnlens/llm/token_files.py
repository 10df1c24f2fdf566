"""Token ids in Arrow IPC files of fixed-length sequences, and reading them back."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from churnlens.llm.shared import stored
from churnlens.llm.tokens import encoder

FILES = "part int, file string, documents long, tokens long, sequences long"
DOCUMENTS = "doc_id long, part int, start long, n_tokens long, ids binary"


def file_schema(length: int, wide: bool = False) -> pa.Schema:
    """One sequence a row: ``ids``, and a ``mask`` that is false on padding.

    Ids take two bytes, or four when ``wide``. ``ends`` and ``doc_ids`` list the documents that
    end in the sequence, with the place of their last token.
    """
    return pa.schema([("ids", pa.list_(pa.uint32() if wide else pa.uint16(), length)),
                      ("mask", pa.list_(pa.bool_(), length)),
                      ("ends", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64()))])


class _SequenceWriter:
    """Gathers documents and writes them as batches of full sequences."""

    def __init__(self, sink, length: int, rows: int, wide: bool):
        self.schema, self.length, self.rows = file_schema(length, wide), length, rows
        self.kind = np.uint32 if wide else np.uint16
        self.file = pa.ipc.new_file(sink, self.schema)
        self.ids, self.ends, self.held = [], [], 0
        self.documents = self.tokens = self.sequences = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        values = np.frombuffer(ids, "<u4")
        if values.max() > np.iinfo(self.kind).max:
            raise ValueError("token ids need the wide file format")
        self.ids.append(values)
        self.held += len(self.ids[-1])
        self.tokens += len(self.ids[-1])
        self.documents += 1
        self.ends.append((self.held - 1, doc_id))
        if self.held >= self.rows * self.length:
            self._flush(self.held // self.length)

    def close(self) -> None:
        if self.held:
            self._flush(-(-self.held // self.length))
        self.file.close()

    def _flush(self, rows: int) -> None:
        flat, size = np.concatenate(self.ids), rows * self.length
        ids, taken = np.zeros(size, self.kind), min(size, len(flat))
        ids[:taken] = flat[:taken]
        mask = np.arange(size) < taken
        ended = [(at, doc_id) for at, doc_id in self.ends if at < size]
        ends = np.array([at for at, _ in ended], np.int64)
        offsets = np.searchsorted(ends, np.arange(rows + 1) * self.length)
        for first in range(0, rows, self.rows):
            last = min(first + self.rows, rows)
            cut, held = slice(first * self.length, last * self.length), slice(offsets[first], offsets[last])
            lists = pa.array(offsets[first:last + 1] - offsets[first], pa.int32())
            self.file.write_batch(pa.RecordBatch.from_arrays([
                pa.FixedSizeListArray.from_arrays(pa.array(ids[cut]), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(mask[cut]), self.length),
                pa.ListArray.from_arrays(lists, pa.array(ends[held] % self.length, pa.int32())),
                pa.ListArray.from_arrays(lists, pa.array([d for _, d in ended[held]], pa.int64()))],
                schema=self.schema))
        self.sequences += rows
        self.ids, self.held = [flat[taken:]], len(flat) - taken
        self.ends = [(at - size, doc_id) for at, doc_id in self.ends[len(ended):]]


def _open(folder: str):
    from pyarrow.fs import FileSystem, LocalFileSystem
    return FileSystem.from_uri(folder) if ":/" in folder else (LocalFileSystem(), folder)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, length: int = 2048,
                      batch_rows: int = 256, wide: bool = False) -> DataFrame:
    """Write all documents' ids in ascending ``doc_id`` order; returns the table of files.

    Every file holds one range of ids, as fixed-size-list batches of ``length`` tokens that a
    trainer can memory-map and index by row (see ``file_schema``; a vocabulary of over 65,536
    ids needs ``wide``, else writing fails). Its last sequence is padded. ``folder`` is a new
    folder that all executors share (any address ``pyarrow.fs`` opens). A task writes under a
    name of its own and only files of successful tasks enter the table, so repeated tasks do
    no harm. A null text has the end id alone; null ids come first; rows that share an id stay
    apart, ordered by text; other columns are ignored; no rows give no files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        part, encode = TaskContext.get().partitionId(), encoder(tokenizer_path).encode
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex}.arrow"
        with store.open_output_stream(f"{root}/{name}") as sink:
            out = _SequenceWriter(sink, length, batch_rows, wide)
            batch = first
            while batch is not None:
                for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                    out.add(doc_id, encode(text))
                batch = next(batches, None)
            out.close()
        yield pa.RecordBatch.from_pylist(
            [{"part": part, "file": name, "documents": out.documents, "tokens": out.tokens,
              "sequences": out.sequences}],
            schema=pa.schema([("part", pa.int32()), ("file", pa.string()),
                              ("documents", pa.int64()), ("tokens", pa.int64()),
                              ("sequences", pa.int64())]))

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return stored(ordered.mapInArrow(write, FILES), "token-files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document in the files: ``doc_id``, ``part``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it, over all files. Files are read a
    batch at a time, each by one task.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['file']}") as source:
                    yield from _documents(pa.ipc.open_file(source), row["part"], row["before"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("part", "file", F.coalesce(F.sum("tokens").over(before), F.lit(0))
                          .alias("before"))
    return placed.repartition(max(1, files.count())).mapInArrow(read, DOCUMENTS)


def _documents(file, part: int, start: int) -> Iterator[pa.RecordBatch]:
    begun: list[bytes] = []
    for at in range(file.num_record_batches):
        batch = file.get_batch(at)
        ids = batch.column(0).flatten().to_numpy()
        length, real = len(ids) // batch.num_rows, pc.sum(batch.column(1).flatten()).as_py()
        row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column(2)).to_numpy())
        ends = row * length + batch.column(2).flatten().to_numpy()
        rows, first = [], 0
        for doc_id, end in zip(batch.column(3).flatten().to_pylist(), ends.tolist()):
            whole = b"".join([*begun, ids[first:end + 1].astype("<u4").tobytes()])
            rows.append((doc_id, part, start, len(whole) // 4, whole))
            start, first, begun = start + len(whole) // 4, end + 1, []
        begun.append(ids[first:real].astype("<u4").tobytes())
        if rows:
            types = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows), types)],
                ["doc_id", "part", "start", "n_tokens", "ids"])
