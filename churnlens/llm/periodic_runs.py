"""Finding stretches of text that repeat a sequence of words over and over.

A run of period p holds two words that are p apart and equal, the first of them at a multiple of p.
So only n/p pairs of words are looked at for each p, and the equal stretch around a pair is measured
in both directions. That takes a common-extension query for each: how far do two places read alike?

The queries sort few suffixes. A difference cover is a set of residues in which every difference
occurs, so from any two places a few steps lead to places that are both covered. Only covered
suffixes are sorted, and the least common prefix between two of them in sorted order, from a sparse
table of minima, tells how far they agree.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

MODULUS, COVER = 31, (1, 5, 11, 24, 25, 27)
LEAST_LENGTH = 12
RUN_COLUMNS = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
BATCH_WORDS = 1 << 20
MOST_PAIRS = 1 << 21


def _steps_to_cover() -> np.ndarray:
    """For two residues, the fewest steps after which both are in the cover."""
    covered = np.isin(np.arange(2 * MODULUS) % MODULUS, COVER)
    return np.array([[np.flatnonzero(covered[a:a + MODULUS] & covered[b:b + MODULUS])[0]
                      for b in range(MODULUS)] for a in range(MODULUS)])


def _alike(words: np.ndarray, i: np.ndarray, j: np.ndarray, most: np.ndarray, step: int = 1) -> np.ndarray:
    """How many words from ``i`` and ``j`` on are equal, looking at no more than ``most``."""
    found, open_ = np.zeros(len(i), np.int64), np.arange(len(i))
    for d in range(int(most.max(initial=0))):
        open_ = open_[most[open_] > d]
        open_ = open_[words[i[open_] + step * d] == words[j[open_] + step * d]]
        if not len(open_):
            break
        found[open_] = d + 1
    return found


class CommonExtensions:
    """Answers how many words two different places of a sequence have in common from there on."""

    def __init__(self, words: np.ndarray):
        blocks = len(words) // MODULUS + 2
        spare = (blocks + 2) * MODULUS - len(words)
        self.steps = _steps_to_cover()
        self.words = np.concatenate((words, words.max(initial=0) + 1 + np.arange(spare))).astype(np.int32)
        self.row = np.zeros(MODULUS, np.int64)
        self.row[list(COVER)] = np.arange(len(COVER)) * (blocks + 1)
        windows = np.lib.stride_tricks.sliding_window_view(self.words, MODULUS)
        windows = np.concatenate([windows[r::MODULUS][:blocks] for r in COVER])
        # Covered places a modulus apart follow each other in a row; a row ends in a sign of its own.
        _, names = np.unique(windows.view(f"V{4 * MODULUS}").ravel(), return_inverse=True)
        rows = names.reshape(len(COVER), blocks)
        ends = names.max() + 1 + np.arange(len(COVER))[:, None]
        self._sort(np.hstack((rows, ends)).ravel())

    def _sort(self, names: np.ndarray) -> None:
        size, ranks = len(names), [names]
        while ranks[-1].max() + 1 < size:
            width = 1 << len(ranks) - 1
            after = np.concatenate((ranks[-1][width:] + 1, np.zeros(min(width, size), np.int64)))[:size]
            ranks.append(np.unique(ranks[-1] * (size + 1) + after, return_inverse=True)[1])
        self.rank = ranks[-1]
        order = np.argsort(self.rank)
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(size - 1, np.int32)
        for level in reversed(range(len(ranks))):
            same = (ranks[level][a] == ranks[level][b]).astype(np.int32) << level
            shared, a, b = shared + same, a + same, b + same
        self.least = np.zeros((max(1, (size - 1).bit_length()), size - 1), np.int32)
        self.least[0] = shared
        for level in range(1, len(self.least)):
            half = 1 << level - 1
            self.least[level, :-half] = np.minimum(self.least[level - 1, :-half], self.least[level - 1, half:])

    def _place(self, at: np.ndarray) -> np.ndarray:
        return self.rank[self.row[at % MODULUS] + at // MODULUS]

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        steps = self.steps[i % MODULUS, j % MODULUS]
        found = _alike(self.words, i, j, steps)
        far = np.flatnonzero(found == steps)
        x, y = self._place(i[far] + steps[far]), self._place(j[far] + steps[far])
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found[far] += MODULUS * np.minimum(self.least[level, low], self.least[level, high - (1 << level)])
        found[far] += _alike(self.words, i[far] + found[far], j[far] + found[far], np.full(len(far), MODULUS))
        return found


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The texts one after another, each between signs found nowhere else, and where each starts."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes
    signs = max((int(t.max(initial=0)) for t in texts), default=0) + 1 + np.arange(len(texts) + 1)
    parts = [signs[:1]]
    for text, sign in zip(texts, signs[1:]):
        parts += text, [sign]
    return np.concatenate(parts).astype(np.int64), starts


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The runs of each text, given as word numbers: rows of start, length and period, in this order.

    A run is a stretch with a smallest period, at least twice as long as that and at least
    ``LEAST_LENGTH`` words long, which no neighbouring word continues.
    """
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    ordered = [texts[k] for k in order]
    words, starts = _joined(ordered)
    sizes = np.array([len(t) for t in ordered], np.int64)
    found, pairs, held = [np.zeros((0, 4), np.int64)], [], 0
    longest = int(sizes.max(initial=0))
    # Texts that are long enough for a period stand first.
    ends = (starts + sizes)[np.searchsorted(-sizes, -2 * np.arange(1, longest // 2 + 1), "right") - 1]
    for period, end in enumerate(ends.tolist(), 1):
        equal = np.flatnonzero(words[:end - period:period] == words[period:end:period])
        if len(equal):
            pairs.append((equal * period, np.full(len(equal), period)))
            held += len(equal)
        if pairs and (held >= MOST_PAIRS or period == len(ends)):
            found.append(_extended(ordered, words, starts, *map(np.concatenate, zip(*pairs))))
            pairs, held = [], 0
    if pairs:
        found.append(_extended(ordered, words, starts, *map(np.concatenate, zip(*pairs))))
    # A stretch is found with multiples of its period too; the smallest comes first and stays.
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.any(np.diff(runs[:, :3], axis=0, prepend=-1), axis=1)]
    runs = runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]
    cuts = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    result = [runs[:0, 1:]] * len(texts)
    for k, a, b in zip(order, cuts[:-1], cuts[1:]):
        result[k] = runs[a:b, 1:]
    return result


def _extended(texts: list[np.ndarray], words: np.ndarray, starts: np.ndarray,
              at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The runs around equal words ``at`` and a ``period`` later: text, start, length and period."""
    # A run agrees with itself over at least half of LEAST_LENGTH words, so a look at a few spares most.
    few = np.full(len(at), LEAST_LENGTH // 2)
    near = _alike(words, at, at + period, few)
    near += _alike(words, at - 1, at + period - 1, few, -1)
    at, period = (x[near >= LEAST_LENGTH // 2] for x in (at, period))
    if not len(at):
        return np.zeros((0, 4), np.int64)
    text = np.searchsorted(starts, at, "right") - 1
    chosen, which = np.unique(text, return_inverse=True)
    words, firsts = _joined([texts[k] for k in chosen])
    at = at - starts[text] + firsts[which]
    after = CommonExtensions(words)(at, at + period)
    last = len(words) - 1
    before = CommonExtensions(words[::-1])(last - at + 1, last - at - period + 1)
    length = before + period + after
    keep = length >= np.maximum(LEAST_LENGTH, 2 * period)
    return np.unique(np.stack((text, at - before - firsts[which], length, period), 1)[keep], axis=0)


def _without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of each document and its text without the repeats.

    Words are split at ASCII white space and numbered from 0. Returns ``doc_id``, ``n_words``,
    ``runs`` (``start``, ``length`` and ``period`` in words, by start and then period) and
    ``collapsed``, in which each run keeps its first period only and words are joined by single
    spaces. A null or empty text has no words. Rows are handled one by one, whatever their ids, and
    other columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, size, numbers, texts, split = 0, 0, defaultdict(count().__next__), [], []
            for k, text in enumerate(batch.column(1).to_pylist(), 1):
                words = (text or b"").split()
                split.append(words)
                texts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                size += len(words)
                if size >= BATCH_WORDS or k == batch.num_rows:
                    yield described(batch.column(0).slice(at, k - at), split, texts)
                    at, size, numbers, texts, split = k, 0, defaultdict(count().__next__), [], []

    def described(ids: pa.Array, split: list[list[bytes]], texts: list[np.ndarray]) -> pa.RecordBatch:
        runs = find_runs(texts)
        every = pa.array(np.concatenate(runs).ravel(), pa.int64())
        offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
        fields = [every.take(pa.array(range(k, len(every), 3), pa.int64())) for k in range(3)]
        return pa.RecordBatch.from_arrays([
            ids, pa.array(map(len, split), pa.int64()),
            pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
            pa.array([_without_repeats(w, r) if len(r) else b" ".join(w) for w, r in zip(split, runs)], pa.binary()),
        ], ["doc_id", "n_words", "runs", "collapsed"])

    columns = StructType([*docs.select("doc_id").schema, *StructType.fromDDL(RUN_COLUMNS)])
    return (docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(find, columns)
            .withColumn("collapsed", F.col("collapsed").cast("string")))
