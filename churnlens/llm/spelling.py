"""Grouping spelling variants: words one letter apart, found by their pivotal bigrams.

Two words one edit apart share a bigram that the edit leaves alone, and one side of it is equal in
both. Each word names two disjoint rare bigrams, its pivots, of which one edit can touch only one.
An edit left of the second pivot leaves the text from that pivot on as it is; any other edit leaves
the text up to the end of the first pivot. Bigrams are ordered from rare to frequent over the whole
vocabulary. A surviving pivot of the word whose rare bigrams end earlier in that order is among the
rare bigrams of the other word, so it suffices to look pivots up there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from math import exp, log
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from churnlens.llm.shared import stored

PREFIX = 3  # of any three bigrams of a word, two are disjoint
MOST_COUNTED = 500_000
# Latin-1 bytes to lower-case letters; everything but A-Z, a-z and U+00C0 to U+00FF becomes a space.
LETTERS = bytes(b if 97 <= b <= 122 or b >= 0xC0 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """The runs of Latin letters in a text, with A-Z in lower case, as Latin-1 bytes."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def vocabulary(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for all words of ``text`` that are long and frequent enough.

    Each task adds up its own counts first, so that a frequent word costs one row a task.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def counts() -> pa.RecordBatch:
            kept = {w.decode("latin-1"): n for w, n in found.items() if len(w) >= least_length}
            found.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(list(kept), pa.string()), pa.array(list(kept.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(letter_runs(text))
                if len(found) > MOST_COUNTED:
                    yield counts()
        yield counts()

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def choose_pivots(places: list[int], left: list[float], right: list[float]) -> tuple[int, int]:
    """Two disjoint bigrams out of ``places`` with the least sum of ``left[first] + right[second]``."""
    first, best, free = None, None, 0
    for b in places:
        while places[free] <= b - 2:
            a = places[free]
            if first is None or left[a] < left[first]:
                first = a
            free += 1
        if first is not None and (best is None or left[first] + right[b] < left[best[0]] + right[best[1]]):
            best = first, b
    return best


class Signatures:
    """Index entries of words, given how many times the vocabulary holds each bigram.

    Letters are few, so that there are at most some thousand bigrams however large the corpus is.
    """

    def __init__(self, counts: dict[str, int]):
        self.rank = {g: k for k, g in enumerate(sorted(counts, key=lambda g: (counts[g], g)))}
        starts, ends = Counter(), Counter()
        for gram, n in counts.items():
            starts[gram[0]] += n
            ends[gram[1]] += n
        self.after = {g: log(n / starts[g[0]]) for g, n in counts.items()}
        self.before = {g: log(n / ends[g[1]]) for g, n in counts.items()}

    def entries(self, word: str) -> tuple[int, list[tuple[int, bool]]]:
        """The word's last rare bigram in the common order, and ``(key, whether it is a pivot's)``.

        A key stands for the text up to the end of a bigram or from its start on, and so for its
        position too. A bigram as rare as the last one counts wherever it stands.
        """
        grams = [word[i:i + 2] for i in range(len(word) - 1)]
        ranks = [self.rank[g] for g in grams]
        last = sorted(ranks)[PREFIX - 1]
        places = [i for i, rank in enumerate(ranks) if rank <= last]
        # How common a text is, were each letter drawn given the one next to it.
        left = [exp(x) for x in accumulate(self.after[g] for g in grams)]
        right = [exp(x) for x in accumulate(self.before[g] for g in reversed(grams))][::-1]
        a, b = choose_pivots(places, left, right)
        letters = word.encode("latin-1")
        heads = list(accumulate(letters, lambda crc, c: crc32(bytes((c,)), crc), initial=0))
        tails = list(accumulate(reversed(letters), lambda crc, c: crc32(bytes((c,)), crc), initial=0))[::-1]
        head = [heads[i + 2] << 24 | (i & 0x7FFFFF) << 1 for i in range(len(grams))]
        tail = [tails[i] << 24 | (len(word) - i & 0x7FFFFF) << 1 | 1 for i in range(len(grams))]
        return last, [(head[a], True), (tail[b], True),
                      *((key, False) for i in places for key in (head[i], tail[i]))]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``other`` (with its count ``other_n``) that differ by one letter, both ways round.

    ``words`` holds distinct words of Latin letters, at least four letters long, with their ``n``.
    """
    grams = (words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))"))
                          .alias("gram")).groupBy("gram").count())
    signatures = Signatures({r["gram"]: r["count"] for r in grams.collect()})

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: tuple[list, ...] = [], [], [], [], [], []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                odd = 0  # a bit for each letter that occurs an odd number of times
                for c in word:
                    odd ^= 1 << ord(c) % 63
                last, entries = signatures.entries(word)
                for key, pivot in entries:
                    for column, value in zip(columns, (word, n, odd, last, key, pivot)):
                        column.append(value)
            kinds = pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.bool_()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["word", "n", "odd", "last", "key", "pivot"])

    signed = stored(words.select("word", "n").mapInArrow(
        sign, "word string, n long, odd long, last int, key long, pivot boolean"), "word-signatures")
    a, b = signed.where("pivot").alias("a"), signed.where("NOT pivot").alias("b")
    # An edit changes how often two letters occur at most, which spares most pairs the comparison.
    near = (F.expr("a.key = b.key AND a.last <= b.last") & F.expr("bit_count(a.odd ^ b.odd) <= 2")
            & F.expr("levenshtein(a.word, b.word, 1) = 1"))
    pairs = a.join(b.hint("merge"), near).select(F.explode(F.array(
        F.struct(F.col("a.word").alias("word"), F.col("b.word").alias("other"), F.col("b.n").alias("other_n")),
        F.struct(F.col("b.word").alias("word"), F.col("a.word").alias("other"), F.col("a.n").alias("other_n")),
    )).alias("pair"))
    return pairs.select("pair.*").distinct()


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3,
                      dominance: int = 2) -> DataFrame:
    """Each word's more usual spelling, followed to the end.

    Words are runs of Latin letters (A-Z in lower case) with at least ``least_length`` letters and
    ``least_count`` occurrences. Two are near if one inserted, deleted or replaced letter tells them
    apart. ``form`` is the near word with the most occurrences (ties: the first in code-point order)
    if it occurs at least ``dominance`` times as often, else null. ``root`` is where the forms lead
    to in the end, or the word itself. Also returned: ``n``, ``n_near`` (how many words are near)
    and ``form_n``. Null texts have no words, repeated rows count again, and other columns of
    ``docs`` are ignored.
    """
    if least_length < 5 or dominance < 2:
        raise ValueError("words need five letters, and a form must be twice as frequent")
    words = stored(vocabulary(docs, least_length, least_count), "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("minus_n"), F.col("other").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.minus_n") >= dominance * F.col("n")
    forms = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.word")).alias("form"),
        F.when(usual, -F.col("best.minus_n")).alias("form_n")), "spelling-forms")
    roots = _followed(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _followed(steps: DataFrame) -> DataFrame:
    """Every word's last ``root``: each pass doubles the steps that are taken at once.

    A form is twice as frequent as its word, so that even 10 to the power of 12 words need six passes.
    """
    steps = stored(steps, "spelling-roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(steps.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "spelling-roots")
        steps = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return steps
