"""Byte-level BPE that keeps, for every prefix of a text, its last token.

Byte-pair merging depends on the text around, so that cutting a text changes its tokens. But a
sequence of tokens is what merging gives exactly if each two neighbours are what merging makes of
their own bytes. So each prefix has one last token that fits the last token before it. With all of
them stored, the tokens of any prefix can be read off backwards, text can be appended without
looking at what is there, and after an edit work ends where the last tokens are the old ones again.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from churnlens.llm.shared import per_process

# The pattern that splits a text before merging, as published with the ranks.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# A match starts at every space, except between two other characters of white space.
_UNSURE = re.compile(r" (?<=\s )(?:\s|\Z)")


class Vocabulary:
    """Tokens by rank, and which of them may follow each other."""

    def __init__(self, ranks: dict[bytes, int], most_pairs: int = 700_000):
        from ahocorasick import Automaton
        self.ranks = ranks
        self.tokens = by_rank(ranks)
        self._finder = Automaton()
        for token, rank in ranks.items():
            self._finder.add_word(token.decode("latin-1"), (rank, len(token)))
        self._finder.make_automaton()
        self.longest = max(map(len, ranks))
        self._known: dict[int, bool] = {}
        self._limit = most_pairs

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From lines of a token in base 64 and its rank."""
        return cls(read_ranks(path))

    def merged(self, text: bytes) -> list[int]:
        """What merging the pair of least rank over and over makes of a few bytes."""
        get, none = self.ranks.get, len(self.tokens)
        parts = [text[i:i + 1] for i in range(len(text))]
        joins = [get(a + b, none) for a, b in pairwise(parts)]
        while joins and (least := min(joins)) < none:
            i = joins.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del joins[i]
            if i:
                joins[i - 1] = get(parts[i - 1] + parts[i], none)
            if i < len(joins):
                joins[i] = get(parts[i] + parts[i + 1], none)
        return [self.ranks[p] for p in parts]

    def _fits(self, before: int, token: int) -> bool:
        """Whether merging keeps ``token`` apart from the one before it; -1 is the start of a text."""
        own = [token] if before < 0 else [before, token]
        if len(self._known) >= self._limit:
            self._known.clear()
        fit = self._known[before << 32 | token] = self.merged(b"".join([self.tokens[t] for t in own])) == own
        return fit

    def extend(self, data: str, last: list[int], stop: int) -> None:
        """Append to ``last`` the last token of each further prefix of ``data``, up to ``stop`` characters.

        ``data`` holds a character for each byte. The search begins one token's length earlier.
        """
        known, at = self._known.get, len(last)
        for end, (token, size) in self._finder.iter(data, max(0, at - self.longest), stop):
            if end == at:
                before = last[end - size] if size <= end else -1
                fit = known(before << 32 | token)
                if fit or fit is None and self._fits(before, token):
                    last.append(token)
                    at += 1
        if at < stop:
            raise ValueError(f"no token ends in byte {ord(data[at])}")

    def read_off(self, last: list[int], end: int) -> list[int]:
        """The tokens of the first ``end`` bytes, given the last token of each prefix."""
        found = []
        while end:
            found.append(last[end - 1])
            end -= len(self.tokens[found[-1]])
        return found[::-1]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def by_rank(ranks: dict[bytes, int]) -> list[bytes]:
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


class PrefixTable:
    """The last token of every prefix of some bytes, which may grow and change."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self._vocabulary = vocabulary
        self._data, self.last = "", []
        self.append(data)

    @property
    def data(self) -> bytes:
        return self._data.encode("latin-1")

    def append(self, more: bytes) -> None:
        """Add bytes at the end; of what was there, only one token's length is looked at."""
        self._data += more.decode("latin-1")
        self._vocabulary.extend(self._data, self.last, len(self._data))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of the bytes from ``start`` to ``end``; returns how many prefixes were redone.

        Once as many last tokens as the longest token has bytes are the old ones, so are all others.
        """
        old, changed, step = self.last[end:], start + len(new), self._vocabulary.longest
        self._data = self._data[:start] + new.decode("latin-1") + self._data[end:]
        del self.last[start:]
        self._vocabulary.extend(self._data, self.last, changed)
        for at in range(changed, len(self._data), step):
            self._vocabulary.extend(self._data, self.last, min(at + step, len(self._data)))
            if self.last[at:] == old[at - changed:at - changed + step]:
                redone = len(self.last) - start
                self.last += old[at - changed + step:]
                return redone
        return len(self._data) - start

    def tokens(self, end: int | None = None) -> list[int]:
        """The tokens of the first ``end`` bytes, or of all."""
        return self._vocabulary.read_off(self.last, len(self.last) if end is None else end)


class TextEncoder:
    """Encodes whole texts, each match of the split pattern on its own.

    What lies between spaces is mostly words seen before. They are kept until there are more than
    ``cache_size``; then the cache starts afresh, which bounds memory.
    """

    def __init__(self, path: str, pattern: str = SPLIT, cache_size: int = 1_000_000):
        import regex
        self.vocabulary = Vocabulary.read(path)
        self._matches: Callable[[str], list[str]] = regex.compile(pattern).findall
        self._known: dict[str, bytes] = {}
        self._limit = cache_size

    def _match(self, match: str) -> bytes:
        if match not in self._known:
            data = match.encode("utf-8", "replace")
            ids = [self.vocabulary.ranks[data]] if data in self.vocabulary.ranks else PrefixTable(
                self.vocabulary, data).tokens()
            self._known[match] = array("i", ids).tobytes()
        return self._known[match]

    def encode(self, text: str) -> bytes:
        """Token ids as 32-bit integers."""
        if len(self._known) > self._limit:
            self._known.clear()
        if _UNSURE.search(text):
            return b"".join(map(self._match, self._matches(text)))
        first, *rest = text.split(" ")
        words, known = [first, *[" " + word for word in rest]], self._known
        for word in set(words).difference(known):
            known[word] = b"".join(map(self._match, self._matches(word)))
        return b"".join(map(known.__getitem__, words))


def encode(text: Column | str, path: str) -> Column:
    """Token ids (``array<int>``) of whole texts by the ranks in ``path``; null texts have none."""
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = per_process(f"prefix-bpe {path}", lambda: TextEncoder(path))
        found = [encoder.encode(t or "") for t in texts.to_pylist()]
        offsets = np.cumsum([0, *(len(f) // 4 for f in found)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                        pa.array(np.frombuffer(b"".join(found), np.int32), pa.int32()))
    return ids(text)


def decode(ids: Column | str, path: str) -> Column:
    """The bytes (``binary``) that token ids stand for; null gives null."""
    @F.arrow_udf("binary")
    def data(lists: pa.Array) -> pa.Array:
        def read() -> pa.Array:
            return pa.array(by_rank(read_ranks(path)), pa.large_binary())
        pieces = per_process(f"tokens {path}", read).take(lists.flatten())
        ends = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset:][:len(pieces) + 1] if len(pieces) else [0]
        sizes = np.array([n or 0 for n in lists.value_lengths().to_pylist()], np.int64)
        cuts = np.asarray(ends)[np.concatenate(([0], np.cumsum(sizes)))]
        joined = pieces.buffers()[2].to_pybytes() if cuts[-1] else b""
        return pa.array([None if null else joined[a:b] for null, a, b in zip(
            lists.is_null().to_pylist(), cuts[:-1].tolist(), cuts[1:].tolist())], pa.binary())
    return data(ids)
