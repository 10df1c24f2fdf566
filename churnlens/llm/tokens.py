"""Whole-text tokenization that encodes each distinct word once."""

from __future__ import annotations

import os
import re
import sys
from types import ModuleType

import numpy as np

END_ID = 2
# Both tokenizers start a new piece where white space begins, and where a run of Latin letters
# meets ASCII punctuation other than an apostrophe. The letter İ is no part of such runs: in lower
# case it ends in a combining dot, which joins the punctuation. A text with unusual white space,
# or one that may hold a special token, is encoded in one go.
_CHUNK = re.compile(r"[ \n\t\r]*(?:[A-Za-zÀ-ÖØ-öø-įı-ɏ]+(?=[ \n\t\r,.;:!?|$%&*#]|$)|[^ \n\t\r]+)"
                    r"|[ \n\t\r]+")
_WHOLE = re.compile(r"<\||[^\S \n\t\r]")
# The same for texts of Latin-1 characters alone, which are checked faster.
_RARE_SPACE = b"\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0"
_PART = re.compile(r"[a-zß-öø-ÿ]+(?=[,.;:!?|$%&*#]|$)|.+")


class CachedEncoder:
    """Encodes texts with a ``tokenizers`` file, as little-endian unsigned 32-bit ids.

    The ids of a text are those of its chunks one after another, and most chunks are words seen
    before. Up to ``cache_size`` distinct chunks are kept; then the cache starts afresh, which
    bounds memory.
    """

    def __init__(self, path: str, cache_size: int = 1_500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        one, other = (self._tokenizer.encode(t, add_special_tokens=False).ids for t in ("\tÀA  b", "àa\nB"))
        self._folds = one == other  # white space and case make no difference
        self._known: dict[str, bytes] = {}
        self._limit = cache_size

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text and the end id; a null text has the end id alone."""
        return self._ids(text or "") + np.array([END_ID], "<u4").tobytes()

    def _ids(self, text: str) -> bytes:
        try:
            latin = text.encode("latin-1")
            whole = "<|" in text or len(latin.translate(None, _RARE_SPACE)) < len(latin)
        except UnicodeEncodeError:
            latin, whole = None, _WHOLE.search(text)
        if whole:
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        folded, known = self._folds and latin is not None, self._known
        chunks = text.lower().split() if folded else _CHUNK.findall(text)
        missing = set(chunks).difference(known)
        if missing:
            if len(known) + len(missing) > self._limit:
                known.clear()
                missing = set(chunks)
            if folded:
                self._learn_words(missing)
            else:
                self._learn(list(missing))
        return b"".join(map(known.__getitem__, chunks))

    def _learn_words(self, words: set[str]) -> None:
        """Words with signs around them are put together from what is known without the signs."""
        known, parts = self._known, {word: _PART.findall(word) for word in words}
        self._learn(list({p for found in parts.values() for p in found}.difference(known)))
        for word, found in parts.items():
            if len(found) > 1:
                known[word] = b"".join(map(known.__getitem__, found))

    def _learn(self, chunks: list[str]) -> None:
        found = self._tokenizer.encode(chunks, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        ends = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(chunks) + 1)) * 4
        self._known.update((chunk, ids[a:b]) for chunk, a, b in
                           zip(chunks, ends[:-1].tolist(), ends[1:].tolist()))


def encoder(path: str) -> CachedEncoder:
    """This process's encoder for a tokenizer file, so that tasks of one worker share its cache.

    Task functions arrive with globals of their own, hence the registry among the loaded modules.
    """
    registry = sys.modules.setdefault("_churnlens_encoders", ModuleType("_churnlens_encoders")).__dict__
    if path not in registry:
        registry[path] = CachedEncoder(path)
    return registry[path]
