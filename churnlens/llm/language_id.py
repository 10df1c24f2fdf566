"""Language identification with a small convolutional network over bytes."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from churnlens.llm.shared import bounded_sample

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
OVERLAP = max(WIDTHS) - 1
UNDETERMINED = "und"


def windows(text: str) -> np.ndarray:
    """The whole text as rows of ``WINDOW`` bytes, A-Z lower-cased, the last filled with spaces."""
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    step = WINDOW - OVERLAP
    count = max(1, -(-(len(data) - OVERLAP) // step))
    padded = np.full(count * step + OVERLAP, 32, np.uint8)
    padded[:len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::step]


@dataclass
class ByteNetwork:
    """Filters of several widths over bytes, their maxima over the window, and a softmax.

    ``tables[o]`` holds what a byte at offset ``o`` of a filter adds to it; wider filters come
    first, so that later offsets touch only the leading columns. Where ``UNDETERMINED`` is one of
    the languages, a text is that only with a chance above ``doubt``.
    """

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    doubt: float = 0.0

    @classmethod
    def fresh(cls, languages: list[str], random: np.random.Generator) -> "ByteNetwork":
        columns = [FILTERS * sum(w > o for w in WIDTHS) for o in range(max(WIDTHS))]
        return cls(languages, [random.normal(0, 0.3, (256, c)).astype(np.float32) for c in columns],
                   np.zeros(columns[0], np.float32),
                   random.normal(0, 0.1, (columns[0], len(languages))).astype(np.float32),
                   np.zeros(len(languages), np.float32))

    def filtered(self, x: np.ndarray) -> np.ndarray:
        """Filter values at every position: ``(windows, positions, filters)``."""
        places = x.shape[1] - OVERLAP
        total = self.tables[0][x[:, :places]]
        for offset, table in enumerate(self.tables[1:], 1):
            total[:, :, :table.shape[1]] += table[x[:, offset:offset + places]]
        return total

    def softmax(self, pooled: np.ndarray) -> np.ndarray:
        score = np.maximum(pooled + self.bias, 0) @ self.out + self.out_bias
        score = np.exp(score - score.max(1, keepdims=True))
        return score / score.sum(1, keepdims=True)

    def chances(self, x: np.ndarray, batch: int = 64) -> np.ndarray:
        pooled = [self.filtered(x[at:at + batch]).max(1) for at in range(0, len(x), batch)]
        return self.softmax(np.concatenate(pooled))


def fit(texts: list[str], languages: list[str], rounds: int = 6, batch: int = 64,
        rate: float = 0.01, seed: int = 11) -> ByteNetwork:
    """Train with Adam on windows cut from the texts at random places and lengths."""
    random = np.random.default_rng(seed)
    names = sorted(set(languages))
    network = ByteNetwork.fresh(names, random)
    target = np.array([names.index(x) for x in languages])
    weights = [*network.tables, network.bias, network.out, network.out_bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    data = [np.frombuffer(t.encode("utf-8", "replace").lower(), np.uint8) for t in texts]
    step = 0
    for _ in range(rounds):
        order = random.permutation(len(data))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            x = np.full((len(rows), WINDOW), 32, np.uint8)
            for k, row in enumerate(rows):
                length = min(len(data[row]), int(random.integers(12, WINDOW + 1)))
                start = int(random.integers(0, len(data[row]) - length + 1))
                x[k, :length] = data[row][start:start + length]
            values = network.filtered(x)
            best = values.argmax(1)
            pooled = np.take_along_axis(values, best[:, None], 1)[:, 0]
            hidden = np.maximum(pooled + network.bias, 0)
            error = network.softmax(pooled)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = (error @ network.out.T) * (hidden > 0)
            slopes = []
            for offset, table in enumerate(network.tables):
                slope, used = np.zeros_like(table), table.shape[1]
                np.add.at(slope, (np.take_along_axis(x, best[:, :used] + offset, 1), np.arange(used)),
                          back[:, :used])
                slopes.append(slope)
            slopes += [back.sum(0), hidden.T @ error, error.sum(0)]
            step += 1
            for weight, slope, mean, square in zip(weights, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return network


def strange(texts: list[str], random: np.random.Generator) -> list[str]:
    """Counterparts of the texts in no language, each as long as its original.

    In turn: the characters in another order, random letters, random signs and digits among
    letters, and random characters of one script.
    """
    plain = [*string.ascii_lowercase, *"   "]
    signs = [*2 * (string.punctuation + string.digits), *string.ascii_letters, *"    "]
    made = []
    for k, text in enumerate(texts):
        script = [*map(chr, int(random.integers(0xA0, 0xD700)) + np.arange(80)), *" " * 14]
        made.append("".join(random.permutation([*text]) if k % 4 == 0 else
                            random.choice([plain, signs, script][k % 4 - 1], len(text))))
    return made


def train_with_doubt(excerpts: list[str], languages: list[str], lost: float = 0.001) -> ByteNetwork:
    """A network that also knows texts in no language, as ``UNDETERMINED``.

    Every fifth excerpt is held out. The chance above which a text counts as undetermined is set
    so that at most the share ``lost`` of those would, and is never below 0.9.
    """
    random = np.random.default_rng(12)
    known = [k for k in range(len(excerpts)) if k % 5] or [0]
    some = random.permutation(known)[:max(1, len(known) // len(set(languages)))]
    made = strange([excerpts[k] for k in some], random)
    network = fit([*(excerpts[k] for k in known), *made],
                  [*(languages[k] for k in known), *[UNDETERMINED] * len(made)])
    at = network.languages.index(UNDETERMINED)
    held = [network.chances(windows(text)).mean(0)[at]
            for text, name in zip(excerpts[::5], languages[::5]) if name != UNDETERMINED]
    network.doubt = max([0.9, *np.quantile(held, [1 - lost], method="higher")] if held else [0.9])
    return network


def train(labelled: DataFrame, per_language: int = 1500, excerpt: int = 1000,
          doubt: bool = False) -> ByteNetwork | None:
    """Fit on at most ``per_language`` rows of each ``lang``, one excerpt of each ``text``.

    The excerpt starts at a place set by the text's hash and has at most ``excerpt``
    characters. Rows with a null language, or a text without letters, are left out; without
    any other row there is no model (None). With ``doubt`` the network also tells texts that are
    in none of the languages.
    """
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - excerpt, F.lit(0)) + 1) + 1
    parts = (labelled.where(F.col("lang").isNotNull() & has_letters("text"))
             .select("lang", F.substring("text", place.cast("int"), F.lit(excerpt)).alias("part")))
    rows = bounded_sample(parts, "lang", "part", per_language).orderBy("lang", "part").collect()
    learn = train_with_doubt if doubt else fit
    return learn([r.part for r in rows], [r.lang for r in rows]) if rows else None


def has_letters(text: str) -> Column:
    """False for a null text."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def language(network: ByteNetwork | None, text: str = "text") -> Column:
    """``struct<lang string, score double>`` for the whole text, as the mean over its windows.

    A text that is null or has no letter, or any text without a model, is ``und`` with score 0.
    A network trained with doubt also gives ``und`` to texts in none of its languages.
    """
    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(list(_predictions(network, texts)), columns=["lang", "score"])

    if network is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    found = predict(text)
    known = has_letters(text)
    return F.struct(F.when(known, found["lang"]).otherwise(UNDETERMINED).alias("lang"),
                    F.when(known, found["score"]).otherwise(0.0).alias("score"))


def _predictions(network: ByteNetwork, texts: pd.Series, at_once: int = 512) -> Iterator[tuple[str, float]]:
    """Windows of many short texts go through the network together."""
    held, count = [], 0
    unsure = [k for k, name in enumerate(network.languages) if name == UNDETERMINED]
    for at, text in enumerate(texts):
        held.append(windows(text or ""))
        count += len(held[-1])
        if count >= at_once or at == len(texts) - 1:
            chances = network.chances(np.concatenate(held))
            firsts = np.cumsum([0, *(len(w) for w in held[:-1])])
            means = np.add.reduceat(chances, firsts) / np.array([len(w) for w in held])[:, None]
            for row in means:
                row[unsure] *= row[unsure] > network.doubt
                yield network.languages[int(row.argmax())], min(1.0, float(row.max()))
            held, count = [], 0
