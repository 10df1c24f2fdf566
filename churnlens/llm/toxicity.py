"""Severity of toxic language by cumulative-link ordinal regression on the words of a text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from churnlens.llm.shared import bounded_sample

WORD = re.compile(r"[^\W_]+")
GRADES = 3  # 0 clean, 1 mild, 2 severe


def terms(text: str | None) -> set[str]:
    """The distinct words and their first four and five letters, which catch inflected forms."""
    words = set(WORD.findall((text or "").lower()))
    return words.union([w[:4] for w in words], [w[:5] for w in words])


@dataclass(frozen=True)
class SeverityModel:
    """Word weights shared by all grades, and the rising thresholds between the grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def at_least(self, text: str | None) -> np.ndarray:
        """The chance of each grade from 1 on, or worse."""
        score = sum(self.weights[t] for t in self.weights.keys() & terms(text))
        return _sigmoid(score - np.array(self.thresholds))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> SeverityModel:
    """Fit on at most ``per_class`` toxic and as many clean labelled documents.

    The sample is the same for the same ids. Rows without a label, an id or a text are left
    out; of repeated labels the highest counts. Toxic documents are graded by how many of the
    words that set the toxic ones apart they hold: mild up to the median, severe above it.
    Without labelled documents of both kinds the model finds nothing toxic.
    """
    labelled = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
                .agg((F.max("toxic") > 0).alias("toxic")))
    chosen = bounded_sample(labelled, "toxic", "doc_id", per_class)
    # At most 2 x per_class rows.
    sample = (docs.select("doc_id", "text").where("text IS NOT NULL")
              .join(F.broadcast(chosen), "doc_id").select("toxic", "text").collect())
    # Numbers in place of the terms take a few kilobytes a text, sets of strings a hundred.
    numbers: dict[str, int] = {}
    texts = [np.array([numbers.setdefault(t, len(numbers)) for t in terms(row.text)], np.int32) for row in sample]
    return fit(texts, list(numbers), np.array([row.toxic for row in sample], bool))


def fit(texts: list[np.ndarray], names: list[str], toxic: np.ndarray, steps: int = 300, rate: float = 0.05,
        penalty: float = 3e-4) -> SeverityModel:
    """Weights and thresholds that make the grades likeliest, by gradient descent with Adam.

    A text is given by the places in ``names`` of its distinct terms.
    """
    if not toxic.any() or toxic.all():
        return SeverityModel({}, (40.0,) * (GRADES - 1))
    found = sorted(_telling(texts, len(names), toxic), key=names.__getitem__)
    telling = [names[t] for t in found]
    place = np.full(len(names), -1)
    place[found] = np.arange(len(found))
    held = [np.sort(at[at >= 0]) for at in (place[doc] for doc in texts)]
    marks = np.array([len(x) for x in held])
    grade = toxic.astype(int) + (toxic & (marks > np.median(marks[toxic])))
    flat = np.concatenate(held)
    row = np.repeat(np.arange(len(texts)), marks)

    # The word weights, the first threshold, and the logarithms of the gaps to the next ones.
    values = np.zeros(len(telling) + GRADES - 1)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, gaps = values[:len(telling)], np.exp(values[len(telling) + 1:])
        limits = values[len(telling)] + np.concatenate(([0.0], np.cumsum(gaps)))
        bounds = np.concatenate(([-np.inf], limits, [np.inf]))
        score = np.bincount(row, weights[flat], len(texts))
        lower, upper = _sigmoid(bounds[grade] - score), _sigmoid(bounds[grade + 1] - score)
        chance = np.maximum(upper - lower, 1e-9)
        # Slopes of the negative log likelihood of each grade, log(upper - lower).
        by_score = 1 - upper - lower
        by_limit = (np.bincount(grade, lower * (1 - lower) / chance, GRADES)[1:]
                    - np.bincount(grade, upper * (1 - upper) / chance, GRADES)[:-1])
        by_gap = np.cumsum(by_limit[::-1])[::-1]
        slope = np.concatenate((np.bincount(flat, by_score[row], len(telling)),
                                by_gap[:1], by_gap[1:] * gaps)) / len(texts)
        slope[:len(telling)] += penalty * weights
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope ** 2 - square)
        values -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    limits = values[len(telling)] + np.concatenate(([0.0], np.cumsum(np.exp(values[len(telling) + 1:]))))
    return SeverityModel(dict(zip(telling, values.tolist())), tuple(limits.tolist()))


def _telling(texts: list[np.ndarray], terms: int, toxic: np.ndarray, odds: float = 5.0,
             evidence: float = 25.0) -> list[int]:
    """Terms that toxic texts hold far more often, by a likelihood-ratio test against chance."""
    clean, bad = (np.bincount(np.concatenate([doc for doc, x in zip(texts, toxic) if x == kind]), minlength=terms)
                  .tolist() for kind in (False, True))
    bad_texts, clean_texts = int(toxic.sum()), int((~toxic).sum())
    share = bad_texts / (bad_texts + clean_texts)
    found = []
    for term, (a, b) in enumerate(zip(bad, clean)):
        if not a or a * clean_texts < odds * b * bad_texts:
            continue
        ratio = a * np.log(a / ((a + b) * share)) + (b * np.log(b / ((a + b) * (1 - share))) if b else 0.0)
        if 2 * ratio >= evidence:
            found.append(term)
    return found


def severity(model: SeverityModel, text: str = "text") -> Column:
    """``struct<expected double, toxic double>``: the expected grade and the chance of any toxicity.

    A null or empty text is scored as one without telling words.
    """
    @F.pandas_udf("expected double, toxic double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            chances = np.array([model.at_least(t) for t in texts]).reshape(len(texts), -1)
            yield pd.DataFrame({"expected": chances.sum(1), "toxic": chances[:, 0]})

    return score(text)
