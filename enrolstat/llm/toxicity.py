"""Toxicity as an ordered grade, by cumulative-link regression on words.

The model gives each text one severity, the sum of the weights of the words
and word beginnings in it (which catch inflected forms), and sets a rising
threshold between each grade and the next.  All grades share the word weights, so the rare high grades learn from the common low ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolstat.llm.texthash import NOT_ALPHANUMERIC, byte_slices, word_beginnings, words

BEGINNINGS = range(4, 8)


@dataclass
class SeverityModel:
    """Sorted word hashes with their weights, and the thresholds between grades."""
    vocabulary: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, severity: np.ndarray) -> np.ndarray:
        """Mean grade: the sum of the chances to pass each threshold."""
        return _logistic(severity[:, None] - self.thresholds).sum(1)


def _features(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and word beginnings of a slice of texts, and the row
    that each is in."""
    hashes, starts, at = words(data, rows, NOT_ALPHANUMERIC)
    of = np.repeat(np.arange(len(rows) - 1), np.diff(at))
    begun = list(word_beginnings(data, rows, starts, BEGINNINGS, NOT_ALPHANUMERIC))
    return (np.concatenate([hashes, *(h for _, h in begun)]),
            np.concatenate([of, *(of[which] for which, _ in begun)]))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_ordinal(rows: np.ndarray, features: np.ndarray, grades: np.ndarray, size: int,
                penalty: float = 1e-4, steps: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that make the grades likeliest.

    ``rows`` and ``features`` list the features (below ``size``) that each text
    has; ``grades`` count from 0.  Accelerated gradient steps with a squared
    penalty on the weights.
    """
    n, top = len(grades), int(grades.max())
    above = np.array([(grades > k).mean() for k in range(top)])
    start = np.log((1 - above) / np.maximum(above, 0.5 / n))
    w = np.concatenate([np.zeros(size), start])
    ahead = w
    rate = 2.0 / (1 + np.bincount(rows, minlength=n).mean())
    for k in range(steps):
        cuts = np.concatenate([[-np.inf], ahead[size:], [np.inf]])
        severity = np.bincount(rows, ahead[features], n)
        low, high = _logistic(cuts[grades] - severity), _logistic(cuts[grades + 1] - severity)
        low[grades == 0], high[grades == top] = 0, 1
        chance = np.maximum(high - low, 1e-9)
        pull = np.bincount(features, (low + high - 1)[rows], size) / n - penalty * ahead[:size]
        shift = np.array([(high * (1 - high) / chance)[grades == t].sum()
                          - (low * (1 - low) / chance)[grades == t + 1].sum() for t in range(top)]) / n
        new = ahead + rate * np.concatenate([pull, shift])
        new[size:] = np.maximum.accumulate(new[size:])
        ahead, w = new + k / (k + 3) * (new - w), new
    return w[:size], w[size:]


def fit_severity_model(labelled: DataFrame, evidence: float = 20.0, min_texts: int = 5) -> SeverityModel:
    """Learn from ``labelled`` (text, grade), whole grades from 0 upwards.

    The fit runs on the driver over the distinct words of every given text, so
    pass a bounded sample.  Of the words in at least ``min_texts`` texts, those that
    go with the grade become features: their texts' mean grade is further from that
    of all than chance would bring, by a squared deviation of ``evidence``.  Rows
    without a text or grade are left out; with no grade above 0 left, every
    text is graded 0.
    """
    def describe(batches):
        for batch in batches:
            found = []
            for _, data, rows in byte_slices(batch["text"]):
                hashes, of = _features(data, rows)
                order = np.argsort(of, kind="stable")
                at = np.searchsorted(of[order], np.arange(len(rows)))
                found += [np.unique(hashes[order[a:b]]).tobytes() for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([batch["grade"], pa.array(found, pa.binary())], ["grade", "words"])

    sample = (labelled.select("text", F.col("grade").cast("int").alias("grade"))
              .where("text IS NOT NULL AND grade >= 0")
              .mapInArrow(describe, "grade int, words binary").toArrow())
    grades = np.array(sample["grade"].to_pylist(), np.int64)
    if not grades.any():
        return SeverityModel(np.zeros(1, np.uint64), np.zeros(1), np.array([30.0]))
    texts = [np.frombuffer(w, np.uint64) for w in sample["words"].to_pylist()]
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    vocabulary, features = np.unique(np.concatenate(texts), return_inverse=True)
    spread = np.bincount(features)
    lift = np.bincount(features, (grades - grades.mean())[rows])
    chosen = np.flatnonzero((spread >= min_texts) & (lift ** 2 >= evidence * spread * grades.var()))
    if not len(chosen):
        chosen = np.zeros(1, np.int64)
    place = np.full(len(vocabulary), -1)
    place[chosen] = np.arange(len(chosen))
    own = place[features] >= 0
    weights, thresholds = fit_ordinal(rows[own], place[features[own]], grades, len(chosen))
    return SeverityModel(vocabulary[chosen], weights, thresholds)


def expected_severity(text: Column, model: SeverityModel) -> Column:
    """Expected grade of each whole text; a null or empty text has no words and
    gets the grade that the thresholds alone give."""
    @F.arrow_udf("double")
    def severity(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for row, data, rows in byte_slices(texts):
            hashes, of = _features(data, rows)
            place = np.minimum(np.searchsorted(model.vocabulary, hashes), len(model.vocabulary) - 1)
            hits = np.flatnonzero(model.vocabulary[place] == hashes)
            seen = np.unique(of[hits] * len(model.vocabulary) + place[hits])
            of, feature = np.divmod(seen, len(model.vocabulary))
            out[row:row + len(rows) - 1] = np.bincount(of, model.weights[feature], len(rows) - 1)
        return pa.array(model.expected(out))

    return severity(text)
