"""Quality classifier: a naive Bayes support vector machine.

Each n-gram that a text holds counts by the log ratio of its rates in good and
bad training texts. A linear hinge-loss model over these values is fitted by
dual coordinate descent, and its margin is calibrated to a score from 0 to 1.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopelens.llm.arrow import keep_rows, map_rows
from scopelens.llm.learning import (HASH_BITS, SAMPLE_ROWS, dot, fit_calibration, folds, hashed_ngrams, labelled_sample,
                                    sigmoid)

THRESHOLD = 0.3
HELD_OUT_FOLDS = 5


def indicators(text: str | None) -> np.ndarray:
    """The distinct n-gram buckets of a text."""
    present = np.zeros(1 << HASH_BITS, dtype=bool)
    present[hashed_ngrams(text)] = True
    return np.flatnonzero(present)


class BayesSvm(NamedTuple):
    weights: np.ndarray
    slope: float
    shift: float

    def score(self, text: str | None) -> float:
        return float(sigmoid(self.slope * margin(self.weights, indicators(text)) + self.shift))


def margin(weights: np.ndarray, present: np.ndarray) -> float:
    """The weights of a text's n-grams, scaled so that long texts do not count more."""
    return float(weights[present].sum() / np.sqrt(max(len(present), 1)))


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, size: int, smoothing: float = 1.0) -> np.ndarray:
    """Per n-gram: the log of its share in good texts over its share in bad ones."""
    counts = [np.full(size, smoothing) for _ in range(2)]
    for present, y in zip(rows, labels):
        counts[int(y > 0)][present] += 1
    bad, good = counts
    return np.log(good / good.sum()) - np.log(bad / bad.sum())


def fit_hinge(rows: list[np.ndarray], values: np.ndarray, labels: np.ndarray, cost: float = 1.0,
              epochs: int = 20) -> np.ndarray:
    """Minimise |w|^2 / 2 + sum of cost * hinge losses, one dual variable at a time.

    Row i has the value ``values[k]`` at each of its n-grams k, over the root of
    their number. Costs are weighted so that both classes count alike.
    """
    sign = np.where(labels > 0, 1.0, -1.0)
    share = np.clip(labels.mean(), 1e-9, 1 - 1e-9)
    upper = cost * np.where(labels > 0, 0.5 / share, 0.5 / (1 - share))
    weights, dual = np.zeros(len(values)), np.zeros(len(rows))
    scale = [1 / np.sqrt(max(len(r), 1)) for r in rows]
    square = [max((values[r] ** 2).sum() * s * s, 1e-12) for r, s in zip(rows, scale)]
    order = np.random.default_rng(0)
    for _ in range(epochs):
        moved = 0.0
        for i in order.permutation(len(rows)):
            r = rows[i]
            x = values[r] * scale[i]
            new = min(max(dual[i] - (sign[i] * dot(weights[r], x) - 1) / square[i], 0.0), upper[i])
            if new != dual[i]:
                weights[r] += (new - dual[i]) * sign[i] * x
                moved = max(moved, abs(new - dual[i]) * square[i])
                dual[i] = new
        if moved < 1e-4:
            break
    return weights


def fit(rows: list[np.ndarray], labels: np.ndarray) -> BayesSvm:
    """Fit on two thirds of the rows and calibrate on the rest. With labels of one
    class only, every text gets the smoothed share of that class."""
    size = 1 << HASH_BITS
    if len(set(labels.tolist())) < 2:
        return BayesSvm(np.zeros(size, dtype=np.float32), *fit_calibration(np.zeros(len(labels)), labels))
    held = folds(len(labels)) == 0
    train, y = [r for r, h in zip(rows, held) if not h], labels[~held]
    ratios = log_count_ratios(train, y, size)
    weights = fit_hinge(train, ratios, y) * ratios
    margins = np.array([margin(weights, r) for r, h in zip(rows, held) if h])
    return BayesSvm(weights.astype(np.float32), *fit_calibration(margins, labels[held]))


def held_out(doc_id="doc_id"):
    """Rows never learnt from: a fifth of all, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def train(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> BayesSvm:
    """Learn ``labels.quality`` from at most ``rows`` labelled rows outside the held-out fifth."""
    return fit(*labelled_sample(documents, labels, "quality", indicators, rows, ~held_out()))


def score_documents(documents: DataFrame, model: BayesSvm, threshold: float = THRESHOLD) -> DataFrame:
    """Score, prediction and fold of every document, null and empty texts included."""
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def make():
        own = BayesSvm(*shared.value)

        def judge(doc_id, text):
            score = own.score(text)
            yield doc_id, score, int(score >= threshold)
        return judge

    return (map_rows(documents.select("doc_id", "text"), make, "doc_id long, score double, predicted int")
            .select("doc_id", held_out().alias("held_out"), "score", "predicted"))


def accepted(documents: DataFrame, model: BayesSvm, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` without those that score below ``threshold``."""
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def make():
        own = BayesSvm(*shared.value)
        return lambda text: own.score(text) >= threshold

    return keep_rows(documents, "text", make)
