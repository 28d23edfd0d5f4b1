"""What the text classifiers share: labelled samples, hashed n-grams, calibration."""

from __future__ import annotations

from typing import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scopelens.llm.arrow import map_rows
from scopelens.llm.tokens import SPACE, mix, span_hashes, text_bytes, windows, word_spans

#: Labelled rows that a classifier learns from, at most.
SAMPLE_ROWS = 3000
HASH_BITS = 18


def hashed_ngrams(text: str | None, bits: int = HASH_BITS, longest: int = 3) -> np.ndarray:
    """Buckets of a text's word n-grams (1 and 2) and character n-grams (2 to
    ``longest``), repeats included.

    A word equal to the one before it counts as a repeat mark, so that repetition
    looks alike whatever word it repeats. Texts without words give no buckets.
    """
    data = text_bytes(text)
    words = span_hashes(data, *word_spans(data))
    if not len(words):
        return np.zeros(0, dtype=np.int64)
    words[1:][words[1:] == words[:-1]] = 1
    letters = np.where(SPACE[data], np.uint8(32), data).astype(np.uint64)
    grams = [mix(words + np.uint64(7)), windows(words, 2)]
    grams += [windows(letters, n) ^ np.uint64(n) for n in range(2, longest + 1)]
    return (np.concatenate(grams) >> np.uint64(64 - bits)).astype(np.int64)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, features: Callable[[str | None], np.ndarray],
                    rows: int = SAMPLE_ROWS, usable: Column | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and labels of at most ``rows`` labelled documents, the first by
    a hash of their id, so the sample does not depend on partitioning."""
    chosen = (labels.where(F.col(label).isNotNull()).where(F.lit(True) if usable is None else usable)
              .select("doc_id", label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", label)
    found = map_rows(texts, lambda: lambda doc_id, text, y: [(doc_id, features(text).astype("<i4").tobytes(), y)],
                     "doc_id long, features binary, y int").collect()
    found.sort(key=lambda r: r["doc_id"])
    return ([np.frombuffer(r["features"], dtype="<i4") for r in found],
            np.array([r["y"] for r in found], dtype=np.float64))


def folds(n: int, k: int = 3) -> np.ndarray:
    return np.arange(n) % k


def fit_calibration(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift that turn margins into probabilities (Platt's method, by
    Newton steps on smoothed targets). With one class the share of labels decides."""
    positive, negative = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    a, b = 0.0, float(np.log((positive + 1) / (negative + 1)))
    for _ in range(steps):
        p = sigmoid(a * margins + b)
        w = np.maximum(p * (1 - p), 1e-9)
        g = np.array([(margins * (p - target)).sum() + 1e-3 * a, (p - target).sum()])
        h = np.array([[(w * margins ** 2).sum() + 1e-3, (w * margins).sum()],
                      [(w * margins).sum(), w.sum() + 1e-9]])
        step = np.clip(np.linalg.solve(h, g), -5, 5)
        a, b = a - step[0], b - step[1]
        if np.abs(step).max() < 1e-8:
            break
    return float(a), float(b)


def sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def dot(a: np.ndarray, b: np.ndarray) -> float:
    """The inner product, without the threads that a matrix library would start in every task."""
    return float((a * b).sum())
