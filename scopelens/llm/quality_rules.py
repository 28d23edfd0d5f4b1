"""Quality rules: fixed text statistics, then a calibrated n-gram classifier.

The classifier is a logistic regression over hashed word and character n-grams,
trained on labelled rows. Its probability is calibrated on rows that it did not
see and held against a fixed threshold.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from scopelens.llm.arrow import map_rows
from scopelens.llm.learning import (HASH_BITS, SAMPLE_ROWS, dot, fit_calibration, folds, hashed_ngrams, labelled_sample,
                                    sigmoid)
from scopelens.llm.tokens import SPACE, span_hashes, text_bytes, windows, word_spans

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MIN_PROBABILITY = 0.3
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))


class TextStats(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def text_stats(text: str | None) -> TextStats:
    """Counts over a whole text; a null text has none of anything.

    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` the words in eight-word windows that occur twice or more.
    """
    data = text_bytes(text)
    starts, ends = word_spans(data)
    if not len(starts):
        return TextStats(0, 0, 0, 0, 0)
    breaks = np.flatnonzero(data == 10)
    line_starts, line_ends = np.append(0, breaks + 1), np.append(breaks, len(data))
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    lines = span_hashes(data, line_starts[filled], line_ends[filled])
    runs = windows(span_hashes(data, starts, ends), REPEAT_WINDOW)
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[which] > 1)
    covered = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + REPEAT_WINDOW, -1)
    return TextStats(len(starts), int((~SPACE[data] & ((data & 0xC0) != 0x80)).sum()), int(SYMBOLS[data].sum()),
                     len(lines) - len(np.unique(lines)), int((np.cumsum(covered) > 0).sum()))


def base_failed(stats: TextStats) -> bool:
    return stats.n_words < MIN_WORDS or 100 * stats.n_repeat_words > MAX_REPEATED_PERCENT * stats.n_words


def counted_ngrams(text: str | None) -> np.ndarray:
    """The distinct buckets of a text's n-grams, then how often each occurs."""
    return np.concatenate(np.unique(hashed_ngrams(text), return_counts=True))


def _weighted(counted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets and their damped counts, scaled to length one."""
    buckets, counts = np.split(counted, 2)
    values = np.log1p(counts)
    return buckets, values / max(np.sqrt((values ** 2).sum()), 1e-12)


class QualityModel(NamedTuple):
    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, text: str | None) -> float:
        buckets, values = _weighted(counted_ngrams(text))
        return float(sigmoid(self.slope * dot(self.weights[buckets], values) + self.shift))


def fit_logistic(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int,
                 epochs: int = 12, rate: float = 0.5, decay: float = 1e-6) -> np.ndarray:
    """Weights by stochastic gradient steps scaled per weight. Classes count alike."""
    weights, past = np.zeros(size), np.full(size, 1e-8)
    share = max(labels.mean(), 1e-9) if len(labels) else 1
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            buckets, values = rows[i]
            error = (sigmoid(dot(weights[buckets], values)) - labels[i]) * (0.5 / share if labels[i] else 0.5 / max(1 - share, 1e-9))
            step = error * values + decay * weights[buckets]
            past[buckets] += step ** 2
            weights[buckets] -= rate * step / np.sqrt(past[buckets])
    return weights


def fit_quality_model(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Train on two thirds of at most ``rows`` labelled documents and calibrate on
    the rest. Without labelled rows every text gets probability one half."""
    grams, y = labelled_sample(documents, labels, "quality", counted_ngrams, rows)
    if not len(y):
        return QualityModel(np.zeros(1 << HASH_BITS, dtype=np.float32), 0.0, 0.0)
    features, held = [_weighted(g) for g in grams], folds(len(y)) == 0
    weights = fit_logistic([f for f, h in zip(features, held) if not h], y[~held], 1 << HASH_BITS)
    margins = np.array([dot(weights[b], v) for (b, v), h in zip(features, held) if h])
    return QualityModel(weights.astype(np.float32), *fit_calibration(margins, y[held]))


def apply_quality_rules(documents: DataFrame, labels: DataFrame, threshold: float = MIN_PROBABILITY) -> DataFrame:
    """Statistics, probability and verdict for every document.

    Texts under 20 words, or with over 30 percent of their words in repeated
    windows, fail; the others are kept from probability ``threshold`` on. Null and
    empty texts have no words and fail. Repeated rows are judged each.
    """
    model = documents.sparkSession.sparkContext.broadcast(tuple(fit_quality_model(documents, labels)))

    def make():
        own = QualityModel(*model.value)

        def judge(doc_id, text):
            stats = text_stats(text)
            failed, p = base_failed(stats), own.probability(text)
            yield doc_id, *stats, failed, not failed and p >= threshold, p
        return judge

    return map_rows(documents.select("doc_id", "text"), make,
                    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                    "n_repeat_words long, base_failed boolean, kept boolean, probability double")
