"""Dense-vector stages: PCA fitted on the training split, and a small
feed-forward network trained epoch by epoch with early stopping on
validation loss.

The network has the shape of Spark's ``MultilayerPerceptronClassifier``
(sigmoid hidden layer, softmax output) and ends up as one, so it is saved,
loaded and applied like any other model. Training takes Adam steps over
shuffled mini-batches. Large training sets are dealt to several workers,
whose weights are averaged after every epoch.
"""

from __future__ import annotations

import math
import os
from typing import Callable

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopelens.operators.sampling import draw_key

EPS = 1e-15
LAYERS = (15, 64, 2)
#: Rows that one worker goes through in an epoch, about.
WORKER_ROWS = 8192


def fit_pca(train: DataFrame, k: int = 15, vector_col: str = "embedding") -> PipelineModel:
    """Centre on the training mean (no scaling) and project on the ``k``
    leading principal components. Only a d x d covariance reaches the driver."""
    vec = train.select(array_to_vector(F.col(vector_col)).alias("_v"))
    return Pipeline(stages=[
        StandardScaler(withMean=True, withStd=False, inputCol="_v", outputCol="_centred"),
        PCA(k=k, inputCol="_centred", outputCol="components"),
    ]).fit(vec)


def apply_pca(model: PipelineModel, rows: DataFrame, vector_col: str = "embedding") -> DataFrame:
    out = model.transform(rows.withColumn("_v", array_to_vector(F.col(vector_col))))
    return out.withColumn("components", vector_to_array("components")).drop("_v", "_centred")


def with_components(pca: PipelineModel, net: MultilayerPerceptronClassificationModel) -> PipelineModel:
    """One model from stored vectors to predictions, to save and to use with ``predict_vectors``."""
    return PipelineModel(stages=[pca, net.copy().setFeaturesCol("components")])


def predict_vectors(model: PipelineModel, rows: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """``rows`` with the prediction and probabilities of a model from ``with_components``."""
    out = model.transform(rows.withColumn("_v", array_to_vector(F.col(vector_col))))
    return out.drop("_v", "_centred", "components", "rawPrediction")


def network(layers=LAYERS, max_iter: int = 100, seed: int = 42, initial=None, block_size: int = 16):
    mlp = MultilayerPerceptronClassifier(layers=list(layers), maxIter=max_iter, seed=seed, blockSize=block_size,
                                         featuresCol="features", labelCol="_y", tol=1e-9)
    if initial is not None:
        mlp.setInitialWeights(initial)
    return mlp


def as_features(rows: DataFrame, col: str = "components", label: str = "label") -> DataFrame:
    return rows.withColumn("features", array_to_vector(F.col(col))).withColumn("_y", F.col(label).cast("double"))


def with_weights(spark, weights: np.ndarray, layers=LAYERS) -> MultilayerPerceptronClassificationModel:
    """A network with the given weights: a fit that starts there and takes no step."""
    rows = spark.createDataFrame([(Vectors.dense([0.0] * layers[0]), float(y)) for y in range(layers[-1])],
                                 ["features", "_y"])
    return network(layers, max_iter=0, initial=Vectors.dense(weights)).fit(rows)


def first_weights(layers=LAYERS, seed: int = 42) -> np.ndarray:
    """Small random weights per layer, zero offsets."""
    rng = np.random.default_rng(seed)
    return np.concatenate([part for a, b in zip(layers, layers[1:])
                           for part in (rng.normal(0, math.sqrt(2 / (a + b)), a * b), np.zeros(b))])


def loss_and_gradient(weights: np.ndarray, layers, x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean cross-entropy of a batch and its gradient.

    Each layer's weights are an (outputs x inputs) matrix stored by columns, then its offsets.
    """
    parts, at = [], 0
    for a, b in zip(layers, layers[1:]):
        parts.append((weights[at:at + a * b].reshape(a, b), weights[at + a * b:at + a * b + b]))
        at += a * b + b
    outputs = [x]
    for matrix, offset in parts[:-1]:
        outputs.append(1 / (1 + np.exp(-np.clip(outputs[-1] @ matrix + offset, -500, 500))))
    scores = outputs[-1] @ parts[-1][0] + parts[-1][1]
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    chances = scores / scores.sum(axis=1, keepdims=True)
    picked = np.arange(len(y)), y
    loss = float(-np.log(np.maximum(chances[picked], EPS)).mean())
    error, gradient = chances.copy(), []
    error[picked] -= 1
    error /= len(y)
    for (matrix, _), output in zip(reversed(parts), reversed(outputs)):
        gradient = [(output.T @ error).ravel(), error.sum(axis=0)] + gradient
        error = error @ matrix.T * output * (1 - output)
    return loss, np.concatenate(gradient)


def _epoch(rows: DataFrame, key: str, shuffle: int, batch_size: int, workers: int,
           start: Callable[[], tuple[Callable, Callable]]) -> np.ndarray:
    """Every worker gets its own ``step, result = start()`` and passes its shuffled rows to ``step``
    batch by batch. Returns the mean over workers of (sum of the steps' values, number of steps, ``result()``)."""
    def work(pdf: pd.DataFrame) -> pd.DataFrame:
        step, result = start()
        pdf = pdf.sort_values(["order", "id"])
        x, y = np.stack(pdf["components"].to_numpy()).astype(np.float64), pdf["label"].to_numpy(dtype=np.int64)
        values = [step(x[i:i + batch_size], y[i:i + batch_size]) for i in range(0, len(y), batch_size)]
        return pd.DataFrame({"state": [np.concatenate([[sum(values), len(values)], result()])]})

    dealt = rows.select(F.col(key).alias("id"), "components", "label", draw_key(shuffle, F.col(key)).alias("order"))
    states = dealt.groupBy(F.pmod(F.col("order"), F.lit(workers))).applyInPandas(work, "state array<double>")
    # One number per position of the state reaches the driver, however many workers there are.
    means = states.select(F.posexplode("state")).groupBy("pos").agg(F.avg("col")).collect()
    return np.array([value for _, value in sorted(means)])


def batch_loss(rows: DataFrame, key: str, weights: np.ndarray, layers=LAYERS, batch_size: int = 16, seed: int = 42,
               workers: int = 1) -> float:
    """Mean over batches of the batch-mean cross-entropy of rows with ``components`` and ``label``."""
    total, batches = _epoch(rows, key, seed, batch_size, workers, lambda: (
        lambda x, y: loss_and_gradient(weights, layers, x, y)[0], lambda: np.zeros(0)))
    return float(total / batches)


def train_epoch(rows: DataFrame, key: str, state: np.ndarray, layers=LAYERS, batch_size: int = 16, shuffle: int = 0,
                rate: float = 0.01, decay: float = 1e-4, workers: int = 1) -> tuple[float, np.ndarray]:
    """Mean batch loss of one epoch of Adam steps, and the state after it: the number of steps,
    the weights and the running means of gradients and of their squares."""
    def start():
        taken, size = state[:1].copy(), (len(state) - 1) // 3
        weights, mean, square = (state[1 + i * size:1 + (i + 1) * size].copy() for i in range(3))

        def step(x, y):
            loss, gradient = loss_and_gradient(weights, layers, x, y)
            gradient += decay * weights
            taken[0] += 1
            mean[:] = 0.9 * mean + 0.1 * gradient
            square[:] = 0.999 * square + 0.001 * gradient ** 2
            weights[:] -= rate * mean / (1 - 0.9 ** taken[0]) / (np.sqrt(square / (1 - 0.999 ** taken[0])) + 1e-8)
            return loss

        return step, lambda: np.concatenate([taken, weights, mean, square])

    total, batches, *after = _epoch(rows, key, shuffle, batch_size, workers, start)
    return float(total / batches), np.array(after)


def train_with_early_stopping(train: DataFrame, validation: DataFrame, key: str, work_dir: str, layers=LAYERS,
                              epochs: int = 20, patience: int = 3, seed: int = 42, batch_size: int = 16,
                              rate: float = 0.01, worker_rows: int = WORKER_ROWS):
    """(model, history): history rows are (epoch, train_loss, val_loss, kept).

    Stops after ``patience`` epochs in a row without a strictly lower validation
    loss than the best so far. The best epoch's model is written under
    ``work_dir`` and read back, so the returned model is the stored one.
    """
    tr, va = train.select(key, "components", "label").persist(), validation.select(key, "components", "label").persist()
    workers, judges = (max(1, math.ceil(df.count() / worker_rows)) for df in (tr, va))
    weights = first_weights(layers, seed)
    state = np.concatenate([[0], weights, np.zeros(2 * len(weights))])
    best_loss, best_epoch, best, history = math.inf, 0, weights, []
    for epoch in range(1, epochs + 1):
        train_loss, state = train_epoch(tr, key, state, layers, batch_size, seed + epoch, rate, workers=workers)
        weights = state[1:1 + len(weights)]
        val_loss = batch_loss(va, key, weights, layers, batch_size, seed, judges)
        history.append((epoch, train_loss, val_loss))
        if val_loss < best_loss:
            best_loss, best_epoch, best = val_loss, epoch, weights
        elif epoch - best_epoch >= patience:
            break
    tr.unpersist()
    va.unpersist()
    best_path = os.path.join(work_dir, "best_network")
    with_weights(train.sparkSession, best, layers).write().overwrite().save(best_path)
    return MultilayerPerceptronClassificationModel.load(best_path), [(*row, row[0] == best_epoch) for row in history]
