"""Persistable ``pyspark.ml`` stages for the disclosure classifiers.

* ``ExcerptTerms`` - normalised unigram and bigram terms of an excerpt.
* ``TfidfFeaturizer`` - fits the top-``size`` training vocabulary and its
  smoothed idf (``ln((1 + n) / (1 + df)) + 1``) with Spark aggregates and
  returns built-in stages: count vector, idf scaling, L2 normalisation.
* ``BalancedLinear`` - logistic regression or linear SVM with balanced class
  weights computed on the rows being fitted. It minimises
  ``0.5 |w|^2 + C * sum(weight * loss)`` and returns a ``LinearModel``.
"""

from __future__ import annotations

from pyspark import keyword_only
import numpy as np
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopelens import config
from scopelens.functions.text import normalize_text, terms as term_array
from scopelens.operators.features import fit_vocabulary, tfidf_model
from scopelens.operators.linear import Fit, fit_linear, sparse_columns


class ExcerptTerms(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Array of unigram and bigram terms of the normalised input text (a null
    text reads as the word 'nan'), stop words removed before bigrams."""

    minChars = Param(Params._dummy(), "minChars", "shortest token kept", TypeConverters.toInt)
    stopWords = Param(Params._dummy(), "stopWords", "tokens removed", TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol="text_excerpt", outputCol="terms", minChars=config.MIN_TOKEN_CHARS,
                 stopWords=list(config.ENGLISH_STOP_WORDS)):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(inputCol="text_excerpt", outputCol="terms", minChars=config.MIN_TOKEN_CHARS,
                         stopWords=list(config.ENGLISH_STOP_WORDS))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text = normalize_text(F.col(self.getInputCol()))
        return dataset.withColumn(self.getOutputCol(), term_array(
            text, self.getOrDefault(self.stopWords), self.getOrDefault(self.minChars)))


class TfidfFeaturizer(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fits vocabulary and idf on a terms column; the model is a
    ``PipelineModel`` of built-in feature stages."""

    size = Param(Params._dummy(), "size", "vocabulary size", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol="terms", outputCol="features", size=config.VOCABULARY_SIZE):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(inputCol="terms", outputCol="features", size=config.VOCABULARY_SIZE)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        col = self.getInputCol()
        rows = dataset.select(F.monotonically_increasing_id().alias("_doc"), col)
        n = rows.count()
        counts = (rows.select("_doc", F.explode(col).alias("term"))
                  .groupBy("_doc", "term").agg(F.count(F.lit(1)).alias("count")))
        # At most ``size`` rows reach the driver.
        vocabulary = fit_vocabulary(counts, n, self.getOrDefault(self.size)).orderBy("rank").collect()
        return tfidf_model([r.term for r in vocabulary], [r.idf for r in vocabulary], col, self.getOutputCol())


class LinearModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``margin``, ``probability`` of label 1 (null for SVMs) and ``prediction`` to rows with ``features``."""

    family = Param(Params._dummy(), "family", "'logistic' or 'svm'", TypeConverters.toString)
    weights = Param(Params._dummy(), "weights", "one weight per feature", TypeConverters.toListFloat)
    offset = Param(Params._dummy(), "offset", "intercept", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, family="logistic", weights=None, offset=0.0):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    @property
    def coefficients(self) -> DenseVector:
        return Vectors.dense(self.getOrDefault(self.weights))

    @property
    def intercept(self) -> float:
        return self.getOrDefault(self.offset)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        products = F.zip_with(vector_to_array("features"), F.lit(np.array(self.getOrDefault(self.weights))),
                              lambda x, w: x * w)
        chance = 1 / (1 + F.exp(-F.col("margin"))) if self.getOrDefault(self.family) == "logistic" else F.lit(None)
        return (dataset.withColumn("margin", F.aggregate(products, F.lit(self.intercept), lambda total, x: total + x))
                .withColumn("probability", chance.cast("double"))
                .withColumn("prediction", (F.col("margin") > 0).cast("double")))


class BalancedLinear(Estimator, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    """Class-balanced linear classifier on a ``features`` column."""

    family = Param(Params._dummy(), "family", "'logistic' or 'svm'", TypeConverters.toString)
    C = Param(Params._dummy(), "C", "inverse regularisation strength", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, family="logistic", C=1.0, labelCol="label"):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(family="logistic", C=1.0, labelCol="label")

    def _fit(self, dataset: DataFrame) -> LinearModel:
        fit = Fit(0, self.getOrDefault(self.family), self.getOrDefault(self.C))
        size = dataset.select(F.size(vector_to_array("features"))).first()
        rows = dataset.select(F.lit(0).alias("split"), F.col(self.getLabelCol()).alias("label"), *sparse_columns(F.col("features")))
        found = fit_linear(rows, [fit], size[0] if size else 1)[fit]
        return LinearModel(family=fit.family, weights=found[:-1].tolist(), offset=float(found[-1]))


def text_features(text_col: str = "text_excerpt", size: int = config.VOCABULARY_SIZE,
                  min_chars: int = config.MIN_TOKEN_CHARS) -> Pipeline:
    """terms -> TF-IDF."""
    return Pipeline(stages=[ExcerptTerms(inputCol=text_col, outputCol="terms", minChars=min_chars),
                            TfidfFeaturizer(inputCol="terms", outputCol="features", size=size)])


def text_pipeline(family: str = "logistic", C: float = 1.0, text_col: str = "text_excerpt",
                  size: int = config.VOCABULARY_SIZE, min_chars: int = config.MIN_TOKEN_CHARS) -> Pipeline:
    """terms -> TF-IDF -> balanced linear model, as one estimator."""
    return Pipeline(stages=[*text_features(text_col, size, min_chars).getStages(), BalancedLinear(family=family, C=C)])
