"""Text features: per-excerpt term counts, the TF-IDF vocabulary (exact and
from a bounded heavy-hitter summary), long-form and vector TF-IDF, and
frequent terms per label.

Excerpts are hash-partitioned by their key once; counting terms per excerpt,
the join to the (size-bounded, broadcast) vocabulary and the per-excerpt
norm then all reuse that partitioning, so only one shuffle moves text.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scopelens import config
from scopelens.functions.text import normalize_text, terms as term_array
from scopelens.operators.linear import sparse_columns


def excerpt_terms(rows: DataFrame, keys: Sequence[str] = ("split", "row_id"), text: str = "text",
                  stop_words=config.ENGLISH_STOP_WORDS, min_chars: int = config.MIN_TOKEN_CHARS,
                  normalized: bool = True) -> DataFrame:
    """(keys..., term, count): occurrences of each unigram and bigram per excerpt."""
    keys = list(keys)
    src = F.col(text) if normalized else normalize_text(F.col(text))
    exploded = (rows.repartition(*keys)
                .select(*keys, F.explode(term_array(src, stop_words, min_chars)).alias("term")))
    return exploded.groupBy(*keys, "term").agg(F.count(F.lit(1)).cast("int").alias("count"))


def fit_vocabulary(term_counts: DataFrame, n_docs, size: int = config.VOCABULARY_SIZE) -> DataFrame:
    """(term, rank, tf, df, idf): the ``size`` terms with the largest total count,
    ties to the smaller term; idf = ln((1 + n) / (1 + df)) + 1.

    ``n_docs`` is the number of excerpts (a Column scalar or a number). The
    top-``size`` selection runs as a per-partition top-k plus a merge, never
    a full sort.
    """
    stats = term_counts.groupBy("term").agg(F.sum("count").cast("long").alias("tf"),
                                            F.count(F.lit(1)).cast("long").alias("df"))
    top = stats.orderBy(F.desc("tf"), F.asc("term")).limit(size)
    n = n_docs if isinstance(n_docs, F.Column) else F.lit(n_docs)
    idf = F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("tf"), F.asc("term"))))
    return ranked.select("term", F.col("rank").cast("int"), "tf", "df", idf.alias("idf"))


def approx_vocabulary(term_counts: DataFrame, size: int = config.VOCABULARY_SIZE, tracked: int = 1 << 16) -> DataFrame:
    """(term, tf_estimate) for the ``size`` most frequent terms without counting every distinct term.

    Pass 1 merges frequent-item sketches of ``tracked`` counters, which miss no term
    with more than about 3.5 / ``tracked`` of all occurrences. Below that, terms count
    as equally rare, and one from each of some hash buckets makes up the number. Pass 2
    counts the terms found, about ``tracked`` at most. While the distinct terms fit the
    sketch, the result is exact.
    """
    occurrences = term_counts.select(F.explode(F.array_repeat(F.col("term"), F.col("count"))).alias("term"))
    named = occurrences.select(F.expr(f"approx_top_k(term, {tracked * 3 // 4}, {tracked})").alias("top")).select(
        F.explode("top.item").alias("term"))
    rare = term_counts.groupBy(F.pmod(F.xxhash64("term"), F.lit(4 * size))).agg(F.min("term").alias("term")).select("term")
    counted = (term_counts.join(F.broadcast(named.union(rare)), "term", "left_semi")
               .groupBy("term").agg(F.sum("count").cast("long").alias("tf_estimate")))
    return counted.orderBy(F.desc("tf_estimate"), F.asc("term")).limit(size)


def tfidf_long(term_counts: DataFrame, vocabulary: DataFrame, keys: Sequence[str] = ("split", "row_id")) -> DataFrame:
    """(keys..., term, weight): count x idf, L2-normalised per excerpt, over
    vocabulary terms only. The vocabulary holds at most its configured size of
    rows, so it is broadcast."""
    keys = list(keys)
    w = term_counts.join(F.broadcast(vocabulary.select("term", "idf")), "term").select(
        *keys, "term", (F.col("count") * F.col("idf")).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(*keys)))
    return w.select(*keys, "term", (F.col("raw") / norm).alias("weight"))


def tfidf_vectors(weights: DataFrame, vocabulary: DataFrame, keys: Sequence[str] = ("split", "row_id"),
                  size: int | None = None) -> DataFrame:
    """(keys..., features) sparse vectors from long-form weights; index is the
    vocabulary rank - 1. Excerpts without vocabulary terms need a left join
    from the excerpt table to get an all-zero vector (see ``with_zero_vectors``)."""
    keys = list(keys)
    width = size if size is not None else config.VOCABULARY_SIZE
    idx = weights.join(F.broadcast(vocabulary.select("term", (F.col("rank") - 1).alias("i"))), "term")
    grouped = idx.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("i", "weight"))).alias("e"))
    return grouped.select(*keys, F.transform("e", lambda s: s["i"]).alias("indices"),
                          F.transform("e", lambda s: s["weight"]).alias("values")).withColumn("size", F.lit(width))


def split_vectors(rows: DataFrame, splits: Sequence[int], text: str = "text_excerpt",
                  size: int = config.VOCABULARY_SIZE) -> DataFrame:
    """(split, row_id, fold, label, indices, values): TF-IDF of all rows under the vocabulary of each split.

    ``rows`` has (row_id, ``text``, label, fold). Split s learns its terms and their
    idf from the rows outside fold s, and holds vectors for the rows of all folds.
    """
    terms = term_array(normalize_text(F.col(text)), config.ENGLISH_STOP_WORDS, config.MIN_TOKEN_CHARS)
    seen = lambda occurrence, excerpt: lambda term: F.struct(
        term.alias("term"), F.lit(occurrence).alias("tf"), F.lit(excerpt).alias("df"))
    # Kept, as the folds and terms are read for the vocabularies and again for the vectors.
    found = rows.select("row_id", "fold", "label", terms.alias("terms")).persist()
    stats = (found.select("fold", F.explode(F.concat(F.transform("terms", seen(1, 0)),
                                                         F.transform(F.array_distinct("terms"), seen(0, 1)))).alias("seen"))
             .groupBy("fold", "seen.term").agg(F.sum("seen.tf").alias("tf"), F.sum("seen.df").alias("df")))
    split = F.explode(F.array(*map(F.lit, splits))).alias("split")
    taught = F.col("fold") != F.col("split")
    sizes = (found.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).select("fold", "n", split).where(taught)
             .groupBy("split").agg(F.sum("n").alias("n")))
    ranked = (stats.select("fold", "term", "tf", "df", split).where(taught).groupBy("split", "term")
              .agg(F.sum("tf").alias("tf"), F.sum("df").alias("df"))
              .withColumn("rank", F.row_number().over(Window.partitionBy("split").orderBy(F.desc("tf"), "term"))))
    vocabularies = {s: [] for s in splits}
    # At most ``size`` rows per split reach the driver.
    for r in ranked.where(F.col("rank") <= size).join(F.broadcast(sizes), "split").select(
            "split", "rank", "term", (F.log((1.0 + F.col("n")) / (1.0 + F.col("df"))) + 1.0).alias("idf")).collect():
        vocabularies[r.split].append((r.rank, r.term, r.idf))
    for s, vocabulary in vocabularies.items():
        vocabulary.sort()
        found = tfidf_model([t for _, t, _ in vocabulary], [idf for *_, idf in vocabulary], output_col=f"split_{s}").transform(found)
    each = F.explode(F.array(*(F.struct(F.lit(s).alias("split"), *sparse_columns(F.col(f"split_{s}"))) for s in splits)))
    return found.select("row_id", "fold", "label", each.alias("own")).select(
        "own.split", "row_id", "fold", "label", "own.indices", "own.values")


def tfidf_model(terms: list[str], idf: list[float], input_col: str = "terms", output_col: str = "features") -> PipelineModel:
    """Built-in stages that turn terms into TF-IDF vectors of length one over a given vocabulary."""
    return PipelineModel(stages=[
        CountVectorizerModel.from_vocabulary(terms or ["\u0000"], inputCol=input_col, outputCol=output_col + "_tf"),
        ElementwiseProduct(scalingVec=Vectors.dense(idf or [0.0]), inputCol=output_col + "_tf", outputCol=output_col + "_raw"),
        Normalizer(p=2.0, inputCol=output_col + "_raw", outputCol=output_col),
    ])


def top_terms_by_label(term_counts: DataFrame, k: int = 20) -> DataFrame:
    """(label, rank, term, count): the ``k`` most frequent terms of each label."""
    per = term_counts.groupBy("label", "term").agg(F.sum("count").cast("long").alias("count"))
    w = Window.partitionBy("label").orderBy(F.desc("count"), F.asc("term"))
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "label", F.col("rank").cast("int"), "term", "count")
