"""Repeatable sampling, rebalancing and fold assignment.

Draws come from a 64-bit hash of (seed, key), so they do not depend on how
rows are partitioned. Ranking a whole class in one window would put the
class in one task; instead rows are ranked inside hash buckets and each
bucket's offset (from a small per-bucket count table) is added. Buckets are
ranges of the hash, so the order is that of the hash, whatever their number.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scopelens import config

BUCKETS = 64
# Upper bound on rows one ranking task sorts, and on buckets per group.
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 100_000


def draw_key(seed: int, *cols) -> F.Column:
    return F.xxhash64(F.lit(int(seed)), *cols)


def unit_draw(seed: int, *cols) -> F.Column:
    """Repeatable uniform value in [0, 1)."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), *cols), F.lit(1 << 32)).cast("double") / float(1 << 32)


def ranked_within(df: DataFrame, group: str, key: str, seed: int, buckets: int = BUCKETS,
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Adds ``rank`` (1-based) ordering each ``group`` by a seeded hash of ``key``,
    computed per hash bucket plus the bucket's offset.

    The bucket count grows with the largest group so that no window task
    ranks more than about ``rows_per_bucket`` rows; the offset table has one
    row per (group, bucket) and is broadcast."""
    h = draw_key(seed, F.col(key))
    tagged = df.withColumn("_h", h)
    sizes0 = tagged.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    # One row per group reaches the driver.
    largest = sizes0.agg(F.max("_n")).first()[0] or 0
    b = int(min(MAX_BUCKETS, max(buckets, math.ceil(largest / rows_per_bucket))))
    # Buckets are ranges of the hash, so the order is the same for any number of them.
    tagged = tagged.withColumn("_b", F.floor((F.col("_h") / 2.0 ** 64 + 0.5) * b))
    local = tagged.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_b").orderBy("_h", key)))
    sizes = tagged.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.sum("_n").over(Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
    joined = local.join(F.broadcast(offsets.select(group, "_b", F.coalesce("_off", F.lit(0)).alias("_off"))), [group, "_b"])
    return joined.withColumn("rank", (F.col("_off") + F.col("_r")).cast("long")).drop("_h", "_b", "_r", "_off")


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def balanced_draws(df: DataFrame, key: str = "row_id", label: str = "label", labels=(0, 1),
                   cap: int = config.CLASS_CAP, seed: int = 42) -> DataFrame:
    """(label, draw, key): ``t = min(rows // 2, cap)`` draws per label.

    A class with at least ``t`` rows gives its ``t`` first rows in hash order
    (no repeats). A smaller class gives ``t`` draws with replacement: draw d
    takes the row of rank ``hash(seed, label, d) mod n + 1``. An empty class
    raises an error naming it when the plan runs.
    """
    spark = df.sparkSession
    n_all = df.count()
    t = min(n_all // 2, cap)
    # At most ``cap`` rows per class are ever needed: a literal rank bound lets
    # Spark keep only the top rows of each class per partition before shuffling.
    ranked = (df.select(key, label, draw_key(seed, F.col(key)).alias("_h"))
              .withColumn("rank", F.row_number().over(Window.partitionBy(label).orderBy("_h", key)))
              .where(F.col("rank") <= cap))
    counts = spark.createDataFrame([(int(l),) for l in labels], f"{label} int").join(class_counts(df, label), label, "left")
    counts = counts.select(label, F.when(F.col("n").isNull() | (F.col("n") == 0),
                                         F.raise_error(F.concat(F.lit("class "), F.col(label).cast("string"),
                                                                F.lit(" has no rows")))).otherwise(F.col("n")).alias("n"))
    if t == 0:
        draw_numbers = F.array().cast("array<int>")
    else:
        draw_numbers = F.sequence(F.lit(1), F.lit(t))
    # One row per (label, draw): bounded by the label list times the cap.
    plan = counts.select(label, "n", F.explode(draw_numbers).alias("draw"))
    plan = plan.withColumn(
        "rank", F.when(F.col("n") >= t, F.col("draw").cast("long"))
        .otherwise(F.pmod(draw_key(seed, F.col(label), F.col("draw")), F.col("n")) + 1))
    return plan.join(ranked.select(label, "rank", key), [label, "rank"]).select(
        F.col(label).cast("int").alias(label), F.col("draw").cast("int").alias("draw"), key)


def balanced_dataset(rows: DataFrame, key: str = "row_id", label: str = "label", seed: int = 42,
                     cap: int = config.CLASS_CAP,
                     columns=("company_name", "exchange", "year", "text_excerpt", "label", "original_filename")) -> DataFrame:
    """The balanced draws of ``balanced_draws`` with their rows, in a seeded
    random order (a hash of seed, key and draw number)."""
    draws = balanced_draws(rows, key=key, label=label, cap=cap, seed=seed)
    picked = draws.join(rows.drop(label), key)
    return picked.orderBy(draw_key(seed + 1, F.col(key), F.col("draw")), key, "draw").select(*columns)


def undersample(df: DataFrame, key: str = "row_id", label: str = "label", seed: int = 42,
                buckets: int = BUCKETS) -> DataFrame:
    """Each class keeps ``m`` rows, m the smallest class size, without replacement."""
    m = class_counts(df, label).select(F.min("n")).scalar()
    return ranked_within(df, label, key, seed, buckets).where(F.col("rank") <= m).drop("rank")


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Adds ``weight = n / (k * n_label)`` so every class carries n / k in total."""
    counts = class_counts(df, label)
    n = counts.select(F.sum("n")).scalar()
    k = counts.select(F.count(F.lit(1))).scalar()
    # One row per distinct label.
    w = counts.select(label, (n / (k * F.col("n"))).cast("double").alias("weight"))
    return df.join(F.broadcast(w), label)


def stratified_folds(df: DataFrame, key: str = "row_id", label: str = "label", k: int = 5, seed: int = 42,
                     buckets: int = BUCKETS) -> DataFrame:
    """Adds ``fold``: within each label, (rank - 1) mod k, so fold sizes differ by
    at most one."""
    return ranked_within(df, label, key, seed, buckets).withColumn(
        "fold", ((F.col("rank") - 1) % k).cast("int")).drop("rank")


def grouped_folds(df: DataFrame, group: str = "original_filename", k: int = 5, seed: int = 42,
                  buckets: int = BUCKETS) -> DataFrame:
    """Adds ``fold`` shared by all rows of a group; groups are dealt round-robin
    in hash order, so with at least k groups no fold is empty."""
    groups = df.select(group).distinct().withColumn("_all", F.lit(0))
    folds = ranked_within(groups, "_all", group, seed, buckets).select(
        group, ((F.col("rank") - 1) % k).cast("int").alias("fold"))
    return df.join(folds, group)
