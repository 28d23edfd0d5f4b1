"""Jobs over stored training and validation excerpts: flags, rule labels,
profiles, duplicates and leakage checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopelens import config
from scopelens.functions import labeling as LB
from scopelens.functions.text import normalize_text

FLAG_NAMES = tuple(config.KEYWORD_LEXICON)


def keyword_flags(excerpts: DataFrame, key: str = "row_id") -> DataFrame:
    staged = excerpts.select(key, F.lower(F.coalesce(F.col("text_excerpt"), F.lit(""))).alias("_le"))
    flags = LB.flags_on_lowered(F.col("_le"))
    return staged.select(key, flags.alias("f")).select(key, *[F.col(f"f.{n}").alias(n) for n in FLAG_NAMES])


def rule_labels(excerpts: DataFrame, keep=("row_id",)) -> DataFrame:
    """Rule label and reason per excerpt; the stored label is ignored."""
    staged = LB.with_rule_label(excerpts.select(*keep, "text_excerpt").withColumnRenamed("label", "_stored")
                                if "label" in keep else excerpts.select(*keep, "text_excerpt"))
    if "label" in keep:
        staged = staged.withColumnRenamed("label", "rule_label").withColumnRenamed("_stored", "label")
    else:
        staged = staged.withColumnRenamed("label", "rule_label")
    return staged.select(*keep, "rule_label", "reason")


def rule_vs_stored_labels(excerpts: DataFrame) -> DataFrame:
    lab = rule_labels(excerpts, keep=("label",)).withColumnRenamed("label", "stored_label")
    return lab.groupBy("stored_label", "rule_label", "reason").agg(F.count(F.lit(1)).alias("rows"))


def class_distribution(rows: DataFrame) -> DataFrame:
    return rows.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_excerpt_groups(excerpts: DataFrame) -> DataFrame:
    """Excerpts (exact text) found in two or more rows, with label conflicts."""
    g = (excerpts.where(F.col("text_excerpt").isNotNull()).groupBy("text_excerpt")
         .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("label").alias("labels"),
              F.min("row_id").alias("first_row_id")))
    return g.where(F.col("rows") >= 2).select(
        "text_excerpt", "rows", F.col("labels").cast("long"), (F.col("labels") > 1).alias("conflicting"), "first_row_id")


def excerpt_length_profile(excerpts: DataFrame) -> DataFrame:
    n = F.length("text_excerpt")
    return excerpts.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("text_excerpt").isNull()).alias("null_excerpts"),
        F.count_if(F.col("text_excerpt").endswith("...")).alias("truncated"),
        F.avg(n).alias("mean_chars"),
        F.max(n).cast("int").alias("max_chars"))


def keyword_hit_rates_by_year(excerpts: DataFrame) -> DataFrame:
    staged = excerpts.select("year", F.lower(F.coalesce(F.col("text_excerpt"), F.lit(""))).alias("_le"))
    tagged = staged.select("year", LB.flags_on_lowered(F.col("_le")).alias("f"))
    return tagged.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(f"f.{n}")).alias(n) for n in FLAG_NAMES])


def normalized_excerpts(train: DataFrame, validation: DataFrame) -> DataFrame:
    """(split, row_id, text, label): both sets normalised for text features."""
    t = train.select(F.lit("train").alias("split"), "row_id", normalize_text(F.col("text_excerpt")).alias("text"), "label")
    v = validation.select(F.lit("validation").alias("split"), "row_id",
                          normalize_text(F.col("text_excerpt")).alias("text"), "label")
    return t.unionByName(v)


def train_validation_overlap(train: DataFrame, validation: DataFrame) -> DataFrame:
    """Validation rows whose normalised text also occurs in the training data.

    Training rows are first counted per (normalised text, label), so one text
    repeated many times is a single join row, whatever its frequency.
    """
    tr = (train.select(normalize_text(F.col("text_excerpt")).alias("norm"), "label")
          .groupBy("norm", "label").agg(F.count(F.lit(1)).alias("n")))
    va = validation.select("row_id", normalize_text(F.col("text_excerpt")).alias("norm"), F.col("label").alias("vlabel"))
    j = va.join(tr, "norm")
    return j.groupBy("row_id").agg(
        F.sum("n").cast("long").alias("train_rows"),
        F.sum(F.when(F.col("label") == F.col("vlabel"), F.col("n")).otherwise(0)).cast("long").alias("same_label_rows"))


def first_disclosure_year_by_company(labelled: DataFrame) -> DataFrame:
    rows = labelled.where(F.col("year").rlike(r"^[0-9]{4}$"))
    return rows.groupBy("company_name", "exchange").agg(
        F.countDistinct("year").alias("years_seen"),
        F.countDistinct(F.when(F.col("label") == 1, F.col("year"))).alias("disclosing_years"),
        F.min(F.when(F.col("label") == 1, F.col("year").cast("int"))).alias("first_year"),
    ).select("company_name", "exchange", F.col("years_seen").cast("long"),
             F.col("disclosing_years").cast("long"), "first_year")


def validate_training_input(df: DataFrame, required=("label", "text_excerpt"), key: str = "row_id"):
    """(kept, rejected): rows with label 0 or 1 (as int) and the rows set aside.

    Raises ValueError naming the first required column that is missing.
    """
    for c in required:
        if c not in df.columns:
            raise ValueError(f"training data must contain a '{c}' column")
    lab = F.expr("try_cast(label as int)")
    valid = lab.isin(0, 1)
    tagged = df.withColumn("_label", lab).withColumn("_valid", F.coalesce(valid, F.lit(False)))
    kept = tagged.where("_valid").drop("label", "_valid").withColumnRenamed("_label", "label")
    rejected = tagged.where(~F.col("_valid")).drop("_label", "_valid")
    ordered = [key, "label", "text_excerpt"] + [c for c in kept.columns if c not in (key, "label", "text_excerpt")]
    return kept.select(*ordered), rejected


def validation_rule_disagreements(validation: DataFrame) -> DataFrame:
    lab = rule_labels(validation, keep=("row_id", "label"))
    return lab.where(F.col("label") != F.col("rule_label")).select("row_id", "label", "rule_label", "reason")
