"""Turns raw documents into packed training sequences.

Each stage takes what the one before it kept. The first four return documents;
the last returns the token pieces with their places in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopelens.llm import packing, pseudonyms, quality_classifier, similarity_join, tiling
from scopelens.llm.jobs import PSEUDONYM_KEY
from scopelens.sources.tables import new_work_dir, read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_classifier.accepted(docs, quality_classifier.train(docs, read_table(spark, sf_dir, "labels")))


def with_own_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per ``doc_id``, none of them null.

    Rows without an id get one of at least 2 ** 62 from their text, so equal texts
    without ids count as one document. Of rows with one id the longest text stays.
    Tables whose ids are unique already are returned as they are.
    """
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs
    made = F.xxhash64("text").bitwiseAND(F.lit(2 ** 62 - 1)) + F.lit(2 ** 62)
    known = docs.withColumn("doc_id", F.coalesce("doc_id", made))
    # Tasks send on one row per id, so an id that many rows share is no burden to a single task.
    longest = F.max_by(F.struct(*docs.columns), F.struct(F.length("text"), F.xxhash64(*docs.columns)))
    folder = new_work_dir(spark, "ids")
    known.groupBy(F.col("doc_id").alias("id")).agg(longest.alias("row")).select("row.*").write.parquet(folder)
    return spark.read.parquet(folder)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every class of near duplicates the document with the smallest id.

    Documents without an id and repeated ids are settled first, see ``with_own_ids``.
    """
    docs = with_own_ids(spark, docs)
    classes = similarity_join.similar_documents(docs, new_work_dir(spark, "jaccard"))
    return docs.join(classes.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that give away no benchmark item."""
    return tiling.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with pseudonyms for personal data."""
    return (pseudonyms.pseudonymise(docs, PSEUDONYM_KEY)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces packed into sequences of 1,024."""
    return packing.packed_documents(docs, new_work_dir(spark, "pieces"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing what each one returns."""
    folder, docs = new_work_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
