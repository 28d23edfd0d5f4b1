"""The language-model data jobs by name, each over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopelens.llm import (archive, extraction, language_model, licences, packing, pseudonyms, quality_classifier,
                           quality_rules, sharding, similarity_join, tiling)
from scopelens.sources.tables import new_work_dir, read_table

# Jobs that run on their own share this key; pass a secret one to the operator.
PSEUDONYM_KEY = "scopelens"


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write every page to a content-addressed WARC archive and read it back."""
    return archive.archived_pages(spark, read_table(spark, tables, "pages"), new_work_dir(spark, "warc"))


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Deal all documents to eight shards of equal row count."""
    return sharding.document_shards(read_table(spark, tables, "documents"))


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Tokenise all documents and pack them into sequences of 1,024 tokens."""
    return packing.packed_documents(read_table(spark, tables, "documents"), new_work_dir(spark, "pieces"))


def scan_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Find the licence notices in all documents."""
    return licences.find_licences(read_table(spark, tables, "documents"))


def pseudonymise_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Replace the personal data in all documents by format-preserving pseudonyms."""
    documents = read_table(spark, tables, "documents", ["doc_id", "text"])
    return pseudonyms.pseudonymise(documents, PSEUDONYM_KEY)


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the quality rules to all documents."""
    return quality_rules.apply_quality_rules(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def classify_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Score the quality of all documents."""
    documents = read_table(spark, tables, "documents")
    return quality_classifier.score_documents(
        documents, quality_classifier.train(documents, read_table(spark, tables, "labels")))


def find_leaked_benchmarks(spark: SparkSession, tables: str) -> DataFrame:
    """Find the benchmark items that documents give away."""
    return tiling.find_contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def extract_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the article text of all pages."""
    return extraction.extract_pages(read_table(spark, tables, "pages"))


def group_similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Give all documents the class of near duplicates that they belong to."""
    return similarity_join.similar_documents(read_table(spark, tables, "documents"), new_work_dir(spark, "jaccard"))


def score_fluency(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents with a language model learnt from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return language_model.score_texts(read_table(spark, tables, "documents"), held_out,
                                      new_work_dir(spark, "language-model"))
