"""Landing folder of report text files.

A folder is listed with Spark's ``binaryFile`` source, which yields
(path, modificationTime, length, content); the stored listing table has the
same columns as (path, modified_at, length, content).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopelens.functions.text import decode_utf8


def list_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Binary listing of one folder (no recursion) in the stored-listing shape."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
            .select("path", F.col("modificationTime").alias("modified_at"), "length", "content"))


def file_name(path: F.Column) -> F.Column:
    return F.substring_index(path, "/", -1)


def candidate_files(listing: DataFrame, suffix: str = ".txt") -> DataFrame:
    """One row per path whose last segment ends with ``suffix`` (case-sensitive).

    Repeated identical rows count once; when one path has differing rows the
    latest modified_at wins, then the greatest content.
    """
    cands = listing.where(file_name(F.col("path")).endswith(suffix))
    latest = (cands.groupBy("path")
              .agg(F.max(F.struct("modified_at", "content")).alias("r")))
    return latest.select("path", file_name(F.col("path")).alias("file_name"),
                         F.col("r.modified_at").alias("modified_at"), F.col("r.content").alias("content"))


def decode_files(files: DataFrame) -> DataFrame:
    """(path, file_name, text, error) for candidate files; undecodable files keep
    their row with null text and an error, so they can be quarantined."""
    return (files.select("path", "file_name", decode_utf8(F.col("content")).alias("d"))
            .select("path", "file_name", F.col("d.text").alias("text"), F.col("d.error").alias("error")))


def read_text_files(listing: DataFrame, suffix: str = ".txt") -> DataFrame:
    return decode_files(candidate_files(listing, suffix))


def readable_texts(listing: DataFrame, suffix: str = ".txt") -> DataFrame:
    """Decoded texts of the files that are valid UTF-8."""
    return read_text_files(listing, suffix).where(F.col("error").isNull()).drop("error")
