"""Idempotent, resumable merging of download-attempt batches into the stored
documents table.

The documents table keeps, per file name, the successful attempt with the
greatest (requested_at, url, fetch_id). That choice is a maximum, so merging
is associative and commutative, and re-merging a batch changes nothing.
Each merge writes a new version of the table under the shared work folder
and then records the batch id in a ledger table; a restarted run reads the
ledger and skips batches already merged.
"""

from __future__ import annotations

import os
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopelens.functions.links import report_file_name
from scopelens.sources.tables import new_work_dir, path_status

DOC_COLUMNS = ("file_name", "url", "fetch_id", "content", "size")


def select_documents(attempts: DataFrame) -> DataFrame:
    """Winner per file name among successful attempts, with requested_at kept
    for later merges."""
    ok = attempts.where((F.col("status") == 200) & F.col("content").isNotNull())
    ok = ok.withColumn("file_name", report_file_name(F.col("url")))
    best = ok.groupBy("file_name").agg(F.max_by(
        F.struct("url", "fetch_id", "content", "requested_at"),
        F.struct("requested_at", "url", "fetch_id")).alias("b"))
    return best.select("file_name", "b.url", "b.fetch_id", "b.content",
                       F.length("b.content").cast("long").alias("size"), "b.requested_at")


def merge_batch(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Documents table after applying one batch of attempts."""
    attempts = batch.select("url", "fetch_id", "content", "status", "requested_at")
    if current is not None:
        attempts = attempts.unionByName(current.select(
            "url", "fetch_id", "content", F.lit(200).alias("status"), "requested_at"))
    return select_documents(attempts)


def merge_batches(spark: SparkSession, table_dir: str, batches: Iterable[tuple[int, DataFrame]]) -> DataFrame:
    """Merge (batch_id, attempts) pairs into the table under ``table_dir``.

    Versions are written as ``v<k>``; the ledger ``merged`` lists each
    merged batch id with the version it produced. Batches already in the
    ledger are skipped. Returns the latest version.
    """
    ledger_path = os.path.join(table_dir, "merged")

    def ledger() -> list:
        if path_status(spark, ledger_path) is None:  # nothing merged yet
            return []
        return spark.read.parquet(ledger_path).select("batch_id", "version").collect()

    done = ledger()
    merged = {r.batch_id for r in done}
    version = max((r.version for r in done), default=0)
    current = spark.read.parquet(os.path.join(table_dir, f"v{version}")) if version else None
    for batch_id, attempts in batches:
        if batch_id in merged:
            continue
        nxt = merge_batch(current, attempts)
        version += 1
        path = os.path.join(table_dir, f"v{version}")
        nxt.write.mode("overwrite").parquet(path)
        spark.createDataFrame([(batch_id, version)], "batch_id long, version int") \
            .write.mode("append").parquet(ledger_path)
        merged.add(batch_id)
        current = spark.read.parquet(path)
    if current is None:
        return select_documents(spark.createDataFrame(
            [], "url string, fetch_id long, content binary, status int, requested_at timestamp")).select(*DOC_COLUMNS)
    return current.select(*DOC_COLUMNS)


def merge_in_batches(spark: SparkSession, fetches: DataFrame, batches: int = 4) -> DataFrame:
    """Split the attempts into ``batches`` disjoint batches by a hash of
    fetch_id and merge them one by one into a fresh table in the work folder."""
    table_dir = new_work_dir(spark, "documents")
    part = F.pmod(F.xxhash64("fetch_id"), F.lit(batches))
    return merge_batches(spark, table_dir, ((b, fetches.where(part == b)) for b in range(batches)))
