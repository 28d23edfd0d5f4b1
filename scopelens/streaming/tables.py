"""Streaming plumbing: reading a stored table folder as a file stream, and
versioned Parquet tables that micro-batches upsert into exactly once.

A ``VersionedTable`` lives in one folder: each committed batch writes a new
version ``v<k>`` and then appends ``(batch_id, version)`` to a ledger. A
batch whose id is already in the ledger is skipped, so when Spark replays
the last micro-batch after a failure, or a restarted query resumes from its
checkpoint, the table is neither lost nor changed twice. Readers take the
latest committed version.
"""

from __future__ import annotations

import os
from typing import Callable, Optional

from pyspark.sql import DataFrame, SparkSession

from scopelens.sources.tables import path_status


def read_stream(spark: SparkSession, tables: str, name: str, max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """Stream of the Parquet files named ``<name>.parquet`` (or below a folder
    of that name) under ``tables``; the schema is taken from the stored table."""
    path = os.path.join(tables, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    status = path_status(spark, path)
    if status is not None and status.isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables)


class VersionedTable:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.ledger_path = os.path.join(folder, "_ledger")

    def _ledger(self) -> list:
        if path_status(self.spark, self.ledger_path) is None:  # nothing committed yet
            return []
        return self.spark.read.parquet(self.ledger_path).collect()

    def committed(self, batch_id: int) -> bool:
        return any(r.batch_id == batch_id for r in self._ledger())

    def version(self) -> int:
        return max((r.version for r in self._ledger()), default=0)

    def current(self) -> Optional[DataFrame]:
        v = self.version()
        return self.spark.read.parquet(os.path.join(self.folder, f"v{v}")) if v else None

    def commit(self, batch_id: int, table: DataFrame) -> None:
        v = self.version() + 1
        table.write.mode("overwrite").parquet(os.path.join(self.folder, f"v{v}"))
        self.spark.createDataFrame([(int(batch_id), v)], "batch_id long, version int") \
            .write.mode("append").parquet(self.ledger_path)


def run_available(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
                  output_mode: str = "append") -> None:
    """Process everything available now through ``handle`` and stop. Run it
    again with the same checkpoint to continue after more input lands."""
    query = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
             .foreachBatch(handle).trigger(availableNow=True).start())
    query.awaitTermination()


class BucketedTable:
    """A keyed table split into hash buckets, where a batch rewrites only the
    buckets it touches.

    Data for bucket ``b`` written by batch ``i`` lives in
    ``data/batch_id=i/bucket=b``. The manifest lists, per bucket, the batch
    whose copy is current; each commit writes the touched buckets, then a new
    manifest version, then the ledger entry. A replayed batch is skipped, and
    a batch that failed half-way left no manifest entry, so its partial files
    are never read. Work per batch grows with the touched buckets, not with
    the whole table.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, buckets: int = 1024):
        self.spark = spark
        self.folder = folder
        self.key = key
        self.buckets = buckets
        self.data = os.path.join(folder, "data")
        self.manifests = VersionedTable(spark, os.path.join(folder, "manifest"))

    def bucket_of(self, col: str = None):
        from pyspark.sql import functions as F

        return F.pmod(F.xxhash64(col or self.key), F.lit(self.buckets)).cast("int")

    def committed(self, batch_id: int) -> bool:
        return self.manifests.committed(batch_id)

    def _pointers(self) -> list:
        m = self.manifests.current()
        return [] if m is None else m.collect()

    def read(self, buckets: Optional[list] = None) -> Optional[DataFrame]:
        """Current rows, of only ``buckets`` when given."""
        wanted = None if buckets is None else set(buckets)
        paths = [os.path.join(self.data, f"batch_id={r.batch_id}", f"bucket={r.bucket}")
                 for r in self._pointers() if wanted is None or r.bucket in wanted]
        if not paths:
            return None
        return self.spark.read.option("basePath", self.data).parquet(*paths).drop("batch_id")

    def commit(self, batch_id: int, rows: DataFrame, touched: list) -> None:
        """``rows`` are the complete new contents of the ``touched`` buckets
        (with a ``bucket`` column); a touched bucket without rows is empty."""
        from pyspark.sql import functions as F

        # At most ``buckets`` values reach the driver.
        present = {r.bucket for r in rows.select("bucket").distinct().collect()}
        rows.write.mode("overwrite").partitionBy("bucket").parquet(
            os.path.join(self.data, f"batch_id={batch_id}"))
        keep = [(r.bucket, r.batch_id) for r in self._pointers() if r.bucket not in set(touched)]
        keep += [(b, int(batch_id)) for b in touched if b in present]
        manifest = self.spark.createDataFrame(keep, "bucket int, batch_id long") if keep else \
            self.spark.createDataFrame([], "bucket int, batch_id long")
        self.manifests.commit(batch_id, manifest.select("bucket", F.col("batch_id")))
