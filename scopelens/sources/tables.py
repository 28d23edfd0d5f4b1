"""Access to the stored tables of a run: one Parquet table per name under a
base folder, plus the shared work folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import os
import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` stored under ``base``, keeping only ``columns`` so the
    Parquet scan prunes the rest."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``; jobs never fall back to a
    machine-local folder, so a missing setting is an error.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder shared by the cluster")
    return path


def path_status(spark: SparkSession, path: str):
    """The file system's entry for ``path``, or None if there is nothing there.
    Works for every store that Spark reads; other errors are raised."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.getFileStatus(target) if system.exists(target) else None


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared work root for one run of one job."""
    return os.path.join(work_root(spark), "scopelens", purpose, uuid.uuid4().hex)
