"""The register of training runs: one small file that names the run in use.

The file is replaced in one step, so a reader sees the old run or the new one, never
a mixture. Every run keeps its models in a folder of its own.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

from scopelens.sources.tables import path_status

POINTER = "current_run"


def use_run(spark: SparkSession, register: str, run_dir: str) -> None:
    """Make ``run_dir`` the run that scoring uses."""
    jvm, gateway = spark._jvm, spark.sparkContext._gateway
    hadoop = jvm.org.apache.hadoop.fs
    target, draft = (hadoop.Path(os.path.join(register, name)) for name in (POINTER, f".{uuid.uuid4().hex}"))
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    out = store.create(draft)
    out.write(bytearray(run_dir.encode()))
    out.close()
    replace = gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(store.getUri(), spark._jsc.hadoopConfiguration()).rename(
        store.makeQualified(draft), store.makeQualified(target), replace)


def run_in_use(spark: SparkSession, register: str) -> str:
    """The folder of the run in use; an error if none was registered."""
    path = os.path.join(register, POINTER)
    if path_status(spark, path) is None:
        raise FileNotFoundError(f"no training run is registered in {register}")
    return spark.read.text(path, wholetext=True).first().value
