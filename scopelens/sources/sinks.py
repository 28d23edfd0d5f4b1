"""Writers and readers for the outputs of a run: the link manifest, the
labelled dataset as CSV, labelled CSV inputs for training, keyed tables and
the JSON run summary."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REQUIRED_TRAINING_COLUMNS = ("label", "text_excerpt")


def write_links(links: DataFrame, path: str) -> None:
    """One URL per line, replacing an earlier manifest."""
    links.select("url").write.mode("overwrite").text(path)


def read_links(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("url"))


def write_dataset(rows: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """CSV with a header, replacing the old dataset. Excerpts may hold
    newlines and quotes, so values are quoted and white space is kept."""
    out = rows.select(*columns) if columns else rows
    (out.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_labelled_csv(spark: SparkSession, path: str, required: Sequence[str] = REQUIRED_TRAINING_COLUMNS) -> DataFrame:
    """Labelled rows from CSV with a header; fails naming the first missing
    required column. Columns are taken by name; extra columns are kept."""
    df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    for col in required:
        if col not in df.columns:
            raise ValueError(f"{path} has no '{col}' column")
    return df


def write_keyed_table(rows: DataFrame, path: str) -> None:
    """Parquet table replacing the earlier one (documents, texts, retry lists)."""
    rows.write.mode("overwrite").parquet(path)


def write_text_files(texts: DataFrame, folder: str) -> None:
    """One UTF-8 file per row of (file_name, text), written by the tasks into a shared
    folder. A repeated task writes the same files again."""
    def write(rows):
        from pyarrow import fs

        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        for row in rows:
            with store.open_output_stream(f"{base}/{row.file_name}") as out:
                out.write(row.text.encode())

    texts.select("file_name", "text").foreachPartition(write)


def write_summary_json(summary: DataFrame, path: str) -> None:
    """The one-row summary as one JSON object per line."""
    summary.coalesce(1).write.mode("overwrite").json(path)
