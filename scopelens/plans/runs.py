"""End-to-end runs of each stage, with their outputs written.

Each run reads the stored tables (or CSV inputs for training), runs the
jobs of its stage and writes the results under ``out_dir``:

* ``run_discovery`` - the link manifest (one URL per line); warns when it
  holds fewer than the expected minimum of links.
* ``run_downloads`` - the documents table keyed by file name, and the
  retry list of URLs never downloaded successfully.
* ``run_handover`` - how far each report link got, with the next run's
  download and extraction lists.
* ``run_assembly`` - one text per report from extracted pages.
* ``run_labelling`` - the gated, balanced training dataset as CSV, with
  undecodable files written to a quarantine table.
* ``run_folder_labelling`` - the same from a real folder of report PDFs or text
  files, with one text file per PDF and a table of the files that failed.
* ``run_folder_training`` - the three models trained on a folder of report PDFs.
* ``run_label_review`` - training rows that a held-out model contradicts, as CSV.
* ``run_training`` - validated CSV inputs, all model families, the saved
  winner, per-model reports and confusion matrices, and the JSON summary.
* ``run_scoring`` - predictions of a saved model for every readable report;
  ``run_registered_scoring`` takes the model of the training run in use.
"""

from __future__ import annotations

import logging
import os
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopelens import config
from scopelens.operators import metrics as M
from scopelens.plans import acquire, excerpts, models, pdf_folder, reports
from scopelens.sources import register as run_register
from scopelens.sources import sinks, text_files
from scopelens.sources.tables import read_table

log = logging.getLogger("scopelens")


def run_discovery(spark: SparkSession, tables: str, out_dir: str, minimum: int = config.MIN_FILES) -> int:
    links = acquire.discover_report_links(spark, tables)
    path = os.path.join(out_dir, "report_links")
    sinks.write_links(links, path)
    n = sinks.read_links(spark, path).count()
    if n < minimum:
        log.warning("only %d report links found; at least %d were expected", n, minimum)
    return n


def run_downloads(spark: SparkSession, tables: str, out_dir: str) -> dict:
    docs = acquire.download_report_files(spark, tables)
    sinks.write_keyed_table(docs, os.path.join(out_dir, "documents"))
    retry = acquire.failed_download_retry_list(spark, tables)
    sinks.write_keyed_table(retry, os.path.join(out_dir, "retry_list"))
    failed = spark.read.parquet(os.path.join(out_dir, "retry_list")).count()
    if failed:
        log.warning("%d downloads failed; see %s", failed, os.path.join(out_dir, "retry_list"))
    return {"documents": spark.read.parquet(os.path.join(out_dir, "documents")).count(), "failed": failed}


def run_handover(spark: SparkSession, tables: str, out_dir: str) -> dict:
    """Writes what the next run has to download and to extract; returns the links per state."""
    path = os.path.join(out_dir, "handover")
    sinks.write_keyed_table(acquire.acquisition_run_handover(spark, tables), path)
    links = spark.read.parquet(path)
    sinks.write_links(links.where(F.col("state").isin("pending", "failed")).select("url"), os.path.join(out_dir, "next_downloads"))
    sinks.write_keyed_table(links.where("state = 'downloaded'").select("file_name", "url"), os.path.join(out_dir, "next_extractions"))
    return {r.state: r["count"] for r in links.groupBy("state").count().collect()}


def run_assembly(spark: SparkSession, tables: str, out_dir: str) -> int:
    texts = reports.assemble_report_texts(spark, tables)
    sinks.write_keyed_table(texts, os.path.join(out_dir, "report_texts"))
    return spark.read.parquet(os.path.join(out_dir, "report_texts")).count()


def run_labelling(spark: SparkSession, tables: str, out_dir: str, seed: int = 42,
                  minimum: int = config.MIN_FILES) -> Optional[int]:
    """Writes the balanced dataset, or nothing when the gate fails or no
    file is readable; returns the rows written or None."""
    decoded = reports.read_text_files(spark, tables)
    bad = decoded.where(F.col("error").isNotNull()).select("path", "file_name", "error")
    sinks.write_keyed_table(bad, os.path.join(out_dir, "quarantine"))
    gate = reports.check_minimum_files(spark, tables, minimum).first()
    if not gate.passed:
        log.warning("found %d text files; at least %d are needed, no dataset written", gate.files_found, minimum)
        return None
    dataset = reports.build_balanced_dataset(spark, tables, seed=seed, minimum=minimum)
    if dataset.isEmpty():
        log.warning("no readable text files; no dataset written")
        return None
    path = os.path.join(out_dir, "dataset")
    sinks.write_dataset(dataset, path)
    return sinks.read_labelled_csv(spark, path).count()


def _folder_pdfs(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Texts of the PDFs in a folder, also written as files; those that failed go to a table."""
    listing = text_files.list_folder(spark, folder, "*.pdf").withColumn("pdf_id", F.xxhash64("path"))
    texts = pdf_folder.pdf_texts(listing)
    failed = texts.where("error IS NOT NULL").select("path", "error")
    sinks.write_keyed_table(failed, os.path.join(out_dir, "failed_pdfs"))
    if not failed.isEmpty():
        log.warning("%d PDFs could not be read; see %s", failed.count(), os.path.join(out_dir, "failed_pdfs"))
    sinks.write_text_files(texts.where("error IS NULL"), os.path.join(out_dir, "texts"))
    return texts


def run_folder_labelling(spark: SparkSession, folder: str, out_dir: str, kind: str = "pdf", seed: int = 42,
                         minimum: int = config.MIN_FILES) -> Optional[int]:
    """The balanced dataset of a real folder, ``kind`` being ``pdf`` or ``txt``; returns
    the rows written, or None if there are too few files."""
    if kind == "pdf":
        texts = _folder_pdfs(spark, folder, out_dir)
    else:
        texts = text_files.read_text_files(text_files.list_folder(spark, folder, "*.txt"))
    rows = os.path.join(out_dir, "labelled")
    sinks.write_keyed_table(pdf_folder.labelled_reports(texts), rows)
    balanced = pdf_folder.balanced_reports(spark.read.parquet(rows), seed, minimum=minimum)
    if balanced.isEmpty():
        log.warning("fewer than %d readable files in %s; no dataset written", minimum, folder)
        return None
    path = os.path.join(out_dir, "dataset")
    sinks.write_dataset(pdf_folder.drawn_rows(balanced, seed), path)
    return sinks.read_labelled_csv(spark, path).count()


def run_folder_training(spark: SparkSession, folder: str, tables: str, out_dir: str) -> DataFrame:
    """Models trained on the PDFs of a folder, judged on the stored validation set; the
    chosen one, its scores and the run summary are written."""
    rows = pdf_folder.labelled_reports(_folder_pdfs(spark, folder, out_dir))
    scores, summary = pdf_folder.train_from_reports(
        spark, rows, excerpts.validation_rows(spark, tables), read_table(spark, tables, "text_encoder"),
        os.path.join(out_dir, "models"))
    if summary is not None:
        sinks.write_keyed_table(scores, os.path.join(out_dir, "metrics"))
        sinks.write_summary_json(summary, os.path.join(out_dir, "summary"))
    return scores


def run_label_review(spark: SparkSession, tables: str, out_dir: str) -> int:
    """Writes the suspect training rows, strongest contradiction first; returns their number."""
    suspects = models.suspect_training_labels(spark, tables).where("suspect")
    texts = excerpts.train_rows(spark, tables, ("row_id", "original_filename", "text_excerpt"))
    path = os.path.join(out_dir, "label_review")
    sinks.write_dataset(suspects.join(texts, "row_id").orderBy(F.desc(F.abs(F.col("probability") - 0.5)), "row_id"), path)
    return sinks.read_labelled_csv(spark, path).count()


def _with_row_ids(df: DataFrame, needed: bool) -> DataFrame:
    if "row_id" in df.columns:
        return df.withColumn("row_id", F.col("row_id").cast("long"))
    if needed:
        raise ValueError("vectors belong to rows by row_id, which the labelled rows lack")
    return df.withColumn("row_id", F.monotonically_increasing_id())


def run_training(spark: SparkSession, train_csv: str, validation_csv: str, out_dir: str,
                 vectors: Optional[DataFrame] = None, register: Optional[str] = None) -> DataFrame:
    """Trains from labelled CSVs (validated for label and text_excerpt);
    ``vectors`` (row_id, split, embedding) adds the network family. With a
    ``register``, scoring there uses this run once all its outputs are written."""
    train = _with_row_ids(sinks.read_labelled_csv(spark, train_csv), vectors is not None)
    val = _with_row_ids(sinks.read_labelled_csv(spark, validation_csv), vectors is not None)
    lab = F.expr("try_cast(label as int)")
    valid = F.coalesce(lab.isin(0, 1), F.lit(False))
    for name, rows in (("train", train), ("validation", val)):
        sinks.write_keyed_table(rows.where(~valid), os.path.join(out_dir, "quarantine", name))
    train = train.where(valid).withColumn("label", lab).persist()
    val = val.where(valid).withColumn("label", lab).persist()
    families = ("logistic", "svm", "network") if vectors is not None else models.FAMILIES
    summary, metrics, path, best, predictions = models.train_and_select_frames(
        spark, train, val, vectors, os.path.join(out_dir, "models"), families)
    for family, pred in predictions.items():
        report = M.classification_report(pred)
        confusion = M.confusion(pred)
        sinks.write_keyed_table(report, os.path.join(out_dir, "reports", family))
        sinks.write_keyed_table(confusion, os.path.join(out_dir, "confusion", family))
        for r in report.collect():
            log.info("%s %s precision=%.3f recall=%.3f f1=%.3f support=%d", family, r.row, r.precision, r.recall,
                     r.f1, r.support)
    sinks.write_keyed_table(metrics, os.path.join(out_dir, "metrics"))
    sinks.write_summary_json(summary, os.path.join(out_dir, "summary"))
    log.info("best model %s saved at %s", best, path)
    if register:
        run_register.use_run(spark, register, out_dir)
    return spark.read.json(os.path.join(out_dir, "summary"))


def run_scoring(spark: SparkSession, tables: str, model_path: str, out_dir: str) -> int:
    scores = models.score_reports_with_saved_model(spark, tables, model_path)
    sinks.write_keyed_table(scores, os.path.join(out_dir, "scores"))
    return spark.read.parquet(os.path.join(out_dir, "scores")).count()


def run_registered_scoring(spark: SparkSession, tables: str, register: str, out_dir: str) -> int:
    """``run_scoring`` with the best text model of the registered training run."""
    run_dir = run_register.run_in_use(spark, register)
    return run_scoring(spark, tables, os.path.join(run_dir, "models", models.TEXT_MODEL), out_dir)
