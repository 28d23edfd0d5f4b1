"""From a folder of report PDFs to the labelled dataset and to a trained classifier,
and the jobs that learn from encoded excerpts."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopelens import config
from scopelens.operators import documents, embeddings, extraction, sampling
from scopelens.operators import metrics as M
from scopelens.operators import networks as NN
from scopelens.plans import models, reports
from scopelens.plans.excerpts import train_rows, validation_rows
from scopelens.sources.tables import new_work_dir, read_table
from scopelens.sources.text_files import file_name

DATASET_COLUMNS = ("path", "company_name", "exchange", "year", "text_excerpt", "label", "original_filename")
MODEL_COLUMNS = ("model string, reports long, disclosing long, tn long, fp long, fn long, tp long, accuracy double, "
                 "precision double, recall double, f1 double, chosen boolean")


def pdf_listing(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "report_pdfs", ("pdf_id", "path", "modified_at", "content"))


def pdf_texts(listing: DataFrame) -> DataFrame:
    """(path, file_name, text, error): every ``.pdf`` file as the text file that stands for it.

    ``listing`` has (pdf_id, path, modified_at, content); per path the latest row
    counts. Pages follow in reading order, each closed by a line feed. A file that
    can't be read keeps its row with a null text and the reason. The texts are
    stored, so the files are parsed once.
    """
    files = listing.where(F.col("path").endswith(".pdf"))
    latest = files.groupBy("path").agg(F.max(F.struct("modified_at", "pdf_id")).alias("last")).select("last.pdf_id")
    read = extraction.read_documents(files.join(latest, "pdf_id", "left_semi"), "path")
    lines = F.transform("pages", lambda page: F.concat(F.coalesce(page, F.lit("")), F.lit("\n")))
    folder = new_work_dir(listing.sparkSession, "pdf-texts")
    read.select("path", F.regexp_replace(file_name(F.col("path")), r"\.pdf$", ".txt").alias("file_name"),
                F.regexp_replace(F.array_join(lines, ""), r"\r\n?", "\n").alias("text"), "error").write.parquet(folder)
    return listing.sparkSession.read.parquet(folder)


def labelled_reports(texts: DataFrame) -> DataFrame:
    return documents.label_texts(texts.where("error IS NULL")).select(*DATASET_COLUMNS)


def balanced_reports(rows: DataFrame, seed: int = 42, cap: int = config.CLASS_CAP, minimum: int = config.MIN_FILES) -> DataFrame:
    """All labelled reports with how often the balanced dataset draws each; none if there are too few."""
    if rows.count() < minimum:
        return rows.withColumn("draws", F.lit(0).cast("long")).where(F.lit(False))
    draws = sampling.balanced_draws(rows, key="path", seed=seed, cap=cap).groupBy("path").agg(F.count(F.lit(1)).alias("draws"))
    return rows.join(draws, "path", "left").withColumn("draws", F.coalesce("draws", F.lit(0)).cast("long"))


def drawn_rows(balanced: DataFrame, seed: int = 42) -> DataFrame:
    """The balanced dataset itself: every row as often as it was drawn, shuffled."""
    each = balanced.where("draws > 0").withColumn("draw", F.explode(F.sequence(F.lit(1), F.col("draws").cast("int"))))
    return each.orderBy(sampling.draw_key(seed + 1, F.col("path"), F.col("draw")), "path", "draw").select(*DATASET_COLUMNS[1:])


def build_dataset_from_pdf_folder(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled rows of all readable report PDFs and their draws into the balanced dataset."""
    return balanced_reports(labelled_reports(pdf_texts(pdf_listing(spark, tables))))


# --- encoded excerpts -------------------------------------------------------------

def encode(rows: DataFrame, encoders: DataFrame) -> DataFrame:
    """``rows`` with the vectors of their ``text_excerpt`` by the first of the stored ``encoders``."""
    make = embeddings.piece_encoder(rows.sparkSession, *embeddings.stored_encoder(encoders))
    return embeddings.embed(rows, make, batch_size=64)


def _encoder(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "text_encoder", ("encoder_id", "vocab", "model"))


def _both_splits(train: DataFrame, validation: DataFrame) -> DataFrame:
    part = lambda rows, split: rows.select(F.lit(split).alias("split"), "row_id", "text_excerpt")
    return part(train, "train").unionByName(part(validation, "validation"))


def embed_excerpts_onnx(spark: SparkSession, tables: str) -> DataFrame:
    """Vectors of all training and validation excerpts."""
    rows = _both_splits(train_rows(spark, tables, ("row_id", "text_excerpt")), validation_rows(spark, tables))
    return encode(rows, _encoder(spark, tables)).select("split", "row_id", "embedding")


def stored_vectors(spark: SparkSession, train: DataFrame, validation: DataFrame, encoders: DataFrame) -> DataFrame:
    """(split, row_id, embedding) of both sets, stored, so every text is encoded once."""
    folder = new_work_dir(spark, "vectors")
    encode(_both_splits(train, validation), encoders).drop("text_excerpt").write.parquet(folder)
    return spark.read.parquet(folder)


def train_network(spark: SparkSession, tables: str, folder: str) -> None:
    """Train the vector network on encoded excerpts and save it with all that scoring needs:
    ``encoder`` holds the text encoder, ``model`` the components and the network."""
    train, validation = train_rows(spark, tables, ("row_id", "text_excerpt", "label")), validation_rows(spark, tables)
    vectors = stored_vectors(spark, train, validation, _encoder(spark, tables))
    part = lambda rows, split: vectors.where(F.col("split") == split).join(rows.select("row_id", "label"), "row_id")
    taught, judged, components = models._network_inputs_from(part(train, "train"), part(validation, "validation"))
    network, _ = NN.train_with_early_stopping(taught, judged, "row_id", os.path.join(folder, "epochs"))
    NN.with_components(components, network).write().overwrite().save(os.path.join(folder, "model"))
    _encoder(spark, tables).orderBy("encoder_id").limit(1).write.mode("overwrite").parquet(os.path.join(folder, "encoder"))


def score_with_network(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` with ``prediction`` and ``probability`` by the network saved under ``folder``."""
    try:
        model = PipelineModel.load(os.path.join(folder, "model"))
    except Exception as exc:
        raise FileNotFoundError(f"no saved network at {folder}") from exc
    vectors = encode(rows, rows.sparkSession.read.parquet(os.path.join(folder, "encoder")))
    chance = vector_to_array("probability")[1]
    scored = NN.predict_vectors(model, vectors).drop("prediction", "embedding").withColumn("probability", chance)
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def score_reports_with_network(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Rule label, prediction and probability for every readable report text file. Without
    a ``folder`` that holds a saved network, one is trained first."""
    if folder is None:
        folder = new_work_dir(spark, "network")
        train_network(spark, tables, folder)
    rows = reports.label_report_files(spark, tables).select("path", F.col("label").alias("rule_label"), "text_excerpt")
    return score_with_network(rows, folder).select("path", "rule_label", "prediction", "probability")


# --- training from PDFs -------------------------------------------------------------

def train_from_reports(spark: SparkSession, rows: DataFrame, validation: DataFrame, encoders: DataFrame,
                       model_dir: str, minimum: int = config.MIN_FILES) -> tuple[DataFrame, DataFrame | None]:
    """Validation scores of the three models trained on labelled reports, and the run summary.

    The chosen model is saved under ``model_dir``. Too few reports give no row and no
    summary, reports of one label only an error.
    """
    folder = new_work_dir(spark, "reports")
    # Places in a seeded order of the paths serve as row ids.
    (sampling.ranked_within(rows.withColumn("all", F.lit(0)), "all", "path", seed=42).drop("all")
     .withColumnRenamed("rank", "row_id").write.parquet(folder))
    train = spark.read.parquet(folder)
    counts = {r.label: r["count"] for r in train.groupBy("label").count().collect()}
    total = sum(counts.values())
    if total < minimum:
        return spark.createDataFrame([], MODEL_COLUMNS), None
    if len(counts) < 2:
        raise ValueError(f"all {total} reports have label {next(iter(counts))}")
    vectors = stored_vectors(spark, train, validation, encoders)
    summary, _, _, best, predictions = models.train_and_select_frames(spark, train, validation, vectors, model_dir)
    scores = None
    for name, predicted in predictions.items():
        row = predicted.agg(*M.cell_counts()).select(
            F.lit(name).alias("model"), F.lit(total).cast("long").alias("reports"),
            F.lit(counts.get(1, 0)).cast("long").alias("disclosing"), "tn", "fp", "fn", "tp", *M.macro_from_counts(),
            F.lit(name == best).alias("chosen"))
        scores = row if scores is None else scores.unionByName(row)
    return scores, summary


def train_from_pdf_folder(spark: SparkSession, tables: str) -> DataFrame:
    """Validation scores of the three models trained on the stored report PDFs."""
    rows = labelled_reports(pdf_texts(pdf_listing(spark, tables)))
    return train_from_reports(spark, rows, validation_rows(spark, tables), _encoder(spark, tables),
                              new_work_dir(spark, "training"))[0]
