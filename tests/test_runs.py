"""Stage runs write their outputs, and the gate writes nothing when too few
files exist."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from scopelens.plans import excerpts, runs
from scopelens.sources import register, sinks


def test_discovery_downloads_assembly_write(spark, tables_small, caplog):
    out = tempfile.mkdtemp()
    n = runs.run_discovery(spark, tables_small, out)
    assert n > 0 and os.path.isdir(os.path.join(out, "report_links"))
    if n < 50:
        assert "report links found" in caplog.text
    got = runs.run_downloads(spark, tables_small, out)
    assert got["documents"] > 0
    assert runs.run_assembly(spark, tables_small, out) > 0
    states = runs.run_handover(spark, tables_small, out)
    assert sum(states.values()) == n
    assert sinks.read_links(spark, os.path.join(out, "next_downloads")).count() == states.get("pending", 0) + states.get("failed", 0)
    assert spark.read.parquet(os.path.join(out, "next_extractions")).count() == states.get("downloaded", 0)


def test_labelling_gate_writes_nothing_below_minimum(spark, tables_small):
    out = tempfile.mkdtemp()
    assert runs.run_labelling(spark, tables_small, out, minimum=10_000) is None
    assert not os.path.exists(os.path.join(out, "dataset"))
    assert os.path.isdir(os.path.join(out, "quarantine"))


def test_labelling_writes_balanced_csv(spark, tables_small):
    out = tempfile.mkdtemp()
    n = runs.run_labelling(spark, tables_small, out, minimum=1)
    rows = sinks.read_labelled_csv(spark, os.path.join(out, "dataset")).toPandas()
    assert n == len(rows) and rows.label.astype(int).value_counts().nunique() == 1


def test_training_from_csv_saves_model_and_summary(spark, tables_small):
    out = tempfile.mkdtemp()
    train_csv, val_csv = os.path.join(out, "train"), os.path.join(out, "validation")
    bad = spark.createDataFrame([(9, "x", "Not a label")], "row_id long, exchange string, label string")
    sinks.write_dataset(excerpts.train_rows(spark, tables_small).withColumn("label", F.col("label").cast("string"))
                        .unionByName(bad, allowMissingColumns=True), train_csv)
    sinks.write_dataset(excerpts.validation_rows(spark, tables_small), val_csv)
    summary = runs.run_training(spark, train_csv, val_csv, out, register=out).first()
    assert summary.best_model in ("logistic", "svm")
    assert 0 <= summary.f1 <= 1
    assert summary.files_used_for_training == excerpts.train_rows(spark, tables_small).count()
    assert os.path.isdir(os.path.join(out, "models", "best_model"))
    assert [r.label for r in spark.read.parquet(os.path.join(out, "quarantine", "train")).collect()] == ["Not a label"]
    assert runs.run_scoring(spark, tables_small, os.path.join(out, "models", "best_model"), out) > 0
    assert runs.run_registered_scoring(spark, tables_small, out, os.path.join(out, "registered")) > 0


def test_register_names_the_last_run_and_nothing_before_the_first(spark, tables_small):
    folder = tempfile.mkdtemp()
    with pytest.raises(FileNotFoundError):
        runs.run_registered_scoring(spark, tables_small, folder, folder)
    for run in ("/models/first", "/models/second ü"):
        register.use_run(spark, folder, run)
        assert register.run_in_use(spark, folder) == run
