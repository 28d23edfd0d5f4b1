"""Physical-plan properties the jobs rely on at scale."""

from pyspark.sql import functions as F

from scopelens.operators.documents import label_texts
from scopelens.operators.sampling import balanced_draws
from scopelens.plans import acquire


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labelling_is_one_narrow_jvm_stage(spark, tables_small):
    texts = (spark.read.parquet(f"{tables_small}/text_files.parquet")
             .select("path", F.substring_index("path", "/", -1).alias("file_name"),
                     F.col("content").cast("string").alias("text")))
    plan = _plan(label_texts(texts))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
    assert plan.count("lower(") <= 2


def test_scans_prune_columns_and_push_filters(spark, tables_small):
    import re

    plan = _plan(acquire.discover_report_links(spark, tables_small))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("page_id" not in s and "fetched_at" not in s for s in schemas)
    assert "EqualTo(status,200)" in plan


def test_class_draws_limit_rows_before_the_shuffle(spark, tables_small):
    rows = spark.read.parquet(f"{tables_small}/labelled_excerpts.parquet").select("row_id", "label")
    df = balanced_draws(rows)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)
