"""Exact counts and repeatability of draws, resampling and folds, checked on
the stored tables and on small frames built here."""

import pytest
from pyspark.sql import functions as F

from scopelens.operators import sampling as S
from scopelens.plans import excerpts


def test_balanced_sample_counts_and_distinct_draws(spark, tables_small):
    df = excerpts.balanced_sample(spark, tables_small).toPandas()
    rows = excerpts.train_rows(spark, tables_small, ("row_id", "label")).toPandas()
    t = min(len(rows) // 2, 168)
    for lab in (0, 1):
        part = df[df.label == lab]
        assert sorted(part.draw) == list(range(1, t + 1))
        assert set(part.row_id) <= set(rows[rows.label == lab].row_id)
        if (rows.label == lab).sum() >= t:
            assert part.row_id.is_unique


def test_balanced_sample_small_class_draws_with_replacement(spark):
    # Made-up rows: class 1 has 2 rows, fewer than t = 5 draws.
    rows = [(i, 0) for i in range(1, 9)] + [(101, 1), (102, 1)]
    df = spark.createDataFrame(rows, "row_id long, label int")
    out = S.balanced_draws(df, cap=168, seed=3).toPandas()
    assert len(out[out.label == 1]) == 5 and set(out[out.label == 1].row_id) <= {101, 102}
    assert out[out.label == 0].row_id.is_unique and len(out[out.label == 0]) == 5


def test_balanced_sample_empty_class_is_an_error(spark):
    df = spark.createDataFrame([(1, 0), (2, 0), (3, 0)], "row_id long, label int")
    with pytest.raises(Exception, match="class 1 has no rows"):
        S.balanced_draws(df).collect()


def test_draws_do_not_depend_on_partitioning(spark, tables_small):
    rows = excerpts.train_rows(spark, tables_small, ("row_id", "label"))
    a = sorted(map(tuple, S.balanced_draws(rows.repartition(1)).collect()))
    b = sorted(map(tuple, S.balanced_draws(rows.repartition(7, "row_id")).collect()))
    assert a == b
    f1 = sorted(map(tuple, S.stratified_folds(rows.repartition(3)).collect()))
    f2 = sorted(map(tuple, S.stratified_folds(rows.repartition(5, "label")).collect()))
    assert f1 == f2


def test_undersample_keeps_smallest_class_size(spark, tables_odd):
    df = excerpts.undersample_majority(spark, tables_odd).toPandas()
    rows = excerpts.train_rows(spark, tables_odd, ("row_id", "label")).toPandas()
    m = rows.label.value_counts().min()
    assert (df.label.value_counts() == m).all() and df.row_id.is_unique


def test_stratified_folds_balanced_within_label(spark, tables_odd):
    df = excerpts.stratified_folds(spark, tables_odd).toPandas()
    for _lab, part in df.groupby("label"):
        sizes = part.fold.value_counts().reindex(range(5), fill_value=0)
        assert sizes.max() - sizes.min() <= 1
    assert df.row_id.is_unique


def test_grouped_folds_keep_sources_together(spark, tables_small):
    df = excerpts.grouped_folds_by_source(spark, tables_small).toPandas()
    assert (df.groupby("original_filename").fold.nunique() == 1).all()
    if df.original_filename.nunique() >= 5:
        assert df.fold.nunique() == 5


def test_class_weights_sum_to_n_over_k(spark, tables_small):
    df = excerpts.class_weights(spark, tables_small).toPandas()
    n, k = len(df), df.label.nunique()
    for _lab, part in df.groupby("label"):
        assert abs(part.weight.sum() - n / k) < 1e-9


def test_balanced_dataset_rows_match_labelled_rows(spark, tables_small):
    from scopelens.operators.documents import label_texts
    from scopelens.sources.text_files import readable_texts

    listing = spark.read.parquet(f"{tables_small}/text_files.parquet")
    rows = label_texts(readable_texts(listing)).drop("listing_exchange", "reason")
    out = S.balanced_dataset(rows, key="path", cap=168, seed=1)
    n = rows.count()
    t = min(n // 2, 168)
    got = out.collect()
    assert len(got) == 2 * t
    pool = {tuple(r) for r in rows.drop("path").collect()}
    assert all(tuple(r) in pool for r in got)
    again = [tuple(r) for r in S.balanced_dataset(rows.repartition(3), key="path", cap=168, seed=1).collect()]
    assert [tuple(r) for r in got] == again


def test_ranked_within_is_a_permutation(spark):
    df = spark.range(0, 1000).select(F.col("id").alias("k"), (F.col("id") % 3).alias("g"))
    ranked = S.ranked_within(df, "g", "k", seed=5, buckets=16).toPandas()
    for _g, part in ranked.groupby("g"):
        assert sorted(part["rank"]) == list(range(1, len(part) + 1))


def test_draws_do_not_depend_on_the_number_of_buckets(spark):
    rows = spark.range(500).select(F.col("id").alias("row_id"), (F.col("id") % 2).cast("int").alias("label"))
    ranks = [{r.row_id: r["rank"] for r in S.ranked_within(rows, "label", "row_id", 7, buckets=b, rows_per_bucket=n).collect()}
             for b, n in ((1, 1000), (64, 1000), (1, 3))]
    assert ranks[0] == ranks[1] == ranks[2]
