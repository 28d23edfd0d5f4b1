"""Streaming jobs fed in several out-of-order files must end equal to the
batch jobs over the whole table, and a rerun on the same work folder must
leave the result unchanged."""

import os
import shutil
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest

from scopelens.plans import acquire, reports
from scopelens.streaming import jobs
from tests.reference_compare import canon


def _split_tables(src: str, name: str, parts: int = 4, extra=("sectors",), order_by=None) -> str:
    """Copy of ``src`` where table ``name`` is a folder of ``parts`` files.
    Rows are shuffled across the files, or, with ``order_by``, cut into
    consecutive chunks of that column's order, each chunk shuffled inside."""
    out = tempfile.mkdtemp(prefix="stream-in-")
    for t in extra:
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(out, f"{t}.parquet"))
    table = pq.read_table(os.path.join(src, f"{name}.parquet")).to_pandas()
    folder = os.path.join(out, f"{name}.parquet")
    os.makedirs(folder)
    if order_by is None:
        table = table.sample(frac=1.0, random_state=7).reset_index(drop=True)
        chunks = [table.iloc[i::parts] for i in range(parts)]
    else:
        table = table.sort_values(order_by).reset_index(drop=True)
        size = -(-len(table) // parts)
        chunks = [table.iloc[i * size:(i + 1) * size].sample(frac=1.0, random_state=i) for i in range(parts)]
    for i, chunk in enumerate(chunks):
        chunk.to_parquet(os.path.join(folder, f"part-{i:03d}.parquet"), index=False)
    return out


def _rows(df, cols):
    return canon([tuple(r[c] for c in cols) for r in df.collect()])


def test_stream_report_links_matches_batch(spark, tables_small):
    src = _split_tables(tables_small, "crawl_pages")
    work = tempfile.mkdtemp(prefix="stream-work-")
    got = jobs.stream_report_links(spark, src, work_dir=work, max_files_per_trigger=1)
    want = acquire.discover_report_links(spark, tables_small)
    assert _rows(got, ["url"]) == _rows(want, ["url"])
    # discovered_at: smallest over routes of the later of the two rows used.
    crawl = pq.read_table(os.path.join(tables_small, "crawl_pages.parquet")).to_pandas()
    links = acquire.classify_page_links(spark, tables_small).toPandas()
    seeds = set(acquire.seed_directory_urls(spark, tables_small).toPandas()["url"])
    pages = crawl[["page_id", "url", "status", "fetched_at"]]
    lk = links.merge(pages, on=["page_id", "url"])
    hop1 = lk[lk.url.isin(seeds) & (lk.status == 200) & lk.is_company]
    hop1 = pd.DataFrame({"company_url": "https://www.filingatlas.example" + hop1.href, "t1": hop1.fetched_at})
    hop2 = lk[lk.is_report][["url", "resolved_url", "fetched_at"]].rename(
        columns={"url": "company_url", "resolved_url": "report", "fetched_at": "t2"})
    routes = hop1.merge(hop2, on="company_url")
    routes["t"] = routes[["t1", "t2"]].max(axis=1)
    expect = routes.groupby("report")["t"].min()
    got_pd = got.toPandas().set_index("url")["discovered_at"]
    for url, t in expect.items():
        assert pd.Timestamp(got_pd[url]).tz_localize(None) == pd.Timestamp(t).tz_localize(None), url
    again = jobs.stream_report_links(spark, src, work_dir=work, max_files_per_trigger=1)
    assert _rows(again, ["url", "discovered_at"]) == _rows(got, ["url", "discovered_at"])


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stream_label_text_files_matches_batch(spark, tables_small, tables_odd, which):
    tables = tables_small if which == "small" else tables_odd
    src = _split_tables(tables, "text_files", extra=())
    got = jobs.stream_label_text_files(spark, src, work_dir=tempfile.mkdtemp(), max_files_per_trigger=1)
    want = reports.label_report_files(spark, tables)
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_stream_fetch_outcomes_hourly_counts_every_row(spark, tables_small):
    # Batches arrive in request-time order, as downloads are logged.
    src = _split_tables(tables_small, "pdf_fetches", extra=(), order_by="requested_at")
    got = jobs.stream_fetch_outcomes_hourly(spark, src, work_dir=tempfile.mkdtemp(), max_files_per_trigger=1)
    from pyspark.sql import functions as F

    from scopelens.operators.downloads import fetch_outcome
    fetches = spark.read.parquet(os.path.join(tables_small, "pdf_fetches.parquet"))
    want = (fetches.select(F.date_trunc("hour", "requested_at").alias("window_start"),
                           fetch_outcome(F.col("status"), F.col("content")).alias("outcome"))
            .groupBy("window_start", "outcome").agg(F.count(F.lit(1)).alias("attempts")))
    cols = ["window_start", "outcome", "attempts"]
    assert _rows(got, cols) == _rows(want, cols)


def test_stream_assemble_report_texts_matches_batch(spark, tables_small):
    src = _split_tables(tables_small, "report_pages", parts=5, extra=())
    got = jobs.stream_assemble_report_texts(spark, src, work_dir=tempfile.mkdtemp(), max_files_per_trigger=1)
    want = reports.assemble_report_texts(spark, tables_small)
    assert _rows(got, want.columns) == _rows(want, want.columns)
