"""Continuous versions of the crawl, labelling, download-outcome and page
assembly jobs.

Each job reads its input table as a stream, keeps its results in
``VersionedTable``s under a work folder (by default a fresh one below the
shared ``spark.checkpoint.dir``) with the stream checkpoint beside them, and
returns the final result table once all available input is processed.
Running a job again on the same work folder resumes from the checkpoint.
"""

from __future__ import annotations

import os
from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopelens import config
from scopelens.operators import crawl, documents
from scopelens.operators.downloads import fetch_outcome
from scopelens.sources import text_files as TF
from scopelens.sources.tables import new_work_dir, read_table
from scopelens.streaming.tables import BucketedTable, VersionedTable, read_stream, run_available

def _folder(spark: SparkSession, work_dir: Optional[str], purpose: str) -> str:
    return work_dir or new_work_dir(spark, purpose)


# --- report links -------------------------------------------------------------

def stream_report_links(spark: SparkSession, tables: str, work_dir: Optional[str] = None,
                        max_files_per_trigger: Optional[int] = None, base: str = config.SITE_BASE) -> DataFrame:
    """Report links found as crawl rows arrive in any order.

    Each batch adds its hop-1 edges (seed page -> company URL, at the seed
    row's fetched_at) and hop-2 edges (company page -> report URL, at the
    company row's fetched_at) to two edge tables, joins the new edges of each
    hop with all edges of the other, and merges the routes into the manifest
    keyed by URL, keeping the smallest max(fetched_at) over routes.
    """
    folder = _folder(spark, work_dir, "report_links")
    seeds = crawl.seed_urls(read_table(spark, tables, "sectors", ("slug", "directory_pages"))).select("url")
    hop1_t = VersionedTable(spark, os.path.join(folder, "hop1"))
    hop2_t = VersionedTable(spark, os.path.join(folder, "hop2"))
    manifest_t = VersionedTable(spark, os.path.join(folder, "manifest"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if manifest_t.committed(batch_id):
            return
        rows = batch.select("url", "status", "html", "fetched_at")
        seed_rows = crawl.ok_pages(rows).join(F.broadcast(seeds), "url", "left_semi")
        new1 = (crawl.page_links(seed_rows, base, keep=("url", "fetched_at")).where("is_company")
                .select(F.concat(F.lit(base), F.col("href")).alias("company_url"), F.col("fetched_at").alias("t1"))
                .groupBy("company_url").agg(F.min("t1").alias("t1")))
        new2 = (crawl.page_links(rows.where(F.col("html").isNotNull()), base, keep=("url", "fetched_at"))
                .where("is_report").select(F.col("url").alias("company_url"), F.col("resolved_url").alias("url"),
                                           F.col("fetched_at").alias("t2"))
                .groupBy("company_url", "url").agg(F.min("t2").alias("t2")))
        new1 = new1.persist()
        new2 = new2.persist()
        old1, old2, old_m = hop1_t.current(), hop2_t.current(), manifest_t.current()
        all1 = new1 if old1 is None else old1.unionByName(new1)
        all2 = new2 if old2 is None else old2.unionByName(new2)
        routes = new1.join(all2, "company_url").unionByName(all1.join(new2, "company_url"))
        found = routes.select("url", F.greatest("t1", "t2").alias("discovered_at"))
        merged = found if old_m is None else old_m.unionByName(found)
        merged = merged.groupBy("url").agg(F.min("discovered_at").alias("discovered_at"))
        hop1_t.commit(batch_id, all1.groupBy("company_url").agg(F.min("t1").alias("t1")))
        hop2_t.commit(batch_id, all2.groupBy("company_url", "url").agg(F.min("t2").alias("t2")))
        manifest_t.commit(batch_id, merged)
        new1.unpersist()
        new2.unpersist()

    stream = read_stream(spark, tables, "crawl_pages", max_files_per_trigger)
    run_available(stream, os.path.join(folder, "_checkpoint"), handle)
    current = manifest_t.current()
    if current is None:
        return spark.createDataFrame([], "url string, discovered_at timestamp")
    return current.select("url", "discovered_at")


# --- labelled text files ------------------------------------------------------

def stream_label_text_files(spark: SparkSession, tables: str, work_dir: Optional[str] = None,
                            max_files_per_trigger: Optional[int] = None, buckets: int = 1024) -> DataFrame:
    """Labelled rows kept current per path as text files land.

    Winners (latest modified_at, then greatest content, per candidate path),
    labelled rows and quarantined files are bucketed tables keyed by path.
    Each batch reads only the buckets its paths fall in, merges its rows into
    their winners, relabels those buckets and rewrites just them. Winners
    that are not valid UTF-8 go to quarantine instead of the labelled table.
    """
    folder = _folder(spark, work_dir, "labelled_files")
    winners_t = BucketedTable(spark, os.path.join(folder, "winners"), "path", buckets)
    labelled_t = BucketedTable(spark, os.path.join(folder, "labelled"), "path", buckets)
    quarantine_t = BucketedTable(spark, os.path.join(folder, "quarantine"), "path", buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if labelled_t.committed(batch_id):
            return
        new = (TF.candidate_files(batch.select("path", "modified_at", "content"))
               .select("path", "modified_at", "content").withColumn("bucket", winners_t.bucket_of()).persist())
        # One value per touched bucket reaches the driver.
        touched = [r.bucket for r in new.select("bucket").distinct().collect()]
        if not touched:
            new.unpersist()
            return
        old = winners_t.read(touched)
        merged = new if old is None else old.select(*new.columns).unionByName(new)
        winners = (TF.candidate_files(merged.drop("bucket")).select("path", "modified_at", "content")
                   .withColumn("bucket", winners_t.bucket_of()).persist())
        decoded = TF.decode_files(TF.candidate_files(winners.drop("bucket")))
        labelled = (documents.label_texts(decoded.where(F.col("error").isNull()).drop("error"))
                    .drop("listing_exchange").withColumn("bucket", labelled_t.bucket_of()))
        bad = (decoded.where(F.col("error").isNotNull()).select("path", "file_name", "error")
               .withColumn("bucket", quarantine_t.bucket_of()))
        winners_t.commit(batch_id, winners, touched)
        quarantine_t.commit(batch_id, bad, touched)
        labelled_t.commit(batch_id, labelled, touched)
        winners.unpersist()
        new.unpersist()

    stream = read_stream(spark, tables, "text_files", max_files_per_trigger)
    run_available(stream, os.path.join(folder, "_checkpoint"), handle)
    current = labelled_t.read()
    cols = ("path", "company_name", "exchange", "year", "text_excerpt", "label", "reason", "original_filename")
    if current is None:
        return spark.createDataFrame([], ", ".join(f"{c} {'int' if c == 'label' else 'string'}" for c in cols))
    return current.select(*cols)


# --- download outcomes per hour ---------------------------------------------------

def stream_fetch_outcomes_hourly(spark: SparkSession, tables: str, work_dir: Optional[str] = None,
                                 max_files_per_trigger: Optional[int] = None,
                                 lateness: str = "30 days") -> DataFrame:
    """Attempts per tumbling UTC hour of requested_at and outcome.

    A watermarked streaming aggregation keeps one count per open window and
    drops windows older than the watermark; each batch's updated counts are
    upserted into the result table by (window_start, outcome).
    """
    folder = _folder(spark, work_dir, "fetch_outcomes")
    counts_t = VersionedTable(spark, os.path.join(folder, "counts"))
    stream = read_stream(spark, tables, "pdf_fetches", max_files_per_trigger)
    agg = (stream.withWatermark("requested_at", lateness)
           .select(F.window("requested_at", "1 hour").alias("w"),
                   fetch_outcome(F.col("status"), F.col("content")).alias("outcome"))
           .groupBy("w", "outcome").agg(F.count(F.lit(1)).alias("attempts"))
           .select(F.col("w.start").alias("window_start"), "outcome", F.col("attempts").cast("long")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if counts_t.committed(batch_id):
            return
        old = counts_t.current()
        merged = batch if old is None else old.join(batch.select("window_start", "outcome"),
                                                    ["window_start", "outcome"], "left_anti").unionByName(batch)
        counts_t.commit(batch_id, merged)

    run_available(agg, os.path.join(folder, "_checkpoint"), handle, output_mode="update")
    current = counts_t.current()
    if current is None:
        return spark.createDataFrame([], "window_start timestamp, outcome string, attempts long")
    return current.select("window_start", "outcome", "attempts")


# --- assembled report texts ---------------------------------------------------------

def stream_assemble_report_texts(spark: SparkSession, tables: str, work_dir: Optional[str] = None,
                                 max_files_per_trigger: Optional[int] = None, buckets: int = 1024) -> DataFrame:
    """Report texts rebuilt for every document a batch of pages touches.

    Pages are appended to a page store partitioned by a hash bucket of the
    file name. The touched documents are reassembled from all their stored
    pages, and only the text buckets they fall in are rewritten.
    """
    folder = _folder(spark, work_dir, "report_texts")
    store = os.path.join(folder, "pages")
    texts_t = BucketedTable(spark, os.path.join(folder, "texts"), "source_file", buckets)
    bucket = F.pmod(F.xxhash64("file_name"), F.lit(buckets)).cast("int")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if texts_t.committed(batch_id):
            return
        new = batch.select("file_name", "page_no", "text", "extracted_at").withColumn("bucket", bucket)
        # A replayed batch rewrites the same folder, so the store is idempotent.
        new.write.mode("overwrite").parquet(os.path.join(store, f"batch_id={batch_id}"))
        # One value per touched bucket reaches the driver.
        touched = [r.bucket for r in spark.read.parquet(os.path.join(store, f"batch_id={batch_id}"))
                   .select("bucket").distinct().collect()]
        if not touched:
            return
        pages = spark.read.option("basePath", store).parquet(store).where(F.col("bucket").isin(touched))
        rebuilt = documents.assemble_texts(pages.select("file_name", "page_no", "text", "extracted_at"))
        rebuilt = rebuilt.withColumn("bucket", F.pmod(F.xxhash64("source_file"), F.lit(buckets)).cast("int"))
        texts_t.commit(batch_id, rebuilt, touched)

    stream = read_stream(spark, tables, "report_pages", max_files_per_trigger)
    run_available(stream, os.path.join(folder, "_checkpoint"), handle)
    current = texts_t.read()
    if current is None:
        return spark.createDataFrame([], "file_name string, source_file string, pages long, text string")
    return current.select("file_name", "source_file", "pages", "text")
