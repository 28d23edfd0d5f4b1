"""Download bookkeeping over the table of report fetch attempts: stored file
names, the documents table, the retry list and outcome summaries.

Per-key selections use ``max_by`` so Spark combines map-side: each task sends
at most one candidate per key across the shuffle, even for a URL or file name
that holds a large share of the attempts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopelens.functions import links as L

PDF_MAGIC_HEX = "255044462D"  # the bytes '%PDF-'


def report_file_names(fetches: DataFrame) -> DataFrame:
    """(url, file_name) for each distinct fetched URL."""
    urls = fetches.select("url").distinct()
    return urls.select("url", L.report_file_name(F.col("url")).alias("file_name"))


def successful(fetches: DataFrame) -> DataFrame:
    return fetches.where((F.col("status") == 200) & F.col("content").isNotNull())


def stored_documents(fetches: DataFrame, with_content: bool = True) -> DataFrame:
    """One row per file name among successful attempts: the latest requested_at,
    then greatest url, then greatest fetch_id. ``with_content=False`` carries
    only the byte count, so no document bytes cross the shuffle."""
    ok = successful(fetches).withColumn("file_name", L.report_file_name(F.col("url")))
    payload = ["url", "fetch_id"] + (["content"] if with_content else []) + [F.length("content").cast("long").alias("size")]
    best = ok.groupBy("file_name").agg(
        F.max_by(F.struct(*payload), F.struct("requested_at", "url", "fetch_id")).alias("b"))
    cols = ["file_name", "b.url", "b.fetch_id"] + (["b.content"] if with_content else []) + ["b.size"]
    return best.select(*cols)


def merge_documents(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply a batch of attempts to a documents table; idempotent and order-free,
    because the winner per file name is a maximum over an associative key."""
    as_attempts = stored.select(
        "url", "fetch_id", "content", F.lit(200).alias("status"),
        F.col("requested_at") if "requested_at" in stored.columns else F.lit(None).cast("timestamp").alias("requested_at"))
    return stored_documents(as_attempts.unionByName(batch.select("url", "fetch_id", "content", "status", "requested_at")))


def failed_download_retry_list(fetches: DataFrame) -> DataFrame:
    """URLs with no successful attempt, with their attempt count and last outcome."""
    ok = (F.col("status") == 200) & F.col("content").isNotNull()
    per_url = fetches.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or(F.coalesce(ok, F.lit(False))).alias("any_ok"),
        F.max_by(F.struct("status", "error", "requested_at"), F.struct("requested_at", "fetch_id")).alias("last"))
    return per_url.where(~F.col("any_ok")).select(
        "url", F.col("attempts").cast("long"), F.col("last.status").alias("last_status"),
        F.col("last.error").alias("last_error"), F.col("last.requested_at").alias("last_requested_at"))


def fetch_outcome(status: F.Column, content: F.Column) -> F.Column:
    """ok / not_pdf / http_error / no_response for one attempt."""
    is_pdf = F.coalesce(F.hex(F.substring(content, 1, 5)) == F.lit(PDF_MAGIC_HEX), F.lit(False))
    return (F.when(status.isNull(), F.lit("no_response"))
            .when((status == 200) & is_pdf, F.lit("ok"))
            .when(status == 200, F.lit("not_pdf"))
            .otherwise(F.lit("http_error")))


def fetch_outcomes_by_status(fetches: DataFrame) -> DataFrame:
    """Attempts and distinct URLs per (host, outcome)."""
    tagged = fetches.select(L.url_host(F.col("url")).alias("host"),
                            fetch_outcome(F.col("status"), F.col("content")).alias("outcome"), "url")
    return tagged.groupBy("host", "outcome").agg(
        F.count(F.lit(1)).alias("attempts"), F.countDistinct("url").alias("distinct_urls"))


def undownloaded_links(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Discovered links with no attempt at all."""
    return links.select("url").join(fetches.select("url").distinct(), "url", "left_anti")


def unextracted_documents(fetches: DataFrame, pages: DataFrame) -> DataFrame:
    """Stored documents whose file name has no extracted page row."""
    docs = stored_documents(fetches, with_content=False)
    return docs.join(pages.select("file_name").distinct(), "file_name", "left_anti").select("file_name", "url", "size")


def handover(links: DataFrame, fetches: DataFrame, pages: DataFrame) -> DataFrame:
    """(url, file_name, state, attempts) of every discovered link: how far earlier runs got with it.

    The state is the first that holds: ``extracted`` if there are pages under the
    file name, ``downloaded`` if an attempt brought content, ``failed`` if there
    are attempts, else ``pending``.
    """
    got = (F.col("status") == 200) & F.col("content").isNotNull()
    tried = fetches.groupBy("url").agg(F.count(F.lit(1)).alias("tries"), F.count_if(got).alias("good"))
    extracted = pages.select("file_name", F.lit(True).alias("extracted")).distinct()
    state = (F.when(F.col("extracted"), "extracted").when(F.col("good") > 0, "downloaded")
             .when(F.col("tries") > 0, "failed").otherwise("pending"))
    return (links.select("url", L.report_file_name(F.col("url")).alias("file_name"))
            .join(tried, "url", "left").join(extracted, "file_name", "left")
            .select("url", "file_name", state.alias("state"), F.coalesce("tries", F.lit(0)).alias("attempts")))
