"""Content-addressed WARC archive.

Payload bytes are stored once per SHA-256 digest; record headers are kept
apart, exactly as they stand in the WARC record. Joining the two by digest
gives back the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 1000
CRLF = "\r\n"


def _header_block(min_bytes: int) -> Column:
    """The record's header lines, ending in an empty line. Line breaks in a URL
    would end the header, so they are percent-encoded."""
    url = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    revisit = F.col("record_type") == "revisit"
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF))
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.coalesce(
            F.concat(F.lit("<urn:page:"), F.col("page_id"), F.lit(">")),
            F.concat(F.lit("<urn:unnumbered-page:"), F.sha2(F.concat_ws(" ", "digest", url), 256), F.lit(">")))),
        line("WARC-Target-URI", url),
        F.when(revisit, line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("keeper"), F.lit(">"))))
        .otherwise(""),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
                              f"identical-payload-digest{CRLF}")).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes"))),
        F.lit(CRLF))


def write_archive(pages: DataFrame, folder: str, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per page to ``folder``/headers and each distinct payload
    once to ``folder``/payloads.

    The payload is the page's html in UTF-8; null counts as empty. Of pages with
    equal payloads of at least ``min_bytes`` bytes the one with the largest
    ``page_id`` becomes the response and the others revisit it. Digests and the
    payload's length must both agree for payloads to count as equal.

    Repeated rows give one record each. Pages without ``page_id`` are named by their
    URL and payload; they revisit a page with an id, or are responses if none has
    their payload.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    light = pages.select("page_id", "url", F.sha2(body, 256).alias("digest"), F.sha1(body).alias("sha1"),
                         F.octet_length(body).cast("long").alias("bytes"))
    keepers = light.groupBy("digest", "bytes").agg(F.max("page_id").alias("keeper"))
    typed = light.join(keepers, ["digest", "bytes"]).withColumn(
        "record_type", F.when((F.col("bytes") >= min_bytes) & (~F.col("page_id").eqNullSafe(F.col("keeper"))), "revisit")
        .otherwise("response"))
    typed.select("digest", _header_block(min_bytes).alias("header")).write.parquet(f"{folder}/headers")
    (pages.select(body.alias("payload"))
     .groupBy(F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("bytes"))
     .agg(F.first("payload").alias("payload")).select("digest", "payload").write.parquet(f"{folder}/payloads"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Original records: ``header``, ``payload`` and the fields the header names.

    A stored payload whose bytes no longer have its digest fails the job.
    """
    field = lambda name, pattern: F.regexp_extract("header", f"\r\n{name}: {pattern}\r\n", 1)
    payloads = (spark.read.parquet(f"{folder}/payloads")
                .withColumn("digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest"))
                            .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))))
    return spark.read.parquet(f"{folder}/headers").join(payloads, "digest").select(
        field("WARC-Record-ID", "<urn:page:(-?\\d+)>").try_cast("long").alias("page_id"),
        field("WARC-Target-URI", "([^\r]*)").alias("url"),
        field("WARC-Type", "(\\w+)").alias("record_type"),
        F.expr("try_cast(" + "regexp_extract(header, '\r\nWARC-Refers-To: <urn:page:(-?[0-9]+)>', 1) AS long)")
        .alias("refers_to"),
        field("WARC-Payload-Digest", "sha1:(\\w+)").alias("header_sha1"),
        "header", "payload")


def archived_pages(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` in ``folder``, read the records back and describe each."""
    write_archive(pages, folder)
    return read_archive(spark, folder).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), "record_type", "refers_to", "url")
