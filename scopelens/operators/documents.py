"""Document assembly from extracted PDF pages, extraction quality, and the
labelled dataset rows built from report texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopelens.functions import labeling as LB
from scopelens.functions.text import WHITE

# Pages are assembled in chunks of this many page numbers first, so a very
# long document is concatenated by several tasks before its final join.
PAGE_CHUNK = 1024

_STEM = r"^(.*[^.].*)\.[^.]*$"


def text_file_name(source: F.Column) -> F.Column:
    """Source name with its last extension replaced by '.txt' (leading dots are
    not an extension; a name without one just gets '.txt')."""
    stem = F.when(source.rlike(_STEM), F.regexp_extract(source, _STEM, 1)).otherwise(source)
    return F.concat(stem, F.lit(".txt"))


def kept_pages(pages: DataFrame) -> DataFrame:
    """One row per (file_name, page_no): the latest extracted_at, then the
    greatest text with null lowest. Also counts the input rows of the key."""
    # Nulls are the lowest values, so the struct carries the text once, as value and as key.
    return pages.groupBy("file_name", "page_no").agg(
        F.max(F.struct("extracted_at", "text")).alias("last"),
        F.count(F.lit(1)).alias("rows"),
        F.min("extracted_at").alias("first_extracted_at")).select(
        "file_name", "page_no", "last.text", "rows", "first_extracted_at", F.col("last.extracted_at").alias("last_extracted_at"))


def assemble_texts(pages: DataFrame, chunk: int = PAGE_CHUNK) -> DataFrame:
    """(file_name, source_file, pages, text): kept pages in ascending page_no,
    each followed by '\\n' (null text reads as empty)."""
    kept = kept_pages(pages).select("file_name", "page_no", "text")
    line = F.struct("page_no", F.concat(F.coalesce("text", F.lit("")), F.lit("\n")).alias("t"))
    parts = (kept.groupBy("file_name", F.floor(F.col("page_no") / chunk).alias("chunk"))
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list(line)), lambda s: s["t"]), "").alias("t"),
                  F.count(F.lit(1)).alias("n")))
    docs = parts.groupBy("file_name").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "t"))), lambda s: s["t"]), "").alias("text"),
        F.sum("n").alias("pages"))
    return docs.select(text_file_name(F.col("file_name")).alias("file_name"),
                       F.col("file_name").alias("source_file"), F.col("pages").cast("long"), "text")


def page_extraction_quality(pages: DataFrame) -> DataFrame:
    kept = kept_pages(pages)
    blank = F.col("text").isNotNull() & F.col("text").rlike(rf"(?U)^[{WHITE}]*\z")
    return kept.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("text").isNull()).alias("null_pages"),
        F.count_if(blank).alias("blank_pages"),
        F.coalesce(F.sum(F.length("text")), F.lit(0)).cast("long").alias("chars"),
        (F.sum("rows") - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
        F.min("first_extracted_at").alias("first_extracted_at"),
        F.max("last_extracted_at").alias("last_extracted_at"),
    ).select("file_name", F.col("pages").cast("long"), F.col("null_pages").cast("long"),
             F.col("blank_pages").cast("long"), "chars", "duplicate_rows", "first_extracted_at", "last_extracted_at")


def label_texts(texts: DataFrame, key: str = "path", layout: str = "as_written") -> DataFrame:
    """One labelled dataset row per text: metadata from the file name, the
    keyword-anchored excerpt, the rule label and reason on that excerpt, and the
    source name without '.txt'. One narrow stage: no shuffle, no Python."""
    meta = LB.parse_metadata(F.col("file_name"), layout)
    step = LB.with_excerpt(texts.select(key, "file_name", "text")).drop("text")
    step = LB.with_rule_label(step)
    return step.select(
        key, meta["company_name"].alias("company_name"), meta["exchange"].alias("exchange"),
        meta["year"].alias("year"), "text_excerpt", "label", "reason",
        F.replace(F.col("file_name"), F.lit(".txt"), F.lit("")).alias("original_filename"),
        LB.listing_exchange(F.col("file_name")).alias("listing_exchange"))


def disclosure_counts(labelled: DataFrame) -> DataFrame:
    """Reports per (listing_exchange, year, label, reason)."""
    return (labelled.groupBy("listing_exchange", "year", "label", "reason")
            .agg(F.count(F.lit(1)).alias("reports")))


def disclosure_rates(sector_files: DataFrame, labelled: DataFrame) -> DataFrame:
    """(slug, year, reports, disclosing, share) of the labelled reports that each sector leads to.

    ``sector_files`` has (slug, source_file), ``labelled`` one row per source_file.
    """
    found = sector_files.distinct().join(labelled.select("source_file", "year", "label"), "source_file")
    counts = found.groupBy("slug", "year").agg(F.count(F.lit(1)).alias("reports"), F.count_if(F.col("label") == 1).alias("disclosing"))
    return counts.withColumn("share", F.col("disclosing") / F.col("reports"))


def disclosure_register(wanted: DataFrame, linked: DataFrame, labelled: DataFrame) -> DataFrame:
    """(company_url, year, status, reports, read_reports) for every row of ``wanted`` (company_url, year).

    ``linked`` has (company_url, year, source_file), ``labelled`` one row (source_file,
    label) per report that was read.
    """
    files = linked.distinct().join(labelled.select("source_file", "label"), "source_file", "left")
    counts = files.groupBy("company_url", "year").agg(
        F.count(F.lit(1)).alias("reports"), F.count("label").alias("read_reports"), F.max("label").alias("best"))
    status = (F.when(F.col("best") == 1, "discloses").when(F.col("read_reports") > 0, "not_disclosing")
              .when(F.col("reports") > 0, "unread").otherwise("no_report"))
    return wanted.join(counts, ["company_url", "year"], "left").select(
        "company_url", "year", status.alias("status"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("reports", "read_reports")])
