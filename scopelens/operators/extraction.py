"""Per-document work in Python: fetching URLs over HTTP and turning PDF bytes
into page texts.

Both run inside Spark tasks with ``mapInPandas`` (Arrow batches). A deployment can
plug in its own HTTP client or PDF reader; a failure becomes an ``error`` value on
that row and never fails the task.
"""

from __future__ import annotations

import time
from typing import Callable, Iterator, Optional

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopelens.functions.links import url_host
from scopelens.functions.pdf import page_texts

FETCH_SCHEMA = "url string, status int, content binary, error string"

# An extractor maps PDF bytes to the list of page texts (None for a page
# without a text layer); it raises on a document it cannot parse.
Extractor = Callable[[bytes], list]
# A fetcher maps a URL and a timeout to (status, body bytes); it raises on a
# request that gets no response.
Fetcher = Callable[[str, float], tuple]


def read_documents(docs: DataFrame, key: str = "file_name", extractor: Extractor = page_texts) -> DataFrame:
    """(key, pages, error) from (key, content): the page texts of every document in
    order, or null and the message of what went wrong."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch[key], batch["content"]):
                try:
                    row = (name, extractor(bytes(content) if content is not None else b""), None)
                except Exception as exc:  # one bad document must not fail the task
                    row = (name, None, f"{type(exc).__name__}: {exc}")
                yield pd.DataFrame([row], columns=[key, "pages", "error"])

    return docs.select(key, "content").mapInPandas(run, f"{key} string, pages array<string>, error string")


def extract_pages(docs: DataFrame, extractor: Extractor = page_texts) -> DataFrame:
    """(file_name, page_no, text, error) from (file_name, content).

    A document that parses gives one row per page (1-based, text null for a
    page without text, empty for an empty page). A document whose parsing
    raises gives one row with page_no and text null and the error message;
    none of its pages are kept.
    """
    return read_documents(docs, "file_name", extractor).select(
        "file_name", F.posexplode_outer("pages").alias("place", "text"), "error").select(
        "file_name", (F.col("place") + 1).alias("page_no"), "text", "error")


def fetch_urls(urls: DataFrame, fetcher: Fetcher, timeout: float = 10.0, delay: float = 2.0,
               partitions: Optional[int] = None) -> DataFrame:
    """(url, status, content, error): each distinct URL fetched once.

    URLs are grouped by host so that one task talks to one host and the pause
    between its requests is a per-host politeness delay; different hosts are
    fetched in parallel. Write the result before using it twice, so the URLs
    are not fetched again on recomputation.
    """
    distinct = urls.select("url").distinct()
    by_host = (distinct.repartition(partitions, url_host(F.col("url"))) if partitions
               else distinct.repartition(url_host(F.col("url"))))
    by_host = by_host.sortWithinPartitions(url_host(F.col("url")), "url")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for url in batch["url"]:
                try:
                    status, body = fetcher(url, timeout)
                    out.append((url, status, body, None if status == 200 else f"HTTP {status}"))
                except Exception as exc:  # a failed request becomes a row
                    out.append((url, None, None, f"{type(exc).__name__}: {exc}"))
                if delay:
                    time.sleep(delay)
            yield pd.DataFrame(out, columns=["url", "status", "content", "error"]).astype({"status": "Int32"})

    return by_host.mapInPandas(run, FETCH_SCHEMA)


def urllib_fetcher(url: str, timeout: float) -> tuple:
    """Plain HTTP GET with the standard library; HTTP errors keep their status."""
    import urllib.error
    import urllib.request

    req = urllib.request.Request(url, headers={"User-Agent": "Mozilla/5.0 (compatible; report-crawler)"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read()
    except urllib.error.HTTPError as err:
        return err.code, err.read()
