"""Round trips through the writers and readers, and the Python-side stages
(fetching, PDF page extraction, batch encoding) run with stand-in callables
defined here, so failures become rows and nothing leaves the process."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from scopelens.operators.embeddings import embed
from scopelens.operators.extraction import extract_pages, fetch_urls
from scopelens.sources import sinks


def test_links_round_trip(spark):
    path = os.path.join(tempfile.mkdtemp(), "urls")
    df = spark.createDataFrame([("https://a.example/x_2021.pdf",), ("https://a.example/y?q=1#f",)], "url string")
    sinks.write_links(df, path)
    assert sorted(r.url for r in sinks.read_links(spark, path).collect()) == sorted(r.url for r in df.collect())


def test_dataset_csv_keeps_newlines_quotes_and_spaces(spark):
    path = os.path.join(tempfile.mkdtemp(), "dataset")
    rows = [("NYSE", "ABC", "2021", '  Scope 3 "value"\nnext line ', 1, "NYSE_ABC_2021"),
            ("Unknown", "Unknown", "Unknown", None, 0, "report_ff")]
    df = spark.createDataFrame(rows, "company_name string, exchange string, year string, text_excerpt string, "
                                     "label int, original_filename string")
    sinks.write_dataset(df, path)
    back = sinks.read_labelled_csv(spark, path)
    got = sorted((r.company_name, r.text_excerpt, int(r.label)) for r in back.collect())
    assert got == sorted([("NYSE", rows[0][3], 1), ("Unknown", None, 0)])


def test_missing_required_column_fails(spark):
    path = os.path.join(tempfile.mkdtemp(), "bad")
    spark.createDataFrame([("x",)], "text_excerpt string").write.option("header", True).csv(path)
    with pytest.raises(ValueError, match="label"):
        sinks.read_labelled_csv(spark, path)


def test_extract_pages_skips_failing_documents(spark):
    def extractor(content: bytes):
        # Stand-in parser: pages separated by form feeds; a body without the
        # PDF header is treated as unreadable.
        if not content.startswith(b"%PDF-"):
            raise ValueError("not a PDF")
        return [p.decode() or None for p in content[5:].split(b"\x0c")]

    docs = spark.createDataFrame([("a.pdf", b"%PDF-one\x0ctwo\x0c"), ("b.pdf", b"<html>")],
                                 "file_name string, content binary")
    rows = sorted(extract_pages(docs, extractor).collect(), key=lambda r: (r.file_name, r.page_no or 0))
    assert [(r.file_name, r.page_no, r.text) for r in rows if r.error is None] == [
        ("a.pdf", 1, "one"), ("a.pdf", 2, "two"), ("a.pdf", 3, None)]
    bad = [r for r in rows if r.error is not None]
    assert len(bad) == 1 and bad[0].file_name == "b.pdf" and bad[0].page_no is None


def test_fetch_records_status_and_errors_per_url(spark):
    def fetcher(url, timeout):
        # Stand-in HTTP client: answers from a fixed table, times out otherwise.
        table = {"https://h1.example/ok": (200, b"%PDF-x"), "https://h1.example/missing": (404, b"")}
        if url not in table:
            raise TimeoutError("timed out")
        return table[url]

    urls = spark.createDataFrame([("https://h1.example/ok",), ("https://h1.example/missing",),
                                  ("https://h2.example/slow",), ("https://h1.example/ok",)], "url string")
    got = {r.url: r for r in fetch_urls(urls, fetcher, delay=0).collect()}
    assert len(got) == 3
    assert got["https://h1.example/ok"].status == 200 and got["https://h1.example/ok"].error is None
    assert got["https://h1.example/missing"].status == 404
    assert got["https://h2.example/slow"].status is None and "timed out" in got["https://h2.example/slow"].error


def test_embed_runs_encoder_on_normalised_text(spark):
    def make_encoder():
        # Stand-in encoder: length and vowel count of each text, not a real model.
        def encode(texts):
            return np.array([[len(t), sum(c in "aeiou" for c in t)] for t in texts], dtype=np.float32)
        return encode

    df = spark.createDataFrame([(1, "Scope 3, Emissions!"), (2, None)], "row_id long, text_excerpt string")
    got = {r.row_id: r.embedding for r in embed(df, make_encoder).collect()}
    assert got[1] == [float(len("scope 3 emissions")), 6.0]
    assert got[2] == [3.0, 1.0]
