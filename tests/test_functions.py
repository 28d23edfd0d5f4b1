"""Edge cases of the row expressions, each checked against a plain-Python
statement of the same rule on values built here."""

import html
import random
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from scopelens.functions import labeling as LB
from scopelens.functions import links as L
from scopelens.functions import text as T
from scopelens.operators.documents import text_file_name
from scopelens.operators.passages import missed_disclosures


def _one(spark, col, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(col(F.col("v")).alias("o")).first().o


@pytest.mark.parametrize("text,expected", [
    ("", ""), ("no keyword here", "no keyword here"), ("  padded text  ", "padded text"),
    ("x" * 1200, "x" * 1000 + "..."), ("telescope " + "y" * 600, "scope " + "y" * 494),
    ("Intro.\n\nOur Scope 3 emissions " + "z" * 520 + "\n\nNext para", "Scope 3 emissions " + "z" * 520),
    ("climate first then EMISSIONS later", "EMISSIONS later"), ("A" * 999 + " emissions", "emissions"),
])
def test_excerpt(spark, text, expected):
    assert _one(spark, LB.excerpt, text) == expected


@pytest.mark.parametrize("text,expected", [
    (" Scope\t1,\n2 ", "scope 1 2"), ("a - b", "a  b"), ("net-zero", "netzero"), (None, "nan"), ("x  y", "x y"),
])
def test_normalized_text(spark, text, expected):
    assert _one(spark, T.normalize_text, text) == expected


@pytest.mark.parametrize("name,expected", [
    ("NYSE_ABC_2021.txt", ("NYSE", "ABC", "2021")),
    ("old_NYSE_ABC_2021.txt", ("NYSE", "ABC", "2021")),
    ("NYSE_ABC_2021_ff00.txt", ("Unknown", "Unknown", "Unknown")),
    ("report_123_LSE_2020.txt", ("UNK_123", "LSE", "2020")),
    ("report_ab12.txt", ("Unknown", "Unknown", "Unknown")),
    ("nyse_abc_2021.txt", ("Unknown", "Unknown", "Unknown")),
])
def test_metadata_patterns(spark, name, expected):
    got = _one(spark, LB.parse_metadata, name)
    assert (got.company_name, got.exchange, got.year) == expected


@pytest.mark.parametrize("text,reason", [
    ("We report Scope 3 emissions.", "scope3_current"),
    ("Scope 3 will be reported in future.", "ambiguous"),
    ("Scope 1 and Scope 2 only.", "scope12_only"),
    ("Nothing relevant.", "no_scope"),
    ("The scope is narrow.", "scope12_only"),
    (None, "no_scope"),
])
def test_rule_reasons(spark, text, reason):
    assert _one(spark, LB.label_excerpt, text).reason == reason


@pytest.mark.parametrize("value", ["/Company/a&amp;b", "x&#47;y&#x2F;z", "&notanentity; &lt;", "&amp", "plain",
                                   "&#0;&#x110000;&#128;"])
def test_entity_decoding_matches_python(spark, value):
    assert _one(spark, L.decode_entities, value) == html.unescape(value)


def test_href_extraction(spark):
    page = ('<p><a class="n" href="/Company/x">X</a><a>none</a><A HREF=\'/y.pdf\'>Y</a>'
            '<a data-x="1>2" href=/z>Z</a><abbr href="/no">no</abbr></p>')
    assert _one(spark, L.extract_hrefs, page) == ["/Company/x", "/y.pdf", "/z"]


def test_links_of_odd_pages(spark):
    page = '<!-- <a href="/no"> --><script>"<a href=/no>"</script><a ' + "x" * 1_000_000 + '<a href="/yes">y</a>'
    assert _one(spark, L.extract_hrefs, "<a " + "x " * 500_000) == []
    assert "/no" not in _one(spark, L.extract_hrefs, page)


@pytest.mark.parametrize("url,name", [
    ("https://h.example/a/NYSE_A_2021.pdf", "NYSE_A_2021.pdf"),
    ("https://h.example/a/NYSE_A_2021.PDF", None),
    ("https://h.example/a/annual-report-2023", None),
])
def test_report_file_name(spark, url, name):
    import hashlib
    expected = name or f"report_{hashlib.md5(url.encode()).hexdigest()}.pdf"
    assert _one(spark, L.report_file_name, url) == expected


@pytest.mark.parametrize("source,name", [("a.pdf", "a.txt"), ("a.b.PDF", "a.b.txt"), ("noext", "noext.txt")])
def test_text_file_name(spark, source, name):
    assert _one(spark, text_file_name, source) == name


@pytest.mark.parametrize("value", ["&xx;", "&ab", "&q", "&#99999999999;", "&#x0000041;", "&notin;x", "&ampx"])
def test_entity_edge_cases_match_python(spark, value):
    assert _one(spark, L.decode_entities, value) == html.unescape(value)


def test_hrefs_equal_those_of_an_html_parser(spark):
    class Reader(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if tag == "a" and "href" in dict(attrs):
                found.append(dict(attrs)["href"] or "")

    rng, pages, expected = random.Random(7), [], []
    values = ['"/a?x=1"', "'/b > c'", "/d/e", '"see href=/x"', '"it\'s"', '""', "'say \"href\"'", "x=y"]
    for _ in range(300):
        parts = []
        for _ in range(rng.randint(1, 4)):
            names = rng.sample(["href", "HREF", "title", "data-href", "class", "hrefs", "id"], rng.randint(0, 4))
            names = [n for i, n in enumerate(names) if n.lower() not in [m.lower() for m in names[:i]]]
            attributes = [n + rng.choice(["", "=", " = ", "= "]) for n in names]
            attributes = [a + rng.choice(values) if "=" in a else a for a in attributes]
            tag = " ".join([rng.choice(["<a", "<A", "<abbr", "<a\n"]), *attributes]) + rng.choice([">", " >", " />"])
            parts.append(tag + rng.choice(["text", "<b>", "1 < 2 ", "</a>"]))
        inert = rng.choice(["<!-- {} -->", "<script>{}</script>", "<style>{}</style >", "{}"])
        pages.append("".join(parts[:-1]) + inert.format(parts[-1]) + '<a href="/last">')
        found = []
        Reader(convert_charrefs=True).feed(pages[-1])
        expected.append(found)
    rows = spark.createDataFrame(list(enumerate(pages)), "id int, html string")
    got = dict(rows.select("id", F.transform(L.extract_hrefs(F.col("html")), L.decode_entities)).collect())
    for i, page in enumerate(pages):
        assert got[i] == expected[i], page


def test_links_without_a_value_and_inside_text(spark):
    assert _one(spark, L.extract_hrefs, '<a href>x</a><textarea><a href="/no"></textarea><title><a href=/no></title>'
                                        '<a title="see href=/x" href="/y"><!-- <a href=/no>') == ["", "/y"]


def test_terms_extract_the_tokens_once(spark):
    rows = spark.createDataFrame([("scope three of the emissions",), ("a",), (None,)], "v string")
    found = rows.select(T.terms(F.col("v"), ("of", "the")).alias("o"))
    assert [r.o for r in found.collect()] == [["scope", "three", "emissions", "scope three", "three emissions"], [], None]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1


def test_passages_do_not_wait_for_thousands_of_texts(spark):
    texts = spark.createDataFrame([("a.pdf", "We cut emissions. Scope 3 emissions were reported.", 0), ("b.pdf", "Nothing.", 0)],
                                  "source_file string, text string, excerpt_label int")
    found = missed_disclosures(texts)
    # Arrow batches hold up to 10,000 whole reports.
    assert "InPandas" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {r.source_file: (r.passages, r.evidence) for r in found.collect()} == {
        "a.pdf": (1, "Scope 3 emissions were reported."), "b.pdf": (0, None)}
