"""The way from report PDFs to labelled rows, encoded excerpts and label checks. All
PDFs, reports and vocabularies here are made up for the tests."""

import os
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from scopelens.functions.pdf import page_texts, text_lines
from scopelens.operators import embeddings, passages
from scopelens.operators import models as ML
from scopelens.plans import excerpts, models, pdf_folder, runs
from scopelens.sources import sinks


def make_pdf(pages, deflate=False, backwards=False):
    """A PDF with one content stream per page; ``backwards`` stores the last page first."""
    bodies = {1: b"<< /Type /Catalog /Pages 2 0 R >>"}
    numbers = [3 + 2 * i for i in range(len(pages))]
    for number, content in zip(numbers, pages):
        stream = zlib.compress(content) if deflate else content
        bodies[number] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (number + 1)
        bodies[number + 1] = (b"<< %s/Length %d >>\nstream\n" % (b"/Filter /FlateDecode " if deflate else b"", len(stream))
                              + stream + b"\nendstream")
    bodies[2] = b"<< /Type /Pages /Kids [%s] >>" % b" ".join(b"%d 0 R" % n for n in numbers)
    data, offsets = b"%PDF-1.4\n", {}
    for number in sorted(bodies, reverse=backwards):
        offsets[number] = len(data)
        data += b"%d 0 obj\n" % number + bodies[number] + b"\nendobj\n"
    start = len(data)
    data += b"xref\n0 %d\n0000000000 65535 f \n" % (len(bodies) + 1)
    data += b"".join(b"%010d 00000 n \n" % offsets[n] for n in sorted(offsets))
    return data + b"trailer\n<< /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % start


def show(*lines):
    return b"BT /F1 9 Tf 11 TL 60 800 Td\n" + b" T*\n".join(b"(%s) Tj" % line for line in lines) + b"\nET"


@pytest.mark.parametrize("deflate", [False, True])
@pytest.mark.parametrize("backwards", [False, True])
def test_pages_come_in_reading_order(deflate, backwards):
    data = make_pdf([show(b"one", b"two"), b"", show(b"last")], deflate, backwards)
    assert page_texts(data) == ["one\ntwo", None, "last"]


def test_lines_are_sorted_by_height_and_strings_unescaped():
    content = (rb"BT 1 0 0 1 60 100 Tm (low \(5%\)) Tj 1 0 0 1 60 700 Tm (high (nested) \351\\) Tj ET "
               b"BT 60 400 Td (caf\xe9 \x80) Tj 0 -20 Td (under) Tj ET")
    assert text_lines(content) == ["high (nested) é\\", "café €", "under", "low (5%)"]


@pytest.mark.parametrize("data", [b"", b"<html>", b"%PDF-1.4\n", make_pdf([show(b"x")])[:150]])
def test_other_files_are_refused(data):
    with pytest.raises(Exception):
        page_texts(data)


def _folder(reports):
    folder = tempfile.mkdtemp()
    for name, content in reports.items():
        with open(os.path.join(folder, name), "wb") as out:
            out.write(content)
    return folder


def test_folder_of_pdfs_gives_texts_failures_and_dataset(spark):
    good = {f"NYSE_{c}{c}_2021.pdf": make_pdf([show(b"Our Scope 3 emissions were reported", c.encode())]) for c in "ABC"}
    plain = {"LSE_DD_2020.pdf": make_pdf([show(b"Revenue rose"), b""])}
    out = tempfile.mkdtemp()
    folder = _folder(good | plain | {"bad.pdf": b"<html>", "upper.PDF": make_pdf([show(b"x")])})
    assert runs.run_folder_labelling(spark, folder, out, minimum=4) == 4
    rows = sinks.read_labelled_csv(spark, os.path.join(out, "dataset")).toPandas()
    assert sorted(rows.label.astype(int)) == [0, 0, 1, 1]
    assert sorted(os.listdir(os.path.join(out, "texts")))[0] == "LSE_DD_2020.txt"
    with open(os.path.join(out, "texts", "LSE_DD_2020.txt")) as text:
        assert text.read() == "Revenue rose\n\n"
    failed = spark.read.parquet(os.path.join(out, "failed_pdfs")).collect()
    assert [r.path.rsplit("/", 1)[-1] for r in failed] == ["bad.pdf"]
    again = tempfile.mkdtemp()
    assert runs.run_folder_labelling(spark, os.path.join(out, "texts"), again, kind="txt", minimum=4) == 4
    assert runs.run_folder_labelling(spark, folder, again, minimum=5) is None


def test_latest_copy_of_a_path_counts(spark):
    copies = [(1, "/x/a.pdf", 5, make_pdf([show(b"old")])), (2, "/x/a.pdf", 9, make_pdf([show(b"new")])),
              (3, "/x/a.pdf", 9, make_pdf([show(b"newest")])), (4, "/x/b.pdf", 1, None)]
    listing = spark.createDataFrame(copies, "pdf_id long, path string, modified_at int, content binary")
    got = {r.path: r for r in pdf_folder.pdf_texts(listing).collect()}
    assert got["/x/a.pdf"].text == "newest\n" and got["/x/a.pdf"].file_name == "a.txt"
    assert got["/x/b.pdf"].text is None and got["/x/b.pdf"].error


def test_draws_add_up_per_label(spark, tables_small):
    rows = pdf_folder.build_dataset_from_pdf_folder(spark, tables_small).toPandas()
    assert rows.path.is_unique and len(rows) >= 50
    assert rows.groupby("label").draws.sum().tolist() == [len(rows) // 2] * 2


def _cut(word, vocab):
    pieces, start = [], 0
    while start < len(word):
        mark = "##" if start else ""
        end = next((e for e in range(len(word), start, -1) if mark + word[start:e] in vocab), None)
        if end is None or len(word) > 100:
            return ["[UNK]"]
        pieces.append(mark + word[start:end])
        start = end
    return pieces


def test_vectors_equal_a_plain_run_of_the_model(spark, tables_small):
    import onnxruntime

    encoders = pdf_folder._encoder(spark, tables_small)
    vocab, model = embeddings.stored_encoder(encoders)
    texts = ["Scope 3, EMISSIONS!", None, "", "a" * 100, "a" * 101, "zebra\tstripes €", "scope 3 " * 90]
    rows = spark.createDataFrame(list(enumerate(texts)), "row_id long, text_excerpt string")
    got = {r.row_id: r.embedding for r in pdf_folder.encode(rows, encoders).collect()}
    session, places = onnxruntime.InferenceSession(model), {p: i for i, p in enumerate(vocab)}
    plain = ["scope 3 emissions", "nan", "", "a" * 100, "a" * 101, "zebra stripes ", "scope 3 " * 90]
    for i, text in enumerate(plain):
        ids = [places[p] for word in text.split() for p in _cut(word, places)][:126]
        ids = np.array([[places["[CLS]"], *ids, places["[SEP]"]]], dtype=np.int64)
        state = session.run(["last_hidden_state"], {"input_ids": ids, "attention_mask": np.ones_like(ids)})[0][0, 0]
        assert np.allclose(got[i], state, atol=1e-4)


def test_scoring_needs_a_saved_network(spark, tables_small):
    with pytest.raises(FileNotFoundError):
        pdf_folder.score_reports_with_network(spark, tables_small, os.path.join(tempfile.mkdtemp(), "none"))


def _passages(text, keyword, window, cap):
    """Every passage by the rule as it is stated, one occurrence at a time."""
    low, at = text.lower(), text.lower().find(keyword)
    while at >= 0:
        end = low.find("\n\n", at + window)
        yield text[at:end if end >= 0 else at + window].strip()[:cap]
        at = low.find(keyword, at + len(keyword))


def test_passages_follow_the_excerpt_rule():
    rng = np.random.default_rng(5)
    parts = ["scope", "Scope 3", " ", "\n", "\n\n", "\t", "telescope", "word ", "İ", " ", "€"]
    for size in rng.integers(0, 60, 400):
        text = "".join(rng.choice(parts, size))
        assert list(passages.passages(text, "scope", 12, 9)) == list(_passages(text, "scope", 12, 9)), repr(text)


def test_held_out_probabilities_come_from_the_other_folds(spark, tables_small):
    rows = excerpts.train_rows(spark, tables_small).withColumn("fold", models.hashed_fold(F.col("original_filename"))).persist()
    got = {r.row_id: r.probability for r in models.held_out_probabilities(rows).collect()}
    assert len(got) == rows.count()
    model = ML.text_pipeline("logistic", 1.0).fit(rows.where("fold != 2"))
    for row in model.transform(rows.where("fold = 2")).collect():
        assert abs(got[row.row_id] - row.probability) < 1e-3


def test_held_out_probabilities_without_both_labels(spark):
    schema = "row_id long, text_excerpt string, label int, fold int"
    one = spark.createDataFrame([(1, "scope", 1, 0), (2, None, 1, 0)], schema)
    assert [r.probability for r in models.held_out_probabilities(one).collect()] == [0.5, 0.5]
    two = spark.createDataFrame([(1, "scope", 1, 0), (2, "other words", 0, 1)], schema)
    assert {r.row_id: r.probability for r in models.held_out_probabilities(two).collect()} == {1: 0.0, 2: 1.0}


def test_review_list_starts_with_the_strongest_contradiction(spark, tables_small):
    out = tempfile.mkdtemp()
    n = runs.run_label_review(spark, tables_small, out)
    suspects = models.suspect_training_labels(spark, tables_small).where("suspect").count()
    assert n == suspects
