"""Spelling variants against plain edit-distance code, on made-up words."""

import itertools
import random

from scopelens.llm import spelling
from scopelens.sources.tables import new_work_dir


def one_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_near(words):
    out = {}
    for w, n in words.items():
        near = sorted((-m, v) for v, m in words.items() if one_error(w, v))
        out[w] = (n, len(near), near[0][1] if near else None, -near[0][0] if near else None)
    return out


def check_near(spark, words, **settings):
    frame = spark.createDataFrame(list(words.items()), "word string, n long")
    got = {r[0]: (r[1], r[2], r[3], r[4]) for r in spelling.near_words(frame, **settings).collect()}
    assert got == brute_near(words)


def test_near_words_equal_brute_force(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 7))): rng.randint(1, 9) for _ in range(900)}
    check_near(spark, words, min_letters=1)
    check_near(spark, words, min_letters=1, index_words=5)  # groups in several indexes


def test_words_that_share_their_start(spark):
    words = {"prefix" + "".join(p): i for i, p in enumerate(itertools.product("abcd", repeat=4))}
    check_near(spark, words, index_words=50)


def test_variants_lead_to_their_root(spark):
    texts = ["Strasse " * 500 + "strase " * 60 + "strases " * 6 + "kurz " * 9 + "rarely " * 4, "", None, "12 34 !",
             "STRASSE " * 5, "Über_übers übers" + " übers" * 3]
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    got = {tuple(r) for r in spelling.spelling_variants(documents, new_work_dir(spark, "test"), min_letters=5).collect()}
    assert got == {("strasse", None, "strasse", 505, 1, None), ("strase", "strasse", "strasse", 60, 2, 505),
                   ("strases", "strase", "strasse", 6, 1, 60), ("übers", None, "übers", 5, 0, None)}


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(empty, new_work_dir(spark, "test")).collect() == []
