"""The backoff automaton against direct formulas, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from scopelens.llm import language_model as lm
from scopelens.sources.tables import new_work_dir

SCHEMA = "doc_id long, text string, score string, chunk int"


def tokens(text):
    return [w for w in re.split(r"[ \t-\r]+", (text or "").replace("A", "a").replace("B", "b")) if w] + ["</s>"]


def brute_scores(texts, held_out, order):
    """Probabilities by recursion over ever shorter contexts."""
    counts = [Counter() for _ in range(order)]
    for i, text in enumerate(texts):
        words = ["</s>"] + tokens(text)
        for n in range(order):
            for j in range(max(1, n), len(words)):
                counts[n][tuple(words[j - n:j + 1])] += i not in held_out
    counts = [Counter({g: c for g, c in counter.items() if c}) for counter in counts]
    total, types = sum(counts[0].values()), len(counts[0])
    new = [sum(c == 1 for c in counter.values()) / max(sum(counter.values()), 1) for counter in counts]

    def chance(gram):
        if len(gram) == 1:
            return (counts[0][gram] + lm.FLOOR) / (total + lm.FLOOR * (types + 1))
        before, share = counts[len(gram) - 2][gram[:-1]], new[len(gram) - 1]
        fall = (share * before + lm.BACKOFF_WEIGHT) / (before + lm.BACKOFF_WEIGHT)
        return (1 - share) * counts[len(gram) - 1][gram] / (before + lm.BACKOFF_WEIGHT) + fall * chance(gram[1:])

    out = []
    for text in texts:
        words = ["</s>"] + tokens(text)
        out.append(sum(math.log10(chance(tuple(words[max(0, j - order + 1):j + 1]))) for j in range(1, len(words))))
    return out


@pytest.mark.parametrize("order", [1, 2, 3])
def test_walk_equals_direct_probabilities(spark, order):
    rng = random.Random(order)
    texts = [" ".join(rng.choices(["a", "B", "c", "é", "dd", "rare%d" % i], weights=[9, 5, 3, 2, 2, 1], k=rng.randint(0, 30)))
             for i in range(60)] + [None, "", " \n", "a", "a", "never seen", "b " * 50_000]
    held_out = {i for i in range(len(texts)) if i % 4 == 0}
    documents = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in lm.score_texts(documents, F.col("doc_id") % 4 == 0, new_work_dir(spark, "test"), order).collect()}
    for i, expected in enumerate(brute_scores(texts, held_out, order)):
        assert got[i].score == pytest.approx(expected, rel=1e-9), i
        assert got[i].n_tokens == len(tokens(texts[i])) and got[i].held_out == (i in held_out)


def test_chances_of_all_next_words_add_up_to_one():
    # After a word seen 10 times: 6 x "a", 3 x "b", 1 x the end; the rest of the mass is for unknown words.
    counts, corpus = np.array([60, 30, 10]), lm.Corpus(100, 3, 10, [0.25])
    total = 0.0
    for count, seen in zip([*counts, 0], [6, 3, 1, 0]):
        arcs, falls = lm.arc_weights([np.array([10, count]), np.array([0, seen])], corpus)
        total += 10 ** (arcs[1][1] if seen else falls[0][1] + arcs[0][1])
    assert total == pytest.approx(1)


def test_small_chunks_and_hash_ranges_change_nothing(spark):
    rng = random.Random(5)
    rows = [(i, False, " ".join(rng.choices("abcdefg", k=20))) for i in range(40)]
    texts = spark.createDataFrame(rows, "doc_id long, held_out boolean, text string")
    folder = new_work_dir(spark, "test")
    lm.text_chunks(texts, chunk_bytes=100).write.parquet(folder)
    chunks = spark.read.parquet(folder)
    assert chunks.count() >= 8
    for ranges in (50, 1 << 30):
        sums = lm.count_ngrams(chunks, 2, ranges).groupBy("n").agg(F.sum("types"), F.sum("tokens")).orderBy("n").collect()
        assert [tuple(r) for r in sums] == [(1, 8, 840), (2, sums[1][1], 840)]


def test_no_texts_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "a b", "x", 0), (None, None, "x", 0)], SCHEMA)
    rows = lm.score_texts(documents, F.lit(True), new_work_dir(spark, "test")).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows} == {(1, 3, 0, 0), (None, 1, 0, 0)}
    assert all(r.score == r.base_score == 0 for r in rows)
    assert lm.score_texts(documents.limit(0), F.lit(False), new_work_dir(spark, "test")).collect() == []
