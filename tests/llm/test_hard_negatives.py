"""Hard negatives against a full comparison, on made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scopelens.llm import hard_negatives as hn
from scopelens.sources.tables import new_work_dir

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, row_block string"


def brute(rows, every, positives=5, negatives=10):
    rows = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None
            and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = {i: ([math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows}
    out = set()
    for a, (vector, label) in whole.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (v, _) in whole.items() if i != a)
        for s, p in [x for x in scores if whole[x[1]][1] == label][:positives]:
            fits = [(i, -t) for t, i in scores if whole[i][1] != label and 30 * -s <= 100 * -t <= 90 * -s]
            out |= {(a, p, k + 1, i, -s, t) for k, (i, t) in enumerate(fits[:negatives])}
    return out


def found(spark, rows, every, **blocks):
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    got = hn.hard_negatives(frame, F.col("vec_id") % every == 0, new_work_dir(spark, "test"), **blocks).collect()
    assert len(got) == len(set(got))
    return {tuple(r) for r in got}


@pytest.mark.parametrize("blocks", [{}, {"block_anchors": 7, "block_rows": 40}])
def test_equals_full_comparison(spark, blocks):
    rng = random.Random(2)
    centres = [[rng.gauss(0, 0.3) for _ in range(6)] for _ in range(8)]
    # Rounded components make many ties; clusters give the bounds something to exclude.
    rows = [(i, [round(c + rng.gauss(0, 0.1), 1) for c in rng.choice(centres)], rng.randrange(3)) for i in range(240)]
    rows += [(600, None, 1), (601, [0.1] * 6, None), (602, [0.1, None, 0.0, 0.0, 0.0, 0.0], 1), (None, [0.5] * 6, 2),
             (604, [math.nan] * 6, 0), (605, [math.inf] + [0.0] * 5, 0), (606, [0.0] * 6, 1), (607, [0.4, 0.2], 1)]
    expected = brute(rows, 4)
    assert len(expected) > 500
    assert found(spark, rows + rows[:20], 4, **blocks) == expected  # repeated rows count once


def test_bounds_spare_far_clusters():
    rng = np.random.default_rng(1)
    near, far = rng.normal(0, 1, (50, 4)) + 100, rng.normal(0, 1, (50, 4)) - 100
    rows, scored = np.concatenate([near, far]), 0
    for _, chosen, scores in hn.bounded_scores(near[:10], rows, lambda a, low, high: high > 0):
        assert set(range(50)) <= set(chosen)
        scored += len(chosen)
    assert scored == 100 + 9 * 50  # all rows for the first anchor, the near half for the others


def test_few_or_no_rows(spark):
    assert found(spark, [(0, [1.0], 1)], 1) == set()
    assert found(spark, [], 1) == set()
    assert found(spark, [(0, [1.0], 1), (1, [1.0], 1), (2, [0.5], 2)], 2) == {(0, 1, 1, 2, 65536, 32768)}
