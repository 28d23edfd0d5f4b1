"""Generated inputs: the row rules agree with plain-Python statements of the
same rules, and fold and draw assignments satisfy their invariants for any
class sizes."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scopelens.functions import labeling as LB
from scopelens.functions import text as T
from scopelens.operators import sampling as S

WORDS = ["scope", "Scope 3", "SCOPE III", "emissions", "climate", "sustainability", "environmental",
         "telescope", "will", "report", "İ", "CO₂", "’", " ", "\n\n", "\n", "\t", " ", "net-zero", "x" * 40]
texts = st.lists(st.sampled_from(WORDS), max_size=120).map("".join)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def py_flags(text):
    from scopelens import config
    low = (text or "").lower()
    return {k: any(p in low for p in v) for k, v in config.KEYWORD_LEXICON.items()}


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=12))
def test_text_rules_match_python(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    staged = LB.with_excerpt(df, text="t", out="e")
    got = staged.select("i", "e", T.normalize_text(F.col("t")).alias("n"),
                        LB.keyword_flags(F.col("e")).alias("f")).orderBy("i").collect()
    for r, t in zip(got, batch):
        assert len(r.e) <= 1003 and r.e.removesuffix("...") in t
        assert r.n == r.n.lower() and not re.search(r"[^\w\s]", r.n)
        assert r.f.asDict() == py_flags(r.e)


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=2), min_size=5, max_size=300), st.integers(0, 10_000))
def test_folds_and_draws_invariants(spark, labels, seed):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(labels)], "row_id long, label int")
    folds = S.stratified_folds(df, seed=seed, buckets=4).toPandas()
    for _lab, part in folds.groupby("label"):
        sizes = part.fold.value_counts().reindex(range(5), fill_value=0)
        assert sizes.max() - sizes.min() <= 1
    present = sorted(set(labels))
    draws = S.balanced_draws(df, labels=present, cap=7, seed=seed).toPandas()
    t = min(len(labels) // 2, 7)
    for lab in present:
        part = draws[draws.label == lab]
        assert sorted(part.draw) == list(range(1, t + 1))
        if labels.count(lab) >= t:
            assert part.row_id.is_unique
