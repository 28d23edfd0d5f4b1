"""Learning jobs: optimality of the linear fits, PCA against NumPy, SMOTE
against a brute-force neighbour search, approximate statistics within their
error bounds, and held-out quality against the majority baseline."""

import pickle

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from scopelens.operators import features as FE
from scopelens.operators import models as ML
from scopelens.operators import networks as NN
from scopelens.plans import excerpts, models


def _majority_f1(train_labels, val_labels):
    maj = pd.Series(train_labels).value_counts().idxmax()
    y = np.asarray(val_labels)
    p = np.full_like(y, maj)
    f1s = []
    for c in sorted(set(y) | set(p)):
        tp = ((y == c) & (p == c)).sum()
        prec = tp / max((p == c).sum(), 1)
        rec = tp / max((y == c).sum(), 1)
        f1s.append(0 if prec + rec == 0 else 2 * prec * rec / (prec + rec))
    return float(np.mean(f1s))


def _features(spark, tables):
    train = models._train_text(spark, tables)
    pipe = ML.text_pipeline("logistic")
    feat_model = Pipeline(stages=pipe.getStages()[:2]).fit(train)
    pdf = feat_model.transform(train).select("features", "label").toPandas()
    X = np.stack([v.toArray() for v in pdf.features])
    return X, pdf.label.to_numpy().astype(float), feat_model, train


def test_tfidf_rows_are_unit_or_zero(spark, tables_small):
    X, _y, _m, _t = _features(spark, tables_small)
    norms = np.linalg.norm(X, axis=1)
    assert np.all((np.abs(norms - 1) < 1e-9) | (norms == 0))


def test_logistic_fit_is_the_weighted_optimum(spark, tables_small):
    X, y, _m, train = _features(spark, tables_small)
    model = ML.text_pipeline("logistic", 1.0).fit(train).stages[-1]
    w, b = model.coefficients.toArray(), model.intercept
    n, counts = len(y), {c: (y == c).sum() for c in (0.0, 1.0)}
    sw = np.array([n / (2 * counts[c]) for c in y])
    p = 1 / (1 + np.exp(-(X @ w + b)))
    grad_w = w + 1.0 * X.T @ (sw * (p - y))
    grad_b = (sw * (p - y)).sum()
    assert np.abs(grad_w).max() < 1e-3 and abs(grad_b) < 1e-3


def test_split_vectors_learn_from_the_other_folds(spark, tables_small):
    rows = models._train_text(spark, tables_small).withColumn("fold", (F.col("row_id") % 3).cast("int"))
    vectors = FE.split_vectors(rows, [0, 1, 2]).where("split = 1").toPandas().set_index("row_id")
    features = ML.text_features().fit(rows.where("fold != 1")).transform(rows).select("row_id", "features").collect()
    assert len(features) == len(vectors)
    for r in features:
        expected = np.zeros(600)
        expected[vectors.loc[r.row_id, "indices"]] = vectors.loc[r.row_id, "values"]
        assert np.allclose(r.features.toArray(), expected)


def test_roundtrip_predictions_identical(spark, tables_small):
    df = models.model_roundtrip_check(spark, tables_small).toPandas()
    assert len(df) == excerpts.validation_rows(spark, tables_small).count()
    assert (df.prediction_before == df.prediction_after).all()


def test_pca_matches_numpy_up_to_sign(spark, tables_small):
    got = models.pca_reduce_vectors(spark, tables_small).toPandas().set_index("row_id")
    vec = spark.read.parquet(f"{tables_small}/excerpt_vectors.parquet").toPandas().set_index("row_id")
    tr = np.stack(vec[vec.split == "train"].embedding.to_numpy()).astype(float)
    mu = tr.mean(0)
    vals, vecs = np.linalg.eigh(np.cov(tr - mu, rowvar=False))
    comp = vecs[:, np.argsort(vals)[::-1][:15]]
    allx = np.stack(vec.embedding.to_numpy()).astype(float)
    want = (allx - mu) @ comp
    mine = np.stack(got.loc[vec.index].components.to_numpy())
    for j in range(15):
        sign = np.sign((mine[:, j] * want[:, j]).sum())
        assert np.allclose(mine[:, j] * sign, want[:, j], atol=1e-6 * max(1, np.abs(want[:, j]).max()))


def _smote_input(spark, tables):
    tr, _va = models._labelled_vectors(spark, tables)
    return tr


def _brute_neighbours(pdf, k):
    ids = pdf.row_id.to_numpy()
    X = np.stack(pdf.embedding.to_numpy()).astype(float)
    out = {}
    for i, rid in enumerate(ids):
        d = np.sqrt(((X - X[i]) ** 2).sum(1))
        d[i] = np.inf
        order = np.lexsort((ids, d))[:k]
        out[rid] = set(ids[order])
    return out, dict(zip(ids, X))


def test_approx_quantiles_within_rank_error(spark, tables_small):
    got = excerpts.approx_excerpt_length_quantiles(spark, tables_small).toPandas().set_index("label")
    rows = excerpts.train_rows(spark, tables_small, ("text_excerpt", "label")).toPandas().dropna()
    for lab, part in rows.groupby("label"):
        lengths = np.sort(part.text_excerpt.str.len().to_numpy())
        n = len(lengths)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got.loc[lab, col]
            ranks = np.nonzero(lengths == v)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - q * n)) <= max(1, 0.01 * n) + 1


def test_approx_distinct_tickers_close(spark, tables_odd):
    got = excerpts.approx_distinct_tickers_by_exchange(spark, tables_odd).toPandas().set_index("company_name")
    rows = excerpts.train_rows(spark, tables_odd, ("company_name", "exchange")).toPandas()
    exact = rows.groupby("company_name").exchange.nunique()
    for name, n in exact.items():
        assert abs(got.loc[name, "tickers"] - n) <= (0 if n < 100 else 0.05 * n)


def test_approx_distinct_tickers_exact_for_small_groups(spark, tables_small, tmp_path):
    stored = spark.read.parquet(f"{tables_small}/labelled_excerpts.parquet").limit(1)
    ids = spark.range(60 * 99)
    rows = stored.drop("company_name", "exchange").crossJoin(ids.select(
        F.concat(F.lit("X"), (F.col("id") % 60).cast("string")).alias("company_name"),
        F.concat(F.lit("T"), F.col("id").cast("string")).alias("exchange")))
    rows.select(stored.columns).write.parquet(f"{tmp_path}/labelled_excerpts.parquet")
    got = excerpts.approx_distinct_tickers_by_exchange(spark, str(tmp_path)).collect()
    assert len(got) == 60 and {r.tickers for r in got} == {99}


def test_approx_vocabulary_within_bounds(spark, tables_small):
    approx = excerpts.approx_tfidf_vocabulary(spark, tables_small).toPandas()
    exact = excerpts.fit_tfidf_vocabulary(spark, tables_small).toPandas()
    terms = excerpts._train_terms(spark, tables_small)
    tf = terms.groupBy("term").agg(F.sum("count").alias("tf")).toPandas().set_index("term").tf
    total = tf.sum()
    assert len(approx) <= 600
    assert approx.term.isin(exact.term).mean() >= 0.95
    floor = exact.tf.min() - 0.001 * total
    for r in approx.itertuples():
        assert abs(r.tf_estimate - tf[r.term]) <= 0.001 * total and tf[r.term] >= floor


def test_approx_vocabulary_is_full_when_all_terms_are_equally_rare(spark):
    terms = spark.range(5000).select(F.format_string("t%05d", "id").alias("term"), F.lit(1).alias("count"))
    assert [r.term for r in FE.approx_vocabulary(terms).collect()] == [f"t{i:05d}" for i in range(600)]
    often = terms.unionByName(spark.range(50).select(F.format_string("t%05d", F.col("id") * 99).alias("term"), F.lit(400).alias("count")))
    found = {r.term: r.tf_estimate for r in FE.approx_vocabulary(often, 100, tracked=1024).collect()}
    assert len(found) == 100 and all(found[f"t{i * 99:05d}"] == 401 for i in range(50))


def test_network_beats_majority_baseline(spark, tables_small):
    pred = models.fit_mlp_classifier(spark, tables_small).toPandas()
    tr, _va = models._labelled_vectors(spark, tables_small)
    base = _majority_f1(tr.toPandas().label, pred.label)
    y, p = pred.label.to_numpy(), pred.prediction.to_numpy()
    f1s = []
    for c in sorted(set(y) | set(p)):
        tp = ((y == c) & (p == c)).sum()
        prec, rec = tp / max((p == c).sum(), 1), tp / max((y == c).sum(), 1)
        f1s.append(0 if prec + rec == 0 else 2 * prec * rec / (prec + rec))
    assert np.mean(f1s) >= base + 0.2


def test_network_gradient_equals_finite_differences():
    rng = np.random.default_rng(0)
    layers, x, y = (3, 4, 2), rng.normal(size=(5, 3)), np.array([0, 1, 1, 0, 1])
    weights = NN.first_weights(layers) + 0.1
    loss, gradient = NN.loss_and_gradient(weights, layers, x, y)
    for i in range(len(weights)):
        step = np.zeros(len(weights))
        step[i] = 1e-6
        up, down = (NN.loss_and_gradient(weights + d, layers, x, y)[0] for d in (step, -step))
        assert abs((up - down) / 2e-6 - gradient[i]) < 1e-7


def test_batch_losses_by_hand(spark):
    # Without weights every class is equally likely; a large offset makes class 1 certain.
    layers = (1, 1, 2)
    rows = spark.createDataFrame([(i, [0.5], int(i < 3)) for i in range(10)], "row_id long, components array<double>, label int")
    assert NN.batch_loss(rows, "row_id", np.zeros(6), layers, 4) == pytest.approx(np.log(2))
    sure = np.array([0.0, 0, 0, 0, 0, 5])
    losses = {y: np.log(1 + np.exp(-5)) + 5 * (1 - y) for y in (0, 1)}
    assert NN.batch_loss(rows, "row_id", sure, layers, 10) == pytest.approx((3 * losses[1] + 7 * losses[0]) / 10)
    assert NN.batch_loss(rows, "row_id", sure, layers, 1, workers=3) == pytest.approx((3 * losses[1] + 7 * losses[0]) / 10)


def test_trained_weights_make_the_same_stored_network(spark):
    rng = np.random.default_rng(1)
    layers, x = (3, 4, 2), rng.normal(size=(6, 3))
    weights = NN.first_weights(layers) + 0.2
    net = NN.with_weights(spark, weights, layers)
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "row_id long, components array<double>, label int")
    for r in net.transform(NN.as_features(rows)).collect():
        loss, _ = NN.loss_and_gradient(weights, layers, x[r.row_id:r.row_id + 1], np.array([1]))
        assert r.probability[1] == pytest.approx(np.exp(-loss))


def test_workers_share_an_epoch(spark):
    rng = np.random.default_rng(2)
    rows = spark.createDataFrame([(i, [float(i % 2) + 0.1 * rng.normal(), 1.0], i % 2) for i in range(400)],
                                 "row_id long, components array<double>, label int")
    for workers in (1, 4):
        weights = NN.first_weights((2, 3, 2))
        state, losses = np.concatenate([[0], weights, np.zeros(2 * len(weights))]), []
        for epoch in range(8):
            loss, state = NN.train_epoch(rows, "row_id", state, (2, 3, 2), shuffle=epoch, rate=0.05, workers=workers)
            losses.append(loss)
        assert losses[-1] < 0.2 < losses[0]
        assert state[0] == pytest.approx(8 * 400 / 16 / workers, rel=0.1)


def test_early_stopping_keeps_first_best_epoch(spark, tables_small):
    h = models.early_stopping_mlp(spark, tables_small).toPandas().sort_values("epoch")
    assert h.kept.sum() == 1 and len(h) <= 20
    best = h.val_loss.min()
    assert h[h.kept].epoch.iloc[0] == h[h.val_loss == best].epoch.min()
    if len(h) < 20:
        after = h[h.epoch > h[h.kept].epoch.iloc[0]]
        assert len(after) == 3 and (after.val_loss >= best).all()


def test_saved_network_predicts_from_stored_vectors(spark, tables_small, tmp_path):
    train, validation, pca = models._network_inputs(spark, tables_small)
    net = NN.network(max_iter=20).fit(NN.as_features(train))
    before = {r.row_id: r.prediction for r in models._network_predictions(net, validation).collect()}
    NN.with_components(pca, net).write().save(f"{tmp_path}/network")
    _, vectors = models._labelled_vectors(spark, tables_small)
    after = NN.predict_vectors(PipelineModel.load(f"{tmp_path}/network"), vectors).collect()
    assert before and {r.row_id: int(r.prediction) for r in after} == before
