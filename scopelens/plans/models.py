"""Learning jobs: TF-IDF linear models (fit, tuning, cross-validation, save
and reload), PCA of stored excerpt vectors, the vector network with early
stopping, the whole training run with its summary, and scoring report texts
with the saved winner."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scopelens import config
from scopelens.functions.labeling import with_rule_label
from scopelens.operators import features as FE
from scopelens.operators import linear as LN
from scopelens.operators import metrics as M
from scopelens.operators import models as ML
from scopelens.operators import networks as NN
from scopelens.operators import sampling as S
from scopelens.operators.oversampling import smote_exact, smote_lsh, smote_splits
from scopelens.plans import acquire, reports
from scopelens.plans.excerpts import train_rows, validation_rows
from scopelens.sources.tables import new_work_dir, read_table

C_GRID = (0.1, 0.5, 1.0)
FAMILIES = ("logistic", "svm")
TEXT_MODEL = "best_text_model"
FAMILY_ORDER = {"logistic": 0, "svm": 1, "network": 2}


def _train_text(spark: SparkSession, tables: str) -> DataFrame:
    return train_rows(spark, tables, ("row_id", "text_excerpt", "label", "exchange"))


def _predict_text(model: PipelineModel, rows: DataFrame, score: str) -> DataFrame:
    return model.transform(rows).select("row_id", "label", score, F.col("prediction").cast("int").alias("prediction"))


def fit_text_model(train: DataFrame, family: str, C: float = 1.0) -> PipelineModel:
    return ML.text_pipeline(family, C).fit(train)


def fit_logistic_classifier(spark: SparkSession, tables: str, C: float = 1.0) -> DataFrame:
    """Validation probabilities and predictions of the balanced logistic model."""
    model = fit_text_model(_train_text(spark, tables), "logistic", C)
    return _predict_text(model, validation_rows(spark, tables), "probability")


def fit_linear_svm(spark: SparkSession, tables: str, C: float = 1.0) -> DataFrame:
    """Validation margins and predictions of the balanced linear SVM."""
    model = fit_text_model(_train_text(spark, tables), "svm", C)
    return _predict_text(model, validation_rows(spark, tables), "margin")


def score_folds(rows: DataFrame, grid_c=C_GRID, oversample: bool = True, seed: int = 42) -> DataFrame:
    """(split, family, c, rows, accuracy, precision, recall, f1): every fold scored by models of the others.

    ``rows`` has (row_id, text_excerpt, label, fold). Vocabulary, idf, class weights
    and, if wanted, synthetic minority rows come from the other folds alone. The
    models of all folds, families and values of C are fitted together.
    """
    folds = [r.fold for r in rows.select("fold").distinct().collect()]
    vectors = FE.split_vectors(rows, folds).persist()
    taught = vectors.where("fold != split")
    learn = taught.select("split", "label", "indices", "values")
    if oversample:
        learn = learn.unionByName(smote_splits(taught, config.VOCABULARY_SIZE, seed=seed).persist())
    fits = [LN.Fit(fold, family, float(c)) for fold in folds for family in FAMILIES for c in grid_c]
    models = LN.fit_linear(learn, fits, config.VOCABULARY_SIZE)
    scored = LN.margins(vectors.where("fold = split"), models).withColumn("prediction", (F.col("margin") > 0).cast("int"))
    return (scored.groupBy("split", "family", "c").agg(F.count(F.lit(1)).alias("rows"), *M.cell_counts())
            .select("split", "family", "c", "rows", *M.macro_from_counts()))


def tuning_scores(train: DataFrame, seed: int = 42) -> DataFrame:
    """(model, c, mean_f1, spread, chosen): macro-F1 over five stratified folds for both
    text models and every C; the best mean is chosen, of equals the smaller C."""
    scores = score_folds(S.stratified_folds(train, seed=seed), seed=seed)
    means = scores.groupBy(F.col("family").alias("model"), "c").agg(
        F.avg("f1").alias("mean_f1"), (2 * F.stddev_pop("f1")).alias("spread"))
    best = F.row_number().over(Window.partitionBy("model").orderBy(F.desc("mean_f1"), "c")) == 1
    return means.withColumn("chosen", best)


def _chosen_c(train: DataFrame) -> dict[str, float]:
    return {r.model: r.c for r in tuning_scores(train).where("chosen").collect()}


def tune_regularisation_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Mean five-fold macro-F1 per model and C, with the chosen C marked."""
    return tuning_scores(_train_text(spark, tables)).drop("spread")


def cross_validated_macro_f1(spark: SparkSession, tables: str) -> DataFrame:
    """Mean and twice the population spread of five-fold macro-F1 per tuned model."""
    return tuning_scores(_train_text(spark, tables)).where("chosen").select("model", "c", "mean_f1", "spread")


def hashed_fold(key: Column, k: int = 5) -> Column:
    """A fold below ``k`` that depends on ``key`` alone."""
    return (F.conv(F.substring(F.md5(F.coalesce(key, F.lit(""))), 1, 8), 16, 10).cast("long") % k).cast("int")


def fold_scores_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Macro-F1 of the text models over folds that keep source files whole and over
    plain folds. The gap between both shows how much repeated excerpts leak."""
    rows = train_rows(spark, tables, ("row_id", "text_excerpt", "label", "original_filename"))
    found = []
    for scheme, key in (("source", F.col("original_filename")), ("row", F.col("row_id").cast("string"))):
        found.append(score_folds(rows.withColumn("fold", hashed_fold(key)), (1.0,), oversample=False).select(
            F.lit(scheme).alias("scheme"), F.col("family").alias("model"), F.col("split").alias("fold"), "rows",
            F.col("f1").alias("macro_f1")))
    return found[0].unionByName(found[1])


def held_out_probabilities(rows: DataFrame, C: float = 1.0) -> DataFrame:
    """(row_id, label, probability): label 1 by a logistic model that learned from the other folds alone.

    ``rows`` has (row_id, text_excerpt, label, fold). Where the other folds hold one
    label only, that label is certain; where they are empty, both are equally likely.
    """
    counts = {r.fold: (r.zeros, r.ones) for r in rows.groupBy("fold").agg(
        F.count_if(F.col("label") == 0).alias("zeros"), F.count_if(F.col("label") == 1).alias("ones")).collect()}
    vectors = FE.split_vectors(rows, list(counts)).persist()
    models = LN.fit_linear(vectors.where("fold != split"), [LN.Fit(fold, "logistic", C) for fold in counts],
                           config.VOCABULARY_SIZE)
    probability = 1 / (1 + F.exp(-F.col("margin")))
    for fold in counts:
        zeros, ones = (sum(n[label] for other, n in counts.items() if other != fold) for label in (0, 1))
        if not zeros or not ones:
            probability = F.when(F.col("split") == fold, 0.5 if zeros == ones else float(ones > 0)).otherwise(probability)
    return LN.margins(vectors.where("fold = split"), models).select("row_id", "label", probability.alias("probability"))


def suspect_training_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Stored label, rule label and held-out probability of every training row, and whether they disagree."""
    rows = (train_rows(spark, tables, ("row_id", "text_excerpt", "label", "original_filename")).where("label IN (0, 1)")
            .withColumn("fold", hashed_fold(F.col("original_filename"))))
    rule = with_rule_label(rows.select("row_id", "text_excerpt")).select("row_id", F.col("label").alias("rule_label"))
    against = F.when(F.col("label") == 0, F.col("probability") > 0.5).otherwise(F.col("probability") < 0.5)
    return held_out_probabilities(rows).join(rule, "row_id").select(
        "row_id", "label", "rule_label", "probability", against.alias("suspect"))


def held_out_scores_by_sector(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of the held-out probabilities per directory sector; reports of no sector are ``unlisted``."""
    names = train_rows(spark, tables, ("row_id", "original_filename")).select(
        "row_id", F.concat("original_filename", F.lit(".pdf")).alias("source_file"))
    rows = suspect_training_labels(spark, tables).select("row_id", "label", "probability").join(names, "row_id")
    listed = rows.join(acquire.sector_report_files(spark, tables), "source_file", "left").withColumns({
        "slug": F.coalesce("slug", F.lit("unlisted")), "prediction": (F.col("probability") > 0.5).cast("int")})
    scores = listed.groupBy("slug").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("disclosing"),
        F.avg(F.abs(F.col("probability") - F.col("label"))).alias("mean_error"), *M.cell_counts())
    accuracy, _, _, f1 = M.macro_from_counts()
    return scores.select("slug", "rows", "disclosing", "mean_error", accuracy, f1)


def train_oversampled(train: DataFrame, validation: DataFrame, folder: str, seed: int = 42) -> DataFrame:
    """Both text models fitted with synthetic minority rows, saved under ``folder``, and their validation scores."""
    features = ML.text_features().fit(train)
    rows = features.transform(train).select(F.lit(0).alias("split"), "row_id", "label",
                                            *LN.sparse_columns(F.col("features"))).persist()
    made = smote_splits(rows, config.VOCABULARY_SIZE, seed=seed).persist()
    chosen, n, synthetic = _chosen_c(train), rows.count(), made.count()
    fits = [LN.Fit(0, family, chosen[family]) for family in FAMILIES]
    found = LN.fit_linear(rows.drop("row_id").unionByName(made), fits, config.VOCABULARY_SIZE)
    results = []
    for fit, weights in found.items():
        model = PipelineModel(stages=[*features.stages, ML.LinearModel(
            family=fit.family, weights=weights[:-1].tolist(), offset=float(weights[-1]))])
        model.write().save(os.path.join(folder, fit.family))
        results.append(model.transform(validation).agg(*M.cell_counts()).select(
            F.lit(fit.family).alias("model"), F.lit(fit.c).alias("c"), F.lit(n + synthetic).cast("long").alias("train_rows"),
            F.lit(synthetic).cast("long").alias("synthetic_rows"), "tn", "fp", "fn", "tp", *M.macro_from_counts()))
    return results[0].unionByName(results[1])


def train_oversampled_text_models(spark: SparkSession, tables: str) -> DataFrame:
    """Validation scores of the text models trained with an oversampled minority label."""
    return train_oversampled(_train_text(spark, tables), validation_rows(spark, tables),
                             new_work_dir(spark, "oversampled-models"))


def model_roundtrip_check(spark: SparkSession, tables: str) -> DataFrame:
    """Predictions of a fitted text model before and after saving and loading it."""
    model = fit_text_model(_train_text(spark, tables), "logistic")
    path = os.path.join(new_work_dir(spark, "models"), "logistic")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    v = validation_rows(spark, tables)
    before = model.transform(v).select("row_id", F.col("prediction").cast("int").alias("prediction_before"))
    after = reloaded.transform(v).select("row_id", F.col("prediction").cast("int").alias("prediction_after"))
    return before.join(after, "row_id")


# --- stored excerpt vectors ---------------------------------------------------

def _vectors(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "excerpt_vectors", ("row_id", "split", "embedding"))


def _labelled_vectors(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    vec = _vectors(spark, tables)
    tr = vec.where(F.col("split") == "train").join(train_rows(spark, tables, ("row_id", "label")), "row_id")
    va = vec.where(F.col("split") == "validation").join(validation_rows(spark, tables).select("row_id", "label"),
                                                        "row_id")
    return tr, va


def pca_reduce_vectors(spark: SparkSession, tables: str, k: int = 15) -> DataFrame:
    """Fifteen principal components of every stored vector, fitted on training rows."""
    vec = _vectors(spark, tables)
    model = NN.fit_pca(vec.where(F.col("split") == "train"), k)
    return NN.apply_pca(model, vec).select("row_id", "split", "components")


def _network_inputs(spark: SparkSession, tables: str, seed: int = 42):
    tr, va = _labelled_vectors(spark, tables)
    return _network_inputs_from(tr, va, seed)


def _network_inputs_from(tr: DataFrame, va: DataFrame, seed: int = 42):
    pca = NN.fit_pca(tr, 15)
    tr_c = NN.apply_pca(pca, tr).select("row_id", "label", "components")
    va_c = NN.apply_pca(pca, va).select("row_id", "label", "components")
    return S.undersample(tr_c, seed=seed), va_c, pca


def _network_predictions(model, rows: DataFrame) -> DataFrame:
    out = model.transform(NN.as_features(rows))
    return out.select("row_id", "label", vector_to_array("probability")[1].alias("probability"),
                      F.col("prediction").cast("int").alias("prediction"))


def fit_mlp_classifier(spark: SparkSession, tables: str, max_iter: int = 200) -> DataFrame:
    """Validation predictions of the 15-64-2 network on PCA features of
    undersampled training vectors."""
    tr, va, _ = _network_inputs(spark, tables)
    model = NN.network(max_iter=max_iter).fit(NN.as_features(tr))
    return _network_predictions(model, va)


def early_stopping_mlp(spark: SparkSession, tables: str) -> DataFrame:
    """Training and validation loss per epoch, with the kept epoch marked."""
    tr, va, _ = _network_inputs(spark, tables)
    _model, history = NN.train_with_early_stopping(tr, va, "row_id", new_work_dir(spark, "network"))
    return spark.createDataFrame(history, "epoch int, train_loss double, val_loss double, kept boolean")


# --- oversampling ---------------------------------------------------------------

def smote_oversample(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    """Training vectors with synthetic minority rows between exact 2-nearest neighbours."""
    tr, _ = _labelled_vectors(spark, tables)
    return smote_exact(tr, seed=seed)


def smote_oversample_lsh(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    """Training vectors oversampled with neighbours found by random projections."""
    tr, _ = _labelled_vectors(spark, tables)
    return smote_lsh(tr, seed=seed)


# --- whole training run ---------------------------------------------------------

def _macro_row(pred: DataFrame):
    return M.macro_metrics(pred).first()


def train_and_select(spark: SparkSession, tables: str, model_dir: str | None = None,
                     families=("logistic", "svm", "network")):
    """``train_and_select_frames`` over the stored training, validation and
    vector tables."""
    vectors = _vectors(spark, tables) if "network" in families else None
    return train_and_select_frames(spark, _train_text(spark, tables), validation_rows(spark, tables), vectors,
                                   model_dir, families)


def train_and_select_frames(spark: SparkSession, train: DataFrame, val: DataFrame, vectors: DataFrame | None,
                            model_dir: str | None = None, families=("logistic", "svm", "network")):
    """Fit every family, score the validation set, pick the winner by macro-F1
    (ties in family order) and save it under ``model_dir``: a text winner as
    its whole feature-and-model pipeline, the network with its PCA. The best
    text model is saved as ``best_text_model`` too, for rows without vectors.

    ``train`` has (row_id, text_excerpt, label, exchange), ``val`` has
    (row_id, text_excerpt, label), ``vectors`` has (row_id, split,
    embedding). Returns (summary, per-model metrics, winner path, winner
    name, validation predictions per model)."""
    model_dir = model_dir or new_work_dir(spark, "training")
    results = {}
    models = {}
    text_families = [f for f in families if f in FAMILIES]
    if text_families:
        tuned = _chosen_c(train)
        for family in text_families:
            model = fit_text_model(train, family, tuned[family])
            models[family] = model
            results[family] = _predict_text(model, val, "margin")
    if "network" in families and vectors is not None:
        tr = vectors.where(F.col("split") == "train").join(train.select("row_id", "label"), "row_id")
        va = vectors.where(F.col("split") == "validation").join(val.select("row_id", "label"), "row_id")
        tr_u, va_c, pca = _network_inputs_from(tr, va)
        net, _history = NN.train_with_early_stopping(tr_u, va_c, "row_id", os.path.join(model_dir, "network_epochs"))
        models["network"] = NN.with_components(pca, net)
        results["network"] = _network_predictions(net, va_c)
    scores = {f: _macro_row(p) for f, p in results.items()}
    ranking = sorted(scores, key=lambda f: (-scores[f]["f1"], FAMILY_ORDER[f]))
    best, path = ranking[0], os.path.join(model_dir, "best_model")
    models[best].write().overwrite().save(path)
    for family in [f for f in ranking if f in FAMILIES][:1]:
        models[family].write().overwrite().save(os.path.join(model_dir, TEXT_MODEL))
    metrics = spark.createDataFrame(
        [(f, float(s["accuracy"]), float(s["precision"]), float(s["recall"]), float(s["f1"])) for f, s in scores.items()],
        "model string, accuracy double, precision double, recall double, f1 double")
    exchange = train.select("exchange") if "exchange" in train.columns else train.select(
        F.lit(None).cast("string").alias("exchange"))
    summary = M.run_summary(exchange, metrics.where(F.col("model") == best).drop("model"))
    summary = summary.select(F.lit(best).alias("best_model"), *summary.columns)
    return summary, metrics, path, best, results


def train_disclosure_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """One-row run summary of the whole learning stage."""
    return train_and_select(spark, tables)[0]


def score_reports_with_saved_model(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Prediction and probability of label 1 for every readable report text,
    from a saved text model. Without a path, a training run comes first, and its
    best text model is loaded from where the run saved it."""
    if model_path is None:
        folder = new_work_dir(spark, "training")
        train_and_select(spark, tables, folder)
        model_path = os.path.join(folder, TEXT_MODEL)
    try:
        model = PipelineModel.load(model_path)
    except Exception as exc:
        raise FileNotFoundError(f"no saved model at {model_path}") from exc
    rows = reports.label_report_files(spark, tables).select("path", "text_excerpt")
    return model.transform(rows).select("path", F.col("prediction").cast("int").alias("prediction"), "probability")
