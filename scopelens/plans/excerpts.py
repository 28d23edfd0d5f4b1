"""Jobs over the stored training excerpts (``labelled_excerpts``), the
hand-labelled validation sentences (``validation_excerpts``): keyword flags,
rule labels and the rule used as a baseline classifier, profiles, leakage
checks, resampling, folds and text features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopelens import config
from scopelens.operators import excerpts as EX
from scopelens.operators import features as FE
from scopelens.operators import metrics as M
from scopelens.operators import sampling as S
from scopelens.plans.reports import WHITE_SPACE_RE2, flag_sql, lower_sql, rule_sql, strip_sql
from scopelens.sources.tables import read_table

TRAIN_COLUMNS = ("row_id", "company_name", "exchange", "year", "text_excerpt", "label", "original_filename")


def train_rows(spark: SparkSession, tables: str, columns=TRAIN_COLUMNS) -> DataFrame:
    return read_table(spark, tables, "labelled_excerpts", columns)


def validation_rows(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "validation_excerpts", ("row_id", "text_excerpt", "label"))


def keyword_flags(spark: SparkSession, tables: str) -> DataFrame:
    """The six disclosure keyword flags of every stored excerpt."""
    return EX.keyword_flags(train_rows(spark, tables, ("row_id", "text_excerpt")))


def rule_label_excerpts(spark: SparkSession, tables: str) -> DataFrame:
    """The labelling rule's label and reason for every stored excerpt."""
    return EX.rule_labels(train_rows(spark, tables, ("row_id", "text_excerpt")))


def rule_vs_stored_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Stored label against rule label and reason, with row counts."""
    return EX.rule_vs_stored_labels(train_rows(spark, tables, ("text_excerpt", "label")))


def class_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Training rows per label."""
    return EX.class_distribution(train_rows(spark, tables, ("label",)))


def duplicate_excerpt_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Excerpts stored more than once, flagged when their labels conflict."""
    return EX.duplicate_excerpt_groups(train_rows(spark, tables, ("row_id", "text_excerpt", "label")))


def train_validation_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Validation rows whose normalised text also occurs in training."""
    return EX.train_validation_overlap(train_rows(spark, tables, ("text_excerpt", "label")),
                                       validation_rows(spark, tables))


def excerpt_length_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Missing, truncated and length statistics of excerpts per label."""
    return EX.excerpt_length_profile(train_rows(spark, tables, ("text_excerpt", "label")))


def keyword_hit_rates_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Rows hitting each keyword flag, per report year."""
    return EX.keyword_hit_rates_by_year(train_rows(spark, tables, ("year", "text_excerpt")))


def validate_training_input(spark: SparkSession, tables: str) -> DataFrame:
    """Training rows with a valid 0/1 label; fails when a required column is missing."""
    kept, _rejected = EX.validate_training_input(train_rows(spark, tables, ("row_id", "label", "text_excerpt")))
    return kept.select("row_id", "label", "text_excerpt")


def validation_rule_disagreements(spark: SparkSession, tables: str) -> DataFrame:
    """Validation sentences where the rule and the human label differ."""
    return EX.validation_rule_disagreements(validation_rows(spark, tables))


# --- the labelling rule as a classifier on the validation set --------------

def _rule_predictions(spark: SparkSession, tables: str) -> DataFrame:
    v = validation_rows(spark, tables)
    return EX.rule_labels(v, keep=("row_id", "label")).withColumnRenamed("rule_label", "prediction")


def rule_baseline_confusion(spark: SparkSession, tables: str) -> DataFrame:
    """Human label against rule prediction, all four cells."""
    return M.confusion(_rule_predictions(spark, tables))


def rule_baseline_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support of the rule."""
    return M.classification_report(_rule_predictions(spark, tables))


def rule_baseline_macro_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy and macro precision, recall and F1 of the rule."""
    return M.macro_metrics(_rule_predictions(spark, tables))


def rule_baseline_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Run summary with the rule as the classifier."""
    return M.run_summary(train_rows(spark, tables, ("exchange",)), rule_baseline_macro_metrics(spark, tables))


# --- resampling and folds ---------------------------------------------------

def balanced_sample(spark: SparkSession, tables: str, seed: int = 42, cap: int = config.CLASS_CAP) -> DataFrame:
    """A fixed number of draws per label, with replacement only when too few rows."""
    return S.balanced_draws(train_rows(spark, tables, ("row_id", "label")), seed=seed, cap=cap)


def undersample_majority(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    """Every label cut to the smallest label's size, without replacement."""
    return S.undersample(train_rows(spark, tables, ("row_id", "label")), seed=seed).select("row_id", "label")


def class_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Balanced class weight per training row."""
    return S.class_weights(train_rows(spark, tables, ("row_id", "label"))).select("row_id", "label", "weight")


def stratified_folds(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    """Five folds keeping each label's share."""
    return S.stratified_folds(train_rows(spark, tables, ("row_id", "label")), seed=seed).select(
        "row_id", "label", "fold")


def grouped_folds_by_source(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    """Five folds that never split one source file."""
    return S.grouped_folds(train_rows(spark, tables, ("row_id", "original_filename")), seed=seed).select(
        "row_id", "original_filename", "fold")


# --- text features ------------------------------------------------------------

def normalize_excerpts(spark: SparkSession, tables: str) -> DataFrame:
    """Training and validation excerpts as normalised text."""
    return EX.normalized_excerpts(train_rows(spark, tables, ("row_id", "text_excerpt", "label")),
                                  validation_rows(spark, tables)).select("split", "row_id", "text")


def excerpt_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Unigram and bigram counts per normalised excerpt."""
    return FE.excerpt_terms(normalize_excerpts(spark, tables))


def _train_terms(spark: SparkSession, tables: str, keys=("row_id",)) -> DataFrame:
    t = train_rows(spark, tables, ("row_id", "text_excerpt", "label"))
    return FE.excerpt_terms(t.select(*keys, F.col("text_excerpt").alias("text")), keys=keys, normalized=False)


def fit_tfidf_vocabulary(spark: SparkSession, tables: str, size: int = config.VOCABULARY_SIZE) -> DataFrame:
    """The 600 most frequent training terms and their idf."""
    n = train_rows(spark, tables, ("row_id",)).count()
    return FE.fit_vocabulary(_train_terms(spark, tables), n, size)


def tfidf_vectors(spark: SparkSession, tables: str, size: int = config.VOCABULARY_SIZE) -> DataFrame:
    """L2-normalised TF-IDF weights of every excerpt over the training vocabulary."""
    terms = excerpt_terms(spark, tables)
    n = train_rows(spark, tables, ("row_id",)).count()
    vocab = FE.fit_vocabulary(terms.where(F.col("split") == "train").drop("split"), n, size)
    return FE.tfidf_long(terms, vocab)


def top_terms_by_label(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The twenty most frequent training terms of each label."""
    return FE.top_terms_by_label(_train_terms(spark, tables, keys=("row_id", "label")), k)


def approx_tfidf_vocabulary(spark: SparkSession, tables: str, size: int = config.VOCABULARY_SIZE) -> DataFrame:
    """Vocabulary chosen from a bounded frequent-term summary."""
    return FE.approx_vocabulary(_train_terms(spark, tables), size)


def approx_excerpt_length_quantiles(spark: SparkSession, tables: str, accuracy: float = 0.001) -> DataFrame:
    """Median, 90th and 99th percentile excerpt length per label from
    mergeable quantile summaries (relative error ``accuracy``)."""
    t = train_rows(spark, tables, ("text_excerpt", "label")).where(F.col("text_excerpt").isNotNull())
    n = F.length("text_excerpt")
    acc = int(round(1.0 / accuracy))
    q = F.percentile_approx(n, [0.5, 0.9, 0.99], acc)
    return t.groupBy("label").agg(q.alias("q")).select(
        "label", *[F.col("q")[i].cast("int").alias(c) for i, c in enumerate(("p50", "p90", "p99"))])


def approx_distinct_tickers_by_exchange(spark: SparkSession, tables: str, lg_buckets: int = 14) -> DataFrame:
    """Distinct tickers per exchange code from mergeable sketches with
    2**``lg_buckets`` buckets, which count small groups exactly."""
    t = train_rows(spark, tables, ("company_name", "exchange"))
    sketch = F.hll_sketch_agg("exchange", lg_buckets)
    return t.groupBy("company_name").agg(F.hll_sketch_estimate(sketch).cast("long").alias("tickers"))


# --- reference SQL (DuckDB, tables registered as views under their names) ---

_LOW = "lower(coalesce(text_excerpt, ''))"
_FLAGS_SQL = ", ".join(f"{flag_sql(_LOW, p)} AS {n}" for n, p in config.KEYWORD_LEXICON.items())
_RULE_LABEL, _RULE_REASON = rule_sql("text_excerpt")

KEYWORD_FLAGS_SQL = f"SELECT row_id, {_FLAGS_SQL} FROM labelled_excerpts"

RULE_LABEL_EXCERPTS_SQL = f"SELECT row_id, {_RULE_LABEL} AS rule_label, {_RULE_REASON} AS reason FROM labelled_excerpts"

RULE_VS_STORED_LABELS_SQL = f"""SELECT label AS stored_label, rule_label, reason, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT label, {_RULE_LABEL} AS rule_label, {_RULE_REASON} AS reason FROM labelled_excerpts) GROUP BY ALL"""

CLASS_DISTRIBUTION_SQL = "SELECT label, CAST(count(*) AS BIGINT) AS rows FROM labelled_excerpts GROUP BY label"

DUPLICATE_EXCERPT_GROUPS_SQL = """SELECT text_excerpt, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT label) AS BIGINT) AS labels, count(DISTINCT label) > 1 AS conflicting,
       min(row_id) AS first_row_id
FROM labelled_excerpts WHERE text_excerpt IS NOT NULL GROUP BY text_excerpt HAVING count(*) >= 2"""

EXCERPT_LENGTH_PROFILE_SQL = """SELECT label, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE text_excerpt IS NULL) AS BIGINT) AS null_excerpts,
       CAST(count(*) FILTER (WHERE ends_with(text_excerpt, '...')) AS BIGINT) AS truncated,
       avg(length(text_excerpt)) AS mean_chars, CAST(max(length(text_excerpt)) AS INTEGER) AS max_chars
FROM labelled_excerpts GROUP BY label"""

KEYWORD_HIT_RATES_BY_YEAR_SQL = ("SELECT year, CAST(count(*) AS BIGINT) AS rows, "
                                 + ", ".join(f"CAST(count(*) FILTER (WHERE {flag_sql(_LOW, p)}) AS BIGINT) AS {n}"
                                             for n, p in config.KEYWORD_LEXICON.items())
                                 + " FROM labelled_excerpts GROUP BY year")

VALIDATE_TRAINING_INPUT_SQL = """SELECT row_id, CAST(label AS INTEGER) AS label, text_excerpt
FROM labelled_excerpts WHERE label IN (0, 1)"""

VALIDATION_RULE_DISAGREEMENTS_SQL = f"""SELECT row_id, label, rule_label, reason FROM (
  SELECT row_id, label, {_RULE_LABEL} AS rule_label, {_RULE_REASON} AS reason FROM validation_excerpts)
WHERE label <> rule_label"""

_RULE_PRED_CTE = f"""pred AS (SELECT CAST(label AS INTEGER) AS y, {_RULE_LABEL} AS p FROM validation_excerpts),
classes AS (SELECT y AS c FROM pred UNION SELECT p FROM pred),
per_class AS (
  SELECT c,
    coalesce(sum(CASE WHEN y = c AND p = c THEN 1 ELSE 0 END) / nullif(sum(CASE WHEN p = c THEN 1 ELSE 0 END), 0), 0) AS precision,
    coalesce(sum(CASE WHEN y = c AND p = c THEN 1 ELSE 0 END) / nullif(sum(CASE WHEN y = c THEN 1 ELSE 0 END), 0), 0) AS recall,
    sum(CASE WHEN y = c THEN 1 ELSE 0 END) AS support
  FROM classes, pred GROUP BY c),
scored AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM per_class),
macro AS (
  SELECT (SELECT avg(CASE WHEN y = p THEN 1.0 ELSE 0.0 END) FROM pred) AS accuracy,
         avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1 FROM scored)"""

RULE_BASELINE_CONFUSION_SQL = f"""WITH pred AS (SELECT CAST(label AS INTEGER) AS y, {_RULE_LABEL} AS p FROM validation_excerpts)
SELECT a AS label, b AS prediction,
       CAST((SELECT count(*) FROM pred WHERE y = a AND p = b) AS BIGINT) AS n
FROM (SELECT unnest([0, 1]) AS a), (SELECT unnest([0, 1]) AS b)"""

RULE_BASELINE_REPORT_SQL = f"""WITH {_RULE_PRED_CTE}
SELECT CAST(c AS VARCHAR) AS row, precision, recall, f1, CAST(support AS BIGINT) AS support FROM scored
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM scored
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM scored"""

RULE_BASELINE_MACRO_METRICS_SQL = f"WITH {_RULE_PRED_CTE} SELECT accuracy, precision, recall, f1 FROM macro"

RULE_BASELINE_SUMMARY_SQL = f"""WITH {_RULE_PRED_CTE}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM labelled_excerpts) AS files_used_for_training,
       (SELECT coalesce(list_sort(list(DISTINCT exchange) FILTER (WHERE exchange IS NOT NULL)), [])
        FROM labelled_excerpts) AS exchanges_in_dataset,
       round_even(accuracy, 3) AS accuracy, round_even(precision, 3) AS precision,
       round_even(recall, 3) AS recall, round_even(f1, 3) AS f1
FROM macro"""

CLASS_WEIGHTS_SQL = """SELECT row_id, label,
       (SELECT count(*) FROM labelled_excerpts) * 1.0
         / ((SELECT count(DISTINCT label) FROM labelled_excerpts) * count(*) OVER (PARTITION BY label)) AS weight
FROM labelled_excerpts"""

_NORM_WORD = r"[^\p{L}\p{N}_" + WHITE_SPACE_RE2[1:-1] + "]"


def normalize_sql(expr: str) -> str:
    collapsed = f"regexp_replace({strip_sql(lower_sql(f'coalesce({expr}, {chr(39)}nan{chr(39)})'))}, '{WHITE_SPACE_RE2}+', ' ', 'g')"
    return f"regexp_replace({collapsed}, '{_NORM_WORD}', '', 'g')"


_STOP_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in config.ENGLISH_STOP_WORDS) + "]"

_NORMALIZED_CTE = f"""normalized AS (
  SELECT 'train' AS split, row_id, label, {normalize_sql('text_excerpt')} AS text FROM labelled_excerpts
  UNION ALL
  SELECT 'validation', row_id, label, {normalize_sql('text_excerpt')} FROM validation_excerpts),
tokens AS (
  SELECT split, row_id, label,
         list_filter(regexp_extract_all(text, '[\\p{{L}}\\p{{N}}_]{{{config.MIN_TOKEN_CHARS},}}'),
                     lambda t: NOT list_contains({_STOP_SQL}, t)) AS toks
  FROM normalized),
terms AS (
  SELECT split, row_id, label, unnest(list_concat(toks,
           list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1]))) AS term
  FROM tokens),
term_counts AS (
  SELECT split, row_id, label, term, CAST(count(*) AS INTEGER) AS count FROM terms GROUP BY ALL),
vocabulary AS (
  SELECT term, CAST(row_number() OVER (ORDER BY tf DESC, term) AS INTEGER) AS rank, tf, df,
         ln((1 + (SELECT count(*) FROM labelled_excerpts)) / (1 + df)) + 1 AS idf
  FROM (SELECT term, CAST(sum(count) AS BIGINT) AS tf, CAST(count(*) AS BIGINT) AS df
        FROM term_counts WHERE split = 'train' GROUP BY term
        ORDER BY tf DESC, term LIMIT {config.VOCABULARY_SIZE}))"""

NORMALIZE_EXCERPTS_SQL = f"WITH {_NORMALIZED_CTE} SELECT split, row_id, text FROM normalized"

EXCERPT_TERMS_SQL = f"WITH {_NORMALIZED_CTE} SELECT split, row_id, term, count FROM term_counts"

FIT_TFIDF_VOCABULARY_SQL = f"WITH {_NORMALIZED_CTE} SELECT term, rank, tf, df, idf FROM vocabulary"

TFIDF_VECTORS_SQL = f"""WITH {_NORMALIZED_CTE},
raw AS (SELECT c.split, c.row_id, c.term, c.count * v.idf AS w FROM term_counts c JOIN vocabulary v ON c.term = v.term)
SELECT split, row_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY split, row_id)) AS weight FROM raw"""

TOP_TERMS_BY_LABEL_SQL = f"""WITH {_NORMALIZED_CTE}
SELECT label, rank, term, count FROM (
  SELECT label, term, CAST(sum(count) AS BIGINT) AS count,
         CAST(row_number() OVER (PARTITION BY label ORDER BY sum(count) DESC, term) AS INTEGER) AS rank
  FROM term_counts WHERE split = 'train' GROUP BY label, term) WHERE rank <= 20"""

TRAIN_VALIDATION_OVERLAP_SQL = f"""WITH t AS (SELECT {normalize_sql('text_excerpt')} AS norm, label FROM labelled_excerpts),
v AS (SELECT row_id, {normalize_sql('text_excerpt')} AS norm, label FROM validation_excerpts)
SELECT v.row_id, CAST(count(*) AS BIGINT) AS train_rows,
       CAST(sum(CASE WHEN t.label = v.label THEN 1 ELSE 0 END) AS BIGINT) AS same_label_rows
FROM v JOIN t ON v.norm = t.norm GROUP BY v.row_id"""
