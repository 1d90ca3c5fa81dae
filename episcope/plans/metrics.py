"""Evaluation jobs over the logged surge scores of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from episcope.operators import metrics as E
from episcope.sources.tables import read_table


def logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged (label, score) rows that can be evaluated: label 0 or 1 and a numeric score."""
    return E.usable_scores(read_table(spark, data_dir, "surge_scores"))


def apply_threshold(spark: SparkSession, data_dir: str, t: float = E.DEFAULT_THRESHOLD) -> DataFrame:
    return E.apply_threshold(logged_scores(spark, data_dir), t)


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.threshold_f1(logged_scores(spark, data_dir))


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.accuracy(apply_threshold(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion_matrix(apply_threshold(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.classification_report(apply_threshold(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_auc(logged_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_curve(logged_scores(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.pr_curve(logged_scores(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_USABLE = (
    "WITH s AS (SELECT record_id, label, score FROM surge_scores "
    "WHERE label IN (0, 1) AND score IS NOT NULL AND NOT isnan(score)) "
)
_PRED = _USABLE + ", p AS (SELECT *, (score >= 0.20::DOUBLE)::INTEGER AS prediction FROM s) "

APPLY_THRESHOLD_SQL = _PRED + "SELECT record_id, label, score, prediction FROM p"

PREDICTION_ACCURACY_SQL = _PRED + (
    "SELECT count(*)::BIGINT AS n, avg((label = prediction)::INTEGER::DOUBLE) AS accuracy FROM p"
)

CONFUSION_MATRIX_SQL = _PRED + (
    "SELECT a AS actual, b AS predicted, (SELECT count(*) FROM p WHERE label = a AND prediction = b)::BIGINT "
    "AS count FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(a, b) ORDER BY a, b"
)

CLASSIFICATION_REPORT_SQL = _PRED + """,
c AS (SELECT count_if(label = 0 AND prediction = 0) AS tn, count_if(label = 0 AND prediction = 1) AS fp,
             count_if(label = 1 AND prediction = 0) AS fn, count_if(label = 1 AND prediction = 1) AS tp FROM p),
k AS (SELECT *, tn + fp + fn + tp AS n,
  CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS np,
  CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS nr,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS sp,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS sr FROM c),
f AS (SELECT *, CASE WHEN np + nr = 0 THEN 0.0 ELSE 2 * np * nr / (np + nr) END AS nf,
  CASE WHEN sp + sr = 0 THEN 0.0 ELSE 2 * sp * sr / (sp + sr) END AS sf FROM k)
SELECT 'Normal' AS class, np AS precision, nr AS recall, nf AS f1, (tn + fp)::BIGINT AS support FROM f
UNION ALL SELECT 'Surge', sp, sr, sf, (tp + fn)::BIGINT FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE (tn + tp) / n END, n::BIGINT FROM f
UNION ALL SELECT 'macro avg', (np + sp) / 2, (nr + sr) / 2, (nf + sf) / 2, n::BIGINT FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN n = 0 THEN 0.0 ELSE (np * (tn + fp) + sp * (tp + fn)) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (nr * (tn + fp) + sr * (tp + fn)) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (nf * (tn + fp) + sf * (tp + fn)) / n END, n::BIGINT FROM f"""

TUNE_THRESHOLD_SQL = _USABLE + """,
g AS (SELECT round(0.10 + 0.05 * i, 2)::DOUBLE AS threshold FROM range(0, 9) t(i)),
c AS (SELECT threshold, count_if(s.label = 1 AND s.score >= threshold) AS tp,
             count_if(s.label = 0 AND s.score >= threshold) AS fp,
             count_if(s.label = 1 AND s.score < threshold) AS fn
      FROM g LEFT JOIN s ON true GROUP BY threshold),
f AS (SELECT threshold, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1 FROM c),
b AS (SELECT max(f1) AS best FROM f),
w AS (SELECT min(threshold) AS first_best FROM f, b WHERE f1 = best)
SELECT threshold, f1, CASE WHEN best > 0 THEN threshold = first_best ELSE threshold = 0.5 END AS chosen
FROM f, b, w ORDER BY threshold"""

ROC_AUC_SQL = _USABLE + """,
r AS (SELECT label, rank() OVER (ORDER BY score) AS lo, count(*) OVER (PARTITION BY score) AS ties FROM s),
a AS (SELECT sum(CASE WHEN label = 1 THEN lo + (ties - 1) / 2.0 END) AS rank_sum,
             count_if(label = 1) AS P, count_if(label = 0) AS N FROM r)
SELECT P::BIGINT AS positives, N::BIGINT AS negatives,
  CASE WHEN P > 0 AND N > 0 THEN (rank_sum - P * (P + 1) / 2.0) / (P * N) END AS auc FROM a"""

_STEPS = _USABLE + """,
d AS (SELECT score, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM s GROUP BY score),
c AS (SELECT score, pos, neg,
        sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
        row_number() OVER (ORDER BY score DESC) AS idx,
        lead(pos) OVER (ORDER BY score DESC) AS next_pos, lead(neg) OVER (ORDER BY score DESC) AS next_neg,
        sum(pos) OVER () AS P, sum(neg) OVER () AS N, count(*) OVER () AS m FROM d) """

ROC_CURVE_SQL = _STEPS + """,
k AS (SELECT * FROM c WHERE idx = 1 OR idx = m OR neg <> next_neg OR pos <> next_pos)
SELECT 0 AS point, NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT (row_number() OVER (ORDER BY score DESC))::INTEGER, score,
  CASE WHEN N > 0 THEN fp / N END, CASE WHEN P > 0 THEN tp / P END FROM k
ORDER BY point"""

PR_CURVE_SQL = _STEPS + """
SELECT (m - idx + 1)::INTEGER AS point, score AS threshold, tp / (tp + fp) AS precision,
  CASE WHEN P > 0 THEN tp / P ELSE 1.0 END AS recall FROM c
UNION ALL SELECT (max(m) + 1)::INTEGER, NULL, 1.0, 0.0 FROM c HAVING count(*) > 0
ORDER BY point"""
