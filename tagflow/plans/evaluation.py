"""Evaluation jobs scored on window labels.

The window-level stand-in predictions (the label of a window's first, last
or centre sample against its majority) give every metric an exact answer,
and exercise the same code the model evaluation runs on real predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.operators.metrics import confusion, declared_per_class, overall, pair_counts, rank_models, report
from tagflow.plans.inputs import Inputs
from tagflow.plans.sql import LABELLED_CTE, with_ctes
from tagflow.plans.windows import WINDOW_LABELS_CTE, _labelled_windows

STAND_IN_MODELS = {"start": "start_label", "end": "end_label", "center": "center_label"}


def _windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labelled_windows(Inputs(spark, data_dir))


def _start_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_counts(_windows(spark, data_dir), "majority", "start_label")


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 of window-start labels."""
    return overall(_start_pairs(spark, data_dir)).select("accuracy", "precision", "recall", "f1")


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of every declared behaviour for window-start labels."""
    return declared_per_class(spark, _start_pairs(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and row shares of true versus window-start behaviour over declared class pairs."""
    return confusion(spark, _start_pairs(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class metrics with accuracy, macro and weighted average rows."""
    return report(_start_pairs(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the first-, last- and centre-sample labelling rules by weighted F1."""
    w = _windows(spark, data_dir)
    stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(c).alias("pred")) for m, c in STAND_IN_MODELS.items()]))
    long = w.select("majority", stacked.alias("_m")).select("majority", "_m.model", "_m.pred")
    return rank_models(overall(pair_counts(long, "majority", "pred", "model")).select("model", "accuracy", "precision", "recall", "f1"))


def behavior_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and predicted window labels over time as codes ordered by first appearance."""
    w = _windows(spark, data_dir).select("recording_id", "window_id", F.col("start_time").alias("time"), "majority", "start_label")
    first = w.groupBy("majority").agg(F.min("time").alias("_first"))
    # One row per label: the ordering needs no partitioning.
    codes = first.select(F.col("majority").alias("_label"),
                         (F.row_number().over(Window.orderBy("_first", "majority")) - 1).cast("long").alias("_code"))
    t = codes.select(F.col("_label").alias("majority"), F.col("_code").alias("true_code"))
    p = codes.select(F.col("_label").alias("start_label"), F.col("_code").alias("pred_code"))
    j = w.join(F.broadcast(t), "majority", "left").join(F.broadcast(p), "start_label", "left")
    return j.select("recording_id", "window_id", "time", "true_code", "pred_code")


# Reference SQL over DuckDB views of the raw tables.

_PAIRS = with_ctes(LABELLED_CTE, WINDOW_LABELS_CTE) + """
, pairs AS (SELECT majority AS t, start_label AS p FROM wlab),
labels AS (SELECT t AS label FROM pairs UNION SELECT p FROM pairs),
pc AS (
  SELECT l.label,
         (SELECT count(*) FROM pairs WHERE t = l.label) AS n_true,
         (SELECT count(*) FROM pairs WHERE p = l.label) AS n_pred,
         (SELECT count(*) FROM pairs WHERE t = l.label AND p = l.label) AS tp
  FROM labels l),
pm AS (
  SELECT label, n_true, CASE WHEN n_pred > 0 THEN tp / n_pred ELSE 0 END AS pr,
         CASE WHEN n_true > 0 THEN tp / n_true ELSE 0 END AS rc FROM pc),
pf AS (SELECT *, CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END AS f1 FROM pm)"""

OVERALL_METRICS_SQL = _PAIRS + """
SELECT (SELECT avg(CASE WHEN t = p THEN 1.0 ELSE 0.0 END) FROM pairs) AS accuracy,
       sum(pr * n_true) / sum(n_true) AS precision, sum(rc * n_true) / sum(n_true) AS recall,
       sum(f1 * n_true) / sum(n_true) AS f1
FROM pf"""

_DECLARED = "('rest'), ('forage'), ('walk'), ('preen'), ('alert'), ('run'), ('fly'), ('display'), ('fight'), ('other'), ('unknown')"

PER_CLASS_METRICS_SQL = _PAIRS + f"""
, decl(label) AS (VALUES {_DECLARED})
SELECT d.label AS behavior, coalesce(pf.pr, 0.0) AS precision, coalesce(pf.rc, 0.0) AS recall,
       coalesce(pf.f1, 0.0) AS f1_score, CAST(coalesce(pf.n_true, 0) AS BIGINT) AS support
FROM decl d LEFT JOIN pf USING (label)"""

CONFUSION_MATRIX_SQL = _PAIRS + f"""
, decl(label) AS (VALUES {_DECLARED}),
grid AS (SELECT a.label AS true_label, b.label AS predicted_label FROM decl a CROSS JOIN decl b),
c AS (SELECT t, p, count(*) AS n FROM pairs GROUP BY t, p),
g AS (SELECT g.*, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM grid g LEFT JOIN c ON c.t = g.true_label AND c.p = g.predicted_label)
SELECT true_label, predicted_label, n,
       CASE WHEN sum(n) OVER (PARTITION BY true_label) > 0 THEN n / sum(n) OVER (PARTITION BY true_label) END AS share
FROM g"""

CLASSIFICATION_REPORT_SQL = _PAIRS + """
SELECT label AS row, pr AS precision, rc AS recall, f1 AS f1_score, CAST(n_true AS BIGINT) AS support FROM pf
UNION ALL
SELECT 'accuracy', a, a, a, n FROM (SELECT avg(CASE WHEN t = p THEN 1.0 ELSE 0.0 END) AS a, count(*) AS n FROM pairs)
UNION ALL
SELECT 'macro avg', avg(pr), avg(rc), avg(f1), CAST(sum(n_true) AS BIGINT) FROM pf
UNION ALL
SELECT 'weighted avg', sum(pr * n_true) / sum(n_true), sum(rc * n_true) / sum(n_true), sum(f1 * n_true) / sum(n_true),
       CAST(sum(n_true) AS BIGINT) FROM pf"""

COMPARE_MODELS_SQL = with_ctes(LABELLED_CTE, WINDOW_LABELS_CTE) + """
, pairs AS (
  SELECT 'start' AS model, majority AS t, start_label AS p FROM wlab
  UNION ALL SELECT 'end', majority, end_label FROM wlab
  UNION ALL SELECT 'center', majority, center_label FROM wlab),
labels AS (SELECT model, t AS label FROM pairs UNION SELECT model, p FROM pairs),
pc AS (
  SELECT l.model, l.label,
         (SELECT count(*) FROM pairs q WHERE q.model = l.model AND q.t = l.label) AS n_true,
         (SELECT count(*) FROM pairs q WHERE q.model = l.model AND q.p = l.label) AS n_pred,
         (SELECT count(*) FROM pairs q WHERE q.model = l.model AND q.t = l.label AND q.p = l.label) AS tp
  FROM labels l),
pm AS (SELECT model, label, n_true, CASE WHEN n_pred > 0 THEN tp / n_pred ELSE 0 END AS pr,
              CASE WHEN n_true > 0 THEN tp / n_true ELSE 0 END AS rc FROM pc),
pf AS (SELECT *, CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END AS f1 FROM pm),
m AS (
  SELECT pf.model, a.accuracy, sum(pr * n_true) / sum(n_true) AS precision, sum(rc * n_true) / sum(n_true) AS recall,
         sum(f1 * n_true) / sum(n_true) AS f1
  FROM pf JOIN (SELECT model, avg(CASE WHEN t = p THEN 1.0 ELSE 0.0 END) AS accuracy FROM pairs GROUP BY model) a USING (model)
  GROUP BY pf.model, a.accuracy)
SELECT *, CAST(row_number() OVER (ORDER BY f1 DESC, model) AS BIGINT) AS rank FROM m"""

BEHAVIOR_TIMELINE_SQL = with_ctes(LABELLED_CTE, WINDOW_LABELS_CTE) + """
, codes AS (
  SELECT majority AS label, CAST(row_number() OVER (ORDER BY min(start_time), majority) - 1 AS BIGINT) AS code
  FROM wlab GROUP BY majority)
SELECT w.recording_id, w.window_id, w.start_time AS time, t.code AS true_code, p.code AS pred_code
FROM wlab w LEFT JOIN codes t ON t.label = w.majority LEFT JOIN codes p ON p.label = w.start_label"""
