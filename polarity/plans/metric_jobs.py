"""Metric jobs over hand-audited stream predictions and the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polarity.operators import metrics
from polarity.operators.logs import prediction_log_profile as profile_log
from polarity.session import read_table


def _audited(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audited_log").withColumnRenamed("hand_label", "label")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, fp, fn, tn of each model's predictions against the hand labels."""
    return metrics.confusion_counts(_audited(spark, data_dir), ["model"]) \
        .select("model", "tp", "fp", "fn", "tn")


_COUNTS = """
SELECT model,
       CAST(count_if(prediction = 1 AND hand_label = 1) AS BIGINT) AS tp,
       CAST(count_if(prediction = 1 AND hand_label = 0) AS BIGINT) AS fp,
       CAST(count_if(prediction <> 1 AND hand_label = 1) AS BIGINT) AS fn,
       CAST(count_if(prediction <> 1 AND hand_label = 0) AS BIGINT) AS tn
FROM audited_log WHERE hand_label IN (0, 1) GROUP BY model
"""

CONFUSION_COUNTS_SQL = _COUNTS


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class F1 of each model against the hand labels."""
    counts = metrics.confusion_counts(_audited(spark, data_dir), ["model"])
    return metrics.with_f1(counts).select("model", "f1")


F1_SCORE_SQL = f"""
SELECT model, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0
                   ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM ({_COUNTS})
"""


def audit_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of each model's stream predictions."""
    counts = metrics.confusion_counts(_audited(spark, data_dir), ["model"])
    return metrics.precision_recall_f1(counts).select(
        "model", "n", "tp", "fp", "fn", "tn", "precision", "recall", "f1")


AUDIT_PREDICTIONS_SQL = f"""
SELECT model, tp + fp + fn + tn AS n, tp, fp, fn, tn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM ({_COUNTS})
"""


def f_measure_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 at each distinct prediction value, per model."""
    return metrics.f_measure_by_threshold(_audited(spark, data_dir), ["model"], "prediction")


F_MEASURE_BY_THRESHOLD_SQL = """
WITH rows AS (SELECT model, prediction AS score, hand_label AS label
              FROM audited_log WHERE hand_label IN (0, 1)),
t AS (SELECT DISTINCT model, score AS threshold FROM rows),
c AS (SELECT t.model, t.threshold,
             CAST(count_if(r.score >= t.threshold AND r.label = 1) AS BIGINT) AS tp,
             CAST(count_if(r.score >= t.threshold AND r.label = 0) AS BIGINT) AS fp,
             CAST(count_if(r.score < t.threshold AND r.label = 1) AS BIGINT) AS fn
      FROM t JOIN rows r ON r.model = t.model GROUP BY t.model, t.threshold)
SELECT model, threshold, tp, fp, fn,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under ROC of each model's predictions against the hand labels."""
    return metrics.area_under_roc(_audited(spark, data_dir), ["model"], "prediction")


AREA_UNDER_ROC_SQL = """
WITH rows AS (SELECT model, prediction AS score, hand_label AS label
              FROM audited_log WHERE hand_label IN (0, 1)),
pairs AS (SELECT p.model,
                 sum(CASE WHEN p.score > n.score THEN 1.0
                          WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS won,
                 count(*) AS n_pairs
          FROM rows p JOIN rows n ON p.model = n.model AND p.label = 1 AND n.label = 0
          GROUP BY p.model)
SELECT m.model, CASE WHEN pairs.n_pairs > 0 THEN pairs.won / pairs.n_pairs END AS area
FROM (SELECT DISTINCT model FROM audited_log) m LEFT JOIN pairs ON pairs.model = m.model
"""


def prediction_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct texts, positives, time range and repeated rows per model."""
    return profile_log(read_table(spark, data_dir, "prediction_log")).select(
        "model", "n_rows", "n_texts", "n_positive", "first_at", "last_at", "n_repeated")


PREDICTION_LOG_PROFILE_SQL = """
SELECT l.model, l.n_rows, l.n_texts, l.n_positive, l.first_at, l.last_at,
       l.n_rows - d.n_distinct AS n_repeated
FROM (SELECT model, CAST(count(*) AS BIGINT) AS n_rows,
             CAST(count(DISTINCT original_text) AS BIGINT) AS n_texts,
             CAST(count_if(prediction = 1.0) AS BIGINT) AS n_positive,
             min(scored_at) AS first_at, max(scored_at) AS last_at
      FROM prediction_log GROUP BY model) l
JOIN (SELECT model, CAST(count(*) AS BIGINT) AS n_distinct
      FROM (SELECT DISTINCT model, scored_at, original_text, prediction FROM prediction_log)
      GROUP BY model) d ON d.model = l.model
"""
