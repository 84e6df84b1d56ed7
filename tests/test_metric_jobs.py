"""Metric jobs against the SQL of their expected results, plus the worked examples."""

from __future__ import annotations

import random

import pytest
from polarity.plans import metric_jobs as jobs
from tests.sql_check import assert_same

SQL_CASES = [
    ("confusion_counts", jobs.confusion_counts, jobs.CONFUSION_COUNTS_SQL),
    ("f1_score", jobs.f1_score, jobs.F1_SCORE_SQL),
    ("audit_predictions", jobs.audit_predictions, jobs.AUDIT_PREDICTIONS_SQL),
    ("f_measure_by_threshold", jobs.f_measure_by_threshold, jobs.F_MEASURE_BY_THRESHOLD_SQL),
    ("area_under_roc", jobs.area_under_roc, jobs.AREA_UNDER_ROC_SQL),
    ("prediction_log_profile", jobs.prediction_log_profile, jobs.PREDICTION_LOG_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[o[0] for o in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(job(spark, data_dir), sql, data_dir) > 0


def _example(spark, tp=3, fp=1, fn=2, tn=4):
    rows = ([(1.0, 1)] * tp + [(1.0, 0)] * fp + [(0.0, 1)] * fn + [(0.0, 0)] * tn)
    return spark.createDataFrame([("m", p, l) for p, l in rows],
                                 "model string, prediction double, label int")
