"""Prediction-log profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_COLUMNS = ["model", "scored_at", "original_text", "prediction"]


def prediction_log_profile(log: DataFrame) -> DataFrame:
    """Per model: rows, distinct texts, positives, time range and repeated rows.

    Rows are first reduced to distinct whole rows with their multiplicity (a
    partial aggregation, so a hot repeated message collapses per task); every
    figure then comes from that reduced table.
    """
    distinct_rows = log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("_times"))
    return (distinct_rows.groupBy("model")
            .agg(F.sum("_times").alias("n_rows"),
                 F.count_distinct("original_text").alias("n_texts"),
                 F.sum(F.when(F.col("prediction") == 1.0, F.col("_times")).otherwise(0))
                 .alias("n_positive"),
                 F.min("scored_at").alias("first_at"),
                 F.max("scored_at").alias("last_at"),
                 F.count(F.lit(1)).alias("_distinct"))
            .withColumn("n_repeated", F.col("n_rows") - F.col("_distinct"))
            .drop("_distinct"))
