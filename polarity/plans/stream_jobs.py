"""Streaming jobs over the line stream and the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.operators.models import MODEL_NAMES, ModelStore
from polarity.session import work_dir
from polarity.sources.prediction_log import read_prediction_log
from polarity.streaming.batches import interval_counts, start_interval_counts
from polarity.streaming.lines import read_table_stream
from polarity.streaming.scoring import (
    DEFAULT_DURATION_SECONDS,
    TRIGGER_SECONDS,
    LogPaths,
    run_stream_for,
    write_log_stream,
)

STREAM_LINES_SCHEMA = "msg_seq long, received_at timestamp, line string"
#: Bounds a micro-batch of the scoring stream when a backlog of files is waiting.
FILES_PER_TRIGGER = 100
PREDICTION_LOG_SCHEMA = ("model string, scored_at timestamp, original_text string, "
                         "prediction double")


def micro_batch(spark: SparkSession, data_dir: str, seconds: int = 60) -> DataFrame:
    """Lines per 60-second interval of arrival time, from the line stream."""
    root = work_dir(spark, "micro-batch")
    stream = read_table_stream(spark, data_dir, "stream_lines", STREAM_LINES_SCHEMA)
    query = start_interval_counts(stream, "received_at", f"{root}/partials",
                                  f"{root}/checkpoint", seconds)
    query.awaitTermination()
    return interval_counts(spark, f"{root}/partials").select("batch_start", "n_lines")


MICRO_BATCH_SQL = """
SELECT make_timestamp(CAST(floor(epoch_us(received_at) / 60000000) * 60000000 AS BIGINT))
         AS batch_start,
       CAST(count(*) AS BIGINT) AS n_lines
FROM stream_lines GROUP BY 1
"""


def write_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction log into a checkpointed per-model CSV log and read it back."""
    paths = LogPaths(work_dir(spark, "log-stream"))
    stream = read_table_stream(spark, data_dir, "prediction_log", PREDICTION_LOG_SCHEMA)
    query = write_log_stream(stream, paths.log, paths.checkpoint, available_now=True)
    query.awaitTermination()
    return read_prediction_log(spark, paths.log).drop("hand_label")


WRITE_PREDICTION_LOG_SQL = """
SELECT model, make_timestamp(CAST(floor(epoch_us(scored_at) / 1000) * 1000 AS BIGINT))
         AS scored_at,
       original_text, prediction
FROM prediction_log
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "stream_lines", STREAM_LINES_SCHEMA,
                             FILES_PER_TRIGGER) \
        .select(F.col("line").alias("text"))


def score_stream(spark: SparkSession, data_dir: str, store: ModelStore,
                 names=MODEL_NAMES) -> DataFrame:
    """Score the whole line stream with the chosen saved models, then compact the log."""
    models = store.load(names)
    paths = LogPaths(work_dir(spark, "score-stream"))
    return run_stream_for(spark, _lines(spark, data_dir), models, paths,
                          duration_seconds=None, available_now=True)


def run_stream_for_job(spark: SparkSession, data_dir: str, store: ModelStore,
                       duration_seconds: float = DEFAULT_DURATION_SECONDS,
                       names=MODEL_NAMES) -> DataFrame:
    """Score the line stream on a 60-second trigger for a set time, stop and compact."""
    models = store.load(names)
    paths = LogPaths(work_dir(spark, "timed-stream"))
    return run_stream_for(spark, _lines(spark, data_dir), models, paths,
                          duration_seconds=duration_seconds, trigger_seconds=TRIGGER_SECONDS)
