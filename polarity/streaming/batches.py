"""Running totals of a stream, such as line counts per fixed interval.

Each micro-batch counts its own rows per key and writes those partial
counts under its batch id (overwriting on replay, so a restart adds nothing);
the final counts are the sums of the partials.  Late rows simply add to their
own key, however late they come, and no state grows with the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException


def interval_start(ts_col: str, seconds: int = 60):
    """Start of the ``seconds``-long interval holding each time, aligned to the epoch."""
    return F.window(F.col(ts_col), f"{seconds} seconds").start


def start_interval_counts(stream: DataFrame, ts_col: str, out_dir: str, checkpoint: str,
                          seconds: int = 60, available_now: bool = True,
                          trigger_seconds: int = 60) -> StreamingQuery:
    """Write per-batch partial counts (batch_start, n_lines) under ``out_dir``."""
    def count(batch: DataFrame) -> DataFrame:
        return (batch.groupBy(interval_start(ts_col, seconds).alias("batch_start"))
                .agg(F.count(F.lit(1)).alias("n_lines")))

    return start_partials(stream, count, out_dir, checkpoint, available_now, trigger_seconds)


def start_partials(stream: DataFrame, count: Callable[[DataFrame], DataFrame], out_dir: str,
                   checkpoint: str, available_now: bool = True,
                   trigger_seconds: int = 60) -> StreamingQuery:
    """Write what ``count`` makes of each micro-batch under ``out_dir``."""
    def write_partials(batch: DataFrame, batch_id: int) -> None:
        count(batch).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_partials).option("checkpointLocation",
                                                                    checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def read_partials(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The written partials; a stream that delivered no batch leaves none and gives no rows."""
    try:
        return spark.read.schema(schema).parquet(out_dir)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def interval_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final line count per non-empty interval from the written partials."""
    partials = read_partials(spark, out_dir, "batch_start timestamp, n_lines long")
    return (partials.groupBy("batch_start").agg(F.sum("n_lines").cast("long").alias("n_lines"))
            .where(F.col("n_lines") > 0))
