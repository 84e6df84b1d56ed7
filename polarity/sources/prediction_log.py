"""Prediction logs: headerless CSV of (scored_at, original_text, prediction).

A log holds one folder per model.  Logs written by the jobs use Spark's
``model=<name>`` folders, so a plain read of the root restores the ``model``
column (and, for a stream's output, reads only committed files).  Logs laid out
as plain ``<name>/`` folders are read from a ``{model: folder}`` mapping.
An audited log carries the hand label as a fourth column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from polarity.sources.csv_dialect import LOG_READ_OPTIONS, LOG_WRITE_OPTIONS, TIMESTAMP_FORMAT
from polarity.sources.csv_records import read_csv_records

LOG_SCHEMA = "scored_at timestamp, original_text string, prediction double"
AUDITED_SCHEMA = LOG_SCHEMA + ", hand_label int"
OUTPUT_COLUMNS = ["model", "scored_at", "original_text", "prediction", "hand_label"]


def _read(spark: SparkSession, path: str, hand_label: bool) -> DataFrame:
    options = {**LOG_READ_OPTIONS, "header": "false", "timestampFormat": TIMESTAMP_FORMAT}
    return read_csv_records(spark, path, AUDITED_SCHEMA if hand_label else LOG_SCHEMA, options)


def _finish(df: DataFrame, hand_label: bool) -> DataFrame:
    if not hand_label:
        df = df.withColumn("hand_label", F.lit(None).cast("int"))
    return df.select(*OUTPUT_COLUMNS)


def read_prediction_log(spark: SparkSession, location: str | dict[str, str],
                        hand_label: bool = False) -> DataFrame:
    """Read a log by position into (model, scored_at, original_text, prediction, hand_label).

    ``location`` is a root with ``model=<name>`` folders or a ``{model: folder}``
    mapping.  An absent root gives an empty table.
    """
    if isinstance(location, dict):
        parts = [_read(spark, folder, hand_label).withColumn("model", F.lit(model))
                 for model, folder in location.items()]
        df = parts[0]
        for p in parts[1:]:
            df = df.unionByName(p)
        return _finish(df, hand_label)
    try:
        df = _read(spark, location, hand_label)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            schema = "model string, " + (AUDITED_SCHEMA if hand_label else LOG_SCHEMA)
            return _finish(spark.createDataFrame([], schema), hand_label)
        raise
    if "model" not in df.columns:
        # Nothing was written under model=<name> folders: an empty log.
        schema = "model string, " + (AUDITED_SCHEMA if hand_label else LOG_SCHEMA)
        return _finish(spark.createDataFrame([], schema), hand_label)
    return _finish(df.withColumn("model", F.col("model").cast("string")), hand_label)


def write_prediction_log(log: DataFrame, root: str, hand_label: bool = False,
                         mode: str = "errorifexists") -> None:
    """Write a log table as headerless CSV under ``{root}/model=<name>/``."""
    cols = ["scored_at", "original_text", "prediction"] + (["hand_label"] if hand_label else [])
    (log.select("model", *cols).write.options(**LOG_WRITE_OPTIONS).option("header", "false")
     .option("timestampFormat", TIMESTAMP_FORMAT).partitionBy("model").mode(mode).csv(root))


def compact_prediction_log(spark: SparkSession, source: str | dict[str, str], target: str,
                           models, files_per_model: int = 1) -> DataFrame:
    """Rewrite the chosen models' logs as up to ``files_per_model`` files each in a new folder.

    Rows are neither sorted nor deduplicated.  The target must not exist.
    Returns the compacted log read back from ``target``.
    """
    log = read_prediction_log(spark, source).where(F.col("model").isin(list(models)))
    if files_per_model == 1:
        spread = log.repartition("model")
    else:
        salt = F.pmod(F.xxhash64(*log.columns), F.lit(files_per_model))
        spread = log.repartition(2 * files_per_model * len(list(models)), F.col("model"), salt)
    write_prediction_log(spread.drop("hand_label"), target, mode="errorifexists")
    return read_prediction_log(spark, target).drop("hand_label")
