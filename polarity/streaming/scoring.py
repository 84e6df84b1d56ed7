"""Score a line stream with saved classifiers and append a prediction log.

The models are loaded once, before the query starts.  Every micro-batch is
featurized once for all models that share feature stages, and each (message,
model) pair becomes one log row stamped with the batch's processing time.  The
log is a checkpointed file sink, so a restart neither loses nor repeats rows,
and an empty trigger writes nothing.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from polarity.functions.text import message_text
from polarity.operators.models import score_with_models
from polarity.sources.csv_dialect import LOG_WRITE_OPTIONS, TIMESTAMP_FORMAT
from polarity.sources.prediction_log import compact_prediction_log, read_prediction_log

TRIGGER_SECONDS = 60
DEFAULT_DURATION_SECONDS = 120
#: Rows of one file of a compacted log, unless the number of files is given.
ROWS_PER_FILE = 1_000_000


def lines_to_messages(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Each line as the text to clean and the message to log, null for a blank line."""
    message = message_text(text_col)
    return lines.select(message.alias("text"), message.alias("original_text"))


def stamp_predictions(scored: DataFrame) -> DataFrame:
    """Keep model, processing time, original text and prediction.

    ``current_timestamp()`` is fixed once per micro-batch in a streaming
    query, so all rows and models of a batch share one time.
    """
    return scored.select("model", F.current_timestamp().alias("scored_at"),
                         "original_text", "prediction")


def score_lines(lines: DataFrame, models: dict[str, PipelineModel],
                text_col: str = "text") -> DataFrame:
    """(model, scored_at, original_text, prediction) for each line and model."""
    messages = lines_to_messages(lines, text_col)
    return stamp_predictions(score_with_models(messages, models, ["original_text"]))


@dataclass
class LogPaths:
    """Where a scoring stream writes: the log root and its checkpoint."""

    root: str

    @property
    def log(self) -> str:
        return f"{self.root}/log"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def new_compacted(self) -> str:
        """A fresh folder for the compacted log of one run."""
        return f"{self.root}/compacted-{uuid.uuid4().hex}"


def write_log_stream(scored: DataFrame, log_root: str, checkpoint: str,
                     trigger_seconds: int | None = TRIGGER_SECONDS,
                     available_now: bool = False, query_name: str | None = None
                     ) -> StreamingQuery:
    """Append scored rows as headerless CSV under ``{log_root}/model=<name>/``."""
    writer = (scored.writeStream.format("csv").options(**LOG_WRITE_OPTIONS)
              .option("header", "false").option("timestampFormat", TIMESTAMP_FORMAT)
              .option("checkpointLocation", checkpoint).partitionBy("model")
              .outputMode("append"))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start(log_root)


def start_scoring(lines: DataFrame, models: dict[str, PipelineModel], paths: LogPaths,
                  trigger_seconds: int | None = TRIGGER_SECONDS,
                  available_now: bool = False) -> StreamingQuery:
    """Start (or resume from the checkpoint) the scoring query."""
    return write_log_stream(score_lines(lines, models), paths.log, paths.checkpoint,
                            trigger_seconds, available_now)


def stop_after_batch(query: StreamingQuery) -> None:
    """Stop the query once the micro-batch that is running, if any, has been written."""
    while query.isActive and (query.status["isTriggerActive"]
                              or query.status["message"].startswith("Initializing")):
        time.sleep(0.1)
    query.stop()


def run_stream_for(spark: SparkSession, lines: DataFrame, models: dict[str, PipelineModel],
                   paths: LogPaths, duration_seconds: float = DEFAULT_DURATION_SECONDS,
                   trigger_seconds: int = TRIGGER_SECONDS, available_now: bool = False,
                   compact: bool = True, files_per_model: int | None = None) -> DataFrame:
    """Score for ``duration_seconds`` (or until the input is consumed), stop, compact.

    A batch that is running when the time is up is finished first; limit the files per
    trigger of ``lines`` to bound it.  Returns the compacted log read back (or the log
    itself without compaction).  Another run on the same root goes on from the checkpoint
    and compacts the whole log into a new folder, by default as one file of each model for
    every ``ROWS_PER_FILE`` rows.
    """
    query = start_scoring(lines, models, paths, trigger_seconds, available_now)
    try:
        query.awaitTermination(duration_seconds)
    finally:
        stop_after_batch(query)
    if query.exception() is not None:
        raise query.exception()
    log = read_prediction_log(spark, paths.log).drop("hand_label")
    if not compact:
        return log
    if files_per_model is None:
        largest = log.groupBy("model").count().agg({"count": "max"}).first()[0] or 0
        files_per_model = max(1, -(-largest // ROWS_PER_FILE))
    return compact_prediction_log(spark, paths.log, paths.new_compacted(), list(models),
                                  files_per_model=files_per_model)
