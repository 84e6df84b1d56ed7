"""The prediction log taken by message: predictions, hand labels, gaps and delays.

A message is a distinct text of the log, compared exactly.  Every table here is first
reduced to one row for each message (and model, or minute), so a text that was sent a
million times costs no more than another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polarity.functions.text import message_text

BATCH_SECONDS = 60


def latest_predictions(log: DataFrame) -> DataFrame:
    """Each model's prediction for each message at its latest time, the larger if several.

    Returns ``model``, ``original_text`` and ``prediction``; null texts are one message.
    """
    latest = F.max(F.struct("scored_at", "prediction"))
    return (log.groupBy("model", "original_text").agg(latest.alias("latest"))
            .select("model", "original_text", "latest.prediction"))


def majority_labels(audited: DataFrame) -> DataFrame:
    """The more frequent hand label (0 or 1) of each message; messages with a tie are left out."""
    votes = (audited.where("original_text IS NOT NULL AND hand_label IN (0, 1)")
             .groupBy("original_text").agg(F.sum(2 * F.col("hand_label") - 1).alias("votes")))
    return votes.where("votes != 0").select("original_text", (F.col("votes") > 0).cast("int").alias("label"))


def labelling_queue(log: DataFrame, audited: DataFrame) -> DataFrame:
    """Logged messages without a hand label: rows, models, and whether predictions disagree."""
    labelled = (audited.where("hand_label IN (0, 1)").select("original_text").distinct())
    messages = (log.where("original_text IS NOT NULL").groupBy("original_text", "model")
                .agg(F.count("*").alias("rows"), F.bool_or(F.col("prediction") == 0).alias("no"),
                     F.bool_or(F.col("prediction") == 1).alias("yes"))
                .groupBy("original_text")
                .agg(F.sum("rows").alias("n_rows"), F.count("*").alias("n_models"),
                     (F.bool_or("no") & F.bool_or("yes")).alias("disagree")))
    return messages.join(labelled, "original_text", "left_anti")


def compare_models(log: DataFrame, audited: DataFrame) -> DataFrame:
    """How often each of two models is right where the other is not, on the same messages.

    ``z`` is McNemar's statistic: beyond 1.96 either way the difference is rarely chance.
    """
    right = (latest_predictions(log).join(majority_labels(audited), "original_text")
             .select("original_text", "model", (F.col("prediction") == F.col("label")).alias("right")))
    a, b = (right.select("original_text", F.col("model").alias(f"model_{side}"),
                         F.col("right").alias(side)) for side in "ab")
    only_a, only_b = F.col("only_a_right"), F.col("only_b_right")
    return (a.join(b, "original_text").where("model_a < model_b").groupBy("model_a", "model_b")
            .agg(F.count("*").alias("n_messages"), F.count_if(F.expr("a AND b")).alias("both_right"),
                 F.count_if(F.expr("a AND NOT b")).alias("only_a_right"),
                 F.count_if(F.expr("b AND NOT a")).alias("only_b_right"),
                 F.count_if(F.expr("NOT (a OR b)")).alias("both_wrong"))
            .withColumn("z", F.when(only_a + only_b == 0, 0.0)
                        .otherwise((only_a - only_b) / F.sqrt(only_a + only_b))))


def messages_of(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Replace received lines by their messages in ``original_text``."""
    return lines.withColumn("original_text", message_text(line_col)).drop(line_col)


def _micros(time: str) -> Column:
    return F.unix_micros(time)


def scoring_latency(lines: DataFrame, log: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Time from a line's arrival to its log row, for each arrival interval and model.

    ``lines`` has ``received_at`` and ``line``.  A log row belongs to the latest interval that
    had ended by then and holds a line with its text; a line is logged at the first such row.

    Intervals end on whole steps of ``seconds``, so all log rows of one step belong to the same
    one.  Only one row for each text and step, of lines as of log rows, meets in the ordered
    window that finds it, however often the text was sent.
    """
    step = seconds * 1_000_000
    slot = F.floor(_micros("received_at") / step).cast("long")
    since = _micros("received_at") - slot * step
    text = F.coalesce(message_text("original_text"), F.lit(""))
    arrived = (messages_of(lines).groupBy(text.alias("text"), slot.alias("slot"))
               .agg(F.count("*").alias("n"), F.sum(since).alias("total"), F.min(since).alias("first"))
               # An interval can be matched from the step after it on.
               .select("text", (F.col("slot") + 1).alias("step"), F.lit(None).cast("string").alias("model"),
                       F.lit(None).cast("long").alias("logged"),
                       F.struct("slot", "n", "total", "first").alias("batch")))
    logged = (log.groupBy(text.alias("text"), F.floor(_micros("scored_at") / step).cast("long").alias("step"),
                          "model").agg(F.min(_micros("scored_at")).alias("logged"))
              .select("*", F.lit(None).cast(arrived.schema["batch"].dataType).alias("batch")))
    order = Window.partitionBy("text").orderBy("step", F.col("batch").isNull())
    # The batch's end counts from its own start, which keeps the sums small.
    delay = F.col("logged") - F.col("batch.slot") * step
    matched = (arrived.unionByName(logged)
               .withColumn("batch", F.last("batch", ignorenulls=True).over(order))
               .where("model IS NOT NULL AND batch IS NOT NULL")
               .groupBy("text", "model", "batch").agg(F.min(delay).alias("delay")))
    return (matched.groupBy("batch.slot", "model")
            .agg(F.sum("batch.n").alias("n_lines"),
                 (F.sum(F.col("delay").cast("double") * F.col("batch.n") - F.col("batch.total"))
                  / F.sum("batch.n") / 1e6).alias("mean_latency"),
                 (F.max(F.col("delay") - F.col("batch.first")) / 1e6).alias("max_latency"),
                 ((F.max("delay") - step) / 1e6).alias("write_delay"))
            .select(F.timestamp_micros(F.col("slot") * step).alias("batch_start"), "model", "n_lines",
                    "mean_latency", "max_latency", "write_delay"))


def complete_log(lines: DataFrame, log: DataFrame, names: list[str], score) -> DataFrame:
    """One prediction for each received line and named model: the log's, else a new one.

    ``score`` turns a table with ``original_text`` into (model, original_text, prediction) rows
    of those models.  Only texts that some model lacks are scored, each of them once.  A blank
    line is the null message; log rows with an empty text belong to no line.
    """
    received = messages_of(lines)
    text = F.coalesce("original_text", F.lit(""))
    known = latest_predictions(log.where(
        F.col("model").isin(names) & ~F.col("original_text").eqNullSafe(""))).select(
        "model", text.alias("text"), "prediction")
    models = F.explode(F.array(*map(F.lit, names))).alias("model")
    wanted = received.select(text.alias("text")).distinct().select("text", models)
    missing = wanted.join(known, ["text", "model"], "left_anti")
    texts = missing.select("text").distinct().select(F.expr("nullif(text, '')").alias("original_text"))
    scored = score(texts).select("model", text.alias("text"), "prediction")
    added = scored.join(missing, ["text", "model"], "left_semi")
    answers = (known.withColumn("backfilled", F.lit(False))
               .unionByName(added.withColumn("backfilled", F.lit(True)))
               .groupBy("text").agg(F.collect_list(F.struct("model", "prediction", "backfilled"))
                                    .alias("answers")))
    return (received.withColumn("text", text).join(answers, "text")
            .select("msg_seq", "received_at", "original_text", F.inline("answers"))
            .select("msg_seq", "model", "received_at", "original_text", "prediction", "backfilled"))
