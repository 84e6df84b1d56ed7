"""Jobs over the messages of the prediction log: labelling, comparing, timing, completing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.operators import messages, opinions
from polarity.operators.models import MODEL_NAMES, ModelStore, check_names, score_with_models
from polarity.plans import sql_common as q
from polarity.plans.stream_jobs import FILES_PER_TRIGGER, PREDICTION_LOG_SCHEMA
from polarity.session import read_table, work_dir
from polarity.streaming.batches import read_partials, start_partials
from polarity.streaming.lines import read_table_stream


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def _audited(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audited_log")


def labelling_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged messages that still lack a hand label, to pick the next ones to label."""
    return messages.labelling_queue(_log(spark, data_dir), _audited(spark, data_dir))


LABELLING_QUEUE_SQL = """
SELECT original_text, count(*) AS n_rows, count(DISTINCT model) AS n_models,
       count(DISTINCT CASE WHEN prediction IN (0, 1) THEN prediction END) = 2 AS disagree
FROM prediction_log
WHERE original_text IS NOT NULL AND original_text NOT IN (
  SELECT original_text FROM audited_log WHERE hand_label IN (0, 1) AND original_text IS NOT NULL)
GROUP BY original_text
"""


def compare_models_on_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of models judged on the hand-labelled messages that both have answered."""
    return messages.compare_models(_log(spark, data_dir), _audited(spark, data_dir))


_ANSWERS = """
SELECT model, original_text, prediction
FROM (SELECT *, row_number() OVER (PARTITION BY model, original_text
                                   ORDER BY scored_at DESC, prediction DESC) AS place
      FROM prediction_log)
WHERE place = 1
"""

COMPARE_MODELS_SQL = f"""
WITH labels AS (
  SELECT original_text, CASE WHEN 2 * sum(hand_label) > count(*) THEN 1 ELSE 0 END AS label
  FROM audited_log WHERE original_text IS NOT NULL AND hand_label IN (0, 1)
  GROUP BY original_text HAVING 2 * sum(hand_label) <> count(*)),
answers AS (SELECT a.model, a.original_text, CAST(a.prediction = l.label AS INTEGER) AS ok
            FROM ({_ANSWERS}) a JOIN labels l ON l.original_text = a.original_text),
pairs AS (
  SELECT a.model AS model_a, b.model AS model_b, count(*) AS n_messages,
         count_if(a.ok + b.ok = 2) AS both_right, count_if(a.ok > b.ok) AS only_a_right,
         count_if(b.ok > a.ok) AS only_b_right, count_if(a.ok + b.ok = 0) AS both_wrong
  FROM answers a JOIN answers b ON a.original_text = b.original_text AND a.model < b.model
  GROUP BY 1, 2)
SELECT *, CASE WHEN only_a_right + only_b_right = 0 THEN 0.0
               ELSE (only_a_right - only_b_right) / sqrt(only_a_right + only_b_right) END AS z
FROM pairs
"""


def stream_scoring_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from arrival to log row per 60-second batch and model, to size the trigger."""
    return messages.scoring_latency(read_table(spark, data_dir, "stream_lines"), _log(spark, data_dir))


_BLANKS = "'^[\\x00-\\x20]+|[\\x00-\\x20]+$'"

SCORING_LATENCY_SQL = f"""
WITH arrived AS (SELECT coalesce(regexp_replace(line, {_BLANKS}, '', 'g'), '') AS t,
                        epoch_us(received_at) AS us, epoch_us(received_at) // 60000000 AS slot
                 FROM stream_lines),
logged AS (SELECT model, coalesce(regexp_replace(original_text, {_BLANKS}, '', 'g'), '') AS t,
                  epoch_us(scored_at) AS us FROM prediction_log),
batches AS (SELECT DISTINCT t, slot FROM arrived),
placed AS (SELECT l.model, l.t, l.us, max(b.slot) AS slot
           FROM logged l JOIN batches b ON b.t = l.t AND (b.slot + 1) * 60000000 <= l.us
           GROUP BY l.model, l.t, l.us),
first AS (SELECT model, t, slot, min(us) AS us FROM placed GROUP BY model, t, slot)
SELECT make_timestamp(f.slot * 60000000) AS batch_start, f.model, count(*) AS n_lines,
       avg(f.us - a.us) / 1e6 AS mean_latency, max(f.us - a.us) / 1e6 AS max_latency,
       max(f.us - (f.slot + 1) * 60000000) / 1e6 AS write_delay
FROM first f JOIN arrived a ON a.t = f.t AND a.slot = f.slot
GROUP BY f.slot, f.model
"""


def backfill_prediction_log(spark: SparkSession, data_dir: str, store: ModelStore,
                            names=MODEL_NAMES, out_dir: str | None = None) -> DataFrame:
    """Write, to a new folder, a log with one prediction for each received line and model.

    Predictions of the existing log are kept; the saved models give the missing ones.
    """
    names = check_names(names)
    models = store.load(names)

    def score(texts: DataFrame) -> DataFrame:
        return score_with_models(texts.withColumn("text", F.col("original_text")), models,
                                 ["original_text"])

    out_dir = out_dir or work_dir(spark, "completed-log")
    complete = messages.complete_log(read_table(spark, data_dir, "stream_lines"),
                                     _log(spark, data_dir), names, score)
    complete.write.parquet(out_dir)
    return spark.read.schema(complete.schema).parquet(out_dir)


def opinion_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and positive share per day, model and tag, kept from the log as a stream.

    A row counts in its own day however late it is read.
    """
    root = work_dir(spark, "opinions")
    stream = read_table_stream(spark, data_dir, "prediction_log", PREDICTION_LOG_SCHEMA,
                               FILES_PER_TRIGGER)
    start_partials(stream, opinions.daily_opinions, f"{root}/partials",
                   f"{root}/checkpoint").awaitTermination()
    partials = read_partials(spark, f"{root}/partials", "day date, model string, tag string, "
                                                        "n_rows long, n_positive long")
    return (partials.groupBy("day", "model", "tag")
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_positive").alias("n_positive"))
            .withColumn("positive_share", F.col("n_positive") / F.col("n_rows")))


_TAGS = "list_distinct(list_append(list_transform(regexp_extract_all({}, '[@#]\\w+'), lambda x: lower(x)), ''))"

OPINION_DASHBOARD_SQL = f"""
SELECT day, model, tag, count(*) AS n_rows, count_if(prediction = 1) AS n_positive,
       count_if(prediction = 1) / count(*) AS positive_share
FROM (SELECT CAST(make_timestamp(epoch_us(scored_at)) AS DATE) AS day, model, prediction,
             unnest({_TAGS.format("coalesce(original_text, '')")}) AS tag
      FROM prediction_log)
GROUP BY day, model, tag
"""


def opinion_reasons(spark: SparkSession, data_dir: str, model: str = "randforest") -> DataFrame:
    """The words that go with negative and with positive messages about each name and hashtag."""
    check_names([model])
    return opinions.opinion_reasons(_log(spark, data_dir), model)


OPINION_REASONS_SQL = f"""
WITH messages AS (
  SELECT original_text AS text, 1 - prediction AS negative, prediction AS positive
  FROM ({_ANSWERS}) WHERE model = 'randforest' AND original_text IS NOT NULL),
tagged AS (SELECT *, unnest({_TAGS.format("text")}) AS tag, list_distinct({q.terms("text")}) AS terms
           FROM messages),
totals AS (SELECT tag, sum(negative) AS n_all, sum(positive) AS p_all FROM tagged GROUP BY tag),
counts AS (SELECT tag, term, sum(negative) AS n, sum(positive) AS p
           FROM (SELECT tag, negative, positive, unnest(terms) AS term FROM tagged) GROUP BY tag, term),
weighed AS (SELECT c.*, n * p_all - p * n_all AS weight FROM counts c JOIN totals t ON t.tag = c.tag),
sided AS (SELECT *, CASE WHEN weight > 0 THEN 'negative' ELSE 'positive' END AS side
          FROM weighed WHERE weight <> 0)
SELECT tag, side, CAST(place AS INTEGER) AS rank, term, CAST(n AS BIGINT) AS n_negative,
       CAST(p AS BIGINT) AS n_positive
FROM (SELECT *, row_number() OVER (PARTITION BY tag, side ORDER BY abs(weight) DESC, term) AS place
      FROM sided) WHERE place <= 10
"""

