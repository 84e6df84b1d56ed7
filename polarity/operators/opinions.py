"""What messages say about the names and hashtags that they mention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarity.functions.text import tags
from polarity.operators.features import prepare_terms
from polarity.operators.messages import latest_predictions

REASONS = 10
#: Wide enough for the product of two counts.
EXACT = "decimal(19,0)"


def daily_opinions(log: DataFrame) -> DataFrame:
    """Rows and positive rows per UTC day, model and tag; the tag ``''`` counts every row."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("scored_at") / 86_400_000_000).cast("int"))
    return (log.select(day.alias("day"), "model", "prediction",
                       F.explode(tags("original_text")).alias("tag"))
            .groupBy("day", "model", "tag")
            .agg(F.count("*").alias("n_rows"), F.count_if(F.col("prediction") == 1).alias("n_positive")))


def opinion_reasons(log: DataFrame, model: str, most: int = REASONS) -> DataFrame:
    """The terms that set a tag's negative messages apart from its positive ones, and back.

    A term held by n of N negative and p of P positive messages weighs ``n * P - p * N``.  Each
    side of a tag gets up to ``most`` terms, the heaviest first, equal ones in code-point order.
    """
    messages = (latest_predictions(log.where((F.col("model") == model) & F.col("original_text").isNotNull()))
                .select(F.col("original_text").alias("text"), "prediction"))
    marked = prepare_terms(messages).select(
        tags("text").alias("tags"), F.array_distinct("terms").alias("terms"),
        (F.col("prediction") == 0).cast("long").alias("negative"),
        (F.col("prediction") == 1).cast("long").alias("positive"))
    tagged = marked.withColumn("tag", F.explode("tags"))
    totals = tagged.groupBy("tag").agg(F.sum("negative").cast(EXACT).alias("all_negative"),
                                       F.sum("positive").cast(EXACT).alias("all_positive"))
    counts = (tagged.select("tag", F.explode("terms").alias("term"), "negative", "positive")
              .groupBy("tag", "term").agg(F.sum("negative").alias("n_negative"),
                                          F.sum("positive").alias("n_positive")))
    weight = (F.col("n_negative").cast(EXACT) * F.col("all_positive")
              - F.col("n_positive").cast(EXACT) * F.col("all_negative"))
    side = F.when(F.col("weight") > 0, "negative").otherwise("positive")
    first = Window.partitionBy("tag", "side").orderBy(F.desc(F.abs("weight")), "term")
    return (counts.join(totals, "tag").withColumn("weight", weight).where("weight != 0")
            .withColumn("side", side).withColumn("rank", F.row_number().over(first))
            .where(F.col("rank") <= most)
            .select("tag", "side", "rank", "term", "n_negative", "n_positive"))
