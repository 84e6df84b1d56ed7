"""Checks of the train corpus: rows that spoil training, and its distance from the stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarity.functions.labels import label_value
from polarity.operators.features import MIN_COUNT, prepare_terms
from polarity.session import cut_lineage


def row_statuses(corpus: DataFrame) -> DataFrame:
    """All corpus rows with a ``status``: why a train row should go, ``kept``, or ``test``.

    Rows are alike if their prepared terms are the same, in order.  A train row is, by the first
    that applies: ``invalid`` (no label of 0 or 1), ``empty`` (no terms), ``in_test`` (alike to a
    test row), ``contradicted`` (alike to a train row with the other label), ``repeated`` (alike
    to one with an earlier ``row_index``).  Only a digest of the terms is shuffled to compare them.
    """
    terms = F.col("terms")
    keyed = prepare_terms(corpus).select(
        *corpus.columns, label_value("sentiment").alias("_label"), F.size(terms).alias("_size"),
        F.sha2(F.array_join(terms, " ").cast("binary"), 256).alias("_terms"))
    label = F.when(F.col("split") == "train", F.col("_label"))
    alike = keyed.groupBy("_terms").agg(
        F.bool_or(F.col("split") == "test").alias("_tested"), F.min(label).alias("_low"),
        F.max(label).alias("_high"), F.min(F.when(label.isNotNull(), F.col("row_index"))).alias("_first"))
    status = (F.when(F.col("split") != "train", F.col("split"))
              .when(F.col("_label").isNull(), "invalid").when(F.col("_size") == 0, "empty")
              .when(F.col("_tested"), "in_test").when(F.col("_low") != F.col("_high"), "contradicted")
              .when(F.col("row_index") > F.col("_first"), "repeated").otherwise("kept"))
    return keyed.join(alike, "_terms").select(*corpus.columns, status.alias("status"))


def _bits(part: Column, middle: Column) -> Column:
    return F.when(part > 0, part * F.log2(part / middle)).otherwise(0.0)


def stream_drift(lines: DataFrame, train: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Per UTC day, how far the terms of the stream's lines lie from those of the train rows.

    ``lines`` has ``received_at`` and ``line``, ``train`` has ``text``.  Equal lines of a day are
    prepared once.  ``divergence`` is the Jensen-Shannon divergence in bits; the terms that a day
    lacks add just their train frequency to it, so days never meet the whole vocabulary.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    distinct = (lines.groupBy(day.alias("day"), F.col("line").alias("text"))
                .agg(F.count("*").alias("times")))
    messages = cut_lineage(prepare_terms(distinct).select(
        "day", "times", "terms", F.monotonically_increasing_id().alias("message")))
    learned = cut_lineage(prepare_terms(train).select(F.explode("terms").alias("term"))
                          .groupBy("term").agg(F.count("*").alias("seen")))
    all_seen = learned.agg(F.sum("seen")).first()[0] or 0
    found = cut_lineage(
        messages.select("day", "message", "times", F.explode("terms").alias("term"))
        .join(learned, "term", "left")
        .withColumn("known", F.coalesce(F.col("seen") >= min_count, F.lit(False))))
    readable = (found.where("known").select("day", "message", "times").distinct()
                .groupBy("day").agg(F.sum("times").alias("n_readable")))
    totals = messages.groupBy("day").agg(
        F.sum("times").alias("n_lines"), F.sum(F.col("times") * F.size("terms")).alias("n_terms"))
    words = (found.groupBy("day", "term").agg(F.sum("times").alias("n"), F.first("seen").alias("seen"),
                                              F.first("known").alias("known")))
    p = F.col("n") / F.col("n_terms")
    q = F.coalesce(F.col("seen"), F.lit(0)) / F.lit(float(all_seen or 1))
    middle = (p + q) / 2
    apart = (words.join(totals.select("day", "n_terms"), "day").groupBy("day")
             .agg(F.sum(F.when(~F.col("known"), F.col("n")).otherwise(0)).alias("n_unknown"),
                  F.sum(_bits(p, middle) + _bits(q, middle) - q).alias("apart")))
    divergence = F.when((F.col("n_terms") > 0) & F.lit(all_seen > 0), F.least(F.lit(1.0), F.greatest(
        F.lit(0.0), (F.col("apart") + 1) / 2)))
    return (totals.join(readable, "day", "left").join(apart, "day", "left")
            .select("day", "n_lines", "n_terms", F.coalesce("n_unknown", F.lit(0)).alias("n_unknown"),
                    (F.col("n_lines") - F.coalesce("n_readable", F.lit(0))).alias("n_unreadable"),
                    divergence.alias("divergence")))
