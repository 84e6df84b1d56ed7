"""Corpus jobs over the raw tables: conform, split, shuffle, preview, profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.operators import corpus as ops
from polarity.plans import sql_common as q
from polarity.session import DEFAULT_SEED, read_table, work_dir
from polarity.sources.reviews import review_rows
from polarity.sources.sentences import labelled_lines


def conform_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets, reviews and labelled sentences as one (source, split, text, label) table."""
    return ops.conform_corpus(read_table(spark, data_dir, "tweets"),
                              read_table(spark, data_dir, "review_files"),
                              read_table(spark, data_dir, "sentence_lines"))


CONFORM_CORPUS_SQL = f"""
SELECT 'tweets' AS source, CAST(NULL AS VARCHAR) AS split, sentiment_text AS text,
       sentiment AS label
FROM tweets
UNION ALL
SELECT 'reviews', split, text, label FROM ({q.review_rows()})
UNION ALL
SELECT regexp_replace(file_name, '_labelled\\.txt$', ''), NULL, text, label
FROM ({q.labelled_lines()})
"""


def read_review_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows of the review folder listing (file path and content per file)."""
    return review_rows(read_table(spark, data_dir, "review_files"))


READ_REVIEW_FOLDERS_SQL = f"SELECT file_path, split, label, text FROM ({q.review_rows()})"


def read_labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text and label of each accepted line of the labelled-sentence files."""
    return labelled_lines(read_table(spark, data_dir, "sentence_lines")) \
        .select("file_name", "line_no", "text", "label")


READ_LABELLED_LINES_SQL = f"SELECT file_name, line_no, text, label FROM ({q.labelled_lines()})"


def stratified_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded exact stratified split of the tweets and each sentence file."""
    rows = ops.tweet_rows(read_table(spark, data_dir, "tweets")).unionByName(
        ops.sentence_rows(read_table(spark, data_dir, "sentence_lines")))
    return ops.stratified_split(rows, seed=seed).select("source", "ref", "label", "split")


def shuffle_and_index(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded permutation of each corpus split, numbered from 0."""
    corpus = read_table(spark, data_dir, "corpus_rows")
    return ops.shuffle_and_index(corpus, seed=seed, key_cols=["row_index"]) \
        .select("split", "position", "row_index")


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` rows of each corpus split in numeric index order."""
    corpus = read_table(spark, data_dir, "corpus_rows")
    return ops.preview(corpus.select("split", "row_index", "text", "sentiment"), n=n)


PREVIEW_SQL = """
SELECT split, row_index, text, sentiment FROM (
  SELECT *, row_number() OVER (PARTITION BY split
                               ORDER BY TRY_CAST(row_index AS DECIMAL(38, 0)), row_index) AS rn
  FROM corpus_rows)
WHERE rn <= 20
ORDER BY split, TRY_CAST(row_index AS DECIMAL(38, 0)), row_index
"""


def profile_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, non-null and label-class counts per corpus split."""
    return ops.profile_corpus(read_table(spark, data_dir, "corpus_rows"))


PROFILE_CORPUS_SQL = f"""
SELECT split, n_rows, n_text, n_sentiment, n_negative, n_positive,
       n_rows - n_negative - n_positive AS n_invalid
FROM (SELECT split,
             CAST(count(*) AS BIGINT) AS n_rows,
             CAST(count(text) AS BIGINT) AS n_text,
             CAST(count(sentiment) AS BIGINT) AS n_sentiment,
             CAST(count_if({q.label_value('sentiment')} = 0) AS BIGINT) AS n_negative,
             CAST(count_if({q.label_value('sentiment')} = 1) AS BIGINT) AS n_positive
      FROM corpus_rows GROUP BY split)
"""


def to_feature_table(spark: SparkSession, data_dir: str,
                     quarantine_dir: str | None = None) -> DataFrame:
    """Rows with a valid 0/1 label as (split, row_index, label double).

    Rows with any other label are written, raw label included, to
    ``quarantine_dir`` (a fresh folder by default) and counted per split.
    """
    checked = ops.validate_labels(read_table(spark, data_dir, "corpus_rows"))
    checked.quarantine(quarantine_dir or work_dir(spark, "quarantine"))
    checked.report_excluded("corpus_rows")
    return checked.valid.select("split", "row_index", "label")


TO_FEATURE_TABLE_SQL = f"""
SELECT split, row_index, label FROM (
  SELECT split, row_index, {q.label_value('sentiment')} AS label FROM corpus_rows)
WHERE label IS NOT NULL
"""


def most_repeated_text(tweets: DataFrame, text_col: str = "sentiment_text") -> str | None:
    """The non-null text that occurs most often (ties: smallest text)."""
    row = (tweets.where(F.col(text_col).isNotNull())
           .groupBy(text_col).count()
           .orderBy(F.desc("count"), F.col(text_col)).limit(1).collect())
    return row[0][0] if row else None


def lookup_text(spark: SparkSession, data_dir: str, value: str | None = None) -> DataFrame:
    """Tweets whose text equals ``value``; by default the most repeated text."""
    tweets = read_table(spark, data_dir, "tweets")
    if value is None:
        value = most_repeated_text(tweets)
    return ops.lookup_text(tweets, value).select("item_id", "sentiment", "sentiment_text")


LOOKUP_TEXT_SQL = """
SELECT t.item_id, t.sentiment, t.sentiment_text
FROM tweets t
JOIN (SELECT sentiment_text FROM tweets WHERE sentiment_text IS NOT NULL
      GROUP BY sentiment_text ORDER BY count(*) DESC, sentiment_text LIMIT 1) s
  ON t.sentiment_text = s.sentiment_text
"""


def label_balance(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Label classes per source and split of the assembled corpus.

    Shows whether each source kept its balance through the stratified split:
    rows, negatives, positives, other labels (null or stray values) and the
    positive share of the valid labels (0 when there are none).
    """
    corpus = ops.assemble_corpus(read_table(spark, data_dir, "tweets"),
                                 read_table(spark, data_dir, "review_files"),
                                 read_table(spark, data_dir, "sentence_lines"), seed)
    label = F.col("label")
    counts = corpus.groupBy("source", "split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(label == 0).alias("n_negative"),
        F.count_if(label == 1).alias("n_positive"))
    valid = F.col("n_negative") + F.col("n_positive")
    return counts.select(
        "source", "split", "n_rows", "n_negative", "n_positive",
        (F.col("n_rows") - valid).alias("n_other"),
        F.when(valid == 0, F.lit(0.0)).otherwise(F.col("n_positive") / valid)
        .alias("positive_share"))


LABEL_BALANCE_SQL = f"""
WITH rows AS (
  SELECT 'tweets' AS source, sentiment AS label FROM tweets
  UNION ALL
  SELECT regexp_replace(file_name, '_labelled\\.txt$', ''), label FROM ({q.labelled_lines()})),
strata AS (
  SELECT source, label, count(*) AS n,
         (count(*) * CASE WHEN source = 'tweets' THEN 20 ELSE 10 END + 50) // 100 AS n_test
  FROM rows GROUP BY source, label),
split_counts AS (
  SELECT source, 'test' AS split, label, n_test AS n FROM strata
  UNION ALL SELECT source, 'train', label, n - n_test FROM strata
  UNION ALL SELECT 'reviews', split, label, count(*) FROM ({q.review_rows()}) GROUP BY split, label)
SELECT source, split, CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(n) FILTER (WHERE label = 0), 0) AS BIGINT) AS n_negative,
       CAST(coalesce(sum(n) FILTER (WHERE label = 1), 0) AS BIGINT) AS n_positive,
       CAST(sum(n) - coalesce(sum(n) FILTER (WHERE label IN (0, 1)), 0) AS BIGINT) AS n_other,
       CASE WHEN coalesce(sum(n) FILTER (WHERE label IN (0, 1)), 0) = 0 THEN 0.0
            ELSE coalesce(sum(n) FILTER (WHERE label = 1), 0)
                 / sum(n) FILTER (WHERE label IN (0, 1)) END AS positive_share
FROM split_counts WHERE n > 0 GROUP BY source, split
"""
