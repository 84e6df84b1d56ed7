"""Corpus assembly: conform sources, split, shuffle, index, profile and validate.

A corpus row is (source, split, text, label).  Tweets and sentence files carry
no split and are split here with a seeded, exactly sized stratified split;
reviews keep the split of their folder.  Duplicates are never removed and text
is never trimmed, case-folded or normalized.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarity.functions.labels import label_value
from polarity.operators.ordering import seeded_head_flags, seeded_positions
from polarity.session import DEFAULT_SEED
from polarity.sources.reviews import review_rows
from polarity.sources.sentences import labelled_lines, source_name

log = logging.getLogger("polarity")

# Percentage of each stratum that goes to the test split, per source.
TEST_PERCENT = {"tweets": 20, "films": 10, "diners": 10, "phones": 10}

CORPUS_COLUMNS = ["source", "split", "text", "label"]


def tweet_rows(tweets: DataFrame) -> DataFrame:
    """Tweets as (source, ref, text, label); every row, copies and stray labels kept."""
    return tweets.select(F.lit("tweets").alias("source"),
                         F.col("item_id").cast("string").alias("ref"),
                         F.col("sentiment_text").alias("text"),
                         F.col("sentiment").cast("int").alias("label"))


def sentence_rows(sentence_lines: DataFrame) -> DataFrame:
    """Accepted labelled lines as (source, ref, text, label)."""
    parsed = labelled_lines(sentence_lines)
    return parsed.select(source_name("file_name").alias("source"),
                         F.concat(F.col("file_name"), F.lit(":"),
                                  F.col("line_no").cast("string")).alias("ref"),
                         "text", "label")


def conform_corpus(tweets: DataFrame, review_files: DataFrame,
                   sentence_lines: DataFrame) -> DataFrame:
    """All three families as (source, split, text, label); split only for reviews."""
    no_split = F.lit(None).cast("string").alias("split")
    t = tweet_rows(tweets).select("source", no_split, "text", "label")
    r = review_rows(review_files).select(F.lit("reviews").alias("source"), "split", "text", "label")
    s = sentence_rows(sentence_lines).select("source", no_split, "text", "label")
    return union_corpora(t, r, s)


def test_size(n: F.Column, percent: F.Column) -> F.Column:
    """Rows of a stratum of n that go to test: floor((n * p + 50) / 100)."""
    return F.floor((n * percent + 50) / 100).cast("long")


def stratified_split(rows: DataFrame, seed: int = DEFAULT_SEED,
                     test_percent: dict[str, int] | None = None,
                     strata: tuple[str, ...] = ("source", "label"),
                     ref_col: str = "ref") -> DataFrame:
    """Assign 'train' or 'test' so that each stratum gets its exact test share.

    ``rows`` needs ``source`` and ``ref`` columns; a null label is a stratum of
    its own.  Which rows are test depends only on the seed and (source, ref), so
    any partitioning or input order gives the same split.
    """
    pct = test_percent or TEST_PERCENT
    pct_map = F.create_map(*[x for k, v in pct.items() for x in (F.lit(k), F.lit(v))])
    # A source without a test share keeps all its rows in train.
    percent = F.coalesce(F.element_at(pct_map, F.col("source")), F.lit(0))
    flagged = seeded_head_flags(
        rows.withColumn("_pct", percent), list(strata), ["source", ref_col], seed,
        head_size=test_size(F.col("_group_rows"), F.col("_pct")), flag_col="_test",
        tie_cols=[ref_col])
    return (flagged
            .withColumn("split", F.when(F.col("_test"), "test").otherwise("train"))
            .drop("_test", "_pct"))


def union_corpora(*parts: DataFrame) -> DataFrame:
    """Bag union of corpus parts by column name; duplicates stay."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assemble_corpus(tweets: DataFrame, review_files: DataFrame, sentence_lines: DataFrame,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """The merged corpus (split, source, ref, text, label) before shuffling.

    Tweets and sentence files get the seeded stratified split; reviews keep the
    split of their folder.  ``ref`` identifies a row within its source.
    """
    split_part = stratified_split(tweet_rows(tweets).unionByName(sentence_rows(sentence_lines)),
                                  seed=seed)
    reviews = review_rows(review_files).select(
        F.lit("reviews").alias("source"), F.col("file_path").alias("ref"), "split", "text", "label")
    cols = ["split", "source", "ref", "text", "label"]
    return union_corpora(split_part.select(*cols), reviews.select(*cols))


def index_corpus(corpus: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Shuffle each split of an assembled corpus and number it: adds ``row_index``.

    Source and reference name a row; its text only parts rows that share them.
    """
    positioned = shuffle_and_index(corpus, seed=seed, key_cols=["source", "ref"],
                                   position_col="_position", tie_cols=["text", "label"])
    return positioned.withColumn("row_index", F.col("_position").cast("string")).drop("_position")


def shuffle_and_index(corpus: DataFrame, seed: int = DEFAULT_SEED, split_col: str = "split",
                      key_cols: list[str] | None = None,
                      position_col: str = "position",
                      tie_cols: list[str] | None = None) -> DataFrame:
    """Permute each split by a seeded hash and number its rows from 0.

    ``key_cols`` identify a row within its split (they feed the hash and, with
    ``tie_cols``, break ties); by default every column but the split.  Equal rows are kept apart:
    they share a hash, and the tie order between identical rows does not matter.
    """
    keys = key_cols or [c for c in corpus.columns if c != split_col]
    return seeded_positions(corpus, [split_col], [split_col, *keys], seed,
                            tie_cols=[*keys, *(tie_cols or [])], position_col=position_col)


def preview(corpus: DataFrame, n: int = 20, split_col: str = "split",
            index_col: str = "row_index") -> DataFrame:
    """The ``n`` rows of each split with the smallest index read as a number.

    The row-number filter lets Spark keep only ``n`` rows per split in each task
    before the shuffle, so no task sees a whole split.
    """
    number = F.expr(f"try_cast(`{index_col}` AS decimal(38, 0))")
    w = Window.partitionBy(split_col).orderBy(number.asc_nulls_last(), F.col(index_col))
    return (corpus.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= n)
            .drop("_rn")
            .orderBy(split_col, number.asc_nulls_last(), index_col))


def profile_corpus(corpus: DataFrame, split_col: str = "split", text_col: str = "text",
                   label_col: str = "sentiment") -> DataFrame:
    """Rows, non-null values and label classes per split."""
    value = label_value(label_col)
    return (corpus.groupBy(split_col)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(text_col).alias("n_text"),
                 F.count(label_col).alias("n_sentiment"),
                 F.count_if(value == 0.0).alias("n_negative"),
                 F.count_if(value == 1.0).alias("n_positive"))
            .withColumn("n_invalid", F.col("n_rows") - F.col("n_negative") - F.col("n_positive")))


@dataclass
class ValidatedLabels:
    """Rows with a valid 0/1 label and the rows set aside with their raw label."""

    valid: DataFrame
    excluded: DataFrame

    def excluded_counts(self, split_col: str = "split") -> DataFrame:
        return self.excluded.groupBy(split_col).agg(F.count(F.lit(1)).alias("n_excluded"))

    def report_excluded(self, what: str = "corpus", split_col: str = "split") -> dict:
        """Log and return the number of excluded rows per split (one number per split)."""
        counts = {r[0]: r[1] for r in self.excluded_counts(split_col).collect()}
        log.info("%s: rows set aside for a label other than 0 or 1: %s", what, counts or "none")
        return counts

    def quarantine(self, path: str, mode: str = "errorifexists") -> str:
        """Write the excluded rows, raw label included, as Parquet at ``path``."""
        self.excluded.write.mode(mode).parquet(path)
        return path


def validate_labels(corpus: DataFrame, label_col: str = "sentiment",
                    out_col: str = "label") -> ValidatedLabels:
    """Split rows into valid ones (with a double label) and excluded ones."""
    value = label_value(label_col)
    with_value = corpus.withColumn("_label", value)
    valid = with_value.where(F.col("_label").isNotNull()).withColumn(out_col, F.col("_label"))
    valid = valid.drop("_label") if out_col != "_label" else valid
    excluded = with_value.where(F.col("_label").isNull()).drop("_label")
    return ValidatedLabels(valid=valid, excluded=excluded)


def lookup_text(df: DataFrame, value: str, text_col: str = "sentiment_text") -> DataFrame:
    """Rows whose text equals ``value`` exactly; null never matches."""
    return df.where(F.col(text_col) == F.lit(value))


def corpus_file_rows(indexed: DataFrame) -> DataFrame:
    """An indexed corpus in the file layout: split, row_index, text, sentiment text."""
    return indexed.select("split", "row_index", "text",
                          F.col("label").cast("string").alias("sentiment"))
