"""Runnable jobs over a folder of Parquet tables, one for each operator of this package."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm import packing, piece_encoding
from polarity.llm.centroid_clusters import cluster_vectors
from polarity.llm.language_id import fit_language_model, identify_language
from polarity.llm.near_duplicates import near_duplicate_groups
from polarity.llm.page_text import extract_main_text
from polarity.llm.quality_model import fit_quality_model, quality_score
from polarity.llm.quality_rules import measure_documents
from polarity.llm.substring_dedup import remove_repeated_passages
from polarity.llm.url_filter import UrlRule, judge_urls
from polarity.llm.warc import read_archives, write_archives
from polarity.session import read_table

#: Score from which a document counts as good.
GOOD_SCORE = 0.3

SITE_RULES = (
    UrlRule("org/", "allow"),
    UrlRule("example.org/es/", "block"),
    UrlRule("example.org/en/1", "block"),
    UrlRule("com/fr/", "allow"),
    UrlRule("com/de/", "block"),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them.

    ``covered_bytes`` is the part of the text under its pieces, which is all of it.
    """
    model = piece_encoding.read_model()
    encoded = piece_encoding.encode_documents(read_table(spark, data_dir, "documents"), model)
    covered = F.expr("coalesce(try_element_at(ends, -1), 0)").cast("long").alias("covered_bytes")
    decoded = piece_encoding.decode_documents(encoded.select("doc_id", "token_ids", covered), model)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), "covered_bytes")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document from a model that learned from the labels not held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    score = quality_score(F.col("text"), fit_quality_model(docs, labels))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))


def quality_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and the rules' verdict."""
    return measure_documents(read_table(spark, data_dir, "documents"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and list the records read back from them."""
    return read_archives(write_archives(read_table(spark, data_dir, "pages")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document an earlier one already holds, and a digest of the rest."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, winning rule and verdict for the URL of every page."""
    return judge_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token runs packed into sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), packing.read_ranks())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, squared distance and centroid digest of every usable embedding.

    The inertias are distances summed over a cluster and over all; one beyond a long is null.
    """
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    apart = F.sum(F.col("distance").cast("decimal(38,0)"))
    sums = dict(found.assigned.groupBy("cluster").agg(apart).collect())
    digests = [sha256(",".join(map(str, row)).encode()).hexdigest() for row in found.centroids.tolist()]
    inertias = F.array(*(F.lit(sums.get(c, 0)) for c in range(len(digests))))
    return found.assigned.select(
        "vec_id", "cluster", "distance",
        F.get(inertias, "cluster").try_cast("long").alias("cluster_inertia"),
        F.lit(sum(sums.values())).try_cast("long").alias("inertia"),
        F.get(F.array(*map(F.lit, digests)), "cluster").cast("string").alias("centroid_sha256"))


def language_training(doc_id: Column) -> Column:
    """The two thirds of the documents that a language model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from a model that learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    may_teach = language_training(F.col("doc_id"))
    found = identify_language(F.col("text"), fit_language_model(docs.where(may_teach)))
    return docs.select("doc_id", (~may_teach).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
