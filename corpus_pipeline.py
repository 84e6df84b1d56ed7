"""Corpus preparation: from raw documents to packed training sequences.

Documents that the quality rules or the quality classifier reject go, one document of each
near-duplicate group stays, passages that an earlier document holds are cut, and what is
left is tokenized and packed.  Each stage is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm import packing
from polarity.llm.near_duplicates import drop_near_duplicates
from polarity.llm.quality_model import fit_quality_model, quality_score
from polarity.llm.quality_rules import keep_good_documents
from polarity.llm.queries import GOOD_SCORE, held_out
from polarity.llm.storage import written
from polarity.llm.substring_dedup import cut_repeated_passages
from polarity.session import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that no quality rule rejects."""
    return keep_good_documents(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the classifier scores as good.

    It learns from the whole documents table, since the rules have already removed most bad
    examples from ``docs``, and leaves the held-out labels for measuring the result.
    """
    labels = read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    model = fit_quality_model(read_table(spark, sf_dir, "documents"), labels)
    return docs.where(quality_score(F.col("text"), model) >= GOOD_SCORE)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that a document with a smaller id holds too."""
    return cut_repeated_passages(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them; one row for each piece of a document."""
    return packing.pack_documents(docs, packing.read_ranks())


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("substring_dedup", substring_dedup),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace("_", "-"))
    return docs
