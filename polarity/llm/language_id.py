"""Language identification by the nearest of several centroids for each language.

A text is the vector of its letter n-grams, hashed into a fixed number of dimensions,
weighted by TF-IDF and brought to length 1.  The vectors of each language are clustered by
direction, so that a language with several kinds of text has a centroid for each.  A text
belongs to the language of the centroid with the greatest cosine.  It is rejected where it
lies further from that centroid than that language's own examples do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from polarity.llm.arrow import lists, small_batches
from polarity.llm.storage import written

UNKNOWN = "und"
GRAM_LETTERS = (1, 2, 3)
HASH_BITS = 13
DIMENSIONS = 1 << HASH_BITS
CENTROIDS = 4
#: Most examples that a model learns from: of one language, and in all.
LANGUAGE_EXAMPLES = 500
EXAMPLES = 5_000
#: Share of its own examples that a language's distance limit takes in, and the slack beyond.
INSIDE = 0.99
SLACK = 1.25
#: Letters counted at once, to bound the memory that a very long text takes.
PIECE = 1 << 20
ROWS_AT_ONCE = 200
NO_LETTERS = re.compile(r"[\W\d_]+")
#: One odd multiplier for each place in an n-gram.
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@dataclass
class LanguageModel:
    """Inverse document frequencies, and centroids with their languages and distance limits."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    limits: np.ndarray


def gram_counts(text: str | None) -> np.ndarray:
    """How often each hashed n-gram occurs in the whole text; all zero without letters.

    Words are runs of letters, lower-cased, with one space on either side.
    """
    counts = np.zeros(DIMENSIONS, np.int64)
    words = NO_LETTERS.sub(" ", (text or "").lower()).strip()
    if not words:
        return counts
    codes = np.frombuffer(f" {words} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    for start in range(0, len(codes), PIECE):
        for size in GRAM_LETTERS:
            grams = np.uint32(size)
            part = codes[start:start + PIECE + size - 1]
            for place in range(size):
                grams = grams + part[place:len(part) - size + 1 + place] * MULTIPLIERS[place]
            grams = (grams ^ (grams >> np.uint32(15))) * MULTIPLIERS[0]
            counts += np.bincount(grams >> np.uint32(32 - HASH_BITS), minlength=DIMENSIONS)
    return counts


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length 1; a row without n-grams stays zero."""
    rows = (np.log1p(counts) * idf).astype(np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _directions(rows: np.ndarray, centroids: int) -> tuple[np.ndarray, np.ndarray]:
    """Cluster unit rows by cosine; returns the unit centroids and each row's cluster."""
    found = rows[:1]
    while len(found) < min(centroids, len(rows)):
        found = np.vstack([found, rows[(rows @ found.T).max(axis=1).argmin()]])
    nearest = None
    for _ in range(20):
        previous, nearest = nearest, (rows @ found.T).argmax(axis=1)
        if previous is not None and (previous == nearest).all():
            break
        sums = np.stack([rows[nearest == c].sum(axis=0) if (nearest == c).any() else found[c]
                         for c in range(len(found))])
        found = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return found, nearest


def _examples(docs: DataFrame) -> DataFrame:
    """A bounded sample of labelled texts, the same share of places for each language."""
    order = F.xxhash64("doc_id")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id"))
    chosen = (docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
              .withColumn("rank", rank).where(F.col("rank") <= LANGUAGE_EXAMPLES)
              .orderBy("rank", "lang").limit(EXAMPLES).select("doc_id").distinct())
    return docs.where("lang IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("lang", "text")


def _count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, ROWS_AT_ONCE):
        counts = [gram_counts(text) for text in batch["text"].to_pylist()]
        found = [np.flatnonzero(c) for c in counts]
        yield pa.record_batch({
            "lang": batch["lang"], "grams": lists(found, pa.int32()),
            "counts": lists([c[at] for c, at in zip(counts, found, strict=True)], pa.int64())})


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from the columns ``doc_id``, ``text`` and ``lang``.

    Takes at most LANGUAGE_EXAMPLES documents of a language and EXAMPLES in all, chosen by a
    hash of their ids, and reads their whole texts.  Rows with a null text or language and
    texts without a letter teach nothing.  Each language is clustered in a task of its own;
    only centroids and document frequencies reach the driver.
    """
    examples = written(_examples(docs).mapInArrow(
        _count_examples, "lang string, grams array<int>, counts array<long>")
        .where(F.size("grams") > 0), "language-examples")
    total = examples.count()
    idf = np.full(DIMENSIONS, np.log(total + 1) + 1, np.float32)
    for gram, seen in examples.select(F.explode("grams").alias("gram")).groupBy("gram").count().collect():
        idf[gram] = np.log((total + 1) / (seen + 1)) + 1

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((len(rows), DIMENSIONS), np.float32)
        for row, grams, seen in zip(counts, rows.grams, rows.counts, strict=True):
            row[grams] = seen
        vectors = _weighted(counts, idf)
        centroids, nearest = _directions(vectors, CENTROIDS)
        distance = 1 - (vectors * centroids[nearest]).sum(axis=1)
        return pd.DataFrame({"lang": rows.lang.iloc[0], "centroid": list(centroids),
                             "far": SLACK * np.quantile(distance, INSIDE)})

    found = (examples.groupBy("lang")
             .applyInPandas(cluster, "lang string, centroid array<float>, far double")
             .orderBy("lang").collect())
    return LanguageModel(idf, [row.lang for row in found],
                         np.array([row.centroid for row in found], np.float32).reshape(-1, DIMENSIONS),
                         np.array([row.far for row in found]))


def identify_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` and ``rejected`` for a text column.

    ``score`` is the cosine to the nearest centroid, from 0 to 1.  ``rejected`` says that the
    text lies beyond the distance limit of ``lang``, which is the best guess all the same.
    Null texts and texts without a letter are ``und``, with score 0 and rejected; so is every
    text if the model has learned no language.
    """
    @F.pandas_udf("lang string, score double, rejected boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        parts = [_identify_some(texts.iloc[at:at + ROWS_AT_ONCE], model)
                 for at in range(0, len(texts), ROWS_AT_ONCE)]
        return pd.concat(parts, ignore_index=True) if parts else _identify_some(texts, model)

    return identify(text)


def _identify_some(texts: pd.Series, model: LanguageModel) -> pd.DataFrame:
    counts = np.array([gram_counts(text) for text in texts], np.float32).reshape(-1, DIMENSIONS)
    known = counts.any(axis=1) & bool(model.languages)
    found = pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "rejected": True}, index=range(len(texts)))
    if known.any():
        cosines = _weighted(counts[known], model.idf) @ model.centroids.T
        nearest = cosines.argmax(axis=1)
        score = cosines.max(axis=1).clip(0, 1).astype(float)
        found.loc[known, "lang"] = np.array(model.languages, object)[nearest]
        found.loc[known, "score"] = score
        found.loc[known, "rejected"] = 1 - score > model.limits[nearest]
    return found
