"""Removal of passages that an earlier document already holds.

Only windows that repeat at one length are looked at in double the length.  The first
level works on the smallest hash of each stretch of positions, which two documents with
the same long window always share; the next level forms the full windows around those
that repeat, and windows that repeat there too are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from polarity.llm.arrow import small_batches
from polarity.llm.storage import written

WINDOW_WORDS = 50


class _Words:
    """The words of a text and the hashes of their windows."""

    def __init__(self, text: str | None):
        self.words = (text or "").encode("utf-8", "replace").split()
        self.joined = b" ".join(self.words)
        lengths = np.fromiter(map(len, self.words), np.int64, len(self.words)) + 1
        self.bounds = np.concatenate([[0], np.cumsum(lengths)])

    def windows(self, starts: np.ndarray, length: int) -> list[bytes]:
        """The word sequences of the given length, joined by spaces."""
        text = self.joined
        ends = self.bounds[starts + length] - 1
        return [text[a:b] for a, b in zip(self.bounds[starts].tolist(), ends.tolist(), strict=True)]


def _anchors(words: _Words, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the short windows that stand for the long ones around them.

    Every window of ``window`` words holds the anchor that its own content selects.
    """
    if len(words.words) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    short = words.windows(np.arange(len(words.words) - length + 1), length)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, short), np.uint64, len(short))
    views = np.lib.stride_tricks.sliding_window_view(hashes, window - length + 1)
    at = np.unique(np.arange(len(views)) + views.argmin(axis=1))
    return at, hashes[at].view(np.int64)


def _in_several_documents(windows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` occurs in more than one document, with its ``first`` document.

    The keys are written before the join.  Both sides of it are then plain shuffles, so that
    Spark can split the rows of a very common key over several tasks.
    """
    spread = windows.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = written(spread.where("first < last").select(key, "first"), f"shared-{key}")
    return windows.join(shared.hint("merge"), key)


def copied_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` of the documents whose whole text an earlier document has.

    Of an id with several texts, all of them must be copies.
    """
    digests = written(docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest")), "digests")
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"))
    return (digests.join(first, "digest").groupBy("doc_id")
            .agg(F.every(F.col("first") < F.col("doc_id")).alias("copied"))
            .where("copied").select("doc_id"))


def repeated_windows(docs: DataFrame, copies: DataFrame,
                     window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id`` and ``starts``: where windows begin that also start in an earlier document.

    The documents in ``copies`` are left out; an earlier document has the whole of them.
    """
    half = window // 2

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [_anchors(_Words(t), half, window) for t in batch["text"].to_pylist()]
            counts = [len(at) for at, _ in found]
            yield pa.record_batch({
                "doc_id": pa.array(np.repeat(batch["doc_id"].to_numpy(), counts), pa.int64()),
                "at": pa.array(np.concatenate([at for at, _ in found]), pa.int32()),
                "hash": pa.array(np.concatenate([h for _, h in found]), pa.int64())})

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            starts, digests = [], []
            for row in batch.to_pylist():
                words = _Words(row["text"])
                around = np.array(row["anchors"])[:, None] - np.arange(window - half + 1)
                own = np.unique(around[(around >= 0) & (around <= len(words.words) - window)])
                digests += map(xxhash.xxh3_128_digest, words.windows(own, window))
                starts.append(own)
            ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, starts)))
            yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()),
                                   "start": pa.array(np.concatenate(starts), pa.int32()),
                                   "digest": pa.array(digests, pa.binary())})

    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    anchors = written(texts.mapInArrow(find_anchors, "doc_id long, at int, hash long"), "anchors")
    # Copies share all their windows with their original, which stands for them from here on.
    repeated = written(_in_several_documents(anchors, "hash").drop("first")
                       .join(copies, "doc_id", "left_anti"), "repeated-anchors")
    candidates = (_in_several_documents(repeated, "hash")
                  .groupBy("doc_id").agg(F.collect_set("at").alias("anchors")))
    windows = written(texts.join(candidates, "doc_id")
                      .mapInArrow(extend, "doc_id long, start int, digest binary"), "windows")
    return (_in_several_documents(windows, "digest").where("first < doc_id")
            .groupBy("doc_id").agg(F.collect_set("start").alias("starts")))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Drop every word covered by a window that also starts in a document with a smaller id.

    Words are runs without ASCII white space, compared unchanged.  All windows are judged
    on the input.  Returns every row and column of ``docs`` with ``kept_text`` (the kept
    words joined by one space), ``n_words`` and ``n_removed``, which replace columns of the
    same names.  Null and short texts keep
    all their words, as do rows with a null doc_id; rows that repeat a doc_id are one
    document to each other and lose the same positions, as far as their text goes.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            kept, totals, removed = [], [], []
            for text, starts, copied in zip(*(batch[c].to_pylist() for c in ("text", *marks)),
                                            strict=True):
                words = _Words(text).words
                edges = np.zeros(len(words) + window + 1, np.int64)
                begins = np.array([s for s in starts or () if s + window <= len(words)], np.int64)
                edges[begins] += 1
                edges[begins + window] -= 1
                gone = np.cumsum(edges)[:len(words)] > 0
                if copied and len(words) >= window:
                    gone[:] = True
                kept.append(b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g)
                            .decode())
                totals.append(len(words))
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns(marks).columns, pa.array(kept, pa.string()),
                 pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
                [*names, "kept_text", "n_words", "n_removed"])

    marks = ["starts", "copied"]
    own = docs.drop(*marks, "kept_text", "n_words", "n_removed")
    names = own.columns
    schema = StructType([*own.schema.fields, StructField("kept_text", StringType()),
                         StructField("n_words", LongType()), StructField("n_removed", LongType())])
    copies = written(copied_documents(docs), "copies")
    return (own.join(repeated_windows(docs, copies, window), "doc_id", "left")
            .join(copies.withColumn("copied", F.lit(True)), "doc_id", "left").select(*names, *marks)
            .mapInArrow(cut, schema))


def cut_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with the repeated passages cut from ``text`` and ``n_chars`` counted anew.

    Documents that lose nothing keep their text as it was, white space included; those
    that lose all their words stay as empty texts.  Other columns, of any name, stay as well.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", *([F.struct(*others).alias("others")] if others else []))
    cut = remove_repeated_passages(packed, window)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    changed = cut.select("doc_id", text.alias("text"), *(["others.*"] if others else []))
    if "n_chars" in others:
        changed = changed.withColumn("n_chars", F.char_length("text").cast("long"))
    return changed.select(docs.columns)
