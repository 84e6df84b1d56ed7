"""Quality classifier: a byte-level convolutional network in numpy.

A text is covered by overlapping chunks of bytes.  Learned filters slide over each chunk,
their largest response in the chunk is kept, and a small hidden layer turns the responses
into the chunk's evidence.  The mean evidence of all chunks gives the text's probability.
The network is trained on a bounded sample of labelled documents and scores any number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

FILTERS = 32
FILTER_BYTES = 8
#: Filter positions in a chunk; chunks overlap by FILTER_BYTES - 1 bytes.
CHUNK = 256
HIDDEN = 16
#: Chunks scored at once, so that a very long text needs no more memory than others.
CHUNKS_AT_ONCE = 256

#: Bounds of the training sample for each label: documents, and bytes of their whole texts.
SAMPLE_DOCUMENTS = 2000
SAMPLE_BYTES = 32 << 20
STEPS = 700
BATCH = 128
LEARNING_RATE = 0.004
SEED = 42


def chunks_of(text: str | None) -> np.ndarray:
    """All chunks of the whole text as rows of bytes; the last one ends in zeros."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    count = max(1, -(-(len(raw) - FILTER_BYTES + 1) // CHUNK))
    padded = np.zeros(count * CHUNK + FILTER_BYTES - 1, np.uint8)
    padded[:len(raw)] = raw
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK + FILTER_BYTES - 1)[::CHUNK]


@dataclass
class QualityModel:
    """Weights of the network; ``shift`` corrects for the balanced classes of the training."""

    filters: np.ndarray  # FILTER_BYTES x 256 x FILTERS: a filter's weight for a byte at a place
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray
    shift: float = 0.0

    @classmethod
    def untrained(cls, seed: int = SEED) -> QualityModel:
        draw = np.random.default_rng(seed)
        sizes = ((FILTER_BYTES, 256, FILTERS), 0.1), ((FILTERS,), 0), ((FILTERS, HIDDEN), 0.2), \
            ((HIDDEN,), 0), ((HIDDEN,), 0.2), ((1,), 0)
        return cls(*(draw.normal(0, scale, size).astype(np.float32) for size, scale in sizes))

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.hidden, self.hidden_bias, self.out, self.out_bias]

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """Response of every filter at every position of each chunk."""
        found = self.filters[0][chunks[:, :CHUNK]]
        for k in range(1, FILTER_BYTES):
            found += self.filters[k][chunks[:, k:k + CHUNK]]
        return found

    def evidence(self, chunks: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for each chunk."""
        pooled = np.maximum(self.responses(chunks).max(axis=1) + self.bias, 0)
        inner = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return inner @ self.out + self.out_bias

    def score(self, text: str | None) -> float:
        """Probability of label 1 for a whole text; an empty text is one chunk of zeros."""
        chunks = chunks_of(text)
        total = sum(float(self.evidence(chunks[i:i + CHUNKS_AT_ONCE]).sum())
                    for i in range(0, len(chunks), CHUNKS_AT_ONCE))
        return float(1 / (1 + np.exp(-np.clip(total / len(chunks) + self.shift, -50, 50))))

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the log loss, in the order of ``weights``."""
        found = self.responses(chunks)
        at = found.argmax(axis=1)
        top = np.take_along_axis(found, at[:, None], axis=1)[:, 0] + self.bias
        pooled = np.maximum(top, 0)
        inner = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        error = (1 / (1 + np.exp(-(inner @ self.out + self.out_bias))) - labels) / len(labels)
        to_inner = error[:, None] * self.out * (inner > 0)
        to_top = to_inner @ self.hidden.T * (top > 0)
        to_filters = np.zeros_like(self.filters)
        rows, places = np.arange(len(chunks))[:, None], np.arange(FILTERS)
        for k in range(FILTER_BYTES):
            np.add.at(to_filters[k], (chunks[rows, at + k], places), to_top)
        return [to_filters, to_top.sum(0), pooled.T @ to_inner, to_inner.sum(0), inner.T @ error,
                error.sum(keepdims=True)]


def train(texts: list[np.ndarray], labels: np.ndarray, positive_share: float) -> QualityModel:
    """Fit the network with Adam on batches that hold both labels equally often.

    ``texts`` holds all chunks of each document.  A batch draws documents first and then one
    chunk of each, so long texts count no more than short ones.  With one label alone there is nothing to tell apart, and every score is that label.
    """
    model = QualityModel.untrained()
    groups = [np.flatnonzero(labels == value) for value in (0, 1)]
    if not all(map(len, groups)):
        model.shift = 50.0 * (1 if len(groups[1]) else -1)
        return model
    draw = np.random.default_rng(SEED)
    first = [np.zeros_like(w) for w in model.weights]
    second = [np.zeros_like(w) for w in model.weights]
    for step in range(1, STEPS + 1):
        rows = np.concatenate([draw.choice(group, BATCH // 2) for group in groups])
        chunks = np.stack([texts[row][draw.integers(len(texts[row]))] for row in rows])
        rate = LEARNING_RATE * (1 - step / (STEPS + 1))
        for weight, slope, m, v in zip(model.weights, model.gradients(chunks, labels[rows]),
                                       first, second, strict=True):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope * slope - v)
            weight -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    model.shift = float(np.log(positive_share / (1 - positive_share)))
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame,
                      sample_documents: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1) and the texts of ``docs``.

    At most ``sample_documents`` documents of each label are used, taken in the order of a hash
    of their id while their whole texts fit into SAMPLE_BYTES.  Other labels and labels without
    a document are left out.  Raises ValueError if nothing is left.
    """
    usable = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    counts = dict(usable.groupBy("quality").count().collect())
    sample = None
    for value in (0, 1):
        some = (usable.where(F.col("quality") == value)
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents))
        sample = some if sample is None else sample.union(some)

    order = Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    texts = docs.join(F.broadcast(sample), "doc_id").select(
        F.col("quality").cast("int").alias("quality"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = (texts.withColumn("bytes", F.sum(F.octet_length("text")).over(order))
            .where(F.col("bytes") <= SAMPLE_BYTES).orderBy("quality", "bytes", "doc_id")
            .select("quality", "text").collect())
    if not rows:
        raise ValueError("no labelled document to learn from")
    return train([chunks_of(row.text) for row in rows], np.array([row.quality for row in rows]),
                 counts.get(1, 0) / sum(counts.values()))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is of good quality, from its bytes alone."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)
