"""Centroid clustering in exact integers, with a distance matrix that is carried along.

Every vector keeps its dot product with each centroid.  When centroids move, only the
components that changed are multiplied and added; the nearest centroid then follows from
``|v|^2 - 2 v.c + |c|^2``.  All numbers are integers, so neither the layout of the data nor
the order of sums changes a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarity.llm.arrow import lists
from polarity.llm.storage import LatestTable

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
#: Steps of the integer grid in a distance of 1.
SCALE = 256
#: Grid values end here, so that a squared distance always fits a long.
LARGEST = 1 << 27
STATE = "vec_id {}, vector array<int>, dots array<long>, cluster int, distance long"


@dataclass
class Clusters:
    """Each vector's cluster and squared distance, and the centroids they belong to."""

    assigned: DataFrame
    centroids: np.ndarray


def on_grid(vector: Column) -> Column:
    """The components as integers ``floor(SCALE * x)``, at most LARGEST in size."""
    return F.transform(vector, lambda x: F.floor(F.greatest(
        F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), SCALE * x.cast("double")))).cast("int"))


def is_usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has the right size and neither null nor non-finite components."""
    return (F.size(vector) == dimensions) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _moved(centroids: np.ndarray, change: np.ndarray
           ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Bring the dot products up to the moved centroids and assign every vector anew."""
    changed = [(c, np.flatnonzero(row)) for c, row in enumerate(change) if row.any()]
    lengths = (centroids ** 2).sum(axis=1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            vectors = batch["vector"].flatten().to_numpy().astype(np.int64)
            vectors = vectors.reshape(rows, centroids.shape[1])
            dots = batch["dots"].flatten().to_numpy().reshape(rows, len(centroids)).copy()
            for c, at in changed:
                dots[:, c] += vectors[:, at] @ change[c, at]
            # |v|^2 is the same for all centroids and joins only the smallest distance.
            apart = lengths - 2 * dots
            nearest = apart.argmin(axis=1)
            distance = apart[np.arange(rows), nearest] + (vectors ** 2).sum(axis=1)
            yield pa.record_batch({
                "vec_id": batch["vec_id"], "vector": batch["vector"],
                "dots": lists(list(dots), pa.int64()),
                "cluster": pa.array(nearest, pa.int32()), "distance": pa.array(distance, pa.int64())})
    return update


def _first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose seeded ids have the smallest hashes; equal ids go by components."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = vectors.orderBy(draw.asc_nulls_last(), "vector").select("vector").limit(clusters)
    return np.array([row.vector for row in first.collect()], np.int64)


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Floor of each cluster's exact mean; empty clusters keep their centroid."""
    sums = [F.sum(F.col("vector")[i].cast("long")) for i in range(centroids.shape[1])]
    means = centroids.copy()
    for cluster, count, *totals in state.groupBy("cluster").agg(F.count("*"), *sums).collect():
        means[cluster] = [total // count for total in totals]
    return means


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    dimensions: int = DIMENSIONS, seed: int = 2) -> Clusters:
    """Cluster the column ``embedding`` by rounds of assignment and exact means.

    Reads ``vec_id`` and ``embedding``.  Vectors of another size, null vectors and those with
    null or non-finite components are left out; repeated rows count each time.  A vector as
    near to two centroids belongs to the one with the smaller number.  Fewer vectors than
    clusters give one cluster each, and an empty table gives no rows and no centroids.

    Only the centroids and their sums, ``clusters * dimensions`` numbers, reach the driver.
    Each round is written to the shared folder and replaces the one before.
    """
    kept = vectors.where(is_usable(F.col("embedding"), dimensions)).select(
        "vec_id", on_grid(F.col("embedding")).alias("vector"))
    table = LatestTable("clusters")
    centroids = _first_centroids(kept, clusters, seed)
    schema = STATE.format(kept.schema["vec_id"].dataType.simpleString())
    zeros = F.array_repeat(F.lit(0).cast("long"), len(centroids))
    state = kept.select("*", zeros.alias("dots"))
    if not len(centroids):
        empty = vectors.sparkSession.createDataFrame([], schema)
        return Clusters(empty.select("vec_id", "cluster", "distance"), centroids)
    change = centroids
    for _ in range(rounds):
        state = table.replace(state.mapInArrow(_moved(centroids, change), schema))
        means = _means(state, centroids)
        centroids, change = means, means - centroids
        if not change.any():
            break
    final = state.mapInArrow(_moved(centroids, change), schema)
    return Clusters(table.replace(final.select("vec_id", "cluster", "distance")), centroids)
