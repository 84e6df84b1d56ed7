"""Centroid clustering against plain rounds over small vectors made up for the tests."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from polarity.llm.centroid_clusters import LARGEST, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def _plain(rows, clusters, rounds):
    ids = [i for i, _ in rows]
    grid = np.clip(np.floor(256.0 * np.array([v for _, v in rows], float)), -LARGEST, LARGEST)
    grid = grid.astype(int)
    order = sorted(range(len(ids)),
                   key=lambda at: (sha256(f"2:{ids[at]}".encode()).hexdigest(), grid[at].tolist()))
    centroids = grid[order[:clusters]].copy()
    for turn in range(rounds + 1):
        apart = ((grid[:, None] - centroids) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        if turn < rounds:
            for c in set(nearest.tolist()):
                own = grid[nearest == c]
                centroids[c] = own.sum(axis=0) // len(own)
    return Counter(zip(ids, nearest.tolist(), apart.min(axis=1).tolist(), strict=True)), centroids


@pytest.mark.parametrize("clusters", [1, 5, 100])
def test_clusters_match_plain_rounds(spark, clusters):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(i % 3, 0.3, 6).astype(np.float32).tolist()) for i in range(60)]
    rows += [rows[0], (60, rows[1][1]), (61, [0.0] * 6), (62, [-1e30] * 6), (63, [5e5] * 6)]
    odd = [(70, None), (71, [1.0]), (72, [None] * 6), (73, [float("nan")] * 6),
           (74, [float("inf")] + [0.0] * 5), (75, [])]
    table = spark.createDataFrame([(*row, "made up") for row in rows + odd], SCHEMA).repartition(3)
    found = cluster_vectors(table, clusters, rounds=4, dimensions=6)
    wanted, centroids = _plain(rows, clusters, 4)
    assert Counter(map(tuple, found.assigned.collect())) == wanted
    assert found.centroids.tolist() == centroids.tolist()


def test_table_without_usable_vectors(spark):
    for rows in ([], [(1, None, ""), (2, [], "")]):
        found = cluster_vectors(spark.createDataFrame(rows, SCHEMA))
        assert found.assigned.columns == ["vec_id", "cluster", "distance"]
        assert found.assigned.count() == len(found.centroids) == 0
