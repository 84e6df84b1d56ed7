"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.llm.storage import written


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace the links ``a[i] - b[i]`` by one link from each node to the smallest of its group.

    The groups stay the same, but a group of n nodes keeps n - 1 links at most.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _contract(links: DataFrame, upper_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node around it.

    With ``upper_only`` only neighbours above the node move (the large star);
    without it the node and its lower neighbours do (the small star).
    """
    low, high = F.least("node", "other"), F.greatest("node", "other")
    if upper_only:
        around = links.union(links.select("other", "node"))
    else:
        around = links.select(high.alias("node"), low.alias("other"))
    least = around.groupBy("node").agg(F.min("other").alias("root"))
    if upper_only:
        least = least.select("node", F.least("node", "root").alias("root"))
        moved = (around.join(least, "node").where("other > node")
                 .select(F.col("other").alias("node"), F.col("root").alias("other")))
    else:
        moved = (around.join(least, "node").where("other > root")
                 .select(F.col("other").alias("node"), F.col("root").alias("other"))
                 .union(least))
    return moved.where("node != other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two columns of one orderable type; rows with a null or with equal
    ends link nothing.  Returns ``node`` and ``root`` for every node that is not itself
    the smallest of its component.  Each round is written to the shared folder; the
    number of rounds grows with the logarithm of the longest chain of links.
    """
    left, right = links.columns
    current = (links.select(F.col(left).alias("node"), F.col(right).alias("other"))
               .where("node != other"))
    state = None
    while True:
        current = written(_contract(_contract(current, upper_only=True), upper_only=False), "stars")
        totals = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)")))
        previous, state = state, tuple(totals.first())
        if state == previous or state[0] == 0:
            return current.select("node", F.col("other").alias("root"))
