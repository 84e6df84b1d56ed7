"""Comparison of bit fingerprints tile by tile, with numpy exclusive-or and bit counts.

Fingerprints are sorted into cells and packed into tiles of bounded size; whoever calls
says which cells can hold fingerprints near each other, and only their tiles meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarity.llm.components import spanning_links
from polarity.llm.storage import written

TILE_ROWS = 1024
#: Rows are tiles, without ``node`` and ``other``, or links with nothing else.
TILES = "cell long, first long, n int, ids binary, prints binary, node long, other long"


def _near(prints: np.ndarray, others: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs that differ in ``radius`` bits or fewer."""
    apart = sum(np.bitwise_count(prints[:, None, word] ^ others[:, word]).astype(np.uint16)
                for word in range(prints.shape[1]))
    return np.nonzero(apart <= radius)


def _pack(radius: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack rows sorted by cell into tiles of one cell each.

    A ``radius`` says that cells meet only themselves.  Those that fit one tile are then
    compared at once and leave links in place of the tile.
    """
    def tiles_of(cell: int, ids: np.ndarray, prints: np.ndarray) -> list[tuple]:
        return [(cell, int(ids[i]), len(ids[i:i + TILE_ROWS]), ids[i:i + TILE_ROWS].tobytes(),
                 prints[i:i + TILE_ROWS].tobytes()) for i in range(0, len(ids), TILE_ROWS)]

    def close(cell: int, ids: np.ndarray, prints: np.ndarray, whole: bool, rows: list[tuple],
              links: list[tuple[np.ndarray, np.ndarray]]) -> None:
        if radius is None or not whole:
            rows += tiles_of(cell, ids, prints)
        elif len(ids) > 1:
            i, j = _near(prints, prints, radius)
            links.append(spanning_links(ids[i[i < j]], ids[j[i < j]]))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held_ids, held_prints, whole = None, np.empty(0, np.int64), None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            cells, ids = batch["cell"].to_numpy(), batch["id"].to_numpy()
            prints = np.frombuffer(b"".join(batch["fingerprint"].to_pylist()), np.uint64)
            prints = prints.reshape(len(ids), -1)
            cuts = np.flatnonzero(np.diff(cells)) + 1
            rows, links = [], []
            for own, some, these in zip(cells[np.r_[0, cuts]].tolist(), np.split(ids, cuts),
                                        np.split(prints, cuts), strict=True):
                if own == cell:
                    some = np.concatenate([held_ids, some])
                    these = np.concatenate([held_prints, these])
                else:
                    close(cell, held_ids, held_prints, whole, rows, links)
                    whole = True
                # Full tiles of a large cell leave at once; the rest waits for the next rows.
                full = len(some) // TILE_ROWS * TILE_ROWS
                rows += tiles_of(own, some[:full], these[:full])
                whole = whole and not full
                cell, held_ids, held_prints = own, some[full:], these[full:]
            yield _batch(rows, links)
        rows, links = [], []
        close(cell, held_ids, held_prints, whole, rows, links)
        yield _batch(rows, links)
    return pack


def _batch(rows: list[tuple], links: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    if links:
        node, other = spanning_links(*map(np.concatenate, zip(*links, strict=True)))
        rows = rows + [(None,) * 5 + pair for pair in zip(node.tolist(), other.tolist(), strict=True)]
    kinds = {"cell": pa.int64(), "first": pa.int64(), "n": pa.int32(), "ids": pa.binary(),
             "prints": pa.binary(), "node": pa.int64(), "other": pa.int64()}
    rows = [row if len(row) == len(kinds) else (*row, None, None) for row in rows]
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kind) for c, kind in zip(columns, kinds.values(), strict=True)], list(kinds))


def _compare(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for ids, prints, others, their_prints in zip(
                    *(batch[c].to_pylist() for c in ("ids", "prints", "other_ids", "other_prints")),
                    strict=True):
                a, b = np.frombuffer(ids, np.int64), np.frombuffer(others, np.int64)
                mine = np.frombuffer(prints, np.uint64).reshape(len(a), -1)
                theirs = np.frombuffer(their_prints, np.uint64).reshape(len(b), -1)
                i, j = _near(mine, theirs, radius)
                node, other = spanning_links(a[i], b[j])
                left.append(node)
                right.append(other)
            node, other = spanning_links(np.concatenate(left), np.concatenate(right))
            yield pa.record_batch({"node": pa.array(node, pa.int64()),
                                   "other": pa.array(other, pa.int64())})
    return compare


def links_within_radius(prints: DataFrame, radius: int, steps: tuple[int, ...] = (0,)) -> DataFrame:
    """Links between ids that connect all fingerprints of near cells within ``radius`` bits.

    ``prints`` has the columns ``cell`` (long), ``id`` (long) and ``fingerprint`` (binary,
    whole 8-byte words).  A tile meets those of its own cell and of the cells ``steps``
    further; steps are zero or more, one of each opposite pair.  Links that follow from
    others of the same batch are left out, so a dense group gives about as many links as
    it has members, and no group is lost or split.
    """
    alone = steps == (0,)
    packed = written(prints.select("cell", "id", "fingerprint").repartition("cell")
                    .sortWithinPartitions("cell", "id")
                    .mapInArrow(_pack(radius if alone else None), TILES), "tiles")
    tiles = packed.where("cell IS NOT NULL")
    visitors = tiles.select("cell", F.explode(F.array(*map(F.lit, steps))).alias("step"),
                            F.col("first").alias("other_first"), F.col("ids").alias("other_ids"),
                            F.col("prints").alias("other_prints"))
    pairs = (tiles.join(visitors.withColumn("cell", F.col("cell") + F.col("step")), "cell")
             .where("step > 0 OR first <= other_first")
             .select("ids", "prints", "other_ids", "other_prints"))
    links = pairs.mapInArrow(_compare(radius), "node long, other long")
    return links.union(packed.where("node IS NOT NULL").select("node", "other")) if alone else links
