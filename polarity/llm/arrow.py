"""Small helpers for functions that map Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Rows handled at once where a row's result can be several times its text.
ROWS_AT_ONCE = 500


def small_batches(batches: Iterator[pa.RecordBatch],
                  rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``rows`` rows, to bound a task's memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One Arrow list per numpy array, without a Python object for each element."""
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))
