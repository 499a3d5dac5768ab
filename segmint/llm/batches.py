"""Arrow batches of texts, cut into slices that fit a task's memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from segmint.session import ship_package

#: Work on a slice takes up to about a hundred times its bytes.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 16


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut each batch so that ``column`` holds at most ``limit`` bytes in a
    slice (a longer value gets a slice of its own)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = byte_lengths(batch.column(column)).cumsum()
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            stop = min(stop, start + SLICE_ROWS)
            yield batch.slice(start, stop - start)
            start = stop


def byte_lengths(column: pa.Array) -> np.ndarray:
    """UTF-8 length of each value; null counts as empty."""
    return raw_bytes(column)[1]


def raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and each value's byte length.
    Nulls are empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type)
                                  or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column), np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], np.diff(at)


def map_slices(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None],
               schema: str | StructType, column: str = "text",
               limit: int = SLICE_BYTES) -> DataFrame:
    """Apply ``work`` to memory-sized slices of ``df`` on the executors."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column, limit):
            out = work(part)
            if out is not None and out.num_rows:
                yield out

    return df.mapInArrow(run, schema)
