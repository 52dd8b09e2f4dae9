"""Bounded work inside a task: Arrow batches cut by text size instead of row count."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1_000_000


def by_size(batches: Iterator[pa.RecordBatch], text_col: int, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``limit`` bytes of column ``text_col``, or one row."""
    for batch in batches:
        ends = pc.cumulative_sum(pc.fill_null(pc.binary_length(batch.column(text_col)), 0).cast(pa.int64())).to_numpy()
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            end = max(start + 1, int(ends.searchsorted(before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end
