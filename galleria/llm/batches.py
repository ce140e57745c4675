"""Arrow batches in bounded slices, for functions that run in Python tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task works on at a time; a longer text is a slice of its own.
SLICE_BYTES = 8 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, at most ``limit`` bytes of ``column`` per slice."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(sizes, dtype=np.int64) // limit
        bounds = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
        for start, end in zip(bounds, bounds[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column as strings, null as the empty text."""
    return [text or "" for text in batch.column(column).to_pylist()]


def whole_groups(batches: Iterable[pa.RecordBatch], columns: Sequence[str]) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """The rows of ``batches``, cut so that rows with equal integers in ``columns`` come together.

    The batches must be sorted by these columns.  Each result comes with the bounds of its groups.
    """
    group = None
    for batch in batches:
        rows = batch if group is None else pa.concat_batches([group, batch])
        values = np.column_stack([rows.column(name).to_numpy() for name in columns])
        bounds = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist()]
        yield rows.slice(0, bounds[-1]), bounds
        group = rows.slice(bounds[-1])
    if group is not None and group.num_rows:
        yield group, [0, group.num_rows]
