"""Arrow batches in portions of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def portions(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of ``column``, so that memory does not grow with the rows of a batch."""
    for batch in batches:
        part = pc.cumulative_sum(pc.binary_length(batch[column]).fill_null(0).cast("int64")).to_numpy() // most
        starts = [0, *((part[1:] != part[:-1]).nonzero()[0] + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(starts, starts[1:]) if a < b)
