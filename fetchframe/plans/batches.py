"""Helpers for processing large values in Python workers with bounded memory.

Spark sends a worker batches of up to 64 MB, and a reused worker retains its peak memory across
tasks. To avoid copying a whole batch, input is converted lazily and output is emitted in chunks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

_BATCH_ROWS, _BATCH_BYTES = 10_000, 1 << 20


def each_value(values: pa.Array) -> Iterator:
    """Lazily convert the values of an Arrow array to Python objects."""
    return (value.as_py() for value in values)


def iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Lazily convert the rows of a record batch to dicts."""
    names = batch.schema.names
    return (dict(zip(names, values)) for values in zip(*map(each_value, batch.columns)))


def batch_by_size(results: Iterable) -> Iterator[list]:
    """Batch values or tuples in order, flushing when the row or byte threshold is reached."""
    batch, size = [], 0
    for result in results:
        batch.append(result)
        for value in result if isinstance(result, tuple) else (result,):
            size += len(value) if isinstance(value, (str, bytes)) else 0
        if len(batch) == _BATCH_ROWS or size >= _BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
