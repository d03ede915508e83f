"""Array routines that several operators use inside their tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def split_at_offsets(data: bytes, bounds: np.ndarray) -> pa.Array:
    """The bytes between each bound and the next, without a copy."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def join_by_offsets(
    parts: pa.Array, offsets: np.ndarray, separator: bytes = b""
) -> pa.Array:
    """The parts from each offset to the next, as one value."""
    lists = pa.LargeListArray.from_arrays(offsets, parts)
    return pc.binary_join(lists, pa.scalar(separator, parts.type)).cast(pa.binary())


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all the ranges, end to end."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def sliding_argmin(ranks: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` consecutive 32-bit ranks, the position of the lowest, leftmost on ties."""
    least = ranks.astype(np.uint64) << np.uint64(32) | np.arange(
        len(ranks), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return (least & _LOW_32_BITS_MASK).view(np.int64)
