"""Vector quantization, block pairing and exact integer matrix multiplication helpers."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fetchframe.functions.columns import ColumnOrName

_LONG = np.iinfo(np.int64)


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, infinite or NaN."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def replicate_to_block_pairs(
    vectors: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other: int
) -> DataFrame:
    """Hash each vector into a block, then replicate it once for each block on the other side."""
    blocked = vectors.withColumn(
        block_col, F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int")
    )
    return blocked.withColumn(
        other_col, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
    )


def as_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert two vector columns to zero-padded matrices of equal width.

    The dtype keeps their product exact: float64 where that is precise enough, otherwise object.
    """
    list_arrays = [column.combine_chunks() for column in columns]
    lengths = [vectors.value_lengths().to_numpy() for vectors in list_arrays]
    width = max(1, *(int(row_lengths.max()) for row_lengths in lengths))
    matrices = [
        np.zeros((len(row_lengths), width), np.int64) for row_lengths in lengths
    ]
    for matrix, vectors, row_lengths in zip(matrices, list_arrays, lengths):
        matrix[np.arange(width) < row_lengths[:, None]] = vectors.flatten().to_numpy()
    max_dot_product = width * math.prod(
        max(int(m.max()), -int(m.min()), 1) for m in matrices
    )
    return [
        matrix.astype(np.float64 if max_dot_product < 2**53 else object)
        for matrix in matrices
    ]


def as_long(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        scores = scores.clip(_LONG.min, _LONG.max)
    return scores.astype(np.int64)
