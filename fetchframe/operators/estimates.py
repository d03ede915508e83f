"""Sketches and approximate algorithms that avoid the expensive shuffles of exact queries."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2^14 registers: a standard error of 0.8% in at most 16 KiB.
_SKETCH_BITS = 14

# The Bloom filter has blocks of four 64-bit words. A value sets two bits in each word of one block.
_FILTER_WORDS = ("word_0", "word_1", "word_2", "word_3")
_VALUES_PER_BLOCK = 14

_SAMPLE_SALTS = 64


def distinct_sketch(column: str) -> Column:
    """Aggregate the column's distinct values into a mergeable HyperLogLog sketch."""
    # Hash first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64(column), _SKETCH_BITS)


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find heavy hitters: all values in at least ``min_share`` of the rows, and none below half that.

    To bound the shuffle, each batch emits only values whose share of it exceeds ``min_share / 2``.
    ``approx_rows`` therefore undercounts by at most ``min_share / 2 * total_rows``.
    """
    tolerance = min_share / 2

    def count_frequent_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.RecordBatch.from_struct_array(pc.value_counts(batch.column(0)))
            frequent = counts.filter(
                pc.greater(counts["counts"], tolerance * batch.num_rows)
            )
            yield frequent.rename_columns([column, "n_rows"])

    values = df.select(column)
    total_rows = values.count()
    return (
        values.mapInArrow(
            count_frequent_values, f"{values.schema.toDDL()}, n_rows bigint"
        )
        .groupBy(column)
        .agg(F.sum("n_rows").alias("approx_rows"))
        .filter(F.col("approx_rows") >= tolerance * total_rows)
        .withColumn("total_rows", F.lit(total_rows).cast("bigint"))
    )


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter table for the column, with under 3 bytes per value and 0.1% false positives.

    It is built and probed by block number, so it never has to fit on one machine.
    """
    n_values = df.agg(F.approx_count_distinct(column, 0.02)).first()[0]
    n_blocks = max(math.ceil(n_values / _VALUES_PER_BLOCK), 1)
    masks = _bit_masks(column)
    return (
        df.groupBy(_block_no(column, n_blocks))
        .agg(*(F.bit_or(mask).alias(word) for word, mask in masks.items()))
        .withColumn("n_blocks", F.lit(n_blocks).cast("bigint"))
    )


def probe_bloom_filter(
    df: DataFrame, column: str, bloom_filter: DataFrame
) -> DataFrame:
    """Add ``maybe_seen`` to rows with distinct values; false means definitely not in the filter."""
    first_block = bloom_filter.select("n_blocks").first()
    mask_checks = (
        F.col(word).bitwiseAND(mask) == mask
        for word, mask in _bit_masks(column).items()
    )
    return (
        df.select("*", _block_no(column, first_block["n_blocks"] if first_block else 1))
        .join(bloom_filter, "block_no", "left")
        .select(
            *df.columns, reduce(and_, mask_checks).eqNullSafe(True).alias("maybe_seen")
        )
    )


def sample_per_group(
    df: DataFrame, keys: Sequence[str], column: str, size: int
) -> DataFrame:
    """Return a uniform, deterministic sample of up to ``size`` distinct values per group.

    Bottom-k sampling keeps the smallest hashes, first within each salted partition of a group and
    then across the remaining candidates, so that no task sorts an entire group.
    """

    def take_bottom_k(candidates: DataFrame, *salt_cols: Column) -> DataFrame:
        hash_window = Window.partitionBy(*keys, *salt_cols).orderBy("_hash", column)
        ranked = candidates.withColumn("_rank", F.row_number().over(hash_window))
        return ranked.filter(F.col("_rank") <= size).drop("_rank")

    hashed = df.withColumn("_hash", F.xxhash64(column))
    return take_bottom_k(take_bottom_k(hashed, F.pmod("_hash", _SAMPLE_SALTS))).drop(
        "_hash"
    )


def _block_no(column: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), n_blocks).alias("block_no")


def _bit_masks(column: str) -> dict[str, Column]:
    """Return a value's bit mask for each word, using six bits of a second hash per bit position."""

    def build_bit_expr(index: int) -> str:
        return (
            f"shiftleft(1L, int(shiftright(xxhash64(1, `{column}`), {6 * index}) & 63))"
        )

    return {
        word: F.expr(f"{build_bit_expr(2 * index)} | {build_bit_expr(2 * index + 1)}")
        for index, word in enumerate(_FILTER_WORDS)
    }
