"""Running aggregates over ordered groups of any size.

``Window.partitionBy(key)`` sends all rows of a key to one task. To avoid that skew, rows are range
partitioned by (key, order) into chunks of roughly equal size. Windows run within each chunk, and
groups that span chunks carry a partial aggregate from each chunk into the next.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fetchframe.functions.columns import ColumnOrName
from fetchframe.plans.lineage import materialize

_CHUNK = "_chunk"
_PART = "_part"
_CARRY = "_carry"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows, with a function to combine two partial results."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Return the sum over the group's preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def count_before() -> RunningAggregate:
    """Return the row's 0-based position within its group."""
    return sum_before(F.lit(1))


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum over the group's preceding rows, or null if there are none."""
    return RunningAggregate(value, F.max, F.greatest)


def min_before(value: ColumnOrName) -> RunningAggregate:
    """Return the minimum over the group's preceding rows, or null if there are none."""
    return RunningAggregate(value, F.min, F.least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *passes: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates grouped by ``keys``. ``order_by`` must be unique within each group.

    Each pass maps new column names to aggregates and may reference columns from earlier passes.
    """
    # Range boundaries are sampled, so materialize the chunk assignment to keep it stable.
    partitioned = df.repartitionByRange(*keys, *order_by)
    chunked = materialize(partitioned.withColumn(_CHUNK, F.spark_partition_id()))
    result = chunked.repartitionById(max(len(chunked.inputFiles()), 1), _CHUNK)
    result = result.withColumn(_PART, F.struct(*keys, _CHUNK))

    window = _preceding_rows(Window.partitionBy(*keys, _CHUNK).orderBy(*order_by))
    pass_input = chunked
    for aggregates in passes:
        running_columns = {
            name: spec.combine(
                spec.aggregate(spec.value).over(window), F.col(_CARRY)[name]
            )
            for name, spec in aggregates.items()
        }
        # Only a chunk's first group can start in an earlier one, so each has at most one prefix.
        prefixes = F.broadcast(
            _compute_chunk_prefixes(pass_input, chunked, keys, aggregates)
        )
        result = pass_input = (
            result.join(prefixes, _PART, "left")
            .withColumns(running_columns)
            .drop(_CARRY)
        )
    return result.drop(_PART, _CHUNK)


def _compute_chunk_prefixes(
    df: DataFrame,
    chunked: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """For each chunk that continues a group, aggregate that group's preceding chunks."""
    window = _preceding_rows(Window.partitionBy(*keys).orderBy(_CHUNK))
    prefixes = (
        spec.aggregate(name).over(window).alias(name)
        for name, spec in aggregates.items()
    )
    # Only a chunk's first and last groups can cross its boundaries, so skip the others.
    part_key = F.struct(*keys, _CHUNK)
    boundaries = chunked.groupBy(_CHUNK).agg(
        F.array(F.min(part_key), F.max(part_key)).alias("ends")
    )
    boundaries = F.broadcast(boundaries.select(F.explode("ends").alias("_end")))
    return (
        df.join(boundaries, part_key == F.col("_end"), "left_semi")
        .groupBy(*keys, _CHUNK)
        .agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
        .select(
            F.struct(*keys, _CHUNK).alias(_PART),
            F.when(F.count("*").over(window) > 0, F.struct(*prefixes)).alias(_CARRY),
        )
        .filter(F.col(_CARRY).isNotNull())
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
