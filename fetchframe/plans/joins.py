"""Skew-resistant joins and per-key row selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, NumericType, StringType


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` that has few rows per key.

    Adaptive query execution broadcasts the table if it is small and otherwise splits skewed
    partitions. However, it only splits joins that have their own shuffles, not those that share
    partitioning with an upstream or downstream aggregate. The join keys are therefore wrapped in a
    no-op expression that hides their partitioning from the planner.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    opaque_keys = {key: F.least(key, key) for key in keys}
    joined = rows.withColumns(opaque_keys).join(
        table.withColumns(opaque_keys), keys, how
    )
    return joined.withColumns(opaque_keys)


def row_hash(rows: DataFrame) -> Column:
    """Hash a row's numeric, string and datetime columns to salt rows that share a key.

    Unlike a random salt, this assigns a row to the same partition when its task is retried.
    """
    scalar_types = (NumericType, StringType, DatetimeType)
    names = [
        f"`{field.name}`"
        for field in rows.schema
        if isinstance(field.dataType, scalar_types)
    ]
    return F.xxhash64(F.lit(len(names)), *names)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, along with any per-key ``aggregates``.

    Uses an aggregation instead of a window so that each task shuffles at most one row per key.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_winner")
    return (
        rows.groupBy(*keys)
        .agg(latest, *aggregates)
        .select("*", "_winner.*")
        .drop("_winner")
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
