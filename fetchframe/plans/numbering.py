"""Row expansion over arbitrarily large integer ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fetchframe.plans.joins import row_hash, get_shuffle_partitions

_FAN_OUT = 4096


def explode_range(df: DataFrame, index_col: str, max_index: Column) -> DataFrame:
    """Repeat each row for every index from 0 to ``max_index`` inclusive, stored in ``index_col``.

    The range is expanded in progressively smaller steps so no single array or task holds all of it.
    """

    def explode_sequence(df: DataFrame, step: int, end: Column) -> DataFrame:
        return df.withColumn(
            index_col, F.explode(F.sequence(index_col, end, F.lit(step)))
        )

    def range_end(step: int) -> Column:
        return F.least(F.col(index_col) + step - 1, max_index)

    coarse = explode_sequence(
        df.withColumn(index_col, F.lit(0).cast("bigint")), _FAN_OUT**2, max_index
    )
    medium = explode_sequence(coarse, _FAN_OUT, range_end(_FAN_OUT**2))
    repartitioned = medium.repartition(get_shuffle_partitions(df), row_hash(medium))
    return explode_sequence(repartitioned, 1, range_end(_FAN_OUT))
