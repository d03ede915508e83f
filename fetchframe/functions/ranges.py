"""Range headers for reading parts of remote files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fetchframe.functions.columns import ColumnOrName, as_column


def byte_range(offset: ColumnOrName, length: ColumnOrName) -> Column:
    """Format ``bytes=<first>-<last>`` without validation; null on null input or end overflow."""
    offset = as_column(offset).cast("bigint")
    last_byte = (
        offset.cast("decimal(20,0)") + as_column(length).cast("bigint") - 1
    ).try_cast("bigint")
    return F.concat(F.lit("bytes="), offset, F.lit("-"), last_byte)


def range_header(offset: ColumnOrName, length: ColumnOrName) -> Column:
    """Wrap ``byte_range`` in a struct that can be used as request headers."""
    value = byte_range(offset, length)
    return F.when(value.isNotNull(), F.struct(value.alias("Range")))
