"""Arithmetic on ``timestamp_ntz`` values that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fetchframe.functions.columns import ColumnOrName, as_column, int_div
from fetchframe.functions.text import ascii_lower

_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_HTTP_DATE = r"(?i)\A[a-z]{3}, (\d\d [a-z]{3} (?!0000)\d{4} \d\d:\d\d:\d\d) GMT\z"


def timestamp_literal(text: str) -> Column:
    """Build a ``timestamp_ntz`` literal from a string such as ``2025-03-17 03:00:00``."""
    return F.lit(text).cast("timestamp_ntz")


def plus_seconds(timestamp: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Add seconds to a timestamp."""
    return as_column(timestamp) + as_column(seconds) * F.expr("INTERVAL 1 SECOND")


def plus_millis(timestamp: ColumnOrName, millis: ColumnOrName) -> Column:
    """Add milliseconds to a timestamp."""
    return as_column(timestamp) + as_column(millis) * F.expr("INTERVAL 0.001 SECOND")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    seconds = (as_column(timestamp) - timestamp_literal("1970-01-01")).cast(
        "decimal(18,6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_literal("1970-01-01") + as_column(micros) * F.expr(
        "INTERVAL 0.000001 SECOND"
    )


def time_bucket(timestamp: ColumnOrName, width_micros: int) -> Column:
    """Return the index of the fixed-width bucket that contains the timestamp."""
    micros = epoch_micros(timestamp)
    return int_div(micros - F.pmod(micros, width_micros), width_micros)


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the time from ``start`` to ``end``, truncated to whole milliseconds."""
    return int_div(as_column(end) - as_column(start), F.expr("INTERVAL 0.001 SECOND"))


def parse_http_date(text: ColumnOrName) -> Column:
    """A time written like ``Tue, 04 Mar 2025 09:30:00 GMT`` in any case, else null."""
    parts = F.split(F.regexp_extract(text, _HTTP_DATE, 1), "[ :]")
    month = F.find_in_set(ascii_lower(F.get(parts, 1)), F.lit(_MONTHS))
    day, year, hour, minute, second = (
        F.get(parts, i).try_cast("int") for i in (0, 2, 3, 4, 5)
    )
    return F.when(
        second < 60, F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    )
