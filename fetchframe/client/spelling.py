"""Format SQL function arguments to match Spark's cast to string."""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import datetime, timedelta, timezone, tzinfo
from typing import Any
from zoneinfo import ZoneInfo

import numpy as np
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def make_formatter(
    data_type: DataType, session_tz: str | None
) -> Callable[[Any], Any] | None:
    """Build a null-safe function that recursively formats floats, decimals and timestamps.

    Returns None if the type contains none of these, since Python formats other types the same way
    as Spark. ``session_tz`` is the session time zone, or None for the system time zone.
    """
    formatter = _make_type_formatter(data_type, session_tz)
    return formatter and (lambda value: None if value is None else formatter(value))


def _make_type_formatter(
    data_type: DataType, session_tz: str | None
) -> Callable[[Any], Any] | None:
    match data_type:
        case FloatType():
            return lambda number: _format_float(np.float32(number))
        case DoubleType():
            return lambda number: _format_float(np.float64(number))
        case DecimalType():
            return "{:f}".format
        case TimestampNTZType():
            return _format_timestamp
        case TimestampType():
            return lambda moment: _format_timestamp(
                moment.astimezone(_parse_timezone(session_tz)).replace(tzinfo=None)
            )
        case ArrayType():
            format_element = make_formatter(data_type.elementType, session_tz)
            return format_element and (lambda items: list(map(format_element, items)))
        case MapType():
            format_entry = _make_tuple_formatter(
                [data_type.keyType, data_type.valueType], session_tz
            )
            return format_entry and (
                lambda entries: list(map(format_entry, dict(entries).items()))
            )
        case StructType():
            format_fields = _make_tuple_formatter(
                [field.dataType for field in data_type], session_tz
            )
            names = data_type.names
            return format_fields and (
                lambda row: dict(zip(names, format_fields(row[name] for name in names)))
            )
    return None


def _make_tuple_formatter(
    data_types: list[DataType], session_tz: str | None
) -> Callable | None:
    formatters = [make_formatter(data_type, session_tz) for data_type in data_types]
    if not any(formatters):
        return None
    return lambda values: tuple(
        fmt(v) if fmt else v for fmt, v in zip(formatters, values)
    )


def _format_float(number: np.floating) -> str:
    if not np.isfinite(number):
        return str(number).replace("inf", "Infinity").replace("nan", "NaN")
    if number == 0 or 1e-3 <= abs(number) < 1e7:
        return np.format_float_positional(number, trim="0")
    mantissa, _, exponent = np.format_float_scientific(number, trim="0").partition("e")
    return f"{mantissa}E{int(exponent)}"


def _format_timestamp(moment: datetime) -> str:
    return moment.isoformat(" ", "microseconds").rstrip("0").removesuffix(".")


def _parse_timezone(name: str | None) -> tzinfo | None:
    if offset := re.fullmatch(r"(?:UTC|GMT|UT)?([+-])(\d\d?):?(\d\d)?", name or ""):
        sign, hours, minutes = offset.groups("0")
        return timezone(timedelta(hours=int(sign + hours), minutes=int(sign + minutes)))
    return ZoneInfo("UTC" if name == "Z" else name) if name else None
