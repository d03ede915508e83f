"""Ordered name-value pairs, used to represent headers, query parameters and form fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, NullType, StructType

from fetchframe.functions.columns import ColumnOrName, as_column, built_once
from fetchframe.functions.text import is_any_of, null_if_empty
from fetchframe.protocol import BINARY_TYPE
from fetchframe.schemas import NAME_VALUE_PAIRS_TYPE

# Captures the JSON up to the next unquoted number, then the number. Quoting it preserves precision.
_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d.eE+-]++)'


def pair(name: str, value: Column) -> Column:
    """Build a name-value struct with a literal name."""
    return F.struct(F.lit(name).alias("name"), value.cast("string").alias("value"))


@built_once
def complete_pairs(pairs: ColumnOrName) -> Column:
    """Drop pairs with a null name or value. A null array becomes an empty array."""
    non_null_pairs = F.filter(
        pairs, lambda item: item["name"].isNotNull() & item["value"].isNotNull()
    )
    return F.coalesce(non_null_pairs, F.array())


def column_as_pairs(df: DataFrame, col_name: str) -> Column:
    """Convert a struct, map or pair array column to non-null string pairs, preserving order.

    Returns an empty array if ``df`` has no such column.
    """
    data_type = df.schema[col_name].dataType if col_name in df.columns else NullType()
    return as_pairs(F.col(col_name), data_type, col_name)


def as_pairs(value: Column, data_type: DataType, label: str) -> Column:
    """Like ``column_as_pairs``, for an expression of known type. ``label`` names it in errors."""
    if isinstance(data_type, NullType):
        return F.array().cast(NAME_VALUE_PAIRS_TYPE)
    if isinstance(data_type, StructType):
        items = F.array(*(pair(name, value[name]) for name in data_type.names))
    elif isinstance(data_type, MapType):
        items = F.map_entries(value)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType
    ):
        items = value
    else:
        raise TypeError(
            f"{label} must be a struct, a map or an array of pairs, not {data_type.simpleString()}"
        )
    return complete_pairs(items.cast(NAME_VALUE_PAIRS_TYPE))


def as_pairs_untyped(value: ColumnOrName) -> Column:
    """Like ``as_pairs``, for an unknown type. A JSON round trip handles structs, maps and arrays."""
    json_str = F.regexp_replace(
        F.to_json(value, {"ignoreNullFields": "false"}), _NUMBER, '$1"$2"'
    )

    def to_pair(item: Column) -> Column:
        return F.struct(*(F.get(F.map_values(item), index) for index in range(2)))

    array_pairs = F.transform(
        F.from_json(json_str, "array<map<string,string>>"), to_pair
    ).cast(NAME_VALUE_PAIRS_TYPE)
    object_pairs = F.map_entries(F.from_json(json_str, "map<string,string>")).cast(
        NAME_VALUE_PAIRS_TYPE
    )
    return complete_pairs(
        F.when(json_str.startswith("["), array_pairs).otherwise(object_pairs)
    )


@built_once
def values_named(pairs: ColumnOrName, name: str) -> Column:
    """Return the non-null values for ``name`` (case-insensitive), in order."""
    matches = F.filter(
        pairs, lambda item: is_any_of(item["name"], name) & item["value"].isNotNull()
    )
    return matches["value"]


@built_once
def with_pair(pairs: ColumnOrName, name: str, value: ColumnOrName) -> Column:
    """Replace all pairs matching ``name`` (case-insensitive) with a single pair at the end."""
    other_pairs = F.filter(pairs, lambda item: ~is_any_of(item["name"], name))
    return F.concat(
        other_pairs, F.array(pair(name, as_column(value))).cast(NAME_VALUE_PAIRS_TYPE)
    )


@built_once
def with_default_pair(pairs: ColumnOrName, name: str, value: str) -> Column:
    """Append a pair unless ``name`` is already present (case-insensitive)."""
    is_missing = ~F.exists(pairs, lambda item: is_any_of(item["name"], name))
    extended = F.concat(pairs, F.array(pair(name, F.lit(value))))
    return F.when(is_missing, extended).otherwise(as_column(pairs))


def with_content_type(headers: ColumnOrName, content_type: ColumnOrName) -> Column:
    """End the headers with one Content-Type: the given one, else their first, else a default."""
    existing_type = F.get(values_named(headers, "Content-Type"), 0)
    return with_pair(
        headers,
        "Content-Type",
        F.coalesce(null_if_empty(content_type), existing_type, F.lit(BINARY_TYPE)),
    )
