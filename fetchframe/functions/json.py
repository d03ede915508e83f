"""Strict, typed field extraction from JSON text of any size.

Missing values and JSON type mismatches yield null: "12.50" is not a number, 2.0 is not an integer.
Paths look like ``$.seller.name`` or ``$.tags[0]``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, FloatType, StructType

from fetchframe.client.compression import unpacked_pieces
from fetchframe.client.excerpts import is_utf8
from fetchframe.client.json import (
    EVERY,
    SOURCE,
    Node,
    Path,
    select,
    storable_text,
    string_value,
)
from fetchframe.functions.bodies import with_payload
from fetchframe.functions.columns import ColumnOrName, as_column, let
from fetchframe.functions.text import decode_utf8
from fetchframe.plans.lineage import with_column_evaluated_once

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_VALUE_START_PATTERN = r'\A\s*[{\["tfn\d-]'
# Shorter text cannot exceed Spark's parser limits on number, key or string length, or nesting depth.
_ALWAYS_PARSED_BYTES = 1_000


@dataclass(frozen=True)
class JsonField:
    """A field to extract from a variant or a scanned node. ``below`` lists the subpaths to scan."""

    path: str
    sql_type: str
    of_variant: Callable[[Column], Column]
    of_node: Callable[[Node], Any]
    below: tuple[Path, ...] = ([],)


def with_json(df: DataFrame, text: ColumnOrName, /, **fields: JsonField) -> DataFrame:
    """Add a column per field, plus ``is_json``: whether the text is a single JSON value.

    Spark's parser runs first. It has length and depth limits, so long inputs that it rejects fall
    back to a scanner without those limits.
    """
    extracted_df = _extract_fields(
        df.withColumn("_text", as_column(text)), F.lit(None).cast("binary"), fields
    )
    return extracted_df.withColumn(
        "is_json", F.col("_state").isin("ok", "not_object")
    ).drop("_state")


def with_body_json(
    df: DataFrame, body: ColumnOrName, /, **fields: JsonField
) -> DataFrame:
    """Apply ``with_payload`` to raw HTTP bodies of any size, then extract fields like ``with_json``.

    ``json_state`` is ok for an object, otherwise not_object, bad_json or bad_utf8. A payload above
    ``max_body_bytes`` is scanned during decompression, keeping only the requested values in memory.
    """
    decoded_df = with_payload(df, body).withColumn("_text", decode_utf8("payload"))
    return _extract_fields(
        decoded_df, F.col("oversized.packed"), fields
    ).withColumnRenamed("_state", "json_state")


def is_json_object(text: ColumnOrName) -> Column:
    """Return whether the text is a JSON object, assuming it is valid JSON."""
    return as_column(text).rlike(r"\A\s*\{")


def json_string(path: str) -> JsonField:
    """Extract the string at a path."""
    return _scalar_field(
        path, "STRING", "string", "string", lambda s: storable_text(string_value(s))
    )


def json_integer(path: str) -> JsonField:
    """Extract the number at a path if it has no fraction or exponent and fits in 64 bits."""
    return _scalar_field(path, "BIGINT", "bigint", "number", _parse_integer)


def json_number(path: str) -> JsonField:
    """Extract the number at a path as a double."""
    return _scalar_field(path, "BIGINT|DECIMAL|DOUBLE", "double", "number", float)


def json_boolean(path: str) -> JsonField:
    """Extract the boolean at a path."""
    return _scalar_field(
        path, "BOOLEAN", "boolean", "boolean", lambda source: source == "true"
    )


def json_text(path: str) -> JsonField:
    """Extract the value at a path as JSON text. Whitespace and key order are not guaranteed."""
    return JsonField(path, "string", F.to_json, lambda node: node.source, ([SOURCE],))


def json_length(path: str) -> JsonField:
    """Extract the length of the array at a path."""
    get_size = _convert_if_type("array", lambda node: node.size)
    return JsonField(
        path, "int", lambda array: F.array_size(_array_elements(array)), get_size
    )


def json_items(path: str, /, **fields: JsonField) -> JsonField:
    """Extract fields from each element of the array at a path, using element-relative paths."""
    return JsonField(
        path,
        f"array<{_struct_type(fields)}>",
        lambda array: F.transform(
            _array_elements(array), lambda item: _from_variant(item, fields)
        ),
        _convert_if_type(
            "array",
            lambda node: [_from_node(item, fields) for item in node.members.values()],
        ),
        tuple([EVERY, *subpath] for subpath in _required_paths(fields)),
    )


def json_field_types(path: str) -> JsonField:
    """Extract one ``(field, json_type)`` struct per field of the object at a path."""

    def describe_field(entry: Column) -> Column:
        variant_type = F.regexp_extract(
            F.schema_of_variant(entry["value"]), r"\A[A-Z]+", 0
        )
        type_mapping = F.str_to_map(
            F.lit("STRING:string,BOOLEAN:boolean,VOID:null,ARRAY:array,OBJECT:object")
        )
        json_type = F.coalesce(
            F.try_element_at(type_mapping, variant_type), F.lit("number")
        )
        return F.struct(entry["key"].alias("field"), json_type.alias("json_type"))

    def convert_variant(value: Column) -> Column:
        entries = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
        return F.transform(entries, describe_field)

    def convert_node(node: Node) -> list[tuple[str, str]]:
        return [
            (storable_text(key), member.json_type)
            for key, member in node.members.items()
        ]

    sql_type = "array<struct<field:string,json_type:string>>"
    return JsonField(
        path,
        sql_type,
        convert_variant,
        _convert_if_type("object", convert_node),
        ([EVERY],),
    )


def row_as_json(df: DataFrame) -> Column:
    """Serialize all columns of each row as a JSON object; NaN and infinities become null."""
    columns = []
    for field in df.schema:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (FloatType, DoubleType)):
            value = F.when(F.abs(value) < float("inf"), value)
        columns.append(value.alias(field.name))
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _extract_fields(
    df: DataFrame, compressed_body: Column, fields: dict[str, JsonField]
) -> DataFrame:
    """Replace ``_text`` with the fields and ``_state``. Null text falls back to ``compressed_body``."""
    text = F.col("_text")
    may_be_json = text.rlike(_VALUE_START_PATTERN)
    parsed = let(
        F.when(may_be_json, _parse_strictly(text, df.sparkSession)),
        lambda document: F.when(document.isNotNull(), _from_variant(document, fields)),
    )
    result_type = StructType.fromDDL(_struct_type(fields)).add("_state", "string")
    arrow_type = to_arrow_type(result_type)

    def scan_row(text_bytes: bytes | None, body: bytes | None) -> tuple | None:
        if text_bytes is None and body is None:
            return None
        return _scan_fields(
            (
                partial(unpacked_pieces, body)
                if text_bytes is None
                else lambda: [text_bytes]
            ),
            fields,
        )

    def scan_batch(texts: pa.Array, bodies: pa.Array) -> pa.Array:
        return pa.array(
            map(scan_row, texts.to_pylist(), bodies.to_pylist()), arrow_type
        )

    is_parsed = F.col("_json").isNotNull()
    needs_fallback = (
        ~is_parsed & (F.octet_length(text) >= _ALWAYS_PARSED_BYTES) & may_be_json
    )
    scan_udf = F.arrow_udf(scan_batch, result_type).asNondeterministic()
    state = (
        F.when(is_parsed, F.when(is_json_object(text), "ok").otherwise("not_object"))
        .when(F.col("_scanned").isNotNull(), F.col("_scanned._state"))
        .when(text.isNull(), "bad_utf8")
        .otherwise("bad_json")
    )
    columns = {
        name: F.coalesce(F.col("_json")[name], F.col("_scanned")[name])
        for name in fields
    }
    return (
        with_column_evaluated_once(df, "_json", parsed)
        .withColumn(
            "_scanned",
            scan_udf(F.when(needs_fallback, text.cast("binary")), compressed_body),
        )
        .withColumns(columns | {"_state": state})
        .drop("_text", "_json", "_scanned")
    )


def _scan_fields(
    get_chunks: Callable[[], Iterable[bytes]], fields: dict[str, JsonField]
) -> tuple:
    try:
        root = select(get_chunks(), _required_paths(fields))
    except ValueError:
        return *[None] * len(fields), (
            "bad_json" if is_utf8(get_chunks()) else "bad_utf8"
        )
    return *_from_node(root, fields), (
        "ok" if root.json_type == "object" else "not_object"
    )


def _parse_strictly(text: Column, spark: SparkSession) -> Column:
    """Parse JSON with Spark, working around its two deviations from the JSON grammar.

    Spark rejects duplicate keys, so they are enabled unless the session already sets that option.
    It also ignores trailing content, so the text is wrapped in an array, followed by its own digest:
    the text is a single value if and only if the digest is parsed as the second element.
    """
    if spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")

    def parse(digest: Column) -> Column:
        return let(
            F.try_parse_json(
                F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
            ),
            lambda wrapped: F.when(
                F.try_variant_get(wrapped, "$[1]", "string") == digest,
                F.try_variant_get(wrapped, "$[0]", "variant"),
            ),
        )

    return let(F.md5(text), parse)


def _scalar_field(
    path: str, schema_pattern: str, sql_type: str, json_type: str, convert: Callable
) -> JsonField:
    def convert_variant(value: Column) -> Column:
        type_matches = F.schema_of_variant(value).rlike(rf"\A(?:{schema_pattern})")
        return F.when(type_matches, F.try_variant_get(value, "$", sql_type))

    return JsonField(
        path,
        sql_type,
        convert_variant,
        _convert_if_type(json_type, lambda node: convert(node.source)),
    )


def _convert_if_type(
    json_type: str, convert: Callable[[Node], Any]
) -> Callable[[Node], Any]:
    return lambda node: convert(node) if node.json_type == json_type else None


def _parse_integer(source: str) -> int | None:
    integer_match = re.fullmatch(r"-?\d{1,19}", source)
    return int(source) if integer_match and -(2**63) <= int(source) < 2**63 else None


def _array_elements(array: Column) -> Column:
    return F.try_variant_get(array, "$", "array<variant>")


def _struct_type(fields: dict[str, JsonField]) -> str:
    field_ddls = (f"`{name}`:{field.sql_type}" for name, field in fields.items())
    return f"struct<{','.join(field_ddls)}>"


def _from_variant(document: Column, fields: dict[str, JsonField]) -> Column:
    def extract_field(field: JsonField) -> Column:
        return field.of_variant(F.try_variant_get(document, field.path, "variant"))

    return F.struct(
        *(extract_field(field).alias(name) for name, field in fields.items())
    )


def _parse_path(path: str) -> Path:
    return [
        key or int(index) for key, index in re.findall(r"\.([^.\[]+)|\[(\d+)\]", path)
    ]


def _required_paths(fields: dict[str, JsonField]) -> list[Path]:
    return [
        [],
        *(
            _parse_path(field.path) + subpath
            for field in fields.values()
            for subpath in field.below
        ),
    ]


def _from_node(root: Node, fields: dict[str, JsonField]) -> tuple:
    def extract_field(field: JsonField) -> Any:
        node = root
        for segment in _parse_path(field.path):
            node = node and node.members.get(segment)
        return node and field.of_node(node)

    return tuple(map(extract_field, fields.values()))
