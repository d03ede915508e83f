"""Parse response headers from raw name-value pairs or a deduplicated header map."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fetchframe.functions.columns import ColumnOrName, as_column, built_once, let
from fetchframe.functions.pairs import values_named
from fetchframe.functions.text import (
    ascii_lower,
    ascii_upper,
    is_any_of,
    last_item,
    null_if_empty,
    trim,
)
from fetchframe.functions.urls import resolve_url
from fetchframe.protocol import REDIRECT_STATUSES


@built_once
def last_header(raw_headers: ColumnOrName, name: str) -> Column:
    """Return the last raw value of the named header (case-insensitive), or null if absent."""
    return last_item(values_named(raw_headers, name))


def content_type(raw_headers: ColumnOrName) -> Column:
    """The Content-Type header, null if absent or empty."""
    return null_if_empty(last_header(raw_headers, "Content-Type"))


@built_once
def media_type(raw_headers: ColumnOrName) -> Column:
    """Return the lowercase content type without parameters, or null if empty."""
    header_value = last_header(raw_headers, "Content-Type")
    return null_if_empty(ascii_lower(trim(F.substring_index(header_value, ";", 1))))


@built_once
def declared_length(raw_headers: ColumnOrName) -> Column:
    """The leading integer of the last Content-Length line that has one; null if negative."""
    lengths = F.transform(
        values_named(raw_headers, "Content-Length"),
        lambda value: F.regexp_extract(value, r"\A\s*([+-]?\d+)", 1).try_cast("bigint"),
    )
    return let(
        last_item(F.array_compact(lengths)), lambda length: F.when(length >= 0, length)
    )


def retry_after_seconds(raw_headers: ColumnOrName) -> Column:
    """Parse Retry-After as a number of seconds, returning null for any other format."""
    value = last_header(raw_headers, "Retry-After")
    return F.regexp_extract(value, r"\A\s*(\d{1,9})\s*\z", 1).try_cast("int")


def cache_lifetime_seconds(raw_headers: ColumnOrName) -> Column:
    """The first readable max-age of Cache-Control; 0 without one or if caching is forbidden."""

    def parse_ttl(cache_control: Column) -> Column:
        caching_disabled = cache_control.rlike(
            r"(?i)(?:\A|,)\s*no-(?:store|cache)\s*(?:,|\z)"
        )
        max_age = F.regexp_extract(
            cache_control, r"(?i)(?:\A|,)\s*max-age=(\d{1,9})\s*(?:,|\z)", 1
        )
        return F.coalesce(F.when(~caching_disabled, max_age.try_cast("int")), F.lit(0))

    return let(last_header(raw_headers, "Cache-Control"), parse_ttl)


@built_once
def location_url(
    url: ColumnOrName,
    status: ColumnOrName,
    location: ColumnOrName,
    statuses: tuple[int, ...] = REDIRECT_STATUSES,
) -> Column:
    """Resolve a non-empty Location against ``url`` if ``status`` is in ``statuses``, else null."""
    resolved = let(
        location, lambda target: F.when(target != "", resolve_url(url, target))
    )
    return F.when(as_column(status).isin(*statuses), resolved)


def normalize_header_name(name: ColumnOrName) -> Column:
    """Title-case each hyphen-separated word: ``x-XSS-protection`` becomes ``X-Xss-Protection``."""
    words = F.transform(
        F.split(ascii_lower(name), "-"),
        lambda word: F.concat(
            ascii_upper(F.left(word, F.lit(1))), F.substr(word, F.lit(2))
        ),
    )
    return F.array_join(words, "-")


def deduplicate_headers(raw_headers: ColumnOrName) -> Column:
    """Deduplicate headers by normalized name, keeping the last value and excluding Set-Cookie.

    Returns an array of ``(name, value, n_lines)`` structs.
    """

    def build_entries(names: Column, values: Column) -> Column:
        return F.transform(
            F.array_distinct(names),
            lambda name: F.struct(
                name.alias("name"),
                _last_value(names, values, name).alias("value"),
                (F.size(names) - F.size(F.array_remove(names, name))).alias("n_lines"),
            ),
        )

    return _with_names_and_values(raw_headers, build_entries)


@built_once
def header_map(raw_headers: ColumnOrName) -> Column:
    """Map each normalized header name to its last value, excluding Set-Cookie."""

    def build_map(names: Column, values: Column) -> Column:
        keys = F.array_distinct(names)
        last_values = F.transform(keys, lambda name: _last_value(names, values, name))
        return F.when(
            F.size(keys) == F.size(names), F.map_from_arrays(names, values)
        ).otherwise(F.map_from_arrays(keys, last_values))

    return _with_names_and_values(raw_headers, build_map)


@built_once
def header(headers: ColumnOrName, name: Column | str) -> Column:
    """Look up a header case-insensitively, even in a header map read back from storage.

    A string ``name`` is treated as a literal; pass a Column to look up a different name per row.
    """
    plain_map = as_column(headers).cast("map<string,string>")
    return F.try_element_at(plain_map, normalize_header_name(F.lit(name)))


def _with_names_and_values(
    raw_headers: ColumnOrName, func: Callable[[Column, Column], Column]
) -> Column:
    """Call ``func`` with normalized header names and their values, skipping nulls and Set-Cookie."""
    filtered_headers = F.filter(
        raw_headers,
        lambda line: ~is_any_of(line["name"], "Set-Cookie") & line["value"].isNotNull(),
    )
    return let(
        F.coalesce(filtered_headers, F.array()),
        lambda lines: let(
            _normalize_names(lines["name"]), lambda names: func(names, lines["value"])
        ),
    )


def _normalize_names(names: Column) -> Column:
    """Apply ``normalize_header_name`` to each name, with a single-pass fast path for simple names."""
    joined_names = F.replace(F.array_join(names, ": "), F.lit("-"), F.lit("- "))
    fast_path_names = F.split(F.replace(F.initcap(joined_names), F.lit(" ")), ":")
    all_simple = F.array_join(names, "").rlike(r"\A[\w-]+\z")
    return F.when(all_simple, fast_path_names).otherwise(
        F.transform(names, normalize_header_name)
    )


def _last_value(names: Column, values: Column, name: Column) -> Column:
    return F.element_at(values, -F.array_position(F.reverse(names), name).cast("int"))
