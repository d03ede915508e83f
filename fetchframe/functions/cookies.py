"""Parse Set-Cookie headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fetchframe.functions.columns import ColumnOrName, as_column, built_once
from fetchframe.functions.pairs import values_named
from fetchframe.functions.text import last_item, null_if_empty, trim

# The first non-empty token is the cookie's name-value pair; attributes can only appear after it.
_NAME_VALUE_PATTERN = r"\A[\s;]*+([^;=]*+)=?+([^;]*+)"
_LAST_ATTRIBUTE_PATTERN = (
    r"(?is)" + _NAME_VALUE_PATTERN + r".*;\s*+{name}\s*+(?:=([^;]*)|;|\z)"
)


def cookie_lines(raw_headers: ColumnOrName) -> Column:
    """Return a response's Set-Cookie header values, in order."""
    return F.coalesce(values_named(raw_headers, "Set-Cookie"), F.array())


@built_once
def parse_cookie(line: ColumnOrName) -> Column:
    """Parse a Set-Cookie header value into a struct.

    Attribute names are case-insensitive. Repeated attributes use the last value, skipping invalid
    Max-Age values. Empty attributes become null; the cookie's name and value never do.
    """
    line = as_column(line)

    def extract_attribute(name: str) -> Column:
        value = F.regexp_extract(line, _LAST_ATTRIBUTE_PATTERN.format(name=name), 3)
        return null_if_empty(trim(value)).alias(name)

    def has_attribute(name: str) -> Column:
        return line.rlike(_LAST_ATTRIBUTE_PATTERN.format(name=name)).alias(name)

    attributes = F.regexp_replace(line, _NAME_VALUE_PATTERN, "")
    max_ages = F.regexp_extract_all(
        attributes, F.lit(r"(?i);\s*max-age\s*=\s*([+-]?\d+)")
    )
    return F.struct(
        trim(F.regexp_extract(line, _NAME_VALUE_PATTERN, 1)).alias("name"),
        trim(F.regexp_extract(line, _NAME_VALUE_PATTERN, 2)).alias("value"),
        extract_attribute("expires"),
        last_item(F.array_compact(max_ages.try_cast("array<int>"))).alias("max_age"),
        extract_attribute("path"),
        extract_attribute("domain"),
        has_attribute("secure"),
        has_attribute("httponly"),
        extract_attribute("samesite"),
    )


@built_once
def response_cookies(raw_headers: ColumnOrName) -> Column:
    """Return one cookie struct per Set-Cookie header, or an empty array if there are none."""
    return F.transform(cookie_lines(raw_headers), parse_cookie)
