"""String and binary column helpers. Case conversion and trimming are ASCII-only, as in HTTP."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from fetchframe.functions.columns import ColumnOrName, as_column, let

# Upper bound on the size of a single Spark value.
MAX_VALUE_BYTES = 2**31 - 1
# Latin-1 maps every byte to one character, which lets string functions slice binary data.
BINARY_TEXT_CHARSET = "ISO-8859-1"


def ascii_lower(text: ColumnOrName) -> Column:
    """Convert only ASCII letters to lower case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: ColumnOrName) -> Column:
    """Convert only ASCII letters to upper case."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def is_any_of(text: ColumnOrName, *values: str) -> Column:
    """Return whether the text equals one of the ASCII ``values`` (case-insensitive)."""
    pattern = "|".join(map(re.escape, values))
    # The length check rules out most strings and is much cheaper than the regex match.
    length_matches = F.octet_length(text).isin(sorted({len(value) for value in values}))
    return length_matches & as_column(text).rlike(rf"(?i)\A(?:{pattern})\z")


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(string.whitespace))


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def last_item(items: ColumnOrName) -> Column:
    """Return the last element of an array, or null if it is empty."""
    return F.try_element_at(items, F.lit(-1))


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(as_column(data).cast("string"))


def bytes_or_empty(data: ColumnOrName) -> Column:
    """Replace null with an empty byte string."""
    return F.coalesce(data, F.lit(b""))


def byte_count(data: ColumnOrName) -> Column:
    """Return the size in bytes as a bigint, or 0 for null."""
    return F.coalesce(F.octet_length(data), F.lit(0)).cast("bigint")


def slice_bytes(data: ColumnOrName, offset: Column, length: Column) -> Column:
    """Return ``length`` bytes from a zero-based offset, truncated at the end of the data."""
    position, size = (
        F.least(n, F.lit(MAX_VALUE_BYTES)).cast("int") for n in (offset + 1, length)
    )
    return F.substr(data, position, size)


def byte_segments(data: ColumnOrName, chunk_size: int) -> Column:
    """Split bytes into an array of fixed-size chunks. The last chunk may be shorter."""

    def split_into_chunks(value: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.octet_length(value), F.lit(1)), F.lit(chunk_size)
        )
        return F.transform(
            starts, lambda start: F.substr(value, start, F.lit(chunk_size))
        )

    return let(data, split_into_chunks)


def join_bytes(chunks: ColumnOrName, separator: Column | str = "") -> Column:
    """Concatenate an array of byte strings in linear time, with an optional separator."""
    # Casts between binary and string preserve the bytes, even if they are not valid UTF-8.
    strings = as_column(chunks).cast("array<string>")
    return F.call_function("array_join", strings, F.lit(separator)).cast("binary")
