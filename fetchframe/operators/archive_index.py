"""Build the byte-range index used to read individual records from archive files.

A record's end offset is known only after decoding, so each file is scanned sequentially by one task,
with files processed in parallel. Records are hashed during streaming decompression, without buffering.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fetchframe.client.compression import DECOMPRESSION_ERRORS, rechunk, unpacked_pieces
from fetchframe.client.members import iter_member_end_offsets
from fetchframe.functions.text import BINARY_TEXT_CHARSET, decode_utf8

_HEADER_TERMINATOR = b"\r\n\r\n"
_WARC_HEADER_FIELDS = {
    "record_type": "WARC-Type: ",
    "page_url": "WARC-Target-URI: ",
    "record_date": "WARC-Date: ",
}
_PIECE_TYPE = pa.struct(
    {
        "url": pa.string(),
        "byte_offset": pa.int64(),
        "byte_length": pa.int64(),
        "digest": pa.string(),
        "head": pa.binary(),
    }
)
_OUTPUT_BATCH_ROWS = 2_000


def scan_archives(archives: DataFrame) -> DataFrame:
    """Split each ``url``'s ``content`` into contiguous segments and return one row per segment.

    A segment is a gzip member, a zstd frame or the undecodable remainder of the file. It has a
    ``byte_offset`` and a ``byte_length``, and is ``intact`` if it decompresses. Only intact segments
    have their record's SHA-1 ``digest``, plus the ``record_type``, ``page_url`` and ``record_date``
    from the record header where those values are valid UTF-8.
    """
    segments = archives.select("url", "content").mapInArrow(
        _scan_batches, from_arrow_type(_PIECE_TYPE)
    )
    return segments.withColumn(
        "lines", F.split(F.decode("head", BINARY_TEXT_CHARSET), "\r\n")
    ).select(
        "url",
        "byte_offset",
        "byte_length",
        F.col("digest").isNotNull().alias("intact"),
        "digest",
        *(
            _extract_header_value(prefix).alias(name)
            for name, prefix in _WARC_HEADER_FIELDS.items()
        ),
    )


def as_range_index(segments: DataFrame) -> DataFrame:
    """Convert the intact stored segments to a ``range_index`` table, keeping ``record_type``."""
    return segments.where("intact").select(
        F.monotonically_increasing_id().alias("record_id"),
        "url",
        "byte_offset",
        "byte_length",
        "page_url",
        F.col("record_date").try_cast("timestamp_ntz").alias("captured_at"),
        "digest",
        "record_type",
    )


def _extract_header_value(prefix: str) -> Column:
    line = F.get(F.filter("lines", lambda x: x.startswith(prefix)), 0)
    return decode_utf8(
        F.encode(F.substr(line, F.lit(len(prefix) + 1)), BINARY_TEXT_CHARSET)
    )


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files = (file for batch in batches for file in zip(*batch.columns))
    segments = (
        segment
        for url, content in files
        for segment in _pieces(url.as_py(), content.as_py())
    )
    while rows := list(islice(segments, _OUTPUT_BATCH_ROWS)):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _PIECE_TYPE))


def _pieces(url: str, content: bytes | None) -> Iterator[tuple]:
    content, start = content or b"", 0
    for end in iter_member_end_offsets(content):
        yield url, start, end - start, *_read_digest_and_header(content[start:end])
        start = end
    if start < len(content):
        yield url, start, len(content) - start, None, None


def _read_digest_and_header(member: bytes) -> tuple[str | None, bytes | None]:
    """Return the record's SHA-1 digest and header, or ``(None, None)`` if decompression fails.

    The first pass only measures the header. Buffering it there would load the entire record into
    memory if the header terminator is missing.
    """
    sha1 = hashlib.sha1(usedforsecurity=False)
    bytes_read = 0
    tail = b""
    header_length = None
    try:
        for chunk in unpacked_pieces(member):
            sha1.update(chunk)
            if header_length is None:
                window = tail + chunk
                if (terminator_pos := window.find(_HEADER_TERMINATOR)) >= 0:
                    header_length = bytes_read - len(tail) + terminator_pos
                bytes_read, tail = (
                    bytes_read + len(chunk),
                    window[1 - len(_HEADER_TERMINATOR) :],
                )
    except DECOMPRESSION_ERRORS:
        return None, None
    header = (
        next(rechunk(unpacked_pieces(member), header_length)) if header_length else b""
    )
    return sha1.hexdigest(), header
