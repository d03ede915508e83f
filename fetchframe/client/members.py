"""Find the end offsets of gzip members and zstd frames in an archive file."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

from fetchframe.client.compression import (
    DECOMPRESSION_ERRORS,
    STEP_BYTES,
    zstd_decompressor,
)
from fetchframe.protocol import GZIP_MAGIC, ZSTD_MAGIC

# RFC 1952: flags for a gzip member's optional header fields, and its fixed header and trailer sizes.
_HEADER_CRC, _EXTRA, _NAME, _COMMENT = 2, 4, 8, 16
_GZIP_HEADER_BYTES, _GZIP_TRAILER_BYTES = 10, 8
# RFC 8878: the flag indicating that a zstd frame has a trailing checksum, and the checksum size.
_ZSTD_CHECKSUM, _ZSTD_CHECKSUM_BYTES = 4, 4


def iter_member_end_offsets(data: bytes) -> Iterator[int]:
    """Yield each member's or frame's end offset, stopping at the first truncated or undecodable one.

    Trailing checksums are not verified, so one corrupt record does not hide those after it.
    """
    position, zstd = 0, zstd_decompressor()
    while data.startswith((GZIP_MAGIC, ZSTD_MAGIC), position):
        try:
            if data.startswith(GZIP_MAGIC, position):
                position = _find_gzip_end(data, position)
            else:
                position = _find_zstd_end(zstd.decompressobj(), data, position)
        except (*DECOMPRESSION_ERRORS, IndexError):
            return
        if position > len(data):
            return
        yield position


def _find_gzip_end(data: bytes, start: int) -> int:
    flags = data[start + len(GZIP_MAGIC)]
    position = start + _GZIP_HEADER_BYTES
    if flags & _EXTRA:
        position += 2 + int.from_bytes(data[position : position + 2], "little")
    for field_flag in (_NAME, _COMMENT):
        if flags & field_flag:
            position = data.index(0, position) + 1
    if flags & _HEADER_CRC:
        position += 2
    # Pass only the header so that zlib validates it without reaching the trailing checksum.
    zlib.decompressobj(zlib.MAX_WBITS | 16).decompress(data[start:position])
    return (
        _find_stream_end(zlib.decompressobj(-zlib.MAX_WBITS), data, position)
        + _GZIP_TRAILER_BYTES
    )


def _find_zstd_end(decoder, data: bytes, start: int) -> int:
    position = start + len(ZSTD_MAGIC)
    flags = data[position]
    decoder.decompress(ZSTD_MAGIC + bytes([flags & ~_ZSTD_CHECKSUM]))
    end = _find_stream_end(decoder, data, position + 1)
    return end + _ZSTD_CHECKSUM_BYTES if flags & _ZSTD_CHECKSUM else end


def _find_stream_end(decoder, data: bytes, position: int) -> int:
    while not decoder.eof:
        if not (chunk := data[position : position + STEP_BYTES]):
            raise ValueError("the data is cut short")
        decoder.decompress(chunk)
        position += len(chunk) - len(decoder.unused_data)
    return position
