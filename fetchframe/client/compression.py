"""Decompress a single layer of gzip or zstd."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import zstandard

from fetchframe.protocol import GZIP_MAGIC, MAX_BODY_BYTES, ZSTD_MAGIC

# Maximum expansion ratio for zstd data whose first frame declares no content size.
_ZSTD_FALLBACK_EXPANSION_RATIO = 10
_ZSTD_HEADER_BYTES = 18
# Feed input in small chunks so that no single decompression call can exhaust memory.
STEP_BYTES = 1024
# Exceptions raised when decompressing corrupt data.
DECOMPRESSION_ERRORS = (zlib.error, zstandard.ZstdError, ValueError)


class OversizedPayload(NamedTuple):
    """Size and MD5 of a valid payload that is too large to store as a single value."""

    n_bytes: int
    md5: str


class StreamDecompressor:
    """Incrementally decompresses the members or frames of a body that starts with ``prefix``."""

    def __init__(self, prefix: bytes, wire_bytes: float = math.inf):
        self._opening = prefix[:_ZSTD_HEADER_BYTES]
        self._wire_bytes = wire_bytes
        self._new_decoder = partial(zlib.decompressobj, zlib.MAX_WBITS | 16)
        if prefix.startswith(ZSTD_MAGIC):
            self._new_decoder = zstd_decompressor().decompressobj
        self._decoder = self._new_decoder()
        self._n_fed = 0
        self._size = 0

    def feed(self, data: bytes) -> Iterator[bytes]:
        """Yield decompressed chunks for the next input bytes. Raises on corrupt data."""
        position, limit = 0, self._limit(self._wire_bytes)
        self._n_fed += len(data)
        while position < len(data):
            if self._decoder.eof:
                self._decoder = self._new_decoder()
            input_chunk = data[position : position + STEP_BYTES]
            output_chunk = self._decoder.decompress(input_chunk)
            position += len(input_chunk) - len(self._decoder.unused_data)
            self._size += len(output_chunk)
            if self._size > limit:
                raise ValueError("the data outgrows its size")
            yield output_chunk

    def is_whole(self) -> bool:
        """Return whether the input so far forms a complete, valid body."""
        return self._decoder.eof and self._size <= self._limit(self._n_fed)

    def _limit(self, wire_bytes: float) -> float:
        if not self._opening.startswith(ZSTD_MAGIC):
            return math.inf
        declared_size = zstandard.frame_content_size(self._opening)
        return (
            declared_size
            if declared_size >= 0
            else _ZSTD_FALLBACK_EXPANSION_RATIO * wire_bytes
        )


def is_compressed(body: bytes) -> bool:
    """Return whether the body starts with the gzip or zstd magic bytes."""
    return body.startswith((GZIP_MAGIC, ZSTD_MAGIC))


def decompress_body(
    body: bytes, max_bytes: int = MAX_BODY_BYTES
) -> bytes | OversizedPayload | None:
    """Decompress and join all members or frames; above ``max_bytes``, return their size and MD5.

    Return None if the body is uncompressed, truncated, corrupt or has trailing bytes.
    """
    if not is_compressed(body):
        return None
    chunks = unpacked_pieces(body)
    buffered_chunks = []
    size = 0
    try:
        for chunk in chunks:
            buffered_chunks.append(chunk)
            size += len(chunk)
            if size > max_bytes:
                return _summarize_oversized(chain(buffered_chunks, chunks))
    except DECOMPRESSION_ERRORS:
        return None
    return b"".join(buffered_chunks)


def unpacked_pieces(body: bytes) -> Iterator[bytes]:
    """Yield decompressed chunks of a gzip or zstd body. Raises on corrupt or truncated data."""
    decompressor = StreamDecompressor(body, len(body))
    yield from decompressor.feed(body)
    if not decompressor.is_whole():
        raise ValueError("the data is cut short")


def zstd_decompressor() -> zstandard.ZstdDecompressor:
    """Create a decompressor that accepts the largest window size zstd can write."""
    return zstandard.ZstdDecompressor(max_window_size=1 << 31)


def rechunk(chunks: Iterable[bytes], chunk_size: int) -> Iterator[bytes]:
    """Regroup a byte stream into fixed-size chunks; the last one may be shorter."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while len(buffer) >= chunk_size:
            yield bytes(buffer[:chunk_size])
            del buffer[:chunk_size]
    if buffer:
        yield bytes(buffer)


def _summarize_oversized(chunks: Iterable[bytes]) -> OversizedPayload:
    md5, size = hashlib.md5(usedforsecurity=False), 0
    for chunk in chunks:
        md5.update(chunk)
        size += len(chunk)
    return OversizedPayload(size, md5.hexdigest())
