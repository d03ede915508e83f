"""Stream a response body of any size through decompression and split it into segments."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Generator, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

from fetchframe.client.compression import (
    DECOMPRESSION_ERRORS,
    STEP_BYTES,
    StreamDecompressor,
    is_compressed,
    rechunk,
)


class Segment(NamedTuple):
    """One segment of a payload. ``segment_no`` is zero-based."""

    payload_id: str
    segment_no: int
    content: bytes


class SpilledPayload(NamedTuple):
    """A payload's size and MD5, plus the ID shared by its segments if any were emitted."""

    n_bytes: int
    md5: str
    payload_id: str | None


def spill(
    raw_chunks: Iterable[bytes], segment_bytes: int | None
) -> Generator[Segment, None, SpilledPayload]:
    """Yield payload segments if ``segment_bytes`` is set, and return the payload's metadata.

    Corruption may not be detected until the last byte, in which case the payload falls back to the
    raw body. A compressed body therefore yields both raw and decompressed segments under separate
    IDs, and the return value identifies which to use.
    """
    chunks = rechunk(raw_chunks, 64 * STEP_BYTES)
    first_chunk = next(chunks, b"")
    decompressor = (
        StreamDecompressor(first_chunk) if is_compressed(first_chunk) else None
    )
    raw = _Segmenter(segment_bytes)
    decompressed = _Segmenter(segment_bytes)
    for chunk in chain([first_chunk], chunks):
        yield from raw.add(chunk)
        try:
            for content in decompressor.feed(chunk) if decompressor else ():
                yield from decompressed.add(content)
        except DECOMPRESSION_ERRORS:
            decompressor = None
    return (
        yield from (
            decompressed if decompressor and decompressor.is_whole() else raw
        ).finish()
    )


class _Segmenter:
    def __init__(self, segment_bytes: int | None):
        self._segment_bytes = segment_bytes
        self._id = segment_bytes and uuid.uuid4().hex
        self._held, self._n_segments = bytearray(), 0
        self._size = 0
        self._md5 = hashlib.md5(usedforsecurity=False)

    def add(self, chunk: bytes) -> Iterator[Segment]:
        self._size += len(chunk)
        self._md5.update(chunk)
        if self._segment_bytes:
            self._held += chunk
            while len(self._held) > self._segment_bytes:
                yield self._cut()

    def finish(self) -> Generator[Segment, None, SpilledPayload]:
        if self._segment_bytes:
            yield self._cut()
        return SpilledPayload(self._size, self._md5.hexdigest(), self._id)

    def _cut(self) -> Segment:
        content = bytes(self._held[: self._segment_bytes])
        del self._held[: self._segment_bytes]
        self._n_segments += 1
        return Segment(self._id, self._n_segments - 1, content)
