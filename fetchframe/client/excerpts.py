"""Build compact excerpts from streamed payloads that are too large to hold in memory."""

from __future__ import annotations

import codecs
import hashlib
import re
from collections import deque
from collections.abc import Iterable, Iterator, Sequence

_LINK_PREFIX = b'<a href="'
_LINK = re.compile(_LINK_PREFIX + rb'[^"]*+("?)')
_PREFIX_BYTES = 8
_INVALID_UTF8_BYTE = b"\xff"


def validate_utf8_chunks(pieces: Iterable[bytes]) -> Iterator[bytes]:
    """Yield each chunk, raising ``UnicodeError`` on invalid UTF-8. Characters may span chunks."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    for chunk in pieces:
        decoder.decode(chunk)
        yield chunk
    decoder.decode(b"", final=True)


def is_utf8(pieces: Iterable[bytes]) -> bool:
    """Return whether the stream is valid UTF-8, stopping at the first invalid chunk."""
    try:
        deque(validate_utf8_chunks(pieces), maxlen=0)
    except UnicodeError:
        return False
    return True


def only_links(pieces: Iterable[bytes]) -> bytes:
    """Reduce a page to its links, in order. The result is valid UTF-8 if and only if the page is."""
    links, remainder = [], b""
    try:
        for chunk in validate_utf8_chunks(pieces):
            buffer = remainder + chunk
            resume_offset = max(len(buffer) - len(_LINK_PREFIX) + 1, 0)
            for match in _LINK.finditer(buffer):
                resume_offset = (
                    max(resume_offset, match.end()) if match[1] else match.start()
                )
                links += [match[0]] if match[1] else []
            remainder = buffer[resume_offset:]
    except UnicodeError:
        return _INVALID_UTF8_BYTE
    return b"".join(links)


def only_markers(markers: Sequence[bytes], pieces: Iterable[bytes]) -> bytes:
    """Reduce a payload to its prefix and the ASCII markers found, preserving UTF-8 validity."""
    prefix, found_markers, max_marker_len = b"", set(), max(map(len, markers))

    def scan_chunks() -> Iterator[bytes]:
        nonlocal prefix
        overlap = b""
        for chunk in pieces:
            prefix, buffer = (prefix + chunk[:_PREFIX_BYTES])[
                :_PREFIX_BYTES
            ], overlap + chunk
            found_markers.update(marker for marker in markers if marker in buffer)
            overlap = buffer[-max_marker_len:]
            yield chunk

    is_text = is_utf8(stream := scan_chunks())
    deque(stream, maxlen=0)
    if len(prefix) < _PREFIX_BYTES:
        return prefix
    excerpt_prefix = (
        prefix.decode(errors="ignore").encode()
        if is_text
        else prefix + _INVALID_UTF8_BYTE
    )
    return b" ".join([excerpt_prefix, *sorted(found_markers)])


def only_digest(algorithm: str, pieces: Iterable[bytes]) -> bytes:
    """Return the hex digest of the stream."""
    digest = hashlib.new(algorithm, usedforsecurity=False)
    for chunk in pieces:
        digest.update(chunk)
    return digest.hexdigest().encode()
