"""Message types exchanged between a task and its connection."""

from __future__ import annotations

import re
from typing import NamedTuple, Protocol

from fetchframe.client.compression import OversizedPayload, decompress_body
from fetchframe.protocol import MAX_BODY_BYTES, URL_ORIGIN, URL_PARTS

Pairs = tuple[tuple[str, str], ...]


class TransportError(Exception):
    """No response was received. The message is written to tables, so it omits request data."""


class Proxy(NamedTuple):
    """A proxy endpoint. ``port`` is None if the port in its rule could not be parsed."""

    host: str
    port: int | None
    credential_name: str | None = None

    @classmethod
    def of(cls, route: dict | None) -> Proxy | None:
        """Build a proxy from the ``proxy_host``, ``proxy_port`` and ``credential_name`` columns."""
        if not route or route.get("proxy_host") is None:
            return None
        return cls(route["proxy_host"], route["proxy_port"], route["credential_name"])


class Request(NamedTuple):
    """A single request attempt. With ``partial_only``, the body is needed only for status 206."""

    verb: str
    url: str | None
    headers: Pairs = ()
    body: bytes = b""
    attempt: int = 1
    proxy: Proxy | None = None
    partial_only: bool = False


class Reply(NamedTuple):
    """A raw HTTP response as received over the wire."""

    status: int
    raw_headers: Pairs = ()
    body: bytes = b""

    def values(self, name: str) -> list[str]:
        """Return all values of the named header (case-insensitive)."""
        return get_values_by_name(self.raw_headers, name)

    def header(self, name: str) -> str | None:
        """Return the last value of the named header (case-insensitive)."""
        return next(reversed(self.values(name)), None)

    def payload(self, max_bytes: int = MAX_BODY_BYTES) -> bytes | None:
        """Return the body, decompressed if possible, or None if it expands past ``max_bytes``."""
        decompressed = decompress_body(self.body, max_bytes)
        if isinstance(decompressed, OversizedPayload):
            return None
        return self.body if decompressed is None else decompressed


class Connection(Protocol):
    """Sends single request attempts. Opened once per task and called from multiple threads.

    Downloading files of arbitrary size also requires a ``stream`` method; see ``SocketConnection``.
    """

    def send(self, request: Request) -> Reply:
        """Return the response regardless of status; raise ``TransportError`` if none arrives."""

    def close(self) -> None:
        """Release the connection's resources."""


def header_name_matches(name: str, *candidates: str) -> bool:
    """Return whether a header name matches any of the ASCII ``candidates`` (case-insensitive)."""
    return name.isascii() and name.lower() in map(str.lower, candidates)


def get_values_by_name(pairs: Pairs, name: str) -> list[str]:
    """Return the values of all pairs with the given name (case-insensitive)."""
    return [
        value
        for key, value in pairs
        if len(key) == len(name) and header_name_matches(key, name)
    ]


def get_origin(url: str | None) -> str | None:
    """Return the text before the first ``/`` after ``://``, or None for an invalid URL."""
    match = re.match(URL_ORIGIN, url or "")
    return match and match[0]


def resolve_reference(base: str, reference: str) -> str:
    """Resolve a URL reference per RFC 3986, dropping the fragment.

    ``urljoin`` is avoided because it would also normalize the result.
    """
    base_scheme, base_authority, base_path, base_query = re.match(
        URL_PARTS, base
    ).groups("")
    scheme, authority, path, query = re.match(URL_PARTS, reference).groups("")
    if not scheme and not authority:
        if not path:
            return base_scheme + base_authority + base_path + (query or base_query)
        authority = base_authority
        if not path.startswith("/"):
            base_dir = base_path[: base_path.rfind("/") + 1]
            path = (base_dir or ("/" if authority else "")) + path

    path = re.sub(r"/\.\.?\Z", r"\g<0>/", re.sub(r"\A(?:\.\.?(?:/|\Z))+", "", path))
    resolved_segments: list[str] = []
    for segment in re.findall("/[^/]*|[^/]+", path):
        if segment == "/..":
            del resolved_segments[-1:]
        elif segment != "/.":
            resolved_segments.append(segment)
    return (scheme or base_scheme) + authority + "".join(resolved_segments) + query
