"""Request building and response parsing for the SQL functions ``http_get``, ``http_post``, etc.

These functions accept either a struct or a map for the same argument, which in Spark SQL requires
a Python UDF. The column expressions in ``fetchframe.functions`` are therefore reimplemented here
for single values; tests verify that the two implementations match.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Callable
from typing import Any
from urllib.parse import quote, urlencode

from fetchframe import protocol
from fetchframe.client.messages import (
    Pairs,
    Reply,
    Request,
    header_name_matches,
    get_values_by_name,
)

_LABEL_ESCAPES = {ord("\r"): "%0D", ord("\n"): "%0A"}
_QUOTED_ESCAPES = _LABEL_ESCAPES | {ord('"'): "%22"}


def _make_bodyless_builder(verb: str) -> Callable[..., Request]:
    def build(url, headers=None, params=None) -> Request:
        return Request(verb, _append_query_params(url, params), _to_pairs(headers))

    return build


def _make_body_builder(verb: str) -> Callable[..., Request]:
    def build(url, headers=None, params=None, body=None, content_type=None) -> Request:
        header_pairs = _to_pairs(headers)
        media_type = (
            content_type
            or [
                *get_values_by_name(header_pairs, "Content-Type"),
                protocol.BINARY_TYPE,
            ][0]
        )
        header_pairs = tuple(
            pair
            for pair in header_pairs
            if not header_name_matches(pair[0], "Content-Type")
        )
        return Request(
            verb,
            _append_query_params(url, params),
            (*header_pairs, ("Content-Type", media_type)),
            _bytes(body),
        )

    return build


def _build_form_request(url, params=None, headers=None) -> Request:
    return _make_body_builder("POST")(
        url, headers, None, _encode_form(params), protocol.FORM_TYPE
    )


def _build_multipart_request(url, files=None, fields=None, headers=None) -> Request:
    parts = [
        {name.lower(): value for name, value in as_dict(file).items()}
        for file in files or ()
        if file is not None
    ]
    parts = [part for part in parts if part.get("name") and part.get("content")]
    parts += [{"name": name, "content": value} for name, value in _to_pairs(fields)]
    digests = "".join(
        hashlib.sha256(_bytes(part["content"])).hexdigest() for part in parts
    )
    boundary = hashlib.sha256(digests.encode()).hexdigest()
    body = (
        b"".join(_encode_part(part, boundary) for part in parts)
        + f"--{boundary}--\r\n".encode()
    )
    return _make_body_builder("POST")(
        url, headers, None, body, protocol.MULTIPART_TYPE + boundary
    )


# Maps each SQL function name to the builder that turns its arguments into a request.
REQUEST_BUILDERS: dict[str, Callable[..., Request]] = {
    "http_get": _make_bodyless_builder("GET"),
    "http_head": _make_bodyless_builder("HEAD"),
    "http_delete": _make_bodyless_builder("DELETE"),
    "http_post": _make_body_builder("POST"),
    "http_put": _make_body_builder("PUT"),
    "http_patch": _make_body_builder("PATCH"),
    "http_post_form": _build_form_request,
    "http_post_multipart": _build_multipart_request,
}


def to_response_row(reply: Reply) -> tuple:
    """Convert an already decompressed reply to the six fields of ``schemas.RESPONSE_SCHEMA``."""
    content_length = _parse_last_integer(reply.values("Content-Length"), bits=64)
    headers = {
        b"-".join(
            word.capitalize() for word in name.encode().split(b"-")
        ).decode(): value
        for name, value in reply.raw_headers
    }
    headers.pop("Set-Cookie", None)
    return (
        reply.status,
        headers.get("Content-Type") or None,
        content_length if content_length is not None and content_length >= 0 else None,
        headers,
        [parse_cookie(set_cookie) for set_cookie in reply.values("Set-Cookie")],
        reply.body,
    )


def parse_cookie(set_cookie: str) -> tuple:
    """Parse a Set-Cookie value into the fields of ``schemas.COOKIE_TYPE``."""
    pairs = [
        tuple(token.strip(string.whitespace) for token in segment.partition("=")[::2])
        for segment in set_cookie.split(";")
        if segment.strip(string.whitespace)
    ]
    (name, value), *attributes = pairs or [("", "")]
    attributes_by_name = {
        key.lower(): text for key, text in attributes if key.isascii()
    }
    return (
        name,
        value,
        attributes_by_name.get("expires") or None,
        _parse_last_integer(get_values_by_name(attributes, "Max-Age"), bits=32),
        attributes_by_name.get("path") or None,
        attributes_by_name.get("domain") or None,
        "secure" in attributes_by_name,
        "httponly" in attributes_by_name,
        attributes_by_name.get("samesite") or None,
    )


def _parse_last_integer(values: list[str], bits: int) -> int | None:
    """Return the last leading integer among ``values`` that fits a signed ``bits``-bit type."""
    bound = 2 ** (bits - 1)
    for value in reversed(values):
        match = re.match(r"\s*([+-]?)0*(\d{1,19})(?!\d)", value, re.ASCII)
        if match and -bound <= (number := int(match[1] + match[2])) < bound:
            return number
    return None


def _to_pairs(value: Any) -> Pairs:
    """Convert a struct, map or list of two-field structs to string pairs, skipping nulls."""
    value = as_dict(value)
    if not isinstance(value, (dict, list, type(None))):
        raise TypeError(
            "headers, params and fields must be a struct, a map or an array of pairs"
        )
    entries = value.items() if isinstance(value, dict) else filter(None, value or ())
    pairs = (
        tuple(entry.values() if isinstance(entry, dict) else entry) for entry in entries
    )
    return tuple(
        (_to_text(name), _to_text(item))
        for name, item in pairs
        if None not in (name, item)
    )


def as_dict(value: Any) -> Any:
    """Convert a struct passed as a Row to a dict; return dicts and other values unchanged."""
    return value.asDict() if hasattr(value, "asDict") else value


def _to_text(value: Any) -> str:
    if isinstance(value, (bytes, bytearray)):
        return value.decode(errors="replace")
    return str(value).lower() if isinstance(value, bool) else str(value)


def _bytes(value: str | bytes | None) -> bytes:
    return value.encode() if isinstance(value, str) else bytes(value or b"")


def _encode_form(params: Any) -> str:
    return urlencode(_to_pairs(params), quote_via=quote)


def _append_query_params(url: str | None, params: Any) -> str | None:
    query = _encode_form(params)
    if url is None or not query:
        return url
    return url + ("&" if "?" in url else "?") + query


def _encode_part(part: dict, boundary: str) -> bytes:
    header = f"--{boundary}\r\nContent-Disposition: form-data"
    header += f'; name="{part["name"].translate(_QUOTED_ESCAPES)}"'
    if part.get("filename"):
        header += f'; filename="{part["filename"].translate(_QUOTED_ESCAPES)}"'
    if part.get("content_type"):
        header += "\r\nContent-Type: " + part["content_type"].translate(_LABEL_ESCAPES)
    return header.encode() + b"\r\n\r\n" + _bytes(part["content"]) + b"\r\n"
