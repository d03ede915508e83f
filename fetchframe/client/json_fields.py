"""Parse the top-level fields of a JSON object of any size or depth into comparable values."""

from __future__ import annotations

import hashlib
import json
import re
from decimal import Decimal
from typing import NamedTuple

_TOKEN = re.compile(r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[\[\]{}]|[\w.+-]+')
_NUMBER = re.compile(r"(-?)(\d+)\.?(\d*)[eE]?(.*)")


class JsonValue(NamedTuple):
    """A JSON value's source text and the digest of its canonical form."""

    text: str | None
    digest: bytes


def parse_object_fields(text: str) -> dict[str, JsonValue]:
    """Parse the fields of text known to be a JSON object. Duplicate keys keep the last value."""
    fields, name, start = {}, None, 0
    # One entry per unclosed array or object, holding the digests of its items so far.
    digest_stack: list[list[bytes]] = []
    for match in _TOKEN.finditer(text, text.index("{") + 1, text.rindex("}")):
        token = match[0]
        if name is None:
            name = json.loads(token)
            continue
        if not digest_stack:
            start = match.start()
        if token in ("[", "{"):
            digest_stack.append([])
            continue
        canonical = (
            _encode_container(token, digest_stack.pop())
            if token in ("]", "}")
            else _canonicalize_scalar(token)
        )
        digest = hashlib.sha256(canonical).digest()
        if digest_stack:
            digest_stack[-1].append(digest)
        else:
            fields[name], name = JsonValue(text[start : match.end()], digest), None
    return fields


def _encode_container(bracket: str, items: list[bytes]) -> bytes:
    if bracket == "}":
        items = sorted(map(b"".join, dict(zip(items[::2], items[1::2])).items()))
    return bracket.encode() + b"".join(items)


def _canonicalize_scalar(token: str) -> bytes:
    """Return the canonical encoding of a scalar. Numbers keep their full precision."""
    if token.startswith('"'):
        return json.dumps(json.loads(token)).encode()
    if not (match := _NUMBER.fullmatch(token)):
        return token.encode()
    sign, integer_part, fraction, exponent = match.groups()
    digits = (integer_part + fraction).rstrip("0")
    # Use Decimal and hex formatting to avoid the digit limit on ``int``/``str`` conversion.
    scale = int(Decimal(exponent or 0)) + len(integer_part) - len(digits)
    return f"{sign}{digits.lstrip('0')}*{scale:x}".encode() if digits else b"0"
