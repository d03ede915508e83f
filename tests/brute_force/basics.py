"""Reference helpers for handling individual URLs, headers, bodies and requests."""

import hashlib
import json
import re
import zlib
from collections import defaultdict
from datetime import timedelta
from functools import cache
from types import SimpleNamespace

import pyarrow.parquet as pq
import zstandard

WHITESPACE = " \t\n\r\x0b\x0c"
READ_METHODS = ("GET", "HEAD")
WRITE_METHODS = ("POST", "PUT", "PATCH", "DELETE")
REDIRECT_STATUSES = (301, 302, 303, 307, 308)
MS = timedelta(milliseconds=1)


class Tables:
    """Load the Parquet tables in a directory as lists of rows."""

    def __init__(self, folder):
        self.folder = str(folder)

    @cache
    def raw(self, name):
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        return [SimpleNamespace(**row) for row in table.to_pylist()]

    @cache
    def by_key(self, name):
        """Index a table by its first column, keeping the last row for each key."""
        return {next(iter(vars(row).values())): row for row in self.raw(name)}

    def rows(self, name):
        return list(self.by_key(name).values())

    def requests(self, methods=READ_METHODS + WRITE_METHODS, only_valid=False):
        rows = self.rows("requests")
        for row in rows:
            row.verb, row.full_url = verb(row.method), full_url(
                row.url, to_pairs(row.params)
            )
        return [
            row
            for row in rows
            if row.verb in methods and (valid(row.url) or not only_valid)
        ]

    def log(self):
        """Return the deduplicated response log, oldest first."""
        return sorted(
            self.rows("raw_responses"),
            key=lambda row: (row.fetched_at, row.response_id),
        )

    def stored_copies(self):
        return {
            row.url: row
            for row in self.log()
            if row.method == "GET" and row.status == 200
        }

    def send(self, url, method="GET", attempt=1, follow=False):
        """Simulate a single request attempt using the recorded responses."""
        if not valid(url):
            return _make_response("invalid_url")
        for _ in range(21):
            row = self.by_key("replies").get(url.split("#")[0]) if valid(url) else None
            if row is None or row.status is None or (row.delay_ms or 0) > 30_000:
                break
            if attempt <= (row.failed_tries or 0):
                break
            response = _make_response(
                "answered", row, b"" if method == "HEAD" else payload(row.body)
            )
            url = get_redirect_target(url, response) if follow else None
            if url is None:
                return response
        return _make_response("failed")

    def wire_bytes(self, url):
        """Return the size of a recorded response body before decompression."""
        return len(self.by_key("replies")[url.split("#")[0]].body or b"")


def _make_response(outcome, row=None, data=None):
    return SimpleNamespace(
        outcome=outcome,
        answered=row is not None,
        status=row and row.status,
        raw_headers=row and row.raw_headers,
        payload=data,
        size=None if data is None else len(data),
        md5=md5(data),
    )


def group(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def lower(value):
    return value.encode().lower().decode()


def upper(value):
    return value.encode().upper().decode()


def md5(data):
    return None if data is None else hashlib.md5(data).hexdigest()


def verb(method):
    name = upper(method or "")
    return name if name in READ_METHODS + WRITE_METHODS else "GET"


def valid(url):
    return url is not None and "://" in url


def origin(url):
    if not valid(url):
        return None
    path_start = url.find("/", url.index("://") + 3)
    return url if path_start < 0 else url[:path_start]


def is_failure(status):
    return status is None or status == 429 or status >= 500


def is_success(status):
    return status is not None and 200 <= status <= 299


def to_pairs(value):
    """Convert a list of pairs, a map or a struct to (name, text) tuples, dropping nulls."""
    if isinstance(value, dict):
        value = value.items()
    entries = [
        tuple(item.values()) if isinstance(item, dict) else item for item in value or ()
    ]
    return [
        (entry[0], json.dumps(entry[1]) if isinstance(entry[1], int) else entry[1])
        for entry in entries
        if entry is not None and None not in entry
    ]


def encode(value):
    unreserved = re.compile("[A-Za-z0-9._~-]")
    return "".join(
        chr(b) if unreserved.match(chr(b)) else f"%{b:02X}" for b in value.encode()
    )


def full_url(url, params):
    for name, value in params if url is not None else ():
        url += ("&" if "?" in url else "?") + encode(name) + "=" + encode(value)
    return url


def resolve_url(base, reference):
    """Resolve a URL reference against a base URL, following RFC 3986 section 5.2."""
    url_pattern = re.compile(r"(?s)(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?")
    base_scheme, base_host, base_path, base_query = url_pattern.match(base).group(
        2, 4, 5, 7
    )
    scheme, host, path, query = url_pattern.match(reference).group(2, 4, 5, 7)
    if scheme is not None:
        path = _remove_dot_segments(path)
    elif host is not None:
        scheme = base_scheme
        path = _remove_dot_segments(path)
    else:
        scheme, host = base_scheme, base_host
        if path == "":
            path = base_path
            query = base_query if query is None else query
        elif path.startswith("/"):
            path = _remove_dot_segments(path)
        elif base_host is not None and base_path == "":
            path = _remove_dot_segments("/" + path)
        else:
            path = _remove_dot_segments(base_path[: base_path.rfind("/") + 1] + path)
    prefix = ("" if scheme is None else scheme + ":") + (
        "" if host is None else "//" + host
    )
    return prefix + path + ("" if query is None else "?" + query)


def _remove_dot_segments(path):
    output = ""
    while path:
        if path.startswith(("../", "./")):
            path = path.split("/", 1)[1]
        elif path.startswith("/./") or path == "/.":
            path = "/" + path[3:]
        elif path.startswith("/../") or path == "/..":
            path = "/" + path[4:]
            output = output[: max(output.rfind("/"), 0)]
        elif path in (".", ".."):
            path = ""
        else:
            end = path.find("/", 1)
            end = len(path) if end < 0 else end
            path, output = path[end:], output + path[:end]
    return output


def extract_links(url, html):
    targets = (resolve_url(url, href) for href in re.findall('<a href="([^"]*)"', html))
    return [target for target in targets if target.startswith(("http://", "https://"))]


def values(row, name):
    return [
        value for key, value in to_pairs(row.raw_headers) if lower(key) == lower(name)
    ]


def header(row, name):
    header_values = values(row, name)
    return header_values[-1] if header_values else None


def content_type(row):
    return header(row, "Content-Type") or None


def media_type(row):
    return lower((content_type(row) or "").split(";")[0].strip(WHITESPACE)) or None


def parse_leading_integer(value, bits):
    match = re.match("[+-]?[0-9]+", value.lstrip(WHITESPACE))
    bound = 2 ** (bits - 1)
    return int(match[0]) if match and -bound <= int(match[0]) < bound else None


def get_content_length(row):
    lengths = [
        parse_leading_integer(value, 64) for value in values(row, "Content-Length")
    ]
    lengths = [length for length in lengths if length is not None]
    return lengths[-1] if lengths and lengths[-1] >= 0 else None


def count_headers(row):
    return len({lower(name) for name, _ in to_pairs(row.raw_headers)} - {"set-cookie"})


def normalize_header_name(name):
    previous = "-" + name
    return "".join(
        upper(char) if previous[i] == "-" else lower(char)
        for i, char in enumerate(name)
    )


def get_redirect_target(url, response, statuses=REDIRECT_STATUSES):
    location = header(response, "Location")
    return (
        resolve_url(url, location) if response.status in statuses and location else None
    )


def cookies(row):
    return [parse_cookie(line) for line in values(row, "Set-Cookie")]


def parse_cookie(line):
    cookie = SimpleNamespace(
        name="", value="", expires=None, max_age=None, path=None, domain=None
    )
    cookie.secure, cookie.httponly, cookie.samesite = False, False, None
    parts = [part for part in line.split(";") if part.strip(WHITESPACE)]
    for index, part in enumerate(parts):
        name, _, value = (token.strip(WHITESPACE) for token in part.partition("="))
        if index == 0:
            cookie.name, cookie.value = name, value
        elif lower(name) in ("expires", "path", "domain", "samesite"):
            setattr(cookie, lower(name), value or None)
        elif lower(name) in ("secure", "httponly"):
            setattr(cookie, lower(name), True)
        elif lower(name) == "max-age" and parse_leading_integer(value, 32) is not None:
            cookie.max_age = parse_leading_integer(value, 32)
    return cookie


def detect_codec(body):
    if body.startswith(b"\x1f\x8b\x08"):
        return "gzip"
    return "zstd" if body.startswith(b"\x28\xb5\x2f\xfd") else "none"


def decompress(body):
    """Decompress a gzip or zstd body; return None if it is uncompressed, corrupt or too large."""
    codec = detect_codec(body)
    remaining = body
    output = b""
    if codec == "none":
        return None
    try:
        while remaining:
            zstd = zstandard.ZstdDecompressor()
            decompressor = (
                zlib.decompressobj(31) if codec == "gzip" else zstd.decompressobj()
            )
            output += decompressor.decompress(remaining)
            if not decompressor.eof:
                return None
            remaining = decompressor.unused_data
        content_size = (
            zstandard.frame_content_size(body) if codec == "zstd" else len(output)
        )
    except (zlib.error, zstandard.ZstdError):
        return None
    return (
        output
        if len(output) <= (content_size if content_size >= 0 else 10 * len(body))
        else None
    )


def payload(body):
    decompressed = decompress(body or b"")
    return (body or b"") if decompressed is None else decompressed


def text(data):
    try:
        return None if data is None else data.decode()
    except UnicodeDecodeError:
        return None


INVALID_JSON = object()


def parse_json(data):
    try:
        return json.loads(text(data), parse_constant=int)
    except (TypeError, ValueError):
        return INVALID_JSON


def field(document, value_type, *path):
    """Return the value at ``path`` if it is a ``value_type``; ``float`` also accepts integers."""
    for segment in path:
        if isinstance(segment, int):
            document = (
                document[segment] if isinstance(document, list) and document else None
            )
        else:
            document = document.get(segment) if isinstance(document, dict) else None
    if value_type is float and type(document) is int:
        return float(document)
    if type(document) is not value_type or (
        value_type is int and not -(2**63) <= document < 2**63
    ):
        return None
    # UTF-8 cannot encode an unpaired surrogate, so a string column stores "?" instead.
    return document.encode(errors="replace").decode() if value_type is str else document
