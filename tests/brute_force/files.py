"""Reference implementations of the jobs that read archives and remote files."""

import hashlib
import json
import re
import zlib
from collections import Counter
from datetime import date, datetime

import zstandard

from tests.brute_force import basics as b
from tests.brute_force.sending import resolve_proxy_route


def usable(r):
    if not b.valid(r.url) or r.byte_offset is None or r.byte_length is None:
        return False
    return (
        r.byte_offset >= 0
        and r.byte_length >= 1
        and r.byte_offset + r.byte_length < 2**63
    )


def _range(offset, length):
    if offset is None or length is None or not -(2**63) <= offset + length - 1 < 2**63:
        return None
    return f"bytes={offset}-{offset + length - 1}"


def _fetch_range(tables, r):
    """Simulate a range request and return (status, data); data is None unless the status is 206."""
    archive = tables.by_key("archives").get(r.url)
    if not usable(r):
        return None, None
    if archive is None:
        return 404, None
    if not archive.honors_ranges:
        return 200, None
    if r.byte_offset >= len(archive.content):
        return 416, None
    return 206, archive.content[r.byte_offset : r.byte_offset + r.byte_length]


def byte_range_headers(tables):
    for r in tables.rows("range_index"):
        range_value = _range(r.byte_offset, r.byte_length)
        yield r.record_id, range_value, range_value and (range_value,)


def merge_adjacent_ranges(tables):
    for url, rows in b.group(
        filter(usable, tables.rows("range_index")), lambda r: r.url
    ):
        merged = []
        for first, last in sorted(
            (r.byte_offset, r.byte_offset + r.byte_length - 1) for r in rows
        ):
            if merged and first <= merged[-1][1] + 1:
                merged[-1] = merged[-1][0], max(merged[-1][1], last), merged[-1][2] + 1
            else:
                merged.append((first, last, 1))
        yield from (
            (url, first, last, f"bytes={first}-{last}", n) for first, last, n in merged
        )


def read_archive_ranges(tables):
    results = {
        None: "rejected",
        200: "range_ignored",
        404: "missing",
        416: "out_of_range",
    }
    for r in tables.rows("range_index"):
        status, data = _fetch_range(tables, r)
        range_value = status and _range(r.byte_offset, r.byte_length)
        if status == 206:
            record = b.payload(data)
            content = len(record), b.md5(record), b.text(record)
            yield r.record_id, range_value, "read", 206, b.decompress(
                data
            ) is not None, *content
        else:
            yield r.record_id, range_value, results[
                status
            ], status, None, None, None, None


def read_merged_ranges(tables):
    for record_id, _, result, _, was_decompressed, size, md5, _ in read_archive_ranges(
        tables
    ):
        if result != "rejected":
            yield record_id, result, was_decompressed, size, md5


def parse_archive_records(tables):
    for r in tables.rows("range_index"):
        status, data = _fetch_range(tables, r)
        blocks = b.payload(data).split(b"\r\n\r\n", 2)
        if status != 206 or len(blocks) < 3 or not blocks[0].startswith(b"WARC/"):
            continue
        http_head = b.text(blocks[1]) or ""
        is_response = b"WARC-Type: response" in blocks[0].split(b"\r\n")
        if is_response and re.match(r"HTTP/1\.1 [0-9]{3}", http_head):
            headers = [
                line.split(":", 1)
                for line in http_head.split("\r\n")[1:]
                if ":" in line
            ]
            content_types = [""] + [
                v.strip(b.WHITESPACE)
                for k, v in headers
                if b.lower(k) == "content-type"
            ]
            body = blocks[2].removesuffix(b"\r\n\r\n")
            metadata = int(http_head[9:12]), len(headers), content_types[-1] or None
            yield r.record_id, *metadata, len(body), b.md5(body)


def extract_latest_captures(tables):
    index = [
        r for r in tables.rows("range_index") if usable(r) and r.page_url is not None
    ]
    for page_url, rows in b.group(index, lambda r: r.page_url):
        r = max(
            rows,
            key=lambda r: (r.captured_at is not None, r.captured_at or 0, r.record_id),
        )
        status, data = _fetch_range(tables, r)
        content = (
            (len(b.payload(data)), b.md5(b.payload(data)))
            if status == 206
            else (None, None)
        )
        yield page_url, r.record_id, r.captured_at, len(rows), status, *content


def verify_archive_digests(tables):
    def classify_record(r):
        status, data = _fetch_range(tables, r)
        if status != 206:
            return 1 if status else 0
        if r.digest is None:
            return 2
        return (
            3 if b.lower(r.digest) == hashlib.sha1(b.payload(data)).hexdigest() else 4
        )

    for url, rows in b.group(tables.rows("range_index"), lambda r: r.url):
        counts = Counter(map(classify_record, rows))
        yield url, len(rows), *(counts[category] for category in range(5))


def download_in_ranges(tables):
    for url in {r.url for r in tables.rows("range_index") if b.valid(r.url)}:
        archive = tables.by_key("archives").get(url)
        if archive is None:
            yield url, 404, None, None, None
        else:
            size = len(archive.content)
            n_chunks = (size + 1023) // 1024 if archive.honors_ranges else min(size, 1)
            yield url, 200, n_chunks, size, b.md5(archive.content)


def load_remote_csv(tables):
    pattern = re.compile(
        r"([0-9]{4})-([0-9]{2})-([0-9]{2}),([^,]*),(-?[0-9]+(?:\.[0-9]+)?)?"
    )
    for seed in tables.rows("start_urls"):
        response = tables.send(seed.url, follow=True)
        if seed.kind != "csv" or response.status != 200:
            continue
        for line_number, line in enumerate(
            (b.text(response.payload) or "").split("\n")[1:], 2
        ):
            match = pattern.fullmatch(line.removesuffix("\r"))
            try:
                day = date(*map(int, match.group(1, 2, 3)))
            except (AttributeError, ValueError):
                continue
            yield seed.start_id, line_number, day, match[4] or None, match[5] and float(
                match[5]
            )


def _compressed_member_length(data):
    """Return the first member's length, decompressing byte by byte until EOF or a trailer error."""
    if b.detect_codec(data) == "none":
        return len(data)
    zstd = zstandard.ZstdDecompressor()
    decompressor = (
        zlib.decompressobj(31)
        if b.detect_codec(data) == "gzip"
        else zstd.decompressobj()
    )
    remaining_by_error = {
        "incorrect data check": 4,
        "incorrect length check": 0,
        "checksum": 0,
    }
    for length in range(1, len(data) + 1):
        try:
            decompressor.decompress(data[length - 1 : length])
        except (zlib.error, zstandard.ZstdError) as error:
            ends = [
                length + n
                for message, n in remaining_by_error.items()
                if message in str(error)
            ]
            return min([*ends, len(data)])
        if decompressor.eof:
            break
    return length


def index_archives(tables):
    for archive in tables.rows("archives"):
        offset = 0
        while remaining := archive.content[offset:]:
            length = _compressed_member_length(remaining)
            record = b.decompress(remaining[:length])
            warc_header, separator, _ = (record or b"").partition(b"\r\n\r\n")
            lines = warc_header.split(b"\r\n") if separator else []
            warc_fields = [
                next(
                    (
                        b.text(line[len(name) :])
                        for line in lines
                        if line.startswith(name)
                    ),
                    None,
                )
                for name in (b"WARC-Type: ", b"WARC-Target-URI: ", b"WARC-Date: ")
            ]
            digest = None if record is None else hashlib.sha1(record).hexdigest()
            yield archive.url, offset, length, record is not None, digest, *warc_fields
            offset += length


def recover_dead_pages(tables):
    ok_captures = {
        row[0]: row[3:] for row in parse_archive_records(tables) if row[1] == 200
    }
    index = dict(
        b.group(filter(usable, tables.rows("range_index")), lambda r: r.page_url)
    )
    for url in {r.full_url.split("#")[0] for r in tables.requests(["GET"], True)}:
        response = tables.send(url, follow=True)
        captures = index.get(url, [])
        if (
            response.outcome == "failed"
            or response.status in (404, 410)
            or (response.status or 0) >= 500
        ):
            latest_capture = (None,) * 5
            for r in sorted(
                captures, key=lambda r: (r.captured_at or datetime.min, r.record_id)
            ):
                if r.record_id in ok_captures:
                    latest_capture = (
                        r.record_id,
                        r.captured_at,
                        *ok_captures[r.record_id],
                    )
            yield url, response.status, len(captures), *latest_capture


def download_payloads(tables):
    """Return payloads by URL for the start URLs and GET requests that respond with 200."""
    urls = [r.url for r in tables.rows("start_urls")] + [
        r.full_url for r in tables.requests(("GET",))
    ]
    urls = {url.split("#")[0] for url in filter(b.valid, urls)}
    responses = {url: tables.send(url, follow=True) for url in urls}
    return {
        url: response.payload
        for url, response in responses.items()
        if response.status == 200
    }


def iter_lines(data):
    for line_number, line in enumerate(re.finditer(rb"[^\n]*\n|[^\n]+", data), 1):
        yield line_number, line.start(), len(line[0]), b.text(
            re.sub(rb"\r?\n\Z", b"", line[0])
        )


def load_remote_lines(tables):
    for url, data in download_payloads(tables).items():
        file_metadata = len(data), b.md5(data)
        yield from ((url, *line, *file_metadata) for line in iter_lines(data))


def extract_json_leaves(data):
    """Recursively extract JSON leaves, decoding individual values with the standard library."""
    if b.parse_json(data) is b.INVALID_JSON:
        return []
    text = data.decode()
    leaves = []
    raw_decode = json.JSONDecoder().raw_decode
    type_names = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }

    def replace_lone_surrogates(string):
        return string.encode("utf-16", "surrogatepass").decode("utf-16", "replace")

    def skip_separators(pos):
        return re.compile(r"[\s,:]*").match(text, pos).end()

    def visit(start, path):
        value, end = raw_decode(text, start)
        if not value or not isinstance(value, (list, dict)):
            decoded = replace_lone_surrogates(value) if isinstance(value, str) else None
            leaves.append(
                (path, type_names.get(type(value), "number"), text[start:end], decoded)
            )
            return end
        pos, key = skip_separators(start + 1), -1
        while pos < end - 1:
            key, pos = (
                raw_decode(text, pos) if isinstance(value, dict) else (key + 1, pos)
            )
            segment = (
                replace_lone_surrogates(str(key)).replace("~", "~0").replace("/", "~1")
            )
            pos = skip_separators(visit(skip_separators(pos), f"{path}/{segment}"))
        return end

    visit(skip_separators(0), "")
    return [(leaf_number, *leaf) for leaf_number, leaf in enumerate(leaves, 1)]


def flatten_json_answers(tables):
    return [
        (url, *leaf)
        for url, data in download_payloads(tables).items()
        for leaf in extract_json_leaves(data)
    ]


def repack_archives(tables):
    for r in tables.rows("range_index"):
        record = b.decompress(_fetch_range(tables, r)[1] or b"")
        digest = record is not None and hashlib.sha1(record).hexdigest()
        if digest and (r.digest is None or b.lower(r.digest) == digest):
            yield r.record_id, r.page_url, r.captured_at, digest


def measure_content_drift(tables):
    captures = {
        row[0]: (row[1], row[3], row[5]) for row in parse_archive_records(tables)
    }
    for page_url, record_id, *_ in extract_latest_captures(tables):
        if not b.valid(page_url):
            continue
        archived = live = None, None, None
        if (
            resolve_proxy_route(tables, tables.by_key("range_index")[record_id].url)[2]
            is not None
        ):
            archived = captures.get(record_id, archived)
        _, host, port, _ = resolve_proxy_route(tables, page_url)
        if (
            port is not None
            and (response := tables.send(page_url, follow=True)).answered
        ):
            live = response.status, b.header(response, "Content-Type"), response.md5
        outcomes = {
            "no_baseline": archived[0] != 200,
            "gone": live[0] in (404, 410),
            "unavailable": live[0] != 200,
            "same": archived[2] == live[2],
            "drifted": True,
        }
        yield page_url, record_id, host, *archived, *live, next(
            filter(outcomes.get, outcomes)
        )
