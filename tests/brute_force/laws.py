"""Property checks for estimates, predictions and implementation-defined values.

Each check is named after its job and takes the input ``Tables`` and the job's output rows.
"""

import hashlib
import json
import math
from collections import Counter
from datetime import datetime
from itertools import combinations
from statistics import fmean

from tests.brute_force import basics as b
from tests.brute_force import sending
from tests.brute_force.log import get_changed_fields, parse_json_exact

_TRAIN_CUTOFF = datetime(2025, 3, 13)

# Columns covered only by property checks; the other columns of these jobs are compared exactly.
UNSPECIFIED_COLUMNS = {
    "notify_field_changes": ["old_value", "new_value"],
    "deliver_writes": ["idempotency_key"],
    "post_rows_as_json": ["sent_body", "sent_bytes"],
    "post_rows_in_batches": ["sent_bytes"],
    "upload_files": ["boundary", "sent_body"],
    "repack_archives": ["file_name", "byte_offset", "byte_length", "packed_record"],
    "read_merged_ranges": ["range_value"],
    "stream_deliver": ["stream_batch"],
    "stream_adaptive_throttle": ["stream_batch", "origin_limit", "elapsed_ms"],
    "stream_suppress_repeats": ["passed"],
}


def deliver_writes(tables, rows):
    assert len({row.idempotency_key for row in rows} - {None, ""}) == len(rows)


def post_rows_as_json(tables, rows):
    for row in rows:
        assert json.loads(row.sent_body) == sending.order_as_json(
            tables.by_key("orders")[row[0]]
        )
        assert row.sent_bytes == len(row.sent_body.encode())


def post_rows_in_batches(tables, rows):
    assert all(row.sent_bytes > row.text_bytes for row in rows)


def upload_files(tables, rows):
    def escape_newlines(text):
        return text.replace("\r", "%0D").replace("\n", "%0A")

    for row in rows:
        _, *sections, closing = (b"\r\n" + row.sent_body).split(
            f"\r\n--{row.boundary}".encode()
        )
        parts = sending.parts(tables.by_key("uploads")[row.upload_id])
        assert closing == b"--\r\n" and len(sections) == len(parts)
        for section, (_, name, filename, content_type, content) in zip(sections, parts):
            header_block, body = section.split(b"\r\n\r\n", 1)
            _, disposition, *other_headers = header_block.decode().split("\r\n")
            quoted = [
                escape_newlines(text).replace('"', "%22")
                for text in (name, filename)
                if text
            ]
            assert body == content and row.boundary.encode() not in content
            assert disposition.split('"')[1::2] == quoted
            assert other_headers == (
                ["Content-Type: " + escape_newlines(content_type)]
                if content_type
                else []
            )


def read_merged_ranges(tables, rows):
    for row in rows:
        entry = tables.by_key("range_index")[row.record_id]
        first, last = map(int, row.range_value.removeprefix("bytes=").split("-"))
        assert (
            first <= entry.byte_offset
            and entry.byte_offset + entry.byte_length - 1 <= last
        )


def stream_deliver(tables, rows):
    assert len({row.stream_batch for row in rows} - {None}) >= min(len(rows) // 10, 2)


def stream_adaptive_throttle(tables, rows):
    for origin, origin_rows in b.group(rows, lambda row: row.origin):
        batches = (
            sorted(b.group(origin_rows, lambda row: row.stream_batch)) if origin else []
        )
        for (_, prev_batch), (_, next_batch) in zip(batches, batches[1:]):
            prev_limit = prev_batch[0].origin_limit
            next_limit = next_batch[0].origin_limit
            assert next_limit in (max(prev_limit // 2, 1), min(prev_limit + 4, 32))
            assert next_limit < prev_limit or not any(
                row.status == 429 for row in prev_batch
            )


def stream_suppress_repeats(tables, rows):
    def is_within_window(left, right):
        return abs(left.queued_at - right.queued_at) // b.MS <= 1000

    def get_dedup_key(row):
        return sending.identity(
            row.verb, row.full_url, tables.by_key("requests")[row[0]].headers
        )

    assert all(row.passed is not None for row in rows)
    for _, duplicates in b.group(rows, get_dedup_key):
        passed = [row for row in duplicates if row.passed]
        assert not any(is_within_window(*pair) for pair in combinations(passed, 2))
        assert all(
            any(is_within_window(row, other) for other in passed) for row in duplicates
        )


def approx_distinct_urls(tables, rows):
    with_caller = [r for r in tables.log() if r.caller is not None]
    groups = dict(
        b.group(with_caller, lambda r: ("day", r.caller, r.fetched_at.date()))
    )
    groups |= dict(b.group(with_caller, lambda r: ("caller", r.caller, None)))
    assert Counter(row[:3] for row in rows) == Counter(groups.keys())
    for row in rows:
        exact = len({r.url for r in groups[row[:3]]})
        assert row.last_fetched_at == groups[row[:3]][-1].fetched_at
        assert row.approx_urls >= 1 and abs(row.approx_urls - exact) <= max(
            0.05 * exact, 2
        )


def approx_latency_percentiles(tables, rows):
    with_latency = [
        r for r in tables.log() if b.valid(r.url) and r.elapsed_ms is not None
    ]
    groups = dict(b.group(with_latency, lambda r: b.origin(r.url)))
    assert sorted(row.origin for row in rows) == sorted(groups)
    for origin, n, max_latency, *estimates in rows:
        latencies = sorted(r.elapsed_ms for r in groups[origin])
        assert (n, max_latency, estimates) == (
            len(latencies),
            latencies[-1],
            sorted(estimates),
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = [
                rank for rank, latency in enumerate(latencies, 1) if latency == estimate
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.005 * n + 1


def approx_hot_urls(tables, rows):
    counts = Counter(r.url for r in tables.raw("raw_responses"))
    total = counts.total()
    assert {url for url, n in counts.items() if n >= 0.001 * total} <= {
        row.url for row in rows
    }
    for row in rows:
        assert row.total_rows == total and counts[row.url] >= 0.0005 * total
        assert abs(row.approx_rows - counts[row.url]) <= 0.0005 * total


def approx_unseen_urls(tables, rows):
    seen = {r.url for r in tables.log() if r.status is not None}
    request_counts = Counter(r.full_url for r in tables.requests(only_valid=True))
    assert sorted(row[:2] for row in rows) == sorted(request_counts.items())
    assert all(row.maybe_seen for row in rows if row.full_url in seen)
    false_positive_flags = [row.maybe_seen for row in rows if row.full_url not in seen]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5


def sampled_availability(tables, rows):
    known_urls = {
        r.url for r in tables.log() if b.valid(r.url) and r.method in b.READ_METHODS
    }
    groups = dict(b.group(known_urls, b.origin))
    assert sorted(row.origin for row in rows) == sorted(groups)
    for row in rows:
        urls = groups[row.origin]
        availability = fmean(
            200 <= (tables.send(url, "HEAD").status or 0) <= 399 for url in urls
        )
        assert (row.n_urls, row.n_probed) == (len(urls), min(len(urls), 200))
        assert row.live_share == row.n_live / row.n_probed
        assert abs(row.live_share - availability) <= (0.2 if len(urls) > 200 else 1e-12)


def _split_train_test(
    examples, rows, is_training=lambda r: r.fetched_at < _TRAIN_CUTOFF
):
    """Return the training set and a (result row, logged response) pair for each test example."""
    training = [r for r in examples if is_training(r)]
    test_by_id = {r.response_id: r for r in examples if training and not is_training(r)}
    assert sorted(row.response_id for row in rows) == sorted(test_by_id)
    return training, [(row, test_by_id[row.response_id]) for row in rows]


def predict_failures(tables, rows):
    training, test_pairs = _split_train_test(
        [r for r in tables.log() if b.valid(r.url)], rows
    )
    assert all(
        row.label == b.is_failure(r.status) and 0 <= row.probability <= 1
        for row, r in test_pairs
    )
    if len(rows) >= 500:
        counts = Counter(b.origin(r.url) for r in training)
        failures = Counter(b.origin(r.url) for r in training if b.is_failure(r.status))
        prior = 10 * failures.total() / counts.total()
        baseline = fmean(
            (
                (failures[b.origin(r.url)] + prior) / (counts[b.origin(r.url)] + 10)
                - row.label
            )
            ** 2
            for row, r in test_pairs
        )
        assert (
            fmean((row.probability - row.label) ** 2 for row in rows) <= 1.03 * baseline
        )


def predict_latency(tables, rows):
    responses = [r for r in tables.log() if b.valid(r.url) and r.status is not None]
    with_latency = [
        r for r in responses if r.elapsed_ms is not None and r.elapsed_ms >= 0
    ]
    training, test_pairs = _split_train_test(with_latency, rows)
    assert all(row.elapsed_ms == r.elapsed_ms for row, r in test_pairs)
    assert all(0 <= row.predicted_ms < math.inf for row in rows)
    if len(rows) >= 500:
        global_mean = fmean(math.log1p(r.elapsed_ms) for r in training)
        means = {
            origin: fmean(math.log1p(r.elapsed_ms) for r in origin_rows)
            for origin, origin_rows in b.group(training, lambda r: b.origin(r.url))
        }
        baseline = fmean(
            abs(means.get(b.origin(r.url), global_mean) - math.log1p(r.elapsed_ms))
            for _, r in test_pairs
        )
        error = fmean(
            abs(math.log1p(row.predicted_ms) - math.log1p(row[1])) for row in rows
        )
        assert error <= 1.02 * baseline


def guess_media_types(tables, rows):
    def get_most_common_type(responses):
        counts = Counter(map(b.media_type, responses))
        return min(counts, key=lambda label: (-counts[label], label))

    examples = [r for r in tables.log() if r.status == 200 and b.payload(r.body)]
    training, test_pairs = _split_train_test(
        examples, rows, lambda r: r.fetched_at < _TRAIN_CUTOFF and b.media_type(r)
    )
    assert all(row.declared_type == b.media_type(r) for row, r in test_pairs)
    assert {row.guessed_type for row in rows} <= set(map(b.media_type, training))
    for _, payload_group in b.group(test_pairs, lambda pair: b.payload(pair[1].body)):
        assert len({row.guessed_type for row, _ in payload_group}) == 1

    labelled = [(row, r) for row, r in test_pairs if row.declared_type]
    if len(labelled) >= 500:
        type_by_first_byte = {
            k: get_most_common_type(v)
            for k, v in b.group(training, lambda r: b.payload(r.body)[0])
        }
        default_type = get_most_common_type(training)
        baseline = fmean(
            type_by_first_byte.get(b.payload(r.body)[0], default_type)
            == row.declared_type
            for row, r in labelled
        )
        accuracy = fmean(row.guessed_type == row.declared_type for row, _ in labelled)
        assert accuracy >= baseline - 0.01


def notify_field_changes(tables, rows):
    def parse_value(text):
        return ... if text is None else parse_json_exact(text)

    actual = {
        (r.url, r.field): (parse_value(r.old_value), parse_value(r.new_value))
        for r in rows
    }
    assert actual == get_changed_fields(tables)


def repack_archives(tables, rows, target=262_144):
    locations = {
        (r.file_name, r.byte_offset, r.byte_length, r.record_sha1) for r in rows
    }
    assert (
        len(locations)
        == len({r.record_sha1 for r in rows})
        == len({loc[:2] for loc in locations})
    )
    for r in rows:
        assert (
            b.detect_codec(r.packed_record) == "gzip"
            and len(r.packed_record) == r.byte_length
        )
        assert hashlib.sha1(b.decompress(r.packed_record)).hexdigest() == r.record_sha1
    file_sizes = Counter()
    for file_name, offset, length, _ in sorted(locations):
        assert file_sizes[file_name] == offset < target
        file_sizes[file_name] += length
    assert len(file_sizes) <= 1 + 2 * file_sizes.total() / target
