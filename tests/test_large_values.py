"""Tests for bodies that exceed parser size or nesting limits, or the per-value size limit."""

import gzip
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from fetchframe.cli import JOBS
from tests.brute_force.basics import Tables
from tests.checking import check_job
from tests.conftest import settings
from tests.odd_tables import write_table

JSON_HEADERS = [("Content-Type", "application/json")]
JSON_OVER_SPARK_LIMITS = [
    '"long":"' + "x" * 21_000_000 + '"',
    '"deep":' + "[" * 1000 + "]" * 1000,
    '"number":' + "1" * 1100,
    '"' + "k" * 60_000 + '":1',
]


def write_log(input_dir, bodies):
    common_fields = (datetime(2025, 3, 4), None, "GET", "http://h/", 200, JSON_HEADERS)
    write_table(
        input_dir,
        "raw_responses",
        [(n, *common_fields, body) for n, body in enumerate(bodies)],
    )


def test_parses_valid_json_exceeding_spark_limits(spark, tmp_path):
    members = [
        *JSON_OVER_SPARK_LIMITS,
        '"seller":{"name":' + "[" * 990 + "]" * 990 + "}",
    ]
    write_log(tmp_path, [f'{{{member},"sku":"A-1"}}'.encode() for member in members])
    rows = (
        JOBS["extract_json_fields"](spark, str(tmp_path))
        .select("state", "sku")
        .collect()
    )
    assert rows == [("ok", "A-1")] * len(members)


def test_feed_pagination_continues_past_deeply_nested_page(spark, tmp_path):
    first = f'{{{JSON_OVER_SPARK_LIMITS[1]},"items":[{{"sku":"a","rev":1}}],"next":"2"}}'.encode()
    second = b'{"items":[{"sku":"b","rev":1}]}'
    pages = [
        ("http://f/1", 200, JSON_HEADERS, first),
        ("http://f/2", 200, JSON_HEADERS, second),
    ]
    write_table(tmp_path, "replies", pages)
    write_table(tmp_path, "start_urls", [(1, "feed", "http://f/1")])
    items = (
        JOBS["sync_feed_items"](spark, str(tmp_path)).select("sku", "page_no").collect()
    )
    assert sorted(items) == [("a", 1), ("b", 2)]


def test_oversized_payload_has_correct_size_and_md5(spark, tmp_path, output):
    content = bytes(range(256)) * 40
    write_log(tmp_path, [gzip.compress(content), gzip.compress(b"{}")])
    with settings(spark, {"spark.fetchframe.max_body_bytes": "1000"}):
        for name in (
            "compression_savings",
            "shape_responses",
            "export_usable_payloads",
        ):
            check_job(spark, name, Tables(tmp_path))
        options = {"output": output.path, "segment_bytes": 900}
        check_job(spark, "decompress_bodies", Tables(tmp_path), **options)
        states_df = JOBS["extract_json_fields"](spark, str(tmp_path)).select(
            "response_id", "state"
        )
        assert dict(states_df.collect()) == {0: "bad_utf8", 1: "ok"}
    segments = [row.content for row in sorted(output("segments").collect())]
    assert b"".join(segments) == content and max(map(len, segments)) == 900


@pytest.mark.parametrize(
    "names",
    [
        "get_json_records enrich_customers post_rows_as_json extract_json_fields",
        "json_field_profile polled_price_series notify_field_changes get_text",
        "page_through_feeds sync_feed_items load_remote_csv verify_archive_digests",
        "find_broken_links crawl_sites sql_scalar_calls stream_retain_responses",
    ],
)
def test_small_max_body_bytes_does_not_change_results(spark, odd, names):
    with settings(spark, {"spark.fetchframe.max_body_bytes": "7"}), ThreadPoolExecutor(
        4
    ) as pool:
        assert all(pool.map(lambda name: check_job(spark, name, odd), names.split()))


def test_quarantine_preserves_raw_text_of_deeply_nested_element(
    spark, tmp_path, output
):
    element = "[" * 1200 + '"innermost", 1.10' + "]" * 1200
    page = f'{{"items":[{element}]}}'.encode()
    write_table(tmp_path, "replies", [("http://f/1", 200, JSON_HEADERS, page)])
    write_table(tmp_path, "start_urls", [(1, "feed", "http://f/1")])
    JOBS["sync_feed_items"](spark, str(tmp_path), output.path)
    assert [row.element for row in output("quarantine").collect()] == [element]


def test_value_exceeding_max_value_bytes_is_reported_as_too_large(
    spark, odd, tmp_path, output
):
    compressed = gzip.compress(b"x" * 5000)
    write_table(tmp_path, "replies", [("http://h/", 200, [], compressed)])
    write_table(
        tmp_path, "requests", [(1, 1, datetime(2025, 3, 4), None, "GET", "http://h/")]
    )
    write_table(tmp_path, "proxy_rules", [])
    with settings(spark, {"spark.fetchframe.max_value_bytes": "50"}):
        [text_row] = JOBS["get_text"](spark, str(tmp_path), output.path).collect()
        [sql_row] = JOBS["sql_store_responses"](spark, str(tmp_path)).collect()
        check_job(spark, "verify_archive_digests", odd)
    assert (text_row.status, text_row.body_text, sql_row.status, sql_row.body_md5) == (
        200,
        None,
        200,
        None,
    )
    assert output("quarantine").collect() == [(1, compressed, "a value is too large")]


def test_versions_and_snapshots_keep_oversized_payload_compressed(
    spark, tmp_path, output
):
    write_log(tmp_path, [compressed := gzip.compress(b"x" * 5000)])
    for name in ("replies", "start_urls"):
        write_table(tmp_path, name, [])
    with settings(spark, {"spark.fetchframe.max_body_bytes": "50"}):
        for name, table in (
            ("content_versions", "versions"),
            ("refresh_snapshot", "snapshot"),
        ):
            check_job(spark, name, Tables(tmp_path), output=output.path)
            assert output(table).select("payload", "oversized.packed").collect() == [
                (None, compressed)
            ]
