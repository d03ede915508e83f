"""Tests for output tables, live request limits, and operator behavior on large inputs."""

import gzip
import json
import socket
import threading
import time
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
import urllib3
from pyspark.sql import functions as F

from fetchframe import (
    LiveWeb,
    RecordedArchives,
    RecordedWeb,
    Table,
    exchange,
    fetch,
    fetch_shared,
)
from fetchframe.cli import JOBS
from fetchframe.client.messages import Reply, TransportError
from fetchframe.client.sockets import SocketConnection
from fetchframe.operators import estimates
from fetchframe.operators.archives import read_ranges, read_ranges_merged
from fetchframe.operators.feeds import paginate_feeds
from fetchframe.operators.proxies import assign_proxies
from fetchframe.plans.lineage import materialize
from fetchframe.schemas import NAME_VALUE_PAIRS_TYPE
from fetchframe.sources import tables
from fetchframe.sources.inputs import read_input
from tests.brute_force import basics as b
from tests.brute_force import sending
from tests.checking import assert_columns, assert_same_rows
from tests.conftest import settings as session_settings
from tests.fakes import ECHO_URL, FakeServers, FakeSocket


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(
        f"SELECT * FROM VALUES {values} AS t(key, value, _deleted)"
    )


def content(df):
    return sorted(map(tuple, df.collect()), key=repr)


def most_at_once(requests):
    spans = [request.span for request in requests]
    return max(
        sum(start <= timestamp < end for start, end in spans) for timestamp, _ in spans
    )


def test_upsert_replaces_all_rows_per_key_and_applies_deletes(table, rows):
    table.replace(
        rows("(1, 'a', false), (1, 'b', false), (2, 'c', false), (NULL, 'd', false)")
    )
    table.upsert(rows("(1, 'e', false), (2, 'f', true), (NULL, 'g', false)"), ["key"])
    assert content(table.read()) == [(1, "e"), (None, "g")]
    assert content(table.compact()) == [(1, "e"), (None, "g")]
    assert content(table.spark.read.parquet(table.newest_folder())) == [
        (1, "e"),
        (None, "g"),
    ]


def test_delete_persists_when_later_upsert_omits_deleted_column(table, rows):
    table.upsert(rows("(1, 'a', false), (2, 'b', true)"), ["key"])
    table.upsert(rows("(3, 'c', false)").drop("_deleted"), ["key"])
    assert content(table.read()) == [(1, "a"), (3, "c")]


def test_upserts_are_compacted_past_commit_limit(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "_MAX_MERGED_COMMITS", 2)
    for i in range(4):
        table.upsert(rows(f"(0, {i}, false), ({i + 1}, 0, false)"), ["key"])
    stored_df = table.read()
    assert content(stored_df) == [(0, 3), (1, 0), (2, 0), (3, 0), (4, 0)]
    assert len({path.rpartition("/")[0] for path in stored_df.inputFiles()}) == 2


def test_append_after_upsert_requires_compaction(table, rows):
    table.upsert(rows("(1, 'a', false)"), ["key"])
    with pytest.raises(ValueError, match="compact"):
        table.append(rows("(1, 'b', false)"))


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).select(
                F.expr("if(id = 7, raise_error('stopped'), id) AS id")
            )
        )
    assert content(table.read()) == [(0,), (1,)]
    table.append(spark.range(5, 6))
    assert content(table.read()) == [(0,), (1,), (5,)]


def test_table_lists_commits_once_and_reads_only_latest_marker(
    spark, table, rows, monkeypatch
):
    for values in ("(1, 'b', false), (2, 'c', false)", "(3, 'd', false)"):
        table.upsert(rows(values), ["key"])
    Path(table.path, "commit=1", "_commit.json").write_text("never read")
    reopened = Table(spark, table.path)
    assert reopened.version() == 2
    monkeypatch.setattr(tables, "re", None)
    reopened.upsert(rows("(2, 'e', true)"), ["key"])
    assert content(reopened.read()) == content(table.read()) == [(1, "b"), (3, "d")]


def test_vacuum_removes_only_unused_commits_written_by_same_instance(spark, table):
    table.append(spark.range(1))
    reopened = Table(spark, table.path)
    reopened.append(spark.range(1, 2))
    reopened.vacuum()
    reopened.compact()
    reopened.vacuum()
    assert sorted(folder.name for folder in Path(table.path).iterdir()) == [
        "commit=1",
        "commit=3",
    ]
    assert (
        content(reopened.read())
        == content(Table(spark, table.path).read())
        == [(0,), (1,)]
    )


def test_append_is_idempotent_for_replayed_batch(spark, table):
    for batch_id in (0, 1, 1):
        assert content(table.append(spark.range(batch_id, batch_id + 1), batch_id)) == [
            (batch_id,)
        ]
    assert content(table.read()) == [(0,), (1,)]


@pytest.mark.parametrize(
    ("settings", "limit"),
    [
        ({"partitions": 1, "max_concurrency": 5}, 5),
        ({"partitions": 4, "origin_concurrency": 3}, 3),
    ],
)
def test_concurrency_is_limited_per_task_and_per_origin(
    spark, tmp_path, settings, limit
):
    servers = FakeServers(tmp_path / "asked.jsonl", delay=0.05)
    requests = spark.range(60).selectExpr(f"concat('{ECHO_URL}', id) AS url")
    assert fetch(requests, servers.web(**settings)).filter("status = 200").count() == 60
    assert 1 < most_at_once(servers.asked()) <= limit


@pytest.mark.parametrize(
    ("body", "settings"), [("NULL", {}), ("string(id)", {"origin_concurrency": 8})]
)
def test_same_url_requests_run_concurrently_without_request_id(
    spark, tmp_path, body, settings
):
    servers = FakeServers(tmp_path / "asked.jsonl", delay=0.05)
    columns = f"'{ECHO_URL}' AS url", "'POST' AS method", f"binary({body}) AS body"
    assert (
        fetch(spark.range(40).selectExpr(*columns), servers.web(**settings)).count()
        == 40
    )
    assert most_at_once(servers.asked()) > 2


def test_slow_response_and_retries_do_not_block_other_slots_across_batches(spark):
    class StubConnection:
        """Delays the first response until 97 others finish, and fails two other requests once."""

        def __init__(self, options):
            self.urls = []
            self.n_answered = 0
            self.lock = threading.Condition()

        def send(self, request):
            with self.lock:
                self.urls.append(request.url)
                if request.url in self.urls[1:3] and request.attempt == 1:
                    raise TransportError("not yet")
                if request.url == self.urls[0]:
                    self.lock.wait_for(lambda: self.n_answered >= 97, timeout=20)
                self.n_answered += 1
                self.lock.notify_all()
                return Reply(
                    self.n_answered, (("Asked-As", str(self.urls.index(request.url))),)
                )

        def close(self):
            pass

    requests = spark.range(100).selectExpr("concat('http://h/', id) AS url")
    web = LiveWeb(
        StubConnection, partitions=1, max_concurrency=2, retries=1, retry_backoff=4
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        rows = (
            fetch(requests, web)
            .selectExpr("status", "int(headers['asked-as'])")
            .collect()
        )
    assert {request_index for _, request_index in sorted(rows)[97:]} == {0, 1, 2}


def test_fetch_rejects_columns_that_collide_with_response_columns(spark, servers):
    with pytest.raises(ValueError, match="Status.*rename"):
        fetch(spark.sql(f"SELECT '{ECHO_URL}' AS url, 'open' AS Status"), servers.web())


def test_fetch_shared_preserves_proxy(spark, servers):
    proxy = "'gate' AS proxy_host", "80 AS proxy_port", "'login' AS credential_name"
    fetch_shared(
        spark.range(3).selectExpr(f"'{ECHO_URL}' AS url", *proxy),
        servers.web(),
        ["status"],
    )
    assert [request.proxy for request in servers.asked()] == [["gate", 80, "login"]]


def test_socket_connection_works_inside_tasks(spark):
    def connect(options):
        raw_response = b"HTTP/1.1 200 OK\r\nset-cookie: a=1\r\n\r\n" + gzip.compress(
            b"hello"
        )
        urllib3.util.connection.create_connection = (
            lambda address, timeout, **_: FakeSocket(address, timeout, [raw_response])
        )
        return SocketConnection(options)

    requests = spark.range(100).selectExpr("concat('http://a.example/', id) AS url")
    responses = fetch(requests, LiveWeb(connect, partitions=2)).select(
        "body", "cookies.name"
    )
    assert responses.collect() == [(b"hello", ["a"])] * 100


def test_unreachable_hosts_and_invalid_urls_fail_requests_but_not_job(spark, odd):
    def connect(options):
        def raise_dns_error(*_, **__):
            raise socket.gaierror

        urllib3.util.connection.create_connection = raise_dns_error
        return SocketConnection(options)

    result = JOBS["fetch_live_through_proxy"](spark, odd.folder, web=LiveWeb(connect))
    assert_columns("fetch_live_through_proxy", result)
    rows = result.collect()
    assert all(row.error for row in rows)
    assert sorted((row.request_id, row.outcome) for row in rows) == sorted(
        (r.request_id, "failed" if b.valid(r.url) else "invalid_url")
        for r in odd.requests()
    )


def test_request_is_delayed_until_not_before(spark, servers):
    not_before = time.time() + 3
    request = spark.createDataFrame(
        [(ECHO_URL, datetime.fromtimestamp(not_before))], ["url", "not_before"]
    )
    fetch(request, servers.web()).collect()
    assert servers.asked()[0].span[0] >= not_before - 0.01


def test_live_and_recorded_exchanges_match_with_retries_and_redirects(
    spark, odd, servers
):
    requests = read_input(spark, odd.folder, "requests")
    columns = [
        "request_id",
        "outcome",
        "attempts",
        "n_redirects",
        "final_url",
        "status",
        "body",
    ]
    live_df, recorded_df = (
        exchange(
            requests, web.using(on_error="keep", retries=1, max_redirects=5)
        ).select(*columns)
        for web in (
            servers.web(),
            RecordedWeb(read_input(spark, odd.folder, "replies")),
        )
    )
    assert_same_rows(live_df.collect(), recorded_df.collect())


def test_error_message_includes_host_but_not_secrets(spark, servers):
    # The credentials and token are dummy test values.
    request = spark.sql("SELECT 'http://user:hush@down.example?token=hush' AS url")
    with pytest.raises(
        Exception, match="request failed: down.example: could not connect"
    ):
        fetch(request, servers.web()).collect()


def test_fetch_shared_rejects_write_requests(spark, servers):
    write_request = spark.sql(f"SELECT '{ECHO_URL}' AS url, 'post' AS method")
    with pytest.raises(Exception, match="only reads"):
        fetch_shared(write_request, servers.web(), ["status"])


def test_proxy_rules_above_inline_limit_give_same_result_via_join(spark, odd):
    requests = read_input(spark, odd.folder, "requests").filter("url LIKE '%://%'")
    rules = read_input(spark, odd.folder, "proxy_rules")
    routed_df = assign_proxies(
        requests, rules, "egress.relay.test:8888", max_inline_rules=2
    )
    routes = routed_df.select(
        "request_id", "rule_name", "proxy_host", "proxy_port", "credential_name"
    )
    assert_same_rows(routes.distinct().collect(), sending.proxy_routes(odd))


@pytest.mark.parametrize("read", [read_ranges, read_ranges_merged])
def test_oversized_ranges_read_across_blocks_to_end_of_file(spark, read):
    content = b"0123456789" * 200_000
    archives = spark.sql(
        "SELECT 'http://h/a' AS url, true AS honors_ranges, "
        "binary(repeat('0123456789', int(200000 + id))) AS content FROM range(1)"
    )
    index = spark.range(20).selectExpr(
        "id AS record_id",
        "'http://h/a' AS url",
        "id * 99999 AS byte_offset",
        "if(id % 2 = 0, 1e15, 70000)::BIGINT AS byte_length",
    )
    records = read(index, RecordedArchives(archives))
    rows = records.select("byte_offset", "byte_length", F.md5("record")).collect()
    assert len(rows) == 20 and all(
        md5 == b.md5(content[offset : offset + n]) for offset, n, md5 in rows
    )


def test_identical_reads_are_deduplicated_unless_cache_is_disabled(spark, servers):
    requests = spark.range(30).selectExpr(
        "id",
        f"concat('{ECHO_URL}', id % 2) AS url",
        "if(id < 5, 'POST', 'GET') AS method",
    )
    for cache, n_sent in ((True, 5 + 2), (False, 30)):
        rows = fetch(requests, servers.web(cache=cache)).collect()
        assert sorted((row.id, row.final_url) for row in rows) == [
            (n, f"{ECHO_URL}{n % 2}") for n in range(30)
        ]
        assert len(servers.asked()) == n_sent


@pytest.mark.parametrize("is_live", [False, True])
def test_long_feed_is_paginated_until_cycle_is_detected(spark, table, is_live):
    class CyclicFeedConnection(SocketConnection):
        def send(self, request):
            page = {
                "items": [1],
                "next": str(int(request.url.rpartition("/")[2]) % 29 + 1),
            }
            return Reply(200, (), json.dumps(page).encode())

    replies = spark.range(30).selectExpr(
        "concat('http://f/', id) AS url",
        "200 AS status",
        f"cast(NULL AS {NAME_VALUE_PAIRS_TYPE}) AS raw_headers",
        "binary(to_json(named_struct('items', array(1), 'next', string(id % 29 + 1)))) AS body",
        "0 AS delay_ms",
        "0 AS failed_tries",
    )
    web = (
        LiveWeb(CyclicFeedConnection, partitions=1) if is_live else RecordedWeb(replies)
    )
    pages = paginate_feeds(spark.sql("SELECT 'http://f/0' AS feed_url"), web, table, 3)
    expected = [
        (n + 1, f"http://f/{n}", "loop" if n == 29 else "more") for n in range(30)
    ]
    assert sorted(pages.select("page_no", "url", "state").collect()) == expected


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    urls = spark.range(100_000).selectExpr("id", "concat('http://h/', id) AS url")
    blocks = materialize(estimates.build_bloom_filter(urls.filter("id < 50000"), "url"))
    hits = estimates.probe_bloom_filter(urls, "url", blocks).filter("maybe_seen")
    counts = dict(hits.groupBy(F.col("id") < 50_000).count().collect())
    assert blocks.count() * 40 < 3.1 * 50_000
    assert counts[True] == 50_000 and counts.get(False, 0) < 0.003 * 50_000


def test_finds_frequent_values_in_high_cardinality_column(spark):
    def generate_value(n):
        return -1 if n % 3 == 0 else -2 if n % 600 == 1 else -3 if n % 3000 == 2 else n

    df = spark.range(300_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 600 = 1 THEN -2 WHEN id % 3000 = 2 THEN -3 "
        "ELSE id END AS value"
    )
    exact_counts = Counter(map(generate_value, range(300_000)))
    frequent_values = estimates.find_frequent_values(df, "value", 0.001).collect()
    assert {row.value for row in frequent_values} == {-1, -2}
    assert all(
        0 <= exact_counts[row.value] - row.approx_rows <= 150 for row in frequent_values
    )
