"""Tests for rule-based proxy routing and the accuracy of the proxy traffic report."""

from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq

from fetchframe.cli import JOBS
from tests.brute_force.basics import Tables
from tests.checking import check_job
from tests.fakes import FakeServers
from tests.odd_tables import write_table


def test_traffic_report_matches_requests_sent_per_proxy(spark, odd, servers, output):
    def count_by_proxy():
        return Counter(tuple(request.proxy) for request in servers.asked())

    options = {"output": output.path, "web": servers.web()}
    rows = check_job(spark, "meter_proxy_traffic", odd, **options)
    assert count_by_proxy() == Counter({row[:3]: row.n_sent for row in rows})
    assert sum(row.saved_bytes for row in rows) > 0
    assert output("responses").count() == len(odd.requests(only_valid=True))
    check_job(spark, "meter_proxy_traffic", odd, **options)
    assert not count_by_proxy()

    uncached = JOBS["meter_proxy_traffic"](
        spark, odd.folder, web=servers.web(), cache=False
    ).collect()
    assert count_by_proxy() == {
        row[:3]: row.n_requests for row in rows if row.proxy_port is not None
    }
    expected_bytes = {
        row[:3]: (row.received_bytes + row.saved_bytes, 0) for row in rows
    }
    assert {
        row[:3]: (row.received_bytes, row.saved_bytes) for row in uncached
    } == expected_bytes


def test_sql_call_keeps_proxy_across_redirects_and_writes_plain_parquet(
    tmp_path, rerun, output
):
    cors_headers = [("access-control-expose-headers", " x-ID , date"), ("X-id", "7")]
    responses = [
        ("http://a/", 302, [("Location", "http://b/")]),
        ("http://b/", 200, cors_headers, b"hi"),
    ]
    write_table(tmp_path, "replies", responses)
    write_table(tmp_path, "archives", [])
    servers = FakeServers(tmp_path / "asked.jsonl", Tables(tmp_path))
    rules = [
        ("a", "http://a/", "gate:81", "key"),
        ("b", "http://b/", "gate:none", None),
    ]
    requests = [
        (n, 0, datetime(2025, 3, 17), None, "GET", rule[1])
        for n, rule in enumerate(rules)
    ]

    for _ in range(2):
        options = {"connect": servers.connect}
        (row,) = rerun(
            "sql_store_responses", True, options, requests=requests, proxy_rules=rules
        )
        assert (row.exposed_name, row.exposed_value) == ("x-ID", "7")
        assert [request.proxy for request in servers.asked()] == [
            ["gate", 81, "key"]
        ] * 2
        stored = pq.read_table(f"{output.path}/responses").sort_by("request_id")
        assert stored["body"].to_pylist() == [b"hi", None]
