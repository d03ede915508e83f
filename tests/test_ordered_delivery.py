"""Tests for sequential, in-order delivery of writes per resource, across batches and runs."""

from datetime import datetime
from itertools import combinations, pairwise

from tests.brute_force.basics import Tables, group
from tests.conftest import settings
from tests.fakes import FakeServers
from tests.odd_tables import write_table

SHOP_URL = "https://shop.example/"


def write(request_id, minute, url, method="POST"):
    queued_at = datetime(2025, 3, 17, 0, minute)
    return request_id, 0, queued_at, None, method, url, None, None, b"%d" % request_id


def reply(path, status, failed_tries=0):
    return SHOP_URL + path, status, [], b"", 0, failed_tries


def test_live_writes_preserve_order_and_blocked_writes_are_not_sent(
    spark, tmp_path, rerun
):
    responses = [
        *(reply(name, 200) for name in "abc"),
        reply("a?busy", 503),
        reply("b?bad", 400),
    ]
    write_table(tmp_path, "replies", responses)
    write_table(tmp_path, "archives", [])
    servers = FakeServers(tmp_path / "asked.jsonl", Tables(tmp_path), delay=0.05)
    paths = ["a", "b", "c"] * 7
    paths[15:17] = "a?busy", "b?bad"
    requests = [write(n, 59 - n, SHOP_URL + path) for n, path in enumerate(paths)]

    options = {"web": servers.web(partitions=1)}
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        rerun("deliver_in_order", options=options, requests=requests)
    sent = servers.asked()
    by_resource = dict(
        group(sent, lambda request: request.url.removeprefix(SHOP_URL)[0])
    )
    sent_ids = {
        name: [int(request.body) for request in writes]
        for name, writes in by_resource.items()
    }
    assert sent_ids == {
        "a": [18, 15],
        "b": [*range(19, 0, -3)],
        "c": [*range(20, 0, -3)],
    }
    assert all(
        a.span[1] <= b.span[0]
        for writes in by_resource.values()
        for a, b in pairwise(writes)
    )
    assert any(
        a.span[0] < b.span[1] and b.span[0] < a.span[1]
        for a, b in combinations(sent, 2)
    )

    rerun("deliver_in_order", options=options)
    assert [request.body for request in servers.asked()] == ["15"]


def test_rerun_resumes_pending_writes_no_longer_in_queue(rerun, output):
    def deliver(*requests):
        responses = [reply("a", 200), reply("a?flaky", 200, failed_tries=1)]
        rows = sorted(
            rerun("deliver_in_order", False, requests=requests, replies=responses)
        )
        return [(row.position, row.state, row.held_by) for row in rows]

    writes = [
        write(1, 1, SHOP_URL + "a"),
        write(2, 2, SHOP_URL + "a?flaky"),
        write(3, 3, SHOP_URL + "a#x"),
    ]
    states = deliver(
        *writes, write(8, 0, None), write(9, 0, "shop.example"), write(10, 0, "", "GET")
    )
    assert states == [(1, "delivered", None), (2, "stuck", None), (3, "held", 2)]
    assert {row.request_id for row in output("pending").collect()} == {2, 3}
    assert {row.request_id for row in output("quarantine").collect()} == {8, 9}

    assert deliver(write(4, 4, SHOP_URL + "a")) == [
        (n, "delivered", None) for n in range(1, 5)
    ]
    assert output("pending").count() == 0
