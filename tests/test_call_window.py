"""Test that per-row HTTP functions use all concurrency slots and return responses in row order."""

import threading

import pytest

from fetchframe import FetchOptions
from fetchframe.client import caller
from fetchframe.client.caller import Ask, Caller
from fetchframe.client.messages import Reply, Request, TransportError
from fetchframe.functions.calls import http_get
from tests.conftest import settings


def make_fake_connection(handler):
    """Return a fake connection class that uses ``handler`` to build a body from the URL's ID."""

    class Connection:
        def __init__(self, options):
            self.released = threading.Event()

        def send(self, request):
            return Reply(
                200, (), handler(int(request.url.rpartition("/")[2]), request, self)
            )

        def close(self):
            pass

    return Connection


@pytest.fixture
def bodies(monkeypatch):
    def fetch_bodies(handler, url_ids, **options):
        monkeypatch.setattr(FetchOptions, "from_task", lambda: FetchOptions(**options))
        calls = (Ask(Request("GET", f"http://h/{url_id}")) for url_id in url_ids)
        return [
            response.body
            for batch in Caller(make_fake_connection(handler)).replies(calls)
            for response in batch
        ]

    return fetch_bodies


def test_request_releases_slot_during_retry_backoff(bodies):
    requested_ids = []

    def handle_request(url_id, request, _):
        requested_ids.append(url_id)
        if (url_id, request.attempt) == (0, 1):
            raise TransportError("reset")
        return b"%d" % url_id

    options = {"max_concurrency": 1, "retries": 1, "retry_backoff": 0.5}
    assert bodies(handle_request, [0, 1, 0, 2], **options) == [b"0", b"1", b"0", b"2"]
    assert requested_ids == [0, 1, 2, 0]


@pytest.mark.parametrize(
    ("bound", "value"), [("_WAITING_BYTES", 80), ("_WAITING_ROWS", 21)]
)
def test_buffer_is_bounded_while_slow_response_is_pending(
    bodies, monkeypatch, bound, value
):
    monkeypatch.setattr(caller, bound, value)
    completed_ids = []

    def handle_request(url_id, _, connection):
        if url_id == 0:
            connection.released.wait(1)
        completed_ids.append(url_id)
        return b"%04d" % url_id

    assert bodies(handle_request, range(500), max_concurrency=2) == [
        b"%04d" % n for n in range(500)
    ]
    assert completed_ids.index(0) == 20


def test_deduplicated_reads_complete_when_buffer_is_full(bodies, monkeypatch):
    monkeypatch.setattr(caller, "_WAITING_ROWS", 3)
    url_ids = [7] * 20 + [8]
    assert bodies(lambda url_id, *_: b"%d" % url_id, url_ids) == [
        b"%d" % n for n in url_ids
    ]


def test_http_get_sends_later_batches_while_slow_response_is_pending(spark):
    def handle_request(url_id, _, connection):
        if url_id == 599:
            connection.released.set()
        timed_out = url_id == 0 and not connection.released.wait(20)
        return b"stuck" if timed_out else b"%d" % url_id

    urls_df = spark.range(600, numPartitions=1).selectExpr(
        "id", "concat('http://h/', id) AS url"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        rows = urls_df.withColumn(
            "r", http_get("url", connect=make_fake_connection(handle_request))
        ).collect()
    assert [(row.id, row.r.body) for row in rows] == [
        (n, b"%d" % n) for n in range(600)
    ]
