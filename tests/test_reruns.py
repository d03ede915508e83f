"""Tests for rerunning jobs against existing output after an interruption or an input change."""

import json
from datetime import datetime

import pytest

from fetchframe import Table
from fetchframe.cli import JOBS
from fetchframe.schemas import INPUT_SCHEMAS
from tests.checking import check_job
from tests.fakes import ECHO_URL

HTML_HEADERS = [("Content-Type", "text/html")]


def test_changed_batches_are_resent_and_removed_batches_are_dropped(rerun, servers):
    def post_documents(n_documents):
        documents = [(n, "text") for n in range(1, n_documents + 1)]
        options = {"web": servers.web(), "endpoint": ECHO_URL}
        rows = rerun("post_rows_in_batches", False, options, documents=documents)
        lines = (
            line for request in servers.asked() for line in request.body.splitlines()
        )
        return [row.n_rows for row in sorted(rows)], {
            json.loads(line)["doc_id"] for line in lines
        }

    assert post_documents(150) == ([100, 50], set(range(1, 151)))
    assert post_documents(250) == ([100, 100, 50], set(range(101, 251)))
    assert post_documents(100) == ([100], set())


def test_older_state_never_overwrites_newer_state(rerun, servers):
    for request_id, hour in ((1, 2), (2, 1), (3, 3)):
        request = (
            request_id,
            0,
            datetime(2025, 3, 17, hour),
            None,
            "PUT",
            ECHO_URL,
            None,
            None,
        )
        options = {"web": servers.web()}
        rerun("put_latest_state", False, options, requests=[(*request, b"%d" % hour)])
    assert [request.body for request in servers.asked()] == ["2", "3"]


@pytest.mark.parametrize("name", ["deliver_writes", "fetch_with_retries"])
def test_interrupted_job_keeps_committed_batches(
    spark, odd, servers, output, monkeypatch, name
):
    original_commit = Table._commit
    web = servers.web(commit_rows=len(odd.requests()) // 4)

    def commit_then_interrupt(self, *args, **kwargs):
        original_commit(self, *args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_commit", commit_then_interrupt)
        JOBS[name](spark, odd.folder, output.path, web)
    n_sent = len(servers.asked())
    check_job(spark, name, odd, output=output.path, web=web)
    stored_df = output("receipts" if name == "deliver_writes" else "responses")
    assert (
        0
        < n_sent
        < n_sent + len(servers.asked())
        == sum(r.attempts for r in stored_df.collect())
    )


def test_resync_applies_feed_changes(rerun, output):
    def sync(status, *items):
        page = ("http://f/", status, [], json.dumps({"items": items}).encode())
        rerun("sync_feed_items", start_urls=[(1, "feed", "http://f/")], replies=[page])
        return sorted(output("items").select("sku", "rev").collect())

    assert sync(200, *({"sku": sku, "rev": 1} for sku in "abc")) == [
        ("a", 1),
        ("b", 1),
        ("c", 1),
    ]
    changed = {"sku": "a", "rev": 2}, {"sku": "b", "rev": 2, "deleted": True}
    assert sync(200, *changed, {"sku": "d", "rev": 1}) == [("a", 2), ("d", 1)]
    assert sync(500) == [("a", 2), ("d", 1)]


def test_crawl_uses_current_seed_urls_without_refetching(rerun, output):
    responses = [
        (f"http://s/{n}", 200, HTML_HEADERS, b'<a href="/%d">' % (n + 1))
        for n in range(9)
    ]
    for seeds in ([0], [2, 7]):
        start_urls = [(n, "site", f"http://s/{n}") for n in seeds]
        rerun("crawl_sites", start_urls=start_urls, replies=responses)
    assert sorted(row.url[-1] for row in output("responses").collect()) == [
        *"012345789"
    ]


def test_rerun_clears_date_partition_with_no_remaining_rows(rerun, output):
    def make_log_row(response_id, day, status):
        return response_id, datetime(2025, 3, day), None, "GET", "http://h/", status

    rerun(
        "shape_responses",
        raw_responses=[make_log_row(1, 4, None), make_log_row(2, 5, None)],
    )
    corrected = [make_log_row(1, 4, 200), make_log_row(2, 5, None)]
    rerun("shape_responses", options={"day": "2025-03-04"}, raw_responses=corrected)
    assert [row.response_id for row in output("unanswered").collect()] == [2]


@pytest.mark.parametrize(
    "name",
    [
        "deliver_in_order",
        "index_archives",
        "meter_proxy_traffic",
        "notify_field_changes",
        "recover_dead_pages",
        "revalidate_pages",
        "sql_store_responses",
    ],
)
def test_empty_inputs_produce_empty_result(rerun, name):
    assert rerun(name, **dict.fromkeys(INPUT_SCHEMAS, ())) == []
