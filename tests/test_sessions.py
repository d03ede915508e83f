"""Tests for session request ordering, cookie propagation and resuming across runs."""

from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from tests.brute_force import basics as b
from tests.checking import check_job
from tests.conftest import settings
from tests.fakes import FakeServers
from tests.odd_tables import write_table

# The cookies are dummy test values.
RESPONSES = [
    ("http://h/login", 302, [("Set-Cookie", "id=1"), ("Set-Cookie", "id=2; Path=/a")]),
    ("http://h/brief", 500, [("Set-Cookie", "id=3; Max-Age=2")]),
    ("http://h/a", 200, []),
]
VISIT_PATHS = ["a", "login", "a", "gone", "brief", "a", "a", "x"]
EXPECTED_COOKIE_HEADERS = [
    None,
    None,
    "id=2; id=1",
    "id=1",
    "id=1",
    "id=2; id=3",
    "id=2",
    None,
]


def make_visit_requests(n_requests):
    """Build the first `n_requests` requests of a visit for each of two callers, one second apart."""
    return [
        (
            100 * caller_index + step,
            0,
            datetime(2025, 3, 17) + timedelta(seconds=step),
            caller,
            "GET",
        )
        + (
            f"http://h/{path}",
            [("cookie", "own"), ("Id", str(100 * caller_index + step))],
        )
        for caller_index, caller in enumerate(["ann", "bo"])
        for step, path in enumerate(VISIT_PATHS[:n_requests])
    ]


@pytest.mark.parametrize("is_live", [False, True])
def test_rerun_resumes_with_stored_cookies(tmp_path, rerun, output, is_live):
    write_table(tmp_path, "replies", RESPONSES)
    write_table(tmp_path, "archives", [])
    servers = FakeServers(tmp_path / "asked", b.Tables(tmp_path), delay=0.05)
    options = {"web": servers.web(partitions=1, commit_rows=6)} if is_live else {}
    rerun("fetch_in_sessions", options=options, requests=make_visit_requests(2))
    rows = rerun("fetch_in_sessions", options=options, requests=make_visit_requests(8))
    assert [row.cookie_header for row in sorted(rows)] == EXPECTED_COOKIE_HEADERS * 2
    assert sorted(
        output("jars").filter("caller = 'bo'").select("path", "value").collect()
    ) == [
        ("/", "3"),
        ("/a", "2"),
    ]
    if is_live:
        sent = sorted(
            servers.asked(), key=lambda request: int(dict(request.headers)["Id"])
        )
        cookies = [
            [value for name, value in r.headers if name.lower() == "cookie"]
            for r in sent
        ]
        assert cookies == [[header or "own"] for header in EXPECTED_COOKIE_HEADERS * 2]
        assert all(prev.span[1] <= curr.span[0] for prev, curr in pairwise(sent[:8]))
        assert sent[8].span[0] < sent[1].span[1] and sent[0].span[0] < sent[9].span[1]


def test_live_sessions_match_recorded_sessions_across_batches(
    spark, odd, servers, output
):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        rows = check_job(
            spark, "fetch_in_sessions", odd, output=output.path, web=servers.web()
        )
    assert len(servers.asked()) == len(rows) and max(row.position for row in rows) > 64
    assert output("quarantine").count() == len(odd.requests()) - len(rows)
