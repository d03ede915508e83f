"""Tests that streams recover from crashes without loss or duplicates and process late data."""

import gzip
import os
import shutil
import time
from datetime import datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from fetchframe import Table, fetch
from fetchframe.cli import JOBS
from fetchframe.streaming.runner import INTERVAL_CONF_KEY, run_available_now
from fetchframe.streaming.throttle import ThrottlePolicy
from tests.brute_force.basics import Tables
from tests.brute_force.log import stream_retain_responses
from tests.checking import assert_same_rows, check_job, check_result
from tests.conftest import settings
from tests.fakes import ECHO_URL, FakeServers
from tests.odd_tables import write_table

NOON = datetime(2025, 3, 10, 12)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_fetch", "responses"),
        ("stream_deliver", "receipts"),
        ("stream_adaptive_throttle", "responses"),
        ("stream_confirm_writes", "verdicts"),
        ("stream_latest_responses", "latest"),
        ("stream_failure_alerts", "alerts"),
        ("stream_suppress_repeats", "decisions"),
        ("stream_caller_sessions", "sessions"),
    ],
)
def test_stream_resumes_after_mid_batch_crash(
    spark, odd, output, monkeypatch, name, table
):
    original_commit = Table._commit

    def commit_then_crash(self, *args, **kwargs):
        result = original_commit(self, *args, **kwargs)
        if self.path.endswith(f"/{table}") and kwargs["batch_id"] == 1:
            raise InterruptedError("stopped")
        return result

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Table, "_commit", commit_then_crash)
        JOBS[name](spark, odd.folder, output.path)
    rows = check_job(spark, name, odd, output=output.path)

    if name == "stream_deliver":
        assert output("dead_letters").count() == sum(not row.accepted for row in rows)
    if name == "stream_suppress_repeats":
        assert output("passed").count() == sum(row.passed for row in rows)


def test_late_successes_retract_alerts(spark, tmp_path, output):
    input_dir = tmp_path / "raw_responses.parquet"
    input_dir.mkdir()

    def run_batch(file_name, ids, status):
        rows = [(n, NOON, None, "GET", "http://h/", status) for n in ids]
        write_table(input_dir, "raw_responses", rows, file_name)
        return JOBS["stream_failure_alerts"](
            spark, str(tmp_path), output.path, batches=1
        ).count()

    assert run_batch("failures", range(3), 500) == 4
    shutil.copy(input_dir / "failures.parquet", input_dir / "redelivered.parquet")
    assert run_batch("late", range(3, 7), 200) == 0


def test_stream_with_trigger_interval_waits_for_new_files(spark, tmp_path):
    seen_ids = []

    def process_batch(batch_df, batch_id):
        seen_ids.extend(row.id for row in batch_df.collect())
        if batch_id == 1:
            raise InterruptedError("stopped")
        spark.range(1, 2).coalesce(1).write.parquet(str(tmp_path / "in"), "append")

    spark.range(1).coalesce(1).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema("id bigint").parquet(str(tmp_path / "in"))
    with settings(spark, {INTERVAL_CONF_KEY: "1 second"}), pytest.raises(
        StreamingQueryException
    ):
        run_available_now(stream, process_batch, str(tmp_path / "at"))
    assert seen_ids == [0, 1]


def test_fetch_supports_streaming_dataframes(spark, servers, tmp_path):
    urls = spark.range(4).selectExpr(f"concat('{ECHO_URL}', id) AS url")
    urls.write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(urls.schema).parquet(str(tmp_path / "in"))
    writer = fetch(stream, servers.web()).writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "at")
    ).awaitTermination()
    assert [
        row.status for row in spark.read.parquet(str(tmp_path / "out")).collect()
    ] == [200] * 4


def test_throttle_increases_or_halves_limits_and_honors_retry_after(spark):
    responses = spark.createDataFrame(
        [
            ("fine", 8, 200, 10, None, {}),
            ("at the ceiling", 30, 500, 10, None, {}),
            ("refusing", 8, 429, 10, None, {}),
            ("pausing", 1, 503, 10, None, {"Retry-After": "9999"}),
            ("slow", 9, 200, 5000, None, {}),
            ("slow", 9, 200, 10, None, {}),
            ("silent", 8, None, None, "timed out", None),
        ],
        "origin string, origin_limit int, status int, elapsed_ms int, error string, "
        "headers map<string,string>",
    )
    limits = {row.origin: row for row in ThrottlePolicy().adjust(responses).collect()}
    assert {origin: row.origin_limit for origin, row in limits.items()} == {
        "fine": 12,
        "at the ceiling": 32,
        "refusing": 4,
        "pausing": 1,
        "slow": 4,
        "silent": 4,
    }
    assert [origin for origin, row in limits.items() if row.not_before] == ["pausing"]
    pause = limits["pausing"].not_before - datetime.now()
    assert timedelta(seconds=9900) < pause <= timedelta(seconds=9999)


def test_paused_origin_waits_full_retry_after_without_blocking_others(
    spark, tmp_path, output
):
    urls = ["http://long/", "http://short/", ECHO_URL]
    input_dir = tmp_path / "requests.parquet"
    pauses = zip(urls, ("9999", "8"))
    write_table(
        tmp_path, "replies", [(url, 429, [("Retry-After", n)]) for url, n in pauses]
    )
    write_table(tmp_path, "archives", [])
    input_dir.mkdir()
    for first_id in (0, 3):
        rows = [(n, 0, NOON, None, "GET", url) for n, url in enumerate(urls, first_id)]
        write_table(input_dir, "requests", rows, f"from{first_id}")
    servers = FakeServers(tmp_path / "asked.jsonl", Tables(tmp_path))

    def run_and_get_outcomes(web):
        result = JOBS["stream_adaptive_throttle"](
            spark, str(tmp_path), output.path, web, 2
        )
        return sorted((row.outcome, row.origin) for row in result.collect())

    *answered, held = run_and_get_outcomes(servers.web())
    assert (
        held == ("held", "http://long")
        and len(answered) == len(sent := servers.asked()) == 5
    )
    first_start, second_start = (
        request.span[0] for request in sent if "short" in request.url
    )
    assert second_start - first_start >= 8
    # Pauses do not apply to recorded responses, so a replay run releases any held requests.
    assert [outcome for outcome, _ in run_and_get_outcomes(None)] == ["answered"] * 6


def make_incremental_runner(spark, tmp_path, output, job, table, **options):
    """Return a function that adds a file of rows to a table and runs the job incrementally."""
    input_dir = tmp_path / f"{table}.parquet"
    input_dir.mkdir()

    def run_batch(rows):
        write_table(input_dir, table, rows, f"from{rows[0][0]}")
        return JOBS[job](spark, str(tmp_path), output.path, batches=1, **options)

    return run_batch


def make_read_request(request_id, offset_seconds):
    return (
        request_id,
        0,
        NOON + timedelta(seconds=offset_seconds),
        None,
        "GET",
        "http://h/",
    )


def test_week_late_requests_are_deduplicated_from_state_alone(
    spark, tmp_path, output, monkeypatch
):
    run_batch = make_incremental_runner(
        spark, tmp_path, output, "stream_suppress_repeats", "requests"
    )
    # These requests span several state blocks.
    run_batch(
        [make_read_request(n, 2.5 * n) for n in range(1000)]
        + [make_read_request(1000, 7 * 86_400)]
    )
    read_paths, original_read = [], Table.read
    monkeypatch.setattr(
        Table,
        "read",
        lambda table: read_paths.append(table.path) or original_read(table),
    )
    result = run_batch(
        [make_read_request(2000 + n, 0.625 * n) for n in range(4000)]
        + [make_read_request(0, 0)]
    )
    assert read_paths == [f"{output.path}/decisions"]
    rows = check_result("stream_suppress_repeats", result, Tables(tmp_path))
    assert sum(row.passed for row in rows) == 2001


def test_horizon_evicts_old_state_and_drops_requests_behind_watermark(
    spark, tmp_path, output
):
    job = "stream_suppress_repeats"
    run_batch = make_incremental_runner(
        spark, tmp_path, output, job, "requests", horizon="1 day"
    )
    run_batch(
        [make_read_request(n, 3600 * n) for n in range(9)]
        + [make_read_request(9, 7 * 86_400)]
    )
    decisions = run_batch(
        [make_read_request(10, 5), make_read_request(11, 7 * 86_400 - 1)]
    ).select("request_id", "passed")
    assert dict(decisions.collect()) == {**dict.fromkeys(range(10), True), 11: False}
    state_reader = spark.read.format("statestore").options(
        operatorId=1, stateVarName="blocks"
    )
    assert state_reader.load(f"{output.path}/checkpoint").count() == 1


def test_late_exchanges_extend_and_merge_sessions_across_state_blocks(
    spark, tmp_path, output
):
    def make_exchanges(first_id, minutes):
        timestamps = (NOON + timedelta(minutes=n) for n in minutes)
        return [
            (n, ts, "ann", "GET", "http://h/", 200)
            for n, ts in enumerate(timestamps, first_id)
        ]

    run_batch = make_incremental_runner(
        spark, tmp_path, output, "stream_caller_sessions", "raw_responses"
    )
    on_the_hour = range(0, 120_000, 60)
    on_the_half_hour = range(30, 100_000, 60)
    for first_id, minutes in (
        (0, on_the_hour),
        (10_000, on_the_half_hour),
        (20_000, [-30, 50_001, 110_010]),
    ):
        sessions = run_batch(make_exchanges(first_id, minutes))
        check_result("stream_caller_sessions", sessions, Tables(tmp_path))


def test_retention_expires_exchanges_payloads_and_data_files(spark, tmp_path, output):
    def make_exchange(response_id, day, url, status, body):
        return (
            response_id,
            NOON + timedelta(days=day),
            None,
            "GET",
            url,
            status,
            [],
            body,
        )

    input_dir = tmp_path / "raw_responses.parquet"
    input_dir.mkdir()
    old_rows = [
        make_exchange(1, 0, "a", 200, b"one"),
        make_exchange(2, 0, "b", 200, b"two"),
    ]
    old_rows += [make_exchange(3, 0, "a", 500, b"three")]
    new_rows = [
        make_exchange(4, 2, "b", 200, gzip.compress(b"one")),
        make_exchange(5, 1, "c", 404, None),
    ]
    for file_name, rows in (("old", old_rows), ("new", new_rows)):
        write_table(input_dir, "raw_responses", rows, file_name)
    os.utime(input_dir / "old.parquet", (time.time() - 60,) * 2)

    def run_and_get_retained_ids():
        result = JOBS["stream_retain_responses"](
            spark, str(tmp_path), output.path, 2, days=2
        )
        assert_same_rows(
            rows := result.collect(), stream_retain_responses(Tables(tmp_path), 2)
        )
        assert sorted(row.payload for row in output("payloads").collect()) == [
            b"",
            b"one",
        ]
        return sorted(row.response_id for row in rows)

    assert run_and_get_retained_ids() == [1, 4, 5]
    assert spark.read.parquet(f"{output.path}/payloads").count() == 2
    write_table(
        input_dir,
        "raw_responses",
        [*old_rows, make_exchange(0, -9, "a", 200, b"zero")],
        "again",
    )
    assert run_and_get_retained_ids() == [1, 4, 5]


@pytest.mark.parametrize("n_commits", [4, 5])
def test_retention_recovers_from_crash_between_commits(
    spark, odd, output, monkeypatch, n_commits
):
    original_upsert = Table.upsert
    commit_counter = count(1)

    def upsert_then_crash(*args):
        original_upsert(*args)
        if next(commit_counter) == n_commits:
            raise InterruptedError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Table, "upsert", upsert_then_crash)
        JOBS["stream_retain_responses"](spark, odd.folder, output.path, batches=2)
    rows = check_job(
        spark, "stream_retain_responses", odd, output=output.path, batches=2
    )
    assert output("payloads").count() == len({row.payload_md5 for row in rows})


def test_retention_handles_initially_empty_log(spark, tmp_path, output):
    write_table(tmp_path, "raw_responses", [])
    assert (
        JOBS["stream_retain_responses"](spark, str(tmp_path), output.path).collect()
        == []
    )
