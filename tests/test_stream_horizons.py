"""Tests that streams evict state past the horizon and keep results for all rows within it."""

import time
from datetime import timedelta

import pytest

from tests.checking import check_job
from tests.odd_tables import write_table
from tests.test_streams import NOON, make_incremental_runner

WEEK_MINUTES = 7 * 24 * 60


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def exchanges(first_id, minutes, status=200):
    return [
        (n, minutes_after_noon(m), "ann", "GET", "http://h/", status)
        for n, m in enumerate(minutes, first_id)
    ]


def state(spark, output, operator_id, **options):
    reader = spark.read.format("statestore").options(operatorId=operator_id, **options)
    return reader.load(f"{output.path}/checkpoint")


@pytest.mark.parametrize(
    ("name", "option"),
    [
        ("stream_adaptive_throttle", "remember"),
        ("stream_confirm_writes", "horizon"),
        ("stream_latest_responses", "horizon"),
        ("stream_failure_alerts", "horizon"),
        ("stream_caller_sessions", "horizon"),
    ],
)
def test_horizon_covering_all_rows_does_not_change_results(spark, odd, name, option):
    check_job(spark, name, odd, batches=2, **{option: "3650 days"})


def test_closed_windows_are_evicted_from_state_and_keep_alerts(spark, tmp_path, output):
    job = "stream_failure_alerts"
    run_batch = make_incremental_runner(
        spark, tmp_path, output, job, "raw_responses", horizon="1 day"
    )
    run_batch(exchanges(0, [0, 0, 0, WEEK_MINUTES, WEEK_MINUTES, WEEK_MINUTES], 500))
    alerts = run_batch(exchanges(10, [0] * 4 + [WEEK_MINUTES] * 4)).collect()
    assert sorted(row.window_start for row in alerts) == [
        minutes_after_noon(-45),
        minutes_after_noon(-30),
        minutes_after_noon(-15),
        minutes_after_noon(0),
    ]
    assert [state(spark, output, operator_id).count() for operator_id in (0, 1)] == [
        4,
        7,
    ]


def test_timers_evict_only_sessions_that_cannot_be_extended(spark, tmp_path, output):
    job = "stream_caller_sessions"
    run_batch = make_incremental_runner(
        spark, tmp_path, output, job, "raw_responses", horizon="1 hour"
    )
    # One session crosses a state block boundary; the second-to-last ends just before the watermark.
    last_minute = 9 * WEEK_MINUTES
    run_batch(
        exchanges(
            0,
            [
                *range(0, 4 * WEEK_MINUTES + 1, 30),
                5 * WEEK_MINUTES,
                last_minute - 70,
                last_minute,
            ],
        )
    )
    sessions = run_batch(
        exchanges(10_000, [5 * WEEK_MINUTES + 1, last_minute - 45])
    ).collect()
    assert sorted((row.started_at, row.ended_at) for row in sessions) == [
        (minutes_after_noon(0), minutes_after_noon(4 * WEEK_MINUTES)),
        (minutes_after_noon(5 * WEEK_MINUTES), minutes_after_noon(5 * WEEK_MINUTES)),
        (minutes_after_noon(last_minute - 70), minutes_after_noon(last_minute - 45)),
        (minutes_after_noon(last_minute), minutes_after_noon(last_minute)),
    ]
    blocks = state(spark, output, 0, stateVarName="blocks").select(
        "user_map_value.numbers"
    )
    assert sum(len(row.numbers) for row in blocks.collect()) == 2 * 5 * 8


def test_confirmation_state_is_evicted_after_slower_stream_catches_up(
    spark, tmp_path, output
):
    log_dir = tmp_path / "send_log.parquet"
    log_dir.mkdir()
    run_batch = make_incremental_runner(
        spark, tmp_path, output, "stream_confirm_writes", "requests", horizon="1 day"
    )

    def confirm_writes(write_ids, sent_ids):
        log_rows = [
            (n, 1, minutes_after_noon(n * WEEK_MINUTES + 0.25), 200) for n in sent_ids
        ]
        write_table(log_dir, "send_log", log_rows, f"from{sent_ids[0]}")
        confirmations = run_batch(
            [
                (n, 0, minutes_after_noon(n * WEEK_MINUTES), None, "PUT", "http://h/")
                for n in write_ids
            ]
        )
        return dict(confirmations.select("request_id", "confirmed").collect())

    assert confirm_writes([0, 1, 2], [0]) == {0: True, 1: False, 2: False}
    assert confirm_writes([3], [1, 3]) == {0: True, 1: True, 2: False, 3: True}
    assert {row.key.request_id for row in state(spark, output, 0).collect()} == {3}


@pytest.mark.parametrize(
    ("job", "verb"), [("stream_fetch", "GET"), ("stream_deliver", "PUT")]
)
def test_dedup_state_expires_without_dropping_late_requests(
    spark, tmp_path, output, job, verb
):
    write_table(tmp_path, "replies", [("http://h/", 200)])
    run_batch = make_incremental_runner(
        spark, tmp_path, output, job, "requests", remember="1 second"
    )
    run_batch([(n, 0, NOON, None, verb, "http://h/") for n in (0, 1, 1)])
    time.sleep(2)
    rows = run_batch(
        [(2, 0, minutes_after_noon(-50 * WEEK_MINUTES), None, verb, "http://h/")]
    ).collect()
    assert sorted(row.request_id for row in rows) == [0, 1, 2]
    assert [row.key.request_id for row in state(spark, output, 0).collect()] == [2]
