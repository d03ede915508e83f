"""Tests for job side effects: requests sent, tables written and behavior on rerun.

Requests go through the live HTTP client, with fake servers replacing its sockets.
"""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fetchframe import RecordedWeb, fetch
from fetchframe.cli import JOBS
from fetchframe.operators import cache, feeds, freshness
from fetchframe.sources.inputs import read_input
from fetchframe.sources.tables import Table
from tests.brute_force import basics as b
from tests.brute_force import files, sending
from tests.checking import check_job
from tests.odd_tables import HOT_ORIGIN, write_table


@pytest.fixture
def run(spark, odd, servers, output):
    """Run a job against the fake servers, optionally verify it, and return (rows, requests sent)."""

    def run_job(name, check=True, **kwargs):
        kwargs |= {"output": output.path, "web": servers.web()}
        if check:
            return check_job(spark, name, odd, **kwargs), servers.asked()
        return JOBS[name](spark, odd.folder, **kwargs).collect(), servers.asked()

    return run_job


def ids(rows, column="request_id"):
    return sorted(
        row[column] for row in (rows if isinstance(rows, list) else rows.collect())
    )


def header_values(request, name):
    return [value for key, value in request.headers if key.lower() == name]


def test_fetch_stores_each_request_once_and_quarantines_failures(run, output):
    rows, _ = run("fetch_requests")
    failed = [row for row in rows if row.outcome != "answered"]
    assert ids(output("quarantine").filter("error IS NOT NULL")) == ids(failed)
    assert {"headers", "cookies", "body"} <= set(output("responses").columns)
    assert run("fetch_requests")[1] == []


def test_routed_fetch_uses_per_row_proxy(run, odd):
    rows, requests = run(
        "fetch_live_through_proxy", check=False, follow_redirects=False
    )
    unrouted = {key for key, _, _, port, _ in sending.proxy_routes(odd) if port is None}
    assert sorted((row.request_id, row.status) for row in rows) == sorted(
        (
            r.request_id,
            None if r.request_id in unrouted else odd.send(r.full_url).status,
        )
        for r in odd.requests()
    )
    assert {
        row.request_id for row in rows if row.error == "proxy port is unreadable"
    } == unrouted
    assert unrouted and len(requests) == len(odd.requests(only_valid=True)) - len(
        unrouted
    )
    assert {tuple(r.proxy) for r in requests if r.url == HOT_ORIGIN + "/hop20"} == {
        ("first.test", 80, None)
    }
    assert {r.proxy for r in requests if r.url == HOT_ORIGIN + "/p1"} == {None}


def test_reading_multiple_fields_sends_each_request_once(spark, odd, servers):
    JOBS["get_text"](
        spark, odd.folder, web=servers.web(follow_redirects=False)
    ).collect()
    assert len(servers.asked()) == len(odd.requests(["GET"], only_valid=True))


def test_malformed_json_responses_are_quarantined(run, odd, output):
    run("get_json_records")
    responses = {
        r.request_id: odd.send(r.full_url, follow=True) for r in odd.requests(["GET"])
    }
    malformed = [
        request_id
        for request_id, response in responses.items()
        if (response.status, b.media_type(response)) == (200, "application/json")
        and b.parse_json(response.payload) is b.INVALID_JSON
    ]
    assert malformed and ids(output("quarantine")) == sorted(malformed)


def test_lookup_api_is_called_once_per_distinct_key(run):
    rows, requests = run("enrich_customers", check=False, follow_redirects=False)
    assert sorted(request.url for request in requests) == sorted(
        {row.full_url for row in rows}
    )


def test_retries_are_counted_and_failures_are_dead_lettered(run, output):
    rows, requests = run("fetch_with_retries")
    assert len(requests) == sum(row.attempts for row in rows)
    assert not any(
        request.attempt > 1 for request in requests if request.verb in ("POST", "PATCH")
    )
    assert ids(output("dead_letters")) == ids(
        [row for row in rows if row.status is None]
    )


def test_strict_mode_fails_the_job_and_stores_nothing(spark, odd, output):
    with pytest.raises(Exception, match="request failed"):
        JOBS["fetch_fail_fast"](spark, odd.folder, output.path, on_error="fail")
    with pytest.raises(FileNotFoundError):
        output("responses")


def test_incremental_fetch_skips_completed_requests(run):
    rows, requests = run("fetch_incremental")
    assert len(requests) == sum(row.attempts for row in rows)
    _, requests = run("fetch_incremental", check=False, first_run_until="")
    assert len(requests) == sum(row.outcome == "failed" for row in rows)


def test_identical_reads_are_deduplicated(spark, odd, servers):
    rows = check_job(spark, "fetch_distinct", odd, web=servers.web())
    assert len(servers.asked()) == len({row.leader_id for row in rows}) < len(rows)


def test_cache_hits_skip_requests_and_new_responses_are_cached(run, output):
    rows, requests = run("fetch_cached")
    assert 0 < len(requests) == sum(not row.cache_hit for row in rows) < len(rows)
    fetched = [row for row in rows if not row.cache_hit and row.outcome == "answered"]
    assert len(set(ids(output("new_entries"), "entry_id"))) == len(fetched)
    assert len(run("fetch_cached", check=False, cache=False)[1]) == len(rows)


def test_cache_compaction_is_idempotent(spark, odd, output):
    rows = check_job(spark, "compact_cache", odd, output=output.path)
    recompacted_df = cache.compact(
        output("response_cache").drop("age_ms", "n_replaced"), 1000
    )
    assert ids(recompacted_df, "entry_id") == ids(rows, "entry_id")


def test_writes_are_sent_once_with_stable_idempotency_key_and_one_content_type(
    run, output
):
    rows, requests = run("deliver_writes")
    keys = sorted(row.idempotency_key for row in rows if row.outcome != "invalid_url")
    assert (
        sorted(key for r in requests for key in header_values(r, "idempotency-key"))
        == keys
    )
    assert all(
        len(header_values(r, "content-type")) == (r.verb != "DELETE") for r in requests
    )
    assert ids(output("dead_letters")) == ids([row for row in rows if not row.accepted])
    assert run("deliver_writes")[1] == []

    states, requests = run("resume_delivery")
    assert len(requests) == sum(row.outcome in ("answered", "failed") for row in states)
    assert {
        key for r in requests for key in header_values(r, "idempotency-key")
    } <= set(keys)


def test_resumed_delivery_appends_to_send_log(run, odd, output):
    rows, _ = run("resume_delivery")
    n_open = sum(row.state == "open" for row in rows)
    assert output("send_log").count() == len(odd.raw("send_log")) + n_open
    rerun_states = {
        row.request_id: row.state for row in run("resume_delivery", check=False)[0]
    }
    assert all(
        rerun_states[row.request_id] == "done"
        for row in rows
        if b.is_success(row.status)
    )


def test_batches_are_resent_until_accepted(run, odd):
    assert (
        len(
            run("post_rows_in_batches", check=False, endpoint="https://down.example/")[
                1
            ]
        )
        == 4
    )
    _, requests = run("post_rows_in_batches")
    batches = [
        [json.loads(line) for line in r.body.encode("latin-1").splitlines()]
        for r in requests
    ]
    documents = sorted(odd.rows("documents"), key=lambda d: d.doc_id)
    expected = [{"doc_id": d.doc_id, "lang": d.lang, "text": d.text} for d in documents]
    assert sum(sorted(batches, key=lambda batch: batch[0]["doc_id"]), []) == expected
    assert run("post_rows_in_batches")[1] == []


def test_put_sends_only_latest_state(run):
    rows, requests = run("put_latest_state")
    assert sorted(b.md5(r.body.encode("latin-1")) for r in requests) == ids(
        rows, "sent_md5"
    )


def test_upload_content_type_includes_multipart_boundary(run, output):
    rows, requests = run("upload_files")
    content_types = [
        value
        for request in requests
        for value in header_values(request, "content-type")
    ]
    sent = [row for row in rows if row.outcome != "invalid_url"]
    assert sorted(content_types) == sorted(
        f"multipart/form-data; boundary={row.boundary}" for row in sent
    )
    failed = [row for row in rows if row.status is None]
    assert ids(output("quarantine"), "upload_id") == ids(failed, "upload_id")


def test_deletes_with_invalid_url_and_forms_without_response_are_quarantined(
    run, odd, output
):
    run("bulk_delete")
    invalid = [r.request_id for r in odd.requests(["DELETE"]) if not b.valid(r.url)]
    assert invalid and ids(output("quarantine")) == sorted(invalid)

    output.path += "-forms"
    failed = [row for row in run("submit_forms")[0] if row.status is None]
    assert failed and ids(output("quarantine"), "post_id") == ids(failed, "post_id")


def test_rows_are_resent_until_accepted(run):
    rows, _ = run("post_rows_as_json", check=False, endpoint="https://down.example/")
    assert len(run("post_rows_as_json")[1]) == len(rows)
    assert run("post_rows_as_json")[1] == []


def test_only_latest_capture_per_page_is_fetched(run):
    rows, requests = run("extract_latest_captures", check=False)
    assert (
        len(requests)
        == len({row.page_url for row in rows})
        < sum(row.n_captures for row in rows)
    )


def test_digest_mismatches_are_reported(spark, odd, output):
    rows = check_job(spark, "verify_archive_digests", odd, output=output.path)
    mismatch_counts = Counter(row.url for row in output("differing").collect())
    assert mismatch_counts and mismatch_counts == Counter(
        {row.url: row.n_differing for row in rows}
    )


def test_restart_does_not_resend_posts(run):
    run("create_then_read")
    assert {request.verb for request in run("create_then_read")[1]} <= {"GET"}


def test_only_usable_archive_ranges_are_requested(run, odd, output):
    rows, requests = run("read_archive_ranges", check=False)
    assert len(requests) == sum(map(files.usable, odd.rows("range_index")))
    assert all(header_values(request, "range") for request in requests)
    unread = [row for row in rows if row.result != "read"]
    assert ids(output("quarantine"), "record_id") == ids(unread, "record_id")
    assert run("read_archive_ranges", check=False)[1] == []


def test_non_capture_records_are_quarantined(spark, odd, output):
    rows = check_job(spark, "parse_archive_records", odd, output=output.path)
    read_ids = {row[0] for row in files.read_archive_ranges(odd) if row[2] == "read"}
    rejected = sorted(read_ids - set(ids(rows, "record_id")))
    assert (
        rejected
        and ids(output("quarantine").filter("record IS NOT NULL"), "record_id")
        == rejected
    )


def test_merged_ranges_need_fewer_requests(run):
    rows, requests = run("read_merged_ranges", check=False)
    assert len(requests) < len(rows) / 2


def test_downloaded_files_are_stored_in_full_and_not_refetched(run, odd, output):
    _, requests = run("download_in_ranges", check=False)
    contents = {row.url: row.content for row in output("segments").collect()}
    assert all(contents.get(a.url, b"") == a.content for a in odd.rows("archives"))
    assert sum(r.verb == "GET" and "whole" in r.url for r in requests) == 1
    assert not any(r.verb == "GET" for r in run("download_in_ranges", check=False)[1])


def test_validation_quarantines_blocked_requests_and_rejects_invalid_schema(
    spark, odd, output, tmp_path
):
    rows = check_job(spark, "validate_requests", odd, output=output.path)
    blocked = {row.request_id for row in rows if row.blocking}
    assert ids(output("quarantine")) == sorted(blocked)
    assert ids(output("clean")) == sorted(odd.by_key("requests").keys() - blocked)

    invalid_df = (
        read_input(spark, odd.folder, "requests")
        .drop("caller")
        .withColumn("url", F.lit(1))
    )
    invalid_df.write.parquet(str(tmp_path / "requests.parquet"))
    with pytest.raises(
        ValueError, match="caller should be string but is missing; url .* is int"
    ):
        JOBS["validate_requests"](spark, str(tmp_path))


def test_rerunning_a_day_overwrites_only_its_partition(spark, odd, output):
    check_job(spark, "shape_responses", odd, output=output.path)
    check_job(spark, "shape_responses", odd, output=output.path, day="2025-03-10")
    rewritten = [
        path for path in output("responses").inputFiles() if "commit=2" in path
    ]
    assert rewritten and all("fetch_day=2025-03-10" in path for path in rewritten)
    assert output("unanswered").count() == sum(row.status is None for row in odd.log())


def test_export_overwrites_previous_output(spark, odd, output):
    for _ in range(2):
        rows = check_job(spark, "export_usable_payloads", odd, output=output.path)
    exported_df = spark.read.parquet(f"{output.path}/payloads")
    assert ids(exported_df, "response_id") == ids(rows, "response_id")
    partition_dirs = {path.rpartition("/")[0] for path in exported_df.inputFiles()}
    assert len(partition_dirs) == len({row.media_type for row in rows})


def test_applying_snapshot_changes_is_idempotent(spark, run, output):
    run("refresh_snapshot")
    expected = sorted(output("snapshot").collect())
    actual_df = freshness.apply_changes(
        Table(spark, output.path + "/snapshot"), output("changes")
    )
    assert sorted(actual_df.collect()) == expected


def test_version_payloads_match_their_md5(spark, odd, output):
    JOBS["content_versions"](spark, odd.folder, output.path)
    assert all(
        b.md5(row.payload) == row.payload_md5 for row in output("versions").collect()
    )


def test_stale_pages_become_conditional_requests(spark, odd, servers, output):
    rows = check_job(spark, "due_for_refetch", odd, output=output.path)
    fetch(
        output("requests"), servers.web(on_error="keep", follow_redirects=False)
    ).collect()
    sent_etags = [
        value for r in servers.asked() for value in header_values(r, "if-none-match")
    ]
    rows_with_etag = [
        row for row in rows if row.if_none_match is not None and b.valid(row.url)
    ]
    assert sent_etags and sorted(sent_etags) == ids(rows_with_etag, "if_none_match")


def test_recording_built_from_log_can_be_replayed(spark, odd, output):
    JOBS["record_replies"](spark, odd.folder, output.path)
    web = RecordedWeb(output("replies"), on_error="keep")
    row = fetch(spark.sql("SELECT 'http://m.example/tail30' AS url"), web).first()
    assert (row.n_redirects, row.final_url) == (7, "http://m.example/tail37")


@pytest.mark.parametrize("name", ["trace_redirects", "resolve_final_urls"])
def test_live_redirects_match_recorded_redirects(run, name):
    run(name)


def test_interrupted_feed_pagination_resumes_from_last_page(
    spark, run, servers, output, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(feeds, "_unfinished", interrupt)
        run("page_through_feeds")
    assert servers.asked() and output("pages").agg(F.max("page_no")).first()[0] == 32

    _, requests = run("page_through_feeds")
    assert {r.url for r in requests if "long" in r.url} == {
        f"{HOT_ORIGIN}/feed/long?page={n}" for n in range(32, 70)
    }
    assert len(run("sync_feed_items")[1]) > len(requests)
    assert output("quarantine").filter("element IS NOT NULL").count() > 0


def test_crawl_resumes_from_last_depth_without_refetching(run):
    _, first = run("crawl_sites", check=False, max_depth=1)
    _, second = run("crawl_sites")
    assert (
        second and max(Counter(request.url for request in first + second).values()) == 1
    )


def test_only_a_deterministic_sample_is_probed(run):
    rows, first = run("sampled_availability", check=False, sample_size=5)
    _, second = run("sampled_availability", check=False, sample_size=5)
    assert (
        len(first)
        == sum(min(row.n_urls, 5) for row in rows)
        < sum(row.n_urls for row in rows)
    )
    assert sorted(request.url for request in first) == sorted(
        request.url for request in second
    )
