"""Streaming jobs. Each takes in what has arrived, in about ``batches`` batches, and then stops.

Run again with the same ``output``, a job resumes from its checkpoint without losing or doubling
rows, and picks up the files that were added to its input folder in the meantime. With the session
setting ``spark.fetchframe.stream_interval`` ("30 seconds"), it keeps running and looks that often.

A row counts once however late it comes, so the state grows. To bound it, choose one of these before
a job's first run:

- ``remember`` ("7 days"), for the jobs that send: how long an id is known after it arrives. No
  request is ever dropped, but a copy that arrives later than that may be sent and stored again.
- ``horizon`` ("1 day"), for the jobs that judge and summarise: how far a row's own time may lie
  behind the newest. Later rows are dropped, and what only they could change is cleared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchframe.functions.urls import is_valid_url
from fetchframe.jobs.workspace import Workspace, get_queued_requests
from fetchframe.operators.delivery import send_writes
from fetchframe.operators.fetch import body_size_and_md5, dead_letters, fetch
from fetchframe.operators.requests import address
from fetchframe.options import FetchOptions
from fetchframe.plans.lineage import release_materialized
from fetchframe.protocol import READ_VERBS, WRITE_VERBS
from fetchframe.sources.tables import DELETED_COLUMN
from fetchframe.sources.web import BatchHttpClient
from fetchframe.streaming import confirmations, monitoring, repeats, visits
from fetchframe.streaming.retention import ResponseStore
from fetchframe.streaming.runner import run_available_now
from fetchframe.streaming.throttle import ThrottledFetcher, ThrottlePolicy


def stream_fetch(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    batches: int = 3,
    remember: str = "",
    **settings,
) -> DataFrame:
    """Fetch reads as they arrive, and append their typed responses to ``responses``."""
    work = Workspace(spark, inputs, output, web, settings)
    responses = work.table("responses")
    servers = work.web(follow_redirects=False)
    segments = work.table("segments")

    def fetch_batch(reads: DataFrame, batch_id: int) -> None:
        if not responses.has_batch(batch_id):
            responses.append(
                fetched := fetch(reads, servers, segments=segments), batch_id
            )
            release_materialized(fetched)

    reads = get_queued_requests(
        work.stream("requests", batches), READ_VERBS, remember=remember
    )
    run_available_now(reads, fetch_batch, work.checkpoint)
    answer = ["outcome", "status", "content_type", *body_size_and_md5()]
    return responses.read().select("request_id", "queued_at", "verb", *answer)


def stream_deliver(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    batches: int = 3,
    remember: str = "",
    **settings,
) -> DataFrame:
    """Deliver writes as they arrive, into ``receipts``; refused ones go to ``dead_letters``."""
    work = Workspace(spark, inputs, output, web, settings)
    receipts = work.table("receipts")
    undelivered = work.table("dead_letters")
    servers = work.web(follow_redirects=False)

    def deliver_batch(writes: DataFrame, batch_id: int) -> None:
        batch = F.lit(batch_id).cast("bigint").alias("stream_batch")
        sent = receipts.append(
            send_writes(writes, servers, "request_id", batch), batch_id
        )
        refused = sent.filter("NOT accepted")
        undelivered.append(dead_letters(writes, refused, "request_id"), batch_id)

    writes = get_queued_requests(
        work.stream("requests", batches), WRITE_VERBS, remember=remember
    )
    run_available_now(writes, deliver_batch, work.checkpoint)
    return receipts.read().select(
        "request_id",
        "verb",
        "sent_md5",
        "outcome",
        "status",
        "accepted",
        "stream_batch",
    )


def stream_adaptive_throttle(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    batches: int = 3,
    throttle: ThrottlePolicy = ThrottlePolicy(),
    remember: str = "",
    **settings,
) -> DataFrame:
    """Fetch reads as they arrive, while adapting each origin's concurrency to how it copes.

    ``responses`` records the limit that each request went out under, and ``limits`` holds every
    origin's current limit and pause. A Retry-After is kept in full: the origin's requests wait in
    ``held`` while the others go on. Any that still wait at the end have the outcome ``held``, and a
    later run sends them.
    """
    work = Workspace(spark, inputs, output, web, settings)
    tables = map(work.table, ("responses", "limits", "held", "segments"))
    fetcher = ThrottledFetcher(throttle, work.web(follow_redirects=False), *tables)
    reads = get_queued_requests(
        work.stream("requests", batches), READ_VERBS, remember=remember
    )
    run_available_now(reads, fetcher.fetch_batch, work.checkpoint)
    fetcher.drain()
    return fetcher.report().select(
        "request_id",
        "stream_batch",
        "origin",
        "origin_limit",
        "outcome",
        "status",
        "elapsed_ms",
    )


def stream_suppress_repeats(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    batches: int = 3,
    horizon: str = "",
    **settings,
) -> DataFrame:
    """Let no identical read pass twice within ``cache_ttl_ms``. Nothing is sent.

    The requests that pass are appended to ``passed``, and every verdict to ``decisions``. A
    ``horizon`` such as "1 day" bounds the state, at the price of dropping reads that come later.
    """
    work = Workspace(spark, inputs, output)
    decisions = work.table("decisions")
    passed = work.table("passed")
    ttl_ms = FetchOptions.from_session(spark, **settings).cache_ttl_ms
    described = ["request_id", "verb", "full_url", "queued_at", "passed"]

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        decided = repeats.with_passed_flag(batch)
        decisions.append(decided.select(*described), batch_id)
        passed.append(decided.filter("passed").drop("passed"), batch_id)

    valid = address(work.stream("requests", batches).filter(is_valid_url("url")))
    reads = valid.filter(F.col("verb").isin(*READ_VERBS))
    run_available_now(
        repeats.suppress_duplicate_reads(reads, ttl_ms, horizon),
        store_batch,
        work.checkpoint,
    )
    return decisions.read()


def stream_confirm_writes(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    batches: int = 3,
    deadline_seconds: int = 30,
    horizon: str = "",
) -> DataFrame:
    """Keep ``verdicts``: whether each queued write was accepted within the deadline.

    A write is stored as unconfirmed when it arrives, and revised whenever a confirmation comes.
    """
    work = Workspace(spark, inputs, output)
    verdicts = work.table("verdicts")

    def store_batch(revised: DataFrame, batch_id: int) -> None:
        verdicts.upsert(revised, ["request_id"], batch_id)

    writes = address(work.stream("requests", batches)).filter(
        F.col("verb").isin(*WRITE_VERBS)
    )
    attempts = work.stream("send_log", batches)
    revisions = confirmations.verdicts(writes, attempts, deadline_seconds, horizon)
    run_available_now(revisions, store_batch, work.checkpoint, "update")
    return verdicts.read()


def stream_retain_responses(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    batches: int = 3,
    days: int = 7,
) -> DataFrame:
    """Keep ``exchanges``: the last ``days`` of the stream, and each URL's newest download.

    Each distinct payload is in ``payloads`` once, for as long as a kept exchange has it.
    """
    work = Workspace(spark, inputs, output)
    store = ResponseStore(work.table("exchanges"), work.table("payloads"), days)
    log = work.stream("raw_responses", batches)
    run_available_now(log, lambda batch, _: store.take_in(batch), work.checkpoint)
    exchange = ["response_id", "url", "fetched_at", "status"]
    return store.report().select(
        *exchange, "kept_as", "payload_bytes", "payload_md5", "n_sharing"
    )


def stream_latest_responses(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    batches: int = 3,
    horizon: str = "",
) -> DataFrame:
    """Keep ``latest``, each URL's newest state, up to date from the stream of exchanges.

    With a ``horizon`` the state has one row per URL, and the ids of the recent exchanges only.
    """
    work = Workspace(spark, inputs, output)
    latest = work.table("latest")

    def store_batch(changed: DataFrame, batch_id: int) -> None:
        latest.upsert(changed, ["url"], batch_id)

    states = monitoring.get_latest_url_states(
        work.stream("raw_responses", batches), horizon
    )
    run_available_now(states, store_batch, work.checkpoint, "update")
    return latest.read()


def stream_failure_alerts(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    batches: int = 3,
    min_failures: int = 3,
    min_share: float = 0.5,
    horizon: str = "",
) -> DataFrame:
    """Keep ``alerts``: the sliding hours in which an origin mostly failed.

    An alert is withdrawn when late successes take its hour below ``min_share``.
    """
    work = Workspace(spark, inputs, output)
    alerts = work.table("alerts")
    log = work.stream("raw_responses", batches)

    def store_batch(changed: DataFrame, batch_id: int) -> None:
        withdrawn = F.col("failure_share") < min_share
        alerts.upsert(
            changed.withColumn(DELETED_COLUMN, withdrawn),
            ["origin", "window_start"],
            batch_id,
        )

    hours = monitoring.count_failures_by_window(log, "1 hour", "15 minutes", horizon)
    # Failures only ever add up, so an hour with fewer has never been an alert.
    suspects = hours.filter(F.col("n_failures") >= min_failures)
    run_available_now(suspects, store_batch, work.checkpoint, "update")
    return alerts.read()


def stream_caller_sessions(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    batches: int = 3,
    gap_seconds: int = 1800,
    horizon: str = "",
) -> DataFrame:
    """Keep ``sessions``: the visits of one caller to one origin, with their size and failures.

    A late exchange can join two sessions. A batch writes only the sessions that it changes.
    """
    work = Workspace(spark, inputs, output)
    sessions = work.table("sessions")
    log = work.stream("raw_responses", batches)

    def store_batch(changes: DataFrame, batch_id: int) -> None:
        sessions.upsert(changes, visits.SESSION_KEYS, batch_id)

    run_available_now(
        visits.stream_session_upserts(log, gap_seconds, horizon),
        store_batch,
        work.checkpoint,
    )
    return sessions.read()
