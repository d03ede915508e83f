"""Adjust per-origin concurrency between batches: additive increase, multiplicative decrease (AIMD)."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fetchframe.functions.headers import retry_after_seconds
from fetchframe.functions.pairs import column_as_pairs
from fetchframe.functions.times import plus_seconds
from fetchframe.functions.urls import url_origin
from fetchframe.operators.fetch import fetch
from fetchframe.plans.joins import lookup
from fetchframe.plans.lineage import release_materialized
from fetchframe.protocol import HELD, TIMED_OUT
from fetchframe.sources.tables import DELETED_COLUMN, Table
from fetchframe.sources.web import BatchHttpClient


@dataclass(frozen=True)
class ThrottlePolicy:
    """Policy for adaptive per-origin concurrency limits.

    Attributes:
        start: Initial concurrency limit for a new origin.
        ceiling: Maximum concurrency limit for an origin.
        step: Amount added to the limit after a healthy batch.
        slow_ms: Latency above which a response counts as slow. Timeouts also count as slow.
        slow_share: Fraction of slow responses in a batch at which the limit is halved.
        patience_seconds: How long a job that has caught up waits for a paused origin. Requests
            that are paused for longer stay deferred until a later run.
    """

    start: int = 8
    ceiling: int = 32
    step: int = 4
    slow_ms: int = 2_000
    slow_share: float = 0.2
    patience_seconds: int = 120

    def assign(self, requests: DataFrame, limits: DataFrame | None) -> DataFrame:
        """Add ``origin``, its ``origin_limit``, and the end of its pause as ``not_before``."""
        requests = requests.withColumn("origin", url_origin("full_url"))
        if limits is None:
            null_timestamp = F.lit(None).cast("timestamp")
            return requests.withColumns(
                {"origin_limit": F.lit(self.start), "not_before": null_timestamp}
            )
        current_limits = limits.select("origin", "origin_limit", "not_before")
        return lookup(requests, current_limits, "origin").fillna(
            self.start, ["origin_limit"]
        )

    def adjust(self, responses: DataFrame) -> DataFrame:
        """Compute each origin's next limit, and the reason for it, from a batch of responses."""
        retry_after = retry_after_seconds(column_as_pairs(responses, "headers"))
        pause_seconds = F.max(F.when(F.col("status").isin(429, 503), retry_after))
        is_slow = (F.col("elapsed_ms") > self.slow_ms) | (F.col("error") == TIMED_OUT)
        reason = (
            F.when(
                (F.count_if(F.col("status") == 429) > 0) | pause_seconds.isNotNull(),
                "pushed_back",
            )
            .when(F.count_if(is_slow) >= self.slow_share * F.count("*"), "slow")
            .otherwise("coping")
        )
        limit = F.max("origin_limit")
        increased = F.least(limit + self.step, F.lit(self.ceiling))
        halved = F.greatest(F.shiftright(limit, 1), F.lit(1))
        resume_at = plus_seconds(F.now(), pause_seconds)
        return (
            responses.filter("origin IS NOT NULL")
            .groupBy("origin")
            .agg(
                F.when(reason == "coping", increased)
                .otherwise(halved)
                .alias("origin_limit"),
                F.when(pause_seconds.isNotNull(), resume_at).alias("not_before"),
                reason.alias("reason"),
            )
        )


class ThrottledFetcher:
    """Fetches batches under a ``ThrottlePolicy``, saving requests to paused origins in ``deferred``.

    Tasks never block on a pause, however long it is, so other origins keep making progress.
    """

    def __init__(
        self,
        policy: ThrottlePolicy,
        web: BatchHttpClient,
        responses: Table,
        limits: Table,
        deferred: Table,
        segments: Table | None = None,
    ):
        self._throttle = policy
        self._web = web
        self._segments = segments
        self._responses = responses
        self._limits = limits
        self._held = deferred
        if deferred.exists():
            # The last run may have stopped between sending a deferred request and deleting its row.
            last_sent = responses.spark.read.parquet(responses.newest_folder())
            deferred.replace(deferred.read().join(last_sent, "request_id", "left_anti"))

    def fetch_batch(
        self, reads: DataFrame, batch_id: int | None, now: float | None = None
    ) -> None:
        """Send the new and previously deferred requests that are due, and defer the rest."""
        is_due = F.coalesce(
            F.col("not_before").cast("double") <= (now or time.time()), F.lit(True)
        )
        pending = reads.withColumn("was_held", F.lit(False))
        if self._held.exists():
            resumed = (
                self._held.read().filter(is_due).join(reads, "request_id", "left_anti")
            )
            pending = pending.union(resumed.select(*reads.columns, F.lit(True)))
        limits = self._limits.read() if self._limits.exists() else None
        throttled = self._throttle.assign(pending, limits)

        due = throttled.filter(is_due & F.lit(not self._responses.has_batch(batch_id)))
        fetched = fetch(
            due.drop("not_before", "was_held"), self._web, segments=self._segments
        )
        stream_batch = F.lit(self._responses.version()).cast("bigint")
        sent = self._responses.append(
            fetched.withColumn("stream_batch", stream_batch), batch_id
        )
        self._limits.upsert(self._throttle.adjust(sent), ["origin"], batch_id)
        tombstones = sent.select("request_id", F.lit(True).alias(DELETED_COLUMN))
        changes = throttled.join(tombstones, "request_id", "left").filter(
            f"was_held OR {DELETED_COLUMN} IS NULL"
        )
        self._held.upsert(changes.drop("was_held"), ["request_id"], batch_id)
        release_materialized(fetched)
        for table in (self._limits, self._held):
            table.tidy()

    def drain(self) -> None:
        """Wait for pauses that end within ``patience_seconds``, and send their deferred requests."""
        deadline = time.time() + self._throttle.patience_seconds
        while self._held.exists():
            deferred = self._held.read()
            resume_at = F.zeroifnull(F.col("not_before").cast("double"))
            earliest, latest = deferred.agg(F.min(resume_at), F.max(resume_at)).first()
            if earliest is None or (self._web.is_live and earliest > deadline):
                return
            if self._web.is_live:
                time.sleep(max(earliest - time.time(), 0))
            empty_batch = deferred.drop("origin", "origin_limit", "not_before").limit(0)
            # Replaying recorded responses needs no waiting, so all pauses are treated as elapsed.
            self.fetch_batch(empty_batch, None, None if self._web.is_live else latest)

    def report(self) -> DataFrame:
        """Return the responses, plus a row with the outcome ``held`` for each deferred request."""
        deferred = self._held.read().select(
            "request_id", "origin", "origin_limit", "not_before"
        )
        deferred = deferred.withColumn("outcome", F.lit(HELD))
        return self._responses.read().unionByName(deferred, allowMissingColumns=True)
