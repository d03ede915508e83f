"""Suppress read requests that duplicate another one queued shortly before or after.

Only ids and timestamps go to the stateful processor, as one row per request key and Arrow batch, so
a hot key costs its task 16 bytes per read. The full rows bypass the processor and are joined to its
results by id.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import cache

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from fetchframe.functions.times import epoch_micros
from fetchframe.operators.requests import request_key
from fetchframe.plans.copies import deduplicate_by_key
from fetchframe.streaming.horizon import (
    EVENT_TIME_COLUMN,
    deduplicate_within_watermark,
    to_event_time,
)
from fetchframe.streaming.state import BlockStateStore, pre_aggregate

# Each state block covers a time range in which at most this many identical reads can pass.
_TIMESTAMPS_PER_BLOCK = 1024


def suppress_duplicate_reads(
    reads: DataFrame, ttl_ms: int, watermark_delay: str = ""
) -> DataFrame:
    """Return the union of the reads, deduplicated by id, and the ids that pass the TTL check.

    Apply ``with_passed_flag`` to each batch of the result. No two identical reads within ``ttl_ms``
    of each other both pass, and a read is only suppressed by one that passes, however late it
    arrives. With a ``watermark_delay`` such as "1 day", reads behind the watermark are dropped
    instead, and timers evict all state for older ones.
    """
    queued_micros = epoch_micros("queued_at")
    if watermark_delay:
        watermarked = deduplicate_within_watermark(
            reads, "request_id", to_event_time("queued_at"), watermark_delay
        )
        deduplicated = candidates = watermarked.drop(EVENT_TIME_COLUMN)
    else:
        # A redelivered read cannot pass: it is within the TTL of itself or the read that suppressed it.
        deduplicated = deduplicate_by_key(reads, "request_id")
        candidates = reads
    keyed = candidates.select(
        F.hex(request_key(reads)).alias("key"), "request_id", queued_micros.alias("at")
    )
    aggregated = pre_aggregate(
        keyed, ["key"], ids=("request_id", "list"), times=("at", "list")
    )
    passing_ids = aggregated.groupBy("key").transformWithState(
        _TtlDeduplicator((ttl_ms + 1) * 1000, forgets=bool(watermark_delay)),
        "passing_id bigint",
        "Append",
        "EventTime" if watermark_delay else "None",
    )
    return deduplicated.unionByName(passing_ids, allowMissingColumns=True)


def with_passed_flag(batch: DataFrame) -> DataFrame:
    """Return the reads in a ``suppress_duplicate_reads`` batch with a boolean ``passed`` column."""
    passing_ids = batch.selectExpr(
        "passing_id AS request_id", "true AS passed"
    ).dropna()
    reads = batch.filter(F.col("passing_id").isNull()).drop("passing_id")
    return reads.join(passing_ids, "request_id", "left").fillna(False, ["passed"])


class _TtlDeduplicator(StatefulProcessor):
    """Tracks the timestamps at which a request key passed, which are at least ``gap_micros`` apart."""

    def __init__(self, gap_micros: int, forgets: bool):
        self._gap = gap_micros
        self._width = gap_micros * _TIMESTAMPS_PER_BLOCK
        self._forgets = forgets

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle, self._blocks = handle, BlockStateStore(handle)

    def handleInputRows(
        self, key, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        get_passed_times = cache(self._blocks.get)
        dirty_blocks = set()
        for row in rows:
            for timestamp, request_id in sorted(zip(row.times, row.ids)):
                low, high = timestamp - self._gap, timestamp + self._gap - 1
                nearby_times = map(
                    get_passed_times, {(low + 1) // self._width, high // self._width}
                )
                if all(
                    bisect_right(times, low) == bisect_right(times, high)
                    for times in nearby_times
                ):
                    insort(get_passed_times(timestamp // self._width), timestamp)
                    dirty_blocks.add(timestamp // self._width)
                    yield Row(passing_id=request_id)
        for block in dirty_blocks:
            self._blocks.put(block, get_passed_times(block))
            if self._forgets:
                self._handle.registerTimer(
                    ((block + 1) * self._width + self._gap) // 1000
                )

    def handleExpiredTimer(
        self, key, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        self._blocks.put(
            expiredTimerInfo.getExpiryTimeInMs() * 1000 // self._width - 1, []
        )
        return iter(())
