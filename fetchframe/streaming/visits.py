"""Sessionize the exchange stream. Late exchanges can extend or merge existing sessions."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    StatefulProcessor,
    StatefulProcessorHandle,
    TimerValues,
)

from fetchframe.functions.statuses import is_failure
from fetchframe.functions.text import byte_count
from fetchframe.functions.times import epoch_micros, from_epoch_micros, time_bucket
from fetchframe.operators.log import with_origin
from fetchframe.sources.tables import DELETED_COLUMN
from fetchframe.streaming.horizon import deduplicate_exchange_stream
from fetchframe.streaming.state import BlockStateStore, pre_aggregate

VISITOR_KEYS = ["caller", "origin"]
SESSION_KEYS = [*VISITOR_KEYS, "started_at"]

_GAPS_PER_BLOCK = 1024
# Sessions that cross a block boundary (at most one per boundary) are stored under this key.
_CROSS_BLOCK_KEY = -(2**63)


class _Session(NamedTuple):
    started_at: int
    ended_at: int
    n_exchanges: int
    n_failures: int
    wire_bytes: int


def stream_session_upserts(
    log: DataFrame, gap_seconds: int, watermark_delay: str = ""
) -> DataFrame:
    """Return a stream of upserts by ``SESSION_KEYS`` that keep each visitor's sessions up to date.

    Exchanges are pre-aggregated into time buckets as wide as the session gap, so a bucket never spans
    two sessions. Even a very active visitor has few buckets per day. With a ``watermark_delay``,
    timers evict a session from state once no exchange can extend it. Its row stays in the table.
    """
    gap_micros = gap_seconds * 1_000_000
    exchanges = deduplicate_exchange_stream(
        with_origin(log).filter("caller IS NOT NULL"),
        watermark_delay,
        *VISITOR_KEYS,
        time_bucket("fetched_at", gap_micros + 1).alias("slot"),
        epoch_micros("fetched_at").alias("at"),
        is_failure("status").cast("bigint").alias("failed"),
        byte_count("body").alias("size"),
    )
    aggs = [
        ("at", "min"),
        ("at", "max"),
        ("at", "count"),
        ("failed", "sum"),
        ("size", "sum"),
    ]
    partial_sessions = pre_aggregate(
        exchanges, [*VISITOR_KEYS, "slot"], **dict(zip(_Session._fields, aggs))
    )
    session_ddl = ", ".join(f"{name} bigint" for name in _Session._fields)
    schema = f"caller string, origin string, {session_ddl}, {DELETED_COLUMN} boolean"
    changes = partial_sessions.groupBy(*VISITOR_KEYS).transformWithState(
        _SessionMerger(gap_micros, forgets=bool(watermark_delay)),
        schema,
        "Append",
        "EventTime" if watermark_delay else "None",
    )
    return changes.withColumns(
        {name: from_epoch_micros(name) for name in _Session._fields[:2]}
    )


class _SessionMerger(StatefulProcessor):
    """Merges a visitor's new partial sessions with the sessions stored in nearby state blocks."""

    def __init__(self, gap_micros: int, forgets: bool):
        self._gap = gap_micros
        self._width = (gap_micros + 1) * _GAPS_PER_BLOCK
        self._forgets = forgets

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle, self._blocks = handle, BlockStateStore(handle)

    def handleInputRows(
        self, key, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        partial_sessions = [
            _Session(*(row[name] for name in _Session._fields)) for row in rows
        ]
        merge_ranges = (
            (s.started_at - self._gap, s.ended_at + self._gap) for s in partial_sessions
        )
        nearby_blocks = {
            _CROSS_BLOCK_KEY,
            *(bound // self._width for bound in chain.from_iterable(merge_ranges)),
        }
        old_state = {block: self._stored(block) for block in nearby_blocks}
        new_state = {block: set() for block in nearby_blocks}
        for session in self._merged(chain(partial_sessions, *old_state.values())):
            start_block = session.started_at // self._width
            end_block = session.ended_at // self._width
            new_state[
                start_block if start_block == end_block else _CROSS_BLOCK_KEY
            ].add(session)
        for block in nearby_blocks:
            if new_state[block] != old_state[block]:
                self._blocks.put(block, sorted(new_state[block]))

        # Delete a stored session's old key if it now starts earlier or was merged into another.
        old_sessions, new_sessions = (
            set().union(*state.values()) for state in (old_state, new_state)
        )
        changes = {s.started_at: (s, True) for s in old_sessions - new_sessions}
        changes |= {s.started_at: (s, False) for s in new_sessions - old_sessions}
        for session, is_deleted in changes.values():
            yield Row(
                **dict(zip(VISITOR_KEYS, key)),
                **session._asdict(),
                **{DELETED_COLUMN: is_deleted},
            )
        if self._forgets:
            end_times = sorted(s.ended_at for s in new_sessions - old_sessions)
            for latest_end_in_block in {
                end // self._width: end for end in end_times
            }.values():
                self._handle.registerTimer(
                    (latest_end_in_block + self._gap) // 1000 + 1
                )

    def handleExpiredTimer(
        self, key, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        # Timers have millisecond precision, so this timer's session ended up to 1 ms before the cutoff.
        cutoff = expiredTimerInfo.getExpiryTimeInMs() * 1000 - self._gap
        for block in {
            _CROSS_BLOCK_KEY,
            (cutoff - 1000) // self._width,
            (cutoff - 1) // self._width,
        }:
            self._blocks.put(
                block, sorted(s for s in self._stored(block) if s.ended_at >= cutoff)
            )
        return iter(())

    def _stored(self, block: int) -> set[_Session]:
        return set(
            map(_Session, *[iter(self._blocks.get(block))] * len(_Session._fields))
        )

    def _merged(self, sessions: Iterator[_Session]) -> Iterator[_Session]:
        current, *remaining = sorted(sessions)
        for session in remaining:
            if session.started_at - current.ended_at > self._gap:
                yield current
                current = session
            else:
                totals = map(sum, zip(current[2:], session[2:]))
                end = max(current.ended_at, session.ended_at)
                current = _Session(current.started_at, end, *totals)
        yield current
