"""Watermark helpers for bounding streaming state.

By default a row is counted once however late it arrives, so state grows with the number of distinct
ids. A watermark delay (horizon) such as "1 day" lets Spark evict it. Aggregations use event time and
drop rows that fall behind the watermark. Senders use arrival time, since they must never drop a
request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fetchframe.functions.columns import ColumnOrName
from fetchframe.functions.times import epoch_micros
from fetchframe.operators.log import deduplicate_exchanges
from fetchframe.plans.copies import deduplicate_within_batches

# The watermark column. Spark does not support watermarks on timestamps without a time zone.
EVENT_TIME_COLUMN = "_time"


def to_event_time(timestamp: ColumnOrName) -> Column:
    """Interpret a timestamp without a time zone as UTC, regardless of the session time zone."""
    return F.timestamp_micros(epoch_micros(timestamp))


def with_event_time_watermark(
    stream: DataFrame, event_time: Column, watermark_delay: str
) -> DataFrame:
    """Add ``EVENT_TIME_COLUMN`` and set a watermark on it with the given delay."""
    return stream.withColumn(EVENT_TIME_COLUMN, event_time).withWatermark(
        EVENT_TIME_COLUMN, watermark_delay
    )


def deduplicate_within_watermark(
    stream: DataFrame, key: str, event_time: Column, watermark_delay: str
) -> DataFrame:
    """Add a watermark and deduplicate by ``key``, retaining keys for at least ``watermark_delay``."""
    watermarked = with_event_time_watermark(
        deduplicate_within_batches(stream, key), event_time, watermark_delay
    )
    return watermarked.dropDuplicatesWithinWatermark([key])


def deduplicate_exchange_stream(
    log: DataFrame, watermark_delay: str, *columns: ColumnOrName
) -> DataFrame:
    """Deduplicate exchanges; with a watermark delay, drop late rows and add ``EVENT_TIME_COLUMN``."""
    if not watermark_delay:
        return deduplicate_exchanges(log, *columns)
    timestamped = log.select(
        "response_id", *columns, to_event_time("fetched_at").alias(EVENT_TIME_COLUMN)
    )
    return deduplicate_within_watermark(
        timestamped, "response_id", F.col(EVENT_TIME_COLUMN), watermark_delay
    )
