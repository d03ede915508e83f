"""Match a stream of queued writes with a stream of delivery attempts.

Either side may arrive first, with any delay. The two are matched in aggregation state, keyed by
request id and a time bucket as wide as the deadline, so no group spans more than two buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fetchframe.functions.times import plus_seconds, time_bucket
from fetchframe.streaming.horizon import EVENT_TIME_COLUMN, with_event_time_watermark


def verdicts(
    writes: DataFrame,
    send_log: DataFrame,
    deadline_seconds: int,
    watermark_delay: str = "",
) -> DataFrame:
    """Return whether each distinct write is confirmed by a 2xx attempt within the deadline.

    The earliest such attempt is reported. In update mode, a write's status is emitted when the write
    arrives, and again with each such attempt. With a ``watermark_delay``, a time bucket is evicted
    and accepts no more rows once both streams are that far past its start, so no data is lost when
    one stream lags behind the other.
    """
    bucket_micros = deadline_seconds * 1_000_000 + 1
    queued = writes.select(
        "request_id", time_bucket("queued_at", bucket_micros).alias("slot"), "queued_at"
    )
    sent_bucket = time_bucket("sent_at", bucket_micros)
    accepted = send_log.filter(F.col("status").between(200, 299)).select(
        "request_id",
        F.explode(F.array(sent_bucket - 1, sent_bucket)).alias("slot"),
        F.struct("sent_at", "attempt").alias("accepted"),
    )
    if watermark_delay:
        bucket_start = F.timestamp_micros(F.col("slot") * bucket_micros)
        queued, accepted = (
            with_event_time_watermark(df, bucket_start, watermark_delay)
            for df in (queued, accepted)
        )
    grouped = (
        queued.unionByName(accepted, allowMissingColumns=True)
        .groupBy("request_id", EVENT_TIME_COLUMN if watermark_delay else "slot")
        .agg(
            F.min("queued_at").alias("queued_at"),
            F.collect_set("accepted").alias("accepted"),
        )
    )
    start = F.col("queued_at")
    end = plus_seconds("queued_at", F.lit(deadline_seconds))
    first_accepted = F.array_min(
        F.filter("accepted", lambda attempt: attempt["sent_at"].between(start, end))
    )
    return grouped.filter(start.isNotNull()).select(
        "request_id",
        "queued_at",
        first_accepted.isNotNull().alias("confirmed"),
        first_accepted["sent_at"].alias("confirmed_at"),
        first_accepted["attempt"].alias("attempt"),
    )
