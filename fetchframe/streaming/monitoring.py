"""Streaming aggregations over the exchange log. Each emits only the rows that a batch changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fetchframe.functions.bodies import payload_md5
from fetchframe.functions.statuses import is_failure
from fetchframe.functions.times import from_epoch_micros
from fetchframe.operators.log import LOG_ORDER, is_download, with_origin
from fetchframe.streaming.horizon import EVENT_TIME_COLUMN, deduplicate_exchange_stream


def get_latest_url_states(log: DataFrame, watermark_delay: str = "") -> DataFrame:
    """Return each URL's latest exchange, latest download time and MD5, and exchange count."""
    digest = payload_md5(F.when(is_download(), F.col("body")))
    download = F.when(is_download(), F.struct(*LOG_ORDER, digest.alias("md5")))
    return (
        deduplicate_exchange_stream(
            log,
            watermark_delay,
            "url",
            "fetched_at",
            "status",
            download.alias("download"),
        )
        .groupBy("url")
        .agg(
            F.max(F.struct(*LOG_ORDER, "status")).alias("newest"),
            F.max("download").alias("download"),
            F.count("*").alias("n_exchanges"),
        )
        .select(
            "url",
            "newest.response_id",
            "newest.fetched_at",
            "newest.status",
            F.col("download.fetched_at").alias("last_ok_at"),
            F.col("download.md5").alias("last_ok_md5"),
            "n_exchanges",
        )
    )


def count_failures_by_window(
    log: DataFrame, duration: str, slide: str, watermark_delay: str = ""
) -> DataFrame:
    """Count exchanges and failures per origin and sliding window. A watermark closes old windows."""
    failed = is_failure("status").alias("failed")
    start, end = F.col("window.start"), F.col("window.end")
    if watermark_delay:
        start, end = (from_epoch_micros(F.unix_micros(bound)) for bound in (start, end))
    return (
        deduplicate_exchange_stream(
            with_origin(log), watermark_delay, "origin", "fetched_at", failed
        )
        .groupBy(
            "origin",
            F.window(
                EVENT_TIME_COLUMN if watermark_delay else "fetched_at", duration, slide
            ),
        )
        .agg(
            F.count("*").alias("n_exchanges"), F.count_if("failed").alias("n_failures")
        )
        .select(
            "origin",
            start.alias("window_start"),
            end.alias("window_end"),
            "n_exchanges",
            "n_failures",
            (F.col("n_failures") / F.col("n_exchanges")).alias("failure_share"),
        )
    )
