"""Jobs that report on origin health and caller behavior."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fetchframe.operators import health
from fetchframe.options import FetchOptions
from fetchframe.sources.inputs import read_input


def origin_health_rollup(spark: SparkSession, inputs: str) -> DataFrame:
    """Report traffic, statuses, bytes and latency per origin and day, per origin and in total."""
    return health.build_traffic_rollup(read_input(spark, inputs, "raw_responses"))


def outage_windows(
    spark: SparkSession, inputs: str, min_failures: int = 3
) -> DataFrame:
    """Find each origin's outage windows and recovery times."""
    return health.find_outages(read_input(spark, inputs, "raw_responses"), min_failures)


def retry_after_breaches(spark: SparkSession, inputs: str) -> DataFrame:
    """Check whether callers respected Retry-After delays."""
    return health.find_retry_after_violations(
        read_input(spark, inputs, "raw_responses")
    )


def peak_concurrency(spark: SparkSession, inputs: str, **settings) -> DataFrame:
    """Compute each origin's peak request concurrency and how often it exceeded the limit."""
    limit = FetchOptions.from_session(spark, **settings).max_concurrency
    return health.compute_peak_concurrency(
        read_input(spark, inputs, "raw_responses"), limit
    )
