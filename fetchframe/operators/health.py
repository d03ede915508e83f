"""Health metrics for origins and callers, computed from the exchange log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fetchframe.functions.headers import retry_after_seconds
from fetchframe.functions.statuses import is_failure
from fetchframe.functions.text import byte_count
from fetchframe.functions.times import plus_millis, plus_seconds
from fetchframe.functions.urls import url_origin
from fetchframe.operators.log import (
    LOG_ORDER,
    fetch_date,
    deduplicate_exchanges,
    with_origin,
)
from fetchframe.plans.ordered import min_before, sum_before, with_running_aggregates


def build_traffic_rollup(log: DataFrame) -> DataFrame:
    """Roll up traffic, status classes, bytes and latency by origin and day, origin, and overall."""
    status = F.col("status")
    additive_metrics = {
        "n_exchanges": F.count("*"),
        "n_unanswered": F.count_if(status.isNull()),
        **{
            f"n_{n}xx": F.count_if(status.between(n * 100, n * 100 + 99))
            for n in (2, 3, 4, 5)
        },
        "wire_bytes": F.sum("wire_bytes"),
        "total_ms": F.sum("elapsed_ms"),
        "n_timed": F.count("elapsed_ms"),
    }
    wire_bytes = byte_count("body").alias("wire_bytes")
    per_url = (
        deduplicate_exchanges(
            log, "url", fetch_date(), "status", "elapsed_ms", wire_bytes
        )
        .groupBy("url", "fetch_day")
        .agg(*(value.alias(name) for name, value in additive_metrics.items()))
        .withColumn("origin", url_origin("url"))
    )
    # A rollup of empty input has no grand total row, so add a placeholder with a zero count.
    placeholder = log.sparkSession.range(1).select(
        F.lit(0).cast("bigint").alias("n_exchanges")
    )
    n_exchanges, *other_metrics = (
        F.zeroifnull(F.sum(name)).alias(name) for name in additive_metrics
    )
    level = F.when(F.grouping("origin") == 1, "total").when(
        F.grouping("fetch_day") == 1, "origin"
    )
    return (
        per_url.unionByName(placeholder, allowMissingColumns=True)
        .rollup("origin", "fetch_day")
        .agg(
            level.otherwise("day").alias("level"),
            n_exchanges,
            F.count_distinct("url").alias("n_urls"),
            *other_metrics,
        )
        .filter((F.col("n_exchanges") > 0) | (F.col("level") == "total"))
        .selectExpr(
            "level",
            "* EXCEPT (level, total_ms, n_timed)",
            "try_divide(total_ms, n_timed) AS mean_elapsed_ms",
        )
    )


def find_outages(log: DataFrame, min_failures: int) -> DataFrame:
    """Find runs of at least ``min_failures`` consecutive failures for each origin."""
    failed = F.col("failed")
    exchanges = deduplicate_exchanges(
        with_origin(log),
        "origin",
        "fetched_at",
        is_failure("status").alias("failed"),
        F.when(is_failure("status"), F.col("url")).alias("failed_url"),
    )
    # Gaps and islands: counting prior successes gives a run the same ID as the success ending it.
    prior_successes = sum_before((~failed).cast("int"))
    runs = with_running_aggregates(
        exchanges, ["origin"], LOG_ORDER, {"run": prior_successes}
    )
    return (
        runs.groupBy("origin", "run")
        .agg(
            F.min_by("response_id", F.struct(*LOG_ORDER)).alias("first_response_id"),
            F.min("fetched_at").alias("started_at"),
            F.max(F.when(failed, F.col("fetched_at"))).alias("last_failed_at"),
            F.count_if(failed).alias("n_failures"),
            F.count_distinct("failed_url").alias("n_urls"),
            F.max(F.when(~failed, F.col("fetched_at"))).alias("recovered_at"),
        )
        .filter(F.col("n_failures") >= min_failures)
        .drop("run")
    )


def find_retry_after_violations(log: DataFrame) -> DataFrame:
    """For each Retry-After response, count the caller's requests to that origin during the backoff.

    The start and end of each backoff are added as events to the caller's timeline. The violation
    count is the number of requests after the start minus the number at or after the end, which
    avoids a range join.
    """
    wait_seconds = F.when(
        F.col("status").isin(429, 503), retry_after_seconds("raw_headers")
    )
    exchanges = deduplicate_exchanges(
        with_origin(log).filter("caller IS NOT NULL"),
        "caller",
        "origin",
        "fetched_at",
        wait_seconds.alias("wait_seconds"),
    )
    # Event types break timestamp ties so that both bounds of the backoff interval are exclusive.
    backoff_end, request_sent, backoff_start = 0, 1, 2
    event_times = {
        request_sent: F.col("fetched_at"),
        backoff_start: F.when(F.col("wait_seconds").isNotNull(), F.col("fetched_at")),
        backoff_end: plus_seconds("fetched_at", "wait_seconds"),
    }
    events = exchanges.select(
        "*",
        F.posexplode(
            F.array(*(event_times[kind] for kind in sorted(event_times)))
        ).alias("kind", "at"),
    ).filter("at IS NOT NULL")

    kind = F.col("kind")
    descending_order = [F.desc("at"), F.desc("kind"), "response_id"]
    aggregates = {
        "n_later": sum_before((kind == request_sent).cast("int")),
        "next_at": min_before(F.when(kind == request_sent, F.col("at"))),
    }
    running_counts = with_running_aggregates(
        events.drop("fetched_at"), ["caller", "origin"], descending_order, aggregates
    )
    signed_count = F.when(kind == backoff_start, F.col("n_later")).otherwise(
        -F.col("n_later")
    )
    next_request_at = F.max(F.when(kind == backoff_start, F.col("next_at")))
    return (
        running_counts.filter(kind != request_sent)
        .groupBy("response_id", "caller", "origin", "wait_seconds")
        .agg(
            F.greatest(F.sum(signed_count), F.lit(0)).alias("n_breaches"),
            F.when(F.sum(signed_count) > 0, next_request_at).alias("first_breach_at"),
        )
    )


def compute_peak_concurrency(log: DataFrame, limit: int) -> DataFrame:
    """Compute each origin's peak concurrency and the number of requests started above ``limit``."""
    timed_exchanges = with_origin(log.filter(F.col("elapsed_ms") > 0))
    start_and_end = F.array("fetched_at", plus_millis("fetched_at", "elapsed_ms"))
    n_started, n_ended = (F.count_if(F.col("edge") == edge) for edge in (0, 1))
    deltas = (
        deduplicate_exchanges(timed_exchanges, "origin", "fetched_at", "elapsed_ms")
        .select("origin", F.posexplode(start_and_end).alias("edge", "at"))
        .groupBy("origin", "at")
        .agg(n_started.alias("n_started"), (n_started - n_ended).alias("change"))
    )
    concurrency = F.col("load_before") + F.col("change")
    return (
        with_running_aggregates(
            deltas, ["origin"], ["at"], {"load_before": sum_before("change")}
        )
        .filter(F.col("n_started") > 0)
        .groupBy("origin")
        .agg(
            F.sum("n_started").alias("n_exchanges"),
            F.max(concurrency).alias("peak"),
            F.min_by("at", F.struct(-concurrency, "at")).alias("peak_at"),
            F.sum(F.when(concurrency > limit, F.col("n_started")).otherwise(0)).alias(
                "n_over_limit"
            ),
        )
    )
