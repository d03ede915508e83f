"""A table-backed HTTP response cache.

An entry has an ``entry_id``, the request's ``method``, ``url`` and ``headers``, and the response's
``fetched_at``, ``status``, ``raw_headers`` and ``body``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fetchframe.functions.times import millis_between
from fetchframe.operators.fetch import exchange
from fetchframe.operators.requests import request_key
from fetchframe.plans.joins import latest_per_key, lookup
from fetchframe.plans.lineage import materialize
from fetchframe.plans.ordered import max_before, with_running_aggregates
from fetchframe.protocol import ANSWERED
from fetchframe.sources.web import BatchHttpClient


def find_cache_hits(requests: DataFrame, entries: DataFrame, ttl_ms: int) -> DataFrame:
    """Return ``request_id`` and ``entry_id`` for each request whose latest prior entry is fresh.

    This is an as-of join, implemented as a union ordered by time within each request key. A regular
    join would pair every request for a hot URL with all of that URL's entries.
    """
    entry_events = entries.select(
        request_key(entries, "method", "url").alias("key"),
        F.col("fetched_at").alias("at"),
        F.struct("fetched_at", "entry_id").alias("entry"),
    )
    request_events = requests.select(
        request_key(requests).alias("key"), F.col("queued_at").alias("at"), "request_id"
    )
    # Entries have a null request_id, so they sort before requests with the same timestamp.
    order_cols = ["at", "request_id", "entry"]
    events = entry_events.unionByName(request_events, allowMissingColumns=True)
    return (
        with_running_aggregates(
            events, ["key"], order_cols, {"newest": max_before("entry")}
        )
        .filter(F.col("request_id").isNotNull())
        .filter(millis_between("newest.fetched_at", "at") <= ttl_ms)
        .select("request_id", "newest.entry_id")
    )


def fetch_through_cache(
    requests: DataFrame, entries: DataFrame, web: BatchHttpClient
) -> DataFrame:
    """Return an exchange for each read request, serving cache hits and fetching the misses.

    ``entry_id`` identifies the entry used, and is null for a miss. If the ``cache`` option is
    disabled, every request is sent. The result can be reused without resending requests.
    """
    options = web.options(requests.sparkSession)
    usable_entries = entries if options.cache else entries.limit(0)
    matches = materialize(
        find_cache_hits(requests, usable_entries, options.cache_ttl_ms)
    )
    cached_responses = entries.select("entry_id", "status", "raw_headers", "body")
    return fetch_misses(
        requests, matches, lookup(matches, cached_responses, "entry_id", "inner"), web
    )


def fetch_misses(
    requests: DataFrame, matches: DataFrame, hits: DataFrame, web: BatchHttpClient
) -> DataFrame:
    """Send the requests whose ID is not in ``matches`` and union their exchanges with ``hits``."""
    misses = requests.join(matches, "request_id", "left_anti")
    misses = misses.withColumn("request_headers", F.col("headers"))
    fetched = materialize(exchange(misses, web.using(cache=False)))
    return fetched.unionByName(
        hits.withColumn("outcome", F.lit(ANSWERED)), allowMissingColumns=True
    )


def new_entries(exchanges: DataFrame, entries: DataFrame) -> DataFrame:
    """Build entries for the ``fetch_through_cache`` misses that received a response."""
    last_id = entries.agg(F.max("entry_id")).first()[0] or 0
    return exchanges.filter(
        F.col("entry_id").isNull() & F.col("status").isNotNull()
    ).select(
        (F.monotonically_increasing_id() + last_id + 1).alias("entry_id"),
        F.col("verb").alias("method"),
        F.col("full_url").alias("url"),
        F.col("request_headers").alias("headers"),
        F.col("queued_at").alias("fetched_at"),
        "status",
        "raw_headers",
        "body",
    )


def get_latest_fresh_entries(entries: DataFrame, ttl_ms: int) -> DataFrame:
    """Return the latest entry per ``request_key`` with its ``age_ms``, dropping expired entries.

    Age is relative to the latest entry overall, so the result does not depend on wall-clock time.
    """
    reference_time = entries.agg(F.max("fetched_at")).scalar()
    entries_with_age = entries.withColumn(
        "age_ms", millis_between("fetched_at", reference_time)
    )
    fresh_entries = entries_with_age.filter(F.col("age_ms") <= ttl_ms)
    return latest_per_key(fresh_entries, ["request_key"], ["fetched_at", "entry_id"])


def compact(entries: DataFrame, ttl_ms: int) -> DataFrame:
    """Keep each request's latest fresh entry, counting its other entries in ``n_replaced``."""
    keyed = entries.withColumn("request_key", request_key(entries, "method", "url"))
    # Expired entries are only counted, so their bodies are never shuffled.
    counts = keyed.groupBy("request_key").agg((F.count("*") - 1).alias("n_replaced"))
    return (
        get_latest_fresh_entries(keyed, ttl_ms)
        .join(counts, "request_key")
        .drop("request_key")
    )
