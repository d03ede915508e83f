"""Jobs that avoid duplicate read requests through deduplication and caching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchframe.jobs.workspace import EGRESS_PROXY, Workspace, get_queued_requests
from fetchframe.operators import cache
from fetchframe.operators.cache_store import CacheStore
from fetchframe.operators.fetch import (
    response_payload_md5,
    fetch,
    fetch_shared,
    iter_commit_batches,
)
from fetchframe.operators.proxies import assign_proxies, summarize_proxy_traffic
from fetchframe.options import FetchOptions
from fetchframe.plans.lineage import materialize
from fetchframe.protocol import READ_VERBS
from fetchframe.sources.web import BatchHttpClient


def fetch_distinct(
    spark: SparkSession, inputs: str, web: BatchHttpClient | None = None, **settings
) -> DataFrame:
    """Deduplicate read requests, send each once, and return its response for every matching row."""
    workspace = Workspace(spark, inputs, None, web, settings)
    shared_columns = ["leader_id", "group_size", "outcome", "status"]
    responses = fetch_shared(
        get_queued_requests(workspace.read("requests"), READ_VERBS, valid=True),
        workspace.web(follow_redirects=False),
        columns=[*shared_columns, response_payload_md5()],
        aggregates=[
            F.min("request_id").alias("leader_id"),
            F.count("*").alias("group_size"),
        ],
    )
    return responses.select("request_id", *shared_columns, "body_md5")


def fetch_cached(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """Serve read requests from fresh cache entries and send only the cache misses.

    New responses are appended to the output table ``new_entries``, which later runs union with the
    input cache. The ``cache_ttl_ms`` setting controls the TTL and ``cache`` toggles caching.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    entries = workspace.read("response_cache")
    new_entries_table = workspace.table("new_entries")
    if new_entries_table.exists():
        entries = entries.unionByName(new_entries_table.read())
    read_requests = get_queued_requests(
        workspace.read("requests"), READ_VERBS, valid=True
    )
    client = workspace.web(follow_redirects=False, cache=True)
    exchanges = cache.fetch_through_cache(read_requests, entries, client)
    new_entries_table.append(cache.new_entries(exchanges, entries))
    return _build_cache_hit_report(exchanges)


def fetch_from_bucketed_cache(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """Like ``fetch_cached``, for a cache that is too large to be shuffled on every run.

    The first run writes the input cache to the bucketed table ``cache``. Later runs read only that
    table, and every run adds its new responses to it.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    store = CacheStore(spark, f"{workspace.output}/cache")
    if not store.table.exists():
        store.add(workspace.read("response_cache"))
    read_requests = materialize(
        get_queued_requests(workspace.read("requests"), READ_VERBS, valid=True)
    )
    return _build_cache_hit_report(
        store.fetch(read_requests, workspace.web(follow_redirects=False, cache=True))
    )


def meter_proxy_traffic(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    egress: str = EGRESS_PROXY,
    **settings,
) -> DataFrame:
    """Send queued requests through their proxies, and report traffic and cache savings per proxy.

    Every response or error is written to ``responses``, from which the traffic is aggregated. A
    rerun sends only the requests that are not stored yet. Requests with no proxy assigned by a rule
    use the ``proxy`` setting, falling back to ``egress``.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    responses_table = workspace.table("responses")
    client = workspace.web(follow_redirects=False, cache=True)
    unsent = responses_table.missing(
        get_queued_requests(workspace.read("requests"), valid=True), "request_id"
    )
    routed = assign_proxies(
        unsent, workspace.read("proxy_rules"), client.options(spark).proxy or egress
    )
    # Batch by URL so that identical read requests land in the same batch.
    for batch in iter_commit_batches(routed, client, "full_url"):
        responses_table.append(fetch(batch, client, key="request_id"))
    return summarize_proxy_traffic(responses_table.read(), "request_id")


def compact_cache(
    spark: SparkSession, inputs: str, output: str | None = None, **settings
) -> DataFrame:
    """Write the latest unexpired entry per request to a new ``response_cache``."""
    workspace = Workspace(spark, inputs, output)
    ttl_ms = FetchOptions.from_session(spark, **settings).cache_ttl_ms
    compacted = workspace.table("response_cache").replace(
        cache.compact(workspace.read("response_cache"), ttl_ms)
    )
    return compacted.select(
        "entry_id", "method", "url", "fetched_at", "status", "age_ms", "n_replaced"
    )


def _build_cache_hit_report(exchanges: DataFrame) -> DataFrame:
    is_hit = F.col("entry_id").isNotNull().alias("cache_hit")
    return exchanges.select(
        "request_id", is_hit, "entry_id", "outcome", "status", response_payload_md5()
    )
