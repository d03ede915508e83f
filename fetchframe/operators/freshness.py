"""Cache freshness for stored pages: staleness checks, snapshot updates and version history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fetchframe.functions.bodies import payload_md5, with_payload
from fetchframe.functions.headers import cache_lifetime_seconds, last_header
from fetchframe.functions.times import plus_seconds
from fetchframe.operators.fetch import exchange
from fetchframe.operators.log import (
    LOG_ORDER,
    is_download,
    deduplicate_exchanges,
    stored_copies,
)
from fetchframe.plans.joins import lookup
from fetchframe.plans.lineage import materialize
from fetchframe.plans.ordered import max_before, sum_before, with_running_aggregates
from fetchframe.protocol import GONE_STATUSES, VALIDATOR_HEADERS
from fetchframe.sources.tables import DELETED_COLUMN, Table
from fetchframe.sources.web import BatchHttpClient

_CONTENT_COLUMNS = ("payload", "oversized")


def cache_policy_columns() -> list[Column]:
    """Extract the freshness lifetime and cache validators from ``raw_headers``."""
    return [
        cache_lifetime_seconds("raw_headers").alias("lifetime_seconds"),
        last_header("raw_headers", "ETag").alias("if_none_match"),
        last_header("raw_headers", "Last-Modified").alias("if_modified_since"),
    ]


def find_stale_entries(log: DataFrame) -> DataFrame:
    """Return the cache entries that have expired by the end of the log, with their validators."""
    cache_entries = stored_copies(log, *cache_policy_columns())
    return cache_entries.select(
        "url",
        "response_id",
        "lifetime_seconds",
        plus_seconds("fetched_at", "lifetime_seconds").alias("stale_since"),
        "if_none_match",
        "if_modified_since",
    ).filter(F.col("stale_since") <= log.agg(F.max("fetched_at")).scalar())


def as_conditional_requests(stale_entries: DataFrame) -> DataFrame:
    """Build conditional GET requests, so the server can return 304 for unchanged entries."""
    headers = F.map_from_arrays(
        F.lit(list(VALIDATOR_HEADERS)), F.array("if_none_match", "if_modified_since")
    )
    non_null_headers = F.map_filter(headers, lambda _, value: value.isNotNull())
    return stale_entries.withColumns(
        {"method": F.lit("GET"), "headers": non_null_headers}
    )


def build_initial_snapshot(log: DataFrame) -> DataFrame:
    """Return ``url``, ``payload`` or ``oversized``, and ``payload_md5`` for each cache entry."""
    return with_payload(stored_copies(log, "body")).select(
        "url", *_CONTENT_COLUMNS, "payload_md5"
    )


def fetch_snapshot_changes(
    snapshot: DataFrame, urls: DataFrame, web: BatchHttpClient
) -> DataFrame:
    """Fetch each ``url`` and classify its response against the snapshot.

    The ``action`` is inserted, updated, deleted, unchanged, kept (existing URL with no usable
    response) or skipped (new URL with no usable response). Only inserts and updates have a
    ``payload``.
    """
    existing_hashes = snapshot.select("url", F.col("payload_md5").alias("old_md5"))
    is_new = F.col("old_md5").isNull()
    is_ok = F.col("status") == 200
    action = (
        F.when(is_new, F.when(is_ok, "inserted").otherwise("skipped"))
        .when(is_ok & (F.col("payload_md5") == F.col("old_md5")), "unchanged")
        .when(is_ok, "updated")
        .when(F.col("status").isin(*GONE_STATUSES), "deleted")
        .otherwise("kept")
    )
    is_upsert = F.col("action").isin("inserted", "updated")
    return (
        exchange(urls.join(existing_hashes, "url", "left"), web)
        .transform(with_payload, F.when(is_ok, F.col("body")))
        .select("url", "status", "old_md5", *_CONTENT_COLUMNS, "payload_md5")
        .withColumn("action", action)
        .withColumns(
            {name: F.when(is_upsert, F.col(name)) for name in _CONTENT_COLUMNS}
        )
    )


def apply_changes(snapshot: Table, changes: DataFrame) -> DataFrame:
    """Merge inserts, updates and deletes into the snapshot. The merge is idempotent."""
    merge_source = changes.filter(
        F.col("action").isin("inserted", "updated", "deleted")
    )
    is_deleted = (F.col("action") == "deleted").alias(DELETED_COLUMN)
    snapshot.upsert(
        merge_source.select("url", *_CONTENT_COLUMNS, "payload_md5", is_deleted),
        ["url"],
    )
    return snapshot.read()


def build_version_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per URL, with each version's validity period and ``payload``.

    Consecutive identical downloads form one version. Only digests are sorted; each version's
    payload is joined back from the log afterwards.
    """
    downloads = log.filter(is_download())
    fetches = deduplicate_exchanges(
        downloads, "url", "fetched_at", payload_md5("body").alias("payload_md5")
    )
    previous = max_before(F.struct(*LOG_ORDER, "payload_md5"))
    change_flag = F.when(
        F.col("previous.payload_md5") == F.col("payload_md5"), 0
    ).otherwise(1)
    version_no = (F.col("n_changes") + change_flag).cast("int").alias("version_no")
    passes = {"previous": previous}, {"n_changes": sum_before(change_flag)}
    versions = materialize(
        with_running_aggregates(fetches, ["url"], LOG_ORDER, *passes)
        .groupBy("url", version_no, "payload_md5")
        .agg(
            F.count("*").alias("n_fetches"),
            F.min("fetched_at").alias("valid_from"),
            F.max("fetched_at").alias("last_seen"),
            F.min("response_id").alias("response_id"),
        )
    )
    end_times = versions.selectExpr(
        "url", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    bodies = lookup(
        downloads, versions.select("response_id"), "response_id", "left_semi"
    )
    return (
        versions.join(end_times, ["url", "version_no"], "left")
        .join(deduplicate_exchanges(bodies, "body"), "response_id")
        .transform(with_payload)
        .drop("response_id", "body", "unpacked", "payload_bytes")
    )
