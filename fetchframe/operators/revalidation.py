"""Revalidate cached pages with conditional GETs to avoid downloading unchanged bodies again.

A cache entry has a ``url``, the ``response_id`` of its original download in the log, the
``validated_at`` time when it was last known to be current, and the ``_CONTENT_COLUMNS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fetchframe.functions.bodies import with_payload
from fetchframe.functions.text import byte_count
from fetchframe.functions.times import plus_seconds
from fetchframe.operators.fetch import exchange
from fetchframe.operators.freshness import as_conditional_requests, cache_policy_columns
from fetchframe.operators.log import stored_copies
from fetchframe.protocol import GONE_STATUSES
from fetchframe.sources.tables import DELETED_COLUMN, Table
from fetchframe.sources.web import BatchHttpClient

_VALIDATOR_COLUMNS = ("if_none_match", "if_modified_since")
_CONTENT_COLUMNS = (
    "lifetime_seconds",
    *_VALIDATOR_COLUMNS,
    "payload",
    "payload_md5",
    "oversized",
)


def build_entries_from_log(log: DataFrame) -> DataFrame:
    """Build a cache entry from each URL's latest download."""
    downloads = with_payload(stored_copies(log, *cache_policy_columns(), "body"))
    validated_at = F.col("fetched_at").alias("validated_at")
    return downloads.select("url", "response_id", validated_at, *_CONTENT_COLUMNS)


def get_expired_entries(entries: DataFrame, now: Column) -> DataFrame:
    """Return the expired cache entries without their payloads."""
    is_expired = plus_seconds("validated_at", "lifetime_seconds") <= now
    return entries.filter(is_expired).drop("payload", "oversized")


def revalidate(expired: DataFrame, web: BatchHttpClient, now: Column) -> DataFrame:
    """Send one GET per expired entry, using its validators, and determine the ``action``.

    The action is not_modified (304), replaced (200), deleted (404 or 410), or otherwise kept.
    ``body_md5`` and ``validated_at`` describe the entry after revalidation. ``content`` is set only
    for replaced entries.
    """
    status, action = F.col("status"), F.col("action")
    action_expr = (
        F.when(status == 304, "not_modified")
        .when(status == 200, "replaced")
        .when(status.isin(*GONE_STATUSES), "deleted")
        .otherwise("kept")
    )
    requests = as_conditional_requests(
        expired.withColumnRenamed("payload_md5", "old_md5")
    )
    responses = with_payload(
        exchange(requests, web), F.when(status == 200, F.col("body"))
    )
    is_replaced = action == "replaced"
    is_retained = action != "deleted"
    md5 = F.when(is_replaced, F.col("payload_md5")).when(is_retained, F.col("old_md5"))
    validated_at = F.when(action == "kept", F.col("validated_at")).when(
        is_retained, now
    )
    content = F.struct(*cache_policy_columns(), "payload", "payload_md5", "oversized")
    return responses.withColumn("action", action_expr).select(
        "url",
        "response_id",
        F.coalesce(*_VALIDATOR_COLUMNS).isNotNull().alias("conditional"),
        "status",
        F.when(status.isNotNull(), byte_count("body")).alias("wire_bytes"),
        "action",
        md5.alias("body_md5"),
        validated_at.alias("validated_at"),
        F.when(is_replaced, content).alias("content"),
    )


def merge_revalidation_results(
    table: Table, entries: DataFrame, results: DataFrame
) -> None:
    """Merge the ``revalidate`` results for ``entries`` into ``table``. The merge is idempotent."""
    not_modified = results.filter("action = 'not_modified'").drop("content")
    refreshed = not_modified.join(
        entries.select("url", F.struct(*_CONTENT_COLUMNS).alias("content")), "url"
    )
    changes = results.filter("action IN ('replaced', 'deleted')").unionByName(refreshed)
    is_deleted = (F.col("action") == "deleted").alias(DELETED_COLUMN)
    table.upsert(
        changes.select("url", "response_id", "validated_at", "content.*", is_deleted),
        ["url"],
    )
