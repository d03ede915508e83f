"""Deliver write requests in queue order for each remote resource.

A resource is a URL without its query and fragment. Each resource has its own queue, so a failure
blocks only the later writes to that resource.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fetchframe.functions.statuses import is_failure
from fetchframe.functions.urls import without_fragment
from fetchframe.operators.delivery import send_writes
from fetchframe.operators.fetch import iter_commit_batches
from fetchframe.plans.joins import lookup
from fetchframe.plans.lineage import release_materialized, materialize
from fetchframe.plans.ordered import count_before, with_running_aggregates
from fetchframe.protocol import HELD
from fetchframe.sources.tables import Table
from fetchframe.sources.web import BatchHttpClient

SETTLED_CONDITION = "state IN ('delivered', 'refused')"
_QUEUE_COLUMNS = ("request_id", "resource", "queued_at")


def deliver_by_resource(
    writes: DataFrame, web: BatchHttpClient, receipts: Table
) -> DataFrame:
    """Send pending writes, upsert their receipts, and return all receipts.

    Each write has a unique ``request_id``, ``queued_at``, ``verb`` and a valid ``full_url``. Its
    receipt records the ``resource``, its 1-based queue ``position``, and a ``state``: delivered
    (2xx), stuck (no response, 429, or 500 and above), refused (any other status), or held (blocked
    by the stuck write in ``held_by``). ``attempts`` counts attempts in the latest run, and
    ``last_attempt`` counts them across all runs.
    """
    writes = writes.withColumn(
        "resource", F.substring_index(without_fragment("full_url"), "?", 1)
    )
    positions = materialize(_assign_queue_positions(writes, receipts))
    pending = materialize(
        _get_pending_writes(writes, receipts).join(positions, "request_id")
    )
    for batch in iter_commit_batches(pending, web, "resource"):
        results = materialize(send_writes(batch, web, "request_id", in_order=True))
        receipts.upsert(_with_states(results), ["request_id"])
        release_materialized(results)
    release_materialized(pending)
    # A late-arriving write shifts the positions of subsequent writes, even already settled ones.
    return receipts.read().drop("position").join(positions, "request_id")


def _assign_queue_positions(writes: DataFrame, receipts: Table) -> DataFrame:
    """Return each write's position within its resource, including writes no longer queued."""
    all_writes = writes.select(*_QUEUE_COLUMNS)
    if receipts.exists():
        all_writes = all_writes.union(
            receipts.read().select(*_QUEUE_COLUMNS)
        ).dropDuplicates(["request_id"])
    ranked = with_running_aggregates(
        all_writes, ["resource"], ["queued_at", "request_id"], {"ahead": count_before()}
    )
    return ranked.select("request_id", (F.col("ahead") + 1).alias("position"))


def _get_pending_writes(writes: DataFrame, receipts: Table) -> DataFrame:
    """Return the pending writes with their next ``attempt`` number."""
    if not receipts.exists():
        return writes.withColumn("attempt", F.lit(1))
    previous_attempts = receipts.read().select("request_id", "last_attempt")
    return (
        receipts.missing(writes, "request_id", SETTLED_CONDITION)
        .join(previous_attempts, "request_id", "left")
        .withColumn("attempt", F.zeroifnull("last_attempt") + 1)
        .drop("last_attempt")
    )


def _with_states(results: DataFrame) -> DataFrame:
    state = (
        F.when(F.col("outcome") == HELD, "held")
        .when(F.col("accepted"), "delivered")
        .when(is_failure("status"), "stuck")
        .otherwise("refused")
    )
    last_attempt = F.col("attempt") - 1 + F.col("attempts")
    classified = results.withColumns(
        {"state": state, "last_attempt": last_attempt}
    ).drop("attempt")
    blocking_writes = classified.filter("state = 'stuck'").select(
        "resource", F.col("request_id").alias("held_by")
    )
    held_by = F.when(F.col("state") == "held", F.col("held_by"))
    return lookup(classified, blocking_writes, "resource").withColumn(
        "held_by", held_by
    )
