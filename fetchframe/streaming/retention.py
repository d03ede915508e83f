"""Retention for the exchange stream: keep recent history and each URL's latest download."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fetchframe.functions.bodies import with_payload
from fetchframe.operators.log import LOG_ORDER, fetch_date, is_download
from fetchframe.plans.joins import lookup
from fetchframe.plans.lineage import release_materialized, materialize
from fetchframe.sources.tables import DELETED_COLUMN, Table

_ID, _KEY = "response_id", "payload_sha256"


class ResponseStore:
    """Stores ``exchanges`` without their bodies, and deduplicated payloads in ``payloads``.

    An exchange is *recent* if it falls in the ``days`` calendar days ending on the latest fetch date.
    Older ones are retained only while they are their URL's latest download. There is no state beyond
    the tables: an expired exchange that is redelivered is dropped again by the same rule. A batch
    therefore reads key columns of a bounded table, regardless of how late its rows are or how many
    batches came before.

    Each batch inserts payloads, then upserts exchanges, then deletes orphaned payloads. Readers thus
    always find every referenced payload, and ingesting a batch is idempotent. Whenever a day expires,
    both tables are compacted and the files previously written by this store are removed.
    """

    def __init__(self, exchanges: Table, payloads: Table, days: int = 7):
        if days < 1:
            raise ValueError("days must be at least 1")
        self.exchanges = exchanges
        self.payloads = payloads
        self._days = days
        self._today = (
            _get_latest_fetch_day(exchanges.read()) if exchanges.exists() else date.min
        )

    def take_in(self, batch: DataFrame) -> None:
        """Ingest the log rows that qualify for retention, and delete expired or superseded ones."""
        batch = batch.select("*", fetch_date())
        latest_day = max(self._today, _get_latest_fetch_day(batch))
        is_new_day, self._today = latest_day > self._today > date.min, latest_day

        retention_flags = materialize(self._verdicts(batch, is_new_day))
        new_exchanges = batch.join(
            retention_flags.filter("is_kept"), _ID, "left_semi"
        ).dropDuplicates([_ID])
        hashed = with_payload(new_exchanges, digest="sha256")
        inserts = materialize(hashed.drop("body", "unpacked"))
        batch_payloads = inserts.select(_KEY, "payload_bytes", "payload", "oversized")
        self.payloads.upsert(
            self.payloads.missing(batch_payloads, _KEY).dropDuplicates([_KEY]), [_KEY]
        )

        expired = retention_flags.filter("NOT is_kept").select(
            _ID, F.lit(True).alias(DELETED_COLUMN)
        )
        changes = inserts.drop("payload", "oversized").unionByName(
            expired, allowMissingColumns=True
        )
        self.exchanges.upsert(changes, [_ID])
        referenced_keys = self.exchanges.read().select(_KEY).distinct()
        orphaned_keys = (
            self.payloads.read().select(_KEY).join(referenced_keys, _KEY, "left_anti")
        )
        tombstones = batch_payloads.limit(0).unionByName(
            orphaned_keys.withColumn(DELETED_COLUMN, F.lit(True)), True
        )
        self.payloads.upsert(tombstones, [_KEY])
        release_materialized(retention_flags, inserts)
        for table in (self.exchanges, self.payloads):
            table.tidy(now=is_new_day)

    def report(self) -> DataFrame:
        """Return the retained exchanges with ``kept_as`` and ``n_sharing`` columns.

        ``kept_as`` is recent or stored_copy; ``n_sharing`` is the payload's reference count.
        """
        retained = self.exchanges.read()
        ref_counts = retained.groupBy(_KEY).agg(F.count("*").alias("n_sharing"))
        retention_reason = F.when(self._is_recent(), "recent").otherwise("stored_copy")
        return lookup(retained, ref_counts, _KEY).withColumn(
            "kept_as", retention_reason
        )

    def _verdicts(self, batch: DataFrame, is_new_day: bool) -> DataFrame:
        """Return the ids of new exchanges to insert (``is_kept``) and of stored ones to delete."""
        columns = [
            _ID,
            "url",
            "fetched_at",
            "fetch_day",
            is_download().alias("is_download"),
        ]
        candidates = batch.select(*columns, F.lit(False).alias("is_stored"))
        if self.exchanges.exists():
            stored = self.exchanges.read()
            if not is_new_day:
                stored = lookup(
                    stored, batch.select("url").distinct(), "url", "left_semi"
                )
            candidates = candidates.union(stored.select(*columns, F.lit(True)))
        candidates = candidates.groupBy(candidates.columns[:-1]).agg(
            F.max("is_stored").alias("is_stored")
        )
        latest_id = F.max(F.struct(*LOG_ORDER))[_ID].alias("copy_id")
        latest_downloads = (
            candidates.filter("is_download").groupBy("url").agg(latest_id)
        )
        is_retained = self._is_recent() | F.col(_ID).eqNullSafe(F.col("copy_id"))
        flagged = lookup(candidates, latest_downloads, "url").withColumn(
            "is_kept", is_retained
        )
        return flagged.filter("is_kept != is_stored").select(_ID, "is_kept")

    def _is_recent(self) -> Column:
        return F.datediff(F.lit(self._today.isoformat()), "fetch_day") < self._days


def _get_latest_fetch_day(exchanges: DataFrame) -> date:
    return exchanges.agg(F.max("fetch_day")).first()[0] or date.min
