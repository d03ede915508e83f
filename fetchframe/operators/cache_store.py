"""A persistent response cache, bucketed so that lookups do not shuffle the stored table.

Each entry is stored with its request key and bucketed by ``cell``, a hash of that key and a time
slot, which spreads a hot key's entries across buckets. Requests are repartitioned to match, then
as-of joined to the latest preceding entry within each cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fetchframe.functions.times import millis_between, plus_millis, time_bucket
from fetchframe.operators import cache
from fetchframe.operators.requests import request_key
from fetchframe.plans.joins import latest_per_key
from fetchframe.plans.lineage import materialize
from fetchframe.sources.buckets import BucketedTable
from fetchframe.sources.web import BatchHttpClient

_SLOT_MICROS = 10_000_000
_ENTRY_COLUMNS = (
    "entry_id",
    "method",
    "url",
    "headers",
    "fetched_at",
    "status",
    "raw_headers",
    "body",
)


class CacheStore:
    """A bucketed store of entries in the ``operators.cache`` schema, shuffled only on write.

    A lookup probes one cell for every ten seconds of TTL, so this is suited to TTLs of up to a
    few minutes.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int | None = None):
        self.table = BucketedTable(spark, path, "cell", n_buckets)

    def add(self, entries: DataFrame) -> None:
        """Store new entries."""
        self.table.append(_with_cell_key(entries))

    def compact(self, ttl_ms: int) -> None:
        """Keep only the latest entry per request key, dropping expired entries."""
        self.table.replace(
            _with_cell_key(cache.get_latest_fresh_entries(self.table.read(), ttl_ms))
        )

    def hits(self, requests: DataFrame, ttl_ms: int) -> DataFrame:
        """Return the latest fresh ``entry_id`` and response for each ``request_id`` with a hit."""
        earliest = plus_millis("queued_at", F.lit(-ttl_ms - 1))
        slots = F.sequence(
            time_bucket(earliest, _SLOT_MICROS), time_bucket("queued_at", _SLOT_MICROS)
        )
        probes = (
            requests.withColumns(
                {"request_key": request_key(requests), "at": F.col("queued_at")}
            )
            .withColumn("slot", F.explode(slots))
            .select(_cell_key(F.col("slot")), "request_key", "at", "request_id")
            .repartition(self.table.n_buckets, "cell")
        )
        entry = F.struct(
            "fetched_at", "entry_id", "status", "raw_headers", "body"
        ).alias("entry")
        entries = self.table.read().join(probes, "cell", "left_semi")
        entries = entries.select(
            "cell", "request_key", F.col("fetched_at").alias("at"), entry
        )
        # A union preserves its inputs' shared partitioning only under an unqualified column name.
        entries, probes = (
            df.withColumnRenamed("cell", "line") for df in (entries, probes)
        )

        # Entries have a null request_id, so they sort before requests with the same timestamp.
        cell_window = Window.partitionBy("line", "request_key")
        ordered_window = cell_window.orderBy("at", "request_id", "entry.entry_id")
        running_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        fresh_matches = (
            entries.unionByName(probes, allowMissingColumns=True)
            .withColumn("entry", F.last("entry", ignorenulls=True).over(running_window))
            .filter(F.col("request_id").isNotNull())
            .filter(millis_between("entry.fetched_at", "at") <= ttl_ms)
            .select("request_id", "entry.*")
        )
        return latest_per_key(fresh_matches, ["request_id"], ["fetched_at"]).drop(
            "fetched_at"
        )

    def fetch(self, requests: DataFrame, web: BatchHttpClient) -> DataFrame:
        """Fetch like ``cache.fetch_through_cache`` and add the new responses to the cache."""
        options = web.options(requests.sparkSession)
        lookup_requests = requests if options.cache else requests.limit(0)
        hits = materialize(self.hits(lookup_requests, options.cache_ttl_ms))
        exchanges = cache.fetch_misses(requests, hits, hits, web)
        self.add(cache.new_entries(exchanges, self.table.read()))
        return exchanges


def _with_cell_key(entries: DataFrame) -> DataFrame:
    keyed = entries.select(
        *_ENTRY_COLUMNS, request_key(entries, "method", "url").alias("request_key")
    )
    return keyed.select("*", _cell_key(time_bucket("fetched_at", _SLOT_MICROS)))


def _cell_key(slot: Column) -> Column:
    return F.xxhash64("request_key", slot).alias("cell")
