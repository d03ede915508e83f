"""Run a streaming query over all available input."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fetchframe.plans.lineage import release_materialized, is_local, materialize

# If set, queries keep running at this trigger interval instead of stopping once caught up.
INTERVAL_CONF_KEY = "spark.fetchframe.stream_interval"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore."
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PREFIX
    + "providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    _STATE_STORE_PREFIX + "rocksdb.changelogCheckpointing.enabled": "true",
}
_stream_start_lock = threading.Lock()

BatchHandler = Callable[[DataFrame, int], None]


def run_available_now(
    stream: DataFrame,
    handle_batch: BatchHandler,
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Process everything that has arrived since ``checkpoint`` was last used, then stop.

    After a crash, the last batch is replayed to ``handle_batch`` with the same batch id. Each batch
    is materialized first, exactly once, so its state is committed no matter how often the handler
    reads it, even if the handler skips it as already written.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        materialized = materialize(batch, read_with=spark)
        handle_batch(materialized, batch_id)
        release_materialized(materialized)

    interval = spark.conf.get(INTERVAL_CONF_KEY, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    with _temporary_state_conf(spark):
        query = writer.start(outputMode=output_mode, checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _temporary_state_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs, so that a starting query can copy them."""
    defaults = dict(_ROCKSDB_STATE_CONF)
    if is_local(spark):
        # Each partition has its own state store, and Spark's default of 200 overloads one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _stream_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
