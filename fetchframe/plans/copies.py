"""Deduplication of redelivered rows, including heavily duplicated keys."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a table or stream by ``key``, assuming rows with the same key are identical."""
    return (
        deduplicate_within_batches(df, key) if df.isStreaming else df
    ).dropDuplicates([key])


def deduplicate_within_batches(stream: DataFrame, *keys: str) -> DataFrame:
    """Drop duplicates within each Arrow batch before the stream is shuffled by ``keys``.

    Spark pre-aggregates automatically in batch queries, but in a stream it would send all
    duplicates of a key to one task. Only the key columns are passed to Python.
    """
    is_first = F.arrow_udf(_first_occurrence_mask, "boolean").asNondeterministic()
    return stream.filter(is_first(*keys))


def _first_occurrence_mask(*keys: pa.Array) -> pa.Array:
    names = [str(index) for index in range(len(keys))]
    positions = np.arange(len(keys[0]))
    table = pa.table([*keys, positions], [*names, "position"])
    first_positions = table.group_by(names, use_threads=False).aggregate(
        [("position", "min")]
    )
    return pa.array(np.isin(positions, first_positions["position_min"]))
