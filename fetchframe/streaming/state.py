"""Keyed state partitioned into time blocks, and map-side pre-aggregation for hot keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.stateful_processor import StatefulProcessorHandle
from pyspark.sql.types import ArrayType, LongType, StructType


class BlockStateStore:
    """Stores lists of 64-bit integers by block number for a stateful processor's current key.

    A batch loads only the blocks it needs, so its cost does not grow with the key's history.
    """

    def __init__(self, handle: StatefulProcessorHandle):
        self._state = handle.getMapState("blocks", "block bigint", "numbers binary")

    def get(self, block: int) -> list[int]:
        """Return a block's values, or an empty list if the block does not exist."""
        stored = self._state.getValue((block,))
        return np.frombuffer(stored[0], "<i8").tolist() if stored else []

    def put(self, block: int, values: Sequence) -> None:
        """Store a block's values, or remove the block if ``values`` is empty."""
        if values:
            self._state.updateValue((block,), (np.array(values, "<i8").tobytes(),))
        else:
            self._state.removeKey((block,))


def pre_aggregate(
    stream: DataFrame, keys: Sequence[str], **columns: tuple[str, str]
) -> DataFrame:
    """Aggregate 64-bit integer columns by ``keys`` within each Arrow batch.

    Spark does no partial aggregation of its own before a stateful processor. ``columns`` maps each
    output column to its input column and Arrow aggregate function, such as ``("size", "sum")``.
    """
    schema = StructType([stream.schema[key] for key in keys])
    for name, (_, agg_func) in columns.items():
        schema.add(name, ArrayType(LongType()) if agg_func == "list" else LongType())

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(list(keys), use_threads=False)
            aggregated = grouped.aggregate(list(columns.values()))
            yield from aggregated.rename_columns(schema.names).to_batches()

    input_columns = dict.fromkeys([*keys, *(source for source, _ in columns.values())])
    return stream.select(*input_columns).mapInArrow(aggregate_batches, schema)
