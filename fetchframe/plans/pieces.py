"""Reassembly of binary values from their chunks, one value at a time.

``collect_list`` would hold the values of many keys in memory at once. Sorting the chunks instead
can spill to disk, so a task only holds the value it is currently assembling.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Must exceed the number of chunks in any single value.
_GAP = 1 << 32


def concat_small_values(
    chunks: DataFrame, key: str, index_col: str, content_col: str
) -> DataFrame:
    """Return the first row per ``key``, with ``content_col`` concatenated over its rows in order.

    ``index_col`` is the 0-based chunk index and may be null if a key has only one row. This needs
    no Python worker, but keeps several copies of each value on the JVM heap.
    """
    # A plain window would rebuild the value for every chunk. Offset all but the first chunk by
    # _GAP, so the first chunk's frame contains all the others and their frames are empty.
    position = F.when(F.col(index_col) > 0, F.col(index_col) + _GAP).otherwise(0)
    tail_window = Window.partitionBy(key).orderBy(position).rangeBetween(_GAP, 2 * _GAP)
    tail = F.coalesce(F.listagg(content_col).over(tail_window), F.lit(b""))
    return chunks.withColumn(content_col, F.concat(content_col, tail)).filter(
        position == 0
    )


def concat_large_values(
    chunks: DataFrame, key: str, index_col: str, content_col: str
) -> DataFrame:
    """Concatenate chunks like ``concat_small_values``, but in a Python worker, off the JVM heap."""
    content_index = chunks.columns.index(content_col)

    def concat_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))
        for _, group in groupby(rows, lambda row: row[key][0].as_py()):
            # Copy the row, since a slice would keep its whole batch in memory.
            first = next(group).take([0])
            value = b"".join(
                row[content_col][0].as_py() for row in chain([first], group)
            )
            yield first.set_column(
                content_index, content_col, pa.array([value], pa.binary())
            )

    sorted_chunks = chunks.repartition(key).sortWithinPartitions(key, index_col)
    return sorted_chunks.mapInArrow(concat_chunks, chunks.schema)
