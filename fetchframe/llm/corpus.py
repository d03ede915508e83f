"""Helpers for keying documents, processing text in Arrow UDFs and joining the results back."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fetchframe.functions.columns import ColumnOrName, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY = ("doc", "checksum")
KEY_SCHEMA = "doc long, checksum int"
BLOCK_BYTES = 2 << 20

# Takes a block of rows with a binary ``text`` column and returns the output columns.
BlockFunction = Callable[[pa.RecordBatch], Sequence]


def text_bytes(text: ColumnOrName = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(as_column(text).cast("string"), F.lit("")).cast("binary")


def key_columns() -> list[Column]:
    """Return the document key columns: the id and a text checksum to distinguish duplicate ids.

    A null id is replaced with a hash of the text.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text_bytes()))
    return [doc_id.alias("doc"), F.hash(text_bytes()).alias("checksum")]


def keyed_texts(docs_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the ``KEY`` columns, the text as bytes and any extra columns."""
    return docs_df.select(*key_columns(), text_bytes().alias("text"), *extra_columns)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_names:
        continue
    return name


def join_results(
    docs_df: DataFrame, results_df: DataFrame, *extra_keys: Column
) -> tuple[DataFrame, str]:
    """Left join results onto documents as a struct; return the DataFrame and the struct's name.

    ``results_df`` must start with the ``KEY`` columns and the values of ``extra_keys``, and have at
    most one row per key. Join keys are computed before the join, so text is shuffled only if it is
    used downstream. Results grow with the corpus, so they are never broadcast, regardless of their
    file size.
    """
    keys = [*key_columns(), *extra_keys]
    join_keys = {
        unique_column_name(docs_df, f"key{i}"): key for i, key in enumerate(keys)
    }
    result_col = unique_column_name(docs_df, "result")
    join_conditions = [
        F.col(left) == F.col(result_col)[right]
        for left, right in zip(join_keys, results_df.columns)
    ]
    struct_df = results_df.select(F.struct("*").alias(result_col)).hint("merge")
    return (
        docs_df.withColumns(join_keys)
        .join(struct_df, join_conditions, "left")
        .drop(*join_keys),
        result_col,
    )


def map_texts(func: Callable[[list[bytes]], list[str]], text: ColumnOrName) -> Column:
    """Apply ``func`` to a text column one block at a time, returning a string column."""

    def process_batch(texts: pa.Array) -> pa.Array:
        blocks = _blocks(pa.record_batch([texts], ["text"]), BLOCK_BYTES)
        results = (func(block["text"].to_pylist()) for block in blocks)
        return pa.array(chain.from_iterable(results), pa.string())

    return F.arrow_udf(process_batch, "string")(text_bytes(text))


def flat_map_texts(
    df: DataFrame, func: BlockFunction, schema: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Apply ``func`` to each block of rows, producing zero or more output rows per block."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch, block_bytes):
                yield as_batch(func(block), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def with_text_columns(
    df: DataFrame, func: BlockFunction, schema: str, **inputs: Column
) -> DataFrame:
    """Add the columns that ``func`` derives from ``inputs``. Only ``inputs`` are sent to Python."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in _blocks(pa.RecordBatch.from_struct_array(batch), BLOCK_BYTES):
                yield as_batch(func(block), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    text_udf = F.arrow_udf(process_batches, spark_schema).asNondeterministic()
    input_struct = F.struct(*(column.alias(name) for name, column in inputs.items()))
    result_col = unique_column_name(df, "computed")
    result_df = df.withColumn(result_col, text_udf(input_struct))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def as_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from lists or arrays. Empty ``columns`` produces an empty batch."""
    columns = list(columns) or [[]] * len(schema)
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _blocks(batch: pa.RecordBatch, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into blocks of roughly ``block_bytes`` bytes of text."""
    sizes = pc.binary_length(batch["text"]).to_numpy()
    block_ids = (np.cumsum(sizes) - sizes) // block_bytes
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
    for start, end in pairwise([*starts, len(sizes)]):
        yield batch.slice(start, end - start)
