"""Batch and streaming readers that load input tables with their declared schemas."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fetchframe.schemas import INPUT_SCHEMAS
from fetchframe.sources.tables import Table

_MAX_FILES_PER_BATCH = 1_000
_ROWS_PER_FILE = 100_000


def get_input_path(input_dir: str, name: str) -> str:
    """Return the path to ``<name>.parquet``, which may be a file or a directory."""
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table with its schema from ``schemas.INPUT_SCHEMAS``, or infer it if not declared."""
    return spark.read.load(
        get_input_path(input_dir, name), "parquet", INPUT_SCHEMAS.get(name)
    )


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core if there are fewer input files than cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if len(df.inputFiles()) < n_cores else df


def validate_schema(df: DataFrame, expected_schema: str) -> DataFrame:
    """Return ``df``, raising ``ValueError`` if an expected column is missing or has another type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(expected_schema)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise ValueError("unexpected input: " + "; ".join(errors))
    return df


def stream_input(
    spark: SparkSession, input_dir: str, name: str, landing_table: Table, n_batches: int
) -> DataFrame:
    """Read a table as a file stream, splitting existing data into about ``n_batches`` batches.

    A directory is streamed in place, so files that arrive later are picked up. The file source
    cannot split a single file across batches, so it is first repartitioned into ``landing_table``,
    unless that table already exists.
    """
    path = get_input_path(input_dir, name)
    df = read_input(spark, input_dir, name)
    files = df.inputFiles()
    if files and files[0].endswith(f"/{name}.parquet"):
        if not landing_table.exists():
            files_per_batch = max(math.ceil(df.count() / n_batches / _ROWS_PER_FILE), 1)
            landing_table.replace(df.repartition(n_batches * files_per_batch))
        path = landing_table.newest_folder()
        files = landing_table.read().inputFiles()
    max_files = min(max(math.ceil(len(files) / n_batches), 1), _MAX_FILES_PER_BATCH)
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files
    )
    return reader.parquet(path)
