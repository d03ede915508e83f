"""DataFrame exports to plain Parquet directories that any tool can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fetchframe.plans.lineage import get_file_system
from fetchframe.sources.tables import WIDE_ROW_WRITE_OPTIONS


def overwrite_and_read(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Overwrite the directory at ``path`` with the DataFrame and read it back."""
    with replacing(df.sparkSession, path) as staging_path:
        df.write.options(**WIDE_ROW_WRITE_OPTIONS).parquet(
            staging_path, partitionBy=partition_by
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` if the block succeeds.

    A failed run leaves the previous export intact. Replaced exports are never deleted: they are
    moved to ``<path>.earlier`` for the user to clean up.
    """
    path = path.rstrip("/")
    export_id = uuid.uuid4().hex
    fs, as_path = get_file_system(spark, path)

    def rename(source: str, target: str) -> None:
        if not fs.rename(as_path(source), as_path(target)):
            raise OSError(f"could not rename {source} to {target}")

    yield f"{path}.{export_id}"
    if fs.exists(as_path(path)):
        fs.mkdirs(as_path(f"{path}.earlier"))
        rename(path, f"{path}.earlier/{export_id}")
    rename(f"{path}.{export_id}", path)
