"""Lineage truncation by materializing DataFrames in the shared checkpoint directory."""

from __future__ import annotations

import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_paths: WeakKeyDictionary[DataFrame, list[str]] = WeakKeyDictionary()
_active_writers: Counter[SparkSession] = Counter()
_writers_lock = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_file_system(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` for ``path`` and the Hadoop ``Path`` constructor."""
    as_path = spark._jvm.org.apache.hadoop.fs.Path
    return (
        as_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ),
        as_path,
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir``, which every executor can reach.

    An application that runs in one process may leave that unset. It then uses Spark's own working
    folder, which Spark removes when the application ends.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = f"file:{SparkFiles.getRootDirectory()}"
    return f"{base_dir.rstrip('/')}/fetchframe-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def temporary_path(spark: SparkSession, prefix: str) -> str:
    """Return a fully qualified scratch URI that is deleted when the application exits."""
    path = scratch_path(spark, prefix)
    fs, as_path = get_file_system(spark, path)
    temp_dir = fs.makeQualified(as_path(path))
    fs.mkdirs(temp_dir)
    fs.deleteOnExit(temp_dir)
    return f"{temp_dir.toString()}/rows"


def materialize(
    df: DataFrame,
    read_with: SparkSession | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write the DataFrame to temporary Parquet files and read it back to truncate its lineage.

    The files survive executor loss, so reading the result never resends a request. Parquet also
    enables column pruning and gives the optimizer accurate size statistics. ``read_with`` selects
    another session to read with. ``partition_by`` names the last column, for partition pruning.
    """
    spark = read_with or df.sparkSession
    path = temporary_path(spark, "stage")
    with _enable_shuffle_cleanup(df.sparkSession):
        df.write.parquet(path, partitionBy=partition_by)
    materialized = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized] = [path]
    return materialized


def transfer_ownership(result: DataFrame, *dfs: DataFrame) -> DataFrame:
    """Return ``result`` as the owner of the files behind ``dfs``, so releasing it deletes them."""
    paths = [path for df in (result, *dfs) for path in _materialized_paths.pop(df, ())]
    _materialized_paths[result] = paths
    return result


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files behind ``materialize`` results early. Other DataFrames are ignored."""
    for df in dfs:
        for path in _materialized_paths.pop(df, ()):
            fs, as_path = get_file_system(df.sparkSession, path)
            fs.delete(as_path(path), True)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from re-evaluating it."""
    return df.withColumn(name, F.explode(F.array(value)))


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after writes, unless the user has set that option.

    Otherwise shuffle files stay on disk alongside the output until the next full GC.
    """
    with _writers_lock:
        if (
            owns_conf := spark in _active_writers
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
        ):
            _active_writers[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _writers_lock:
            if owns_conf:
                _active_writers[spark] -= 1
                if not _active_writers[spark]:
                    del _active_writers[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
