"""Bucketed output tables that let joins and windows avoid a shuffle."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fetchframe.sources.tables import WIDE_ROW_WRITE_OPTIONS, Table


class BucketedTable(Table):
    """A table bucketed by ``column`` across all commits, supporting ``append`` and ``replace``.

    The first commit fixes ``n_buckets``, which defaults to the session's shuffle partition count.
    Spark only gets bucketing metadata from its catalog, so reads register the commits as an
    external table. A plain ``Table`` on the same path reads the same rows without bucketing.
    """

    def __init__(
        self, spark: SparkSession, path: str, column: str, n_buckets: int | None = None
    ):
        super().__init__(spark, path)
        self.column = column
        self.n_buckets = n_buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        if latest_commit := self._newest():
            self.n_buckets = StructType.fromJson(latest_commit.schema)[column].metadata[
                "buckets"
            ]

    def read(self) -> DataFrame:
        """Read the current snapshot with one partition per bucket."""
        schema_ddl = super().read().schema.toNullable().toDDL()
        latest_commit = self._newest()
        location = self._files.makeQualified(self._as_path(self.path)).toString()
        table_key = f"{location} {schema_ddl} {self.n_buckets} {latest_commit.first}"
        table_name = f"fetchframe_{hashlib.sha256(table_key.encode()).hexdigest()[:24]}"
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}, commit INT) USING parquet
            PARTITIONED BY (commit) CLUSTERED BY (`{self.column}`) INTO {self.n_buckets} BUCKETS
            LOCATION :location""",
            {"location": location},
        )
        partitions = " ".join(
            f"PARTITION (commit = {number})" for number in latest_commit.parts()
        )
        self.spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partitions}")
        return (
            self.spark.table(table_name)
            .filter(f"commit <= {latest_commit.number}")
            .drop("commit")
        )

    def _commit(self, df: DataFrame, **metadata) -> DataFrame:
        if metadata.get("keys") or metadata.get("partition_by"):
            raise ValueError("a bucketed table can only be appended to or replaced")
        return super()._commit(
            df.withMetadata(self.column, {"buckets": self.n_buckets}), **metadata
        )

    def _write(self, df: DataFrame, output_dir: str, partition_by: str | None) -> None:
        table_name = f"fetchframe_{uuid.uuid4().hex}"
        writer = df.repartition(self.n_buckets, self.column).write.options(
            **WIDE_ROW_WRITE_OPTIONS
        )
        writer.bucketBy(self.n_buckets, self.column).saveAsTable(
            table_name, "parquet", path=output_dir
        )
        # The table is external, so dropping it keeps the data files.
        df.sparkSession.sql(f"DROP TABLE {table_name}")
