"""Crash-safe output tables with atomic commits.

Each write goes to a new Parquet folder ``commit=<n>`` and is committed once its marker file exists.
Nothing is overwritten, so a failed write cannot corrupt existing data. Each marker describes the
whole table, so the cost of opening one does not depend on the number of commits.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from contextlib import closing
from dataclasses import asdict, dataclass, field
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fetchframe.plans.joins import lookup
from fetchframe.plans.lineage import get_file_system

# Tombstone flag: upserting a row with this column set to true deletes its key.
DELETED_COLUMN = "_deleted"
# Upserts are merged on read, so they are compacted after at least this many commits.
# The interval grows with the table's age, keeping the total rewrite cost proportional to its size.
_MAX_MERGED_COMMITS = 50
_COMMIT_MARKER_FILE = "_commit.json"
# By default Parquet buffers 100 rows before checking their size, but one row can hold a download.
WIDE_ROW_WRITE_OPTIONS = {"parquet.page.size.row.check.min": "1"}


@dataclass(frozen=True)
class _Commit:
    """Commit metadata stored in a marker file.

    The table consists of the folders from ``first`` to ``number``, excluding ``failed`` ones. For a
    partitioned table, ``replaced`` maps each partition written since ``first`` to its commit.
    """

    number: int
    schema: dict
    first: int
    failed: list[int] = field(default_factory=list)
    replaced: dict[str, int] = field(default_factory=dict)
    whole: bool = False
    keys: list[str] | None = None
    partition_by: str | None = None
    batch_id: int | None = None

    def parts(self) -> list[int]:
        return sorted(set(range(self.first, self.number + 1)).difference(self.failed))


class Table:
    """A single-writer table stored as a folder of commits on any Hadoop file system.

    Every write returns the written rows, read back from storage. A write whose ``batch_id`` matches
    the latest commit is treated as a replayed micro-batch and skipped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files, self._as_path = get_file_system(spark, self.path)
        self._known: _Commit | None = None
        self._written: list[int] = []

    def replace(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Replace the table's contents with ``df``."""
        return self._commit(df, whole=True, partition_by=partition_by)

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``df`` to the table."""
        return self._change(df, None, batch_id)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch_id: int | None = None
    ) -> DataFrame:
        """Upsert ``df``, replacing all existing rows with the same keys."""
        return self._change(df, list(keys), batch_id)

    def replace_partition(self, df: DataFrame, column: str, value: str) -> DataFrame:
        """Replace one partition with ``df``. Every row must have ``value`` in ``column``."""
        return self._commit(df, partition=f"{column}={value}", partition_by=column)

    def compact(self) -> DataFrame:
        """Compact all commits into one. Older folders become unreferenced and can be deleted."""
        df, latest = self.read(), self._newest()
        metadata = {"partition_by": latest.partition_by, "batch_id": latest.batch_id}
        return self._commit(df, whole=True, **metadata)

    def vacuum(self) -> None:
        """Delete unreferenced folders this instance wrote, invalidating DataFrames reading them."""
        first_commit = self._newest().first if self._written else 0
        while self._written and self._written[0] < first_commit:
            self._files.delete(self._as_path(self._folder(self._written.pop(0))), True)

    def tidy(self, now: bool = False) -> None:
        """Compact at the commit threshold or if ``now``, then vacuum. For tables read per batch."""
        if now or self.n_commits() >= _MAX_MERGED_COMMITS - 1:
            self.compact()
        self.vacuum()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._newest() is not None

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return self._known.number if self.exists() else 0

    def n_commits(self) -> int:
        """Return the number of commits merged on read."""
        return len(self._known.parts()) if self.exists() else 0

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether ``batch_id`` is the most recently committed micro-batch."""
        return (
            batch_id is not None and self.exists() and self._known.batch_id == batch_id
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the keys in ``keys_df``."""
        if (latest := self._newest()) is None:
            raise FileNotFoundError(f"no table at {self.path}")
        fields = [
            f for f in StructType.fromJson(latest.schema) if f.name != DELETED_COLUMN
        ]
        read_schema = (
            StructType(fields[:])
            .add(DELETED_COLUMN, "boolean")
            .add("commit", "integer")
        )
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        df = reader.parquet(*self._data_folders(latest))
        if keys_df is not None:
            df = lookup(df, keys_df.distinct(), keys_df.columns, "left_semi")
        if latest.keys and latest.first < latest.number:
            df = _get_latest_per_key(df, latest.keys, latest.first)
        if latest.keys:
            df = df.filter(~F.col(DELETED_COLUMN).eqNullSafe(True))
        return df.select(*(f"`{f.name}`" for f in fields))

    def missing(
        self, df: DataFrame, key: str | list[str], condition: str = "true"
    ) -> DataFrame:
        """Return the rows of ``df`` whose key has no stored row matching the SQL ``condition``."""
        if not self.exists():
            return df
        return df.join(self.read().filter(condition).select(key), key, "left_anti")

    def newest_folder(self) -> str:
        """Return the latest folder, a full plain Parquet table after ``replace`` or ``compact``."""
        return self._folder(self.version())

    def _change(
        self, df: DataFrame, keys: list[str] | None, batch_id: int | None
    ) -> DataFrame:
        if self.has_batch(batch_id):
            return self.spark.read.schema(df.schema).parquet(self.newest_folder())
        if latest := self._newest():
            if not latest.whole and keys != latest.keys:
                raise ValueError(
                    f"compact {self.path} before changing it by other keys"
                )
            if keys and self.n_commits() >= max(_MAX_MERGED_COMMITS, latest.first // 2):
                self.compact()
        return self._commit(df, keys=keys, batch_id=batch_id)

    def _commit(
        self, df: DataFrame, partition: str | None = None, **metadata
    ) -> DataFrame:
        latest = self._newest()
        failed = self._later_numbers()
        number = max([self.version(), *failed]) + 1
        folder = self._folder(number)
        self._write(df, folder, metadata.get("partition_by"))
        self._written.append(number)

        manifest = {"first": number, "replaced": {}}
        if latest and not metadata.get("whole"):
            manifest = {
                "first": latest.first,
                "failed": latest.failed + failed,
                "replaced": latest.replaced,
            }
        if partition:
            manifest["replaced"] = manifest["replaced"] | {partition: number}
        commit = _Commit(number, df.schema.jsonValue(), **manifest, **metadata)
        temp_path = self._as_path(f"{folder}/_draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(asdict(commit)).encode())
        if not self._files.rename(
            temp_path, self._as_path(f"{folder}/{_COMMIT_MARKER_FILE}")
        ):
            raise OSError(f"could not commit {folder}")
        self._known = commit
        return self.spark.read.schema(df.schema).parquet(folder)

    def _write(self, df: DataFrame, folder: str, partition_by: str | None) -> None:
        df.write.options(**WIDE_ROW_WRITE_OPTIONS).parquet(
            folder, partitionBy=partition_by
        )

    def _newest(self) -> _Commit | None:
        """Return the latest completed commit without opening any earlier marker files."""
        for number in reversed(self._later_numbers()):
            marker = self._as_path(f"{self._folder(number)}/{_COMMIT_MARKER_FILE}")
            if self._files.exists(marker):
                with closing(self._files.open(marker)) as stream:
                    self._known = _Commit(**json.loads(stream.readAllBytes()))
                break
        return self._known

    def _later_numbers(self) -> list[int]:
        """Return folder numbers after the cached commit. With no gaps, one listing is enough."""

        def folder_exists(number: int) -> bool:
            return self._files.exists(self._as_path(self._folder(number)))

        if self._known and folder_exists(self._known.number):
            return list(takewhile(folder_exists, count(self._known.number + 1)))
        self._known = None
        statuses = self._files.globStatus(self._as_path(f"{self.path}/commit=*"))
        if not statuses:
            return []
        # Fetch all paths as one string to avoid separate JVM calls for each entry.
        to_string = self.spark._jvm.org.apache.commons.lang3.ArrayUtils.toString
        paths = to_string(
            self.spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        return sorted(map(int, re.findall(r"/commit=(\d+)[,}]", paths)))

    def _data_folders(self, commit: _Commit) -> list[str]:
        """Return the commit folders or, if partitioned, the latest folder for each partition."""
        folders = list(map(self._folder, commit.parts()))
        if commit.partition_by is None or len(folders) == 1:
            return folders
        latest_paths = {}
        for number in sorted({commit.first, *commit.replaced.values()}):
            latest_paths |= {
                name: None
                for name, version in commit.replaced.items()
                if version == number
            }
            paths = self._glob(f"{self._folder(number)}/{commit.partition_by}=*")
            latest_paths |= {path.rpartition("/")[2]: path for path in paths}
        return list(filter(None, latest_paths.values())) or folders[-1:]

    def _folder(self, number: int) -> str:
        return f"{self.path}/commit={number}"

    def _glob(self, pattern: str) -> list[str]:
        statuses = self._files.globStatus(self._as_path(pattern)) or ()
        return [status.getPath().toString() for status in statuses]


def _get_latest_per_key(df: DataFrame, keys: list[str], first_commit: int) -> DataFrame:
    """Keep each key's rows from its latest commit, aggregating only commits after the first."""
    keyed_df = df.withColumn("_key", F.struct(*keys))
    updates = keyed_df.filter(F.col("commit") > first_commit)
    latest_commits = updates.groupBy("_key").agg(F.max("commit").alias("_newest"))
    return lookup(keyed_df, latest_commits, "_key").filter(
        F.col("commit") >= F.zeroifnull("_newest")
    )
