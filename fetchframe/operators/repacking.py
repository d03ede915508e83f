"""Write records to new archive files as concatenated gzip members."""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fetchframe.functions.columns import int_div
from fetchframe.functions.text import byte_count
from fetchframe.plans.batches import each_value, batch_by_size
from fetchframe.plans.folds import fold_groups
from fetchframe.plans.lineage import release_materialized, get_file_system, materialize
from fetchframe.plans.ordered import sum_before, with_running_aggregates
from fetchframe.sources.recorded_archives import RecordedArchives

LOCATION_COLUMNS = ("file_name", "byte_offset", "byte_length")


def write_archives(records: DataFrame, folder: str, target_bytes: int) -> DataFrame:
    """Archive each ``record`` in ``folder`` and return ``LOCATION_COLUMNS`` per ``record_key``.

    Offsets are a running sum of member sizes, and a new file starts with the first member at or
    past each multiple of ``target_bytes``. Files are named deterministically from their members
    and published atomically, so task retries and reruns are idempotent: existing files are skipped.
    """
    if target_bytes < 1:
        raise ValueError("target_bytes must be at least 1")
    member = F.arrow_udf(_gzip_batches, "binary")("record").alias("member")
    members = materialize(records.select("record_key", member))
    sizes = members.select("record_key", byte_count("member").alias("size"))
    offsets = with_running_aggregates(
        materialize(sizes), [], ["record_key"], {"start": sum_before("size")}
    )

    file_window = Window.partitionBy(int_div("start", target_bytes))
    checksum = F.sum(F.xxhash64("record_key", "size").cast("decimal(20,0)")).over(
        file_window
    )
    file_key = F.concat_ws("/", F.hex(F.min("record_key").over(file_window)), checksum)
    file_name = F.concat(F.left(F.sha2(file_key, 256), F.lit(32)), F.lit(".warc.gz"))
    file_members = members.join(
        offsets.select("record_key", file_name.alias("file_name")), "record_key"
    )

    write = partial(_write_file, _ensure_directory(records.sparkSession, folder))
    schema = "byte_offset bigint, byte_length bigint, record_key binary"
    locations = materialize(
        fold_groups(file_members, "file_name", "record_key", write, schema)
    )
    release_materialized(members)
    return locations


def load_archives(spark: SparkSession, folder: str) -> RecordedArchives:
    """Return a source that serves each archive in ``folder`` at ``archive://<file name>``."""
    files = spark.read.format("binaryFile").load(_ensure_directory(spark, folder))
    url = F.concat(F.lit("archive://"), F.substring_index("path", "/", -1)).alias("url")
    return RecordedArchives(
        files.select(url, F.lit(True).alias("honors_ranges"), "content")
    )


def _ensure_directory(spark: SparkSession, folder: str) -> str:
    file_system, as_path = get_file_system(spark, folder)
    file_system.mkdirs(as_path(folder))
    return file_system.makeQualified(as_path(folder)).toString()


def _gzip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for records in batches:
        members = (gzip.compress(record, 6, mtime=0) for record in each_value(records))
        yield from (pa.array(batch, pa.binary()) for batch in batch_by_size(members))


def _write_file(folder: str, members: Iterator[dict]) -> Iterator[tuple]:
    # Hadoop and Arrow use different URI schemes for the same file system.
    file_system, path = fs.FileSystem.from_uri(
        folder.removeprefix("file:").replace("s3a://", "s3://", 1)
    )
    first, offset = next(members), 0
    target_path = f"{path}/{first['file_name']}"
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    is_new = file_system.get_file_info(target_path).type == fs.FileType.NotFound
    with (
        file_system.open_output_stream(temp_path, None)
        if is_new
        else pa.MockOutputStream()
    ) as stream:
        for row in chain([first], members):
            stream.write(row["member"])
            yield offset, len(row["member"]), row["record_key"]
            offset += len(row["member"])
    if is_new:
        file_system.move(temp_path, target_path)
