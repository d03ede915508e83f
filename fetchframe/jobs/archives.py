"""Jobs that read, index and repack remote archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchframe.functions.ranges import byte_range, range_header
from fetchframe.functions.text import decode_utf8
from fetchframe.functions.urls import is_valid_url, without_fragment
from fetchframe.jobs.workspace import Workspace
from fetchframe.operators import downloads
from fetchframe.operators.archive_index import as_range_index, scan_archives
from fetchframe.operators.archives import (
    captured_content_type,
    digest_check_result,
    is_valid_range,
    merge_ranges,
    get_latest_successful_captures,
    read_ranges,
    read_ranges_merged,
    split_captures,
)
from fetchframe.operators.fetch import exchange, iter_commit_batches, size_and_md5
from fetchframe.operators.repacking import (
    LOCATION_COLUMNS,
    load_archives,
    write_archives,
)
from fetchframe.operators.requests import address
from fetchframe.plans.joins import latest_per_key, lookup
from fetchframe.plans.lineage import materialize
from fetchframe.protocol import FAILED, GONE_STATUSES
from fetchframe.sources.inputs import repartition_to_cores
from fetchframe.sources.tables import DELETED_COLUMN
from fetchframe.sources.web import BatchHttpClient

_NOT_FAILED_FILTER = "result != 'failed'"


def index_archives(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Scan whole archive files and list the byte range, digest and page of every record.

    Intact records are written to ``range_index``, in the schema that the byte-range jobs read.
    The locations of corrupt byte ranges are written to ``quarantine``.
    """
    workspace = Workspace(spark, inputs, output)
    scanned_df = materialize(
        scan_archives(repartition_to_cores(workspace.read("archives")))
    )
    workspace.table("range_index").replace(as_range_index(scanned_df))
    corrupt_df = scanned_df.filter("NOT intact").select(
        "url", "byte_offset", "byte_length"
    )
    workspace.table("quarantine").replace(corrupt_df)
    return scanned_df


def byte_range_headers(spark: SparkSession, inputs: str) -> DataFrame:
    """Convert the index's offsets and lengths to Range headers, without validating them."""
    return _index(Workspace(spark, inputs)).select(
        "record_id",
        byte_range("byte_offset", "byte_length").alias("range_value"),
        range_header("byte_offset", "byte_length").alias("range_header"),
    )


def merge_adjacent_ranges(spark: SparkSession, inputs: str) -> DataFrame:
    """Merge adjacent or overlapping ranges within each archive to reduce the number of requests."""
    return merge_ranges(_index(Workspace(spark, inputs), usable=True))


def read_archive_ranges(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """Fetch each indexed record from its archive, decompress it and upsert it into ``records``.

    Index rows that yield no record go to ``quarantine``. A rerun fetches only the rows that are
    new or whose request failed.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    records_table = workspace.table("records")
    client = workspace.file_server()
    pending_df = records_table.missing(
        _index(workspace), "record_id", _NOT_FAILED_FILTER
    )
    for batch_df in iter_commit_batches(pending_df, client, "record_id"):
        records_table.upsert(read_ranges(batch_df, client), ["record_id"])
    records_df = records_table.read()
    workspace.table("quarantine").replace(
        records_df.filter("result != 'read'").drop("record")
    )
    content_cols = [*size_and_md5("record"), decode_utf8("record").alias("record_text")]
    return records_df.select(
        "record_id", "range_value", "result", "status", "unpacked", *content_cols
    )


def read_merged_ranges(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """Fetch the valid index ranges into ``records``, using far fewer requests than rows.

    Adjacent ranges are fetched as one merged range, reported in ``range_value``, and then split.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    records_table = workspace.table("records")
    pending_df = records_table.missing(
        _index(workspace, usable=True), "record_id", _NOT_FAILED_FILTER
    )
    records_table.upsert(
        read_ranges_merged(pending_df, workspace.file_server()), ["record_id"]
    )
    records_df = records_table.read()
    return records_df.select(
        "record_id", "range_value", "result", "unpacked", *size_and_md5("record")
    )


def parse_archive_records(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """Parse archived web captures into their original status, headers and body.

    Writes ``captures``; records that are not captured responses go to ``quarantine``.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    records_df = read_ranges(
        _index(workspace, usable=True), workspace.file_server()
    ).filter("result = 'read'")
    parsed_df = split_captures(
        records_df.select("record_id", "page_url", "captured_at", "record")
    )
    # Include unparsed records in the upsert as tombstones, so that no body has to be written twice.
    captures_table = workspace.table("captures")
    is_unparsed = F.col("http_status").isNull()
    upserted_df = captures_table.upsert(
        parsed_df.withColumn(DELETED_COLUMN, is_unparsed), ["record_id"]
    )
    workspace.table("quarantine").replace(
        upserted_df.filter(is_unparsed).select("record_id", "record")
    )
    return captures_table.read().select(
        "record_id",
        "http_status",
        F.size("raw_headers").alias("n_header_lines"),
        *_captured_content_columns(),
    )


def extract_latest_captures(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """Download only the latest capture of each page into ``records``."""
    workspace = Workspace(spark, inputs, output, web, settings)
    latest_df = latest_per_key(
        _index(workspace, usable=True).filter("page_url IS NOT NULL").drop("digest"),
        ["page_url"],
        ["captured_at", "record_id"],
        F.count("*").alias("n_captures"),
    )
    records_df = workspace.table("records").replace(
        read_ranges(latest_df, workspace.file_server())
    )
    return records_df.select(
        "page_url",
        "record_id",
        "captured_at",
        "n_captures",
        "status",
        *size_and_md5("record"),
    )


def recover_dead_pages(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """Find requested pages that are dead and restore each from its latest successful capture.

    A page is dead if, after redirects, it returns no response, 404, 410 or a server error. Writes
    the pages and their bodies to ``restored``, and dead URLs with no successful capture to ``lost``.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    requests_df = address(
        workspace.read("requests").filter(is_valid_url("url"))
    ).filter("verb = 'GET'")
    urls_df = requests_df.select(without_fragment("full_url").alias("url")).distinct()
    status = F.col("status")
    is_dead = (
        (F.col("outcome") == FAILED) | status.isin(*GONE_STATUSES) | (status >= 500)
    )
    failed_df = exchange(urls_df, workspace.web()).filter(is_dead)
    dead_df = materialize(
        failed_df.selectExpr("url AS page_url", "status AS live_status")
    )

    index_df = _index(workspace, usable=True).drop("digest")
    captures_df = materialize(lookup(index_df, dead_df, "page_url", "left_semi"))
    counts_df = captures_df.groupBy("page_url").agg(F.count("*").alias("n_captures"))
    pages_df = dead_df.join(counts_df, "page_url", "left").fillna(0, ["n_captures"])
    pages_df = pages_df.withColumnRenamed("page_url", "url")

    latest_df = get_latest_successful_captures(
        captures_df, workspace.file_server()
    ).withColumnRenamed("page_url", "url")
    restored_df = workspace.table("restored").replace(latest_df)
    workspace.table("lost").replace(pages_df.join(restored_df, "url", "left_anti"))
    metadata_df = restored_df.select(
        "url", "record_id", "captured_at", *_captured_content_columns()
    )
    return pages_df.join(metadata_df, "url", "left")


def verify_archive_digests(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """Verify every indexed record against its digest and report result counts per archive.

    Records with a digest mismatch are listed in ``differing``.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    records_df = read_ranges(_index(workspace), workspace.file_server())
    results_df = materialize(
        records_df.select("record_id", "url", digest_check_result().alias("verdict"))
    )
    workspace.table("differing").replace(
        results_df.filter("verdict = 'differing'").drop("verdict")
    )
    return results_df.groupBy("url").agg(
        F.count("*").alias("n_records"),
        *(
            F.count_if(F.col("verdict") == verdict).alias(f"n_{verdict}")
            for verdict in ("rejected", "unread", "unchecked", "matching", "differing")
        ),
    )


def download_in_ranges(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    piece_bytes: int = 1024,
    **settings,
) -> DataFrame:
    """Download every indexed archive in full, using parallel range requests.

    The reassembled content goes to ``segments`` and one row per file to ``files``. A file is
    finished when its size matches the HEAD response; a rerun downloads only unfinished files.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    files_table = workspace.table("files")
    segments_table = workspace.table("segments")
    client = workspace.file_server()
    urls_df = (
        workspace.read("range_index")
        .filter(is_valid_url("url"))
        .select("url")
        .distinct()
    )
    sizes_df = materialize(
        downloads.file_sizes(files_table.missing(urls_df, "url", "finished"), client)
    )
    segments_df = segments_table.upsert(
        downloads.download_segments(sizes_df, client, piece_bytes), ["url"]
    )
    files_table.upsert(downloads.check_files(sizes_df, segments_df), ["url"])
    return files_table.read().select(
        "url", "head_status", "n_pieces", "file_bytes", "file_md5"
    )


def repack_archives(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    target_bytes: int = 262_144,
    **settings,
) -> DataFrame:
    """Compact the valid indexed records into files of about ``target_bytes`` in ``archives``.

    A record is valid if it decompresses and has no digest mismatch. Records are deduplicated by
    content, and ``index`` maps each record ID to its location. All other index rows go to
    ``quarantine``. A rerun reads only the rows missing from ``index`` and adds files for their new
    records. The compressed records in the report are read back from the files by byte range.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    index_table = workspace.table("index")
    archive_dir = f"{workspace.output}/archives"
    quarantine_reason = (
        F.when(F.col("result") != "read", F.col("result"))
        .when(~F.col("unpacked"), "not_unpacked")
        .when(digest_check_result() == "differing", "differing")
    )
    records_df = read_ranges(
        index_table.missing(_index(workspace), "record_id"), workspace.file_server()
    )
    derived_cols = {
        "reason": quarantine_reason,
        "record_key": F.unhex(F.sha2("record", 256)),
    }
    records_df = materialize(records_df.withColumns(derived_cols))
    workspace.table("quarantine").replace(
        records_df.filter("reason IS NOT NULL").drop("record")
    )

    valid_df = records_df.filter("reason IS NULL")
    new_records_df = index_table.missing(
        valid_df.select("record_key", "record"), "record_key"
    )
    locations_df = write_archives(
        new_records_df.dropDuplicates(["record_key"]), archive_dir, target_bytes
    )
    if index_table.exists():
        locations_df = locations_df.union(
            index_table.read().select(locations_df.columns).distinct()
        )
    metadata_cols = ["record_id", "page_url", "captured_at", "record_sha1"]
    index_table.append(
        lookup(
            valid_df.select(*metadata_cols, "record_key"), locations_df, "record_key"
        )
    )

    index_df = index_table.read().withColumn(
        "url", F.concat(F.lit("archive://"), "file_name")
    )
    requests_df = index_df.withColumn(
        "headers", range_header("byte_offset", "byte_length")
    )
    responses_df = exchange(requests_df, load_archives(spark, archive_dir))
    return responses_df.select(
        *metadata_cols, *LOCATION_COLUMNS, F.col("body").alias("packed_record")
    )


def _index(workspace: Workspace, usable: bool = False) -> DataFrame:
    index_df = workspace.read("range_index")
    return (index_df.filter(is_valid_range()) if usable else index_df).dropDuplicates(
        ["record_id"]
    )


def _captured_content_columns() -> list[Column]:
    return [captured_content_type().alias("content_type"), *size_and_md5("body")]
