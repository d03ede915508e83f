"""Read individual records from large remote archives using HTTP range requests.

An index row has the archive's ``url``, a ``byte_offset`` and a ``byte_length``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fetchframe.functions.bodies import with_payload
from fetchframe.functions.columns import let, int_div
from fetchframe.functions.headers import last_header
from fetchframe.functions.ranges import byte_range, range_header
from fetchframe.functions.text import (
    BINARY_TEXT_CHARSET,
    ascii_lower,
    null_if_empty,
    slice_bytes,
    trim,
    decode_utf8,
)
from fetchframe.functions.urls import is_valid_url
from fetchframe.operators.fetch import exchange
from fetchframe.plans.joins import latest_per_key, lookup
from fetchframe.plans.lineage import materialize
from fetchframe.plans.ordered import max_before, sum_before, with_running_aggregates
from fetchframe.sources.web import BatchHttpClient

# Ranges may overlap, so limit how many are sliced from one response at a time.
_RANGE_BATCH_SIZE = 32


def is_valid_range() -> Column:
    """Check for a valid URL, a non-negative offset and a positive length, with no end overflow."""
    offset = F.col("byte_offset")
    length = F.col("byte_length")
    is_valid = is_valid_url("url") & (offset >= 0) & (length >= 1)
    return F.coalesce(is_valid, F.lit(False)) & F.try_add(offset, length).isNotNull()


def read_ranges(index: DataFrame, web: BatchHttpClient) -> DataFrame:
    """Add ``range_value``, ``status``, ``result``, ``unpacked`` and ``record`` to index rows.

    ``result`` is read, range_ignored, missing, out_of_range, failed, too_large (the record exceeds
    the maximum value size) or rejected (the row is invalid and no request is sent). Only rows that
    were read have a record; too_large rows still have ``record_sha1``. If a server ignores the
    Range header, the file is not downloaded.
    """
    return _as_records(_get_ranges(index, web), index.columns)


def read_ranges_merged(
    index: DataFrame, web: BatchHttpClient, block_bytes: int = 1 << 20
) -> DataFrame:
    """Read valid rows like ``read_ranges``, but coalesce adjacent ranges into one request.

    Adjacent or overlapping ranges are merged if they start in the same block of their archive, and
    a range longer than a block is requested separately. This bounds the size of a merged
    response. ``range_value`` is the merged range.
    """
    record_range = F.struct("byte_offset", "byte_length")
    grouping_cols = {
        "block_no": int_div("byte_offset", block_bytes),
        "alone": F.when(F.col("byte_length") > block_bytes, record_range),
    }
    span_keys = ["url", "run_no", *grouping_cols]
    keyed_index = materialize(
        with_contiguous_range_groups(index).withColumns(grouping_cols)
    )
    start = F.min("byte_offset")
    end = F.max(F.col("byte_offset") + F.col("byte_length"))
    # Deduplicate ranges so the list size is bounded by the number of distinct ranges in the block.
    spans = keyed_index.groupBy(*span_keys).agg(
        start.alias("byte_offset"),
        (end - start).alias("byte_length"),
        F.collect_set(record_range).alias("ranges"),
    )

    def slice_ranges(body: Column) -> Column:
        def slice_range(subrange: Column) -> Column:
            relative_offset = subrange["byte_offset"] - F.col("byte_offset")
            return subrange.withField(
                "body", slice_bytes(body, relative_offset, subrange["byte_length"])
            )

        return F.transform(F.slice("ranges", "first", _RANGE_BATCH_SIZE), slice_range)

    batch_starts = F.sequence(F.lit(1), F.size("ranges"), F.lit(_RANGE_BATCH_SIZE))
    responses = _get_ranges(spans.drop("alone"), web).withColumn(
        "first", F.explode(batch_starts)
    )
    slices = responses.select(
        "url", "range_value", "status", F.inline(let("body", slice_ranges))
    )
    is_past_eof = (F.col("status") == 206) & (F.octet_length("body") == 0)
    slices = slices.withColumn(
        "status", F.when(is_past_eof, 416).otherwise(F.col("status"))
    )
    joined = lookup(keyed_index, slices, ["url", "byte_offset", "byte_length"])
    return _as_records(joined, index.columns)


def split_captures(records: DataFrame) -> DataFrame:
    """Replace each WARC response ``record`` with its ``http_status``, ``raw_headers`` and ``body``.

    Other record types and records that cannot be parsed keep their bytes and have a null status.
    """
    warc_header, http_header, remainder = (
        F.get("_blocks", index) for index in range(3)
    )
    is_response = (
        remainder.isNotNull()
        & warc_header.startswith("WARC/")
        & F.array_contains(F.split(warc_header, "\r\n"), "WARC-Type: response")
    )
    status = F.regexp_extract("_head", r"\AHTTP/1\.1 (\d{3})", 1).try_cast("int")
    header_lines = F.filter(
        F.split("_head", "\r\n"), lambda line, index: (index > 0) & line.contains(":")
    )
    raw_headers = F.transform(
        header_lines,
        lambda line: F.struct(
            F.substring_index(line, ":", 1).alias("name"),
            F.split(line, ":", 2)[1].alias("value"),
        ),
    )
    body = F.encode(F.regexp_replace(remainder, r"\r\n\r\n\z", ""), BINARY_TEXT_CHARSET)
    is_parsed = F.col("http_status").isNotNull()
    return (
        records.withColumn(
            "_blocks", F.split(F.decode("record", BINARY_TEXT_CHARSET), "\r\n\r\n", 3)
        )
        .withColumn(
            "_head",
            F.when(
                is_response, decode_utf8(F.encode(http_header, BINARY_TEXT_CHARSET))
            ),
        )
        .withColumn("http_status", status)
        .withColumns(
            {
                "raw_headers": F.when(is_parsed, raw_headers),
                "body": F.when(is_parsed, body),
                "record": F.when(~is_parsed, F.col("record")),
            }
        )
        .drop("_blocks", "_head")
    )


def captured_content_type() -> Column:
    """The trimmed Content-Type of a row of ``split_captures``, null if it is absent or empty."""
    return null_if_empty(trim(last_header("raw_headers", "Content-Type")))


def get_latest_successful_captures(index: DataFrame, web: BatchHttpClient) -> DataFrame:
    """Return the latest HTTP 200 capture for each ``page_url`` in a stored index of valid rows.

    The result has ``record_id``, ``captured_at``, ``raw_headers`` and ``body``. Null timestamps sort
    oldest, and the highest ID breaks ties. Older captures are requested only if the latest one is
    unreadable or is not a 200 response.
    """
    order_cols = ["captured_at", "record_id"]

    def fetch_successful(candidates: DataFrame) -> DataFrame:
        records = read_ranges(candidates, web).select("page_url", *order_cols, "record")
        return materialize(
            split_captures(records).filter("http_status = 200").drop("record")
        )

    latest = materialize(latest_per_key(index, ["page_url"], order_cols))
    successful = fetch_successful(latest)
    unresolved = lookup(index, successful.select("page_url"), "page_url", "left_anti")
    fallbacks = fetch_successful(unresolved.join(latest, "record_id", "left_anti"))
    return successful.unionByName(
        latest_per_key(fallbacks, ["page_url"], order_cols)
    ).drop("http_status")


def digest_check_result() -> Column:
    """Return the outcome of checking a ``read_ranges`` row against its expected SHA-1 ``digest``."""
    return (
        F.when(F.col("result") == "rejected", "rejected")
        .when(F.col("record_sha1").isNull(), "unread")
        .when(F.col("digest").isNull(), "unchecked")
        .when(ascii_lower("digest") == F.col("record_sha1"), "matching")
        .otherwise("differing")
    )


def with_contiguous_range_groups(index: DataFrame) -> DataFrame:
    """Add ``run_no``, a group ID shared by an archive's adjacent or overlapping valid ranges."""
    end = F.col("byte_offset") + F.col("byte_length")
    new_group_flag = F.when(F.col("byte_offset") <= F.col("_reach"), 0).otherwise(1)
    passes = {"_reach": max_before(end)}, {"run_no": sum_before(new_group_flag)}
    aggregated = with_running_aggregates(
        index, ["url"], ["byte_offset", "record_id"], *passes
    )
    return aggregated.select(
        *index.columns, (F.col("run_no") + new_group_flag).alias("run_no")
    )


def merge_ranges(index: DataFrame) -> DataFrame:
    """Merge valid index rows into contiguous byte ranges, each with its ``n_records``."""
    first = F.min("byte_offset")
    last = F.max(F.col("byte_offset") + F.col("byte_length") - 1)
    return (
        with_contiguous_range_groups(
            index.select("record_id", "url", "byte_offset", "byte_length")
        )
        .groupBy("url", "run_no")
        .agg(
            first.alias("first_byte"),
            last.alias("last_byte"),
            byte_range(first, last - first + 1).alias("range_value"),
            F.count("*").alias("n_records"),
        )
        .drop("run_no")
    )


def _get_ranges(index: DataFrame, web: BatchHttpClient) -> DataFrame:
    is_valid = is_valid_range()
    requests = index.withColumns(
        {
            "range_value": F.when(is_valid, byte_range("byte_offset", "byte_length")),
            "full_url": F.when(is_valid, F.col("url")),
            "headers": range_header("byte_offset", "byte_length"),
            "partial_only": F.lit(True),
        }
    )
    return exchange(requests, web.using(on_error="keep"))


def _as_records(responses: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    status = F.col("status")
    result = (
        F.when(F.col("range_value").isNull(), "rejected")
        .when(F.col("payload").isNull(), "too_large")
        .when(status == 206, "read")
        .when(status == 200, "range_ignored")
        .when(status == 404, "missing")
        .when(status == 416, "out_of_range")
        .otherwise("failed")
    )
    return with_payload(responses, limit="max_value_bytes", digest="sha1").select(
        *passthrough_cols,
        "range_value",
        result.alias("result"),
        "status",
        F.when(status == 206, F.col("unpacked")).alias("unpacked"),
        F.when(status == 206, F.col("payload")).alias("record"),
        F.when(status == 206, F.col("payload_sha1")).alias("record_sha1"),
    )
