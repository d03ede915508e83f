"""Jobs that parse the raw exchange log into typed responses, headers and bodies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchframe.functions.bodies import payload_segments, with_payload
from fetchframe.functions.headers import (
    deduplicate_headers,
    header,
    header_map,
    media_type,
)
from fetchframe.functions.json import json_integer, json_string
from fetchframe.functions.text import trim
from fetchframe.functions.times import timestamp_literal, plus_seconds
from fetchframe.jobs.workspace import Workspace
from fetchframe.operators import body_reports, header_reports
from fetchframe.operators.fetch import response_summary, shape, size_and_md5
from fetchframe.operators.log import (
    to_recorded_replies,
    fetch_date,
    deduplicate_exchanges,
)
from fetchframe.plans.lineage import with_column_evaluated_once
from fetchframe.sources.exports import overwrite_and_read
from fetchframe.sources.inputs import read_input

_DAY_SECONDS = 86_400


def shape_responses(
    spark: SparkSession, inputs: str, output: str | None = None, day: str = ""
) -> DataFrame:
    """Write the log as typed ``responses``; exchanges with no response go to ``unanswered``.

    Both tables are partitioned by day. If ``day`` is set (e.g. "2025-03-04"), only that day is
    read and overwritten.
    """
    workspace = Workspace(spark, inputs, output)
    log = workspace.read("raw_responses").select("*", fetch_date())
    if day:
        start = timestamp_literal(day)
        end = plus_seconds(timestamp_literal(day), F.lit(_DAY_SECONDS))
        log = log.filter((F.col("fetched_at") >= start) & (F.col("fetched_at") < end))

    def write_partitioned(table_name: str, df: DataFrame) -> None:
        if day:
            workspace.table(table_name).replace_partition(
                df, "fetch_day", str(date.fromisoformat(day))
            )
        else:
            workspace.table(table_name).replace(df, "fetch_day")

    unanswered = (
        log.filter("status IS NULL").drop("status", "raw_headers", "body").distinct()
    )
    write_partitioned("unanswered", unanswered.hint("rebalance", "fetch_day"))
    responses = (
        log.filter("status IS NOT NULL").drop("error").dropDuplicates(["response_id"])
    )
    write_partitioned("responses", shape(responses.hint("rebalance", "fetch_day")))
    return (
        workspace.table("responses")
        .read()
        .select("response_id", "fetch_day", *response_summary())
    )


def record_replies(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Convert the log into ``replies``, a recording that jobs can replay offline."""
    workspace = Workspace(spark, inputs, output)
    replies = workspace.table("replies").replace(
        to_recorded_replies(workspace.read("raw_responses"))
    )
    return replies.select("url", "status", "delay_ms", *size_and_md5("body"))


def fold_response_headers(spark: SparkSession, inputs: str) -> DataFrame:
    """Deduplicate each response's headers by normalized name, keeping the last value."""
    responses = deduplicate_exchanges(
        read_input(spark, inputs, "raw_responses"), "raw_headers"
    )
    return responses.select("response_id", F.inline(deduplicate_headers("raw_headers")))


def header_name_census(spark: SparkSession, inputs: str) -> DataFrame:
    """Report the prevalence and number of spelling variants of each response header name."""
    return header_reports.summarize_header_names(
        read_input(spark, inputs, "raw_responses")
    )


def lookup_headers(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Write each response's header map to ``headers`` and run case-insensitive lookups on it.

    One lookup key is dynamic: the first name listed in Access-Control-Expose-Headers.
    """
    workspace = Workspace(spark, inputs, output)
    header_maps = deduplicate_exchanges(
        workspace.read("raw_responses"), header_map("raw_headers").alias("headers")
    )
    exposed_name = F.substring_index(
        header("headers", "Access-Control-Expose-Headers"), ",", 1
    )
    return (
        workspace.table("headers")
        .replace(header_maps)
        .withColumn("exposed_name", trim(exposed_name))
        .select(
            "response_id",
            header("headers", "content-type").alias("content_type"),
            header("headers", "DaTe").alias("served_at"),
            header("headers", "ETAG").alias("etag"),
            header("headers", "Set-Cookie").alias("set_cookie"),
            "exposed_name",
            header("headers", F.col("exposed_name")).alias("exposed_value"),
        )
    )


def check_content_lengths(spark: SparkSession, inputs: str) -> DataFrame:
    """Find truncated or padded downloads by comparing declared lengths with the bytes received."""
    return header_reports.find_content_length_mismatches(
        read_input(spark, inputs, "raw_responses")
    )


def security_header_coverage(spark: SparkSession, inputs: str) -> DataFrame:
    """Measure, per origin, how many stored pages include each of four security headers."""
    return header_reports.compute_header_coverage(
        read_input(spark, inputs, "raw_responses")
    )


def decompress_bodies(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    segment_bytes: int = 1 << 20,
) -> DataFrame:
    """Decompress gzip and zstd bodies into ``payloads``, keeping the raw bytes on failure.

    A payload too large for a single value is null in ``payloads`` and stored in ``segments``.
    """
    workspace = Workspace(spark, inputs, output)
    bodies = deduplicate_exchanges(
        workspace.read("raw_responses").filter("body IS NOT NULL"), "body"
    )
    payloads = workspace.table("payloads").replace(body_reports.decompress(bodies))
    segments = workspace.table("segments")
    if segments.exists() or not payloads.filter("oversized.md5 IS NOT NULL").isEmpty():
        segments.replace(payload_segments(payloads, "response_id", segment_bytes))
    summary_columns = ["wire_bytes", "payload_bytes", "payload_md5"]
    return payloads.select("response_id", "codec", "unpacked", *summary_columns)


def compression_savings(spark: SparkSession, inputs: str) -> DataFrame:
    """Report what compression saves, and how often Content-Encoding disagrees with the bytes."""
    return body_reports.summarize_savings_by_codec(
        read_input(spark, inputs, "raw_responses")
    )


def export_usable_payloads(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Export successful, non-empty downloads as plain Parquet, partitioned by media type.

    Each run overwrites the ``payloads`` directory.
    """
    workspace = Workspace(spark, inputs, output)
    downloads = workspace.read("raw_responses").filter(
        "method = 'GET' AND status IN (200, 206)"
    )
    with_media_type = with_column_evaluated_once(
        downloads, "media_type", media_type("raw_headers")
    )
    metadata_columns = ["response_id", "url", "status", "media_type", "payload_bytes"]
    payloads = (
        deduplicate_exchanges(
            with_media_type.filter("media_type IS NOT NULL"),
            "url",
            "status",
            "media_type",
            "body",
        )
        .withColumn("folder", _media_type_dir_name(F.col("media_type")))
        .hint("rebalance", "folder")
        .transform(with_payload)
        .filter("payload_bytes > 0")
        .select(*metadata_columns, "payload", "oversized", "folder")
    )
    return overwrite_and_read(
        payloads, f"{workspace.output}/payloads", "folder"
    ).select(*metadata_columns)


def extract_json_fields(spark: SparkSession, inputs: str) -> DataFrame:
    """Extract nested fields from stored JSON responses, distinguishing encoding and parse errors."""
    fields = {
        "sku": json_string("$.sku"),
        "seller_name": json_string("$.seller.name"),
        "first_tag": json_string("$.tags[0]"),
        "error_code": json_integer("$.error.code"),
    }
    parsed = body_reports.parse_json_responses(
        read_input(spark, inputs, "raw_responses"), **fields
    )
    return deduplicate_exchanges(parsed, "state", *fields)


def json_field_profile(spark: SparkSession, inputs: str) -> DataFrame:
    """Profile field names and types in each origin's JSON responses to detect schema drift."""
    return body_reports.profile_json_fields(read_input(spark, inputs, "raw_responses"))


def polled_price_series(spark: SparkSession, inputs: str) -> DataFrame:
    """Build a daily time series of the ``price`` field from repeated polls of JSON APIs."""
    return body_reports.build_daily_series(
        read_input(spark, inputs, "raw_responses"), "price"
    )


def _media_type_dir_name(media_type_col: Column) -> Column:
    """Return the media type if it is path-safe, else its MD5, as servers can send arbitrary text."""
    is_path_safe = media_type_col.rlike(r"\A[a-z0-9.+-]{1,40}/[a-z0-9.+-]{1,120}\z")
    return F.when(is_path_safe, media_type_col).otherwise(F.md5(media_type_col))
