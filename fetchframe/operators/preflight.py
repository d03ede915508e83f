"""Validate, redact and schedule requests before they are sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fetchframe import protocol
from fetchframe.functions.columns import int_div
from fetchframe.functions.pairs import column_as_pairs
from fetchframe.functions.statuses import verb_of
from fetchframe.functions.text import byte_count, is_any_of
from fetchframe.functions.urls import is_valid_url, url_origin
from fetchframe.operators.requests import address
from fetchframe.plans.ordered import count_before, with_running_aggregates

_MASK = "***"
_SECRET_PARAMETER = r"(?i)([?&](?:api_key|token)=)[^&#]*"


def request_validation_issues(requests: DataFrame) -> Column:
    """Return each request's array of ``(problem, blocking)``. Blocking problems prevent sending."""
    url = F.coalesce("url", F.lit(""))
    has_header_newline = F.exists(
        column_as_pairs(requests, "headers"),
        lambda header: F.concat(header["name"], header["value"]).rlike(r"[\r\n]"),
    )
    blocking_checks = {
        "missing_url": url == "",
        "no_scheme": (url != "") & ~is_valid_url(url),
        "unsupported_scheme": is_valid_url(url) & ~url.rlike(r"(?i)\Ahttps?://"),
        "header_break": has_header_newline,
    }
    warning_checks = {
        "unknown_method": ~is_any_of("method", *protocol.VERBS),
        "ignored_body": ~verb_of("method").isin(*protocol.BODY_VERBS)
        & (byte_count("body") > 0),
    }
    issues = (
        F.when(condition, F.struct(F.lit(name), F.lit(name in blocking_checks)))
        for name, condition in (blocking_checks | warning_checks).items()
    )
    return F.array_compact(F.array(*issues)).cast(
        "array<struct<problem:string,blocking:boolean>>"
    )


def redact_requests(requests: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return ``passthrough_columns`` and each request with credentials masked and body omitted."""

    def is_secret(header: Column) -> Column:
        return is_any_of(header["name"], *protocol.SECRET_HEADERS)

    def format_header(header: Column) -> Column:
        value = F.when(is_secret(header), _MASK).otherwise(header["value"])
        return F.concat_ws(": ", header["name"], value)

    headers = F.sort_array(column_as_pairs(requests, "headers"))
    return address(requests).select(
        *passthrough_columns,
        "verb",
        F.regexp_replace("full_url", _SECRET_PARAMETER, "$1" + _MASK).alias(
            "masked_url"
        ),
        F.array_join(F.transform(headers, format_header), "\n").alias("masked_headers"),
        F.size(F.filter(headers, is_secret)).alias("n_masked_headers"),
        byte_count("body").alias("body_bytes"),
    )


def assign_waves(requests: DataFrame, limit: int) -> DataFrame:
    """Assign each request a ``wave`` and ``slot``, oldest first, ``limit`` per origin and wave."""
    wave_size = max(limit, 1)
    origin = url_origin("full_url").alias("origin")
    queued = address(requests).select("request_id", origin, "queued_at")
    order_by = ["queued_at", "request_id"]
    return with_running_aggregates(
        queued, ["origin"], order_by, {"position": count_before()}
    ).select(
        "request_id",
        "origin",
        (int_div("position", wave_size) + 1).alias("wave"),
        (F.col("position") % wave_size + 1).cast("int").alias("slot"),
    )
