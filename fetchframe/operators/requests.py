"""Build ready-to-send HTTP requests from request tables.

A request table has a ``url`` and may have ``method``, ``params``, ``headers``, ``body`` and
``content_type``. Params and headers can be structs, maps or arrays of name-value pairs. Other
columns are passed through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fetchframe import protocol
from fetchframe.functions.multipart import (
    multipart_body,
    multipart_boundary,
    upload_parts,
)
from fetchframe.functions.pairs import (
    column_as_pairs,
    with_content_type,
    with_default_pair,
)
from fetchframe.functions.statuses import verb_of
from fetchframe.functions.text import bytes_or_empty
from fetchframe.functions.urls import form_encode, url_with_params

# The request columns that ``prepare`` replaces.
CONSUMED_COLUMNS = ("method", "params", "headers", "body", "content_type")


def address(requests: DataFrame) -> DataFrame:
    """Add the ``verb`` and ``full_url`` columns if they are missing."""
    input_columns = requests.columns
    if "verb" not in input_columns:
        verb = verb_of("method") if "method" in input_columns else F.lit("GET")
        requests = requests.withColumn("verb", verb)
    if "full_url" in input_columns:
        return requests
    if "params" not in input_columns:
        return requests.withColumn("full_url", F.col("url"))
    with_pairs = requests.withColumn("_params", column_as_pairs(requests, "params"))
    return with_pairs.withColumn("full_url", url_with_params("url", "_params")).drop(
        "_params"
    )


def prepare(requests: DataFrame, user_agent: str) -> DataFrame:
    """Replace the request columns with ``verb``, ``full_url``, ``sent_headers`` and ``sent_body``.

    Only POST, PUT and PATCH have a body. They get exactly one Content-Type, taken from the
    ``content_type`` column, their first Content-Type header or a binary default, in that order.
    """
    body, content_type = (
        F.col(name) if name in requests.columns else F.lit(None).cast("string")
        for name in ("body", "content_type")
    )
    has_body = F.col("verb").isin(*protocol.BODY_VERBS)
    headers_with_user_agent = with_default_pair(
        "sent_headers", "User-Agent", user_agent
    )
    headers_with_content_type = with_content_type("sent_headers", content_type)
    return (
        address(requests)
        .withColumn("sent_headers", column_as_pairs(requests, "headers"))
        .withColumn("sent_headers", headers_with_user_agent)
        .withColumns(
            {
                "sent_headers": F.when(has_body, headers_with_content_type).otherwise(
                    F.col("sent_headers")
                ),
                "sent_body": bytes_or_empty(F.when(has_body, body.cast("binary"))),
            }
        )
        .drop(*CONSUMED_COLUMNS)
    )


def request_key(
    requests: DataFrame, verb: str = "verb", url: str = "full_url"
) -> Column:
    """Return a hash key shared by read requests with the same verb, URL and set of headers."""
    headers = F.sort_array(column_as_pairs(requests, "headers"))
    key_fields = F.struct(
        F.col(verb).alias("verb"), F.col(url).alias("url"), headers.alias("lines")
    )
    return F.unhex(F.sha2(F.to_json(key_fields), 256))


def as_form_requests(forms: DataFrame) -> DataFrame:
    """Build POST requests with ``params`` as the URL-encoded body, leaving the URL unchanged."""
    return forms.withColumns(
        {
            "verb": F.lit("POST"),
            "body": form_encode(column_as_pairs(forms, "params")),
            "content_type": F.lit(protocol.FORM_TYPE),
        }
    ).drop("params")


def as_upload_requests(uploads: DataFrame) -> DataFrame:
    """Build POST requests with ``files`` and ``fields`` as a multipart body.

    Also adds ``boundary`` and the part totals ``n_files``, ``n_fields`` and ``content_bytes``.
    """

    def count_parts(kind: str) -> Column:
        return F.size(F.filter("_parts.kind", lambda part_kind: part_kind == kind))

    content_bytes = F.aggregate(
        "_parts.content",
        F.lit(0).cast("bigint"),
        lambda acc, content: acc + F.octet_length(content),
    )
    return (
        uploads.withColumn("_parts", upload_parts(uploads))
        .withColumn("boundary", multipart_boundary("_parts"))
        .withColumns(
            {
                "verb": F.lit("POST"),
                "body": multipart_body("_parts", "boundary"),
                "content_type": F.concat(F.lit(protocol.MULTIPART_TYPE), "boundary"),
                "n_files": count_parts("file"),
                "n_fields": count_parts("field"),
                "content_bytes": content_bytes,
            }
        )
        .drop("files", "fields", "_parts")
    )
