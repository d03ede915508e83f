"""Dry-run jobs that preview queued requests without sending them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchframe.functions.multipart import upload_parts
from fetchframe.functions.pairs import column_as_pairs
from fetchframe.functions.urls import is_valid_url, url_origin, url_path
from fetchframe.jobs.workspace import EGRESS_PROXY, Workspace, get_queued_requests
from fetchframe.operators.fetch import size_and_md5
from fetchframe.operators.preflight import (
    assign_waves,
    redact_requests,
    request_validation_issues,
)
from fetchframe.operators.proxies import assign_proxies
from fetchframe.operators.requests import address, as_form_requests, prepare
from fetchframe.options import FetchOptions
from fetchframe.plans.lineage import materialize
from fetchframe.schemas import INPUT_SCHEMAS
from fetchframe.sources.inputs import validate_schema, get_input_path, read_input


def urls_with_params(spark: SparkSession, inputs: str) -> DataFrame:
    """Append each request's percent-encoded query parameters to its URL."""
    requests = read_input(spark, inputs, "requests")
    n_params = F.size(column_as_pairs(requests, "params")).alias("n_params")
    return address(requests).select("request_id", "full_url", n_params).distinct()


def split_urls(spark: SparkSession, inputs: str) -> DataFrame:
    """Split each request's URL into its origin and path."""
    urls = read_input(spark, inputs, "requests").select("request_id", "url").distinct()
    return urls.select(
        "request_id",
        is_valid_url("url").eqNullSafe(True).alias("valid"),
        url_origin("url").alias("origin"),
        url_path("url").alias("path"),
    )


def outgoing_headers(spark: SparkSession, inputs: str, **settings) -> DataFrame:
    """List the outgoing headers for each request and form post."""
    user_agent = FetchOptions.from_session(spark, **settings).user_agent

    def explode_headers(source: str, requests: DataFrame, id_column: str) -> DataFrame:
        return prepare(requests, user_agent).select(
            F.lit(source).alias("source"),
            F.col(id_column).alias("id"),
            F.inline("sent_headers"),
        )

    requests = get_queued_requests(read_input(spark, inputs, "requests"))
    forms = as_form_requests(read_input(spark, inputs, "form_posts"))
    return explode_headers("requests", requests, "request_id").union(
        explode_headers("form_posts", forms, "post_id")
    )


def multipart_parts(spark: SparkSession, inputs: str) -> DataFrame:
    """List the parts of each upload in wire order, excluding files that cannot be sent."""
    uploads = read_input(spark, inputs, "uploads")
    return (
        uploads.select("upload_id", F.posexplode(upload_parts(uploads)))
        .select("upload_id", (F.col("pos") + 1).alias("part_no"), "col.*")
        .select("*", *size_and_md5("content"))
        .drop("content")
    )


def proxy_routes(
    spark: SparkSession, inputs: str, egress: str = EGRESS_PROXY, **settings
) -> DataFrame:
    """Choose each request's proxy and credential name by the longest matching URL prefix.

    If no rule assigns a proxy, fall back to the ``proxy`` setting, then to ``egress``.
    """
    fallback_proxy = FetchOptions.from_session(spark, **settings).proxy or egress
    requests = get_queued_requests(read_input(spark, inputs, "requests"), valid=True)
    routed = assign_proxies(
        requests, read_input(spark, inputs, "proxy_rules"), fallback_proxy
    )
    return routed.select(
        "request_id", "rule_name", "proxy_host", "proxy_port", "credential_name"
    )


def dispatch_waves(spark: SparkSession, inputs: str, **settings) -> DataFrame:
    """Schedule the queue in waves of at most ``max_concurrency`` requests per origin."""
    limit = FetchOptions.from_session(spark, **settings).max_concurrency
    return assign_waves(
        get_queued_requests(read_input(spark, inputs, "requests"), valid=True), limit
    )


def validate_requests(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """List each request's validation issues, failing first if columns are missing or mistyped.

    Requests with no blocking issues are written to ``clean``, the rest to ``quarantine``.
    """
    workspace = Workspace(spark, inputs, output)
    validate_schema(
        spark.read.parquet(get_input_path(inputs, "requests")),
        INPUT_SCHEMAS["requests"],
    )
    requests = workspace.read("requests")
    deduplicated = requests.dropDuplicates(["request_id"])
    validated = materialize(
        deduplicated.withColumn("problems", request_validation_issues(requests))
    )
    has_blocking_issue = F.array_contains("problems.blocking", True)
    workspace.table("clean").replace(
        validated.filter(~has_blocking_issue).drop("problems")
    )
    workspace.table("quarantine").replace(validated.filter(has_blocking_issue))
    return validated.select("request_id", F.inline("problems"))


def masked_request_log(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Write a preview of each request to ``request_log``, with credentials and bodies redacted."""
    workspace = Workspace(spark, inputs, output)
    return workspace.table("request_log").replace(
        redact_requests(workspace.read("requests"), "request_id").distinct()
    )
