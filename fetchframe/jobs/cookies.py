"""Jobs that analyze cookies in the exchange log and persist cookies across session requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchframe.functions.times import timestamp_literal
from fetchframe.functions.urls import is_valid_url
from fetchframe.jobs.workspace import Workspace, get_queued_requests
from fetchframe.operators.cookies import (
    build_cookie_headers,
    get_current_cookies,
    explode_cookies,
    audit_cookie_flags,
)
from fetchframe.operators.sessions import send_in_sessions, get_session_cookies
from fetchframe.protocol import MISSING_SCHEME
from fetchframe.sources.inputs import read_input
from fetchframe.sources.web import BatchHttpClient

_END_OF_LOG = "2025-03-17 00:00:00"


def parse_cookies(spark: SparkSession, inputs: str) -> DataFrame:
    """Parse every Set-Cookie header into a typed row."""
    return explode_cookies(read_input(spark, inputs, "raw_responses"))


def cookie_jar(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    as_of: str = _END_OF_LOG,
) -> DataFrame:
    """Write each caller's latest cookies to ``jar``, except those deleted or expired by ``as_of``."""
    workspace = Workspace(spark, inputs, output)
    return workspace.table("jar").replace(
        get_current_cookies(workspace.read("raw_responses"), timestamp_literal(as_of))
    )


def attach_cookies(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    as_of: str = _END_OF_LOG,
) -> DataFrame:
    """Build each queued request's Cookie header from its caller's jar to resume the session."""
    requests = get_queued_requests(read_input(spark, inputs, "requests"), valid=True)
    return build_cookie_headers(requests, cookie_jar(spark, inputs, output, as_of))


def cookie_flag_audit(spark: SparkSession, inputs: str) -> DataFrame:
    """Audit each origin's cookies for missing security flags and long lifetimes."""
    return audit_cookie_flags(read_input(spark, inputs, "raw_responses"))


def fetch_in_sessions(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """Send requests in order per caller and origin, including cookies set by earlier responses.

    Writes ``responses``, and each session's final cookies to ``jars``; requests without a valid URL
    go to ``quarantine``. A rerun skips stored requests and resumes with the same cookies.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    requests = workspace.read("requests")
    invalid_requests = get_queued_requests(
        requests.filter(~is_valid_url("url").eqNullSafe(True))
    )
    workspace.table("quarantine").replace(
        invalid_requests.withColumn("reason", F.lit(MISSING_SCHEME))
    )
    responses = send_in_sessions(
        get_queued_requests(requests, valid=True),
        workspace.web(),
        workspace.table("responses"),
    )
    workspace.table("jars").replace(get_session_cookies(responses))
    report_columns = ["position", "n_cookies", "cookie_header", "status"]
    return responses.select("request_id", "caller", "origin", *report_columns)
