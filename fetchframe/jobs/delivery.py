"""Jobs that deliver write requests. Each stores its delivery receipts in the ``receipts`` table.

Redirects are not followed, so a write is only ever sent to the URL it specifies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchframe.functions.headers import content_type, location_url
from fetchframe.functions.json import json_string, row_as_json, with_body_json
from fetchframe.functions.pairs import column_as_pairs
from fetchframe.functions.text import byte_count
from fetchframe.functions.urls import is_valid_url
from fetchframe.jobs.workspace import Workspace, get_queued_requests
from fetchframe.operators.delivery import (
    deliver,
    with_delivery_state,
    build_ndjson_batches,
    send_writes,
)
from fetchframe.operators.fetch import (
    response_payload_md5,
    dead_letters,
    exchange,
    iter_commit_batches,
)
from fetchframe.operators.ordered_delivery import SETTLED_CONDITION, deliver_by_resource
from fetchframe.operators.requests import as_form_requests, as_upload_requests
from fetchframe.plans.joins import latest_per_key
from fetchframe.plans.lineage import materialize
from fetchframe.protocol import ANSWERED, GONE_STATUSES, WRITE_VERBS
from fetchframe.sources.inputs import repartition_to_cores
from fetchframe.sources.tables import DELETED_COLUMN
from fetchframe.sources.web import BatchHttpClient

_CREATED_STATUSES = (201, 202, 303)


def deliver_writes(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """Deliver each queued POST, PUT, PATCH and DELETE request once.

    Requests that were not accepted go to ``dead_letters``.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    requests = workspace.read("requests")
    receipts = _deliver(
        workspace, get_queued_requests(requests, WRITE_VERBS), "request_id"
    )
    failures = receipts.filter("NOT accepted")
    workspace.table("dead_letters").replace(
        dead_letters(requests, failures, "request_id")
    )
    request_columns = ["verb", "full_url", "sent_type", "sent_bytes", "sent_md5"]
    return receipts.select(
        "request_id",
        *request_columns,
        "outcome",
        "status",
        "accepted",
        "idempotency_key",
    )


def deliver_in_order(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """Deliver write requests in strict queue order per resource.

    PUT and DELETE get three retries. A write that still fails blocks later writes to the same
    resource. These are saved to ``pending``, so a rerun resumes them even if they are no longer
    queued. Writes without a valid URL go to ``quarantine``.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    requests = workspace.read("requests")
    receipts_table = workspace.table("receipts")
    pending_table = workspace.table("pending")
    invalid_requests = requests.filter(~is_valid_url("url").eqNullSafe(True))
    workspace.table("quarantine").replace(
        get_queued_requests(invalid_requests, WRITE_VERBS)
    )

    backlog = (
        requests.unionByName(pending_table.read())
        if pending_table.exists()
        else requests
    )
    write_requests = get_queued_requests(backlog, WRITE_VERBS, valid=True)
    report = deliver_by_resource(
        write_requests, workspace.web(follow_redirects=False, retries=3), receipts_table
    )
    pending_table.replace(
        receipts_table.missing(write_requests, "request_id", SETTLED_CONDITION).select(
            *requests.columns
        )
    )
    return report.select(
        "request_id",
        "verb",
        "resource",
        "position",
        "state",
        "attempts",
        "status",
        "held_by",
    )


def resume_delivery(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    max_attempts: int = 4,
    **settings,
) -> DataFrame:
    """Make one more attempt for each write that is still open in an interrupted sender's log.

    Writes previous and new attempts to ``send_log``; a rerun resumes from that log.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    log_table = workspace.table("send_log")
    client = workspace.web(follow_redirects=False).using(retries=0)
    log = (
        log_table.read()
        if log_table.exists()
        else log_table.replace(workspace.read("send_log"))
    )
    write_requests = with_delivery_state(
        get_queued_requests(workspace.read("requests"), WRITE_VERBS), log, max_attempts
    )

    attempts = write_requests.filter("state = 'open'").withColumn(
        "attempt", F.col("earlier_attempts") + 1
    )
    now_in_utc = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()).alias(
        "sent_at"
    )
    outcomes = []
    for batch in iter_commit_batches(attempts, client, "request_id"):
        receipts = send_writes(batch, client, "request_id", now_in_utc)
        log_entries = materialize(receipts.select(*log.columns, "outcome"))
        log_table.append(log_entries.drop("outcome"))
        outcomes.append(log_entries.select("request_id", "outcome", "status"))
    return write_requests.select("request_id", "earlier_attempts", "state").join(
        reduce(DataFrame.union, outcomes), "request_id", "left"
    )


def post_rows_as_json(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    endpoint: str = "https://hooks.tavrilo.example/v1/orders",
    **settings,
) -> DataFrame:
    """POST every order to a webhook as a JSON object. A rerun sends those not yet accepted."""
    workspace = Workspace(spark, inputs, output, web, settings)
    orders = repartition_to_cores(workspace.read("orders"))
    orders = orders.withColumn("o_orderdate", F.col("o_orderdate").cast("date"))
    bodies = orders.select("o_orderkey", row_as_json(orders).alias("body"))
    extra_columns = [F.col("sent_body").cast("string"), F.col("body").alias("answer")]
    post_requests = _build_post_requests(bodies, endpoint, "application/json")
    receipts = _deliver(
        workspace, post_requests, "o_orderkey", *extra_columns, until_accepted=True
    )
    receipts = with_body_json(receipts, "answer", ticket=json_string("$.ticket"))
    return receipts.select(
        "o_orderkey", "sent_body", "sent_bytes", "outcome", "status", "ticket"
    )


def post_rows_in_batches(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    endpoint: str = "https://hooks.tavrilo.example/v1/bulk",
    batch_rows: int = 100,
    **settings,
) -> DataFrame:
    """Export the documents to a bulk endpoint in deterministic batches of newline-delimited JSON.

    A rerun sends the batches that were not yet accepted or whose content has changed, and deletes
    the receipts of batches that no longer exist.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    aggregates = [
        F.count("*").cast("int").alias("n_rows"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.sum(byte_count("text")).alias("text_bytes"),
    ]
    documents = workspace.read("documents").select("doc_id", "lang", "text")
    batches = build_ndjson_batches(documents, "doc_id", batch_rows, *aggregates)
    post_requests = _build_post_requests(
        batches, endpoint, "application/x-ndjson"
    ).withColumn("body_md5", F.md5("body"))
    receipts_table = workspace.table("receipts")
    if receipts_table.exists():
        stale_receipts = receipts_table.read().filter(
            (F.col("batch_no") - 1) * batch_rows >= documents.count()
        )
        receipts_table.upsert(
            stale_receipts.withColumn(DELETED_COLUMN, F.lit(True)), ["batch_no"]
        )
    receipts = _deliver(
        workspace, post_requests, "batch_no", until_accepted=True, version="body_md5"
    )
    return receipts.select(
        *batches.drop("body").columns, "sent_bytes", "outcome", "status"
    )


def put_latest_state(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """PUT only the latest queued state of each resource; a rerun sends only newer states."""
    workspace = Workspace(spark, inputs, output, web, settings)
    receipts_table = workspace.table("receipts")
    latest_puts = latest_per_key(
        get_queued_requests(workspace.read("requests"), ["PUT"], valid=True),
        ["full_url"],
        ["queued_at", "request_id"],
        (F.count("*") - 1).alias("n_superseded"),
    )
    if receipts_table.exists():
        version = F.struct("queued_at", "request_id")
        sent_versions = receipts_table.read().select("full_url", version.alias("put"))
        joined = latest_puts.join(sent_versions, "full_url", "left")
        latest_puts = joined.filter(
            F.col("put").isNull() | (version > F.col("put"))
        ).drop("put")
    client = workspace.web(follow_redirects=False)
    for batch in iter_commit_batches(latest_puts, client, "full_url"):
        receipts_table.upsert(send_writes(batch, client, "request_id"), ["full_url"])
    result = (
        F.when(F.col("status").isNull(), "failed")
        .when(F.col("status") == 201, "created")
        .when(F.col("accepted"), "replaced")
        .otherwise("refused")
    )
    return receipts_table.read().select(
        "full_url",
        "request_id",
        "n_superseded",
        "sent_md5",
        "status",
        result.alias("result"),
    )


def bulk_delete(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """Deduplicate DELETE requests by URL, send each with three retries, and report the results.

    DELETE requests without a valid URL go to ``quarantine``.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    requests = workspace.read("requests")
    invalid_requests = requests.filter(~is_valid_url("url").eqNullSafe(True))
    workspace.table("quarantine").replace(
        get_queued_requests(invalid_requests, ["DELETE"])
    )

    delete_requests = (
        get_queued_requests(requests, ["DELETE"], valid=True)
        .groupBy("verb", "full_url")
        .agg(
            F.min("request_id").alias("request_id"),
            F.min_by("headers", "request_id").alias("headers"),
            F.count("*").alias("n_requests"),
        )
    )
    client = workspace.web(follow_redirects=False, retries=3)
    result = (
        F.when(F.col("status").isNull(), "failed")
        .when(F.col("accepted"), "deleted")
        .when(F.col("status").isin(*GONE_STATUSES), "absent")
        .otherwise("refused")
    )
    return deliver(
        delete_requests, client, workspace.table("receipts"), "full_url"
    ).select(
        "full_url",
        "request_id",
        "n_requests",
        "attempts",
        "status",
        result.alias("result"),
    )


def submit_forms(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """Submit each web form as a URL-encoded POST; those without a response go to ``quarantine``."""
    workspace = Workspace(spark, inputs, output, web, settings)
    forms = workspace.read("form_posts")
    post_requests = as_form_requests(forms).withColumn(
        "n_headers", F.size(column_as_pairs(forms, "headers"))
    )
    form_body = F.col("sent_body").cast("string").alias("form_body")
    receipts = _deliver(workspace, post_requests, "post_id", form_body)
    _quarantine(workspace, forms, receipts, "post_id")
    return receipts.select(
        "post_id",
        "form_body",
        "sent_type",
        "n_headers",
        "outcome",
        "status",
        "location",
    )


def upload_files(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """Send each upload as one multipart POST; those without a response go to ``quarantine``."""
    workspace = Workspace(spark, inputs, output, web, settings)
    uploads = workspace.read("uploads")
    receipts = _deliver(
        workspace, as_upload_requests(uploads), "upload_id", "sent_body"
    )
    _quarantine(workspace, uploads, receipts, "upload_id")
    request_columns = ["n_files", "n_fields", "content_bytes", "boundary", "sent_body"]
    return receipts.select("upload_id", *request_columns, "outcome", "status")


def create_then_read(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """POST to create each resource, then GET the URL in the response's Location header.

    The receipts are stored between the two calls, so a restart does not resend any POST.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    read_requests = _deliver(
        workspace,
        get_queued_requests(workspace.read("requests"), ["POST"]),
        "request_id",
    ).select(
        "request_id",
        F.col("status").alias("post_status"),
        location_url("full_url", "status", "location", _CREATED_STATUSES).alias("url"),
    )
    return exchange(
        read_requests, workspace.web(follow_redirects=False).using(on_error="keep")
    ).select(
        "request_id",
        "post_status",
        F.col("url").alias("created_url"),
        F.when(F.col("url").isNotNull(), F.col("outcome")).alias("get_outcome"),
        F.col("status").alias("get_status"),
        content_type("raw_headers").alias("content_type"),
        response_payload_md5(),
    )


def _build_post_requests(
    bodies: DataFrame, endpoint: str, media_type: str
) -> DataFrame:
    constants = {"verb": "POST", "url": endpoint, "content_type": media_type}
    return bodies.withColumns({name: F.lit(value) for name, value in constants.items()})


def _deliver(
    workspace: Workspace, write_requests: DataFrame, key: str, *extra_columns, **kwargs
) -> DataFrame:
    client = workspace.web(follow_redirects=False)
    return deliver(
        write_requests,
        client,
        workspace.table("receipts"),
        key,
        *extra_columns,
        **kwargs,
    )


def _quarantine(
    workspace: Workspace, source: DataFrame, receipts: DataFrame, key: str
) -> None:
    failures = receipts.filter(F.col("outcome") != ANSWERED)
    workspace.table("quarantine").replace(dead_letters(source, failures, key))
