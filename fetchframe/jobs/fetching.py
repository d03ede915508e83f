"""Jobs that fetch queued requests."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchframe.functions.bodies import with_payload
from fetchframe.functions.headers import (
    content_type,
    declared_length,
    last_header,
    media_type,
)
from fetchframe.functions.json import (
    json_boolean,
    json_integer,
    json_length,
    json_number,
    json_string,
    with_body_json,
)
from fetchframe.functions.text import decode_utf8
from fetchframe.functions.times import timestamp_literal
from fetchframe.functions.urls import is_valid_url, url_origin
from fetchframe.jobs.workspace import Workspace, get_queued_requests
from fetchframe.operators.fetch import (
    response_payload,
    body_size_and_md5,
    dead_letters,
    exchange,
    fetch,
    fetch_shared,
    iter_commit_batches,
    response_summary,
)
from fetchframe.operators.proxies import assign_proxies
from fetchframe.operators.requests import address
from fetchframe.plans.joins import lookup
from fetchframe.plans.lineage import release_materialized, materialize
from fetchframe.protocol import ANSWERED, FAILED, READ_VERBS, TIMED_OUT, VALUE_TOO_LARGE
from fetchframe.sources.live import LiveWeb
from fetchframe.sources.web import BatchHttpClient


def fetch_requests(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """Send all queued requests, following redirects, and store one typed response per request.

    Writes ``responses``; requests with no response go to ``quarantine``. Reruns skip requests that
    are already stored. Live response bodies larger than ``max_body_bytes`` go to ``segments``.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    stored = _fetch_and_store(
        workspace, get_queued_requests(workspace.read("requests")), workspace.web()
    )
    return stored.select(
        "request_id", "caller", "verb", "full_url", "outcome", *response_summary()
    )


def fetch_live_through_proxy(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """Send queued requests to live servers, routing each through its matching rule's proxy.

    This is the only job that uses the network by default. Proxy credentials are resolved on the
    executors from each rule's credential name. Writes the same tables as ``fetch_requests``.
    """
    workspace = Workspace(spark, inputs, output, web or LiveWeb(), settings)
    client = workspace.web()
    requests = get_queued_requests(workspace.read("requests"))
    routed = assign_proxies(
        requests, workspace.read("proxy_rules"), client.options(spark).proxy
    )
    return _fetch_and_store(workspace, routed, client).select(
        "request_id", "rule_name", "proxy_host", "outcome", "error", *response_summary()
    )


def get_text(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """GET each queued URL and return the body as text, or null if it is not valid UTF-8.

    Text larger than ``max_value_bytes`` is also null, and its request goes to ``quarantine`` with
    the reason and the compressed body. Use ``load_remote_lines`` to read text of any size.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    responses = exchange(
        get_queued_requests(workspace.read("requests"), ["GET"]), workspace.web()
    )
    decoded = materialize(
        responses.withColumn("payload", response_payload()).select(
            "request_id",
            "status",
            content_type("raw_headers").alias("content_type"),
            decode_utf8("payload").alias("body_text"),
            F.when(F.col("payload").isNull(), F.col("body")).alias("packed"),
        )
    )
    oversized = decoded.filter("packed IS NOT NULL").select("request_id", "packed")
    workspace.table("quarantine").replace(
        oversized.withColumn("reason", F.lit(VALUE_TOO_LARGE))
    )
    return decoded.drop("packed").withColumn(
        "n_chars", F.length("body_text").cast("bigint")
    )


def head_probe(
    spark: SparkSession, inputs: str, web: BatchHttpClient | None = None, **settings
) -> DataFrame:
    """Use HEAD to get the status, content type, size and cache validators of each requested URL."""
    workspace = Workspace(spark, inputs, None, web, settings)
    probes = (
        get_queued_requests(workspace.read("requests"), READ_VERBS, valid=True)
        .groupBy("full_url")
        .agg(F.count("*").alias("n_requests"), F.lit("HEAD").alias("verb"))
    )
    return exchange(probes, workspace.web(follow_redirects=False)).select(
        "full_url",
        "n_requests",
        "outcome",
        "status",
        content_type("raw_headers").alias("content_type"),
        declared_length("raw_headers").alias("content_length"),
        last_header("raw_headers", "ETag").alias("etag"),
        last_header("raw_headers", "Last-Modified").alias("last_modified"),
        last_header("raw_headers", "Location").alias("location"),
        F.octet_length("body").cast("bigint").alias("body_bytes"),
    )


def get_json_records(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """Load product records from JSON APIs into typed columns.

    Writes ``records``. Responses that are declared as JSON but fail to parse go to ``quarantine``.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    responses = exchange(
        get_queued_requests(workspace.read("requests"), ["GET"]), workspace.web()
    ).filter("status = 200")
    fields = {
        "sku": json_string("$.sku"),
        "name": json_string("$.name"),
        "price": json_number("$.price"),
        "stock": json_integer("$.stock"),
        "active": json_boolean("$.active"),
        "seller_zone": json_string("$.seller.zone"),
        "n_tags": json_length("$.tags"),
    }
    is_declared_json = media_type("raw_headers") == "application/json"
    is_malformed = is_declared_json & F.col("json_state").isin("bad_json", "bad_utf8")
    parsed = materialize(
        with_body_json(responses, "body", **fields).select(
            "request_id",
            *fields,
            "final_url",
            F.when(is_malformed, F.col("body")).alias("body"),
        )
    )
    workspace.table("quarantine").replace(
        parsed.filter("body IS NOT NULL").drop(*fields)
    )
    return workspace.table("records").replace(
        parsed.filter("sku IS NOT NULL").drop("final_url", "body")
    )


def fetch_with_retries(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """Fetch queued requests, retrying idempotent methods up to three times.

    Writes ``responses``; requests that still have no response go to ``dead_letters``.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    client = workspace.web(follow_redirects=False, retries=3)
    stored = _fetch_and_store(
        workspace,
        get_queued_requests(workspace.read("requests")),
        client,
        "dead_letters",
    )
    timed_out = F.col("error").eqNullSafe(TIMED_OUT).alias("timed_out")
    return stored.select(
        "request_id", "verb", "attempts", "outcome", "status", timed_out
    )


def fetch_fail_fast(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """Fetch requests in all-or-nothing batches: any request with no response fails its batch.

    Only successful batches are written to ``responses``. With ``on_error="fail"``, the first bad
    request fails the whole job instead.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    requests = get_queued_requests(workspace.read("requests"))
    client = workspace.web(follow_redirects=False)
    fetched = materialize(fetch(requests, client, segments=workspace.table("segments")))
    failed_request_id = F.when(F.col("outcome") != ANSWERED, F.col("request_id"))
    batches = fetched.groupBy("batch_id").agg(
        F.count("*").alias("n_requests"),
        F.min(failed_request_id).isNull().alias("succeeded"),
        F.min(failed_request_id).alias("first_bad_id"),
        F.min_by("outcome", failed_request_id).alias("first_bad_outcome"),
    )
    failed_batches = materialize(batches.filter("NOT succeeded").select("batch_id"))
    stored = workspace.table("responses").replace(
        lookup(fetched, failed_batches, "batch_id", "left_anti")
    )
    counts = stored.groupBy("batch_id").agg(
        F.count("*").alias("n_stored"),
        F.count_if(F.col("status") >= 400).alias("n_error_statuses"),
    )
    return batches.join(counts, "batch_id", "left").fillna(
        0, ["n_stored", "n_error_statuses"]
    )


def fetch_incremental(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    first_run_until: str = "2025-03-17 03:00:00",
    **settings,
) -> DataFrame:
    """Incrementally update ``responses`` from queued read requests, retrying earlier failures.

    Runs twice: first over the reads queued before ``first_run_until``, then over all reads. An
    empty ``first_run_until`` skips the first run, as a scheduled job would.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    requests = workspace.read("requests")
    responses = workspace.table("responses")
    client = workspace.web(follow_redirects=False)
    last_run = (
        responses.read().agg(F.max("last_run")).first()[0]
        if responses.exists()
        else None
    )
    run_numbers = count((last_run or 0) + 1)
    if first_run_until:
        initial_requests = requests.filter(
            F.col("queued_at") < timestamp_literal(first_run_until)
        )
        _fetch_pending(
            workspace,
            get_queued_requests(initial_requests, READ_VERBS),
            client,
            next(run_numbers),
        )
    _fetch_pending(
        workspace, get_queued_requests(requests, READ_VERBS), client, next(run_numbers)
    )
    return responses.read().select(
        "request_id", "last_run", "attempts", "outcome", "status", "body_md5"
    )


def pages_per_origin(
    spark: SparkSession, inputs: str, web: BatchHttpClient | None = None, **settings
) -> DataFrame:
    """Fetch each distinct URL once and report pages, failures and bytes per requested origin."""
    workspace = Workspace(spark, inputs, None, web, settings)
    requests = address(workspace.read("requests").filter(is_valid_url("url")))
    urls = requests.filter("verb = 'GET'").select("full_url").distinct()
    is_ok = F.col("status") == 200
    return (
        exchange(urls, workspace.web())
        .transform(with_payload, F.when(is_ok, F.col("body")))
        .withColumn("md5", F.when(is_ok, F.col("payload_md5")))
        .groupBy(url_origin("full_url").alias("origin"))
        .agg(
            F.count("*").alias("n_urls"),
            F.count_if(F.col("outcome") == FAILED).alias("n_failed"),
            F.count("md5").alias("n_pages"),
            F.sum("payload_bytes").alias("body_bytes"),
            F.min("md5").alias("min_md5"),
        )
    )


def enrich_customers(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    endpoint: str = "https://rates.nirvemo.example/v1/discount",
    **settings,
) -> DataFrame:
    """Enrich customers with discounts from a lookup API, using one request per market segment.

    Writes the enriched rows to ``customers``.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    customers = workspace.read("customer")
    lookup_requests = customers.withColumns(
        {
            "url": F.lit(endpoint),
            "params": F.struct(F.col("c_mktsegment").alias("segment")),
        }
    )

    def parse_discounts(responses: DataFrame) -> DataFrame:
        body = F.when(F.col("status") == 200, F.col("body"))
        return with_body_json(
            responses,
            body,
            percent=json_integer("$.percent"),
            tier=json_string("$.tier"),
        )

    added_columns = ["status", "percent", "tier"]
    enriched = fetch_shared(
        lookup_requests, workspace.web(), added_columns, derive=parse_discounts
    )
    enriched = enriched.select(*customers.columns, "full_url", *added_columns)
    stored = workspace.table("customers").replace(enriched)
    return stored.select("c_custkey", "full_url", "status", "percent", "tier")


def _fetch_and_store(
    workspace: Workspace,
    requests: DataFrame,
    web: BatchHttpClient,
    dead_letter_table: str = "quarantine",
) -> DataFrame:
    responses = workspace.table("responses")
    for batch in iter_commit_batches(
        responses.missing(requests, "request_id"), web, "request_id"
    ):
        responses.append(
            fetched := fetch(batch, web, segments=workspace.table("segments"))
        )
        release_materialized(fetched)
    stored = responses.read()
    unanswered = stored.filter(F.col("outcome") != ANSWERED)
    workspace.table(dead_letter_table).replace(
        dead_letters(workspace.read("requests"), unanswered, "request_id")
    )
    return stored


def _fetch_pending(
    workspace: Workspace, read_requests: DataFrame, web: BatchHttpClient, run: int
) -> None:
    """Send new or previously failed read requests and upsert their responses."""
    responses = workspace.table("responses")
    segments = workspace.table("segments")
    if responses.exists():
        stored = responses.read().select("request_id", "outcome", "attempts")
        pending = (
            read_requests.join(stored, "request_id", "left")
            .filter(F.col("outcome").isNull() | (F.col("outcome") == FAILED))
            .select(
                *read_requests.columns, (F.zeroifnull("attempts") + 1).alias("attempt")
            )
        )
    else:
        pending = read_requests.withColumn("attempt", F.lit(1))
    tracking_columns = {
        "attempts": F.col("attempt") - 1 + F.col("attempts"),
        "last_run": F.lit(run),
        "body_md5": body_size_and_md5()[1],
    }
    for batch in iter_commit_batches(pending, web, "request_id"):
        fetched = fetch(batch, web, segments=segments)
        responses.upsert(
            fetched.withColumns(tracking_columns).drop("attempt"), ["request_id"]
        )
        release_materialized(fetched)
