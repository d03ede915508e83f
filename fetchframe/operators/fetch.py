"""Send DataFrames of HTTP requests and return DataFrames of responses.

Results are lazy: every action sends the requests again. Write or ``materialize`` a result before
sorting or reusing it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fetchframe.functions.bodies import payload, payload_md5, with_payload
from fetchframe.functions.columns import ColumnOrName
from fetchframe.functions.cookies import response_cookies
from fetchframe.functions.headers import content_type, declared_length, header_map
from fetchframe.functions.pairs import complete_pairs
from fetchframe.functions.text import byte_count
from fetchframe.functions.urls import url_origin
from fetchframe.operators.requests import (
    CONSUMED_COLUMNS,
    address,
    prepare,
    request_key,
)
from fetchframe.plans.joins import lookup
from fetchframe.plans.lineage import (
    release_materialized,
    materialize,
    transfer_ownership,
)
from fetchframe.protocol import ANSWERED, READ_VERBS
from fetchframe.schemas import EXCHANGE_SCHEMA, HEADER_MAP_TYPE
from fetchframe.session import COLLATED_MAP_KEYS_CONF, apply_default_conf
from fetchframe.sources.live import LiveWeb
from fetchframe.sources.tables import Table
from fetchframe.sources.web import SEND_OPTION_COLUMNS, BatchHttpClient

WIRE_COLUMNS = ("sent_headers", "sent_body", "raw_headers", "body")
_KEY = "_request_key"


def fetch(
    requests: DataFrame,
    web: BatchHttpClient | None = None,
    key: str | None = None,
    segments: Table | None = None,
) -> DataFrame:
    """Send each request in a batch or streaming DataFrame and add typed response columns.

    The response columns are ``status``, ``content_type``, ``content_length``, ``headers``,
    ``cookies`` and the decompressed ``body``. HTTP error statuses are returned as data, and
    ``headers["..."]`` is case-insensitive. ``outcome``, ``error``, ``attempts``, ``n_redirects``,
    ``final_url`` and ``elapsed_ms`` hold execution metadata. Request headers and bodies are dropped
    to avoid persisting credentials by accident. With ``cache`` enabled, identical read requests are
    deduplicated within each task.

    A body larger than ``max_body_bytes`` is null, and ``oversized`` holds its actual ``n_bytes``
    and ``md5``. If it was smaller on the wire, ``oversized`` also holds its ``packed`` bytes.
    Otherwise it is streamed from the socket to the ``segments`` table under its ``payload_id``,
    which sends all requests eagerly. Without that table, only its size and hash are recorded.

    ``key`` names a unique column of a batch DataFrame and enables traffic accounting. Deduplication
    then covers the whole DataFrame, and the deduplicated reads are sent eagerly. Each row gains
    ``sent_for``, the key of the row whose request served it, and that exchange's ``sent_bytes`` and
    ``received_bytes``. Responses are then fully buffered, up to ``max_value_bytes``.
    """
    web = web or LiveWeb()
    if key is not None:
        responses = _fetch_accounted(address(requests), web, key)
    elif segments is None or not web.is_live:
        send = partial(web.send_any_size, keep_segments=False)
        responses = shape(exchange(requests, web, send).drop("_segment"))
    else:
        exchanges, spilled_segments = exchange_with_spill(requests, web)
        if not spilled_segments.isEmpty():
            segments.append(spilled_segments)
        responses = transfer_ownership(shape(exchanges), exchanges)
    apply_default_conf(requests.sparkSession, COLLATED_MAP_KEYS_CONF)
    return transfer_ownership(
        responses.withColumn("headers", F.col("headers").cast(HEADER_MAP_TYPE)),
        responses,
    )


def exchange(
    requests: DataFrame,
    web: BatchHttpClient | None = None,
    send: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Send requests like ``fetch``, but return the raw headers and bodies (``WIRE_COLUMNS``).

    ``send`` overrides the client's default send method, for example with ``web.send_in_order``.
    """
    reserved_columns = set(StructType.fromDDL(EXCHANGE_SCHEMA).names) - {"body"} | {
        "oversized"
    }
    if conflicts := [
        name for name in requests.columns if name.lower() in reserved_columns
    ]:
        raise ValueError(
            f"the response needs the column names {conflicts}; rename or drop them first"
        )
    web = web or LiveWeb()
    options = web.options(requests.sparkSession)
    exchanges = (send or web.send)(prepare(requests, options.user_agent))
    if options.on_error == "keep":
        return exchanges
    server = F.substring_index(
        F.substring_index(url_origin("full_url"), "?", 1), "@", -1
    )
    message = F.concat_ws(": ", F.lit("request failed"), server, "error")
    return exchanges.filter(
        F.assert_true(F.col("outcome") == ANSWERED, message).isNull()
    )


def exchange_with_spill(
    requests: DataFrame, web: BatchHttpClient
) -> tuple[DataFrame, DataFrame]:
    """Send requests eagerly and return the exchanges and the segments of ``_spilled`` payloads."""
    results = materialize(
        exchange(requests, web, partial(web.send_any_size, keep_segments=True))
    )
    exchanges = results.filter(F.col("_segment.segment_no").isNull()).drop("_segment")
    segments = results.filter(F.col("_segment.segment_no").isNotNull()).select(
        "_segment.*"
    )
    completed_ids = exchanges.select("_spilled.payload_id").dropna()
    return transfer_ownership(exchanges, results), lookup(
        segments, completed_ids, "payload_id", "left_semi"
    )


def with_recorded(
    df: DataFrame,
    web: BatchHttpClient,
    name: str = "recorded",
    **request_columns: Column,
) -> DataFrame:
    """Add each row's recorded exchange as the struct column that per-row calls expect.

    The request is read from the row's own columns, or from keyword arguments such as ``full_url``.
    """
    aliased_columns = [value.alias(column) for column, value in request_columns.items()]
    requests = df.select(F.struct("*").alias("_asker"), *(aliased_columns or ["*"]))
    header_pairs = complete_pairs("raw_headers")
    head_columns = [
        "status",
        header_pairs["name"].alias("names"),
        header_pairs["value"].alias("texts"),
    ]
    recorded = F.struct("verb", "full_url", "error", *head_columns, "body").alias(name)
    return exchange(requests, web.using(on_error="keep")).select("_asker.*", recorded)


def shape(exchanges: DataFrame) -> DataFrame:
    """Parse ``raw_headers`` and the raw ``body`` into typed columns, null if ``status`` is null."""
    has_response = F.col("status").isNotNull()
    body = F.when(has_response, F.col("payload"))
    oversized = F.col("oversized").withField("payload_id", F.lit(None).cast("string"))
    input_columns = ["raw_headers", "body"]
    if "_spilled" in exchanges.columns:
        input_columns.append("_spilled")
        null_packed = F.lit(None).cast("binary").alias("packed")
        is_inline = F.col("_spilled").isNull()
        spill_metadata = F.struct(
            "_spilled.n_bytes", "_spilled.md5", null_packed, "_spilled.payload_id"
        )
        body = F.when(is_inline, body)
        oversized = F.when(is_inline, oversized).otherwise(spill_metadata)
    passthrough_columns = [
        name
        for name in exchanges.columns
        if name not in (*WIRE_COLUMNS, *input_columns)
    ]
    row = F.struct(*(f"`{name}`" for name in passthrough_columns)).alias("row")
    return with_payload(exchanges.select(row, "status", *input_columns)).select(
        "row.*",
        content_type("raw_headers").alias("content_type"),
        declared_length("raw_headers").alias("content_length"),
        F.when(has_response, header_map("raw_headers")).alias("headers"),
        F.when(has_response, response_cookies("raw_headers")).alias("cookies"),
        body.alias("body"),
        oversized.alias("oversized"),
    )


def response_payload() -> Column:
    """Return the decompressed response body, or null if there was no response."""
    return F.when(F.col("status").isNotNull(), payload("body"))


def response_payload_md5() -> Column:
    """Return the MD5 of ``response_payload``, even if the payload is too large for one value."""
    return F.when(F.col("status").isNotNull(), payload_md5("body")).alias("body_md5")


def fetch_shared(
    read_requests: DataFrame,
    web: BatchHttpClient | None,
    columns: Sequence[ColumnOrName],
    aggregates: Sequence[Column] = (),
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Deduplicate and send read requests, then join the exchange's ``columns`` back to every row.

    The columns are computed once per distinct request, so a body that is only hashed or parsed is
    never copied to the input rows. They may reference ``aggregates`` over each group of duplicates
    and any columns that ``derive`` adds to the exchanges.
    """
    keyed = address(read_requests)
    keyed = keyed.withColumn(_KEY, request_key(keyed))
    request_columns = ("verb", "full_url", "headers", *SEND_OPTION_COLUMNS)
    first_values = (
        F.first(name).alias(name) for name in keyed.columns if name in request_columns
    )
    distinct_requests = keyed.groupBy(_KEY).agg(*first_values, *aggregates)
    read_only_check = F.assert_true(
        F.col("verb").isin(*READ_VERBS), "only reads can share a response"
    )
    exchanges = exchange(distinct_requests.filter(read_only_check.isNull()), web)
    if derive:
        exchanges = derive(exchanges)
    return lookup(keyed, materialize(exchanges.select(_KEY, *columns)), _KEY).drop(_KEY)


def iter_commit_batches(
    requests: DataFrame, web: BatchHttpClient, key: str
) -> Iterator[DataFrame]:
    """Yield the requests in batches of about ``commit_rows``, hash-partitioned by ``key``.

    A job that commits after each batch repeats at most one batch if interrupted. Replaying a
    recording has no side effects, so in that case all requests are yielded as a single batch.
    """
    if not web.is_live:
        yield requests
        return
    staged = materialize(requests)
    n_batches = math.ceil(
        staged.count() / web.options(requests.sparkSession).commit_rows
    )
    if n_batches > 1:
        bucketed = staged.withColumn("_slice", F.pmod(F.xxhash64(key), n_batches))
        partitioned = materialize(
            bucketed.hint("rebalance", "_slice"), partition_by="_slice"
        )
        for batch_index in range(n_batches):
            yield partitioned.filter(F.col("_slice") == batch_index).drop("_slice")
        release_materialized(partitioned)
    else:
        yield staged
    release_materialized(staged)


def response_summary() -> list[Column]:
    """Return flat columns that summarize a typed response without including its content."""
    return [*response_header_summary(), *body_size_and_md5()]


def response_header_summary() -> list[Column]:
    """Return the status and header columns of ``response_summary``."""
    return [
        F.col("status"),
        F.col("content_type"),
        F.col("content_length"),
        F.array_size(F.map_keys("headers")).alias("n_headers"),
        F.array_size("cookies").alias("n_cookies"),
    ]


def body_size_and_md5() -> list[Column]:
    """Return ``body_bytes`` and ``body_md5`` for a typed response, even an ``oversized`` one."""
    return [
        F.coalesce("oversized.n_bytes", F.octet_length("body")).alias("body_bytes"),
        F.coalesce("oversized.md5", F.md5("body")).alias("body_md5"),
    ]


def size_and_md5(column: str) -> list[Column]:
    """Return ``<column>_bytes`` and ``<column>_md5``, both null if the column is null."""
    return [
        F.octet_length(column).cast("bigint").alias(f"{column}_bytes"),
        F.md5(column).alias(f"{column}_md5"),
    ]


def dead_letters(requests: DataFrame, failures: DataFrame, key: str) -> DataFrame:
    """Return the full failed requests, deduplicated by ``key``, so they can be requeued."""
    reasons = failures.select(key, "outcome", "status", "error")
    return lookup(requests, reasons, key, "inner").dropDuplicates([key])


def _fetch_accounted(requests: DataFrame, web: BatchHttpClient, key: str) -> DataFrame:
    def parse_with_byte_counts(exchanges: DataFrame) -> DataFrame:
        sizes = {
            "sent_bytes": byte_count("sent_body"),
            "received_bytes": byte_count("body"),
        }
        return shape(exchanges.withColumns(sizes))

    def fetch_per_row(df: DataFrame) -> DataFrame:
        return parse_with_byte_counts(
            exchange(df.withColumn("sent_for", F.col(key)), web)
        )

    if not web.options(requests.sparkSession).cache:
        return fetch_per_row(requests)
    is_read = F.col("verb").isin(*READ_VERBS)
    writes = fetch_per_row(requests.filter(~is_read))
    passthrough_columns = [
        name for name in requests.columns if name not in CONSUMED_COLUMNS
    ]
    response = F.struct(*writes.drop(*passthrough_columns).columns).alias("_response")
    min_key = F.min(key).alias("sent_for")
    reads = fetch_shared(
        requests.filter(is_read), web, [response], [min_key], parse_with_byte_counts
    )
    return writes.unionByName(
        reads.select(*(f"`{name}`" for name in passthrough_columns), "_response.*")
    )
