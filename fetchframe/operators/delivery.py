"""Send write requests to remote APIs and record a delivery receipt for each.

A lost executor can make Spark send a write twice. Every write therefore carries an
Idempotency-Key header that is stable across retries and runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fetchframe.functions.columns import ColumnOrName, int_div
from fetchframe.functions.headers import last_header
from fetchframe.functions.json import row_as_json
from fetchframe.functions.pairs import column_as_pairs, with_pair
from fetchframe.functions.statuses import is_success
from fetchframe.functions.text import byte_count, is_any_of
from fetchframe.operators.fetch import WIRE_COLUMNS, exchange, iter_commit_batches
from fetchframe.operators.requests import address
from fetchframe.plans.ordered import count_before, with_running_aggregates
from fetchframe.sources.tables import Table
from fetchframe.sources.web import BatchHttpClient


def send_writes(
    writes: DataFrame,
    web: BatchHttpClient,
    key: str,
    *extra_cols: ColumnOrName,
    in_order: bool = False,
) -> DataFrame:
    """Send each write, identified by its ``key`` column, and return its receipt.

    A receipt records request metadata and the outcome, without headers or bodies. ``extra_cols``
    may reference ``sent_headers``, ``sent_body``, ``raw_headers`` and the raw response ``body``.
    """
    body_hash_cols = (
        [F.md5(F.col("body").cast("binary"))] if "body" in writes.columns else []
    )
    identity_json = F.to_json(
        F.array(F.col(key).cast("string"), "verb", "full_url", *body_hash_cols)
    )
    headers = with_pair(
        column_as_pairs(writes, "headers"), "Idempotency-Key", F.col("idempotency_key")
    )
    keyed = address(writes).withColumn("idempotency_key", F.sha2(identity_json, 256))
    # DELETE requests have no body, so omit their Content-Type header.
    headers = F.filter(
        headers,
        lambda header: (F.col("verb") != "DELETE")
        | ~is_any_of(header["name"], "Content-Type"),
    )
    send = web.send_in_order if in_order else web.send
    exchanges = exchange(keyed.withColumn("headers", headers), web, send)
    return exchanges.select(
        *(f"`{name}`" for name in exchanges.columns if name not in WIRE_COLUMNS),
        last_header("sent_headers", "Content-Type").alias("sent_type"),
        byte_count("sent_body").alias("sent_bytes"),
        F.md5("sent_body").alias("sent_md5"),
        is_success("status").alias("accepted"),
        last_header("raw_headers", "Location").alias("location"),
        *extra_cols,
    )


def deliver(
    writes: DataFrame,
    web: BatchHttpClient,
    receipts: Table,
    key: str,
    *extra_cols: ColumnOrName,
    until_accepted: bool = False,
    version: str | None = None,
) -> DataFrame:
    """Send the writes that have no receipt yet, upsert their receipts, and return all receipts.

    With ``until_accepted``, a write is also resent if its stored receipt is not a 2xx. With
    ``version``, it is also resent if that column differs from the receipt's.
    """
    join_keys = [key, version] if version else key
    pending = receipts.missing(
        writes, join_keys, "accepted" if until_accepted else "true"
    )
    for batch in iter_commit_batches(pending, web, key):
        receipts.upsert(send_writes(batch, web, key, *extra_cols), [key])
    return receipts.read()


def with_delivery_state(
    writes: DataFrame, send_log: DataFrame, max_attempts: int
) -> DataFrame:
    """Add ``earlier_attempts`` and a ``state``: done, rejected, exhausted or open."""
    status = F.col("status")
    history = send_log.groupBy("request_id").agg(
        F.max("attempt").alias("_attempts"),
        F.bool_or(is_success(status)).alias("_done"),
        F.bool_or(status.between(400, 499) & (status != 429)).alias("_rejected"),
    )
    state = (
        F.when(F.col("_done"), "done")
        .when(F.col("_rejected"), "rejected")
        .when(F.col("_attempts") >= max_attempts, "exhausted")
        .otherwise("open")
    )
    return (
        writes.join(history, "request_id", "left")
        .withColumns(
            {"earlier_attempts": F.greatest("_attempts", F.lit(0)), "state": state}
        )
        .drop("_attempts", "_done", "_rejected")
    )


def build_ndjson_batches(
    df: DataFrame, key: str, batch_size: int, *aggregates: Column
) -> DataFrame:
    """Batch rows, ordered by a unique ``key``, into newline-delimited JSON bodies.

    Returns a 1-based ``batch_no``, the ``body`` and the ``aggregates`` of each batch. Only the keys
    are sorted and numbered; the batch numbers are then joined back to the full rows.
    """
    keys = df.select(F.lit(0).alias("_all"), key)
    numbered = with_running_aggregates(
        keys, ["_all"], [key], {"position": count_before()}
    )
    batch_no = int_div("position", batch_size) + 1
    line = F.struct(key, F.concat(row_as_json(df), F.lit("\n")).alias("line"))
    body = F.array_join(F.sort_array(F.collect_list(line))["line"], "")
    return (
        df.join(numbered.select(key, batch_no.alias("batch_no")), key)
        .groupBy("batch_no")
        .agg(body.alias("body"), *aggregates)
    )
