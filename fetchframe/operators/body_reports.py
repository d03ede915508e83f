"""Reports on the response bodies in the exchange log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fetchframe.functions.bodies import body_codec, with_payload
from fetchframe.functions.columns import let
from fetchframe.functions.headers import last_header, media_type
from fetchframe.functions.json import (
    JsonField,
    json_field_types,
    json_number,
    with_body_json,
)
from fetchframe.functions.text import ascii_lower, byte_count, trim
from fetchframe.operators.log import (
    LOG_ORDER,
    fetch_date,
    is_download,
    deduplicate_exchanges,
    with_origin,
)
from fetchframe.plans.joins import lookup
from fetchframe.plans.lineage import materialize


def decompress(responses: DataFrame) -> DataFrame:
    """Replace the raw ``body`` with ``codec``, ``wire_bytes`` and the ``with_payload`` columns."""
    wire_cols = {"codec": body_codec("body"), "wire_bytes": byte_count("body")}
    return with_payload(responses).withColumns(wire_cols).drop("body")


def summarize_savings_by_codec(log: DataFrame) -> DataFrame:
    """Summarize sizes, decompression failures and mislabeled encodings per media type and codec."""
    encoding = ascii_lower(trim(last_header("raw_headers", "Content-Encoding")))
    declared_codec = let(
        encoding, lambda name: F.when(name.isin("gzip", "zstd"), name).otherwise("none")
    )
    bodies = deduplicate_exchanges(
        decompress(log.filter(F.octet_length("body") > 0)),
        media_type("raw_headers").alias("media_type"),
        "codec",
        ((F.col("codec") != "none") & ~F.col("unpacked")).alias("failed"),
        (declared_codec != F.col("codec")).alias("mislabeled"),
        "wire_bytes",
        "payload_bytes",
    )
    return bodies.groupBy("media_type", "codec").agg(
        F.count("*").alias("n_responses"),
        F.count_if("failed").alias("n_unpack_failed"),
        F.count_if("mislabeled").alias("n_mislabeled"),
        F.sum("wire_bytes").alias("wire_bytes"),
        F.sum("payload_bytes").alias("payload_bytes"),
        (F.sum("payload_bytes") / F.sum("wire_bytes")).alias("ratio"),
    )


def parse_json_responses(log: DataFrame, **fields: JsonField) -> DataFrame:
    """The non-empty application/json responses, with a ``state`` and the given fields.

    The state is ok, not_object, bad_json or bad_utf8.
    """
    json_responses = log.filter(media_type("raw_headers") == "application/json")
    parsed = with_body_json(json_responses, "body", **fields).filter(
        "payload_bytes > 0"
    )
    return parsed.select(*log.columns, F.col("json_state").alias("state"), *fields)


def profile_json_fields(log: DataFrame) -> DataFrame:
    """Profile the top-level JSON fields of 2xx responses.

    Returns the frequency and the first and last seen timestamps per origin, field and type.
    """
    responses = with_origin(log.filter(F.col("status").between(200, 299)))
    parsed = with_body_json(responses, "body", fields=json_field_types("$"))
    objects = parsed.filter("fields IS NOT NULL")
    # Append a null sentinel field to each response so the same pass also counts total responses.
    counts = materialize(
        deduplicate_exchanges(objects, "origin", "fetched_at", "fields")
        .select(
            "origin", "fetched_at", F.inline(F.concat("fields", F.array(F.lit(None))))
        )
        .groupBy("origin", "field", "json_type")
        .agg(
            F.count("*").alias("n_responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    totals = counts.filter(F.col("field").isNull()).select("origin", "n_responses")
    return (
        lookup(
            counts.filter("field IS NOT NULL"),
            totals.toDF("origin", "n_answers"),
            "origin",
        )
        .withColumn("share", F.col("n_responses") / F.col("n_answers"))
        .drop("n_answers")
    )


def build_daily_series(log: DataFrame, field: str) -> DataFrame:
    """Aggregate a numeric JSON field per URL and day.

    Returns the first, last, low and high values, plus the last value of the previous day with data.
    """
    polls = with_body_json(
        log.filter(is_download()), "body", value=json_number(f"$.{field}")
    )
    polls = polls.filter("value IS NOT NULL")
    sort_key = F.struct(*LOG_ORDER)
    daily_stats = (
        deduplicate_exchanges(polls, "url", "fetched_at", "value")
        .groupBy("url", fetch_date())
        .agg(
            F.count("*").alias("n_polls"),
            F.min_by("value", sort_key).alias(f"first_{field}"),
            F.max_by("value", sort_key).alias(f"last_{field}"),
            F.min("value").alias(f"low_{field}"),
            F.max("value").alias(f"high_{field}"),
        )
    )
    # After aggregation each URL has one row per day, so hot URLs cannot skew this window.
    url_window = Window.partitionBy("url").orderBy("fetch_day")
    return daily_stats.withColumn(
        f"previous_{field}", F.lag(f"last_{field}").over(url_window)
    )
