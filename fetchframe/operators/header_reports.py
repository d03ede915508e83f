"""Reports on the response headers in the exchange log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fetchframe.functions.headers import (
    declared_length,
    last_header,
    media_type,
    normalize_header_name,
)
from fetchframe.functions.pairs import complete_pairs
from fetchframe.functions.text import ascii_lower, byte_count
from fetchframe.functions.urls import is_valid_url, url_origin
from fetchframe.operators.log import deduplicate_exchanges, stored_copies
from fetchframe.plans.lineage import materialize, with_column_evaluated_once

SECURITY_HEADERS = (
    "Strict-Transport-Security",
    "Content-Security-Policy",
    "X-Content-Type-Options",
    "X-Frame-Options",
)


def summarize_header_names(log: DataFrame) -> DataFrame:
    """Count the lines, responses, origins and spellings for each normalized header name."""
    responses = deduplicate_exchanges(
        log,
        url_origin("url").alias("origin"),
        complete_pairs("raw_headers")["name"].alias("names"),
    )
    # Servers repeat the same header names, so pre-aggregate to explode each distinct list once.
    name_lists = responses.groupBy("origin", "names").count()
    is_first_occurrence = (
        F.array_position("lowered", F.col("lower_name")) == F.col("pos") + 1
    )
    counts = materialize(
        name_lists.withColumn("lowered", F.transform("names", ascii_lower))
        .select("*", F.posexplode("names").alias("pos", "spelling"))
        .withColumn("lower_name", F.get("lowered", "pos"))
        .groupBy("lower_name", "spelling", "origin")
        .agg(
            F.sum("count").alias("n_lines"),
            F.sum(F.when(is_first_occurrence, F.col("count"))).alias("n_responses"),
        )
    )
    totals = counts.groupBy("lower_name").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_responses").alias("n_responses"),
        F.count_distinct("origin").alias("n_origins"),
    )
    spellings = (
        counts.groupBy("lower_name", "spelling")
        .agg(F.sum("n_lines").alias("uses"))
        .groupBy("lower_name")
        .agg(
            F.count("*").alias("n_spellings"),
            F.min_by("spelling", F.struct(-F.col("uses"), "spelling")).alias(
                "top_spelling"
            ),
        )
    )
    name = normalize_header_name("lower_name").alias("name")
    return totals.join(spellings, "lower_name").select(name, "*").drop("lower_name")


def find_content_length_mismatches(log: DataFrame) -> DataFrame:
    """The responses whose body is shorter or longer than their Content-Length says."""
    with_body = log.filter(
        (F.col("method") != "HEAD") & ~F.col("status").isin(204, 304)
    )
    declared_bytes = F.col("declared_bytes")
    wire_bytes = byte_count("body")
    with_length = with_column_evaluated_once(
        with_body, "declared_bytes", declared_length("raw_headers")
    )
    return deduplicate_exchanges(
        with_length.filter(declared_bytes != wire_bytes),
        "url",
        declared_bytes,
        wire_bytes.alias("wire_bytes"),
        F.when(wire_bytes < declared_bytes, "short").otherwise("long").alias("verdict"),
    )


def compute_header_coverage(
    log: DataFrame, header_names: Sequence[str] = SECURITY_HEADERS
) -> DataFrame:
    """Compute the fraction of stored HTML pages with a non-blank value, per origin and header."""
    presence_checks = (
        last_header("raw_headers", name).rlike(r"\S").eqNullSafe(True)
        for name in header_names
    )
    flags = F.when(media_type("raw_headers") == "text/html", F.array(*presence_checks))
    is_covered = F.col("covered")
    return (
        stored_copies(log.filter(is_valid_url("url")), flags.alias("flags"))
        .select("url", url_origin("url").alias("origin"), "flags")
        .select("url", "origin", F.posexplode("flags").alias("index", "covered"))
        .groupBy("origin", F.get(F.lit(list(header_names)), "index").alias("header"))
        .agg(
            F.count("*").alias("n_pages"),
            F.count_if(is_covered).alias("n_covered"),
            (F.count_if(is_covered) / F.count("*")).alias("share"),
            F.min(F.when(~is_covered, F.col("url"))).alias("example_url"),
        )
    )
