"""Parse cookies from the exchange log, maintain cookie jar tables and build Cookie headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fetchframe.functions.cookies import cookie_lines, parse_cookie
from fetchframe.functions.text import is_any_of
from fetchframe.functions.times import parse_http_date, plus_seconds
from fetchframe.functions.urls import url_origin, url_path
from fetchframe.operators.log import LOG_ORDER, deduplicate_exchanges, with_origin
from fetchframe.operators.requests import address
from fetchframe.plans.joins import latest_per_key, lookup
from fetchframe.plans.lineage import with_column_evaluated_once


def explode_cookies(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per ``response_id`` and Set-Cookie line, with ``cookie_no`` and parsed fields."""
    with_lines = with_column_evaluated_once(
        responses, "_lines", cookie_lines("raw_headers")
    )
    return (
        deduplicate_exchanges(
            with_lines.filter(F.size("_lines") > 0), *passthrough_cols, "_lines"
        )
        .select("response_id", *passthrough_cols, F.posexplode("_lines"))
        .select(
            "response_id",
            *passthrough_cols,
            (F.col("pos") + 1).alias("cookie_no"),
            F.inline(F.array(parse_cookie("col"))),
        )
    )


def get_current_cookies(log: DataFrame, as_of: Column) -> DataFrame:
    """Return the latest cookie per caller, origin, name and path, unless expired by ``as_of``."""
    key_cols = ["caller", "origin", "name", "path"]
    caller_responses = with_origin(log).filter("caller IS NOT NULL")
    cookies = (
        explode_cookies(caller_responses, "caller", "origin", "fetched_at")
        .filter(F.col("name") != "")
        .fillna("/", ["path"])
        .select(*key_cols, *LOG_ORDER, "cookie_no", "value", "max_age", "expires")
    )
    return (
        latest_per_key(cookies, key_cols, [*LOG_ORDER, "cookie_no"])
        .select(
            *key_cols,
            "value",
            "fetched_at",
            cookie_expiry("fetched_at").alias("expires_at"),
        )
        .withColumnRenamed("fetched_at", "set_at")
        .filter(_is_unexpired_at(as_of))
    )


def cookie_expiry(set_at: str) -> Column:
    """Return a parsed cookie's expiry time: ``set_at`` plus Max-Age, else Expires, else null."""
    return F.coalesce(plus_seconds(set_at, "max_age"), parse_http_date("expires"))


def build_cookie_headers(requests: DataFrame, jar: DataFrame) -> DataFrame:
    """Build ``cookie_header`` and ``n_cookies`` for each ``request_id`` from its cookie jar."""
    request_targets = address(requests).select(
        "request_id",
        "queued_at",
        "caller",
        url_origin("full_url").alias("origin"),
        url_path("full_url").alias("request_path"),
    )
    return build_matching_cookie_headers(
        request_targets, jar, ["caller", "origin"], F.lit(True)
    )


def build_matching_cookie_headers(
    requests: DataFrame, jar: DataFrame, join_keys: list[str], condition: Column
) -> DataFrame:
    """Like ``build_cookie_headers``, using cookies that match on ``join_keys`` and ``condition``.

    Each ``request_path`` is truncated to every cookie path length found for its join keys, and the
    prefixes are equi-joined. A request therefore joins only cookies whose path is a prefix of its own.
    """
    path_lengths = jar.groupBy(*join_keys).agg(
        F.collect_set(F.length("path")).alias("lengths")
    )
    prefixes = F.array_distinct(
        F.transform("lengths", lambda n: F.left("request_path", n))
    )
    candidates = lookup(requests, path_lengths, join_keys).withColumn(
        "path", F.explode_outer(prefixes)
    )
    is_applicable = (
        F.col("name").isNotNull() & _is_unexpired_at(F.col("queued_at")) & condition
    )
    sortable_cookie = F.struct(
        -F.length("path"), "name", F.concat_ws("=", "name", "value").alias("text")
    )
    cookie_pairs = F.sort_array(F.collect_list(F.when(is_applicable, sortable_cookie)))[
        "text"
    ]
    return (
        lookup(candidates, jar, [*join_keys, "path"])
        .groupBy("request_id")
        .agg(
            F.size(cookie_pairs).alias("n_cookies"),
            F.nullif(F.array_join(cookie_pairs, "; "), F.lit("")).alias(
                "cookie_header"
            ),
        )
    )


def audit_cookie_flags(log: DataFrame) -> DataFrame:
    """Count cookies missing each security attribute and find the longest Max-Age, per origin."""
    insecure = ~F.col("secure")
    return (
        explode_cookies(with_origin(log), "origin")
        .groupBy("origin")
        .agg(
            F.count("*").alias("n_cookies"),
            F.count_distinct("name").alias("n_names"),
            F.count_if(insecure).alias("n_not_secure"),
            F.count_if(~F.col("httponly")).alias("n_not_httponly"),
            F.count_if(F.col("samesite").isNull()).alias("n_no_samesite"),
            F.count_if(is_any_of("samesite", "none") & insecure).alias(
                "n_none_insecure"
            ),
            F.max("max_age").alias("longest_max_age"),
        )
    )


def _is_unexpired_at(time: Column) -> Column:
    return F.coalesce(F.col("expires_at") > time, F.lit(True))
