"""Resolve final URLs, trace redirect hops and group permanently redirected URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fetchframe import protocol
from fetchframe.functions.headers import last_header
from fetchframe.functions.statuses import is_failure
from fetchframe.functions.urls import is_valid_url, resolve_url, url_origin
from fetchframe.operators.fetch import exchange
from fetchframe.operators.log import LOG_ORDER
from fetchframe.plans.chains import find_chain_ends
from fetchframe.plans.joins import latest_per_key, lookup
from fetchframe.sources.links import REDIRECT
from fetchframe.sources.web import BatchHttpClient


def final_urls(start_urls: DataFrame, web: BatchHttpClient) -> DataFrame:
    """Follow redirects from each ``start_url``; the ``result`` is answered, failed or too_many."""
    has_response = F.col("outcome") == protocol.ANSWERED
    exceeds_limit = F.col("error").eqNullSafe(protocol.TOO_MANY_REDIRECTS)
    requests = start_urls.withColumn("full_url", F.col("start_url"))
    return exchange(requests, web.using(follow_redirects=True)).select(
        "start_url",
        F.when(has_response, "answered")
        .when(exceeds_limit, "too_many")
        .otherwise("failed")
        .alias("result"),
        "n_redirects",
        F.when(~exceeds_limit, F.coalesce("final_url", "start_url")).alias("final_url"),
        "status",
        F.when(has_response, url_origin("final_url") != url_origin("start_url")).alias(
            "left_origin"
        ),
    )


def trace_redirect_hops(start_urls: DataFrame, web: BatchHttpClient) -> DataFrame:
    """Return one row per ``start_url`` and hop; ``state`` shows why the chain continues or ends."""
    max_redirects = web.options(start_urls.sparkSession).max_redirects
    hops = web.walk(
        start_urls.withColumn("url", F.col("start_url")), REDIRECT, max_redirects + 1
    )
    state = (
        F.when(F.col("status").isNull(), "failed")
        .when(F.col("next_url").isNull(), "final")
        .when(F.col("loops"), "loop")
        .when(F.col("step") == max_redirects, "too_many")
        .otherwise("redirect")
    )
    return hops.select(
        "start_url",
        F.col("step").alias("hop"),
        "url",
        "status",
        last_header("raw_headers", "Location").alias("location"),
        "next_url",
        state.alias("state"),
    )


def group_by_permanent_redirect(log: DataFrame) -> DataFrame:
    """Group URLs into the connected components of their current permanent redirects.

    Each URL has at most one outgoing edge, so two URLs are connected if and only if their chains
    have the same endpoint. That endpoint is the ``canonical_url``, unless the chain is cyclic.
    """
    is_permanent_redirect = F.col("status").isin(*protocol.PERMANENT_REDIRECT_STATUSES)
    responses = log.filter(is_valid_url("url") & ~is_failure("status")).select(
        "url",
        *LOG_ORDER,
        F.when(is_permanent_redirect, last_header("raw_headers", "Location")).alias(
            "location"
        ),
    )
    edges = (
        latest_per_key(responses, ["url"], LOG_ORDER)
        .filter(F.col("location") != "")
        .select("url", resolve_url("url", "location").alias("next_url"))
    )
    sources = find_chain_ends(edges)
    targets = sources.filter(~F.col("loops")).withColumn("url", F.col("end")).distinct()
    members = sources.unionByName(targets)
    groups = members.groupBy("end").agg(
        F.min("url").alias("group_url"), F.count("*").alias("group_size")
    )
    return lookup(members, groups, "end").select(
        "url",
        "group_url",
        "group_size",
        F.when(~F.col("loops"), F.col("end")).alias("canonical_url"),
    )
