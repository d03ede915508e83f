"""Route requests to proxies by URL prefix and aggregate traffic per proxy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fetchframe.functions.text import null_if_empty
from fetchframe.operators.requests import address
from fetchframe.plans.joins import lookup
from fetchframe.protocol import DEFAULT_PROXY_PORT

PROXY_COLUMNS = ("proxy_host", "proxy_port", "credential_name")

_ROUTE_COLUMNS = ("rule_name", "proxy", "credential_name")


def assign_proxies(
    requests: DataFrame,
    rules: DataFrame,
    default_proxy: str = "",
    max_inline_rules: int = 200,
) -> DataFrame:
    """Add ``rule_name``, ``proxy_host``, ``proxy_port`` and ``credential_name`` to requests.

    Uses the longest ``url_prefix`` matching the full URL, breaking ties by smallest ``rule_name``.
    Falls back to ``default_proxy`` if no rule matches or the matching rule has no proxy. Up to
    ``max_inline_rules`` rules are inlined as one expression; larger rule sets are joined.
    """
    requests = address(requests)
    collected_rules = rules.select("url_prefix", *_ROUTE_COLUMNS).take(
        max_inline_rules + 1
    )
    if len(collected_rules) <= max_inline_rules:
        matched = requests.withColumn("_route", _first_match(collected_rules))
    else:
        matched = lookup(requests, _join_on_url_prefix(requests, rules), "full_url")

    rule_name, proxy, credential_name = (F.get("_route", index) for index in range(3))
    proxy = F.coalesce(null_if_empty(proxy), F.lit(default_proxy or None))
    proxy = F.regexp_replace(proxy, r"\Ahttp://", "")
    port = F.regexp_extract(proxy, r"\A[^:]*:(\d{1,5})\z", 1).try_cast("int")
    return matched.withColumns(
        {
            "rule_name": rule_name,
            "proxy_host": F.substring_index(proxy, ":", 1),
            "proxy_port": F.when(~proxy.contains(":"), DEFAULT_PROXY_PORT).otherwise(
                port
            ),
            "credential_name": null_if_empty(credential_name),
        }
    ).drop("_route")


def summarize_proxy_traffic(responses: DataFrame, key: str) -> DataFrame:
    """Aggregate request counts and body bytes per proxy and credential.

    ``responses`` must be routed rows fetched with the same ``key``. ``saved_bytes`` is the size of
    the responses that were reused instead of being downloaded again.
    """
    is_original = F.col("sent_for") == F.col(key)
    is_sent = is_original & (F.col("attempts") > 0)

    def sum_if(size_column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(size_column)).otherwise(0))

    return responses.groupBy("proxy_host", "proxy_port", "credential_name").agg(
        F.count("*").alias("n_requests"),
        F.count("status").alias("n_answered"),
        F.count_if(is_sent).alias("n_sent"),
        sum_if("sent_bytes", is_sent).alias("sent_bytes"),
        sum_if("received_bytes", is_original).alias("received_bytes"),
        sum_if("received_bytes", ~is_original).alias("saved_bytes"),
    )


def _first_match(rules: list) -> Column:
    url = F.col("full_url")
    route = F.when(F.lit(False), F.array().cast("array<string>"))
    for prefix, *route_values in sorted(
        rules, key=lambda rule: (-len(rule[0]), rule[1])
    ):
        route = route.when(url.startswith(prefix), F.lit(route_values))
    return route


def _join_on_url_prefix(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Match prefixes with an equi-join by truncating each URL to every distinct prefix length."""
    lengths = rules.agg(F.collect_set(F.length("url_prefix"))).scalar()
    prefixes = F.transform("lengths", lambda length: F.left("full_url", length))
    rule_order = F.struct(-F.length("url_prefix"), "rule_name")
    return (
        requests.select("full_url")
        .distinct()
        .withColumn("lengths", lengths)
        .select("full_url", F.explode(F.array_distinct(prefixes)).alias("url_prefix"))
        .transform(lookup, rules, "url_prefix", "inner")
        .groupBy("full_url")
        .agg(F.min_by(F.array(*_ROUTE_COLUMNS), rule_order).alias("_route"))
    )
