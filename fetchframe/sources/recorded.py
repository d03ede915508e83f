"""Answering requests from a table of recorded replies, for dry runs, backfills and tests."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fetchframe import protocol
from fetchframe.functions.headers import last_header
from fetchframe.functions.text import last_item, bytes_or_empty
from fetchframe.functions.urls import is_valid_url, without_fragment
from fetchframe.options import FetchOptions
from fetchframe.plans.chains import Chains
from fetchframe.plans.joins import lookup
from fetchframe.plans.lineage import with_column_evaluated_once
from fetchframe.sources.links import REDIRECT
from fetchframe.sources.web import LinkExtractor, BatchHttpClient


class RecordedWeb(BatchHttpClient):
    """Sending is a join with ``replies`` on the URL, so a recording can be of any size.

    ``replies`` has one row per ``url`` with the ``status``, ``raw_headers`` and ``body`` that every
    verb gets. An attempt fails if there is no row or no status, if ``delay_ms`` exceeds the
    timeout, or if it is among the request's first ``failed_tries``. Nobody waits for the delays.
    """

    def __init__(self, replies: DataFrame, **settings: Any):
        super().__init__(**settings)
        self.replies = replies.fillna(0, ["delay_ms", "failed_tries"])
        self._chains: dict[tuple, Chains] = {}

    def send(self, requests: DataFrame) -> DataFrame:
        options = self.options(requests.sparkSession)
        first = F.col("attempt") if "attempt" in requests.columns else F.lit(1)
        repeatable = F.col("verb").isin(*protocol.IDEMPOTENT_VERBS)
        last = first + F.when(repeatable, options.retries).otherwise(0)
        url = F.when(is_valid_url("full_url"), without_fragment("full_url"))
        # Kept from being folded, so that even one fixed URL for all rows is joined by hashing.
        asked = with_column_evaluated_once(requests, "final_url", url)
        if options.follow_redirects:
            asked = self._skip_redirects(asked, last, options)
        else:
            asked = asked.withColumns({"_n_hops": F.lit(0), "_hop_tries": F.lit(0)})

        recorded = ("status", "raw_headers", "body", "delay_ms", "failed_tries")
        replies = self.replies.select("url", *recorded).toDF(
            "final_url", *(f"_{name}" for name in recorded)
        )
        invalid = F.col("final_url").isNull()
        no_route = F.lit(False)
        if "proxy_host" in requests.columns:
            no_route = (
                ~invalid
                & F.col("proxy_host").isNotNull()
                & F.col("proxy_port").isNull()
            )
        error = F.when(no_route, protocol.UNREADABLE_PROXY_PORT).otherwise(
            _build_error_column(last, options)
        )
        met = lookup(asked, replies, "final_url").withColumn("error", error)

        answered = F.col("error").isNull()
        settled = answered | (F.col("error") == protocol.TOO_MANY_REDIRECTS)
        needed = F.greatest(F.greatest("_hop_tries", "_failed_tries") + 1, first)
        no_body = F.col("verb") == "HEAD"
        if "partial_only" in requests.columns:
            no_body |= F.col("partial_only") & (F.col("_status") != 206)
        return met.select(
            *(f"`{name}`" for name in requests.columns),
            F.when(answered, protocol.ANSWERED)
            .when(invalid, protocol.INVALID_URL)
            .otherwise(protocol.FAILED)
            .alias("outcome"),
            "error",
            F.when(invalid | no_route, 0)
            .otherwise(F.when(settled, needed).otherwise(last) - first + 1)
            .cast("int")
            .alias("attempts"),
            F.least("_n_hops", F.lit(options.max_redirects)).alias("n_redirects"),
            "final_url",
            F.when(answered, F.col("_delay_ms")).alias("elapsed_ms"),
            F.when(answered, F.col("_status")).alias("status"),
            F.when(answered, F.col("_raw_headers")).alias("raw_headers"),
            F.when(answered, bytes_or_empty(F.when(~no_body, F.col("_body")))).alias(
                "body"
            ),
        )

    def walk(
        self, starts: DataFrame, link: LinkExtractor, max_steps: int | None
    ) -> DataFrame:
        chains = self._chains_of(link)
        last_attempt = 1 + self.options(starts.sparkSession).retries
        if max_steps is None:
            starts = starts.withColumnRenamed("url", "start")
            is_passable = F.col("failed_tries") < last_attempt
            ranks = chains.ranks(starts.select("start").distinct(), is_passable)
            steps = lookup(ranks, starts, "start", "inner").drop("start")
        else:
            steps = _expand_short_paths(
                starts, chains.paths(max_steps), last_attempt, max_steps
            )
        requests = steps.withColumns({"verb": F.lit("GET"), "full_url": F.col("url")})
        return (
            self.using(follow_redirects=False).send(requests).drop("verb", "full_url")
        )

    def _chains_of(self, link: LinkExtractor) -> Chains:
        timeout_ms = self.options(self.replies.sparkSession).read_timeout_ms
        if (link, timeout_ms) not in self._chains:
            in_time = self.replies.filter(F.col("delay_ms") <= timeout_ms)
            links = link.of_rows(in_time.filter(is_valid_url("url")))
            self._chains[link, timeout_ms] = Chains(
                links.select("url", "next_url", "failed_tries")
            )
        return self._chains[link, timeout_ms]

    def _skip_redirects(
        self, asked: DataFrame, last: Column, options: FetchOptions
    ) -> DataFrame:
        """Move ``final_url`` to the last URL that a request's final attempt would ask for."""
        paths = self._chains_of(REDIRECT).paths(options.max_redirects + 1)
        paths = paths.toDF("final_url", "_hops")
        followed = F.slice("_hops", 1, options.max_redirects)
        return (
            lookup(asked, paths, "final_url")
            .withColumn("_hops", _hops_before_failure(F.col("_hops"), last))
            .withColumns(
                {
                    "final_url": F.coalesce(
                        last_item(followed)["next_url"], "final_url"
                    ),
                    "_n_hops": F.size("_hops"),
                    "_hop_tries": F.array_max("_hops.failed_tries"),
                }
            )
            .drop("_hops")
        )


class ConditionalRecordedClient(RecordedWeb):
    """A recording whose servers honour validators: a 200 that the asker has already becomes 304.

    If-None-Match must equal the ETag; without that header, If-Modified-Since the Last-Modified.
    """

    def send(self, requests: DataFrame) -> DataFrame:
        tag, date = (
            last_header("sent_headers", name) for name in protocol.VALIDATOR_HEADERS
        )
        own_tag, own_date = (
            last_header("raw_headers", n) for n in protocol.VALIDATOR_HEADERS.values()
        )
        matches = F.when(tag.isNull(), date == own_date).otherwise(tag == own_tag)
        status = F.when((F.col("status") == 200) & matches, 304).otherwise(
            F.col("status")
        )
        body = F.when(F.col("status") == 304, F.lit(b"")).otherwise(F.col("body"))
        return (
            super().send(requests).withColumn("status", status).withColumn("body", body)
        )


def _expand_short_paths(
    starts: DataFrame, paths: DataFrame, attempt: int, max_steps: int
) -> DataFrame:
    """The steps of a walk that is short enough for a row to hold its path."""
    carried = [f"`{name}`" for name in starts.columns if name != "url"]
    trail = F.concat(
        F.array("url"), _hops_before_failure(F.col("hops"), F.lit(attempt))["next_url"]
    )
    # Each URL has one successor, so a trail's distinct URLs are its start up to the first loop.
    visited = F.slice(F.array_distinct("_trail"), 1, max_steps)
    next_url = F.get("_trail", F.col("step") + 1)
    loops = F.coalesce(
        F.array_position("_trail", next_url) <= F.col("step") + 1, F.lit(False)
    )
    return (
        lookup(starts, paths, "url")
        .select(*carried, trail.alias("_trail"))
        .select("*", F.posexplode(visited).alias("step", "url"))
        .withColumns({"next_url": next_url, "loops": loops})
        .drop("_trail")
    )


def _hops_before_failure(hops: Column, attempt: Column) -> Column:
    """The hops before the first one whose server still breaks the attempt with this number."""
    broken = F.transform(hops, lambda hop: hop["failed_tries"] >= attempt)
    first_broken = F.array_position(F.array_append(broken, True), True).cast("int")
    return F.coalesce(F.slice(hops, 1, first_broken - 1), F.array())


def _build_error_column(last_attempt: Column, options: FetchOptions) -> Column:
    return (
        F.when(F.col("final_url").isNull(), protocol.MISSING_SCHEME)
        .when(F.col("_n_hops") > options.max_redirects, protocol.TOO_MANY_REDIRECTS)
        .when(
            (F.col("_n_hops") > 0) & ~is_valid_url("final_url"), protocol.NO_CONNECTION
        )
        .when(F.col("_delay_ms") > options.read_timeout_ms, protocol.TIMED_OUT)
        .when(F.col("_status").isNull(), protocol.NO_CONNECTION)
        .when(F.col("_failed_tries") >= last_attempt, protocol.CONNECTION_LOST)
    )
