"""Traversal of link chains in which each URL points to at most one other."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fetchframe.functions.text import last_item
from fetchframe.plans.joins import lookup
from fetchframe.plans.lineage import materialize

# Path length growth factor per iteration. The first is smaller because most chains are short.
_FIRST_FACTOR, _FACTOR = 3, 7


class Chains:
    """A narrow ``(url, next_url, ...)`` link table, materialized once and traversed on demand.

    Each iteration self-joins the previous result, so the number of joins is logarithmic in the path
    length. Only unfinished chains are extended, and skewed target URLs are split across tasks.
    """

    def __init__(self, links: DataFrame):
        self._links = materialize(links)
        self._paths: dict[int, DataFrame] = {}

    def paths(self, max_hops: int) -> DataFrame:
        """Return the first ``max_hops`` links from each ``url`` that has an outgoing link.

        ``hops`` holds each link's columns except ``url``. Cycles repeat up to ``max_hops``.
        """
        if max_hops not in self._paths:
            active = _as_paths(self._links)
            finished = []
            depth = 1
            while depth < max_hops and (depth == 1 or not active.isEmpty()):
                factor = min(
                    _FACTOR if finished else _FIRST_FACTOR, math.ceil(max_hops / depth)
                )
                known_paths = reduce(DataFrame.union, finished, active)
                extended = materialize(
                    _extend_paths(active, known_paths, depth, factor)
                )
                depth *= factor
                active = extended.filter(F.size("hops") == depth)
                finished.append(extended.filter(F.size("hops") < depth))
            all_paths = reduce(DataFrame.union, finished, active)
            self._paths[max_hops] = all_paths.withColumn(
                "hops", F.slice("hops", 1, max_hops)
            )
        return self._paths[max_hops]

    def ranks(self, starts: DataFrame, link_filter: Column) -> DataFrame:
        """Return every ``url`` reachable from each distinct ``start``, with its 0-based ``step``.

        Each row includes ``next_url`` and a ``loops`` flag that is true if ``next_url`` was already
        visited. This is list ranking by pointer jumping: given the URLs within one stride of the
        start, jumping repeatedly from each gives those within the next, longer stride. No single
        row or task holds a whole chain.
        """
        links = jumps = self._links.filter(link_filter).select("url", "next_url")
        active = starts.select(
            "start", F.lit(0).alias("step"), F.col("start").alias("url")
        )
        finished, stride = [], 1
        while True:
            jump_paths = materialize(
                _extend_paths(_as_paths(jumps), _as_paths(jumps), 1, _FACTOR)
            )
            next_urls = F.coalesce(F.slice("hops.next_url", 1, _FACTOR - 1), F.array())
            targets = F.posexplode(F.concat(F.array("url"), next_urls)).alias(
                "n_jumps", "url"
            )
            expanded = lookup(active, jump_paths, "url").select(
                "start", "step", targets
            )
            step = (F.col("step") + F.col("n_jumps") * stride).alias("step")
            ranked = materialize(expanded.select("start", step, "url"))
            stride = stride * _FACTOR

            # A chain that has terminated or cycled has fewer distinct URLs than steps taken.
            counts = ranked.groupBy("start").agg(
                F.count_distinct("url").alias("n_urls")
            )
            counts = materialize(counts)
            with_counts = lookup(ranked, counts, "start")
            finished.append(with_counts.filter(F.col("n_urls") < stride))
            if counts.filter(F.col("n_urls") == stride).isEmpty():
                break
            active = with_counts.filter(F.col("n_urls") == stride).drop("n_urls")
            jumps = jump_paths.select(
                "url", F.get("hops.next_url", _FACTOR - 1).alias("next_url")
            )
            jumps = jumps.dropna()

        steps = reduce(DataFrame.union, finished).filter(
            F.col("step") < F.col("n_urls")
        )
        closes_cycle = F.col("next_url").isNotNull() & (
            F.col("step") == F.col("n_urls") - 1
        )
        return (
            lookup(steps, links, "url").withColumn("loops", closes_cycle).drop("n_urls")
        )


def _as_paths(links: DataFrame) -> DataFrame:
    hop = F.struct(*(name for name in links.columns if name != "url"))
    return links.select("url", F.array(hop).alias("hops"))


def _extend_paths(
    paths: DataFrame, known_paths: DataFrame, depth: int, factor: int
) -> DataFrame:
    """Extend paths of ``depth`` hops with ``known_paths``, up to ``depth * factor`` hops."""
    suffixes = known_paths.toDF("tip", "more")
    for n_segments in range(1, factor):
        last_url = F.when(
            F.size("hops") == n_segments * depth, last_item("hops")["next_url"]
        )
        joined = lookup(paths.withColumn("tip", last_url), suffixes, "tip")
        paths = joined.select(
            "url", F.concat("hops", F.coalesce("more", F.array())).alias("hops")
        )
    return paths


def find_chain_ends(links: DataFrame) -> DataFrame:
    """Find the ``end`` of the chain for each ``url`` in ``(url, next_url)``, with no hop limit.

    The end is the first URL with no outgoing link. For a chain with a cycle (``loops``), it is the
    smallest URL in the cycle. The distance covered doubles with each join.
    """
    # ``lowest`` is the smallest URL from ``url`` up to, but not including, ``end``.
    active = materialize(
        links.select(
            "url",
            F.col("next_url").alias("end"),
            F.col("url").alias("lowest"),
            F.lit(None).cast("boolean").alias("loops"),
        )
    )
    finished = active.limit(0)
    # If consecutive segments share their smallest URL, a full cycle lies between its occurrences.
    closes_cycle = F.col("onward.loops").isNull() & (
        F.col("onward.lowest") == F.col("lowest")
    )
    next_state = [
        "url",
        F.when(closes_cycle, F.col("lowest")).otherwise(
            F.coalesce("onward.end", "end")
        ),
        F.least("lowest", "onward.lowest"),
        F.when(F.col("onward").isNull(), False)
        .when(closes_cycle, True)
        .otherwise(F.col("onward.loops")),
    ]

    while not active.isEmpty():
        successors = finished.unionByName(active).select(
            "url", F.struct("end", "lowest", "loops")
        )
        joined = lookup(active, successors.toDF("end", "onward"), "end")
        updated = materialize(joined.select(*next_state).toDF(*active.columns))
        finished = finished.unionByName(updated.filter(F.col("loops").isNotNull()))
        active = updated.filter(F.col("loops").isNull())
    return finished.drop("lowest")
