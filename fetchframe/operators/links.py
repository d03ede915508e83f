"""Link graph operators: crawling, broken link detection and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fetchframe.client.excerpts import only_links
from fetchframe.functions.bodies import condensed_payload
from fetchframe.functions.headers import last_header, location_url, media_type
from fetchframe.functions.text import decode_utf8
from fetchframe.functions.urls import is_web_url, page_links
from fetchframe.operators.fetch import exchange, shape
from fetchframe.plans.joins import lookup
from fetchframe.plans.lineage import release_materialized, materialize
from fetchframe.sources.tables import Table
from fetchframe.sources.web import BatchHttpClient

# Sentinel ID that collects the scores of dangling nodes; real page IDs are never negative.
_NOWHERE = -1


def crawl(
    seeds: DataFrame, web: BatchHttpClient, pages: Table, max_depth: int
) -> DataFrame:
    """Crawl breadth-first from each seed ``url`` and return the responses for all visited URLs.

    Each row has the response, its ``depth``, its smallest ``parent_url`` and its link or redirect
    ``targets``. New responses are committed to ``pages`` once per depth. Depths are not stored
    because they depend on the seeds: a rerun recomputes them and fetches only the URLs that have
    no stored response.
    """
    discovered = seeds.select(F.lit(None).cast("string").alias("parent_url"), "url")
    is_rerun, visited = pages.exists(), None
    for depth in range(max_depth + 1):
        frontier = discovered.groupBy("url").agg(
            F.min("parent_url").alias("parent_url")
        )
        if visited is not None:
            frontier = frontier.join(visited, "url", "left_anti")
        frontier = materialize(frontier.withColumn("depth", F.lit(depth)))
        visited = frontier if visited is None else visited.unionByName(frontier)
        urls = frontier.select("url")
        parents = pages.append(
            _visit(pages.missing(urls, "url") if is_rerun else urls, web)
        )
        if is_rerun:
            parents = pages.read().join(urls, "url", "left_semi")
        discovered = parents.select("url", F.explode("targets")).toDF(
            "parent_url", "url"
        )
    return visited.join(pages.read(), "url")


def broken_links(pages: DataFrame, web: BatchHttpClient) -> DataFrame:
    """Find the links on ``(url, html)`` pages that fail or return a final status of 400 or above.

    Each distinct link is checked once with a HEAD request.
    """
    link_counts = materialize(
        pages.select("url", F.explode(page_links("url", "html")))
        .toDF("page_url", "link_url")
        .groupBy("page_url", "link_url")
        .agg(F.count("*").alias("n_mentions"))
    )
    head_requests = (
        link_counts.groupBy("link_url")
        .agg(F.count("*").alias("n_linking_pages"))
        .withColumns({"verb": F.lit("HEAD"), "full_url": F.col("link_url")})
    )
    responses = exchange(head_requests, web).select(
        "link_url", "status", "n_linking_pages"
    )
    broken = materialize(
        responses.filter(F.col("status").isNull() | (F.col("status") >= 400))
    )
    return lookup(link_counts, broken, "link_url", "inner").select(
        "page_url", "link_url", "n_mentions", "status", "n_linking_pages"
    )


def compute_page_rank(pages: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute ``n_in``, ``n_out`` and the PageRank ``score`` for each ``(url, html)`` page."""
    links = F.array_remove(F.array_distinct(page_links("url", "html")), F.col("url"))
    nodes = materialize(
        pages.select(
            F.monotonically_increasing_id().alias("id"), "url", links.alias("links")
        )
    )
    n_pages = max(nodes.count(), 1)
    edges = nodes.select("id", F.explode_outer("links").alias("url"))
    graph = materialize(
        lookup(edges, nodes.select("url", F.col("id").alias("target")), "url")
        .groupBy("id")
        .agg(F.collect_list("target").alias("targets"))
    )

    # Cache the graph partitioned by id, so each iteration shuffles scores but not adjacency lists.
    n_partitions = max(len(graph.inputFiles()), 1)
    cached_graph = graph.repartition(n_partitions, "id").persist()
    target_ids = F.when(F.size("targets") > 0, F.col("targets")).otherwise(
        F.lit([_NOWHERE])
    )
    contributions = graph.select(
        "id", F.lit(0.0).alias("inflow"), F.lit(0).alias("n_in")
    ).limit(0)
    score = F.lit(1 / n_pages)
    for _ in range(iterations):
        new_contributions = (
            cached_graph.join(contributions, "id", "left")
            .select(
                F.explode(target_ids).alias("id"),
                (score / F.size(target_ids)).alias("share"),
            )
            .groupBy("id")
            .agg(F.sum("share").alias("inflow"), F.count("*").alias("n_in"))
        )
        previous = contributions
        contributions = materialize(new_contributions)
        release_materialized(previous)
        dangling_mass = F.zeroifnull(
            contributions.filter(F.col("id") == _NOWHERE).select("inflow").scalar()
        )
        score = (1 - damping) / n_pages + damping * (
            F.zeroifnull("inflow") + dangling_mass / n_pages
        )
    cached_graph.unpersist()

    return (
        nodes.join(graph, "id")
        .join(contributions, "id", "left")
        .select(
            "url",
            F.zeroifnull("n_in").alias("n_in"),
            F.size("targets").cast("bigint").alias("n_out"),
            score.alias("score"),
        )
    )


def _visit(frontier: DataFrame, web: BatchHttpClient) -> DataFrame:
    is_page = (F.col("status") == 200) & (media_type("raw_headers") == "text/html")
    responses = exchange(frontier, web.using(follow_redirects=False)).withColumns(
        {"is_page": is_page, "location": last_header("raw_headers", "Location")}
    )
    redirect_targets = F.filter(
        F.array(location_url("url", "status", "location")), is_web_url
    )
    content = F.coalesce("body", condensed_payload("oversized.packed", only_links))
    return (
        shape(responses)
        .withColumn("html", F.when(F.col("is_page"), decode_utf8(content)))
        .withColumn(
            "targets",
            F.coalesce(F.array_distinct(page_links("url", "html")), redirect_targets),
        )
        .drop("is_page", "location", "html", "full_url", "final_url")
    )
