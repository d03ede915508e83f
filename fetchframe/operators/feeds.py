"""Paginated JSON feeds: each page is an object with an ``items`` array and a ``next`` link."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fetchframe.functions.json import (
    json_boolean,
    json_integer,
    json_items,
    json_length,
    json_number,
    json_string,
    json_text,
    with_body_json,
)
from fetchframe.plans.joins import latest_per_key, lookup
from fetchframe.plans.lineage import release_materialized, materialize
from fetchframe.sources.links import NEXT_PAGE
from fetchframe.sources.tables import Table
from fetchframe.sources.web import BatchHttpClient

# After this many batches, the stride (pages per batch) is multiplied by the same number.
_SHORT_STRIDES = 4


def paginate_feeds(
    feeds: DataFrame, web: BatchHttpClient, pages: Table, stride: int = 32
) -> DataFrame:
    """Fetch, store and return all pages of each distinct ``feed_url``.

    Live feeds are committed in batches of up to ``stride`` pages, with larger batches later on for
    very long feeds. Recorded feeds are read in one batch. A rerun resumes from the last commit if
    the previous run was interrupted, and otherwise starts over. A page's ``state`` is more, last,
    loop or broken.
    """

    def fetch_batch(cursors: DataFrame, batch_index: int) -> DataFrame:
        max_pages = stride if batch_index < _SHORT_STRIDES else stride * _SHORT_STRIDES
        return web.walk(cursors, NEXT_PAGE, max_pages if web.is_live else None)

    if (
        not pages.exists()
        or _unfinished(feeds, pages.read()).filter("n_stored > 0").isEmpty()
    ):
        cursors = feeds.withColumns({"n_stored": F.lit(0), "url": F.col("feed_url")})
        pages.replace(_as_pages(fetch_batch(cursors, 0)))
    for batch_index in count(1):
        stored_pages = pages.read()
        pending_feeds = materialize(_unfinished(feeds, stored_pages))
        if pending_feeds.isEmpty():
            return stored_pages
        batch = materialize(fetch_batch(pending_feeds, batch_index))
        pages.append(_as_pages(_truncate_at_stored_page(batch, stored_pages)))
        release_materialized(batch, pending_feeds)


def parse_feed_elements(pages: DataFrame) -> DataFrame:
    """Parse the elements of valid pages into typed columns.

    An element is ``usable`` if it has a string sku and an integer rev. Unusable elements keep
    their raw JSON in ``element``.
    """
    body = F.coalesce("payload", "oversized.packed").alias("body")
    valid_pages = pages.filter(F.col("state") != "broken").select(
        "feed_url", "page_no", body
    )
    is_usable = F.col("sku").isNotNull() & F.col("rev").isNotNull()
    items = json_items(
        "$.items",
        element=json_text("$"),
        sku=json_string("$.sku"),
        rev=json_integer("$.rev"),
        name=json_string("$.name"),
        price=json_number("$.price"),
        deleted=json_boolean("$.deleted"),
    )
    return (
        with_body_json(valid_pages, "body", items=items)
        .select("feed_url", "page_no", F.posexplode("items").alias("position", "item"))
        .select("feed_url", "page_no", "position", "item.*")
        .withColumns(
            {"usable": is_usable, "element": F.when(~is_usable, F.col("element"))}
        )
    )


def get_latest_items(elements: DataFrame) -> DataFrame:
    """Return the usable element with the highest rev per feed and sku, with ``n_versions``.

    Ties go to the element that appears last in the feed.
    """
    return latest_per_key(
        elements.filter("usable").drop("usable", "element"),
        ["feed_url", "sku"],
        ["rev", "page_no", "position"],
        F.count("*").alias("n_versions"),
    )


def _as_pages(batch: DataFrame) -> DataFrame:
    state = (
        F.when(F.col("n_items").isNull(), "broken")
        .when(F.col("next_url").isNull(), "last")
        .when(F.col("loops"), "loop")
        .otherwise("more")
    )
    return (
        with_body_json(batch, "body", n_items=json_length("$.items"))
        .withColumn("n_items", F.when(F.col("status") == 200, F.col("n_items")))
        .select(
            "feed_url",
            (F.col("n_stored") + F.col("step") + 1).alias("page_no"),
            "url",
            "status",
            "error",
            "n_items",
            state.alias("state"),
            "next_url",
            F.when(F.col("status").isNotNull(), F.col("payload")).alias("payload"),
            "oversized",
        )
    )


def _unfinished(feeds: DataFrame, stored_pages: DataFrame) -> DataFrame:
    pages = stored_pages.select("feed_url", "page_no", "state", "next_url")
    return (
        feeds.join(latest_per_key(pages, ["feed_url"], ["page_no"]), "feed_url", "left")
        .filter(F.col("state").isNull() | (F.col("state") == "more"))
        .select(
            "feed_url",
            F.zeroifnull("page_no").alias("n_stored"),
            F.coalesce("next_url", "feed_url").alias("url"),
        )
    )


def _truncate_at_stored_page(batch: DataFrame, stored_pages: DataFrame) -> DataFrame:
    """Truncate each feed's batch at the first page that links to an already stored page.

    ``web.walk`` only detects cycles within the current batch.
    """
    visited = stored_pages.select("feed_url", "url", F.lit(True)).toDF(
        "feed_url", "next_url", "returns"
    )
    flagged = batch.join(visited, ["feed_url", "next_url"], "left")
    cutoffs = (
        flagged.filter("returns")
        .groupBy("feed_url")
        .agg(F.min("step").alias("last_step"))
    )
    return (
        lookup(flagged, cutoffs, "feed_url")
        .withColumn("loops", F.coalesce("returns", "loops"))
        .filter(F.col("step") <= F.coalesce("last_step", "step"))
    )
