"""Jobs that follow redirects, paginate feeds and crawl links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchframe.functions.urls import is_valid_url, without_fragment
from fetchframe.jobs.workspace import Workspace
from fetchframe.operators import feeds, links, redirects
from fetchframe.operators.log import get_stored_html_pages
from fetchframe.operators.requests import address
from fetchframe.plans.joins import lookup
from fetchframe.plans.lineage import materialize
from fetchframe.protocol import READ_VERBS
from fetchframe.sources.inputs import read_input
from fetchframe.sources.tables import DELETED_COLUMN
from fetchframe.sources.web import BatchHttpClient


def resolve_final_urls(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """Resolve short links and moved URLs, writing each URL's final target to ``final_urls``."""
    workspace = Workspace(spark, inputs, output, web, settings)
    return workspace.table("final_urls").replace(
        redirects.final_urls(_get_start_urls(workspace), workspace.web())
    )


def trace_redirects(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """Write the status and Location of every hop in each URL's redirect chain to ``hops``."""
    workspace = Workspace(spark, inputs, output, web, settings)
    return workspace.table("hops").replace(
        redirects.trace_redirect_hops(_get_start_urls(workspace), workspace.web())
    )


def group_moved_urls(spark: SparkSession, inputs: str) -> DataFrame:
    """Group logged URLs connected by permanent redirects, and report each group's canonical URL."""
    return redirects.group_by_permanent_redirect(
        read_input(spark, inputs, "raw_responses")
    )


def page_through_feeds(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """Fetch all pages of paginated JSON APIs, storing each page with its payload in ``pages``.

    Seeds with the same URL share one crawl. An interrupted run resumes from each feed's last
    stored page; after a completed run, pagination restarts from the first page.
    """
    seeds, pages = _crawl_feeds(Workspace(spark, inputs, output, web, settings))
    page_summaries = pages.select(
        "feed_url", "page_no", "url", "status", "n_items", "state"
    )
    return lookup(seeds, page_summaries, "feed_url", "inner").drop("feed_url")


def sync_feed_items(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """Sync paginated change feeds into ``items``, upserting latest revisions and applying deletes.

    Broken pages and elements without a SKU or revision go to ``quarantine``. After a completed sync,
    the next run crawls the feeds again. Items it no longer finds are deleted, unless their feed hit
    a broken page; those stay in the table but are excluded from the report.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    seeds, pages = _crawl_feeds(workspace)
    elements = materialize(feeds.parse_feed_elements(pages))

    invalid_elements = elements.filter("NOT usable").select(
        "feed_url", "page_no", "position", "element"
    )
    broken_pages = pages.filter("state = 'broken'").select(
        "feed_url", "page_no", "status", "error"
    )
    workspace.table("quarantine").replace(
        invalid_elements.unionByName(broken_pages, allowMissingColumns=True)
    )

    item_columns = [
        "sku",
        "rev",
        "name",
        "price",
        "page_no",
        "n_versions",
        F.col("deleted").alias(DELETED_COLUMN),
    ]
    latest_items = lookup(seeds, feeds.get_latest_items(elements), "feed_url", "inner")
    changes = latest_items.select("start_id", *item_columns)
    items_table = workspace.table("items")
    keys = ["start_id", "sku"]
    if items_table.exists():
        incomplete_feeds = seeds.join(broken_pages, "feed_url", "left_semi").select(
            "start_id"
        )
        missing_items = items_table.read().join(changes, keys, "left_anti")
        items_to_delete = lookup(
            missing_items, incomplete_feeds, "start_id", "left_anti"
        )
        changes = changes.unionByName(
            items_to_delete.withColumn(DELETED_COLUMN, F.lit(True))
        )
    return (
        items_table.upsert(changes, keys)
        .filter(~F.col(DELETED_COLUMN).eqNullSafe(True))
        .drop(DELETED_COLUMN)
    )


def crawl_sites(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    max_depth: int = 3,
    **settings,
) -> DataFrame:
    """Crawl from the seed URLs, fetching each URL once into ``responses``.

    A rerun starts from the current seed URLs and fetches only pages that are not stored yet.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    pages = links.crawl(
        _starts(workspace, "site"),
        workspace.web(),
        workspace.table("responses"),
        max_depth,
    )
    n_targets = F.size("targets").alias("n_targets")
    return pages.select("url", "depth", "parent_url", "status", n_targets)


def find_broken_links(
    spark: SparkSession, inputs: str, web: BatchHttpClient | None = None, **settings
) -> DataFrame:
    """Check every link on the stored pages with HEAD, and list the broken ones by page."""
    workspace = Workspace(spark, inputs, None, web, settings)
    return links.broken_links(
        get_stored_html_pages(workspace.read("raw_responses")), workspace.web()
    )


def rank_pages_by_links(
    spark: SparkSession, inputs: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the stored pages to prioritize recrawling."""
    pages = get_stored_html_pages(read_input(spark, inputs, "raw_responses"))
    return links.compute_page_rank(pages, iterations, damping)


def _get_start_urls(workspace: Workspace) -> DataFrame:
    requests = address(workspace.read("requests").filter(is_valid_url("url")))
    read_requests = requests.filter(F.col("verb").isin(*READ_VERBS))
    return read_requests.select(
        without_fragment("full_url").alias("start_url")
    ).distinct()


def _starts(workspace: Workspace, kind: str) -> DataFrame:
    seeds = workspace.read("start_urls").filter(
        (F.col("kind") == kind) & is_valid_url("url")
    )
    return seeds.select("start_id", without_fragment("url").alias("url"))


def _crawl_feeds(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    seeds = _starts(workspace, "feed").withColumnRenamed("url", "feed_url")
    pages = feeds.paginate_feeds(
        seeds.select("feed_url").distinct(), workspace.web(), workspace.table("pages")
    )
    return seeds, pages
