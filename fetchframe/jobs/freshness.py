"""Jobs that refresh stored pages and track their changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchframe.functions.urls import is_valid_url
from fetchframe.jobs.workspace import Workspace
from fetchframe.operators import field_changes, freshness, revalidation
from fetchframe.operators.delivery import deliver
from fetchframe.operators.fetch import iter_commit_batches
from fetchframe.plans.lineage import materialize
from fetchframe.sources.inputs import read_input
from fetchframe.sources.recorded import ConditionalRecordedClient
from fetchframe.sources.web import BatchHttpClient


def refresh_snapshot(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """Fetch stored and newly listed URLs and merge the responses into ``snapshot``.

    The first run builds the snapshot from the log. Each run writes its merge actions to ``changes``.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    snapshot = workspace.table("snapshot")
    if not snapshot.exists():
        snapshot.replace(
            freshness.build_initial_snapshot(workspace.read("raw_responses"))
        )
    old_snapshot = snapshot.read()
    candidate_urls = old_snapshot.select("url").union(
        workspace.read("start_urls").select("url")
    )
    urls = candidate_urls.filter(is_valid_url("url")).distinct()

    changes = freshness.fetch_snapshot_changes(
        old_snapshot, urls, workspace.web(follow_redirects=False)
    )
    changes = workspace.table("changes").replace(changes)
    new_snapshot = freshness.apply_changes(snapshot, changes)
    return changes.select("url", "status", "action", "old_md5").join(
        new_snapshot.select("url", F.col("payload_md5").alias("new_md5")), "url", "left"
    )


def due_for_refetch(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Write a conditional GET to ``requests`` for each stored page whose cache TTL has expired."""
    workspace = Workspace(spark, inputs, output)
    stale = freshness.find_stale_entries(workspace.read("raw_responses"))
    requests = workspace.table("requests").replace(
        freshness.as_conditional_requests(stale)
    )
    return requests.select(*stale.columns)


def revalidate_pages(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    **settings,
) -> DataFrame:
    """Revalidate the log's stale pages with conditional GETs and update the ``copies`` table.

    The table caches each page with its payload and validators. A 304 keeps the payload and
    refreshes its timestamp, a 200 replaces it, and a 404 or 410 deletes it. The latest log
    timestamp is used as the current time. Reruns first ingest any new downloads from the log.
    """
    web = web or ConditionalRecordedClient(read_input(spark, inputs, "replies"))
    workspace = Workspace(spark, inputs, output, web, settings)
    log = workspace.read("raw_responses")
    cache_table = workspace.table("copies")
    if cache_table.exists():
        entries = materialize(revalidation.build_entries_from_log(log))
        cache_table.upsert(
            cache_table.missing(entries, ["url", "response_id"]), ["url"]
        )
    else:
        entries = cache_table.replace(revalidation.build_entries_from_log(log))

    now = log.agg(F.max("fetched_at")).scalar()
    client = workspace.web(follow_redirects=False)
    reports = []
    for batch in iter_commit_batches(
        revalidation.get_expired_entries(entries, now), client, "url"
    ):
        results = materialize(revalidation.revalidate(batch, client, now))
        revalidation.merge_revalidation_results(cache_table, entries, results)
        reports.append(results.drop("content"))
    return reduce(DataFrame.union, reports)


def notify_field_changes(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    web: BatchHttpClient | None = None,
    endpoint: str = "https://hooks.tavrilo.example/v1/bulk",
    **settings,
) -> DataFrame:
    """Poll the stored JSON objects and POST each object's changed fields to a webhook.

    Writes ``changes`` and notification ``receipts``; poll results that cannot be compared go to
    ``quarantine``. Reruns send notifications that are not yet accepted or contain different changes.
    """
    workspace = Workspace(spark, inputs, output, web, settings)
    client = workspace.web().using(follow_redirects=False)
    objects = field_changes.get_latest_json_objects(workspace.read("raw_responses"))
    poll_results = materialize(field_changes.poll_changes(objects, client))
    workspace.table("quarantine").replace(
        poll_results.filter("reason IS NOT NULL").drop("changes")
    )
    changed_fields = poll_results.select("url", F.inline("changes")).drop("identity")
    changes = workspace.table("changes").replace(changed_fields)

    notifications = field_changes.build_change_notifications(poll_results, endpoint)
    receipts = deliver(
        notifications,
        client,
        workspace.table("receipts"),
        "notice_id",
        until_accepted=True,
    )
    current_receipts = receipts.join(notifications, "notice_id", "left_semi")
    return changes.join(
        current_receipts.selectExpr("changed_url AS url", "status AS notice_status"),
        "url",
    )


def content_versions(
    spark: SparkSession, inputs: str, output: str | None = None
) -> DataFrame:
    """Write each URL's content history to ``versions``, with validity periods and payloads."""
    workspace = Workspace(spark, inputs, output)
    history = freshness.build_version_history(workspace.read("raw_responses"))
    return workspace.table("versions").replace(history).drop("payload", "oversized")
