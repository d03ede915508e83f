"""Base views of the exchange log shared by downstream reports.

The log has one row per exchange: ``response_id``, ``fetched_at``, ``caller``, ``method``, ``url``,
``status``, ``raw_headers``, the raw ``body``, ``elapsed_ms`` and ``error``. Rows can be
redelivered; rows with the same ``response_id`` are duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fetchframe.client.excerpts import only_links
from fetchframe.functions.bodies import condensed_payload
from fetchframe.functions.columns import ColumnOrName
from fetchframe.functions.headers import media_type
from fetchframe.functions.text import bytes_or_empty, decode_utf8
from fetchframe.functions.urls import is_valid_url, url_origin, without_fragment
from fetchframe.plans.copies import deduplicate_by_key
from fetchframe.plans.joins import latest_per_key

LOG_ORDER = ("fetched_at", "response_id")


def deduplicate_exchanges(log: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``response_id`` and ``columns``, deduplicated by ``response_id``.

    The projection runs before deduplication, so headers and bodies are shuffled only if they are
    selected.
    """
    return deduplicate_by_key(log.select("response_id", *columns), "response_id")


def with_origin(log: DataFrame) -> DataFrame:
    """Filter to exchanges with a valid URL and add an ``origin`` column."""
    return log.filter(is_valid_url("url")).withColumn("origin", url_origin("url"))


def fetch_date() -> Column:
    """Return the date of ``fetched_at`` as ``fetch_day``."""
    return F.col("fetched_at").cast("date").alias("fetch_day")


def is_download() -> Column:
    """Return whether an exchange is a full download: a GET with status 200."""
    return (F.col("method") == "GET") & (F.col("status") == 200)


def stored_copies(log: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the latest download per ``url``: ``fetched_at``, ``response_id`` and ``columns``."""
    downloads = log.filter(is_download()).select("url", *LOG_ORDER, *columns)
    return latest_per_key(downloads, ["url"], LOG_ORDER)


def get_stored_html_pages(log: DataFrame) -> DataFrame:
    """Return ``url`` and ``html`` for each URL whose latest download is HTML in valid UTF-8.

    For pages larger than ``max_body_bytes``, ``html`` contains only the links.
    """
    html_body = F.when(media_type("raw_headers") == "text/html", bytes_or_empty("body"))
    return (
        stored_copies(log.filter(is_valid_url("url")), html_body.alias("body"))
        .filter("body IS NOT NULL")
        .select("url", decode_utf8(condensed_payload("body", only_links)).alias("html"))
        .filter("html IS NOT NULL")
    )


def to_recorded_replies(log: DataFrame) -> DataFrame:
    """Build a ``RecordedWeb`` recording from the latest response per valid URL (fragment removed).

    Responses with a full body take precedence over those without (HEAD, 206 or 304), and any
    response takes precedence over an exchange that received none.
    """
    has_full_body = (F.col("method") != "HEAD") & ~F.col("status").isin(206, 304)
    candidates = log.withColumn("url", without_fragment("url")).select(
        "url",
        *LOG_ORDER,
        F.when(F.col("status").isNotNull(), has_full_body).alias("is_whole"),
        "status",
        "raw_headers",
        "body",
        F.col("elapsed_ms").alias("delay_ms"),
    )
    preferred = latest_per_key(
        candidates.filter(is_valid_url("url")), ["url"], ["is_whole", *LOG_ORDER]
    )
    return preferred.drop("is_whole", *LOG_ORDER).withColumn("failed_tries", F.lit(0))
