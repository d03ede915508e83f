"""Extractors for redirect and pagination links in HTTP responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fetchframe.client.compression import (
    DECOMPRESSION_ERRORS,
    is_compressed,
    unpacked_pieces,
)
from fetchframe.client.json import select, storable_text, string_value
from fetchframe.client.messages import Reply, resolve_reference
from fetchframe.client.sending import redirect_target
from fetchframe.functions.bodies import body_codec
from fetchframe.functions.headers import last_header, location_url
from fetchframe.functions.json import json_length, json_string, with_body_json
from fetchframe.functions.urls import resolve_url
from fetchframe.plans.lineage import with_column_evaluated_once
from fetchframe.protocol import REDIRECT_STATUSES
from fetchframe.sources.web import LinkExtractor


def _extract_redirect_urls(answers: DataFrame) -> DataFrame:
    redirects = answers.filter(F.col("status").isin(*REDIRECT_STATUSES))
    with_location = redirects.withColumn(
        "location", last_header("raw_headers", "Location")
    )
    target = location_url("url", "status", "location")
    return with_column_evaluated_once(with_location, "next_url", target).filter(
        "next_url IS NOT NULL"
    )


def _extract_next_page_urls(answers: DataFrame) -> DataFrame:
    # An uncompressed body can only contain the "next" key literally or with Unicode escapes.
    may_have_next = (body_codec("body") != "none") | F.contains(
        "body", F.lit(b'"next"')
    )
    pages = with_body_json(
        answers.filter(
            (F.col("status") == 200)
            & (may_have_next | F.contains("body", F.lit(b"\\u00")))
        ),
        "body",
        n_items=json_length("$.items"),
        target=json_string("$.next"),
    )
    pages_with_next = pages.filter("n_items IS NOT NULL AND target != ''")
    return pages_with_next.withColumn("next_url", resolve_url("url", "target"))


def _get_next_page_url(url: str, reply: Reply) -> str | None:
    chunks = unpacked_pieces(reply.body) if is_compressed(reply.body) else [reply.body]
    try:
        members = select(chunks, [["items"], ["next"]]).members
    except DECOMPRESSION_ERRORS:
        return None
    types = {key: member.json_type for key, member in members.items()}
    if reply.status != 200 or types != {"items": "array", "next": "string"}:
        return None
    target = string_value(members["next"].source)
    return resolve_reference(url, storable_text(target)) if target else None


# Extracts the resolved Location header from a 301, 302, 303, 307 or 308 response.
REDIRECT = LinkExtractor(_extract_redirect_urls, redirect_target)
# Extracts the resolved ``next`` string from a 200 response whose JSON object has an ``items`` array.
NEXT_PAGE = LinkExtractor(_extract_next_page_urls, _get_next_page_url)
