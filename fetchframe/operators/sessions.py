"""Send requests in order per caller and origin, applying the cookies set by earlier responses.

In live mode, each session streams through one task, which maintains its cookie jar. Recorded
responses do not depend on the cookies sent, so all requests are joined at once, and each cookie
version is then range-joined to the positions up to its next version. Recorded sessions therefore
need no dedicated task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fetchframe.client.conversations import CookieSession
from fetchframe.functions.columns import int_div
from fetchframe.functions.times import epoch_micros
from fetchframe.functions.urls import url_origin, url_path
from fetchframe.operators.cookies import cookie_expiry, build_matching_cookie_headers
from fetchframe.operators.fetch import exchange, shape
from fetchframe.plans.joins import latest_per_key, lookup
from fetchframe.plans.lineage import materialize
from fetchframe.plans.numbering import explode_range
from fetchframe.plans.ordered import count_before, min_before, with_running_aggregates
from fetchframe.sources.tables import Table
from fetchframe.sources.web import BatchHttpClient

_OWNER_COLUMNS = ["session", "caller", "origin"]
_COOKIE_COLUMNS = ["name", "path", "value", "expires_at"]
_JAR_TYPE = (
    "array<struct<name:string,path:string,value:string,expires_at:timestamp_ntz>>"
)
# Positions per range-join block. A cookie version joins to the requests in every block it spans.
_BLOCK_SIZE = 16


def send_in_sessions(
    requests: DataFrame, web: BatchHttpClient, responses: Table
) -> DataFrame:
    """Send requests not yet in ``responses``, append their typed responses and return all rows.

    Each request has a unique ``request_id``, ``queued_at``, ``caller``, ``verb`` and a valid
    ``full_url``. Requests with the same caller and ``origin`` form a ``session``; a request without
    a caller gets its own. ``position`` is 1-based, follows queue order and continues from the
    session's stored responses.

    Each request is sent after the previous one completes, regardless of its outcome.
    ``cookie_header`` lists the ``n_cookies`` that apply at that point and, if not null, overrides
    the request's own Cookie header. Redirects are not followed.
    """
    web = web.using(follow_redirects=False)
    origin = url_origin("full_url")
    anonymous_id = F.when(F.col("caller").isNull(), F.col("request_id"))
    session = F.to_json(F.array("caller", origin, anonymous_id.cast("string")))
    pending = responses.missing(requests, "request_id")
    for batch in _iter_chronological_batches(
        pending.withColumns({"origin": origin, "session": session}), web
    ):
        history = (
            responses.read(batch.select("session")) if responses.exists() else None
        )
        numbered = materialize(
            batch.join(_assign_session_positions(batch, history), "request_id")
        )
        send = _send_live if web.is_live else _send_recorded
        results = send(
            numbered, None if history is None else get_session_cookies(history), web
        )
        responses.append(results.drop("n_ahead"))
    return responses.read()


def get_session_cookies(responses: DataFrame) -> DataFrame:
    """Return the latest value of each cookie per session, excluding deleted cookies."""
    keys = [*_OWNER_COLUMNS, "name", "path"]
    order_by = ["set_by", "cookie_no"]
    return _drop_deleted_cookies(
        latest_per_key(_extract_cookie_versions(responses), keys, order_by)
    ).drop("cookie_no")


def _iter_chronological_batches(
    requests: DataFrame, web: BatchHttpClient
) -> Iterator[DataFrame]:
    """Yield requests oldest first in batches of about ``commit_rows``, or one batch if not live."""
    staged = materialize(requests)
    queued_micros = epoch_micros("queued_at")
    commit_rows = web.options(requests.sparkSession).commit_rows
    n_batches = math.ceil(staged.count() / commit_rows) if web.is_live else 1
    if n_batches <= 1:
        yield staged
        return
    quantiles = [index / n_batches for index in range(1, n_batches)]
    bounds = sorted(
        set(staged.agg(F.percentile_approx(queued_micros, quantiles)).first()[0])
    )
    for low, high in pairwise([-(2**62), *bounds, 2**62]):
        yield staged.filter((queued_micros > low) & (queued_micros <= high))


def _assign_session_positions(
    requests: DataFrame, history: DataFrame | None
) -> DataFrame:
    order_by = ["queued_at", "request_id"]
    positions = requests.select("session", *order_by)
    positions = with_running_aggregates(
        positions, ["session"], order_by, {"n_ahead": count_before()}
    )
    position = F.col("n_ahead") + 1
    if history is not None:
        max_positions = history.groupBy("session").agg(
            F.max("position").alias("n_stored")
        )
        positions = lookup(positions, max_positions, "session")
        position = position + F.zeroifnull("n_stored")
    return positions.select("request_id", "n_ahead", position.alias("position"))


def _send_live(
    requests: DataFrame, jars: DataFrame | None, web: BatchHttpClient
) -> DataFrame:
    """Send live requests, attaching each session's stored cookie jar to its first request."""
    if jars is None:
        requests = requests.withColumn("jar", F.lit(None).cast(_JAR_TYPE))
    else:
        session_jars = jars.groupBy("session").agg(
            F.collect_list(F.struct(*_COOKIE_COLUMNS)).alias("jar")
        )
        requests = lookup(
            requests,
            session_jars.withColumn("n_ahead", F.lit(0)),
            ["session", "n_ahead"],
        )
    send = partial(
        web.converse,
        key="session",
        new_conversation=CookieSession,
        seen=["queued_at", "jar"],
        added=["n_cookies int", "cookie_header string"],
    )
    return shape(exchange(requests, web, send).drop("jar"))


def _send_recorded(
    requests: DataFrame, jars: DataFrame | None, web: BatchHttpClient
) -> DataFrame:
    responses = materialize(shape(exchange(requests, web)))
    versions = _extract_cookie_versions(responses)
    if jars is not None:
        versions = versions.unionByName(jars, allowMissingColumns=True)
    newest_first = [F.desc("set_by"), F.desc("cookie_no")]
    aggregates = {"replaced_by": min_before("set_by")}
    versions = with_running_aggregates(
        versions, ["session", "name", "path"], newest_first, aggregates
    )

    session_bounds = responses.groupBy("session").agg(
        F.min("position"), F.max("position")
    )
    valid_from = F.greatest(F.col("set_by") + 1, "opening")
    valid_to = F.coalesce("replaced_by", "closing")
    active_versions = lookup(
        _drop_deleted_cookies(versions),
        session_bounds.toDF("session", "opening", "closing"),
        "session",
    )
    first_block = int_div(valid_from, _BLOCK_SIZE)
    last_block = int_div(valid_to, _BLOCK_SIZE)
    cookie_blocks = explode_range(
        active_versions.filter(valid_from <= valid_to), "step", last_block - first_block
    ).select(
        "session",
        (first_block + F.col("step")).alias("block"),
        valid_from.alias("first"),
        valid_to.alias("last"),
        *_COOKIE_COLUMNS,
    )
    request_blocks = responses.select(
        "request_id",
        "queued_at",
        "session",
        "position",
        int_div("position", _BLOCK_SIZE).alias("block"),
        url_path("full_url").alias("request_path"),
    )
    is_current = F.col("position").between(F.col("first"), F.col("last"))
    headers = build_matching_cookie_headers(
        request_blocks, materialize(cookie_blocks), ["session", "block"], is_current
    )
    return responses.join(headers, "request_id")


def _extract_cookie_versions(responses: DataFrame) -> DataFrame:
    """Return one row per cookie set by a response, with that response's position as ``set_by``."""
    cookies = responses.select(
        *_OWNER_COLUMNS, "position", "queued_at", F.posexplode("cookies")
    )
    return (
        cookies.select("*", "col.*")
        .filter(F.col("name") != "")
        .fillna("/", ["path"])
        .withColumn("expires_at", cookie_expiry("queued_at"))
        .select(*_OWNER_COLUMNS, *_COOKIE_COLUMNS, "queued_at", "position", "pos")
        .withColumnsRenamed(
            {"queued_at": "set_at", "position": "set_by", "pos": "cookie_no"}
        )
    )


def _drop_deleted_cookies(cookies: DataFrame) -> DataFrame:
    return cookies.filter("expires_at IS NULL OR expires_at > set_at")
