"""Jobs that send queued requests, forms and uploads using the per-row HTTP functions.

They take ``connect`` where other jobs take ``web``. By default, responses are replayed from the
recording in the inputs, which Spark joins to the request rows as the column ``recorded``. Pass
``SocketConnection`` to call real servers; that column is then null.
"""

from __future__ import annotations

from functools import reduce
from string import whitespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchframe.client.caller import ConnectionFactory
from fetchframe.client.sockets import SocketConnection
from fetchframe.functions.calls import (
    MAX_PROXY_RULES,
    http_delete,
    http_get,
    http_head,
    http_patch,
    http_post,
    http_post_form,
    http_post_multipart,
    http_put,
)
from fetchframe.functions.ranges import range_header
from fetchframe.functions.urls import is_valid_url
from fetchframe.jobs.workspace import EGRESS_PROXY, Workspace, get_queued_requests
from fetchframe.operators.archives import (
    captured_content_type,
    is_valid_range,
    split_captures,
)
from fetchframe.operators.fetch import (
    response_header_summary,
    size_and_md5,
    with_recorded,
)
from fetchframe.operators.proxies import PROXY_COLUMNS, assign_proxies
from fetchframe.options import SETTING_PREFIX, FetchOptions, get_session_settings
from fetchframe.plans.joins import latest_per_key
from fetchframe.plans.lineage import materialize
from fetchframe.protocol import GONE_STATUSES, READ_VERBS
from fetchframe.sources.exports import replacing
from fetchframe.sources.inputs import read_input
from fetchframe.sources.recorded import RecordedWeb
from fetchframe.sources.recorded_archives import RecordedArchives
from fetchframe.sql import register

_RESPONSE_PER_ROW = """
WITH calls (source, id, call_kind, response) AS (
    SELECT 'requests', request_id, verb,
        http_get(url, headers, params, recorded => recorded)
    FROM requests WHERE verb = 'GET'
    UNION ALL
    SELECT 'requests', request_id, verb,
        http_head(url, params => params, headers => headers, recorded => recorded)
    FROM requests WHERE verb = 'HEAD'
    UNION ALL
    SELECT 'requests', request_id, verb,
        http_delete(url, headers, params => params, recorded => recorded)
    FROM requests WHERE verb = 'DELETE'
    UNION ALL
    SELECT 'requests', request_id, verb,
        http_post(url, headers, params, body, content_type, recorded => recorded)
    FROM requests WHERE verb = 'POST'
    UNION ALL
    SELECT 'requests', request_id, verb,
        http_put(url, headers, params, body, content_type, recorded => recorded)
    FROM requests WHERE verb = 'PUT'
    UNION ALL
    SELECT 'requests', request_id, verb,
        http_patch(url, headers, params, body, content_type, recorded => recorded)
    FROM requests WHERE verb = 'PATCH'
    UNION ALL
    SELECT 'form_posts', post_id, 'FORM',
        http_post_form(url, params, headers, recorded => recorded)
    FROM form_posts
    UNION ALL
    SELECT 'uploads', upload_id, 'MULTIPART',
        http_post_multipart(url, files, headers => headers, fields => fields, recorded => recorded)
    FROM uploads
)
SELECT source, id, call_kind,
    response.status,
    response.content_length,
    response.headers['DaTe'] AS served_at,
    array_size(response.cookies) AS n_cookies,
    md5(response.body) AS body_md5
FROM calls
"""

_RESPONSES_PER_STATUS = """
WITH responses AS (
    SELECT q.verb AS call_kind, r.* FROM (SELECT * FROM requests WHERE verb = 'GET') q,
        LATERAL http_get(q.url, q.headers, q.params, recorded => q.recorded) r
    UNION ALL
    SELECT q.verb, r.* FROM (SELECT * FROM requests WHERE verb = 'HEAD') q,
        LATERAL http_head(q.url, params => q.params, headers => q.headers, recorded => q.recorded) r
    UNION ALL
    SELECT q.verb, r.* FROM (SELECT * FROM requests WHERE verb = 'DELETE') q,
        LATERAL http_delete(q.url, q.headers, q.params, recorded => q.recorded) r
    UNION ALL
    SELECT q.verb, r.* FROM (SELECT * FROM requests WHERE verb = 'POST') q,
        LATERAL http_post(q.url, q.headers, q.params, q.body, q.content_type,
            recorded => q.recorded) r
    UNION ALL
    SELECT q.verb, r.* FROM (SELECT * FROM requests WHERE verb = 'PUT') q,
        LATERAL http_put(q.url, q.headers, q.params, q.body, q.content_type,
            recorded => q.recorded) r
    UNION ALL
    SELECT q.verb, r.* FROM (SELECT * FROM requests WHERE verb = 'PATCH') q,
        LATERAL http_patch(q.url, q.headers, q.params, q.body, q.content_type,
            recorded => q.recorded) r
    UNION ALL
    SELECT 'FORM', r.* FROM form_posts f,
        LATERAL http_post_form(f.url, headers => f.headers, params => f.params,
            recorded => f.recorded) r
    UNION ALL
    SELECT 'MULTIPART', r.* FROM uploads u,
        LATERAL http_post_multipart(u.url, u.files, u.fields, u.headers, recorded => u.recorded) r
)
SELECT call_kind, status,
    count(*) AS n_responses,
    count(content_type) AS n_with_type,
    count(content_length) AS n_with_length,
    count(headers['location']) AS n_with_location,
    sum(size(cookies)) AS n_cookies,
    sum(octet_length(body)) AS body_bytes
FROM responses
GROUP BY call_kind, status
"""

_STORE_RESPONSES = """
INSERT OVERWRITE DIRECTORY :new_folder USING parquet
SELECT request_id, verb, full_url,
    response.status,
    response.content_type,
    response.content_length,
    cast(response.headers AS MAP<STRING, STRING>) AS headers,
    response.cookies,
    response.body
FROM (
    SELECT *, http_get(url, headers, params, proxy => proxy, recorded => recorded) AS response
    FROM requests WHERE verb = 'GET'
    UNION ALL
    SELECT *, http_head(url, headers, params, proxy => proxy, recorded => recorded)
    FROM requests WHERE verb = 'HEAD'
)
"""

_CREATE_RESPONSES_VIEW = (
    "CREATE TEMPORARY VIEW responses USING parquet OPTIONS (path :folder)"
)

_DESCRIBE_RESPONSES = r"""
WITH answered AS (
    SELECT *, http_header(headers, 'access-control-expose-headers') AS exposed
    FROM responses WHERE status IS NOT NULL
),
named AS (
    SELECT *, btrim(substring_index(exposed, ',', 1), :whitespace) AS exposed_name FROM answered
)
SELECT request_id, status, content_type, content_length,
    md5(body) AS body_md5,
    concat_ws('\n', transform(sort_array(map_entries(headers)), h -> h.key || ': ' || h.value))
        AS header_text,
    concat_ws('; ', transform(cookies, c -> c.name || '=' || c.value)) AS cookie_text,
    exposed_name,
    http_header(headers, exposed_name) AS exposed_value
FROM named
"""


def sql_scalar_calls(
    spark: SparkSession,
    inputs: str,
    connect: ConnectionFactory | None = None,
    **settings,
) -> DataFrame:
    """Send every request type with SQL scalar functions, and summarize each row's response."""
    session = _create_session_with_views(spark, inputs, connect, {}, settings)
    register(session, connect or SocketConnection)
    return materialize(session.sql(_RESPONSE_PER_ROW), read_with=spark)


def sql_table_calls(
    spark: SparkSession,
    inputs: str,
    connect: ConnectionFactory | None = None,
    **settings,
) -> DataFrame:
    """Send every request type with lateral table functions, and count the responses by status.

    Redirects are not followed.
    """
    session = _create_session_with_views(
        spark, inputs, connect, {"follow_redirects": False}, settings
    )
    register(session, connect or SocketConnection)
    return materialize(session.sql(_RESPONSES_PER_STATUS), read_with=spark)


def column_calls(
    spark: SparkSession,
    inputs: str,
    connect: ConnectionFactory | None = None,
    **settings,
) -> DataFrame:
    """Send every request type with column expressions, and summarize each row's response."""
    session = _create_session_with_views(spark, inputs, connect, {}, settings)
    requests, forms, uploads = map(session.table, ("requests", "form_posts", "uploads"))
    request_columns = ("url", "headers", "params")
    body_columns = ("body", "content_type")
    call_kwargs = {"recorded": "recorded"} if connect is None else {"connect": connect}
    calls_by_verb = {
        "GET": http_get(*request_columns, **call_kwargs),
        "HEAD": http_head(*request_columns, **call_kwargs),
        "DELETE": http_delete(*request_columns, **call_kwargs),
        "POST": http_post(*request_columns, *body_columns, **call_kwargs),
        "PUT": http_put(*request_columns, *body_columns, **call_kwargs),
        "PATCH": http_patch(*request_columns, *body_columns, **call_kwargs),
    }
    form_call = http_post_form("url", "params", "headers", **call_kwargs)
    upload_call = http_post_multipart(
        "url", "files", "fields", "headers", **call_kwargs
    )

    response_dfs = [
        requests.filter(F.col("verb") == verb).select("verb", "request_id", call)
        for verb, call in calls_by_verb.items()
    ]
    response_dfs.append(forms.select(F.lit("FORM"), "post_id", form_call))
    response_dfs.append(uploads.select(F.lit("MULTIPART"), "upload_id", upload_call))
    responses = reduce(DataFrame.union, response_dfs).toDF(
        "call_kind", "id", "response"
    )
    report = responses.select("*", "response.*").select(
        "call_kind", "id", *response_header_summary(), *size_and_md5("body")
    )
    return materialize(report, read_with=spark)


def sql_store_responses(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    connect: ConnectionFactory | None = None,
    egress: str = EGRESS_PROXY,
    **settings,
) -> DataFrame:
    """Use SQL to send read requests through their proxies, then store and query the responses.

    ``responses`` is plain Parquet with one row per call; its status is null if the call failed. The
    report covers that table's rows with a status, so reading it sends no requests. Requests with no
    proxy assigned by a rule use the ``proxy`` setting, falling back to ``egress``.
    """
    session = _clone_session(spark, {"proxy": egress}, settings)
    read_requests = get_queued_requests(
        read_input(session, inputs, "requests"), READ_VERBS, valid=True
    )
    read_requests, rules = _with_proxy(read_requests, "proxy", "full_url", inputs)
    _create_views(session, inputs, {"requests": read_requests}, connect)
    register(session, connect or SocketConnection, rules)

    responses_dir = f"{Workspace(spark, inputs, output).output}/responses"
    with replacing(session, responses_dir) as staging_dir:
        session.sql(_STORE_RESPONSES, {"new_folder": staging_dir})
    session.sql(_CREATE_RESPONSES_VIEW, {"folder": responses_dir})
    report = session.sql(_DESCRIBE_RESPONSES, {"whitespace": whitespace})
    return materialize(report, read_with=spark)


def measure_content_drift(
    spark: SparkSession,
    inputs: str,
    output: str | None = None,
    connect: ConnectionFactory | None = None,
    egress: str = EGRESS_PROXY,
    **settings,
) -> DataFrame:
    """Compare each page's latest archived capture with the live page, and write ``verdicts``.

    Pages are classified as same, drifted, gone (404 or 410) or unavailable, or as no_baseline if
    the capture is not a 200 response. The table stores both bodies for drifted pages. The two GETs
    are column expressions, each routed through the proxy for its own URL.
    """
    session = _clone_session(spark, {"proxy": egress}, settings)
    index = read_input(session, inputs, "range_index").drop("digest")
    valid_captures = index.filter(is_valid_range() & is_valid_url("page_url"))
    pages = latest_per_key(valid_captures, ["page_url"], ["captured_at", "record_id"])
    pages, _ = _with_proxy(pages, "old_proxy", "url", inputs)
    pages, rules = _with_proxy(pages, "live_proxy", "page_url", inputs)
    range_headers = range_header("byte_offset", "byte_length")
    if connect is None:
        archives = RecordedArchives(read_input(session, inputs, "archives"))
        range_request = {
            "url": F.col("url"),
            "headers": range_headers,
            "partial_only": F.lit(True),
        }
        pages = with_recorded(pages, archives, "old", **range_request)
        replay_client = RecordedWeb(read_input(session, inputs, "replies"))
        pages = with_recorded(pages, replay_client, "live", url=F.col("page_url"))

    def build_call_kwargs(call_name: str) -> dict:
        transport_kwargs = (
            {"recorded": call_name} if connect is None else {"connect": connect}
        )
        return {"proxy_rules": rules, "proxy": f"{call_name}_proxy", **transport_kwargs}

    calls = {
        "old": http_get(
            "url", range_headers, partial_only=True, **build_call_kwargs("old")
        ),
        "live": http_get("page_url", **build_call_kwargs("live")),
    }
    record = F.when(F.col("old.status") == 206, F.col("old.body"))
    responses = split_captures(pages.withColumns(calls).withColumn("record", record))
    verdict = (
        F.when(~F.col("old_status").eqNullSafe(200), "no_baseline")
        .when(F.col("live_status").isin(*GONE_STATUSES), "gone")
        .when(~F.col("live_status").eqNullSafe(200), "unavailable")
        .when(F.col("old_md5") == F.col("live_md5"), "same")
        .otherwise("drifted")
    )
    metadata = {
        "old_status": F.col("http_status"),
        "old_type": captured_content_type(),
        "old_md5": F.md5("body"),
        "live_status": F.col("live.status"),
        "live_type": F.col("live.headers")["content-type"],
        "live_md5": F.md5("live.body"),
    }
    report_columns = ["page_url", "record_id", "proxy_host", *metadata, "verdict"]
    bodies = {"old_body": "body", "live_body": "live.body"}
    drifted_bodies = (
        F.when(verdict == "drifted", F.col(body)).alias(name)
        for name, body in bodies.items()
    )
    verdicts = (
        responses.withColumns(metadata)
        .withColumn("verdict", verdict)
        .select(*report_columns, *drifted_bodies)
    )
    workspace = Workspace(spark, inputs, output)
    Workspace(session, inputs, workspace.output).table("verdicts").replace(verdicts)
    return workspace.table("verdicts").read().select(*report_columns)


def _with_proxy(
    df: DataFrame, name: str, url: str, inputs: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``df`` with each URL's ``proxy_host``, plus the proxy rules if few enough to inline.

    Otherwise return None for the rules; the struct column ``name`` then holds the joined proxy.
    """
    rules = read_input(df.sparkSession, inputs, "proxy_rules")
    can_inline_rules = rules.limit(MAX_PROXY_RULES + 1).count() <= MAX_PROXY_RULES
    requests = df.drop("proxy_host").select(
        F.struct("*").alias("row"), F.col(url).alias("url")
    )
    routed = assign_proxies(
        requests, rules, FetchOptions.from_session(df.sparkSession).proxy
    )
    proxy = F.when(F.lit(not can_inline_rules), F.struct(*PROXY_COLUMNS)).alias(name)
    return routed.select("row.*", "proxy_host", proxy), (
        rules if can_inline_rules else None
    )


def _create_session_with_views(
    spark: SparkSession,
    inputs: str,
    connect: ConnectionFactory | None,
    defaults: dict,
    settings: dict,
) -> SparkSession:
    """Create a session with temp views for the queued requests, forms and uploads."""
    session = _clone_session(spark, defaults, settings)
    views = {
        name: read_input(session, inputs, name) for name in ("form_posts", "uploads")
    }
    views["requests"] = get_queued_requests(read_input(session, inputs, "requests"))
    _create_views(session, inputs, views, connect)
    return session


def _create_views(
    session: SparkSession,
    inputs: str,
    views: dict[str, DataFrame],
    connect: ConnectionFactory | None,
) -> None:
    """Register temp views, adding each row's ``recorded`` exchange (null for live calls)."""
    replay_client = (
        RecordedWeb(read_input(session, inputs, "replies")) if connect is None else None
    )
    for name, df in views.items():
        is_queue = name == "requests"
        if connect is not None:
            df = df.withColumn("recorded", F.lit(None).cast("struct<status:int>"))
        else:
            verb, url = (
                (F.col("verb"), "full_url") if is_queue else (F.lit("POST"), "url")
            )
            df = with_recorded(df, replay_client, verb=verb, full_url=F.col(url))
        # Materialize the queue because it is scanned once per verb.
        (materialize(df) if is_queue else df).createTempView(name)


def _clone_session(spark: SparkSession, defaults: dict, settings: dict) -> SparkSession:
    """Clone the session to isolate a job's views, functions and settings from the caller's."""
    options = FetchOptions(
        **({"on_error": "keep"} | defaults | get_session_settings(spark) | settings)
    )
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key) or key.startswith(SETTING_PREFIX):
            session.conf.set(key, value)
    for name, value in vars(options).items():
        session.conf.set(SETTING_PREFIX + name, str(value))
    return session
