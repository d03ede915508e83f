"""Tests for the per-row HTTP functions in SQL and the Column API."""

import json
from email import message_from_bytes
from itertools import count

import pytest
from pyspark.sql import functions as F

import fetchframe as ff
from fetchframe.client.calls import REQUEST_BUILDERS, to_response_row
from fetchframe.client.messages import Reply
from fetchframe.client.sockets import SocketConnection
from fetchframe.functions import calls
from fetchframe.jobs import calls as call_jobs
from fetchframe.operators.fetch import shape
from fetchframe.operators.requests import prepare
from fetchframe.sources.inputs import read_input
from tests.brute_force import basics as b
from tests.brute_force.sending import resolve_proxy_route
from tests.checking import check_job
from tests.conftest import settings
from tests.fakes import ECHO_URL, FakeServers
from tests.odd_tables import HOT_ORIGIN

RESPONSE_FIELDS = [
    "status",
    "content_type",
    "content_length",
    "headers",
    "cookies",
    "body",
]


@pytest.fixture
def sql(spark, servers):
    session = spark.newSession()
    ff.register(session, servers.connect)
    return session.sql


def get_echoed_request(sql, call):
    """Return the echoed request, asserting that the scalar and table-valued calls match."""
    rows = sql(f"SELECT {call}.body UNION ALL SELECT body FROM {call}").collect()
    scalar_echo, table_echo = (json.loads(row[0]) for row in rows)
    assert scalar_echo == table_echo
    return (
        scalar_echo["verb"],
        scalar_echo["url"],
        dict(scalar_echo["headers"]),
        scalar_echo["body"],
    )


def test_range_helpers(sql):
    row = sql(
        "SELECT byte_range(0, 100), byte_range(5, 0), byte_range(NULL, 1), "
        "byte_range(9223372036854775807, 2), http_range_header(length => 1, offset => 1000), "
        "http_range_header(1, NULL)"
    ).first()
    assert tuple(row) == (
        "bytes=0-99",
        "bytes=5-4",
        None,
        None,
        ("bytes=1000-1000",),
        None,
    )


def test_range_helpers_work_as_request_headers(sql):
    assert (
        get_echoed_request(sql, f"http_get('{ECHO_URL}', http_range_header(3, 2))")[2][
            "Range"
        ]
        == "bytes=3-4"
    )
    lateral_join = f"range(1) t, LATERAL http_get('{ECHO_URL}', map('Range', byte_range(t.id, 2))) r"
    assert b"bytes=0-1" in sql(f"SELECT r.body FROM {lateral_join}").first()[0]


@pytest.mark.parametrize(
    "arguments",
    [
        "named_struct('X-A', 1, 'B', NULL::STRING), named_struct('q', 'a b', 'n', true)",
        "params => array(struct('q', 'a b'), struct('n', 'true')), headers => map('X-A', '1')",
    ],
)
def test_headers_and_params_by_position_or_name(sql, arguments):
    headers = {"X-A": "1", "User-Agent": "bulk-fetch/1"}
    echoed = get_echoed_request(sql, f"http_delete('{ECHO_URL}', {arguments})")
    assert echoed == ("DELETE", ECHO_URL + "?q=a%20b&n=true", headers, "")


@pytest.mark.parametrize(
    ("call", "verb", "content_type", "body"),
    [
        ("http_post(%s)", "POST", "application/octet-stream", ""),
        ("http_put(%s, map('content-type', 'a/b'), body => 'hi')", "PUT", "a/b", "hi"),
        (
            "http_patch(%s, content_type => 'c/d', body => X'FF')",
            "PATCH",
            "c/d",
            "\xff",
        ),
        (
            "http_post_form(%s, named_struct('msg', 'hi there'))",
            "POST",
            "application/x-www-form-urlencoded",
            "msg=hi%20there",
        ),
    ],
)
def test_request_body_and_content_type(sql, call, verb, content_type, body):
    echoed = get_echoed_request(sql, call % f"'{ECHO_URL}'")
    assert echoed == (
        verb,
        ECHO_URL,
        {"Content-Type": content_type, "User-Agent": "bulk-fetch/1"},
        body,
    )


def test_multipart_body_parses_as_mime(sql):
    files = "array(named_struct('NAME', 'f', 'Content', 'text', 'filename', 'a.txt'))"
    _, _, headers, body = get_echoed_request(
        sql, f"http_post_multipart('{ECHO_URL}', {files}, map('k', 1))"
    )
    message = message_from_bytes(
        f"Content-Type: {headers['Content-Type']}\r\n\r\n{body}".encode()
    )
    parts = message.get_payload()
    assert [part.get_param("name", header="Content-Disposition") for part in parts] == [
        "f",
        "k",
    ]
    assert [part.get_filename() for part in parts] == ["a.txt", None]
    assert [part.get_payload() for part in parts] == ["text", "1"]


def test_response_has_expected_fields_and_case_insensitive_headers(sql):
    lookups = "headers['CONTENT-TYPE'], headers['content-type']"
    response_df = sql(f"SELECT *, {lookups} FROM http_head('{ECHO_URL}')")
    row = response_df.first()
    assert response_df.columns[:6] == RESPONSE_FIELDS
    assert row[6:] == ("application/json",) * 2
    assert (row.body, row.cookies[0].name, row.cookies[0].secure) == (b"", "seen", True)


def test_settings_apply_to_the_next_query(sql):
    query = f"SELECT http_get('{HOT_ORIGIN}/hop1').status"
    assert sql(query).first()[0] == 200
    sql("SET spark.fetchframe.follow_redirects = false")
    sql("SET spark.fetchframe.user_agent = 'mine/2'")
    assert sql(query).first()[0] == 302
    assert get_echoed_request(sql, f"http_get('{ECHO_URL}')")[2] == {
        "User-Agent": "mine/2"
    }


def test_errors_fail_query_unless_on_error_is_keep(sql):
    assert sql("SELECT http_get(NULL::STRING)").first()[0] is None
    with pytest.raises(Exception, match="URL has no scheme"):
        sql("SELECT http_get('nowhere')").collect()
    with pytest.raises(Exception, match="must be a struct, a map"):
        sql(f"SELECT http_post('{ECHO_URL}', 'a body in the wrong place')").collect()
    sql("SET spark.fetchframe.on_error = keep")
    assert sql("SELECT http_get('nowhere')").first()[0] is None
    assert sql("SELECT * FROM http_get('http://down.example')").count() == 0


def test_identical_gets_are_deduplicated_unless_cache_is_disabled(sql, servers):
    def count_requests(function_name):
        subquery = f"SELECT {function_name}('{ECHO_URL}') AS r FROM range(0, 5, 1, 1)"
        sql(f"SELECT r.status, r.body FROM ({subquery}) WHERE r.status = 200").collect()
        return len(servers.asked())

    assert (count_requests("http_get"), count_requests("http_post")) == (1, 5)
    sql("SET spark.fetchframe.cache = false")
    assert count_requests("http_get") == 5


def test_column_call_accepts_dicts_and_round_trips_through_parquet(
    spark, servers, tmp_path
):
    response_col = ff.http_get(
        F.lit(ECHO_URL), {"X-A": "b"}, {"n": F.col("id")}, connect=servers.connect
    )
    spark.range(1).select(ff.storable(response_col).alias("r")).write.parquet(
        str(tmp_path / "stored")
    )
    stored_df = spark.read.parquet(str(tmp_path / "stored"))
    assert (
        stored_df.select(ff.header("r.headers", "CONTENT-type")).first()[0]
        == "application/json"
    )
    assert [(r.url, r.headers[0]) for r in servers.asked()] == [
        (ECHO_URL + "?n=0", ["X-A", "b"])
    ]


@pytest.mark.parametrize("name", ["http_put", "http_post_form", "http_post_multipart"])
def test_response_field_can_be_selected_without_alias(spark, servers, name):
    response_col = getattr(ff, name)(F.lit(ECHO_URL), connect=servers.connect)
    assert spark.range(1).select(response_col.status).collect() == [(200,)]


def test_all_apis_send_identical_requests(spark, sql, servers):
    sql("SET TIME ZONE 'Asia/Kathmandu'")
    requests_df = sql(
        f"""SELECT '{ECHO_URL}' AS url, 'POST' AS method, 'text' AS body, map('X-F', 0.1F) AS headers,
        named_struct('f', 0.1F, 'd', 1e7D, 'e', -2.5e-4D, 'n', double('nan'), 'm', 1.50,
            't', TIMESTAMP '2025-03-17 01:02:00', 'l', TIMESTAMP_NTZ '2025-03-17 01:02:03.450',
            'day', DATE '2025-03-17') AS params"""
    )
    requests_df.createTempView("requests")
    arguments = ("url", "headers", "params", "body")
    call = f"http_post({', '.join(f'q.{name}' for name in arguments)})"
    ff.fetch(requests_df, servers.web()).collect()
    requests_df.select(
        ff.http_post(*arguments, of=requests_df, connect=servers.connect)
    ).collect()
    sql(f"SELECT {call} FROM requests q").collect()
    sql(f"SELECT r.* FROM requests q, LATERAL {call} r").collect()
    sent = [(request.url, request.headers, request.body) for request in servers.asked()]
    assert "f=0.1&d=1.0E7" in sent[0][0] and sent == sent[:1] * 4


def test_map_params_preserve_order_or_are_rejected(spark, sql, servers):
    params = "map('z', 1, 'a', 2, 'm', 3, 'b', 4, 'y', 5)"
    expected_url = ECHO_URL + "?z=1&a=2&m=3&b=4&y=5"
    assert (
        get_echoed_request(
            sql, f"http_get('{ECHO_URL}', params => map_entries({params}))"
        )[1]
        == expected_url
    )
    sql(f"SELECT http_get('{ECHO_URL}', params => {params})").collect()
    response_col = ff.http_get(
        F.lit(ECHO_URL), params=F.expr(params), connect=servers.connect
    )
    spark.range(1).select(response_col).collect()
    assert [request.url for request in servers.asked()] == [expected_url] * 4
    with pytest.raises(Exception, match="pass map_entries"):
        sql(f"SELECT * FROM http_get('{ECHO_URL}', params => {params})").collect()


def test_sql_header_lookup_by_column_works_on_live_and_stored_responses(sql, tmp_path):
    source = f"http_get('{ECHO_URL}')"
    path = tmp_path / "stored"
    sql(f"SELECT * FROM {source}").write.parquet(str(path))
    for relation in (source, f"parquet.`{path}`"):
        from_clause = f"{relation}, VALUES ('content-TYPE'), ('missing') AS names(name)"
        rows = sql(
            f"SELECT name, http_header(headers, name) FROM {from_clause}"
        ).collect()
        assert dict(rows) == {"content-TYPE": "application/json", "missing": None}


def test_sql_calls_follow_proxy_rules(spark):
    class ProxyEchoConnection(SocketConnection):
        def send(self, request):
            return Reply(200, (), repr(tuple(request.proxy or ())).encode())

    session = spark.newSession()
    rules_df = session.sql(
        "VALUES ('b', 'http://a/', 'late', NULL), ('a', 'http://a/', 'gate:81', 'key') "
        "AS rules(rule_name, url_prefix, proxy, credential_name)"
    )
    ff.register(session, ProxyEchoConnection, rules_df)
    row = session.sql(
        "SELECT http_get('http://a/x').body, http_get('http://b/').body"
    ).first()
    assert tuple(row) == (b"('gate', 81, 'key')", b"()")


def test_column_call_with_large_bodies_preserves_order_and_reuses_connection(spark):
    class CountingConnection:
        def __init__(self, options):
            self.numbers = count()

        def send(self, request):
            return Reply(next(self.numbers), (("Url", request.url),), bytes(3 << 20))

        def close(self):
            pass

    urls_df = spark.range(0, 20, numPartitions=1).selectExpr(
        "concat('http://h/', id) AS url"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "15"}):
        responses_df = urls_df.withColumn(
            "r", ff.http_get("url", connect=CountingConnection)
        )
        statuses = (
            responses_df.filter("r.headers['url'] = url").select("r.status").collect()
        )
    assert sorted(row.status for row in statuses) == list(range(20))


def test_python_response_rows_match_column_expressions(spark, odd):
    raw_df = read_input(spark, odd.folder, "raw_responses").filter("status IS NOT NULL")
    for row in shape(raw_df).select("response_id", *RESPONSE_FIELDS).collect():
        raw = odd.by_key("raw_responses")[row.response_id]
        reply = Reply(raw.status, b.to_pairs(raw.raw_headers), raw.body or b"")
        assert row[1:] == to_response_row(reply._replace(body=reply.payload()))


def test_python_request_builders_match_column_expressions(spark, odd):
    def assert_requests_match(table_name, to_requests, build_request):
        for row in prepare(
            to_requests(read_input(spark, odd.folder, table_name)), "agent"
        ).collect():
            request = build_request(row.verb, odd.by_key(table_name)[row[0]])
            headers = tuple(
                header
                for header in row.sent_headers
                if header != ("User-Agent", "agent")
            )
            assert (row.verb, row.full_url, headers, row.sent_body) == request[:4]

    def build_plain_request(verb, record):
        body_args = (
            (record.body, record.content_type)
            if verb in ("POST", "PUT", "PATCH")
            else ()
        )
        return REQUEST_BUILDERS[f"http_{verb.lower()}"](
            record.url, record.headers, record.params, *body_args
        )

    build_form = REQUEST_BUILDERS["http_post_form"]
    build_multipart = REQUEST_BUILDERS["http_post_multipart"]
    assert_requests_match("requests", lambda df: df, build_plain_request)
    assert_requests_match(
        "form_posts",
        ff.as_form_requests,
        lambda _, f: build_form(f.url, f.params, f.headers),
    )
    assert_requests_match(
        "uploads",
        ff.as_upload_requests,
        lambda _, u: build_multipart(u.url, u.files, u.fields, u.headers),
    )


def test_joined_recording_replays_only_for_matching_request(spark, odd, as_if_large):
    web = ff.RecordedWeb(read_input(spark, odd.folder, "replies"))
    urls_df = ff.with_recorded(
        read_input(spark, odd.folder, "requests").select("url"), web
    )
    get_status, head_status = (
        http_fn("url", recorded="recorded").status
        for http_fn in (ff.http_get, ff.http_head)
    )
    with settings(spark, {"spark.fetchframe.on_error": "keep"}):
        rows = urls_df.select("url", get_status, head_status).collect()
    assert all(row[1:] == (odd.send(row.url, follow=True).status, None) for row in rows)


def test_column_call_accepts_structs_and_arrays_without_explicit_schema(spark, servers):
    array_params = F.expr(
        "array(struct('b', '1'), struct('a', NULL), NULL, struct('a', 'é \"'))"
    )
    struct_params = F.expr(
        "named_struct('z', 1.50, 'y', NULL::INT, 'x', true, 'w', 1e7D)"
    )
    headers = ff.range_header("id", F.lit(5))
    for params in (array_params, struct_params):
        response_col = ff.http_get(
            F.lit(ECHO_URL), headers, params, connect=servers.connect
        )
        spark.range(3, 4).select(response_col).collect()
    expected_urls = [
        ECHO_URL + "?b=1&a=%C3%A9%20%22",
        ECHO_URL + "?z=1.50&x=true&w=1.0E7",
    ]
    assert [(r.url, r.headers[0]) for r in servers.asked()] == [
        (url, ["Range", "bytes=3-7"]) for url in expected_urls
    ]


def test_fetched_headers_stay_case_insensitive_after_parquet_round_trip(
    spark, servers, tmp_path
):
    session = spark.newSession()
    responses_df = ff.fetch(session.sql(f"SELECT '{ECHO_URL}' AS url"), servers.web())
    responses_df.write.parquet(str(tmp_path / "stored"))
    for df in (responses_df, session.read.parquet(str(tmp_path / "stored"))):
        assert (
            df.select(F.col("headers")["content-TYPE"]).first()[0] == "application/json"
        )


@pytest.mark.parametrize(
    "max_rules", [10_000, 2], ids=["rules_with_the_call", "joined_rules"]
)
def test_content_drift_sends_two_proxied_requests_per_page(
    spark, odd, servers, output, monkeypatch, max_rules
):
    for module in (calls, call_jobs):
        monkeypatch.setattr(module, "MAX_PROXY_RULES", max_rules)
    job_kwargs = {"output": output.path, "connect": servers.connect, "cache": False}
    rows = check_job(spark, "measure_content_drift", odd, **job_kwargs)
    sent_requests = servers.asked()

    range_requests = [request for request in sent_requests if request.partial_only]
    assert len(range_requests) == len(rows) and all(
        request.headers[0][0] == "Range" for request in range_requests
    )
    actual_routes = {(request.url, *request.proxy) for request in sent_requests}
    expected_routes = {
        (row.page_url, *resolve_proxy_route(odd, row.page_url)[1:]) for row in rows
    }
    assert {route for route in expected_routes if route[2] is not None} <= actual_routes
    for row in output("verdicts").collect():
        digests = (
            (row.old_md5, row.live_md5) if row.verdict == "drifted" else (None, None)
        )
        assert (b.md5(row.old_body), b.md5(row.live_body)) == digests


def test_sql_calls_fall_back_to_join_above_proxy_rule_limit(
    spark, odd, servers, monkeypatch
):
    for module in (calls, call_jobs):
        monkeypatch.setattr(module, "MAX_PROXY_RULES", 2)
    check_job(spark, "sql_store_responses", odd, connect=servers.connect)
    assert len({request.proxy[0] for request in servers.asked()}) > 2


def test_table_argument_sends_concurrently_and_preserves_passthrough_columns(
    spark, tmp_path
):
    servers = FakeServers(tmp_path / "asked", delay=0.02)
    session = spark.newSession()
    ff.register(session, servers.connect)
    select_clause = f"SELECT id, nullif('{ECHO_URL}' || id, '{ECHO_URL}7') AS url, string(id) AS body"
    responses_df = session.sql(
        f"SELECT * FROM http_put(TABLE({select_clause} FROM range(0, 1100, 1, 1)))"
    )
    assert responses_df.columns == ["id", "url", *RESPONSE_FIELDS]
    echoed_bodies = [
        (row.id, json.loads(row.body)["body"]) for row in responses_df.collect()
    ]
    assert echoed_bodies == [(n, str(n)) for n in range(1100) if n != 7]
    starts, ends = zip(*sorted(request.span for request in servers.asked()))
    assert len(starts) == 1099 and any(
        start < end for start, end in zip(starts[5:], ends)
    )
