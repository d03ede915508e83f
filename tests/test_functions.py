"""Tests for column expressions, using fixed examples and pure-Python reference implementations."""

import gzip
from datetime import datetime
from itertools import product
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from fetchframe.functions import bodies, cookies, headers, json, times, urls
from fetchframe.functions.multipart import upload_parts
from fetchframe.functions.text import join_bytes
from fetchframe.operators.requests import address, as_upload_requests, prepare
from fetchframe.schemas import NAME_VALUE_PAIRS_TYPE
from tests.brute_force import basics as b


@pytest.fixture
def evaluate(spark):
    """Provide a function that evaluates an expression with the given inputs as column ``x``."""

    def evaluate_expression(expression, inputs, data_type="string"):
        df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_resolve_url_matches_rfc_3986_examples(evaluate):
    examples = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "../..": "http://a/",
        "../../../g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "http:g": "http:g",
    }
    resolved = evaluate(urls.resolve_url(F.lit("http://a/b/c/d;p?q"), "x"), examples)
    assert resolved == list(examples.values())


def test_short_references_resolve_per_rfc_3986(evaluate):
    targets = set(
        map("".join, product(["", "/", ".", "..", "a", ":", "?", "\n"], repeat=4))
    )
    cases = list(
        product(
            ["http://h", "http://h/a/../b?q#f", "x:a/b", "://", ""], sorted(targets)
        )
    )
    resolved = evaluate(
        urls.resolve_url("x.base", "x.to"), cases, "struct<base:string,to:string>"
    )
    assert resolved == [b.resolve_url(*case) for case in cases]


def test_percent_encoding_matches_standard_library(evaluate):
    texts = [*map(chr, range(300)), "%7E~+ *", "🛰"]
    assert evaluate(urls.percent_encode("x"), texts) == [
        quote(text, safe="") for text in texts
    ]


@pytest.mark.parametrize(
    "params",
    [
        "named_struct('a', 'b c', 'n', NULL, 'k', 2)",
        "map('a', 'b c', 'n', NULL, 'k', '2')",
        "array(struct('a', 'b c'), NULL, struct('k', '2'))",
    ],
)
def test_params_accept_struct_map_or_pairs(spark, params):
    requests_df = spark.sql(f"SELECT 'http://h/p?x=1' AS url, {params} AS params")
    assert address(requests_df).first().full_url == "http://h/p?x=1&a=b%20c&k=2"


def test_unsupported_headers_type_is_rejected(spark):
    with pytest.raises(TypeError, match="headers must be a struct"):
        prepare(
            spark.sql("SELECT 'http://h' AS url, 'Accept: */*' AS headers"), "agent"
        )


def test_upload_files_accept_string_content_and_case_insensitive_field_names(spark):
    uploads_df = spark.sql(
        "SELECT array(named_struct('NAME', 'f', 'Content', 'é')) AS files"
    )
    parts = uploads_df.select(upload_parts(uploads_df)).first()[0]
    assert parts == [("file", "f", None, None, b"\xc3\xa9")]


def test_header_names_are_title_cased_in_ascii_only(evaluate):
    cases = {"x-XSS-mode": "X-Xss-Mode", "ETag": "Etag", "x_a-b": "X_a-B", "é-É": "é-É"}
    assert evaluate(headers.normalize_header_name("x"), cases) == list(cases.values())


def test_header_map_name_normalization_matches_reference(evaluate):
    names = sorted(
        set(map("".join, product(["", "a", "Z", "-", "_", "1", " ", ":"], repeat=3)))
    )
    header_maps = evaluate(
        headers.header_map("x"),
        [[("b", "0"), (name, "1")] for name in names],
        NAME_VALUE_PAIRS_TYPE,
    )
    assert header_maps == [
        {"B": "0", b.normalize_header_name(name): "1"} for name in names
    ]


def test_parse_cookie_handles_edge_cases(evaluate):
    def make_cookie(name, value, **overrides):
        defaults = dict.fromkeys(["expires", "max_age", "path", "domain", "samesite"])
        return (
            defaults
            | {"name": name, "value": value, "secure": False, "httponly": False}
            | overrides
        )

    cases = {
        "t=a=b==; Max-Age=12abc": make_cookie("t", "a=b==", max_age=12),
        "a=1; max-age=5; Max-Age=x; Max-Age=99999999999": make_cookie(
            "a", "1", max_age=5
        ),
        "a=1; Path=/x; Path=": make_cookie("a", "1"),
        'a="q"; Secure=false; DOMAIN=.X': make_cookie(
            "a", '"q"', secure=True, domain=".X"
        ),
        "; k = v ;;": make_cookie("k", "v"),
        "httponly": make_cookie("httponly", ""),
        "": make_cookie("", ""),
    }
    parsed = evaluate(cookies.parse_cookie("x"), cases)
    assert [cookie.asDict() for cookie in parsed] == list(cases.values())


def read_json(spark, documents, **fields):
    parsed_df = json.with_json(
        spark.createDataFrame([(x,) for x in documents], "x string"), "x", **fields
    )
    return parsed_df.select("is_json", *fields).collect()


def test_json_parsing_enforces_strict_syntax_and_types(spark):
    documents = ['{"a":1}', '{"a":0,"a":1}']
    documents += ['{"a":1} x', '{"a":1},2', "{'a':1}", '{"a":"1"}', '{"a":1.0}']
    rows = read_json(spark, documents, a=json.json_integer("$.a"))
    assert [row.a for row in rows] == [1, 1] + [None] * 5


def test_json_exceeding_spark_parser_limits_parses_consistently(spark):
    values = ["1", "-0", "2.5", "1e2", str(2**63), "true", "null", r'"é\ud800\"["']
    values += [
        '{"b":[],"c":1}',
        '[{"b":"x"},null,7]',
        "01",
        "NaN",
        "[1,]",
        '"\t"',
        "[}",
        '"open',
    ]
    fields = {
        "string": json.json_string("$.a"),
        "integer": json.json_integer("$.a"),
        "number": json.json_number("$.a"),
        "boolean": json.json_boolean("$.a"),
        "nested": json.json_string("$.a[0].b"),
        "length": json.json_length("$.a"),
        "types": json.json_field_types("$.a"),
        "items": json.json_items(
            "$.a", b=json.json_string("$.b"), text=json.json_text("$")
        ),
    }
    fillers = ["0", "9" * 5000, "[" * 100_000 + "]" * 100_000]
    documents = [
        f'{{"filler":{filler},"a":{value}}}' for filler in fillers for value in values
    ]
    malformed_nested_json = "[" * 3000 + "," + "]" * 3000
    *rows, malformed_row = read_json(
        spark, [*documents, malformed_nested_json], **fields
    )
    assert rows == rows[: len(values)] * len(fillers) and not malformed_row.is_json


def test_large_payloads_are_split_across_udf_output_batches(evaluate):
    inputs = [gzip.compress(bytes(20 << 20)), None, b"plain"] * 12
    sizes = evaluate(F.octet_length(bodies.payload("x")), inputs, "binary")
    assert sizes == [20 << 20, 0, 5] * 12


def test_memoized_expression_can_be_reused_in_one_plan(spark):
    double_gzip_df = spark.createDataFrame(
        [(gzip.compress(gzip.compress(b"a")),)], "x binary"
    )
    single_gzip_df = double_gzip_df.withColumn("x", bodies.payload("x"))
    assert single_gzip_df.withColumn("x", bodies.payload("x")).first().x == b"a"


def test_join_bytes_handles_non_utf8_data(evaluate):
    chunks = [bytes(range(256)), b"\xc3", b"", b"\xff"]
    assert evaluate(join_bytes("x"), [chunks], "array<binary>") == [b"".join(chunks)]


def test_time_buckets_have_equal_width_before_and_after_epoch(evaluate):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(1970, 1, 1, 0, 0, 1),
    ]
    assert evaluate(times.time_bucket("x", 1_000_000), timestamps, "timestamp_ntz") == [
        -1,
        1,
    ]


def test_request_building_and_header_parsing_avoid_python_udfs_and_shuffles(
    spark, odd, capsys
):
    uploads_df = spark.read.parquet(f"{odd.folder}/uploads.parquet")
    prepare(as_upload_requests(uploads_df), "agent").explain()
    header_parsers = (
        headers.header_map,
        headers.declared_length,
        cookies.response_cookies,
    )
    responses_df = spark.read.parquet(f"{odd.folder}/raw_responses.parquet")
    responses_df.select(*(parser("raw_headers") for parser in header_parsers)).explain()
    plans = capsys.readouterr().out
    assert "Python" not in plans and "Exchange" not in plans
