"""Tests that stored pages are refetched only when needed and only real changes are reported."""

import json
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fetchframe.client.json_fields import parse_object_fields
from tests.brute_force.basics import Tables
from tests.brute_force.log import parse_json_exact
from tests.fakes import ECHO_URL, FakeServers
from tests.odd_tables import write_table

EARLY = datetime(2025, 3, 3)
LATE = datetime(2025, 3, 4)
JSON_VALUES = st.recursive(
    st.sampled_from([None, True, False, 0, 1, 1.0, 10, 1e22, -1])
    | st.text('a"]\\', max_size=2),
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(st.text("a}", max_size=1), inner),
    max_leaves=4,
)


def make_download_row(response_id, host, body, headers=(), fetched_at=EARLY):
    return (
        response_id,
        fetched_at,
        None,
        "GET",
        f"http://{host}",
        200,
        list(headers),
        body,
    )


def make_fake_servers(input_dir, responses):
    write_table(input_dir, "replies", responses)
    write_table(input_dir, "archives", [])
    servers = FakeServers(input_dir / "asked.jsonl", Tables(input_dir))
    servers.asked()
    return servers


def test_revalidation_updates_cached_pages_and_requests_only_stale_ones(
    tmp_path, rerun, output
):
    etag_headers = [("ETag", "1")]
    stale_hosts = ["same", "newer", "gone", "down"]
    log = [
        make_download_row(n, host, b"old", etag_headers)
        for n, host in enumerate(stale_hosts)
    ]
    log.append(
        make_download_row(9, "fresh", b"old", [("Cache-Control", "max-age=9")], LATE)
    )
    responses = [
        ("http://same", 200, etag_headers, b"new"),
        ("http://newer", 200, [("etag", "2")], b"new"),
    ]
    servers = make_fake_servers(tmp_path, [*responses, ("http://gone", 404)])

    for _ in range(2):
        rerun("revalidate_pages", raw_responses=log)
        pages_df = output("copies").select(
            "url", "payload", "if_none_match", "validated_at"
        )
        assert sorted(pages_df.collect()) == [
            ("http://down", b"old", "1", EARLY),
            ("http://fresh", b"old", None, LATE),
            ("http://newer", b"new", "2", LATE),
            ("http://same", b"old", "1", LATE),
        ]
    rerun("revalidate_pages", False, {"web": servers.web()})
    sent = [
        (request.url, dict(request.headers)["If-None-Match"])
        for request in servers.asked()
    ]
    assert sorted(sent) == [(f"http://{host}", "1") for host in sorted(stale_hosts)]


def test_notification_is_resent_only_if_changes_differ(tmp_path, rerun, output):
    log = [
        make_download_row(n, host, b'{"price":1,"tags":[]}')
        for n, host in enumerate("abcd")
    ]

    def poll_and_notify(response_body):
        bodies = {"a": response_body, "b": b'{"tags": [], "price": 1.0}', "c": b"[]"}
        servers = make_fake_servers(
            tmp_path, [(f"http://{n}", 200, [], v) for n, v in bodies.items()]
        )
        options = {"web": servers.web(), "endpoint": ECHO_URL}
        rows = rerun("notify_field_changes", False, options, raw_responses=log)
        assert [(row.url, row.notice_status) for row in rows] == [("http://a", 200)]
        return [
            json.loads(request.body)
            for request in servers.asked()
            if request.verb == "POST"
        ]

    change = {"field": "price", "change": "changed", "old_value": "1", "new_value": "2"}
    assert poll_and_notify(b'{"price":2,"tags":[]}') == [
        {"url": "http://a", "changes": [change]}
    ]
    assert poll_and_notify(b'{"tags":[ ],"price":20e-1}') == []
    assert len(poll_and_notify(b'{"price":null,"tags":[]}')) == 1
    reasons = {"http://c": "not an object", "http://d": "could not connect"}
    assert dict(output("quarantine").collect()) == reasons


def has_same_digest(left_json, right_json):
    left, right = (
        parse_object_fields(f'{{"k": {text} }}')["k"]
        for text in (left_json, right_json)
    )
    assert (left.text, right.text) == (left_json, right_json)
    return left.digest == right.digest


@given(JSON_VALUES, JSON_VALUES)
def test_digests_match_iff_parsed_values_are_equal(left, right):
    texts = json.dumps(left), json.dumps(right)
    assert has_same_digest(*texts) == (
        parse_json_exact(texts[0]) == parse_json_exact(texts[1])
    )
    assert has_same_digest(texts[0], json.dumps(left, indent=1, sort_keys=True))


@pytest.mark.parametrize(
    "one, other, equal",
    [
        ("-0.0", "0e5", True),
        ("0.00120", "12E-4", True),
        ('"\\u00e9\\/"', '"é/"', True),
        ("9007199254740993", "9007199254740992", False),
        pytest.param("1" + "0" * 5000, "1e+5000", True, id="long"),
        pytest.param(
            *("[" * 5000 + digit + "]" * 5000 for digit in "12"), False, id="deep"
        ),
    ],
)
def test_digest_supports_arbitrary_precision_and_nesting_depth(one, other, equal):
    assert has_same_digest(one, other) == equal
