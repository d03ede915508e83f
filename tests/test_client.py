"""Tests for the executor-side client: sockets, retries, redirects, concurrency and decompression."""

import base64
import gzip
import threading
import time
from collections import Counter

import pytest
import urllib3
from hypothesis import given
from hypothesis import strategies as st

from fetchframe import FetchOptions
from fetchframe.client import sending
from fetchframe.client.compression import decompress_body
from fetchframe.client.messages import Proxy, Request, TransportError, resolve_reference
from fetchframe.client.sockets import SocketConnection
from fetchframe.client.window import Call, Pause, run_concurrently
from tests.brute_force import basics as b
from tests.fakes import FakeSocket
from tests.odd_tables import zstd

OK_RESPONSE = b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nok"
GET = Request("GET", "http://a.example/x?q=1")


def make_redirect_response(status, location):
    return f"HTTP/1.1 {status} M\r\nLocation: {location}\r\nContent-Length: 0\r\n\r\n".encode()


@pytest.fixture
def wire(monkeypatch):
    """Provide a function that mocks urllib3's sockets with the given responses.

    The function returns a list that collects the fake sockets as connections are opened.
    """

    def mock_responses(*responses):
        sockets, pending = [], list(responses)

        def connect(address, timeout, **_):
            if not pending:
                raise ConnectionRefusedError
            sockets.append(FakeSocket(address, timeout, pending))
            return sockets[-1]

        monkeypatch.setattr(urllib3.util.connection, "create_connection", connect)
        monkeypatch.setattr(urllib3.connection, "wait_for_read", lambda *_, **__: False)
        return sockets

    return mock_responses


def test_sends_request_and_reads_response_verbatim(wire):
    body = gzip.compress(b"hello")
    response_head = "HTTP/1.1 404 No\r\nSet-Cookie: a=1\r\nContent-Encoding: gzip\r\nset-cookie: b=é\r\n\r\n"
    sockets = wire(response_head.encode() + body)
    request = Request("POST", GET.url, (("X-A", "ü"), ("x-a", "2")), b"data")
    reply = SocketConnection(FetchOptions()).send(request)
    assert (reply.status, reply.values("Set-Cookie"), reply.body) == (
        404,
        ["a=1", "b=é"],
        body,
    )
    assert sockets[0].address == ("a.example", 80)
    assert sockets[0].written.startswith(b"POST /x?q=1 HTTP/1.1\r\n")
    assert sockets[0].written.endswith("X-A: ü\r\nX-A: 2\r\n\r\ndata".encode())


def test_connections_are_reused_unless_keep_alive_is_disabled(wire):
    sockets = wire(OK_RESPONSE, OK_RESPONSE, OK_RESPONSE)
    connection = SocketConnection(FetchOptions())
    assert [connection.send(GET).body for _ in range(2)] == [b"ok", b"ok"]
    assert len(sockets) == 1
    SocketConnection(FetchOptions(keep_alive=False)).send(GET)
    assert b"Connection: close" in sockets[1].written


def test_connect_write_and_read_timeouts_are_independent(wire):
    sockets = wire(OK_RESPONSE)
    SocketConnection(FetchOptions(timeout=9, connect_timeout=1, write_timeout=2)).send(
        GET
    )
    assert sockets[0].timeouts == {"connect": 1, "write": 2, "read": 9}


def test_proxy_precedence_is_request_then_prefix_then_setting(wire, monkeypatch):
    # Dummy credentials for testing.
    monkeypatch.setenv("FETCHFRAME_SECRET_MY_GATE", "user:pass")
    sockets = wire(OK_RESPONSE, OK_RESPONSE, OK_RESPONSE)
    routes = {
        "http://a.": ("short.test", ""),
        "http://a.example": ("long.test:81", "my-gate"),
    }
    connection = SocketConnection(
        FetchOptions(proxy="http://default.test"), routes=routes
    )
    for request in (
        GET._replace(proxy=Proxy("own.test", 1)),
        GET,
        GET._replace(url="http://b/"),
    ):
        connection.send(request)
    proxies = [sock.address for sock in sockets]
    assert proxies == [("own.test", 1), ("long.test", 81), ("default.test", 80)]
    assert sockets[1].written.startswith(b"GET http://a.example/x?q=1 ")
    auth_sent = [
        b"Basic " + base64.b64encode(b"user:pass") in sock.written for sock in sockets
    ]
    assert auth_sent == [False, True, False]


def test_tls_is_tunnelled_through_the_proxy(wire):
    sockets = wire(b"HTTP/1.1 407 Login\r\n\r\n")
    with pytest.raises(TransportError):
        SocketConnection(FetchOptions(proxy="gate.test:3128")).send(
            GET._replace(url="https://a/")
        )
    assert sockets[0].written.startswith(b"CONNECT a:443 ")


@pytest.mark.parametrize("verify", [True, False])
def test_verify_tls_controls_certificate_verification(wire, monkeypatch, verify):
    check_hostname_flags = []

    def fake_wrap_socket(ssl_context, **_):
        check_hostname_flags.append(ssl_context.check_hostname)
        raise ConnectionResetError

    wire(OK_RESPONSE)
    monkeypatch.setattr(urllib3.connection, "ssl_wrap_socket", fake_wrap_socket)
    with pytest.raises(TransportError):
        SocketConnection(FetchOptions(verify_tls=verify)).send(
            GET._replace(url="https://a/")
        )
    assert check_hostname_flags == [verify]


@pytest.mark.parametrize(
    ("answers", "changes", "message"),
    [
        ([], {}, "could not connect"),
        ([None], {}, "timed out"),
        ([OK_RESPONSE[:-1]], {}, "ProtocolError"),
        ([b"HTTP/1.1 200 OK\r\n\r\n" + bytes(11)], {}, "body is too large"),
        ([OK_RESPONSE], {"url": "ftp://a/"}, "unsupported URL scheme"),
        ([OK_RESPONSE], {"headers": (("X", "a\r\nInjected: 1"),)}, "ValueError"),
        (
            [OK_RESPONSE],
            {"proxy": Proxy("gate.test", None)},
            "proxy port is unreadable",
        ),
        (
            [OK_RESPONSE],
            {"proxy": Proxy("gate.test", 1, "absent")},
            "proxy credential absent is not set",
        ),
    ],
)
def test_transport_errors_report_cause_without_leaking_request(
    wire, answers, changes, message
):
    wire(*answers)
    with pytest.raises(TransportError, match=f"^{message}$"):
        SocketConnection(FetchOptions(max_value_bytes=10)).send(GET._replace(**changes))


def test_partial_only_request_skips_full_download(wire):
    sockets = wire(OK_RESPONSE)
    reply = SocketConnection(FetchOptions()).send(GET._replace(partial_only=True))
    assert (reply.status, reply.body, sockets[0].closed) == (200, b"", True)


def test_cross_origin_redirect_strips_credentials_and_303_switches_to_get(wire):
    sockets, options = (
        wire(
            make_redirect_response(307, "/y"),
            make_redirect_response(303, "//b.example/z#f"),
            OK_RESPONSE,
        ),
        FetchOptions(),
    )
    # Dummy token for testing.
    request = Request(
        "POST", GET.url, (("Authorization", "token"), ("Content-Type", "a/b")), b"!!"
    )
    exchange = sending.send(SocketConnection(options), request, options)
    assert (exchange.final_url, exchange.n_redirects) == ("http://b.example/z", 2)
    assert [sockets[0].written.count(part) for part in (b"POST", b"token", b"!!")] == [
        2,
        2,
        2,
    ]
    assert sockets[1].written.startswith(b"GET /z ")
    assert not any(part in sockets[1].written for part in (b"token", b"a/b", b"!!"))


@pytest.mark.parametrize(
    ("verb", "attempts", "pauses"), [("PUT", 3, [1, 2]), ("POST", 1, [])]
)
def test_only_idempotent_methods_are_retried(wire, monkeypatch, verb, attempts, pauses):
    sleep_durations = []
    options = FetchOptions(retries=3, retry_backoff=1)
    wire(None, None, OK_RESPONSE)
    monkeypatch.setattr(time, "sleep", sleep_durations.append)
    exchange = sending.send(SocketConnection(options), GET._replace(verb=verb), options)
    assert (exchange.attempts, sleep_durations) == (attempts, pauses)


@pytest.mark.parametrize(
    ("lanes", "limit", "most"), [(40, 8, 8), (3, 8, 3), (40, 0, 1)]
)
def test_calls_run_concurrently_up_to_limit_and_serially_per_lane(lanes, limit, most):
    in_flight = Counter()
    concurrency_samples = []
    lock = threading.Lock()
    start_barrier = threading.Barrier(most)

    def task(index):
        with lock:
            in_flight[index % lanes] += 1
            concurrency_samples.append((in_flight.total(), in_flight[index % lanes]))
        if index < most:
            start_barrier.wait(timeout=30)
        with lock:
            in_flight[index % lanes] -= 1
        yield Pause(0)
        return -index

    results = run_concurrently(
        (Call(index, task(index), index % lanes) for index in range(40)), limit
    )
    assert sorted(results) == [(index, -index) for index in range(40)]
    assert tuple(map(max, zip(*concurrency_samples))) == (most, 1)


def test_paused_call_releases_concurrency_slot_but_blocks_its_lane():
    def task(seconds):
        yield Pause(seconds)

    calls = [
        Call("paused", task(0.5), 1),
        Call("behind", task(0), 1),
        Call("free", task(0)),
    ]
    assert [label for label, _ in run_concurrently(calls, 1)] == [
        "free",
        "paused",
        "behind",
    ]


def test_run_concurrently_applies_backpressure():
    started, produced = [], []

    def produce_forever(call_id):
        started.append(call_id)
        while True:
            produced.append(call_id)
            yield call_id

    outputs = run_concurrently(
        (Call(call_id, produce_forever(call_id)) for call_id in range(10**9)), 4
    )
    for _ in range(50):
        next(outputs)
    outputs.close()
    assert len(started) == 4 and len(produced) <= 50 + 4


@given(st.binary(max_size=20_000), st.sampled_from([gzip.compress, zstd]))
def test_decompression_removes_one_layer_and_detects_corruption(data, compress):
    compressed = compress(data)
    assert (
        decompress_body(compressed) == data
        and decompress_body(compress(compressed)) == compressed
    )
    assert (
        decompress_body(compressed[:-1]) is None
        and decompress_body(compressed + b"\0") is None
    )


def test_gzip_members_are_concatenated_and_oversized_bodies_return_size_and_md5():
    assert decompress_body(gzip.compress(b"ab") * 5000) == b"ab" * 5000
    oversized_body = gzip.compress(bytes(9 << 20))
    assert decompress_body(oversized_body, max_bytes=1000) == (
        9 << 20,
        b.md5(bytes(9 << 20)),
    )
    assert decompress_body(oversized_body[:-1], max_bytes=1000) is None
    assert decompress_body(zstd(bytes(1 << 20), sized=False)) is None


urls = st.lists(
    st.sampled_from(["/", "/", ".", "..", "a", ":", "?", "#", "//", "\n"])
).map("".join)


@given(st.sampled_from(["", "http://h", "x:"]), urls, urls)
def test_arbitrary_references_resolve_per_rfc_3986(prefix, base, target):
    assert resolve_reference(prefix + base, target) == b.resolve_url(
        prefix + base, target
    )
