"""Send a single HTTP request, handling retries and redirects."""

from __future__ import annotations

import time
from collections.abc import Generator, Iterator
from contextlib import closing
from dataclasses import dataclass
from enum import Enum
from itertools import chain

from fetchframe import protocol
from fetchframe.client.messages import (
    Connection,
    Reply,
    Request,
    TransportError,
    header_name_matches,
    get_origin,
    resolve_reference,
)
from fetchframe.client.spilling import Segment, SpilledPayload, spill
from fetchframe.client.window import Pause, run_blocking
from fetchframe.options import FetchOptions


class LargeBodyPolicy(Enum):
    """How to handle a response body larger than ``max_body_bytes``."""

    HOLD = "held whole, up to max_value_bytes"
    MEASURE = "only measured"
    SPILL = "measured and cut into segments"


@dataclass
class Exchange:
    """The result of a request. If ``spilled`` is set, the reply has no body."""

    outcome: str
    final_url: str | None
    attempts: int = 0
    n_redirects: int = 0
    elapsed_ms: int | None = None
    error: str | None = None
    reply: Reply | None = None
    spilled: SpilledPayload | None = None


def send(connection: Connection, request: Request, options: FetchOptions) -> Exchange:
    """Run ``send_with_retries`` synchronously, sleeping between attempts."""
    return run_blocking(send_with_retries(connection, request, options))


def send_with_retries(
    connection: Connection,
    request: Request,
    options: FetchOptions,
    large: LargeBodyPolicy = LargeBodyPolicy.HOLD,
) -> Generator[Pause | Segment, None, Exchange]:
    """Send a request, retrying on transport errors if its HTTP method is idempotent.

    An interrupted attempt may leave orphaned segments that no exchange references.
    """
    if get_origin(request.url) is None:
        return Exchange(protocol.INVALID_URL, None, error=protocol.MISSING_SCHEME)
    max_retries = options.retries if request.verb in protocol.IDEMPOTENT_VERBS else 0
    url = request.url.partition("#")[0]
    if request.proxy and request.proxy.port is None:
        return Exchange(protocol.FAILED, url, error=protocol.UNREADABLE_PROXY_PORT)
    for retry in range(max_retries + 1):
        if retry:
            yield Pause(options.retry_backoff * 2 ** (retry - 1))
        attempt = request._replace(url=url, attempt=request.attempt + retry)
        exchange = yield from _send_attempt(connection, attempt, options, large)
        exchange.attempts = retry + 1
        if exchange.error in (
            None,
            protocol.TOO_MANY_REDIRECTS,
            protocol.BODY_TOO_LARGE,
        ):
            break
    return exchange


def redirect_target(url: str, reply: Reply) -> str | None:
    """Return the resolved redirect URL, or None if the reply is not a redirect."""
    location = reply.status in protocol.REDIRECT_STATUSES and reply.header("Location")
    return resolve_reference(url, location) if location else None


def stream_response(
    connection: Connection, request: Request
) -> Iterator[Reply | bytes]:
    """Yield the reply followed by its body, in chunks if the connection supports streaming."""
    if hasattr(connection, "stream") and not request.partial_only:
        yield from connection.stream(request)
    else:
        reply = connection.send(request)
        yield from (reply, reply.body)


def _send_attempt(
    connection: Connection,
    request: Request,
    options: FetchOptions,
    large: LargeBodyPolicy,
) -> Generator[Segment, None, Exchange]:
    for n_redirects in range(options.max_redirects + 1):
        exchange = Exchange(protocol.FAILED, request.url, n_redirects=n_redirects)
        start_time = time.monotonic()
        try:
            reply, spilled = yield from _receive(connection, request, options, large)
        except TransportError as error:
            exchange.error = str(error)
            return exchange
        target_url = (
            redirect_target(request.url, reply) if options.follow_redirects else None
        )
        if target_url is None:
            exchange.outcome, exchange.reply, exchange.spilled = (
                protocol.ANSWERED,
                reply,
                spilled,
            )
            exchange.elapsed_ms = int((time.monotonic() - start_time) * 1000)
            return exchange
        request = _build_redirect_request(request, reply.status, target_url)
    exchange.error = protocol.TOO_MANY_REDIRECTS
    return exchange


def _receive(
    connection: Connection,
    request: Request,
    options: FetchOptions,
    large: LargeBodyPolicy,
) -> Generator[Segment, None, tuple[Reply, SpilledPayload | None]]:
    if large == LargeBodyPolicy.HOLD:
        return connection.send(request), None
    with closing(stream_response(connection, request)) as stream:
        reply, chunks, size = next(stream), [], 0
        for chunk in stream:
            chunks.append(chunk)
            size += len(chunk)
            if size > options.max_body_bytes:
                segment_bytes = (
                    options.segment_bytes if large == LargeBodyPolicy.SPILL else None
                )
                spilled = yield from spill(chain(chunks, stream), segment_bytes)
                return reply._replace(body=None), spilled
        return reply._replace(body=b"".join(chunks)), None


def _build_redirect_request(request: Request, status: int, target_url: str) -> Request:
    """Build the next request in a redirect chain, stripping credentials if the origin changes."""
    headers_to_drop: tuple[str, ...] = ()
    if get_origin(target_url) != get_origin(request.url):
        headers_to_drop += (*protocol.SECRET_HEADERS, "Host")
    if status == 303 and request.verb not in protocol.READ_VERBS:
        request = request._replace(verb="GET", body=b"")
        headers_to_drop += ("Content-Type", "Content-Length")
    headers = tuple(
        line
        for line in request.headers
        if not header_name_matches(line[0], *headers_to_drop)
    )
    return request._replace(url=target_url, headers=headers)
