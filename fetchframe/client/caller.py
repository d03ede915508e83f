"""Send the requests of a per-row function and return the replies in row order."""

from __future__ import annotations

import weakref
from collections import deque
from collections.abc import Callable, Generator, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from fetchframe import protocol
from fetchframe.client import sending
from fetchframe.client.messages import (
    Connection,
    Reply,
    Request,
    TransportError,
    get_values_by_name,
)
from fetchframe.client.routes import Routes, ProxyRules
from fetchframe.client.window import Call, Pause, run_blocking, run_concurrently
from fetchframe.options import FetchOptions

ConnectionFactory = Callable[[FetchOptions], Connection]

_MAX_BATCH_BYTES = 16 << 20
_MAX_BATCH_ROWS = 10_000
# Replies must be emitted in order. Buffer this much behind a slow one before applying backpressure.
_WAITING_BYTES = 64 << 20
_WAITING_ROWS = 10_000


class Ask(NamedTuple):
    """A request and the recorded exchange that Spark joined to it, if any."""

    request: Request
    recorded: dict | None = None


class Caller:
    """HTTP client that lazily opens one connection per task and reuses it across batches.

    ``proxy_rules`` are resolved once per request, so its redirects use the same proxy.
    """

    def __init__(
        self, connect: ConnectionFactory, proxy_rules: ProxyRules | None = None
    ):
        self._connect = connect
        self._proxy_rules = proxy_rules

    @cached_property
    def _routes(self) -> Routes:
        return Routes(self._proxy_rules, self._opened[1])

    @cached_property
    def _opened(self) -> tuple[Connection, FetchOptions]:
        options = FetchOptions.from_task()
        connection = self._connect(options)
        weakref.finalize(self, connection.close)
        return connection, options

    def reply(self, call_input: Ask) -> Reply | None:
        """Return the reply with its body decompressed, or None for a null URL or suppressed error.

        A payload over ``max_value_bytes`` is an error; if it is suppressed, only the body is None.
        """
        return run_blocking(self._reply_in_steps(call_input))

    def _reply_in_steps(self, call_input: Ask) -> Generator[Pause, None, Reply | None]:
        (connection, options), request = self._opened, call_input.request
        if request.url is None:
            return None
        if request.proxy is None and self._proxy_rules is not None:
            request = request._replace(proxy=self._routes.proxy_for(request.url))
        if call_input.recorded is None:
            request = _with_user_agent(request, options)
            exchange = yield from sending.send_with_retries(
                connection, request, options
            )
            reply, error = exchange.reply, exchange.error
        else:
            reply, error = _replay_recorded(request, call_input.recorded)
        reply = reply and reply._replace(body=reply.payload(options.max_value_bytes))
        if options.on_error == "fail" and (reply is None or reply.body is None):
            raise TransportError(f"request failed: {error or protocol.BODY_TOO_LARGE}")
        return reply

    def replies(self, inputs: Iterable[Ask]) -> Iterator[list[Reply | None]]:
        """Send requests concurrently and yield the replies in batches of bounded size.

        A slow response blocks only its own concurrency slot, and retry backoff blocks none.
        When ``cache`` is enabled, identical read requests within a batch are deduplicated.
        """
        slot_cache, batch, batch_bytes = {}, [], 0
        for reply in self._in_order(inputs, slot_cache):
            batch.append(reply)
            batch_bytes += _size(reply)
            if batch_bytes >= _MAX_BATCH_BYTES or len(batch) >= _MAX_BATCH_ROWS:
                yield batch
                slot_cache.clear()
                batch, batch_bytes = [], 0
        if batch:
            yield batch

    def _in_order(
        self, inputs: Iterable[Ask], slot_cache: dict
    ) -> Iterator[Reply | None]:
        options = self._opened[1]
        queue = _PendingRowQueue()

        def generate_calls() -> Iterator[Call | None]:
            for call_input in inputs:
                if call_input.recorded is not None:
                    queue.settle(queue.join(_ReplySlot()), self.reply(call_input))
                elif call_input.request in slot_cache:
                    queue.join(slot_cache[call_input.request])
                else:
                    slot = queue.join(_ReplySlot())
                    if options.cache and call_input.request.verb in protocol.READ_VERBS:
                        slot_cache[call_input.request] = slot
                    yield Call(slot, self._reply_in_steps(call_input))
                while queue.is_full():
                    yield None
            queue.is_closed = True

        calls = generate_calls()
        while not queue.is_closed:
            for slot, reply in run_concurrently(calls, options.max_concurrency):
                queue.settle(slot, reply)
                yield from queue.leaving()
            yield from queue.leaving()


@dataclass
class _ReplySlot:
    """Placeholder for the reply to a request, which several rows may share."""

    is_settled: bool = False
    reply: Reply | None = None
    waiting_bytes: int = 0


class _PendingRowQueue:
    """FIFO queue of rows whose replies have not been emitted yet."""

    def __init__(self) -> None:
        self._places: deque[_ReplySlot] = deque()
        self._bytes, self.is_closed = 0, False

    def join(self, place: _ReplySlot) -> _ReplySlot:
        self._places.append(place)
        return place

    def settle(self, place: _ReplySlot, reply: Reply | None) -> None:
        place.is_settled, place.reply, place.waiting_bytes = True, reply, _size(reply)
        self._bytes += place.waiting_bytes

    def is_full(self) -> bool:
        return self._bytes >= _WAITING_BYTES or len(self._places) >= _WAITING_ROWS

    def leaving(self) -> Iterator[Reply | None]:
        while self._places and self._places[0].is_settled:
            slot = self._places.popleft()
            self._bytes, slot.waiting_bytes = self._bytes - slot.waiting_bytes, 0
            yield slot.reply


def _size(reply: Reply | None) -> int:
    return len(reply.body or b"") if reply else 0


def _replay_recorded(
    request: Request, recorded: dict
) -> tuple[Reply | None, str | None]:
    if request.proxy and request.proxy.port is None:
        return None, protocol.UNREADABLE_PROXY_PORT
    if (request.verb, request.url) != (recorded["verb"], recorded["full_url"]):
        return None, protocol.NOT_RECORDED
    if recorded["status"] is None:
        return None, recorded["error"]
    headers = tuple(zip(recorded["names"], recorded["texts"]))
    return Reply(recorded["status"], headers, bytes(recorded["body"])), None


def _with_user_agent(request: Request, options: FetchOptions) -> Request:
    """The default goes last, but before the Content-Type that ends the headers of a body."""
    if get_values_by_name(request.headers, "User-Agent"):
        return request
    index = len(request.headers) - (request.verb in protocol.BODY_VERBS)
    header = ("User-Agent", options.user_agent)
    return request._replace(
        headers=(*request.headers[:index], header, *request.headers[index:])
    )
