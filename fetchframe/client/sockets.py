"""HTTP transport backed by urllib3."""

from __future__ import annotations

import http.client
import os
import re
import threading
from collections.abc import Callable, Iterator
from contextlib import closing

import urllib3
from urllib3.exceptions import HTTPError, NewConnectionError
from urllib3.exceptions import TimeoutError as PoolTimeoutError

from fetchframe import protocol
from fetchframe.client.messages import Proxy, Reply, Request, TransportError
from fetchframe.client.routes import Routes, ProxyRules
from fetchframe.options import FetchOptions

_READ_BYTES = 1 << 20
_MAX_POOLED_ORIGINS = 64


def credential_from_environment(name: str) -> str | None:
    """Read ``user:password`` from ``FETCHFRAME_SECRET_<NAME>`` in the executor's environment."""
    return os.environ.get("FETCHFRAME_SECRET_" + re.sub(r"\W", "_", name).upper())


class SocketConnection:
    """HTTP transport that pools keep-alive connections per origin and proxy.

    Proxy credentials are resolved by name on the executor, so they never appear in a column or a
    query plan. A request with no explicit proxy uses the longest matching URL prefix in ``routes``
    (``{prefix: (proxy, credential name)}``), falling back to the ``proxy`` setting.
    """

    def __init__(
        self,
        options: FetchOptions,
        credentials: Callable[[str], str | None] = credential_from_environment,
        routes: ProxyRules | None = None,
    ):
        self._routes = Routes(routes, options)
        self._options = options
        self._credentials = credentials
        self._managers: dict[Proxy | None, urllib3.PoolManager] = {}
        self._lock = threading.Lock()

    def send(self, request: Request) -> Reply:
        with closing(self.stream(request)) as stream:
            reply, chunks, size = next(stream), [], 0
            if request.partial_only and reply.status != 206:
                return reply
            for chunk in stream:
                size += len(chunk)
                if size > self._options.max_value_bytes:
                    raise TransportError(protocol.BODY_TOO_LARGE)
                chunks.append(chunk)
            return reply._replace(body=b"".join(chunks))

    def stream(self, request: Request) -> Iterator[Reply | bytes]:
        """Yield a reply with the status and headers, followed by the body in chunks."""
        if not re.match("(?i)https?://", request.url):
            raise TransportError("unsupported URL scheme")
        headers = urllib3.HTTPHeaderDict()
        for name, value in request.headers:
            headers.add(name, value.encode().decode("latin-1"))
        if not self._options.keep_alive:
            headers["Connection"] = "close"
        proxy = request.proxy or self._routes.proxy_for(request.url)
        try:
            response = self._manager(proxy).urlopen(
                request.verb,
                request.url,
                headers=headers,
                body=request.body if request.verb in protocol.BODY_VERBS else None,
                redirect=False,
                retries=False,
                preload_content=False,
                decode_content=False,
            )
            yield from _iter_response_parts(response)
        except (HTTPError, http.client.HTTPException, OSError, ValueError) as error:
            raise TransportError(_describe_error(error)) from None

    def close(self) -> None:
        for manager in self._managers.values():
            manager.clear()

    def _manager(self, proxy: Proxy | None) -> urllib3.PoolManager:
        with self._lock:
            if proxy not in self._managers:
                self._managers[proxy] = self._new_manager(proxy)
            return self._managers[proxy]

    def _new_manager(self, proxy: Proxy | None) -> urllib3.PoolManager:
        options = self._options
        pool_kwargs = {
            "num_pools": _MAX_POOLED_ORIGINS,
            "maxsize": max(options.max_concurrency, 1),
            "cert_reqs": "CERT_REQUIRED" if options.verify_tls else "CERT_NONE",
            "timeout": urllib3.Timeout(
                connect=options.connect_timeout or options.timeout,
                read=options.read_timeout or options.timeout,
            ),
        }
        if proxy is None:
            manager = urllib3.PoolManager(**pool_kwargs)
        elif proxy.port is None:
            raise TransportError(protocol.UNREADABLE_PROXY_PORT)
        else:
            proxy_url = f"http://{proxy.host}:{proxy.port}"
            manager = urllib3.ProxyManager(
                proxy_url, proxy_headers=self._login(proxy), **pool_kwargs
            )
        manager.pool_classes_by_scheme = {
            scheme: _with_write_timeout(
                pool_class, options.write_timeout or options.timeout
            )
            for scheme, pool_class in manager.pool_classes_by_scheme.items()
        }
        return manager

    def _login(self, proxy: Proxy) -> dict[str, str]:
        if not proxy.credential_name:
            return {}
        credential = self._credentials(proxy.credential_name)
        if credential is None:
            raise TransportError(f"proxy credential {proxy.credential_name} is not set")
        return urllib3.make_headers(proxy_basic_auth=credential)


def _iter_response_parts(response: urllib3.BaseHTTPResponse) -> Iterator[Reply | bytes]:
    """Yield the reply and body chunks. The connection is reused only if the body is fully read."""
    try:
        headers = tuple(
            (name, _decode_header_value(value))
            for name, value in response.headers.items()
        )
        yield Reply(response.status, headers)
        yield from response.stream(_READ_BYTES, decode_content=False)
    except BaseException:
        response.close()
        raise
    finally:
        response.release_conn()


def _with_write_timeout(pool_class: type, timeout_seconds: float) -> type:
    """Subclass the pool to add a write timeout, as urllib3 uses the connect timeout for writes."""

    class WriteTimeoutConnection(pool_class.ConnectionCls):
        def send(self, data):
            if self.sock is None:
                self.connect()
            self.sock.settimeout(timeout_seconds)
            super().send(data)

    return type(
        pool_class.__name__, (pool_class,), {"ConnectionCls": WriteTimeoutConnection}
    )


def _decode_header_value(value: str) -> str:
    """Reinterpret a Latin-1 header value as UTF-8, leaving it unchanged if that fails."""
    try:
        return value.encode("latin-1").decode()
    except UnicodeError:
        return value


def _describe_error(error: Exception) -> str:
    """Describe an error by type only, since its message could leak a token in a URL."""
    causes = (error, *error.args)
    if isinstance(error, NewConnectionError):
        return protocol.NO_CONNECTION
    if any(type(cause) is TimeoutError for cause in causes) or isinstance(
        error, PoolTimeoutError
    ):
        return protocol.TIMED_OUT
    return type(error).__name__
