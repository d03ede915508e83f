"""Configuration options for sending requests."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields
from typing import Any

from pyspark import TaskContext
from pyspark.sql import SparkSession

from fetchframe.protocol import MAX_BODY_BYTES, SEGMENT_BYTES

SETTING_PREFIX = "spark.fetchframe."


@dataclass(frozen=True)
class FetchOptions:
    """Every field can also be set on the session: ``SET spark.fetchframe.timeout = 5``.

    Attributes:
        timeout: Seconds allowed for each of connecting, writing and reading.
        connect_timeout, write_timeout, read_timeout: Override ``timeout`` when above 0.
        keep_alive: Reuse connections between requests.
        max_concurrency: Requests in flight per task; 1 or less is sequential.
        origin_concurrency: Requests in flight per origin across the cluster; 0 is unlimited.
        follow_redirects: When off, a 3xx answer is the response.
        max_redirects: A request fails when one more redirect than this comes.
        retries: Further attempts after a transport error, for verbs that are safe to repeat.
        retry_backoff: Seconds before the first retry; the pause doubles each time.
        user_agent: Sent when a request has no User-Agent header of its own.
        proxy: ``host[:port]`` of the proxy for requests that have no route of their own.
        proxy_credential: Name of the executor-side secret for that proxy, never the secret.
        verify_tls: Check server certificates.
        cache: Let identical reads share one response.
        cache_ttl_ms: Age up to which a stored response may answer a read.
        max_body_bytes: The largest payload that is held as one value. A larger one is described in
            the column ``oversized``, and is received, stored and read in pieces.
        max_value_bytes: The limit for what a result needs whole, such as a text, a line or a
            record. Beyond it the result says that the value is too large.
        commit_rows: About how many live requests a job sends between two commits.
        on_error: "fail" stops the query at a bad URL or transport error; "keep" records it.
    """

    timeout: float = 30.0
    connect_timeout: float = 0.0
    write_timeout: float = 0.0
    read_timeout: float = 0.0
    keep_alive: bool = True
    max_concurrency: int = 32
    origin_concurrency: int = 0
    follow_redirects: bool = True
    max_redirects: int = 20
    retries: int = 0
    retry_backoff: float = 0.1
    user_agent: str = "bulk-fetch/1"
    proxy: str = ""
    proxy_credential: str = ""
    verify_tls: bool = True
    cache: bool = True
    cache_ttl_ms: int = 1000
    max_body_bytes: int = MAX_BODY_BYTES
    max_value_bytes: int = MAX_BODY_BYTES
    commit_rows: int = 1_000_000
    on_error: str = "fail"

    def __post_init__(self) -> None:
        if self.on_error not in ("fail", "keep"):
            raise ValueError(
                f"on_error must be 'fail' or 'keep', not {self.on_error!r}"
            )
        for name in ("timeout", "commit_rows", "max_body_bytes", "max_value_bytes"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be above 0")
        for name in ("retries", "max_redirects", "origin_concurrency", "cache_ttl_ms"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")
        if "@" in self.proxy:
            raise ValueError(
                "proxy must not hold a login; name one in proxy_credential"
            )

    @property
    def read_timeout_ms(self) -> float:
        """The effective read timeout in milliseconds."""
        return (self.read_timeout or self.timeout) * 1000

    @property
    def segment_bytes(self) -> int:
        """The segment size in bytes used to split payloads."""
        return min(self.max_body_bytes, SEGMENT_BYTES)

    @classmethod
    def from_session(cls, spark: SparkSession, **overrides: Any) -> FetchOptions:
        """Build options from ``overrides``, session settings and defaults, in precedence order."""
        return cls(**(get_session_settings(spark) | overrides))

    @classmethod
    def from_task(cls) -> FetchOptions:
        """Build options in a task, where the query's ``spark.*`` settings are local properties."""
        return cls(**read_settings(TaskContext.get().getLocalProperty))


def parse_setting(name: str, text: str) -> Any:
    """Parse a string setting into the type of its ``FetchOptions`` field."""
    defaults = {field.name: field.default for field in fields(FetchOptions)}
    if name not in defaults:
        raise ValueError(f"unknown setting {name!r}; known are {', '.join(defaults)}")
    text = text.strip()
    if len(text) > 1 and text[0] == text[-1] == "'":
        text = text[1:-1]
    if not isinstance(defaults[name], bool):
        return type(defaults[name])(text)
    if text.lower() not in ("true", "false"):
        raise ValueError(f"{name} must be true or false, not {text!r}")
    return text.lower() == "true"


def read_settings(get_conf: Callable[[str], str | None]) -> dict[str, Any]:
    """Read and parse the ``spark.fetchframe.`` settings via ``get_conf``, skipping unset ones."""
    raw_values = {
        field.name: get_conf(SETTING_PREFIX + field.name)
        for field in fields(FetchOptions)
    }
    return {
        name: parse_setting(name, text)
        for name, text in raw_values.items()
        if text is not None
    }


def get_session_settings(spark: SparkSession) -> dict[str, Any]:
    """Return the fetchframe settings configured on the Spark session."""
    return read_settings(lambda key: spark.conf.get(key, None))
