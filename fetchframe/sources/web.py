"""Base interface for batch HTTP clients, backed by live servers or recorded responses."""

from __future__ import annotations

import copy
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fetchframe.client.messages import Reply
from fetchframe.functions.statuses import is_failure
from fetchframe.functions.text import byte_segments
from fetchframe.options import FetchOptions
from fetchframe.plans.joins import lookup
from fetchframe.protocol import HELD
from fetchframe.schemas import EXCHANGE_SCHEMA, SPILL

# Optional columns that control how a request is sent; see ``BatchHttpClient.send``.
SEND_OPTION_COLUMNS = (
    "attempt",
    "partial_only",
    "proxy_host",
    "proxy_port",
    "credential_name",
    "origin_limit",
    "not_before",
)


@dataclass(frozen=True)
class LinkExtractor:
    """Extracts the next URL from a response, such as a redirect target or a feed's next page.

    Attributes:
        of_rows: Takes a DataFrame of ``url``, ``status``, ``raw_headers`` and ``body``, and returns
            the rows that have a link, with ``next_url`` added.
        of_reply: The same rule for one URL and response, so a task can follow the link immediately.
    """

    of_rows: Callable[[DataFrame], DataFrame]
    of_reply: Callable[[str, Reply], str | None]


class BatchHttpClient(ABC):
    """Executes DataFrames of HTTP requests. Keyword arguments are ``FetchOptions`` fields."""

    # Whether requests have side effects and latency, making checkpointing and waiting worthwhile.
    is_live = False

    def __init__(self, **settings: Any):
        FetchOptions(**settings)
        self.settings = settings

    def using(self, **settings: Any) -> BatchHttpClient:
        """Return a copy of this client with the given settings overridden."""
        client = copy.copy(self)
        BatchHttpClient.__init__(client, **(self.settings | settings))
        return client

    def options(self, spark: SparkSession) -> FetchOptions:
        """Resolve options in order of precedence: client settings, session config, defaults."""
        return FetchOptions.from_session(spark, **self.settings)

    @abstractmethod
    def send(self, requests: DataFrame) -> DataFrame:
        """Send each prepared request and add the ``schemas.EXCHANGE_SCHEMA`` columns to its row.

        Requires ``verb``, ``full_url``, ``sent_headers`` and ``sent_body``. Optional columns:

        - ``attempt``: the starting attempt number, if earlier runs already made attempts;
        - ``partial_only``: true to return the body only for status 206;
        - ``proxy_host``, ``proxy_port`` and ``credential_name``: per-request proxy settings;
        - ``origin_limit``: the maximum number of concurrent requests to its origin;
        - ``not_before``: the earliest time the request may be sent.
        """

    def send_any_size(self, requests: DataFrame, keep_segments: bool) -> DataFrame:
        """Like ``send``, but a body larger than ``max_body_bytes`` need not be held in memory.

        In that case ``body`` is null and ``_spilled`` holds the payload's size and MD5. With
        ``keep_segments``, extra rows each hold only a ``_segment``, valid only if an exchange
        references its ``payload_id``. Recorded bodies are already single values and never spill.
        """
        null_spill_columns = {
            f.name: F.lit(None).cast(f.dataType) for f in StructType.fromDDL(SPILL)
        }
        return self.send(requests).withColumns(null_spill_columns)

    def send_in_order(self, requests: DataFrame) -> DataFrame:
        """Like ``send``, but send the rows for each ``resource`` sequentially by ``position``.

        After a failure (no response, 429, or 500 and above), the resource's remaining requests are
        skipped with outcome ``held``. Replaying a recording has no side effects, so this default
        finds each resource's first failure by aggregation instead of using a task per resource.
        """
        if self.is_live:
            raise NotImplementedError(
                f"{type(self).__name__} cannot hold requests back"
            )
        responses = self.send(requests)
        failures = responses.filter(is_failure("status"))
        first_failures = failures.groupBy("resource").agg(
            F.min("position").alias("_stop")
        )
        is_held = F.col("position") > F.col("_stop")
        held_values = {"outcome": HELD, "attempts": 0, "n_redirects": 0}
        columns = {
            name: F.when(is_held, held_values.get(name)).otherwise(F.col(name))
            for name in StructType.fromDDL(EXCHANGE_SCHEMA).names
        }
        return (
            lookup(responses, first_failures, "resource")
            .withColumns(columns)
            .drop("_stop")
        )

    def download(self, requests: DataFrame, segment_bytes: int) -> DataFrame:
        """GET files of any size as one row per segment, with 0-based ``segment_no`` and ``content``.

        Only 200 responses produce segments. An interrupted download lacks its trailing segments.
        """
        files = self.send(requests).filter(F.col("status") == 200)
        segments = F.posexplode(byte_segments("body", segment_bytes))
        return files.select(*requests.columns, segments.alias("segment_no", "content"))

    def walk(
        self, seeds: DataFrame, extractor: LinkExtractor, max_steps: int | None
    ) -> DataFrame:
        """GET each seed ``url``, then repeatedly follow the link extracted from the response.

        Returns one row per step with ``step`` (0-based), ``url``, the exchange columns,
        ``next_url`` and ``loops``, which is true if ``next_url`` was already visited. Traversal
        stops at a cycle, at a response with no link, or after ``max_steps`` steps (unless None).
        Redirects are not followed within a step.
        """
        raise NotImplementedError(f"{type(self).__name__} has no links to walk")
