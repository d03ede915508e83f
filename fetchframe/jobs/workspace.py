"""Inputs, outputs and HTTP clients for a single job run."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fetchframe.functions.urls import is_valid_url
from fetchframe.operators.requests import address
from fetchframe.options import get_session_settings
from fetchframe.plans.copies import deduplicate_by_key
from fetchframe.plans.lineage import scratch_path
from fetchframe.sources.inputs import read_input, stream_input
from fetchframe.sources.recorded import RecordedWeb
from fetchframe.sources.recorded_archives import RecordedArchives
from fetchframe.sources.tables import Table
from fetchframe.sources.web import BatchHttpClient
from fetchframe.streaming.horizon import EVENT_TIME_COLUMN, deduplicate_within_watermark

# Default proxy, used when neither a rule nor the ``proxy`` setting specifies one.
EGRESS_PROXY = "egress.relay.test:8888"


class Workspace:
    """Job run context. See ``fetchframe.jobs`` for ``output``, ``web`` and ``settings``."""

    def __init__(
        self,
        spark: SparkSession,
        inputs: str,
        output: str | None = None,
        web: BatchHttpClient | None = None,
        settings: dict[str, Any] | None = None,
    ):
        self.spark = spark
        self.inputs = inputs
        self._output = output
        self._web = web
        self._settings = settings or {}

    @cached_property
    def output(self) -> str:
        """Output directory for this run's tables."""
        return (self._output or scratch_path(self.spark, "output")).rstrip("/")

    @property
    def checkpoint(self) -> str:
        """Streaming checkpoint location, stored with the output tables to keep them in sync."""
        return f"{self.output}/checkpoint"

    def read(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_input(self.spark, self.inputs, name)

    def stream(self, name: str, num_batches: int) -> DataFrame:
        """Read an input table as a stream."""
        return stream_input(
            self.spark, self.inputs, name, self.table(f"landing/{name}"), num_batches
        )

    def table(self, name: str) -> Table:
        """Return the output table with the given name."""
        return Table(self.spark, f"{self.output}/{name}")

    def web(self, **defaults: Any) -> BatchHttpClient:
        """Return the HTTP client, using the job's ``defaults`` for settings the user left unset."""
        return self._configured(
            self._web or RecordedWeb(self.read("replies")), defaults
        )

    def file_server(self, **defaults: Any) -> BatchHttpClient:
        """Return a client configured like ``web``, for jobs that read archives by byte range."""
        return self._configured(
            self._web or RecordedArchives(self.read("archives")), defaults
        )

    def _configured(
        self, web: BatchHttpClient, defaults: dict[str, Any]
    ) -> BatchHttpClient:
        overrides = get_session_settings(self.spark) | web.settings | self._settings
        # Jobs track attempts per request, so response caching is opt-in.
        return web.using(
            **({"on_error": "keep", "cache": False} | defaults | overrides)
        )


def get_queued_requests(
    requests_df: DataFrame,
    verbs: Sequence[str] = (),
    valid: bool = False,
    remember: str = "",
) -> DataFrame:
    """Return queued requests, deduplicated by ``request_id``, with ``verb`` and ``full_url``.

    ``verbs`` filters by HTTP method, and ``valid`` drops requests with an invalid URL. Streaming
    deduplication state is kept indefinitely unless ``remember`` sets a watermark delay, in which
    case each id is retained for at least that long after it first arrives.
    """
    filtered_df = address(
        requests_df.filter(is_valid_url("url")) if valid else requests_df
    )
    if verbs:
        filtered_df = filtered_df.filter(F.col("verb").isin(*verbs))
    if remember:
        arrival_time = F.current_timestamp()
        return deduplicate_within_watermark(
            filtered_df, "request_id", arrival_time, remember
        ).drop(EVENT_TIME_COLUMN)
    return deduplicate_by_key(filtered_df, "request_id")
