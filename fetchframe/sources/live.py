"""Send DataFrames of HTTP requests to live servers."""

from __future__ import annotations

import math
import time
from collections import defaultdict
from collections.abc import Callable, Generator, Iterator, Sequence
from contextlib import closing, suppress
from dataclasses import replace
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fetchframe import schemas
from fetchframe.client.compression import rechunk
from fetchframe.client.conversations import SequenceHandler, StopOnFailure
from fetchframe.client.messages import Connection, Proxy, Request, TransportError
from fetchframe.client.sending import (
    Exchange,
    LargeBodyPolicy,
    stream_response,
    send_with_retries,
)
from fetchframe.client.sockets import SocketConnection
from fetchframe.client.spilling import Segment
from fetchframe.client.window import Call, Pause, run_concurrently
from fetchframe.functions.columns import int_div
from fetchframe.functions.urls import url_origin
from fetchframe.options import FetchOptions
from fetchframe.plans.joins import lookup, row_hash, get_shuffle_partitions
from fetchframe.protocol import ANSWERED, HELD, READ_VERBS
from fetchframe.sources.web import SEND_OPTION_COLUMNS, LinkExtractor, BatchHttpClient

_LANE = "_lane"
# Reusing a response is far cheaper than a request, so identical reads may skew to a few tasks.
_TASKS_PER_WORKER = 32
# Interleave long sequences in a task's input in chunks of this size so none starves the others.
_RUN = 64
_OUTPUT_BATCH_BYTES = 16 << 20
_OUTPUT_BATCH_ROWS = 2_000
_STEP_SCHEMA = (
    f"step int, url string, {schemas.EXCHANGE_SCHEMA}, next_url string, loops boolean"
)
_REQUEST_COLUMNS = (
    "verb",
    "full_url",
    "sent_headers",
    "sent_body",
    *SEND_OPTION_COLUMNS,
)

# Generator function that processes one row. Yields and returns pauses, segments and output columns.
RowHandler = Callable[[Connection, dict], Generator]


class LiveWeb(BatchHttpClient):
    """Sends requests from the executors, with up to ``max_concurrency`` in flight per task.

    A slow response blocks only its own slot, and a request waiting to retry occupies no slot.
    Spark reruns a task when its executor is lost, so delivery is at-least-once.
    ``connect`` opens a task's connection; override it to use another HTTP client or secret store.
    ``partitions`` is the number of sending tasks and defaults to the session's shuffle partitions.
    """

    is_live = True

    def __init__(
        self,
        connect: Callable[[FetchOptions], Connection] = SocketConnection,
        partitions: int | None = None,
        **settings: Any,
    ):
        super().__init__(**settings)
        self._connect = connect
        self._partitions = partitions

    def send(self, requests: DataFrame) -> DataFrame:
        return self._send(requests, LargeBodyPolicy.HOLD, schemas.EXCHANGE_SCHEMA)

    def send_any_size(self, requests: DataFrame, keep_segments: bool) -> DataFrame:
        body_policy = (
            LargeBodyPolicy.SPILL if keep_segments else LargeBodyPolicy.MEASURE
        )
        return self._send(
            requests, body_policy, f"{schemas.EXCHANGE_SCHEMA}, {schemas.SPILL}"
        )

    def send_in_order(self, requests: DataFrame) -> DataFrame:
        return self.converse(requests, "resource", StopOnFailure)

    def converse(
        self,
        requests: DataFrame,
        key: str,
        new_conversation: Callable[[], SequenceHandler],
        seen: Sequence[str] = (),
        added: Sequence[str] = (),
    ) -> DataFrame:
        """Like ``send``, but send the rows for each ``key`` sequentially in ``position`` order.

        Each sequence has a single origin and streams through one task alongside other sequences.
        Its handler also receives the ``seen`` columns and outputs those declared in ``added``.
        """
        options = self.options(requests.sparkSession)
        handlers = {}

        def process_row(connection: Connection, row: dict) -> Generator:
            handler = handlers.pop(row[key], None) or new_conversation()
            if row["position"] != row["_last"]:
                handlers[row[key]] = handler
            request, columns = handler.before(_build_request(row), row)
            if request is None:
                return _exchange_to_columns(Exchange(HELD, None), **columns)
            exchange = yield from send_with_retries(connection, request, options)
            handler.after(exchange.reply, row)
            return _exchange_to_columns(exchange, **columns)

        lane = key_hash = F.xxhash64(key)
        if options.origin_concurrency:
            origin = F.substring_index(
                F.substring_index(url_origin("full_url"), "?", 1), "#", 1
            )
            lane = F.xxhash64(origin, F.pmod(key_hash, options.origin_concurrency))
        last_positions = requests.groupBy(key).agg(F.max("position").alias("_last"))
        sorted_df = (
            lookup(requests, last_positions, key)
            .withColumn(_LANE, lane)
            .repartition(self._partitions or get_shuffle_partitions(requests), _LANE)
            .sortWithinPartitions(int_div("position", _RUN), key_hash, key, "position")
        )
        added_ddl = ", ".join([schemas.EXCHANGE_SCHEMA, *added])
        no_cache_options = replace(options, cache=False)
        seen = [key, "position", "_last", *seen]
        return self._visit(
            sorted_df, process_row, added_ddl, no_cache_options, seen
        ).drop("_last")

    def download(self, requests: DataFrame, segment_bytes: int) -> DataFrame:
        options = replace(self.options(requests.sparkSession), cache=False)

        def download_segments(connection: Connection, row: dict) -> Generator:
            stream = stream_response(connection, _build_request(row))
            with suppress(TransportError), closing(stream):
                if next(stream).status == 200:
                    for segment_no, content in enumerate(
                        rechunk(stream, segment_bytes)
                    ):
                        yield {"segment_no": segment_no, "content": content}

        added_ddl = "segment_no int, content binary"
        return self._visit(
            self._spread(requests, options), download_segments, added_ddl, options
        )

    def walk(
        self, seeds: DataFrame, extractor: LinkExtractor, max_steps: int | None
    ) -> DataFrame:
        options = replace(
            self.options(seeds.sparkSession), follow_redirects=False, cache=False
        )
        headers = (("User-Agent", options.user_agent),)
        extract_next_url = extractor.of_reply

        def follow_links(connection: Connection, row: dict) -> Generator:
            url, visited = row["full_url"], set()
            while True:
                step = len(visited)
                visited.add(url)
                request = Request("GET", url, headers, proxy=Proxy.of(row))
                exchange = yield from send_with_retries(connection, request, options)
                next_url = exchange.reply and extract_next_url(url, exchange.reply)
                is_cycle = next_url is not None and next_url in visited
                columns = _exchange_to_columns(
                    exchange, step=step, url=url, next_url=next_url, loops=is_cycle
                )
                if next_url is None or is_cycle or len(visited) == max_steps:
                    return columns
                yield columns
                url = next_url

        requests = self._spread(seeds.withColumnRenamed("url", "full_url"), options)
        return self._visit(requests, follow_links, _STEP_SCHEMA, options).drop(
            "full_url"
        )

    def _send(
        self, requests: DataFrame, large: LargeBodyPolicy, added_ddl: str
    ) -> DataFrame:
        options = self.options(requests.sparkSession)
        row_handler = partial(_send_row, options=options, large=large)
        return self._visit(
            self._spread(requests, options), row_handler, added_ddl, options
        )

    def _visit(
        self,
        df: DataFrame,
        row_handler: RowHandler,
        added_ddl: str,
        options: FetchOptions,
        seen: Sequence[str] = (),
    ) -> DataFrame:
        """Run the handler on pre-partitioned rows. A task's batches share a concurrency window."""
        added_schema = StructType.fromDDL(added_ddl)
        arrow_schema = to_arrow_schema(added_schema)
        connect = self._connect
        input_columns = [
            _LANE,
            *seen,
            *(name for name in _REQUEST_COLUMNS if name in df.columns),
        ]

        def iter_calls(
            connection: Connection, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[Call]:
            for batch in batches:
                requests = batch.select(input_columns).to_pylist()
                passthrough = batch.drop_columns([_LANE])
                for row_indices in _group_rows_by_request(requests, options.cache):
                    row = requests[row_indices[0]]
                    yield Call(
                        (passthrough, row_indices),
                        row_handler(connection, row),
                        row[_LANE],
                    )

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(connect(options)) as connection:
                outputs = run_concurrently(
                    iter_calls(connection, batches), options.max_concurrency
                )
                yield from _build_output_batches(outputs, arrow_schema)

        input_schema = df.drop(_LANE).schema.toNullable()
        return df.mapInArrow(
            process_batches, StructType(input_schema.fields + added_schema.fields)
        )

    def _spread(self, df: DataFrame, options: FetchOptions) -> DataFrame:
        """Repartition requests across tasks, evenly unless a per-origin concurrency limit applies.

        An origin with a limit of N gets N lanes cluster-wide. Each lane belongs to one task and
        has one request in flight. With caching enabled, identical reads go to the same tasks.
        """
        # Set the count explicitly: request rows are tiny, so Spark would coalesce their partitions.
        n_partitions = self._partitions or get_shuffle_partitions(df)
        origin = url_origin("full_url")
        has_limit_column = "origin_limit" in df.columns
        content_columns = [
            name for name in ("sent_headers", "sent_body") if name in df.columns
        ]
        shuffle_key = F.xxhash64(row_hash(df), *content_columns)
        if options.cache:
            salt = F.pmod(shuffle_key, math.ceil(n_partitions / _TASKS_PER_WORKER))
            read_key = F.xxhash64("verb", "full_url", "sent_headers", salt)
            shuffle_key = F.when(F.col("verb").isin(*READ_VERBS), read_key).otherwise(
                shuffle_key
            )
        if has_limit_column or options.origin_concurrency:
            limit = (
                F.col("origin_limit")
                if has_limit_column
                else options.origin_concurrency
            )
            lane = F.xxhash64(origin, F.pmod(shuffle_key, limit))
            return df.withColumn(_LANE, lane).repartition(n_partitions, _LANE)

        partitioned_df = (
            df.repartition(n_partitions, shuffle_key)
            if options.cache
            else df.repartition(n_partitions)
        )
        partitioned_df = partitioned_df.withColumn(_LANE, F.lit(None).cast("bigint"))
        if df.isStreaming:
            return partitioned_df
        # Sort by origin to reuse connections, with a different origin order in each task.
        return partitioned_df.sortWithinPartitions(
            F.xxhash64(origin, F.spark_partition_id()), shuffle_key
        )


def _group_rows_by_request(
    rows: list[dict], deduplicate_reads: bool
) -> list[list[int]]:
    """Return the row indices served by each request, optionally deduplicating identical reads."""
    groups = defaultdict(list)
    for index, row in enumerate(rows):
        groups[
            (
                _build_request(row)
                if deduplicate_reads and row["verb"] in READ_VERBS
                else index
            )
        ].append(index)
    return list(groups.values())


def _send_row(
    connection: Connection, row: dict, options: FetchOptions, large: LargeBodyPolicy
) -> Generator:
    if row.get("not_before"):
        yield Pause(row["not_before"].timestamp() - time.time())
    return _exchange_to_columns(
        (yield from send_with_retries(connection, _build_request(row), options, large))
    )


def _build_request(row: dict) -> Request:
    return Request(
        verb=row["verb"],
        url=row["full_url"],
        headers=tuple(
            (header["name"], header["value"]) for header in row["sent_headers"]
        ),
        body=row["sent_body"],
        attempt=row.get("attempt") or 1,
        proxy=Proxy.of(row),
        partial_only=bool(row.get("partial_only")),
    )


def _exchange_to_columns(exchange: Exchange, **extra_columns: Any) -> dict:
    response_columns = exchange.reply._asdict() if exchange.reply else {}
    return {
        **vars(exchange),
        **response_columns,
        "_spilled": exchange.spilled,
        **extra_columns,
    }


def _build_output_batches(
    outputs: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Join outputs to their input rows, flushing by size so large bodies do not accumulate.

    Segments have no input row, because exchanges reference them by ID.
    """

    def build_batches() -> Iterator[pa.RecordBatch]:
        for batch, indices, values in buffered.values():
            added = pa.RecordBatch.from_pylist(values, schema)
            inputs = batch.take(pa.array(indices, pa.int64()))
            yield pa.record_batch(
                inputs.columns + added.columns, batch.schema.names + schema.names
            )

    buffered, n_rows, n_bytes = {}, 0, 0
    for (batch, row_indices), output in outputs:
        if isinstance(output, Segment):
            n_bytes += len(output.content)
            row_indices = [None]
            output = {"outcome": ANSWERED, "_segment": output}
        if output is not None:
            _, indices, values = buffered.setdefault(id(batch), (batch, [], []))
            indices += row_indices
            values += [output] * len(row_indices)
            n_rows += len(row_indices)
            n_bytes += len(row_indices) * len(
                output.get("body") or output.get("content", b"")
            )
        if n_bytes >= _OUTPUT_BATCH_BYTES or n_rows >= _OUTPUT_BATCH_ROWS:
            yield from build_batches()
            buffered, n_rows, n_bytes = {}, 0, 0
    yield from build_batches()
