"""Serve HTTP range requests from a table of recorded files."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fetchframe import protocol
from fetchframe.functions.columns import let, int_div
from fetchframe.functions.headers import last_header
from fetchframe.functions.pairs import pair
from fetchframe.functions.text import byte_count, bytes_or_empty, slice_bytes
from fetchframe.functions.urls import is_valid_url
from fetchframe.plans.joins import lookup
from fetchframe.plans.lineage import materialize
from fetchframe.plans.pieces import concat_large_values, concat_small_values
from fetchframe.sources.web import BatchHttpClient

_SMALL_RESPONSE_BYTES = 4 << 20


class RecordedArchives(BatchHttpClient):
    """A file server recorded as one row per ``url`` with ``honors_ranges`` and ``content``.

    Joining a file directly to its requests would copy it once per request. Instead, the required
    disjoint blocks are extracted once, and each response is assembled from the blocks it covers.
    """

    def __init__(
        self, archives: DataFrame, block_bytes: int = 1 << 16, **settings: Any
    ):
        super().__init__(**settings)
        self._archives = archives.withColumnRenamed("url", "full_url")
        self._block_bytes = block_bytes

    def send(self, requests: DataFrame) -> DataFrame:
        ranges_df = materialize(self._with_spans(requests))
        exploded_blocks = F.posexplode_outer(self._covered_blocks()).alias(
            "_piece", "_block"
        )
        request_blocks = ranges_df.select("*", exploded_blocks)
        offset = F.col("_block") * self._block_bytes
        start = F.greatest("_start", offset)
        chunk = bytes_or_empty(
            slice_bytes("_content", start - offset, F.col("_end") - start)
        )
        chunks = lookup(
            request_blocks, self._blocks(request_blocks), ["full_url", "_block"]
        )
        chunks = chunks.withColumn("_content", chunk)
        is_large = F.zeroifnull(F.col("_end") - F.col("_start")) > _SMALL_RESPONSE_BYTES
        chunk_columns = "_row", "_piece", "_content"
        responses = concat_small_values(chunks.filter(~is_large), *chunk_columns)
        if not ranges_df.filter(is_large).isEmpty():
            responses = responses.union(
                concat_large_values(chunks.filter(is_large), *chunk_columns)
            )

        is_valid = F.coalesce(is_valid_url("full_url"), F.lit(False))
        status = (
            F.when(F.col("_ranged").isNull(), 404)
            .when(~F.col("_ranged"), 200)
            .when(F.col("_start") >= F.col("_size"), 416)
            .otherwise(206)
        )
        body = F.col("_content")
        content_length = F.when(~F.col("_ranged"), F.col("_size")).otherwise(
            F.octet_length(body)
        )
        raw_headers = F.array(pair("Content-Length", F.zeroifnull(content_length)))
        return responses.select(
            *(f"`{name}`" for name in requests.columns),
            F.when(is_valid, protocol.ANSWERED)
            .otherwise(protocol.INVALID_URL)
            .alias("outcome"),
            F.when(~is_valid, protocol.MISSING_SCHEME).alias("error"),
            is_valid.cast("int").alias("attempts"),
            F.lit(0).alias("n_redirects"),
            F.when(is_valid, F.col("full_url")).alias("final_url"),
            F.when(is_valid, 0).alias("elapsed_ms"),
            F.when(is_valid, status).alias("status"),
            F.when(is_valid, raw_headers).alias("raw_headers"),
            F.when(is_valid, body).alias("body"),
        )

    def _with_spans(self, requests: DataFrame) -> DataFrame:
        """Add a ``_row`` ID, the file's ``_size``, and the byte range ``_start`` to ``_end``.

        ``_ranged`` is true if a range was requested and is honoured, and null for unknown files.
        """
        is_get = F.col("verb") != "HEAD"
        accepts_full_body = is_get
        if "partial_only" in requests.columns:
            accepts_full_body &= ~F.col("partial_only")
        first_byte, last_byte = (
            F.regexp_extract("_range", r"\Abytes=(\d+)-(\d*)\z", group).try_cast(
                "bigint"
            )
            for group in (1, 2)
        )
        is_ranged = F.when(
            F.col("honors_ranges").isNotNull(),
            F.col("honors_ranges") & is_get & first_byte.isNotNull(),
        )
        size = F.col("_size")
        start = F.when(is_ranged, F.least(first_byte, size)).otherwise(0)
        end = (
            F.when(is_ranged, F.least(last_byte, size - 1) + 1)
            .when(accepts_full_body, size)
            .otherwise(0)
        )
        files = self._archives.select(
            "full_url", "honors_ranges", byte_count("content")
        )
        with_range_df = requests.withColumn(
            "_range", last_header("sent_headers", "Range")
        )
        return (
            lookup(
                with_range_df,
                files.toDF("full_url", "honors_ranges", "_size"),
                "full_url",
            )
            .withColumns({"_ranged": is_ranged, "_start": start, "_end": end})
            .withColumn("_row", F.monotonically_increasing_id())
            .drop("_range", "honors_ranges")
        )

    def _covered_blocks(self) -> Column:
        """Return a range's block indices: at most 32,768 by default, as files are under 2 GiB."""
        start, end = F.col("_start"), F.col("_end")
        first_block, last_block = (
            int_div(offset, self._block_bytes) for offset in (start, end - 1)
        )
        return F.when(start < end, F.sequence(first_block, last_block))

    def _blocks(self, request_blocks: DataFrame) -> DataFrame:
        """Return the ``_content`` of each distinct requested block."""
        blocks_by_url = request_blocks.groupBy("full_url").agg(
            F.collect_set("_block").alias("_blocks")
        )

        def extract_blocks(content: Column) -> Column:
            def slice_block(index: Column) -> Column:
                data = slice_bytes(
                    content, index * self._block_bytes, F.lit(self._block_bytes)
                )
                return F.struct(index.alias("_block"), data.alias("_content"))

            return F.transform("_blocks", slice_block)

        files = self._archives.join(blocks_by_url, "full_url")
        return files.select("full_url", F.inline(let("content", extract_blocks)))
