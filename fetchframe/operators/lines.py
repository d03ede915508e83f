"""Read files of any size as numbered lines, processing their segments in parallel.

Running sums of segment sizes and line feed counts give each segment's starting offset and line
number, so its lines can be numbered independently. Only line fragments at segment boundaries are
shuffled. They are concatenated as bytes, so a multibyte character or CRLF may span segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fetchframe.functions.text import (
    BINARY_TEXT_CHARSET,
    byte_count,
    join_bytes,
    decode_utf8,
)
from fetchframe.options import FetchOptions
from fetchframe.plans.joins import lookup
from fetchframe.plans.lineage import materialize
from fetchframe.plans.ordered import sum_before, with_running_aggregates
from fetchframe.protocol import INVALID_UTF8, VALUE_TOO_LARGE


def read_lines(
    segments: DataFrame, key: str, max_line_bytes: int | None = None
) -> DataFrame:
    """Split stored ``(key, segment_no, content)`` rows into lines after each line feed.

    Each row has a 1-based ``line_no``, ``byte_offset``, ``byte_length`` and the text in ``line``.
    The length and text include the line ending. ``line`` is null, with the reason in ``fault``, if
    it is invalid UTF-8 or exceeds ``max_line_bytes`` (default: the ``max_value_bytes`` setting).
    """
    max_bytes = (
        max_line_bytes
        or FetchOptions.from_session(segments.sparkSession).max_value_bytes
    )
    text = F.decode("content", BINARY_TEXT_CHARSET).alias("text")
    offsets = materialize(_places(segments.select(key, "segment_no", text), key))
    join_keys = [key, "segment_no"]
    indexed_segments = (
        segments.select(*join_keys, "content")
        .repartition(*join_keys)
        .join(offsets, join_keys)
    )
    indexed_segments = indexed_segments.withColumn("text", text)

    lines = _extract_inner_lines(indexed_segments, key).unionByName(
        _merge_boundary_lines(indexed_segments, offsets, key, max_bytes)
    )
    within_limit = F.col("byte_length") <= max_bytes
    error = F.when(~within_limit, VALUE_TOO_LARGE).when(
        F.col("line").isNull(), INVALID_UTF8
    )
    return lines.withColumn(
        "line", F.when(within_limit, decode_utf8("line"))
    ).withColumn("fault", error)


def strip_line_ending(line: str) -> Column:
    """Remove the trailing LF or CRLF from a line."""
    ending_length = F.when(F.endswith(line, F.lit("\r\n")), 2).when(
        F.endswith(line, F.lit("\n")), 1
    )
    return F.left(line, F.length(line) - F.zeroifnull(ending_length))


def _places(segments: DataFrame, key: str) -> DataFrame:
    """Compute each segment's byte and line offsets and the sizes of its ``head`` and ``tail``.

    The head extends through the first line feed, and is empty if there is none. The tail is
    everything after the last line feed.
    """
    segment_stats = segments.select(
        key,
        "segment_no",
        F.length("text").cast("bigint").alias("size"),
        (byte_count("text") - byte_count(F.replace("text", F.lit("\n")))).alias(
            "n_feeds"
        ),
        F.instr("text", "\n").alias("head"),
        F.length(F.substring_index("text", "\n", -1)).alias("tail"),
    )
    prefix_sums = {"offset": sum_before("size"), "n_before": sum_before("n_feeds")}
    return with_running_aggregates(
        materialize(segment_stats), [key], ["segment_no"], prefix_sums
    )


def _extract_inner_lines(indexed_segments: DataFrame, key: str) -> DataFrame:
    """Extract the complete lines between each segment's head and tail."""
    inner_lines = F.slice(F.split("text", "\n"), 2, (F.col("n_feeds") - 1).cast("int"))
    start_offset = (F.col("offset") + F.col("head")).alias("first")
    lines = indexed_segments.filter(F.col("n_feeds") > 1).select(
        key, "segment_no", "n_before", start_offset, F.posexplode(inner_lines)
    )
    length = F.length("col").cast("bigint") + 1
    cumulative_length = F.sum(length).over(
        Window.partitionBy(key, "segment_no").orderBy("pos")
    )
    return lines.select(
        key,
        (F.col("n_before") + F.col("pos") + 2).alias("line_no"),
        (F.col("first") + cumulative_length - length).alias("byte_offset"),
        length.alias("byte_length"),
        F.concat(F.encode("col", BINARY_TEXT_CHARSET), F.lit(b"\n")).alias("line"),
    )


def _merge_boundary_lines(
    indexed_segments: DataFrame, offsets: DataFrame, key: str, max_bytes: int
) -> DataFrame:
    """Reassemble lines from the tail and head fragments at segment boundaries.

    Lines longer than ``max_bytes`` get an offset and length, but their bytes are not concatenated.
    """

    def explode_fragments(segments: DataFrame) -> DataFrame:
        def build_fragment(line_no: Column, start: Column, length: Column) -> Column:
            return F.struct(
                line_no.alias("line_no"), start.alias("start"), length.alias("n")
            )

        first_line_no = F.col("n_before") + 1
        tail_start = F.col("size") - F.col("tail")
        head = build_fragment(first_line_no, F.lit(0).cast("bigint"), F.col("head"))
        tail = build_fragment(
            first_line_no + F.col("n_feeds"), tail_start, F.col("tail")
        )
        return segments.select("*", F.inline(F.array(head, tail))).filter(
            F.col("n") > 0
        )

    line_keys = [key, "line_no"]
    line_lengths = (
        explode_fragments(offsets).groupBy(*line_keys).agg(F.sum("n").alias("excess"))
    )
    fragment = F.substr("content", (F.col("start") + 1).cast("int"), "n").alias("part")
    fragments = explode_fragments(indexed_segments).select(
        *line_keys, (F.col("offset") + F.col("start")).alias("at"), "n", fragment
    )
    collected_fragments = F.collect_list(
        F.when(F.col("excess").isNull(), F.struct("at", "part"))
    )
    return (
        lookup(fragments, line_lengths.filter(F.col("excess") > max_bytes), line_keys)
        .groupBy(*line_keys)
        .agg(
            F.min("at").alias("byte_offset"),
            F.sum("n").alias("byte_length"),
            join_bytes(F.sort_array(collected_fragments)["part"]).alias("line"),
        )
    )
