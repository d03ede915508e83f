"""Remove boilerplate lines using log-parser-style template mining.

Each line is routed through a fixed-depth parse tree: by token count, then by leading tokens, then
by the positions of its variables (numbers, dates and ids, which are masked up front). Within a
leaf, a template is a line with some of its other tokens replaced by wildcards, provided that enough
stay fixed. Based on He et al., "Drain: An Online Log Parsing Approach with Fixed Depth Tree" (2017).

Drain merges the lines of a leaf sequentially. Here a line recurs if any of its templates does, so
the result is independent of line order. An aggregation finds the tokens that are frequent at their
position in a leaf. These form a line's *shape*, and a recurring template can contain no others.
Only distinct shapes with enough tokens are shuffled to the leaf's task, each with a few supporting
documents. A leaf with many shapes is first partitioned by their rarest tokens, which loses no
templates. Groups that are still too large are searched in parts, as described in ``crowds``.

The lines of an article with many near duplicates recur just like boilerplate. Dropping them
everywhere would remove the article from the corpus, so the original document keeps them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from fetchframe.llm import crowds
from fetchframe.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    as_batch,
    join_results,
    flat_map_texts,
    keyed_texts,
    text_bytes,
    with_text_columns,
)
from fetchframe.llm.crowds import GROUP_KEY
from fetchframe.llm.templates import Leaf
from fetchframe.plans.joins import lookup, get_shuffle_partitions
from fetchframe.plans.lineage import release_materialized, materialize

WILDCARD = b"<*>"

_DIGITS = b"0123456789"
_DIGIT_RUN = re.compile(rb"[0-9]+")
_LETTER = re.compile(rb"[A-Za-z\x80-\xff]")
_MAX_VARIABLE_LENGTH = 64
_SUPPORT_SALT_BUCKETS = 16
_LEAF_COLUMNS = ("leaf", "n_cells", "n_fixed")
_LINES_SCHEMA = (
    f"{KEY_SCHEMA}, line int, leaf long, n_cells int, n_fixed int, tokens array<int>"
)
_TEMPLATES_SCHEMA = "member long, wild array<int>, introduced_by long"
_TOKEN_BITS = 32
_BATCH_ROWS = 1000
_RESULT_SCHEMA = (
    "n_lines long, n_dropped long, templates array<string>, kept_text binary"
)


def drop_template_lines(
    docs: DataFrame,
    min_documents: int = 5,
    leading_tokens: int = 2,
    similarity: float = 0.65,
    keep_originals: bool = True,
    max_shapes: int = 1000,
) -> DataFrame:
    """Drop every line matching a template that occurs in at least ``min_documents`` documents.

    A template preserves the token count, the ``leading_tokens`` and at least a ``similarity``
    fraction of the non-variable tokens, at any position. Identical texts count as one document, so
    neither exact duplicates nor repeats within a document cause lines to be dropped. Lines are split
    on line feeds. Blank lines are neither counted nor dropped, and null or empty text has no lines.

    A short ASCII token containing a digit is a variable. In other tokens, such as a sentence in a
    script without spaces, only the digits are masked. A line with more than twice as many variables
    as words is treated as data and left unmasked.

    A document introduces a recurring line if no document with a smaller id matches any of the line's
    recurring templates. With ``keep_originals``, a document keeps the lines it introduces if they
    total more bytes than its non-recurring lines. They are then considered original content that
    others copied rather than boilerplate.

    Adds ``n_lines``, ``n_dropped``, ``templates`` and ``kept_text`` (the remaining lines, unchanged).
    ``templates`` holds one recurring template per dropped line, with no unnecessary wildcards unless
    its leaf has more than ``max_shapes`` shapes. ``max_shapes`` never affects which lines are dropped.
    """
    if min_documents < 2 or leading_tokens < 0 or not 0 < similarity <= 1:
        raise ValueError(
            "need min_documents >= 2, leading_tokens >= 0 and 0 < similarity <= 1"
        )
    parse = partial(_parse_lines, leading_tokens, similarity)
    all_lines = materialize(flat_map_texts(keyed_texts(docs), parse, _LINES_SCHEMA))
    # Materialize aggregates before joining so that Spark can split skewed keys.
    # They grow with the corpus, so they are never broadcast.
    leaves = materialize(
        all_lines.groupBy("leaf").count().where(F.col("count") >= min_documents)
    )
    lines = materialize(all_lines.join(leaves.hint("merge"), "leaf", "left_semi"))
    release_materialized(all_lines, leaves)

    variants = lines.withColumn("variant", F.xxhash64("leaf", "tokens"))
    shapes = _compute_line_shapes(variants, min_documents)
    candidates = variants.join(shapes.hint("merge"), "variant")
    line_shapes = materialize(candidates.select(*KEY, "line", "shape"))
    release_materialized(lines)

    templates = _find_recurring_templates(
        line_shapes, shapes, min_documents, max_shapes
    )
    by_document = line_shapes.join(templates.hint("merge"), "shape").groupBy(*KEY)
    introduces = F.col("doc").eqNullSafe(F.col("introduced_by")).alias("introduces")
    mark = F.struct("line", "wild", introduces)
    marks = materialize(
        by_document.agg(F.sort_array(F.collect_set(mark)).alias("marks"))
    )
    release_materialized(shapes, line_shapes, templates)

    marked, result_col = join_results(docs, marks)
    remove_lines = partial(_remove_marked_lines, leading_tokens, keep_originals)
    result = with_text_columns(
        marked,
        remove_lines,
        _RESULT_SCHEMA,
        text=text_bytes(),
        marks=F.col(result_col).marks,
    )
    return result.withColumn("kept_text", F.col("kept_text").cast("string")).drop(
        result_col
    )


def _compute_line_shapes(lines: DataFrame, min_documents: int) -> DataFrame:
    """Compute each distinct line's frequent ``cells``, rarest first, and their ``shape`` hash.

    A cell is a (position, token) pair. Lines with too few frequent cells are filtered out.
    """
    variant_counts = materialize(
        lines.groupBy("variant", *_LEAF_COLUMNS, "tokens").count()
    )
    tokens = variant_counts.select(
        "*", F.posexplode("tokens").alias("position", "token")
    )
    cell = F.shiftleft(F.col("position").cast("long"), _TOKEN_BITS) + F.col("token")
    cells = tokens.withColumn("cell", cell)
    # A cell's line count is an upper bound on its document count, so no recurring cell is pruned.
    cell_counts = cells.groupBy("leaf", "cell").agg(F.sum("count").alias("n_lines"))
    frequent_cells = materialize(cell_counts.where(F.col("n_lines") >= min_documents))
    matched_cells = cells.join(frequent_cells.hint("merge"), ["leaf", "cell"])
    by_rarity = F.sort_array(F.collect_list(F.struct("n_lines", "cell")))["cell"]
    variant_cells = matched_cells.groupBy("variant", *_LEAF_COLUMNS).agg(
        by_rarity.alias("cells")
    )
    candidates = variant_cells.where(F.size("cells") >= F.col("n_fixed"))
    shapes = materialize(candidates.withColumn("shape", F.xxhash64("leaf", "cells")))
    release_materialized(variant_counts, frequent_cells)
    return shapes


def _find_recurring_templates(
    lines: DataFrame, shapes: DataFrame, min_documents: int, max_shapes: int
) -> DataFrame:
    """Return the shapes that match a recurring template, with its wildcard positions in ``wild``.

    ``introduced_by`` is the shape's first document, or null if an earlier document matches any of
    its recurring templates.
    """
    shape_docs = materialize(_get_supporting_documents(lines, "shape", min_documents))
    first_docs = (
        shape_docs.groupBy("shape").agg(F.min("doc").alias("first")).hint("merge")
    )
    mine_templates = partial(_mine_group_templates, shape_docs, min_documents)

    def aggregate_by_shape(matches: DataFrame) -> DataFrame:
        is_new = F.bool_and(F.col("introduced_by").eqNullSafe(F.col("first")))
        most_specific = F.min(F.struct(F.size("wild"), "wild"))["wild"].alias("wild")
        introduced_by = F.when(is_new, F.min("first")).alias("introduced_by")
        return materialize(
            matches.join(first_docs, "shape")
            .groupBy("shape")
            .agg(most_specific, introduced_by)
        )

    members = _build_search_groups(shapes.drop("variant").distinct(), max_shapes)
    group_sizes = members.groupBy("group").agg(F.count_distinct("member").alias("size"))
    large_groups = materialize(group_sizes.where(F.col("size") > max_shapes))
    if large_groups.isEmpty():
        templates = aggregate_by_shape(mine_templates(members))
    else:
        large_group_members = crowds.with_group_stats(
            lookup(members, large_groups, "group", "inner").join(first_docs, "shape")
        )
        small_group_members = lookup(members, large_groups, "group", "left_anti")
        partitioned = materialize(
            small_group_members.unionByName(
                crowds.split_large_groups(large_group_members, max_shapes)
            )
        )
        templates = aggregate_by_shape(mine_templates(partitioned))
        is_unresolved = "wild IS NULL OR introduced_by IS NOT NULL AND NOT is_founder"
        unresolved = materialize(
            large_group_members.join(templates.hint("merge"), "shape", "left").where(
                is_unresolved
            )
        )
        if not unresolved.isEmpty():
            candidates = _build_search_groups(
                crowds.find_candidate_shapes(large_group_members, unresolved),
                max_shapes,
            )
            templates = aggregate_by_shape(
                templates.unionByName(mine_templates(candidates))
            )
        release_materialized(large_group_members, partitioned, unresolved)
    release_materialized(shape_docs, large_groups)
    return templates


def _mine_group_templates(
    sightings: DataFrame, min_documents: int, members: DataFrame
) -> DataFrame:
    """Return ``(shape, wild, introduced_by)`` for each group where a shape matches a template."""
    shape_members = members.select("shape", "member")
    member_docs = _get_supporting_documents(
        sightings.join(shape_members.hint("merge"), "shape"), "member", min_documents
    )
    doc_keys = member_docs.groupBy("member").agg(
        F.collect_list(F.struct(*KEY)).alias("keys")
    )
    distinct_members = (
        members.drop("shape").distinct().join(doc_keys.hint("merge"), "member")
    )
    # Set the partition count explicitly because member rows are small but expensive to process.
    n_partitions = get_shuffle_partitions(members)
    by_group = distinct_members.repartition(n_partitions, "group").sortWithinPartitions(
        *GROUP_KEY
    )
    schema = to_arrow_schema(StructType.fromDDL(_TEMPLATES_SCHEMA))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _search(batches, min_documents)
        while chunk := list(islice(rows, _BATCH_ROWS)):
            yield as_batch(zip(*chunk), schema)

    matches = lookup(
        shape_members,
        by_group.mapInArrow(search_partition, _TEMPLATES_SCHEMA).hint("merge"),
        "member",
        "inner",
    )
    return matches.drop("member")


def _get_supporting_documents(
    lines: DataFrame, group_col: str, min_documents: int
) -> DataFrame:
    """Return the first ``min_documents`` documents per ``group_col``, enough to test recurrence."""

    def limit_per_group(df: DataFrame, *salt_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(group_col, *salt_cols).orderBy(*KEY)
        )
        return df.withColumn("place", row_number).where(
            F.col("place") <= min_documents
        )[group_col, *KEY]

    distinct_docs = lines.groupBy(group_col, "checksum").agg(F.min("doc").alias("doc"))
    # Each task emits its own first rows. Salt the key to merge a frequent line's rows in two stages.
    salt = F.spark_partition_id() % _SUPPORT_SALT_BUCKETS
    return limit_per_group(
        limit_per_group(distinct_docs.withColumn("pool", salt), "pool")
    )


def _build_search_groups(shapes: DataFrame, max_shapes: int) -> DataFrame:
    """Assign each ``shape`` as a ``member`` of one or more groups, with the relevant ``cells``.

    Each leaf starts as one group. While a group has too many members, each member is replicated to
    one subgroup per cell that could be a template's next rarest, discarding the rarer cells. Shapes
    that share a template therefore stay together along that template's cells. Shapes with the same
    remaining cells collapse into one member.

    Search cost is at worst quadratic in the member count, and a group is split only if that halves
    the cost. Lines from near duplicates would all stay together, but their templates are found
    immediately.
    """
    initial_columns = {
        "group": F.col("leaf"),
        "taken": F.array().cast("array<long>"),
        "rest": F.col("cells"),
    }
    pending = shapes.withColumns(initial_columns)["shape", *GROUP_KEY, "taken", "rest"]
    finalized = []
    n_missing = F.col("n_fixed") - F.size("taken")
    cell = F.get("rest", "at")
    remaining_cells = F.slice("rest", F.col("at") + 2, F.size("rest"))
    subgroup_columns = {
        "group": F.xxhash64("group", cell),
        "taken": F.array_append("taken", cell),
        "rest": F.when(n_missing > 1, remaining_cells).otherwise(F.array()),
    }

    def split_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
        positions = F.explode(F.sequence(F.lit(0), F.size("rest") - n_missing))
        exploded = lookup(df, groups, "group", "left_semi").withColumn("at", positions)
        return exploded.withColumns(
            {"parent": F.col("group"), **subgroup_columns}
        ).drop("at")

    size = F.count_distinct(F.xxhash64("rest")).alias("size")
    while True:
        pending = materialize(pending)
        large_groups = materialize(
            pending.groupBy("group").agg(size).where(F.col("size") > max_shapes)
        )
        if not large_groups.isEmpty():
            subgroup_sizes = (
                split_groups(pending, large_groups).groupBy("parent", "group").agg(size)
            )
            costs = (
                subgroup_sizes.groupBy("parent")
                .agg(F.sum(F.col("size") ** 2))
                .toDF("group", "cost")
            )
            large_groups = materialize(
                large_groups.join(costs, "group").where("2 * cost <= pow(size, 2)")
            )
        if large_groups.isEmpty():
            break
        finalized.append(lookup(pending, large_groups, "group", "left_anti"))
        pending = split_groups(pending, large_groups).drop("parent")
    member = F.xxhash64("group", "rest")
    cells = F.sort_array(F.concat("taken", "rest"))
    all_members = reduce(DataFrame.unionByName, finalized, pending)
    return all_members.select(
        "shape", *GROUP_KEY, member.alias("member"), cells.alias("cells")
    )


def _search(batches: Iterator[pa.RecordBatch], min_documents: int) -> Iterator[tuple]:
    """Yield ``_TEMPLATES_SCHEMA`` rows from batches of members sorted by group."""

    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            groups = zip(*(batch[name].to_pylist() for name in GROUP_KEY))
            cells = batch["cells"].to_numpy(zero_copy_only=False)
            keys = (
                list(map(itemgetter(*KEY), member_keys))
                for member_keys in batch["keys"].to_pylist()
            )
            yield from zip(groups, batch["member"].to_pylist(), cells, keys)

    for (_, n_cells, n_fixed), group in groupby(iter_rows(), itemgetter(0)):
        _, members, lines, keys = zip(*group)
        leaf = Leaf(lines, keys, n_fixed, min_documents)
        for member, line, (first_doc, _) in zip(members, lines, map(min, keys)):
            if template := leaf.template(line):
                wildcard_positions = set(range(n_cells)) - {
                    cell >> _TOKEN_BITS for cell in template
                }
                is_new = leaf.template(line, before=first_doc) is None
                yield member, sorted(wildcard_positions), first_doc if is_new else None


def _tokenize_line(line: bytes) -> list[bytes]:
    tokens = line.split()
    if line.translate(None, _DIGITS) == line:
        return tokens
    masked = [
        token if token.translate(None, _DIGITS) == token else _mask_token(token)
        for token in tokens
    ]
    words = islice(
        filter(_LETTER.search, masked), n_variables := masked.count(WILDCARD)
    )
    return masked if n_variables <= 2 * len(list(words)) else tokens


def _mask_token(token: bytes) -> bytes:
    is_variable = token.isascii() and len(token) <= _MAX_VARIABLE_LENGTH
    return WILDCARD if is_variable else _DIGIT_RUN.sub(WILDCARD, token)


def _parse_lines(
    leading_tokens: int, similarity: float, block: pa.RecordBatch
) -> Iterator:
    """Parse each non-blank line into its leaf, token hashes and required number of fixed tokens.

    Position 0 represents all the leading tokens, so it is constant within a leaf.
    """
    rows = []
    for *key, text in zip(*(block[name].to_pylist() for name in (*KEY, "text"))):
        for line_number, tokens in enumerate(map(_tokenize_line, text.split(b"\n"))):
            if not (n_tokens := len(tokens)):
                continue
            variable_positions = []
            if WILDCARD in tokens:
                variable_positions = [
                    i for i, token in enumerate(tokens) if token == WILDCARD
                ]
            branch = b"%d %r" % (n_tokens, variable_positions)
            leaf = xxh3_64_intdigest(b" ".join([branch, *tokens[:leading_tokens]])) >> 1
            hashes = [0] + [
                xxh32_intdigest(token) >> 1 for token in tokens[leading_tokens:]
            ]
            max_wildcards = int(
                round((1 - similarity) * (n_tokens - len(variable_positions)), 9)
            )
            rows.append(
                (
                    *key,
                    line_number,
                    leaf,
                    len(hashes),
                    max(len(hashes) - max_wildcards, 1),
                    hashes,
                )
            )
    return zip(*rows)


def _remove_marked_lines(
    leading_tokens: int, keep_originals: bool, block: pa.RecordBatch
) -> Iterator:
    """Remove the recurring lines listed in ``marks`` and return the ``_RESULT_SCHEMA`` columns."""
    rows = []
    for text, marks in zip(block["text"].to_pylist(), block["marks"].to_pylist()):
        lines, marks = text.split(b"\n"), marks or []
        if keep_originals and _is_original(lines, marks):
            marks = [mark for mark in marks if not mark["introduces"]]
        dropped = {mark["line"]: mark["wild"] for mark in marks}
        templates = [
            _format_template(lines[i], positions, leading_tokens)
            for i, positions in dropped.items()
        ]
        kept_text = b"\n".join(
            line for line_number, line in enumerate(lines) if line_number not in dropped
        )
        rows.append(
            (
                sum(map(bool, map(bytes.strip, lines))),
                len(dropped),
                templates,
                kept_text,
            )
        )
    return zip(*rows)


def _is_original(lines: list[bytes], marks: list[dict]) -> bool:
    """Check whether the recurring lines a text introduces exceed its non-recurring lines in bytes."""
    recurring_bytes = sum(len(lines[mark["line"]]) for mark in marks)
    introduced_bytes = sum(
        len(lines[mark["line"]]) for mark in marks if mark["introduces"]
    )
    return introduced_bytes > sum(map(len, lines)) - recurring_bytes


def _format_template(
    line: bytes, wildcard_positions: list[int], leading_tokens: int
) -> str:
    """Format a line as a template, with wildcards at ``wildcard_positions``."""
    tokens = _tokenize_line(line)
    for position in wildcard_positions:
        tokens[leading_tokens + position - 1] = WILDCARD
    return b" ".join(tokens).decode(errors="replace")
