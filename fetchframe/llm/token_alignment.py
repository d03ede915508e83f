"""Token alignment between two tokenizers (A and B) for cross-tokenizer distillation.

Both token sequences decode to the same bytes. An as-of merge matches each token to the other
tokenizer's token covering its first byte; merging in both directions yields every *overlap*. An
overlap whose tokens end at the same byte ends a *group*. A *link* pairs an A token with a B token
from the same group.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fetchframe.llm.arrays import join_by_offsets, concat_ranges
from fetchframe.llm.corpus import text_bytes, unique_column_name, with_text_columns
from fetchframe.llm.tokenizer_pairs import PairEncoder, TokenizerFiles, Tokens
from fetchframe.plans.lineage import release_materialized, materialize

# An id pair is packed into one integer: the B id in the low ID_BITS bits and the A id above them.
ID_BITS = 20

_ALIGNMENT_SCHEMA = (
    "n_a long, n_b long, n_overlaps long, n_groups long, n_links long, groups binary, "
    "id_pairs array<long>, pair_links array<long>"
)
_SPANS_SCHEMA = (
    "a_ends array<int>, b_ends array<int>, overlaps array<struct<a:int,b:int>>"
)
# Delimiters in ``groups``: between ids, after the last A id, after the last B id, and at the end.
_SEPARATORS = (",", "|", ";", "")


def align_tokens(
    docs: DataFrame, files: TokenizerFiles, spans: bool = False
) -> DataFrame:
    """Encode each ``text``, prefixed with a space, with both tokenizers and add alignment columns.

    ``groups`` serialises the ids by group, as ``a1,a2|b1;a3|b2,b3``. ``n_a``, ``n_b``,
    ``n_overlaps``, ``n_groups`` and ``n_links`` are counts. ``id_pairs`` holds the sorted distinct
    linked id pairs, packed as ``a << ID_BITS | b``, and ``pair_links`` their link counts. ``spans``
    adds each token's end byte offset, as ``a_ends`` and ``b_ends``, and the ``overlaps`` as
    zero-based token positions.

    A text has no tokens if it is null, empty or fails to round-trip through either tokenizer (for
    example, if it contains U+2581). Such rows get zeros and empty values. Special tokens in the
    input are treated as plain text.
    """
    schema = f"{_ALIGNMENT_SCHEMA}, {_SPANS_SCHEMA}" if spans else _ALIGNMENT_SCHEMA
    aligned_df = with_text_columns(
        docs, _Aligner(files, spans), schema, text=text_bytes()
    )
    return aligned_df.withColumn("groups", F.col("groups").cast("string"))


def count_id_pairs(aligned_df: DataFrame) -> DataFrame:
    """Count the documents (``n_documents``) with each linked ``pair`` of ``a_id`` and ``b_id``.

    ``is_best`` flags the most frequent pairs per A id. Duplicate rows count as separate documents.
    """
    pairs_df = aligned_df.select(F.explode("id_pairs").alias("pair"))
    counts_df = materialize(
        pairs_df.groupBy("pair").agg(F.count("*").alias("n_documents"))
    )
    id_columns = {
        "a_id": F.shiftright("pair", ID_BITS),
        "b_id": F.col("pair") % (1 << ID_BITS),
    }
    counts_df = counts_df.withColumns(id_columns)
    # Safe to broadcast: at most one row per vocabulary id.
    max_counts_df = F.broadcast(
        counts_df.groupBy("a_id").agg(F.max("n_documents").alias("highest"))
    )
    is_best = (F.col("n_documents") == F.col("highest")).alias("is_best")
    return counts_df.join(max_counts_df, "a_id").select(
        "pair", "a_id", "b_id", "n_documents", is_best
    )


def score_links(
    aligned_df: DataFrame, max_broadcast_pairs: int = 1_000_000
) -> DataFrame:
    """Score each document's links by corpus frequency, replacing its pair list columns.

    ``n_best`` counts links whose pair is the most frequent for its A id, including ties, and
    ``count_sum`` sums the document frequency of each link's pair. Both are 0 if there are no
    links. The input is materialized once, so drop unneeded wide columns first.

    Pairs with at least ``1 / max_broadcast_pairs`` of all occurrences are broadcast, which caps
    their number at ``max_broadcast_pairs``. The rest include no hot keys and use a sort-merge join.
    """
    row_id_col = unique_column_name(aligned_df, "row")
    indexed_df = materialize(
        aligned_df.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    counts_df = materialize(count_id_pairs(indexed_df).drop("a_id", "b_id"))
    n_occurrences = counts_df.agg(F.sum("n_documents")).first()[0] or 0
    is_common = F.col("n_documents") >= n_occurrences / max_broadcast_pairs

    exploded_pairs = F.inline(F.arrays_zip("id_pairs", "pair_links")).alias(
        "pair", "n_links"
    )
    scores = {
        "n_best": F.col("n_links") * F.col("is_best").cast("long"),
        "count_sum": F.col("n_links") * F.col("n_documents"),
    }
    score_sums = [F.sum(score).alias(name) for name, score in scores.items()]
    # Aggregate each document's common pairs into one null-pair row; keep one row per rare pair.
    partial_df = materialize(
        indexed_df.select(row_id_col, exploded_pairs)
        .join(F.broadcast(counts_df.where(is_common)), "pair", "left")
        .groupBy(
            row_id_col,
            F.when(F.col("n_documents").isNull(), F.col("pair")).alias("pair"),
        )
        .agg(F.sum("n_links").alias("n_links"), *score_sums)
    )
    rare_df = partial_df.drop(*scores).join(
        counts_df.where(~is_common).hint("merge"), "pair"
    )
    score_dfs = [partial_df.where(F.col("pair").isNull()), rare_df.withColumns(scores)]
    combined_df = DataFrame.unionByName(
        *(df.select(row_id_col, *scores) for df in score_dfs)
    )
    totals_df = materialize(
        combined_df.groupBy(row_id_col).agg(
            *(F.sum(name).alias(name) for name in scores)
        )
    )
    release_materialized(counts_df, partial_df)
    base_df = indexed_df.drop("id_pairs", "pair_links", *scores)
    scored_df = base_df.join(totals_df.hint("merge"), row_id_col, "left").drop(
        row_id_col
    )
    return scored_df.withColumns({name: F.zeroifnull(name) for name in scores})


class _Aligner:
    """Computes the ``align_tokens`` columns for a batch. Tokenizers are built once per task."""

    def __init__(self, files: TokenizerFiles, spans: bool):
        self._files, self._spans = files, spans

    @cached_property
    def _encoder(self) -> PairEncoder:
        encoder = PairEncoder(self._files)
        if encoder.n_ids > 1 << ID_BITS:
            raise ValueError(f"a vocabulary may have {1 << ID_BITS} ids")
        return encoder

    @cached_property
    def _spellings(self) -> pa.Array:
        ids = range(self._encoder.n_ids)
        return pa.array(
            (f"{token_id}{separator}" for token_id in ids for separator in _SEPARATORS),
            pa.large_binary(),
        )

    def __call__(self, block: pa.RecordBatch) -> list:
        a, b = self._encoder.encode(block["text"].to_pylist())
        a_indices, b_indices = _find_overlaps(a, b)
        is_group_end = a.ends[a_indices] == b.ends[b_indices]
        # Start offset of each group in A and B, followed by the final end offset.
        a_bounds, b_bounds = (
            np.append(0, np.sort(indices[is_group_end]) + 1)
            for indices in (a_indices, b_indices)
        )
        group_offsets = np.searchsorted(a_bounds, a.offsets)
        link_offsets = np.append(0, np.cumsum(np.diff(a_bounds) * np.diff(b_bounds)))[
            group_offsets
        ]
        columns = [
            np.diff(a.offsets),
            np.diff(b.offsets),
            np.bincount(a.documents()[a_indices], minlength=len(block)),
            np.diff(group_offsets),
            np.diff(link_offsets),
            self._spelled_groups(a, b, a_bounds, b_bounds),
            *_count_linked_pairs(a, b, a_bounds, b_bounds),
        ]
        return (
            [*columns, *_spans(a, b, a_indices, b_indices)] if self._spans else columns
        )

    def _spelled_groups(
        self, a: Tokens, b: Tokens, a_bounds: np.ndarray, b_bounds: np.ndarray
    ) -> pa.Array:
        a_codes = a.ids * len(_SEPARATORS)
        b_codes = b.ids * len(_SEPARATORS)
        a_codes[a_bounds[1:] - 1] += _SEPARATORS.index("|")
        b_codes[b_bounds[1:] - 1] += _SEPARATORS.index(";")
        b_codes[np.unique(b.offsets)[1:] - 1] += 1
        sizes = np.column_stack([np.diff(a_bounds), np.diff(b_bounds)]).ravel()
        is_a = np.tile([True, False], len(a_bounds) - 1).repeat(sizes)
        codes = np.empty(len(is_a), np.int32)
        codes[is_a], codes[~is_a] = a_codes, b_codes
        return join_by_offsets(self._spellings.take(codes), a.offsets + b.offsets)


def _find_overlaps(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs of A and B tokens whose byte ranges overlap.

    In each pair, one token covers the other's start. Pairs with the same start are matched by both
    as-of merges, so the second match is dropped.
    """
    frames = [
        pd.DataFrame({"document": tokens.documents(), "start": tokens.starts})
        for tokens in (a, b)
    ]

    def find_covering_tokens(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
        right = right.assign(position=np.arange(len(right)))
        return pd.merge_asof(left, right, on="start", by="document")[
            "position"
        ].to_numpy()

    a_to_b = find_covering_tokens(*frames)
    b_to_a = find_covering_tokens(*reversed(frames))
    unaligned_b = np.flatnonzero(a.starts[b_to_a] != b.starts)
    return np.append(np.arange(len(a_to_b)), b_to_a[unaligned_b]), np.append(
        a_to_b, unaligned_b
    )


def _count_linked_pairs(
    a: Tokens, b: Tokens, a_bounds: np.ndarray, b_bounds: np.ndarray
) -> list[pa.Array]:
    """Return each text's distinct linked id pairs and the link count of each pair."""
    is_large_group = np.diff(a_bounds) * np.diff(b_bounds) > 256
    a_positions, a_groups, a_weights = _get_group_members(a, a_bounds, is_large_group)
    b_positions, b_groups, b_weights = _get_group_members(b, b_bounds, is_large_group)
    b_sizes = np.bincount(b_groups, minlength=len(is_large_group))
    fanout = b_sizes[a_groups]
    b_indices = concat_ranges((np.cumsum(b_sizes) - b_sizes)[a_groups], fanout)
    key_prefixes = (a.documents() << ID_BITS | a.ids)[a_positions] << ID_BITS
    links = key_prefixes.repeat(fanout) | b.ids[b_positions][b_indices]

    pairs, counts = np.unique(links, return_counts=True)
    if is_large_group.any():
        extra_counts = a_weights.repeat(fanout) * b_weights[b_indices] - 1
        np.add.at(
            counts,
            pairs.searchsorted(links[extra_counts > 0]),
            extra_counts[extra_counts > 0],
        )
    offsets = pairs.searchsorted(np.arange(len(a.offsets)) << 2 * ID_BITS).astype(
        np.int32
    )
    columns = pairs % (1 << 2 * ID_BITS), counts
    return [pa.ListArray.from_arrays(offsets, values) for values in columns]


def _get_group_members(
    tokens: Tokens, bounds: np.ndarray, is_large_group: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return token positions, their group indices and their weights.

    Tokens in large groups are deduplicated by id and weighted by count. A and B may never share a
    boundary within a run of one repeated character, which would otherwise produce a number of
    links quadratic in the run length.
    """
    groups = np.arange(len(is_large_group)).repeat(np.diff(bounds))
    dedup_positions = np.flatnonzero(is_large_group[groups])
    weights = np.ones(len(groups), np.int64)
    keys = groups[dedup_positions] << ID_BITS | tokens.ids[dedup_positions]
    _, first_indices, counts = np.unique(keys, return_index=True, return_counts=True)
    weights[dedup_positions] = 0
    weights[dedup_positions[first_indices]] = counts
    positions = np.flatnonzero(weights)
    return positions, groups[positions], weights[positions]


def _spans(
    a: Tokens, b: Tokens, a_indices: np.ndarray, b_indices: np.ndarray
) -> list[pa.Array]:
    """Build the ``_SPANS_SCHEMA`` columns, with byte and token offsets relative to each text."""

    def to_list_array(offsets: np.ndarray, values) -> pa.Array:
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

    text_starts = np.append(0, a.ends)[a.offsets]
    ends = [
        (tokens.ends - text_starts[tokens.documents()]).astype(np.int32)
        for tokens in (a, b)
    ]
    # The alignment is monotonic, so sorting A and B independently preserves the pairs.
    a_indices, b_indices = np.sort(a_indices), np.sort(b_indices)
    doc_indices = a.documents()[a_indices]
    local_indices = [
        (indices - tokens.offsets[doc_indices]).astype(np.int32)
        for indices, tokens in ((a_indices, a), (b_indices, b))
    ]
    overlaps = to_list_array(
        a_indices.searchsorted(a.offsets),
        pa.StructArray.from_arrays(local_indices, ["a", "b"]),
    )
    return [
        to_list_array(a.offsets, ends[0]),
        to_list_array(b.offsets, ends[1]),
        overlaps,
    ]
