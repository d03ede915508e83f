"""Exact top-k inner-product search using Fagin's threshold algorithm.

Rows and queries are partitioned into blocks of bounded size, and every query block is searched
against every row block. A row block is indexed as one sorted list per dimension. The search scans
each list from its highest-contributing end, scores every row it encounters, and stops when the
upper bound at the current depth falls below the k-th best score. Per-block results are then merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fetchframe.llm.arrays import concat_ranges
from fetchframe.llm.vectors import as_long, as_matrices, replicate_to_block_pairs
from fetchframe.plans.lineage import materialize

_QUERY_BATCH_SIZE = 128


def top_k_inner_products(
    queries: DataFrame, rows: DataFrame, k: int, block_size: int = 4096
) -> DataFrame:
    """Return the k highest-scoring rows per query as ``(query_id, rank, vec_id, score)``.

    Both inputs need a ``vec_id`` and an integer ``vector`` column; other columns are ignored.
    Self-matches (same id) are excluded. Ranks start at 1 and ties are broken by ascending id.
    If there are fewer than k rows, all are returned; an empty input gives an empty result.

    Rows with a null id, vector or vector element are dropped. Duplicate ids keep the maximum
    vector. Short vectors are zero-padded, and scores are clamped to the 64-bit integer range.
    ``block_size`` only affects partitioning, not the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, rows = _clean_vectors(queries), _clean_vectors(rows)
    n_query_blocks, n_row_blocks = (
        max(math.ceil(df.count() / block_size), 1) for df in (queries, rows)
    )
    queries = replicate_to_block_pairs(
        queries, "query_block", n_query_blocks, "row_block", n_row_blocks
    )
    rows = replicate_to_block_pairs(
        rows, "row_block", n_row_blocks, "query_block", n_query_blocks
    )

    def search_block_pair(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        return _search_block(query_block, row_block.sort_by("vec_id"), k)

    block_keys = ("query_block", "row_block")
    block_pairs = queries.groupBy(*block_keys).cogroup(rows.groupBy(*block_keys))
    candidates_df = block_pairs.applyInArrow(
        search_block_pair, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


class SortedLists:
    """Index of a matrix's rows, with one ascending sorted list per column."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.rows_scored = 0
        self._order = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._order, axis=0)

    def top(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and scores of each query's top k rows; earlier rows win ties.

        All queries share one scan whose depth doubles each iteration. A query stops once its
        threshold is strictly below its k-th score, since an equal threshold allows an unseen tie.
        """
        n_rows = len(self.vectors)
        k = min(k, n_rows)
        scores = self._scores(queries, np.arange(k))
        top_k = _select_top_k(np.broadcast_to(np.arange(k), scores.shape), scores, k)
        seen = np.arange(n_rows) < k
        active = np.flatnonzero((queries != 0).any(axis=1))
        depth = 0
        while len(active) and not seen.all():
            weights = queries[active]
            scan_range = slice(depth, 2 * depth + 1)
            depth = min(2 * depth + 1, n_rows)
            is_candidate = np.zeros(n_rows, bool)
            is_candidate[self._order[::-1][scan_range, (weights > 0).any(axis=0)]] = (
                True
            )
            is_candidate[self._order[scan_range, (weights < 0).any(axis=0)]] = True
            new_rows = np.flatnonzero(is_candidate & ~seen)
            seen[new_rows] = True

            scores = self._scores(weights, new_rows)
            positions = np.hstack(
                [top_k[0][active], np.broadcast_to(new_rows, scores.shape)]
            )
            scores = np.hstack([top_k[1][active], scores])
            top_k[0][active], top_k[1][active] = _select_top_k(positions, scores, k)
            frontier = np.where(
                weights > 0, self._values[-depth], self._values[depth - 1]
            )
            threshold = as_long((weights * frontier).sum(axis=1))
            active = active[threshold >= top_k[1][active, -1]]
        return top_k

    def _scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        self.rows_scored += len(rows)
        return as_long(queries @ self.vectors[rows].T)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    return materialize(
        vectors.filter(is_valid).groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )


def _search_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(rows):
        query_ids = queries["vec_id"].to_numpy()
        row_ids = rows["vec_id"].to_numpy()
        weights, vectors = as_matrices(queries["vector"], rows["vector"])
        index = SortedLists(vectors)
        for start in range(0, len(weights), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            # Fetch k + 1 rows because one may be a self-match.
            positions, scores = index.top(weights[batch], k + 1)
            hits = np.stack(
                np.broadcast_arrays(query_ids[batch, None], row_ids[positions], scores)
            )
            results.append(hits[:, hits[0] != hits[1]])
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _select_top_k(
    positions: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top k entries per query, by descending score and then ascending position."""
    is_candidate = scores >= np.partition(scores, -k, axis=1)[:, [-k]]
    counts = is_candidate.sum(axis=1)
    positions = positions[is_candidate]
    scores = scores[is_candidate]
    order = np.lexsort((positions, ~scores, np.arange(len(counts)).repeat(counts)))
    top_indices = order[
        concat_ranges(np.cumsum(counts) - counts, np.full_like(counts, k))
    ]
    return positions[top_indices].reshape(-1, k), scores[top_indices].reshape(-1, k)
