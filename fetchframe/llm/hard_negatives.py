"""Hard negative mining for contrastive training, using a secondary sort.

Blocks of anchors are scored against blocks of rows. Each score is packed with its anchor and row
into a binary key that sorts by anchor, descending score and id. The shuffle partitions the keys by
anchor and sorts them. Each task then makes a single pass: a positive opens a score window, and a
negative is emitted once for each window still open. Only the open windows are kept in memory.

Each block prunes keys that cannot appear in the result: those ranked after an anchor's last
positive, and those outside the top negatives of every window. Pruning is lossless and reduces the
shuffle to a few keys per anchor and block instead of one per pair.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fetchframe.llm.vectors import (
    as_long,
    as_matrices,
    replicate_to_block_pairs,
    quantize,
)
from fetchframe.plans.joins import get_shuffle_partitions
from fetchframe.plans.lineage import materialize

TRIPLETS_SCHEMA = (
    "anchor_id long, positive_id long, rank int, negative_id long, "
    "positive_score long, negative_score long"
)

# Fields: anchor id, score, is_negative, row id. Positives sort first on equal scores, because a
# negative that ties with a positive falls within its window.
_SORT_KEY_FORMAT = ">QQ?Q"
_ANCHOR_BYTES = 8
_SIGN_BIT = 1 << 63
_ANCHOR_BATCH_SIZE = 256
_KEYS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class MiningConfig:
    """Number of positives and negatives to mine, and the score window's lower bound in percent."""

    n_positives: int = 5
    n_negatives: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if (
            self.n_positives < 1
            or self.n_negatives < 1
            or not 0 <= self.min_percent <= 100
        ):
            raise ValueError("need a positive, a negative and 0 <= min_percent <= 100")

    def floor(self, positive_score: int) -> int:
        """Return the lowest score in a positive's window."""
        return -(-self.min_percent * positive_score // 100)


def mine_hard_negatives(
    anchors: DataFrame,
    rows: DataFrame,
    rule: MiningConfig = MiningConfig(),
    block_size: int = 4096,
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets with schema ``TRIPLETS_SCHEMA``.

    Both inputs need ``vec_id``, ``label`` and an integer ``vector``; other columns are ignored.
    Rows are ranked by inner product with the anchor, with ties going to the smaller id. Positives
    are the top rows with the anchor's label, excluding its own id. Each is paired with the top rows
    of other labels that score between ``min_percent`` and 100 percent of its score, ranked from 1.
    A positive with no such negatives (e.g. one scoring below 0) yields no triplets, and an empty
    input yields an empty result.

    Rows with a null id, label, vector or vector component are dropped. Rows are deduplicated by id,
    keeping the greatest vector and then label. Short vectors are zero-padded, and scores are
    clamped to the 64-bit range. ``block_size`` only affects how the work is partitioned.
    """
    anchors, rows = _prepare_vectors(anchors), _prepare_vectors(rows)
    n_anchors, n_rows = anchors.count(), rows.count()
    n_anchor_blocks, n_row_blocks = (
        max(math.ceil(n / block_size), 1) for n in (n_anchors, n_rows)
    )

    def map_block_pairs(anchor_df: DataFrame, func, schema: str) -> DataFrame:
        def process_block_pair(anchor_block: pa.Table, row_block: pa.Table) -> pa.Table:
            return func(anchor_block, row_block.sort_by("vec_id"), rule)

        block_cols = ("anchor_block", "row_block")
        left = replicate_to_block_pairs(
            anchor_df, "anchor_block", n_anchor_blocks, "row_block", n_row_blocks
        )
        right = replicate_to_block_pairs(
            rows, "row_block", n_row_blocks, "anchor_block", n_anchor_blocks
        )
        return (
            left.groupBy(*block_cols)
            .cogroup(right.groupBy(*block_cols))
            .applyInArrow(process_block_pair, schema)
        )

    rank = F.row_number().over(Window.partitionBy("vec_id").orderBy(F.desc("score")))
    top_scores = (
        map_block_pairs(anchors, _top_positive_scores, "vec_id long, score long")
        .withColumn("place", rank)
        .filter(F.col("place") <= rule.n_positives)
        .groupBy("vec_id")
        .agg(F.collect_set("score").alias("window_tops"))
    )
    keys = map_block_pairs(
        materialize(anchors.join(top_scores, "vec_id")), _candidate_keys, "key binary"
    )

    n_keys = n_anchors * n_row_blocks * rule.n_positives * (rule.n_negatives + 1)
    n_partitions = max(math.ceil(n_keys / _KEYS_PER_TASK), get_shuffle_partitions(rows))
    sorted_rdd = keys.rdd.map(
        lambda row: (bytes(row[0]), None)
    ).repartitionAndSortWithinPartitions(
        n_partitions, lambda key: zlib.crc32(key[:_ANCHOR_BYTES])
    )
    triplets = sorted_rdd.keys().mapPartitions(
        lambda partition: read_triplets(partition, rule)
    )
    return rows.sparkSession.createDataFrame(
        triplets, TRIPLETS_SCHEMA, verifySchema=False
    )


def mine_embeddings(
    embeddings: DataFrame,
    is_anchor: Column,
    rule: MiningConfig = MiningConfig(),
    scale: int = 256,
) -> DataFrame:
    """Run ``mine_hard_negatives`` within one table, quantizing ``embedding`` by ``scale``.

    Rows with a non-finite component are dropped.
    """
    vectors = embeddings.withColumn("vector", quantize("embedding", scale))
    return mine_hard_negatives(vectors.filter(is_anchor), vectors, rule)


def pack_key(anchor_id: int, score: int, is_negative: bool, row_id: int) -> bytes:
    """Pack int64 values into a key sorted by anchor, descending score, ``is_negative`` and row."""
    return struct.pack(
        _SORT_KEY_FORMAT,
        anchor_id + _SIGN_BIT,
        _SIGN_BIT - 1 - score,
        is_negative,
        row_id + _SIGN_BIT,
    )


@dataclass
class _OpenWindow:
    positive: int
    top: int
    floor: int
    n_emitted: int = 0


def read_triplets(keys: Iterable[bytes], rule: MiningConfig) -> Iterator[tuple]:
    """Stream ``TRIPLETS_SCHEMA`` rows from sorted keys, yielding each when its negative is read.

    Windows close in FIFO order: an earlier window's floor and emitted count are at least as high.
    """
    current_anchor_id = None
    n_opened = 0
    windows = deque()
    for key in keys:
        anchor_id, inverted_score, is_negative, row_id = struct.unpack(
            _SORT_KEY_FORMAT, key
        )
        anchor_id = anchor_id - _SIGN_BIT
        score = _SIGN_BIT - 1 - inverted_score
        row_id = row_id - _SIGN_BIT
        if anchor_id != current_anchor_id:
            current_anchor_id = anchor_id
            n_opened = 0
            windows = deque()
        while windows and (
            score < windows[0].floor or windows[0].n_emitted == rule.n_negatives
        ):
            windows.popleft()
        if is_negative:
            for window in windows:
                window.n_emitted += 1
                yield anchor_id, window.positive, window.n_emitted, row_id, window.top, score
        elif n_opened < rule.n_positives:
            n_opened += 1
            windows.append(_OpenWindow(row_id, score, rule.floor(score)))


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    column_types = {"vec_id": "long", "vector": "array<long>", "label": "string"}
    vectors = vectors.select(
        *(F.col(name).cast(dtype) for name, dtype in column_types.items())
    ).dropna()
    valid_vectors = vectors.filter(F.forall("vector", lambda x: x.isNotNull()))
    deduplicated = valid_vectors.groupBy("vec_id").agg(
        F.max(F.struct("vector", "label")).alias("row")
    )
    return materialize(deduplicated.select("vec_id", "row.*"))


def _score_anchors(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple]:
    """Yield each anchor's id, row scores, positive mask and negative mask."""
    if not len(anchors) or not len(rows):
        return
    anchor_ids = anchors["vec_id"].to_pylist()
    row_ids = rows["vec_id"].to_numpy()
    labels = pa.concat_arrays([*anchors["label"].chunks, *rows["label"].chunks])
    anchor_labels, row_labels = np.split(
        labels.dictionary_encode().indices, [len(anchors)]
    )
    anchor_matrix, row_matrix = as_matrices(anchors["vector"], rows["vector"])
    for start in range(0, len(anchors), _ANCHOR_BATCH_SIZE):
        batch_scores = as_long(
            anchor_matrix[start : start + _ANCHOR_BATCH_SIZE] @ row_matrix.T
        )
        for i, scores in enumerate(batch_scores, start):
            is_negative = row_labels != anchor_labels[i]
            yield anchor_ids[i], scores, ~is_negative & (
                row_ids != anchor_ids[i]
            ), is_negative


def _top_k_indices(scores: np.ndarray, is_eligible: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the k highest eligible scores. Ties go to the lower index."""
    indices = np.flatnonzero(is_eligible)
    if len(indices) > k:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    return indices[np.argsort(~scores[indices], kind="stable")[:k]]


def _top_positive_scores(
    anchors: pa.Table, rows: pa.Table, rule: MiningConfig
) -> pa.Table:
    top_scores = [
        (anchor_id, score)
        for anchor_id, scores, is_positive, _ in _score_anchors(anchors, rows)
        for score in scores[
            _top_k_indices(scores, is_positive, rule.n_positives)
        ].tolist()
    ]
    return pa.table(
        list(np.array(top_scores, np.int64).reshape(-1, 2).T), ["vec_id", "score"]
    )


def _candidate_keys(anchors: pa.Table, rows: pa.Table, rule: MiningConfig) -> pa.Table:
    keys, row_ids = [], rows["vec_id"].to_pylist()
    scored = zip(_score_anchors(anchors, rows), anchors["window_tops"].to_pylist())
    for (anchor_id, scores, is_positive, is_negative), positive_scores in scored:
        selected = [
            _top_k_indices(
                scores, is_positive & (scores >= min(positive_scores)), rule.n_positives
            )
        ]
        for positive_score in positive_scores:
            in_window = (
                is_negative
                & (scores <= positive_score)
                & (scores >= rule.floor(positive_score))
            )
            selected.append(_top_k_indices(scores, in_window, rule.n_negatives))
        keys += (
            pack_key(anchor_id, int(scores[i]), bool(is_negative[i]), row_ids[i])
            for i in np.unique(np.concatenate(selected)).tolist()
        )
    return pa.table([pa.array(keys, pa.binary())], ["key"])
