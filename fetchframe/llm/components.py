"""Distributed connected components, with no limit on graph or component size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fetchframe.plans.lineage import release_materialized, materialize

LINKS_SCHEMA = "node long, parent long"


def connected_components(
    links_df: DataFrame, links_per_task: int = 500_000
) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in a ``(node, parent)`` edge list.

    The root is the smallest node in its component. In each iteration, every task contracts a
    bounded number of links. Each node then keeps only its smallest parent, its other parents are
    linked to that one, and pointer jumping moves all links up one level. The loop converges when
    only star graphs remain, after a number of iterations roughly logarithmic in the longest path.
    """
    links_df = materialize(links_df)
    while True:
        num_partitions = max(math.ceil(links_df.count() / links_per_task), 1)
        stars_df = materialize(
            _contract_links(links_df.coalesce(num_partitions), links_per_task)
        )
        release_materialized(links_df)
        # Materialize so both sides of each join are plain shuffles and Spark can split skewed keys.
        roots_df = materialize(
            stars_df.groupBy("node").agg(F.min("parent").alias("root"))
        )
        joined_df = stars_df.join(roots_df, "node").join(
            roots_df.toDF("parent", "above"), "parent", "left"
        )
        is_min_parent = F.col("parent") == F.col("root")
        if joined_df.filter(~is_min_parent | F.col("above").isNotNull()).count() == 0:
            release_materialized(stars_df)
            return roots_df
        source_node = F.when(is_min_parent, F.col("node")).otherwise(F.col("root"))
        links_df = materialize(
            joined_df.select(source_node, F.coalesce("above", "parent")).toDF(
                *stars_df.columns
            )
        )
        release_materialized(stars_df, roots_df)


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each ``(left, right)`` pair, labelling each set with its smallest index."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        left_labels = labels[left]
        right_labels = labels[right]
        np.minimum.at(
            labels,
            np.maximum(left_labels, right_labels),
            np.minimum(left_labels, right_labels),
        )
        while not np.array_equal(compressed_labels := labels[labels], labels):
            labels = compressed_labels
    return labels


def star_links(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return minimal ``LINKS_SCHEMA`` rows linking each node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = nodes[
        merge_labels(
            np.arange(len(nodes)), endpoints[: len(left)], endpoints[len(left) :]
        )
    ]
    return pa.table(
        {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
    )


def _contract_links(links_df: DataFrame, buffer_size: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffer, n_links = [first_batch], len(first_batch)
            while n_links < buffer_size and (batch := next(batches, None)) is not None:
                buffer.append(batch)
                n_links += len(batch)
            endpoints = (
                column.to_numpy() for column in pa.Table.from_batches(buffer).columns
            )
            yield from star_links(*endpoints).to_batches()

    return links_df.mapInArrow(contract_partition, LINKS_SCHEMA)
