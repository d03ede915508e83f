"""A hierarchical index for Hamming distance search over 64-bit fingerprints.

Fingerprints are sorted by Gray code rank, so neighbours share many bits. Each internal node stores
the bits common to all its children as a mask and a pattern, so each bit is stored once per
root-to-leaf path. A search accumulates the Hamming distance as it descends and prunes a subtree as
soon as the distance exceeds the threshold. Based on Tang et al.,
"Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from fetchframe.llm.arrays import concat_ranges, run_starts
from fetchframe.llm.components import merge_labels

_FAN_OUT = 4
_VISITS_AT_ONCE = 1 << 17


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit code in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


@dataclass
class _TreeLevel:
    """The ordered nodes of one tree level. ``mask`` excludes bits stored in a node's ancestors."""

    pattern: np.ndarray
    mask: np.ndarray
    first_leaf: np.ndarray
    first_child: np.ndarray | None = None
    n_children: np.ndarray | None = None


class GrayIndex:
    """An index with one tree per fingerprint bucket. All trees are built and searched together."""

    def __init__(self, fingerprints: np.ndarray, buckets: np.ndarray):
        order = np.lexsort((gray_rank(fingerprints), buckets))
        self.fingerprints = fingerprints[order]
        buckets = buckets[order]
        self._root_of_leaf = np.unique(buckets, return_inverse=True)[1]
        level = _TreeLevel(
            self.fingerprints, ~np.zeros_like(fingerprints), np.arange(len(order))
        )
        self._levels = [level]
        while len(bucket_starts := run_starts(buckets)) < len(buckets):
            index_in_bucket = concat_ranges(
                np.zeros_like(bucket_starts),
                np.diff(bucket_starts, append=len(buckets)),
            )
            starts = np.flatnonzero(index_in_bucket % _FAN_OUT == 0)
            level = _build_parent_level(level, starts)
            buckets = buckets[starts]
            self._levels.append(level)

    def groups(self, max_distance: int) -> np.ndarray:
        """Label each of ``fingerprints`` with the lowest index in its connected component.

        Fingerprints in a bucket are connected if they differ in at most ``max_distance`` bits. Each
        is queried against those before it. Subtrees entirely within its own component are skipped,
        which avoids pairwise comparisons in large clusters of near-duplicates.
        """
        labels = np.arange(len(self.fingerprints))
        subtree_labels = self._owners(labels)
        initial_distances = np.zeros(len(labels), np.uint8)
        stack = [
            (
                len(self._levels) - 1,
                labels.copy(),
                self._root_of_leaf,
                initial_distances,
            )
        ]
        while stack:
            height, *frontier = stack.pop()
            if len(frontier[0]) > _VISITS_AT_ONCE:
                stack.append((height, *(array[_VISITS_AT_ONCE:] for array in frontier)))
            queries, nodes, distances = (array[:_VISITS_AT_ONCE] for array in frontier)

            level = self._levels[height]
            differing_bits = (
                self.fingerprints[queries] ^ level.pattern[nodes]
            ) & level.mask[nodes]
            distances = distances + np.bitwise_count(differing_bits)
            is_candidate = (
                (distances <= max_distance)
                & (level.first_leaf[nodes] < queries)
                & (subtree_labels[height][nodes] != labels[queries])
            )
            if not is_candidate.any():
                continue
            queries = queries[is_candidate]
            nodes = nodes[is_candidate]
            distances = distances[is_candidate]
            if height == 0:
                labels = merge_labels(labels, queries, nodes)
                subtree_labels = self._owners(labels)
            else:
                n_children = level.n_children[nodes]
                children = concat_ranges(level.first_child[nodes], n_children)
                stack.append(
                    (
                        height - 1,
                        queries.repeat(n_children),
                        children,
                        distances.repeat(n_children),
                    )
                )
        return labels

    def _owners(self, labels: np.ndarray) -> list[np.ndarray]:
        """Return, per level, the label shared by all leaves of each node, or -1 if they differ."""
        subtree_labels = [labels]
        for level in self._levels[1:]:
            min_labels = np.minimum.reduceat(subtree_labels[-1], level.first_child)
            max_labels = np.maximum.reduceat(subtree_labels[-1], level.first_child)
            subtree_labels.append(np.where(min_labels == max_labels, min_labels, -1))
        return subtree_labels


def _build_parent_level(children: _TreeLevel, starts: np.ndarray) -> _TreeLevel:
    """Build a parent for each run of children beginning at ``starts``, moving shared bits to it."""
    ones = np.bitwise_and.reduceat(children.pattern & children.mask, starts)
    zeros = np.bitwise_and.reduceat(~children.pattern & children.mask, starts)
    n_children = np.diff(starts, append=len(children.mask))
    children.mask = children.mask & ~(ones | zeros).repeat(n_children)
    return _TreeLevel(
        ones, ones | zeros, children.first_leaf[starts], starts, n_children
    )
