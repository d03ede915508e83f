"""Passage deduplication with sparse suffix arrays.

Only suffixes that start at a minimiser are indexed (see ``stretches``); identical passages have
one at the same offset. Each shard sorts its suffixes and computes the longest common prefix (LCP)
of adjacent entries, then does the same for the preceding words in reverse order. A match is
extended in both directions and accepted if the combined length reaches the minimum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from fetchframe.llm.stretches import Shard, remove_repeats


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    separator: str | None = None,
    piece_size: int | None = None,
) -> DataFrame:
    """Deduplicate passages of at least ``min_words`` words, keeping the first occurrence of each.

    Occurrences are ordered by id, then position; texts that share an id are ordered by checksum,
    and null ids by text hash. Rows with the same id and text are treated as one document, not as
    duplicates of each other. Nothing is removed from null, empty or short texts.

    Adds ``n_words``, ``n_repeated`` (words in any occurrence), ``repeats`` (their zero-based,
    end-exclusive ranges), ``n_removed`` (words in later occurrences) and ``kept_text``. Words in
    ``kept_text`` retain their trailing whitespace, or are joined by ``separator`` if provided.
    ``piece_size`` only affects partitioning, not the result.
    """
    return remove_repeats(
        docs, min_words, _locate_passages, True, separator, piece_size
    )


class _SuffixArray:
    """Sparse suffix array of word sequences read in one direction from the given positions."""

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int
    ):
        offsets = np.arange(max(lengths.max(), 1))
        in_bounds = offsets < lengths[:, None]
        words = symbols.take(starts[:, None] + step * offsets, mode="clip") * in_bounds
        self._order = np.argsort(
            words.astype(">u4").view(f"S{4 * len(offsets)}").ravel()
        )
        words = words[self._order]
        matches_previous = (words[1:] == words[:-1]) & (words[1:] > 0)
        self._common = np.logical_and.accumulate(matches_previous, axis=1).sum(axis=1)

    def classes(self, n_words: int) -> np.ndarray:
        """Return a class id per sequence, shared by those with the same first ``n_words`` words."""
        class_ids = np.zeros(len(self._order), np.int64)
        class_ids[self._order[1:]] = np.cumsum(self._common < n_words)
        return class_ids


def _locate_passages(
    shard: Shard, min_words: int
) -> Iterator[tuple[int, int, int, bool]]:
    rows = np.array(
        list({location: row for row, location in enumerate(shard.places)}.values())
    )
    left_lengths = shard.leads[rows]
    right_lengths = np.diff(shard.offsets)[rows] - left_lengths
    minimisers = shard.offsets[rows] + left_lengths
    forward_index = _SuffixArray(shard.symbols, minimisers, right_lengths, 1)
    reverse_index = _SuffixArray(shard.symbols, minimisers - 1, left_lengths, -1)

    # Column n flags suffixes with a match extending n words left and min_words - n words right.
    is_duplicate = np.zeros((len(rows), left_lengths.max() + 1), bool)
    has_earlier = np.zeros_like(is_duplicate)
    for n_left in range(is_duplicate.shape[1]):
        candidates = np.flatnonzero(
            (left_lengths >= n_left) & (right_lengths >= min_words - n_left)
        )
        passage_ids = forward_index.classes(min_words - n_left) * len(
            rows
        ) + reverse_index.classes(n_left)
        unique = np.unique_all(passage_ids[candidates])
        is_duplicate[candidates, n_left] = unique.counts[unique.inverse_indices] > 1
        has_earlier[np.delete(candidates, unique.indices), n_left] = True

    for match_mask, removed in (
        (is_duplicate & ~has_earlier, False),
        (has_earlier, True),
    ):
        has_match = match_mask.any(axis=1)
        max_left = match_mask.shape[1] - 1 - match_mask[has_match, ::-1].argmax(axis=1)
        min_left = match_mask[has_match].argmax(axis=1)
        spans = (
            rows[has_match],
            left_lengths[has_match] - max_left,
            left_lengths[has_match] - min_left + min_words,
        )
        for row, start, end in np.column_stack(spans).tolist():
            yield row, start, end, removed
