"""Frequent template mining over the lines of a single leaf.

A *cell* is a (position, token) pair encoded as one integer. A template is a set of cells. It is
frequent if enough documents (the minimum support) contain a line with all of its cells.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache, partial

import numpy as np

from fetchframe.llm.arrays import run_starts

_CACHED_BITS = 1 << 28


class Leaf:
    """Inverted index over distinct lines, each a sorted array of cells with its document keys.

    An *occurrence* is a (document, line) pair. Occurrences are numbered in document order, and
    sets of them are stored as integer bitsets.
    """

    def __init__(
        self,
        lines: list[np.ndarray],
        keys: list[list[tuple]],
        n_fixed: int,
        min_documents: int,
    ):
        self._n_fixed = n_fixed
        self._min_documents = min_documents
        occurrences = sorted(
            (*key, line) for line, doc_keys in enumerate(keys) for key in doc_keys
        )
        occurrences = np.array(occurrences, np.int64)
        self._ids = occurrences[:, 0].copy()
        is_new_doc = (occurrences[1:, :-1] != occurrences[:-1, :-1]).any(axis=1)
        self._documents = np.append(0, np.cumsum(is_new_doc))
        self._starts = np.searchsorted(self._documents, self._documents).tolist()

        occurrence_lines = [lines[line] for line in occurrences[:, -1]]
        cells = np.concatenate(occurrence_lines)
        order = np.argsort(cells, kind="stable")
        postings = np.arange(len(occurrence_lines)).repeat(
            [len(line) for line in occurrence_lines]
        )[order]
        starts = run_starts(cells[order])
        self._holders = dict(
            zip(cells[order[starts]].tolist(), np.split(postings, starts[1:]))
        )
        self._bits = lru_cache(_CACHED_BITS // len(occurrence_lines))(
            partial(_to_bitset, self._holders)
        )

    def template(self, line: np.ndarray, before: int | None = None) -> list[int] | None:
        """Return a maximal frequent template made of the line's cells.

        The template has at least ``n_fixed`` cells and, if ``before`` is given, occurs in a
        document with an id less than ``before``. Returns None only if no such template exists.
        """
        n_earlier = (
            len(self._ids) if before is None else int(self._ids.searchsorted(before))
        )
        if not n_earlier or self._documents[-1] + 1 < self._min_documents:
            return None
        cells = sorted(line.tolist(), key=lambda cell: -len(self._holders[cell]))
        # A greedy pass by descending frequency resolves most lines; the rest need the full search.
        if len(template := self._grown(cells, n_earlier)) >= self._n_fixed:
            return template
        if (seed_cells := self._core(cells, n_earlier)) is None:
            return None
        return self._grown(
            sorted(cells, key=lambda cell: cell not in seed_cells), n_earlier
        )

    def _grown(self, cells: list[int], n_earlier: int) -> list[int]:
        """Build a template greedily, skipping cells that would make it infrequent."""
        template = []
        support = -1
        earlier_mask = (1 << n_earlier) - 1
        for cell in cells:
            new_support = support & self._bits(cell)
            if new_support == support or (
                new_support & earlier_mask and self._are_enough(new_support)
            ):
                template.append(cell)
                support = new_support
        return template

    def _are_enough(self, occurrences: int) -> bool:
        for _ in range(self._min_documents):
            if not occurrences:
                return False
            occurrences &= (1 << self._starts[occurrences.bit_length() - 1]) - 1
        return True

    def _core(self, cells: list[int], n_earlier: int) -> set[int] | None:
        """Find any frequent template in ``cells``, which must be sorted by descending frequency."""
        posting_lists = [self._holders[cell] for cell in cells]
        # Prefix filter: a line sharing ``n_fixed`` cells has one beyond the first ``n_fixed - 1``.
        candidates = np.unique(np.concatenate(posting_lists[self._n_fixed - 1 :]))
        lookups = (
            postings.take(postings.searchsorted(candidates), mode="clip")
            for postings in posting_lists
        )
        shared = np.stack([lookup == candidates for lookup in lookups])
        while True:
            shared[shared.sum(axis=1) < self._min_documents] = False
            if (is_candidate := shared.sum(axis=0) >= self._n_fixed).all():
                break
            candidates, shared = candidates[is_candidate], shared[:, is_candidate]

        overlaps = defaultdict(set)
        earlier_overlaps = set()
        for occurrence, bits in zip(
            candidates.tolist(), np.packbits(shared.T, 1, bitorder="little")
        ):
            overlap = int.from_bytes(bits.tobytes(), "little")
            overlaps[overlap].add(int(self._documents[occurrence]))
            if occurrence < n_earlier:
                earlier_overlaps.add(overlap)
        if (template_bits := self._search(overlaps, earlier_overlaps)) is None:
            return None
        return {cell for bit, cell in enumerate(cells) if template_bits >> bit & 1}

    def _search(self, overlaps: dict[int, set[int]], seeds: set[int]) -> int | None:
        """Find a frequent subset of one of the ``seeds`` bitsets with at least ``n_fixed`` bits.

        Each step of the depth-first search intersects with one more document's overlap, so the
        depth is at most ``min_documents``. Exhausted overlaps are pruned from later combinations.
        """

        def sort_by_bit_count(candidates) -> list[int]:
            return sorted(candidates, key=lambda bits: (bits.bit_count(), bits))

        stack = [(overlaps, sort_by_bit_count(seeds))]
        while stack:
            overlaps, pending = stack[-1]
            if not pending:
                stack.pop()
                continue
            bits, projected = pending.pop(), defaultdict(set)
            for other, documents in overlaps.items():
                if (intersection := bits & other).bit_count() >= self._n_fixed:
                    projected[intersection] |= documents
            del overlaps[bits]
            if len(supporting_docs := projected[bits]) >= self._min_documents:
                return bits
            if len(set().union(*projected.values())) >= self._min_documents:
                children = (
                    intersection
                    for intersection, documents in projected.items()
                    if not documents <= supporting_docs
                )
                stack.append((projected, sort_by_bit_count(children)))
        return None


def _to_bitset(holders: dict[int, np.ndarray], cell: int) -> int:
    flags = np.zeros(holders[cell][-1] + 1, bool)
    flags[holders[cell]] = True
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")
