"""Vectorized whitespace tokenization that avoids creating a Python object per word."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from fetchframe.llm.arrays import split_at_offsets


class Words:
    """The words of a batch of texts, stored as offsets into a single buffer.

    Attributes:
        data: The concatenated texts, with a space before and after each.
        starts, ends: The start and end byte offsets of each word in ``data``.
        text_starts: The byte offset of each text in ``data``, followed by the buffer length.
        offsets: The index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower_case: bool = False):
        texts = texts.to_numpy(zero_copy_only=False)
        self.data = b" ".join([b"", *texts, b""])
        if lower_case:
            self.data = self.data.lower()
        codes = np.frombuffer(self.data, np.uint8)
        is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
        self._edges = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.text_starts = np.cumsum([0, *map(len, texts)]) + np.arange(
            1, len(texts) + 2
        )
        self.offsets = np.searchsorted(self._edges, self.text_starts) // 2

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def spelled(self) -> pa.Array:
        """The bytes of each word."""
        return split_at_offsets(self.data, np.append(0, self._edges)).take(
            np.arange(1, 2 * len(self), 2)
        )

    def numbers(self) -> np.ndarray:
        """Return a dictionary-encoded ID for each word. IDs are comparable only within this batch."""
        return self.spelled.dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        encoded = self.spelled.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]

    def passages(self, start_indices: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Return the source text of each span, given its first word's index and its word count."""
        bounds = zip(
            self.starts[start_indices].tolist(),
            self.ends[start_indices + lengths - 1].tolist(),
        )
        return [self.data[start:end] for start, end in bounds]
