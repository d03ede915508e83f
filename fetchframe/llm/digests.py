"""Similarity digests: compact fingerprints for estimating the overlap between two texts.

Each byte window is ranked by how unusual its entropy is. A window is selected as a feature if it is
the rarest in enough of the neighbourhoods that contain it, so selection depends only on nearby
content and is unaffected by edits elsewhere. Features are inserted into a sequence of small Bloom
filters, and digests are compared by how many more bits their filters share than expected by chance.
Based on Roussev, "Data Fingerprinting with Similarity Digests" (2010).
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fetchframe.functions.columns import ColumnOrName
from fetchframe.llm.arrays import concat_ranges, run_starts, sliding_argmin
from fetchframe.llm.corpus import map_texts

WINDOW = 32
MIN_VOTES = 8
FEATURES_PER_FILTER = 160
FILTER_BITS = 2048
_PROBES, _BITS_PER_PROBE = 5, 11
# Typical entropy of a prose window, in bits per byte. Windows further from it rank as rarer.
COMMON_ENTROPY = 3.65
# Lower entropy indicates separator lines, padding and other runs common to unrelated texts.
WEAK_ENTROPY = 1.0
# Overlap within this many standard deviations of the expected random overlap is ignored.
_NOISE = 4.0

_SCALE = 256
_BYTES_AT_ONCE = 1 << 16
_NO_WINDOW = np.iinfo(np.uint16).max


def fingerprint(text: ColumnOrName) -> Column:
    """Return a text's base64 digest, about a sixth of its size and at least 344 characters.

    The digest depends only on the text. A text shorter than one window is a single feature, and a
    null or empty text produces an empty digest.
    """
    return map_texts(digests, text)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column containing the digest of each text."""
    return docs.withColumn("fingerprint", fingerprint("text"))


def digest_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the fraction of features shared by two digests, from 0 to 1.

    Identical digests score 1, even if empty. An empty digest scores 0 against a non-empty one, and
    a null input returns null. All pairs of filters are compared, so runtime is proportional to the
    product of the digest lengths.
    """

    def compare_all(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(left_digests.to_pylist(), right_digests.to_pylist())
        return pa.array(
            [None if None in pair else compare_digests(*pair) for pair in pairs],
            pa.float64(),
        )

    return F.arrow_udf(compare_all, "double")(left, right)


def digests(texts: list[bytes]) -> list[str]:
    """Compute the similarity digest of each text."""
    features = [
        dict.fromkeys(map(xxh3_64_intdigest, windows))
        for windows in select_features(texts)
    ]
    counts = np.fromiter(map(len, features), np.int64, len(features))
    hashes = np.fromiter(
        (value for text_hashes in features for value in text_hashes),
        np.uint64,
        counts.sum(),
    )
    n_filters = -(-counts // FEATURES_PER_FILTER)
    ends = np.cumsum(n_filters)
    filter_indices = (
        concat_ranges((ends - n_filters) * FEATURES_PER_FILTER, counts)
        // FEATURES_PER_FILTER
    )
    bits = np.zeros((n_filters.sum(), FILTER_BITS), bool)
    for probe in range(_PROBES):
        bits[
            filter_indices, (hashes >> np.uint64(probe * _BITS_PER_PROBE)) % FILTER_BITS
        ] = True
    filters = np.packbits(bits, axis=1)
    return [
        b64encode(filters[start:end].tobytes()).decode()
        for start, end in pairwise([0, *ends])
    ]


def select_features(texts: list[bytes]) -> list[list[bytes]]:
    """Select each text's windows that are the rarest in at least ``MIN_VOTES`` neighbourhoods.

    A neighbourhood is ``WINDOW`` consecutive positions, so it never has windows from two texts.
    """
    padding = bytes(2 * WINDOW)
    data = b"".join([padding, *texts, padding])
    offsets = np.cumsum([len(padding), *map(len, texts)])
    has_window = np.zeros(len(data), bool)
    for start, end in pairwise(offsets.tolist()):
        has_window[start : end - WINDOW + 1] = True

    selected = [np.empty(0, np.int64)]
    for start in range(offsets[0], offsets[-1], _BYTES_AT_ONCE):
        end = min(start + _BYTES_AT_ONCE, offsets[-1])
        ranks = _window_ranks(
            np.frombuffer(data[start - WINDOW : end + 2 * WINDOW], np.uint8)
        )
        ranks[~has_window[start - WINDOW : start - WINDOW + len(ranks)]] = _NO_WINDOW
        min_positions = sliding_argmin(ranks, WINDOW)
        run_offsets = run_starts(min_positions)
        votes = np.diff(run_offsets, append=len(min_positions))
        candidates = min_positions[run_offsets[votes >= MIN_VOTES]] + start - WINDOW
        selected.append(
            candidates[
                (start <= candidates) & (candidates < end) & has_window[candidates]
            ]
        )

    positions = np.concatenate(selected)
    windows = [data[position : position + WINDOW] for position in positions.tolist()]
    bounds = pairwise(np.searchsorted(positions, offsets).tolist())
    return [
        windows[a:b] or ([text] if text else []) for text, (a, b) in zip(texts, bounds)
    ]


def compare_digests(left: str, right: str) -> float:
    """Compute ``digest_similarity`` for a single pair of digests.

    An insertion can shift features into the next filter, so each filter's overlap is summed over
    all filters of the other digest.
    """
    if left == right or not left or not right:
        return float(left == right)
    short_filters, long_filters = (
        _decode_bloom_filters(digest)
        for digest in sorted((left, right), key=lambda d: (len(d), d))
    )
    long_bit_counts = np.bitwise_count(long_filters).sum(axis=1, dtype=float)
    fill_ratios = long_bit_counts / FILTER_BITS
    short_overlap = 0.0
    long_overlaps = np.zeros(len(long_filters))
    total_bits = long_bit_counts.sum()
    for bloom_filter in short_filters:
        bit_count = float(np.bitwise_count(bloom_filter).sum())
        unset_ratio = 1 - bit_count / FILTER_BITS
        excess = (
            np.bitwise_count(long_filters & bloom_filter).sum(axis=1)
            - bit_count * fill_ratios
        )
        excess *= excess > _NOISE * np.sqrt(
            bit_count * unset_ratio * fill_ratios * (1 - fill_ratios)
        )
        short_overlap += min((excess / (1 - fill_ratios)).sum(), bit_count)
        long_overlaps += excess / unset_ratio
        total_bits += bit_count
    return float(
        (short_overlap + np.minimum(long_overlaps, long_bit_counts).sum()) / total_bits
    )


def _decode_bloom_filters(digest: str) -> np.ndarray:
    return np.frombuffer(b64decode(digest), np.uint64).reshape(-1, FILTER_BITS // 64)


def _build_entropy_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the lookup tables used to rank windows by entropy.

    A window's entropy is determined by the sum of c * log2(c) over its byte counts c. Returns the
    increment to that sum when a count grows by one, indexed by count, and the rank of each sum.
    Both are integers, so identical windows get the same rank regardless of position.
    """
    counts = np.arange(WINDOW + 1)
    terms = np.rint(_SCALE * counts * np.log2(np.maximum(counts, 1))).astype(np.int32)
    entropy = np.log2(WINDOW) - np.arange(terms[-1] + 1) / (_SCALE * WINDOW)
    rarity = np.where(entropy < WEAK_ENTROPY, -1, np.abs(entropy - COMMON_ENTROPY))
    return np.diff(terms), np.unique(-rarity, return_inverse=True)[1].astype(np.uint16)


_GAINS, _RANKS = _build_entropy_tables()


def _window_ranks(data: np.ndarray) -> np.ndarray:
    """Return the rank of the window starting at each position. Lower ranks are rarer."""
    equal_before, equal_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW):
        equal = (data[distance:] == data[:-distance]).view(np.uint8)
        equal_before[distance:] += equal
        equal_after[:-distance] += equal
    # As the window slides, one byte enters it and one leaves.
    deltas = _GAINS.take(equal_before)
    deltas[WINDOW:] -= _GAINS.take(equal_after[:-WINDOW])
    return _RANKS.take(np.cumsum(deltas)[WINDOW - 1 :])
