"""Substring deduplication with sharded Aho-Corasick automata.

Each shard finds its repeated passages by exact comparison and compiles them into a word-level
automaton. Documents are streamed through the automata one segment at a time (see ``stretches``),
so each segment is scanned only by the one automaton that can match it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby, pairwise

import ahocorasick
from pyspark.sql import DataFrame

from fetchframe.llm.stretches import Shard, remove_repeats


def remove_repeated_phrases(
    docs: DataFrame,
    window: int = 35,
    separator: str | None = None,
    piece_size: int | None = None,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    All occurrences are removed, whether within a document, across documents or in duplicate rows.
    Repeats are detected in the input only, not in the text left after removal. Nothing is removed
    from null, empty or short texts.

    Adds ``n_words``, ``n_repeated`` and ``n_removed`` (the last two are equal here), ``repeats``
    (zero-based, end-exclusive word ranges) and ``kept_text``. In ``kept_text``, the remaining words
    keep their trailing whitespace, or are joined by ``separator`` if one is given. ``piece_size``
    affects only how the work is partitioned.
    """
    return remove_repeats(docs, window, _locate_phrases, False, separator, piece_size)


def _locate_phrases(shard: Shard, window: int) -> Iterator[tuple[int, int, int, bool]]:
    symbols = shard.symbols.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    segments = [symbols[start:end] for start, end in pairwise(shard.offsets.tolist())]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for passage in _find_repeated_passages(Counter(segments), window):
        automaton.add_word(passage)
    if not len(automaton):
        return
    automaton.make_automaton()
    for row, segment in enumerate(segments):
        # A segment is shorter than two windows, so all its matches overlap.
        if matches := list(automaton.iter(segment)):
            match_start = min(end_index + 1 - length for end_index, length in matches)
            yield row, match_start, matches[-1][0] + 1, True


def _find_repeated_passages(segment_counts: Counter[str], window: int) -> Iterator[str]:
    """Yield the maximal substrings of each segment in which every window occurs at least twice."""

    def get_ngrams(segment: str) -> list[str]:
        return [
            segment[start : start + window]
            for start in range(len(segment) - window + 1)
        ]

    ngram_counts = Counter(chain.from_iterable(map(get_ngrams, segment_counts)))
    for segment, count in segment_counts.items():
        if count > 1:
            yield segment
            continue
        start = 0
        for is_repeated, run in groupby(
            ngram_counts[ngram] > 1 for ngram in get_ngrams(segment)
        ):
            n_windows = len(list(run))
            if is_repeated:
                yield segment[start : start + n_windows + window - 1]
            start += n_windows
