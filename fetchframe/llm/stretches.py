"""Co-locate identical word sequences in small shards without shuffling every sequence.

A *window* is a fixed number of consecutive words. Its *anchor* is its minimiser: the short word
n-gram with the lowest hash. Identical windows have the same anchor at the same offset. Adjacent
windows usually share an anchor and are merged into a *stretch* (analogous to a super-k-mer).

Stretches are sharded by anchor; those with a unique anchor cannot match and are filtered out.
Skewed anchors are salted to split their stretches into *pieces*. Each piece is searched as usual
and also emits one 128-bit digest per distinct window, which is used to find matches across pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from fetchframe.llm.arrays import (
    split_at_offsets,
    join_by_offsets,
    concat_ranges,
    run_starts,
    sliding_argmin,
)
from fetchframe.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    as_batch,
    join_results,
    flat_map_texts,
    keyed_texts,
    text_bytes,
    with_text_columns,
)
from fetchframe.llm.words import Words
from fetchframe.plans.joins import get_shuffle_partitions
from fetchframe.plans.lineage import release_materialized, materialize

_WINDOW_WORDS_PER_PIECE = 35_000
_PIECES_PER_SHARD = 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ANCHORS_SCHEMA = f"{KEY_SCHEMA}, anchor long, start int, length int, lead int"
_STRETCHES_SCHEMA = (
    f"{KEY_SCHEMA}, shard long, start int, lead int, is_split boolean, text binary"
)
_MATCHES_SCHEMA = f"{KEY_SCHEMA}, start int, end int, removed boolean, digest binary"
_RESULT_SCHEMA = (
    "n_words long, n_repeated long, n_removed long, "
    "repeats array<struct<start:int,end:int>>, kept_text binary"
)


class Shard:
    """Stretches in corpus order. Each is at least one window long and shorter than two.

    Attributes:
        symbols: Concatenated words of all stretches, dictionary-encoded as ids starting at 1.
        offsets: Start offset of each stretch in ``symbols``, followed by the final end offset.
        leads: Number of words before the anchor in each stretch.
        places: Document key and start position of each stretch; unique except for duplicate rows.
    """

    def __init__(self, stretches: pa.Table):
        words = Words(stretches["text"])
        self.symbols = words.numbers() + 1
        self.offsets = words.offsets
        self.leads = stretches["lead"].to_numpy()
        self.places = list(
            zip(*(stretches[name].to_numpy().tolist() for name in (*KEY, "start")))
        )


# Takes a shard and the window length, and yields (stretch index, start word, end word, remove flag)
# spans covering every window that occurs more than once in the shard.
RepeatLocator = Callable[[Shard, int], Iterable[tuple[int, int, int, bool]]]


def remove_repeats(
    docs: DataFrame,
    window: int,
    locator: RepeatLocator,
    keep_first: bool,
    separator: str | None,
    piece_size: int | None,
) -> DataFrame:
    """Run ``locator`` on every shard and add the deduplication results to the documents.

    ``keep_first`` indicates whether ``locator`` keeps the first occurrence of a window, so the
    same policy applies across pieces. ``piece_size`` is the number of stretches per piece.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    piece_size = piece_size or max(_WINDOW_WORDS_PER_PIECE // window, 1)
    routed_df, routes_col = join_results(docs, _routes(docs, window, piece_size))
    routed_df = keyed_texts(routed_df, F.col(routes_col)["routes"].alias("routes"))
    stretches_df = flat_map_texts(routed_df, _cut, _STRETCHES_SCHEMA)
    matches_schema = to_arrow_schema(StructType.fromDDL(_MATCHES_SCHEMA))

    def search_shard(shard: pa.Table) -> pa.Table:
        return pa.table(as_batch(zip(*_search(shard, window, locator)), matches_schema))

    matches_df = _resolve_digest_matches(
        stretches_df.groupBy("shard").applyInArrow(search_shard, _MATCHES_SCHEMA),
        keep_first,
    )
    spans = F.collect_set(F.struct("start", "end", "removed")).alias("spans")
    # Both joins with the documents are in the same plan, so Spark shuffles the texts only once.
    annotated_df, spans_col = join_results(docs, matches_df.groupBy(*KEY).agg(spans))
    remove_spans = partial(
        _remove_spans, None if separator is None else separator.encode()
    )
    result_df = with_text_columns(
        annotated_df,
        remove_spans,
        _RESULT_SCHEMA,
        text=text_bytes(),
        spans=F.col(spans_col)["spans"],
    )
    return result_df.withColumn("kept_text", F.col("kept_text").cast("string")).drop(
        spans_col
    )


def _routes(docs: DataFrame, window: int, piece_size: int) -> DataFrame:
    """Assign a shard to each stretch with a non-unique anchor, and group them by document."""
    anchors_df = materialize(
        flat_map_texts(
            keyed_texts(docs), partial(_compute_anchors, window), _ANCHORS_SCHEMA
        )
    )
    duplicate_anchors_df = materialize(
        anchors_df.groupBy("anchor").count().where(F.col("count") > 1)
    )
    n_stretches = duplicate_anchors_df.agg(F.sum("count")).first()[0] or 0
    n_shards = max(
        n_stretches // (_PIECES_PER_SHARD * piece_size), get_shuffle_partitions(docs)
    )

    n_pieces = F.ceil(F.col("count") / piece_size)
    shard = F.pmod(
        F.xxhash64("anchor", F.pmod(F.xxhash64(*KEY, "start"), n_pieces)), n_shards
    )
    route = F.struct(
        shard.alias("shard"), "start", "length", "lead", (n_pieces > 1).alias("split")
    )
    by_document = anchors_df.join(duplicate_anchors_df, "anchor").groupBy(*KEY)
    routes_df = materialize(by_document.agg(F.collect_set(route).alias("routes")))
    release_materialized(anchors_df, duplicate_anchors_df)
    return routes_df


def _compute_anchors(window: int, block: pa.RecordBatch) -> list:
    """Compute the anchor and position of each stretch in the block, one row per stretch."""
    words = Words(block["text"])
    hashes = words.hashes()
    doc_starts = words.offsets[:-1]
    n_windows = np.maximum(np.diff(words.offsets) - window + 1, 0)
    if not n_windows.any():
        return []
    ngram_size = max(window // 3, 1)
    ngram_hashes = np.zeros(len(hashes) - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= _HASH_MULTIPLIER

    window_starts = concat_ranges(doc_starts, n_windows)
    minimisers = sliding_argmin(ngram_hashes >> np.uint64(32), window - ngram_size + 1)[
        window_starts
    ]
    run_offsets = run_starts(minimisers)
    starts = window_starts[run_offsets]
    anchors = minimisers[run_offsets]
    rows = np.arange(len(block)).repeat(n_windows)[run_offsets]
    lengths = np.diff(run_offsets, append=len(minimisers)) + window - 1
    keys = (block[name].take(rows) for name in KEY)
    position_columns = starts - doc_starts[rows], lengths, anchors - starts
    return [*keys, ngram_hashes[anchors].view(np.int64), *position_columns]


def _cut(block: pa.RecordBatch) -> list:
    """Extract the text of each routed stretch, one row per stretch."""
    # Two rows per key are enough to detect a duplicate; any more would all land in the same piece.
    row_numbers = block.select(KEY).to_pandas().groupby(list(KEY)).cumcount()
    block = block.filter(row_numbers.to_numpy() < 2)
    words = Words(block["text"])
    rows, shards, starts, lengths, leads, is_split = _flatten_struct_lists(
        block["routes"]
    )
    texts = words.passages(words.offsets[rows] + starts, lengths)
    return [
        *(block[name].take(rows) for name in KEY),
        shards,
        starts,
        leads,
        is_split,
        texts,
    ]


def _search(
    stretches: pa.Table, window: int, locator: RepeatLocator
) -> Iterator[tuple]:
    """Yield the shard's matches, then a digest for each window's first occurrence in a piece."""
    stretches = stretches.sort_by([(name, "ascending") for name in (*KEY, "start")])
    shard = Shard(stretches)
    for row, offset, end, removed in locator(shard, window):
        *key, start = shard.places[row]
        yield *key, start + offset, start + end, removed, None

    seen_texts, seen_digests = set(), set()
    texts = stretches["text"].to_numpy()
    for row in np.flatnonzero(stretches["is_split"]):
        if texts[row] in seen_texts:
            continue
        seen_texts.add(texts[row])
        words, (*key, start) = texts[row].split(), shard.places[row]
        for offset in range(len(words) - window + 1):
            digest = xxh3_128_digest(b" ".join(words[offset : offset + window]))
            if digest not in seen_digests:
                seen_digests.add(digest)
                yield *key, start + offset, start + offset + window, None, digest


def _resolve_digest_matches(matches_df: DataFrame, keep_first: bool) -> DataFrame:
    """Keep within-shard matches and digests shared by pieces. A piece emits each digest once."""
    is_match = F.col("digest").isNull()
    window_spec = Window.partitionBy("digest", F.when(is_match, F.hash(*KEY))).orderBy(
        *KEY, "start"
    )
    flagged_df = matches_df.withColumns(
        {
            "has_earlier": F.lag("doc").over(window_spec).isNotNull(),
            "has_later": F.lead("doc").over(window_spec).isNotNull(),
        }
    )
    removed = F.coalesce("removed", F.col("has_earlier") | F.lit(not keep_first))
    is_duplicate = is_match | F.col("has_earlier") | F.col("has_later")
    return flagged_df.where(is_duplicate).withColumn("removed", removed)


def _remove_spans(separator: bytes | None, block: pa.RecordBatch) -> list:
    """Remove the flagged spans from each text and return the ``_RESULT_SCHEMA`` columns."""
    words = Words(block["text"])
    rows, starts, ends, is_removed = _flatten_struct_lists(block["spans"])
    starts = starts + words.offsets[rows]
    ends = ends + words.offsets[rows]
    repeated_indices = np.flatnonzero(_ranges_to_mask(starts, ends, len(words)))
    kept_indices = np.flatnonzero(
        ~_ranges_to_mask(starts[is_removed], ends[is_removed], len(words))
    )
    kept_offsets = np.searchsorted(kept_indices, words.offsets)
    if separator is None:
        # Split each text into leading whitespace, words with trailing whitespace, and the added space.
        bounds = np.concatenate(
            [words.text_starts, words.starts, words.text_starts[1:] - 1]
        )
        leading_indices = words.offsets[:-1] + 2 * np.arange(len(block))
        part_indices = (
            kept_indices + 1 + 2 * np.arange(len(block)).repeat(np.diff(kept_offsets))
        )
        kept_parts = split_at_offsets(words.data, np.sort(bounds)).take(
            np.sort(np.append(leading_indices, part_indices))
        )
        texts = join_by_offsets(kept_parts, kept_offsets + np.arange(len(block) + 1))
    else:
        texts = join_by_offsets(
            words.spelled.take(kept_indices), kept_offsets, separator
        )
    n_words = np.diff(words.offsets)
    n_repeated = np.diff(np.searchsorted(repeated_indices, words.offsets))
    return [
        n_words,
        n_repeated,
        n_words - np.diff(kept_offsets),
        _mask_to_ranges(repeated_indices, words),
        texts,
    ]


def _ranges_to_mask(starts: np.ndarray, ends: np.ndarray, n_words: int) -> np.ndarray:
    """Return a boolean mask of the words covered by any range."""
    deltas = np.bincount(starts, minlength=n_words + 1) - np.bincount(
        ends, minlength=n_words + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def _mask_to_ranges(word_indices: np.ndarray, words: Words) -> pa.ListArray:
    """Merge consecutive word indices into maximal ranges, relative to the start of each text."""
    rows = np.searchsorted(words.offsets, word_indices, "right") - 1
    run_offsets = run_starts(word_indices - np.arange(len(word_indices)) + rows)
    starts = (word_indices - words.offsets[rows])[run_offsets].astype(np.int32)
    ends = starts + np.diff(run_offsets, append=len(word_indices)).astype(np.int32)
    offsets = np.searchsorted(rows[run_offsets], np.arange(len(words.offsets)))
    ranges = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(offsets, ranges)


def _flatten_struct_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Explode lists of structs into parent row indices followed by one array per field."""
    rows = np.arange(len(lists)).repeat(lists.value_lengths().fill_null(0))
    return [
        rows,
        *(field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()),
    ]
