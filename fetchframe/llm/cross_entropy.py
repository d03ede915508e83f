"""Score documents by their cross-entropy difference under two language models.

One word-bigram model is trained on a target corpus and the other on all documents. They share the
same vocabulary and smoothing, and the background counts are scaled to the target's size, so they
differ only in their training data. Based on Moore and Lewis, "Intelligent Selection of Language
Model Training Data" (2010).

With counts c, prior strength a and add-one smoothed unigram probability p, both models use

    P(v | u) = (c(u, v) + a p(v)) / (c(u) + a).

The negative log probability is a unigram *cost* minus a bigram *gain*. The most frequent words and
bigrams are broadcast and looked up within each task. The rest are joined against the full tables,
which grow with the corpus and stay distributed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fetchframe.llm.arrays import split_at_offsets
from fetchframe.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    join_results,
    flat_map_texts,
    keyed_texts,
)
from fetchframe.llm.words import Words
from fetchframe.plans.lineage import release_materialized, materialize

_UNKNOWN, _BOUNDARY = 0, 1
# Losses are summed as fixed-point integers so the result does not depend on summation order.
_UNITS_PER_BIT = 1 << 16
_COUNT_BLOCK_BYTES = 8 << 20
# Bigrams are joined in slices so that only one slice's shuffle data is on disk at a time.
_JOIN_SLICES = 3
_MIN_WORD_COUNT = 2
_PAIR_COUNT_COLUMNS = ("in_target", "in_all")
_WORD_COUNT_COLUMNS = ("word_in_target", "word_in_all")
# Each document is scored by the background model and twice by the target model: as part of the
# target corpus ("member", leave-one-out) and as an unseen document ("stranger").
_VIEWS = ("background", "member", "stranger")
_VIEW_SCHEMA = ", ".join(f"{view} long" for view in _VIEWS)


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    min_word_share: float = 0.0,
    prior: float = 500.0,
    local_pairs: int = 500_000,
    local_words: int = 100_000,
) -> DataFrame:
    """Add ``n_tokens``, per-token ``target_bits`` and ``background_bits``, and ``score``.

    ``score`` is ``target_bits - background_bits``. Lower scores mean a document is more similar to
    ``target``, which can be a separate table or a subset of ``docs``. Tokens are ASCII-lowercased
    words plus an end-of-text token. A text with no words has zero tokens and null results. If the
    target has no words, both models are uninformative and all scores are 0.

    The vocabulary has no size limit and contains every word that occurs at least twice in the
    target; all other words map to a single unknown token. For a coarser model, ``min_word_share``
    also sets a minimum relative frequency in the target. Counts are leave-one-out, so a model does
    not favour its own training texts. Duplicate rows are counted each time. ``prior`` is the
    context count, in target tokens, at which bigram and unigram estimates have equal weight.
    ``local_pairs`` and ``local_words`` limit the broadcast size and only affect performance.
    """
    if min_word_share < 0 or prior <= 0:
        raise ValueError("need min_word_share >= 0 and prior > 0")
    target = materialize(keyed_texts(target, F.lit(True).alias("is_target")))
    target_keys = materialize(
        target.select(*KEY, F.lit(True).alias("is_member")).distinct()
    )
    vocabulary = _build_vocabulary(target, min_word_share, local_words)
    encoded = _encode_texts(
        target, keyed_texts(docs, F.lit(False).alias("is_target")), vocabulary
    )

    bigram_counts = _count_bigrams(encoded, vocabulary.size)
    unigram_counts = _count_unigrams(bigram_counts, vocabulary.size)
    models = _build_unigram_models(unigram_counts, vocabulary, prior)
    gains = _compute_gains(bigram_counts, unigram_counts, models)
    release_materialized(bigram_counts, unigram_counts)

    losses = _compute_losses(encoded, models, gains, local_pairs).join(
        target_keys, list(KEY), "left"
    )
    normalizer = F.col("all_tokens") * float(_UNITS_PER_BIT)
    target_loss = F.when(F.col("is_member"), F.col("member")).otherwise(
        F.col("stranger")
    )
    results = {
        "n_tokens": F.col("n_tokens"),
        "target_bits": F.try_divide(target_loss, normalizer),
        "background_bits": F.try_divide("background", normalizer),
        "score": F.try_divide(target_loss - F.col("background"), normalizer),
    }
    scored, result_col = join_results(
        docs, losses.withColumns(results).select(*KEY, *results)
    )
    return scored.withColumns({name: F.col(result_col)[name] for name in results}).drop(
        result_col
    )


@dataclass
class _Vocabulary:
    """Mapping from word hashes to token ids, which start after the unknown and boundary ids.

    The broadcast ``local`` words come first, in order. ``rest`` holds the other ``(word, token)``.
    """

    local: Broadcast
    rest: DataFrame
    size: int


@dataclass
class _BroadcastVocabulary:
    """The broadcast part of a vocabulary."""

    words: Broadcast

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.words.value)

    def tokens(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token id for each word hash, or ``_UNKNOWN`` if it is not found."""
        indices = self._index.get_indexer(hashes)
        return np.where(indices < 0, _UNKNOWN, indices + 2)


@dataclass
class _UnigramModels:
    """Unigram statistics for both models. Computed arrays have one row per view."""

    local_counts: Broadcast
    totals: np.ndarray
    size: int
    prior: float

    @property
    def n_local(self) -> int:
        return self.local_counts.value.shape[1]

    @cached_property
    def local_costs(self) -> np.ndarray:
        """Costs of the broadcast tokens, with a trailing column of zeros for all other tokens."""
        return np.pad(self._costs(self.local_counts.value), ((0, 0), (0, 1)))

    def pair_gains(self, batches):
        """Compute gains from bigram counts, dropping bigrams with zero gain in every view."""
        for batch in batches:
            bigram, in_target, in_all, *joined_counts = (
                column.to_numpy() for column in batch.columns
            )
            token = bigram % self.size
            local_counts = self.local_counts.value.take(token, axis=1, mode="clip")
            mass = self._mass(
                np.where(token < self.n_local, local_counts, joined_counts)
            )
            gains = _to_fixed_point_log2(1 + self._viewed(in_target, in_all) / mass)
            result = pa.record_batch([bigram, in_all, *gains], ["pair", "n", *_VIEWS])
            yield result.filter(gains.any(axis=0))

    def word_gains(self, batches):
        """Yield token costs as negative gains, keyed by ``-token`` in the ``pair`` column."""
        for batch in batches:
            token, *counts = (column.to_numpy() for column in batch.columns)
            gains = -self._costs(counts)
            yield pa.record_batch([-token, counts[1], *gains], ["pair", "n", *_VIEWS])

    def _mass(self, counts: np.ndarray) -> np.ndarray:
        """Return the prior mass, a p(v), for words with the given counts."""
        totals = self._viewed(*self.totals[:, None])
        return self.prior * (self._viewed(*counts) + 1) / (totals + self.size)

    def _costs(self, counts: np.ndarray) -> np.ndarray:
        """Sum the prediction and context costs, since each token is used once in each role."""
        return _to_fixed_point_log2(
            (self._viewed(*counts) + self.prior) / self._mass(counts)
        )

    def _viewed(self, in_target: np.ndarray, in_all: np.ndarray) -> np.ndarray:
        """Return the counts adjusted for each view in ``_VIEWS``."""
        n_target, n_all = self.totals
        background = np.maximum(in_all - 1, 0) * (n_target / max(n_all, 1))
        return np.stack([background, np.maximum(in_target - 1, 0), in_target])


def _to_fixed_point_log2(ratios: np.ndarray) -> np.ndarray:
    return np.rint(np.log2(ratios) * _UNITS_PER_BIT).astype(np.int64)


def _hash_lowercase_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = Words(batch["text"], lower_case=True)
    return words.hashes().view(np.int64), np.diff(words.offsets)


def _pack_token_ids(tokens: np.ndarray, n_words: np.ndarray) -> pa.Array:
    """Pack each text's token ids into a single binary value."""
    offsets = 4 * np.append(0, np.cumsum(n_words))
    return split_at_offsets(tokens.astype("<u4").tobytes(), offsets).cast(pa.binary())


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    texts = batch["text"].to_pylist()
    tokens = np.frombuffer(b"".join(texts), "<u4").astype(np.int64)
    return tokens, np.fromiter(map(len, texts), np.int64) // 4


def _encode_bigrams(
    batch: pa.RecordBatch, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bigram ids (``previous * vocab_size + token``) and each encoded text's token count."""
    word_ids, n_words = _unpacked(batch)
    tokens = np.insert(word_ids, np.cumsum(n_words)[n_words > 0], _BOUNDARY)
    return np.roll(tokens, 1) * vocab_size + tokens, n_words + (n_words > 0)


def _build_vocabulary(
    target: DataFrame, min_share: float, local_words: int
) -> _Vocabulary:
    """Assign contiguous token ids, collecting only the most frequent words to the driver."""

    def count_words(batch: pa.RecordBatch) -> tuple:
        return np.unique(_hash_lowercase_words(batch)[0], return_counts=True)

    partial_counts = flat_map_texts(
        target.select("text"), count_words, "word long, n long", _COUNT_BLOCK_BYTES
    )
    word_counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    min_count = max(
        min_share * (word_counts.agg(F.sum("n")).first()[0] or 0), _MIN_WORD_COUNT
    )
    vocab_words = word_counts.where(F.col("n") >= min_count)
    is_local = _is_most_frequent(vocab_words, local_words)
    local_hashes = np.sort(
        vocab_words.where(is_local).select("word").toArrow()["word"].to_numpy()
    )

    # These ids are contiguous within a partition, so each partition only needs an offset.
    id_columns = F.spark_partition_id().alias(
        "part"
    ), F.monotonically_increasing_id().alias("id")
    tail_words = materialize(vocab_words.where(~is_local).select("word", *id_columns))
    partition_stats = (
        tail_words.groupBy("part").agg(F.min("id"), F.count("*")).collect()
    )
    size = len(local_hashes) + 2
    offsets = np.zeros(max((row.part for row in partition_stats), default=0) + 1, "i8")
    for partition_id, min_id, n_words in partition_stats:
        offsets[partition_id] = size - min_id
        size += n_words
    if size * size >= 1 << 63:
        raise OverflowError(f"the pairs of {size} words cannot be numbered in 64 bits")
    token = F.col("id") + F.lit(offsets)[F.col("part")]
    tail_tokens = materialize(tail_words.select("word", token.alias("token")))
    release_materialized(word_counts, tail_words)
    return _Vocabulary(
        target.sparkSession.sparkContext.broadcast(local_hashes), tail_tokens, size
    )


def _encode_texts(
    target: DataFrame, texts: DataFrame, vocabulary: _Vocabulary
) -> DataFrame:
    """Union both tables and replace ``text`` with packed token ids.

    Releases ``target`` and ``vocabulary.rest``.
    """
    local_vocab = _BroadcastVocabulary(vocabulary.local)
    passthrough_cols = (*KEY, "is_target")

    def encode_local_words(batch: pa.RecordBatch) -> list:
        hashes, n_words = _hash_lowercase_words(batch)
        tokens = local_vocab.tokens(hashes)
        missing = np.flatnonzero(tokens == _UNKNOWN)
        offsets = np.searchsorted(missing, np.append(0, np.cumsum(n_words)))
        missing_hashes = pa.ListArray.from_arrays(offsets, hashes[missing])
        return [
            *(batch[name] for name in passthrough_cols),
            _pack_token_ids(tokens, n_words),
            batch["id"],
            missing_hashes,
        ]

    def fill_missing_tokens(batch: pa.RecordBatch) -> list:
        tokens, n_words = _unpacked(batch)
        missing = np.flatnonzero(tokens == _UNKNOWN)
        offsets = np.searchsorted(missing, np.cumsum(n_words) - n_words)
        n_found = batch["found"].value_lengths().fill_null(0).to_numpy()
        missing_index, token = (
            field.to_numpy() for field in batch["found"].flatten().flatten()
        )
        tokens[missing[offsets.repeat(n_found) + missing_index]] = token
        return [
            *(batch[name] for name in passthrough_cols),
            _pack_token_ids(tokens, n_words),
        ]

    schema = f"{KEY_SCHEMA}, is_target boolean, text binary"
    texts = target.unionByName(texts).withColumn("id", F.xxhash64("doc", "text"))
    first_pass = materialize(
        flat_map_texts(
            texts, encode_local_words, f"{schema}, id long, rest array<long>"
        )
    )
    release_materialized(target)
    missing_words = first_pass.select("id", F.posexplode("rest").alias("gap", "word"))
    matches = (
        missing_words.join(vocabulary.rest.hint("merge"), "word")
        .repartition("id")
        .distinct()
    )
    matches_by_text = matches.groupBy("id").agg(
        F.collect_list(F.struct("gap", "token")).alias("found")
    )
    matches_by_text = materialize(matches_by_text)
    partially_encoded = materialize(first_pass.drop("rest"))
    release_materialized(first_pass, vocabulary.rest)
    joined = partially_encoded.join(matches_by_text.hint("merge"), "id", "left")
    encoded = materialize(flat_map_texts(joined, fill_missing_tokens, schema))
    release_materialized(partially_encoded, matches_by_text)
    return encoded


def _count_bigrams(encoded: DataFrame, vocab_size: int) -> DataFrame:
    """Return ``(pair, in_target, in_all)`` counts for every observed bigram."""

    def count_corpus(is_target: bool) -> DataFrame:
        def count_batch(batch: pa.RecordBatch) -> list:
            bigrams, counts = np.unique(
                _encode_bigrams(batch, vocab_size)[0], return_counts=True
            )
            return [bigrams, counts * is_target, counts * (not is_target)]

        schema = "pair long, in_target long, in_all long"
        corpus = encoded.where(F.col("is_target") == is_target)
        return flat_map_texts(
            corpus.select("text"), count_batch, schema, _COUNT_BLOCK_BYTES
        )

    partial_counts = count_corpus(True).unionByName(count_corpus(False))
    return materialize(
        partial_counts.groupBy("pair").agg(
            *(F.sum(name).alias(name) for name in _PAIR_COUNT_COLUMNS)
        )
    )


def _count_unigrams(bigram_counts: DataFrame, vocab_size: int) -> DataFrame:
    """Count each token's occurrences in the target and in all documents."""
    sums = bigram_counts.groupBy(F.col("pair") % vocab_size).sum(*_PAIR_COUNT_COLUMNS)
    return materialize(sums.toDF("token", *_WORD_COUNT_COLUMNS))


def _build_unigram_models(
    unigram_counts: DataFrame, vocabulary: _Vocabulary, prior: float
) -> _UnigramModels:
    local_counts = np.zeros((2, len(vocabulary.local.value) + 2), np.int64)
    local_rows = unigram_counts.where(F.col("token") < local_counts.shape[1]).toArrow()
    token, *counts = (column.to_numpy() for column in local_rows.columns)
    local_counts[:, token] = counts
    totals = np.array(
        [
            total or 0
            for total in unigram_counts.groupBy().sum(*_WORD_COUNT_COLUMNS).first()
        ]
    )
    broadcast = unigram_counts.sparkSession.sparkContext.broadcast
    return _UnigramModels(broadcast(local_counts), totals, vocabulary.size, prior)


def _compute_gains(
    bigram_counts: DataFrame, unigram_counts: DataFrame, models: _UnigramModels
) -> DataFrame:
    """Compute all bigram gains, plus the costs of tokens that are not broadcast."""
    is_local = F.col("token") < models.n_local
    schema = f"pair long, n long, {_VIEW_SCHEMA}"
    tail_counts = unigram_counts.where(~is_local)
    # A bigram that occurs only once, outside the target, has zero gain in every view.
    bigrams = bigram_counts.where("in_target > 0 OR in_all > 1")
    bigrams = bigrams.withColumn("token", F.col("pair") % models.size)
    local_bigrams = bigrams.where(is_local).withColumns(
        dict.fromkeys(_WORD_COUNT_COLUMNS, F.lit(0))
    )
    bigrams = local_bigrams.unionByName(
        bigrams.where(~is_local).join(tail_counts.hint("merge"), "token")
    )
    gains = bigrams.select(
        "pair", *_PAIR_COUNT_COLUMNS, *_WORD_COUNT_COLUMNS
    ).mapInArrow(models.pair_gains, schema)
    return materialize(
        gains.unionByName(tail_counts.mapInArrow(models.word_gains, schema))
    )


def _is_most_frequent(df: DataFrame, max_rows: int) -> Column:
    """Build a predicate that selects at most ``max_rows`` rows by thresholding the count ``n``."""
    tier = F.floor(4 * F.log2(F.col("n") + 1))
    histogram = sorted(df.groupBy(tier.alias("tier")).count().collect(), reverse=True)
    cumulative_sizes = np.cumsum([n_rows for _, n_rows in histogram])
    return tier > next(
        (row.tier for row, size in zip(histogram, cumulative_sizes) if size > max_rows),
        -1,
    )


def _collect_frequent_gains(gains: DataFrame, max_rows: int) -> np.ndarray:
    """Collect the most frequent bigrams as a matrix: a row of ids, then a row of gains per view."""
    frequent = (
        gains.where(_is_most_frequent(gains, max_rows))
        .select("pair", *_VIEWS)
        .toArrow()
    )
    return np.stack([column.to_numpy() for column in frequent.columns])


def _compute_losses(
    texts: DataFrame, models: _UnigramModels, gains: DataFrame, local_pairs: int
) -> DataFrame:
    """Return ``n_tokens`` for each ``KEY``, with token counts and losses summed over its rows."""
    broadcast_gains = _BroadcastGains(
        texts.sparkSession.sparkContext.broadcast(
            _collect_frequent_gains(gains, local_pairs)
        )
    )

    def score_batch(batch: pa.RecordBatch) -> list:
        bigrams, n_tokens = _encode_bigrams(batch, models.size)
        tokens = bigrams % models.size
        tail_positions = np.flatnonzero(tokens >= models.n_local)
        bigrams = np.insert(bigrams, tail_positions, -tokens[tail_positions])
        tokens = np.insert(tokens, tail_positions, tokens[tail_positions])
        is_local, local_gains = broadcast_gains.look_up(bigrams)
        losses = models.local_costs.take(tokens, axis=1, mode="clip") - local_gains
        text_indices = np.arange(len(batch)).repeat(n_tokens)
        text_indices = np.insert(
            text_indices, tail_positions, text_indices[tail_positions]
        )
        sums = (
            np.bincount(text_indices, view_losses, len(batch)).astype(np.int64)
            for view_losses in losses
        )
        offsets = np.searchsorted(text_indices[~is_local], np.arange(len(batch) + 1))
        missing = pa.ListArray.from_arrays(offsets, bigrams[~is_local])
        return [batch["doc"], batch["checksum"], n_tokens, *sums, missing]

    schema = f"{KEY_SCHEMA}, n_tokens long, {_VIEW_SCHEMA}, rest array<long>"
    partial_losses = materialize(
        flat_map_texts(texts.where(~F.col("is_target")), score_batch, schema)
    )
    release_materialized(texts)
    missing_bigrams = partial_losses.select(*KEY, F.explode("rest").alias("pair"))
    slices = []
    gain_aggs = [
        F.lit(0).alias("n_tokens"),
        *((-F.sum(view)).alias(view) for view in _VIEWS),
    ]
    for slice_id in range(_JOIN_SLICES):
        in_slice = F.pmod(F.xxhash64("pair"), _JOIN_SLICES) == slice_id
        joined = missing_bigrams.where(in_slice).join(gains.where(in_slice), "pair")
        slices.append(materialize(joined.groupBy(*KEY).agg(*gain_aggs)))
    token_aggs = F.max("n_tokens").alias("n_tokens"), F.sum("n_tokens").alias(
        "all_tokens"
    )
    grouped = reduce(
        DataFrame.unionByName, slices, partial_losses.drop("rest")
    ).groupBy(*KEY)
    losses = materialize(
        grouped.agg(*token_aggs, *(F.sum(view).alias(view) for view in _VIEWS))
    )
    release_materialized(partial_losses, gains, *slices)
    return losses


@dataclass
class _BroadcastGains:
    """Broadcast lookup table built from ``_collect_frequent_gains``."""

    table: Broadcast

    @cached_property
    def _index(self) -> tuple[pd.Index, np.ndarray]:
        # Missing bigrams get index -1, which selects the trailing column of zeros.
        return pd.Index(self.table.value[0]), np.pad(
            self.table.value[1:], ((0, 0), (0, 1))
        )

    def look_up(self, bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the bigrams found in the table, and the gains for each view."""
        index, gains = self._index
        positions = index.get_indexer(bigrams)
        return positions >= 0, gains.take(positions, axis=1)
