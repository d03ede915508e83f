"""Language identification that models each document as a mixture of languages.

A word's likelihood in a language is computed from its character n-grams. Expectation-maximisation
(EM) estimates each document's language proportions, and a language is selected only if it improves
the log-likelihood by more than a penalty. Based on Lui, Lau and Baldwin, "Automatic Detection and
Language Identification of Multilingual Documents" (2014).

An extra background component is uniform over n-grams. It represents languages not seen in
training, and absorbs the words that no trained language explains better than chance.

N-gram counts stay in a DataFrame, and only one group of languages is broadcast at a time. With
multiple groups, each document's candidate languages are carried over and refit with the next group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fetchframe.llm.corpus import (
    flat_map_texts,
    text_bytes,
    unique_column_name,
    with_text_columns,
)
from fetchframe.plans.lineage import release_materialized, materialize

UNDETERMINED = "und"

_MAX_NGRAM_ORDER = 3
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Languages per group; a full group is a 128 MiB broadcast.
_GROUP_SIZE = 256
# Fraction of each language's probability mass distributed uniformly, to cover unseen n-grams.
_SMOOTHING = 0.01
# Likelihood floor: no single word can penalize a language by more than this factor.
_MIN_LIKELIHOOD = 1e-4
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 100
_SPACE, _FIRST_COMBINING_MARK = 0x20, 0x300

_RESULT_SCHEMA = (
    "lang_pred string, score double, languages array<struct<lang:string,share:double>>"
)
_CANDIDATES_TYPE = "array<struct<lang:string,log_odds:binary>>"


@dataclass(frozen=True)
class LanguageModel:
    """The trained ``languages`` in sorted order, with their hashed character n-gram counts.

    ``counts`` has columns ``(label, bucket, n)``; ``labels`` holds each language's label in it.
    """

    languages: tuple[str, ...]
    labels: tuple[int, ...]
    counts: DataFrame

    def log_probabilities(self, group: slice) -> np.ndarray:
        """Return smoothed bucket log-probabilities, with one row per language in ``group``."""
        labels = self.labels[group]
        count_matrix = np.zeros((len(labels), _NUM_BUCKETS), np.float32)
        if labels:
            group_counts = self.counts.filter(
                F.col("label").between(labels[0], labels[-1])
            ).toArrow()
            label, bucket, n = (column.to_numpy() for column in group_counts.columns)
            count_matrix[np.searchsorted(labels, label), bucket] = n
        probabilities = count_matrix / count_matrix.sum(axis=1, keepdims=True)
        return np.log((1 - _SMOOTHING) * probabilities + _SMOOTHING / _NUM_BUCKETS)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Count the n-grams of every ``text`` with a non-null ``lang``. Rows are not deduplicated.

    The model includes every language whose texts contain a letter, with no limit on their number.
    """
    labelled = docs.select(
        F.col("lang").cast("string").alias("lang"), text_bytes().alias("text")
    )
    labelled = labelled.filter(F.col("lang").isNotNull())
    languages = sorted(row.lang for row in labelled.select("lang").distinct().collect())

    def count_ngrams(block: pa.RecordBatch) -> Iterator:
        chunks = []
        for lang in block["lang"].unique().to_pylist():
            bucket_counts = _WordBatch(
                block["text"].filter(pc.equal(block["lang"], lang))
            ).ngram_counts()
            buckets = np.flatnonzero(bucket_counts)
            chunks.append(
                (
                    np.full_like(buckets, languages.index(lang)),
                    buckets,
                    bucket_counts[buckets],
                )
            )
        return map(np.concatenate, zip(*chunks))

    partial_counts = flat_map_texts(
        labelled, count_ngrams, "label int, bucket int, n long"
    )
    total = F.sum("n").cast("float").alias("n")
    counts = materialize(partial_counts.groupBy("label", "bucket").agg(total))
    labels = sorted(row.label for row in counts.select("label").distinct().collect())
    return LanguageModel(
        tuple(languages[label] for label in labels), tuple(labels), counts
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    penalty: float = 2.0,
    group_size: int = _GROUP_SIZE,
) -> DataFrame:
    """Add ``lang_pred``, its share of the words as ``score``, and ``languages`` sorted by share.

    Predictions use only ``text``. Each additional language must improve the log-likelihood of n
    words by ``penalty * log(n + 1)``. Ties are broken by language sort order. Text in an unseen
    language gets the most likely trained language, with a score near 0. Text that is null or has
    no letters gets ``und`` and score 0, as does every text if the model has no languages.

    Every language is evaluated on every text, in one pass per ``group_size`` languages.
    """
    if group_size < 1:
        raise ValueError("need group_size >= 1")
    candidates_col = unique_column_name(docs, "contenders")
    df = docs.withColumn(candidates_col, F.array().cast(_CANDIDATES_TYPE))
    inputs = {"text": text_bytes(), "contenders": F.col(candidates_col)}

    def broadcast_group(start: int) -> _LanguageGroup:
        group_slice = slice(start, start + group_size)
        table = docs.sparkSession.sparkContext.broadcast(
            model.log_probabilities(group_slice)
        )
        return _LanguageGroup(model.languages[group_slice], table, penalty)

    *earlier_starts, last_start = range(0, len(model.languages) or 1, group_size)
    for group in map(broadcast_group, earlier_starts):
        candidates_df = with_text_columns(
            df, group.contenders, f"{candidates_col} {_CANDIDATES_TYPE}", **inputs
        )
        previous_df, df = df, materialize(candidates_df)
        release_materialized(previous_df)
        group.table.destroy()
    return with_text_columns(
        df, broadcast_group(last_start).verdicts, _RESULT_SCHEMA, **inputs
    ).drop(candidates_col)


def select_mixture(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the mixture weight of each language (column), given the word ``counts``.

    Uses greedy forward selection, trying languages by descending weight in the full mixture. The
    full mixture's log-likelihood is an upper bound, so the search stops within one penalty of it.
    """
    min_gain = penalty * np.log(counts.sum() + 1)
    weights, upper_bound = _fit_mixture(likelihoods, counts)
    top_language, *candidates = np.argsort(-weights, kind="stable")
    selected = [top_language]
    selected_weights = 1.0
    loglik = counts @ np.log(likelihoods[:, top_language])
    for candidate in candidates:
        if upper_bound - loglik <= min_gain:
            break
        new_weights, new_loglik = _fit_mixture(
            likelihoods[:, [*selected, candidate]], counts
        )
        if new_loglik - loglik > min_gain:
            selected = [*selected, candidate]
            selected_weights = new_weights
            loglik = new_loglik
    weights = np.zeros_like(weights)
    weights[selected] = selected_weights
    return weights


def _fit_mixture(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the mixture weights with EM and return them with their log-likelihood."""
    word_freqs = counts / counts.sum()
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(_MAX_ITERATIONS):
        previous_weights = weights
        weights = weights * ((word_freqs / (likelihoods @ weights)) @ likelihoods)
        if (weights - previous_weights).max() < _TOLERANCE:
            break
    return weights / weights.sum(), counts @ np.log(likelihoods @ weights)


class _MixtureFit(NamedTuple):
    """The fitted language mixture of one text.

    ``log_odds`` has one row per distinct word, and ``lines`` maps each word in the text to its row.
    ``likeliest`` is the column index of the most likely single language.
    """

    names: tuple[str, ...]
    shares: list[float]
    likeliest: int
    log_odds: np.ndarray
    lines: np.ndarray

    def verdict(self) -> tuple:
        detected = [pair for pair in zip(self.names, self.shares) if pair[1]]
        detected.sort(key=lambda pair: -pair[1])
        return (
            (*detected[0], detected)
            if detected
            else (self.names[self.likeliest], 0.0, [])
        )

    def contenders(self) -> list[tuple[str, bytes]]:
        """Return the candidate languages with their serialized per-word log-odds in text order."""
        return [
            (lang, self.log_odds[self.lines, column].tobytes())
            for column, lang in enumerate(self.names)
            if self.shares[column] or column == self.likeliest
        ]


@dataclass
class _LanguageGroup:
    """A group of languages and their broadcast log-probabilities, used to score text batches."""

    names: tuple[str, ...]
    table: Broadcast
    penalty: float

    def verdicts(self, block: pa.RecordBatch) -> Iterator:
        undetermined = UNDETERMINED, 0.0, []
        return zip(
            *(fit.verdict() if fit else undetermined for fit in self._fits(block))
        )

    def contenders(self, block: pa.RecordBatch) -> list:
        return [[fit.contenders() if fit else [] for fit in self._fits(block)]]

    def _fits(self, block: pa.RecordBatch) -> Iterator[_MixtureFit | None]:
        words = _WordBatch(block["text"])
        log_odds = words.log_odds(self.table.value)
        for word_ids, candidates in zip(
            words.by_text(), block["contenders"].to_pylist()
        ):
            yield (
                self._fit(log_odds, word_ids, candidates)
                if self.names and len(word_ids)
                else None
            )

    def _fit(
        self, vocab_log_odds: np.ndarray, word_ids: np.ndarray, candidates: list[dict]
    ) -> _MixtureFit:
        unique_ids, first_indices, inverse_indices, counts = np.unique_all(word_ids)
        columns = [
            np.frombuffer(candidate["log_odds"], np.float32)[first_indices]
            for candidate in candidates
        ]
        log_odds = np.column_stack([*columns, vocab_log_odds[unique_ids]])
        counts = counts.astype(float)
        max_log_odds = log_odds.max(axis=1, keepdims=True).astype(float)
        likelihoods = np.exp(log_odds - max_log_odds) + _MIN_LIKELIHOOD
        weights = select_mixture(likelihoods, counts, self.penalty).tolist()
        best_index = np.argmax(counts @ np.log(likelihoods[:, :-1]))
        languages = (*(candidate["lang"] for candidate in candidates), *self.names)
        return _MixtureFit(languages, weights, best_index, log_odds, inverse_indices)


class _WordBatch:
    """The lowercased words of a batch of texts. N-grams are computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        decoded = pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()]
        )
        word_lists = pc.ascii_split_whitespace(decoded)
        encoded = word_lists.flatten().dictionary_encode()
        self._ids = encoded.indices.to_numpy()
        self._offsets = word_lists.offsets.to_numpy()

        padded = pc.binary_join_element_wise(
            " ", pc.utf8_lower(encoded.dictionary), " ", ""
        )
        self._lengths = pc.utf8_length(padded).to_numpy()
        self._starts = np.cumsum(self._lengths) - self._lengths
        concatenated = pc.binary_join(
            pa.ListArray.from_arrays([0, len(padded)], padded), ""
        )[0].as_py()
        code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        self._has_letter = np.logical_or.reduceat(is_letter, self._starts)
        # Replace digits and Latin punctuation with spaces, but keep the marks of other scripts.
        self._codes = np.where(
            is_letter | (code_points >= _FIRST_COMBINING_MARK), code_points, _SPACE
        )

    def by_text(self) -> Iterator[np.ndarray]:
        """Yield the word ids of each text, skipping words with no letters."""
        for start, end in pairwise(self._offsets):
            word_ids = self._ids[start:end]
            yield word_ids[self._has_letter[word_ids]]

    def ngram_counts(self) -> np.ndarray:
        """Count n-gram occurrences per hash bucket across all texts."""
        weights = (np.bincount(self._ids) * self._has_letter).repeat(self._lengths)
        counts = sum(
            np.bincount(buckets, weights, _NUM_BUCKETS + 1)
            for buckets in self._ngrams()
        )
        return counts[:_NUM_BUCKETS].astype(np.int64)

    def log_odds(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each distinct word's log-odds per language, relative to the uniform background.

        The last column is the background component itself and is all zeros.
        """
        ngrams = list(self._ngrams())
        log_odds = np.zeros((len(self._starts), len(log_probabilities) + 1), np.float32)
        for column, lang_log_probs in enumerate(log_probabilities):
            bucket_log_odds = np.append(
                lang_log_probs + np.float32(np.log(_NUM_BUCKETS)), np.float32(0)
            )
            position_log_odds = sum(bucket_log_odds.take(buckets) for buckets in ngrams)
            # Each letter is counted once per n-gram order, so average over the orders.
            log_odds[:, column] = (
                np.add.reduceat(position_log_odds, self._starts) / _MAX_NGRAM_ORDER
            )
        return log_odds

    def _ngrams(self) -> Iterator[np.ndarray]:
        """Yield, for each order, the hash bucket of the n-gram ending at each position.

        A valid n-gram may start or end with a space, but must contain a letter and no interior
        space. Invalid n-grams get the sentinel ``_NUM_BUCKETS``.
        """
        is_space = self._codes == _SPACE
        hashes = np.zeros(len(self._codes), np.uint32)
        is_blank = np.ones_like(is_space)
        has_inner_space = np.zeros_like(is_space)
        for shift in range(_MAX_NGRAM_ORDER):
            hashes = (hashes + np.roll(self._codes, shift)) * _HASH_MULTIPLIER
            is_blank &= np.roll(is_space, shift)
            if shift > 1:
                has_inner_space |= np.roll(is_space, shift - 1)
            buckets = hashes >> np.uint32(32 - _BUCKET_BITS)
            yield np.where(is_blank | has_inner_space, _NUM_BUCKETS, buckets).astype(
                np.intp
            )
