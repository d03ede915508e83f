"""Test language identification on held-out texts and the estimation of mixture proportions."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from fetchframe.llm.language_id import (
    identify_languages,
    train_language_model,
    select_mixture,
)
from tests.llm.corpora import SYLLABLES, documents, generate_text, table


@pytest.fixture(scope="module")
def identify(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 80, lang), lang) for lang in SYLLABLES for _ in range(10)
    ]
    rows += [(None, "aa"), ("123 456", "digits"), ("no label", None)]
    model = train_language_model(table(spark, rows, "text string, lang string"))
    assert model.languages == ("aa", "bb", "cc")

    def predict(texts):
        return sorted(identify_languages(documents(spark, texts), model).collect())

    return predict


def test_classifies_held_out_texts(identify):
    rng = random.Random(1)
    langs = rng.choices(list(SYLLABLES), k=200)
    texts = [generate_text(rng, rng.choice([2, 5, 50]), lang) for lang in langs]
    rows = identify(
        [*texts, generate_text(rng, 200_000, "bb").upper().replace(" ", "!! ")]
    )
    assert [row.lang_pred for row in rows] == [*langs, "bb"]
    assert all(row.score > 0.99 and len(row.languages) == 1 for row in rows)


def test_estimates_mixture_proportions_across_whole_text(identify):
    rng = random.Random(2)
    (row,) = identify(
        [f"{generate_text(rng, 3000, 'aa')}\n{generate_text(rng, 7000, 'bb')}"]
    )
    assert dict(row.languages) == pytest.approx({"bb": 0.7, "aa": 0.3}, abs=0.02)
    assert (row.lang_pred, row.score) == row.languages[0]


def test_single_foreign_word_does_not_add_language(identify):
    (row,) = identify([generate_text(random.Random(3), 300, "aa") + " вода"])
    assert row.languages == [("aa", 1.0)]


def test_handles_texts_without_letters_and_unknown_scripts(identify):
    *no_letters, greek, chinese = identify(
        [None, "", " \n", "12 + 3 = 😀", "καλημέρα κόσμε", "你好世界"]
    )
    assert {(row.lang_pred, row.score) for row in no_letters} == {("und", 0.0)}
    assert all(
        row.lang_pred in SYLLABLES and row.score < 0.1 for row in (greek, chinese)
    )


def test_breaks_ties_by_language_order(spark):
    docs = table(
        spark, [("same words", "zz"), ("same words", "yy")], "text string, lang string"
    )
    rows = identify_languages(docs, train_language_model(docs)).collect()
    assert {row.lang_pred for row in rows} == {"yy"}


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, ["some words"])
    assert (
        identify_languages(docs, train_language_model(docs)).first().lang_pred == "und"
    )


def test_penalty_controls_number_of_languages():
    likelihoods = np.eye(3) + 1e-4
    counts = np.array([10.0, 90.0, 0.0])
    assert select_mixture(likelihoods, counts, 1) == pytest.approx(
        [0.1, 0.9, 0], abs=0.01
    )
    assert select_mixture(likelihoods, counts, 100).tolist() == [0, 1, 0]


def reference_ngrams(word):
    """Yield the hash bucket of each character n-gram (n = 1 to 3) of the space-padded word."""
    padded = f" {word} "
    for ngram in (
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    ):
        hash_value = 0
        for char in reversed(ngram):
            hash_value = (hash_value + ord(char)) * 0x9E3779B1 % 2**32
        if ngram != " ":
            yield hash_value >> 15


def reference_mixture(counts_by_lang, text):
    """Fit every language subset by EM and return the mixture with the best penalised likelihood."""

    def log_odds(word, counts):
        frequencies = (
            counts[bucket] / counts.total() for bucket in reference_ngrams(word)
        )
        return (
            sum(math.log(0.99 * 2**17 * frequency + 0.01) for frequency in frequencies)
            / 3
        )

    odds = np.exp(
        [
            [*(log_odds(w, counts) for counts in counts_by_lang.values()), 0]
            for w in text.split()
        ]
    )
    likelihoods = odds / odds.max(axis=1, keepdims=True) + 1e-4
    langs = [*counts_by_lang, None]

    def fit_mixture(subset):
        matrix, weights = likelihoods[:, subset], np.ones(len(subset)) / len(subset)
        for _ in range(300):
            weights = (matrix * weights / (matrix @ weights)[:, None]).mean(axis=0)
        score = np.log(matrix @ weights).sum() - 2 * len(subset) * math.log(
            len(matrix) + 1
        )
        return score, {
            langs[i]: weight for i, weight in zip(subset, weights) if langs[i]
        }

    subsets = (
        list(subset)
        for n in range(len(langs))
        for subset in combinations(range(len(langs)), n + 1)
    )
    return max(map(fit_mixture, subsets), key=lambda fit: fit[0])[1]


def test_mixtures_match_exhaustive_search(spark):
    rng = random.Random(7)
    examples = {lang: generate_text(rng, 500, lang) for lang in SYLLABLES}
    counts = {
        lang: Counter(
            bucket for word in text.split() for bucket in reference_ngrams(word)
        )
        for lang, text in examples.items()
    }
    segments_per_doc = (
        [generate_text(rng, rng.choice([0, 1, 3, 40]), lang) for lang in SYLLABLES]
        for _ in range(25)
    )
    texts = [
        " ".join([*segments, *["ξένη"] * rng.choice([0, 1, 9]), "kaki"])
        for segments in segments_per_doc
    ]
    model = train_language_model(
        table(spark, examples.items(), "lang string, text string")
    )
    for row in identify_languages(documents(spark, texts), model).collect():
        assert dict(row.languages) == pytest.approx(
            reference_mixture(counts, row.text), abs=2e-3
        )


@pytest.mark.parametrize("group_size", [1, 2])
def test_mixtures_are_independent_of_group_size(spark, group_size):
    rng = random.Random(8)
    examples = [(lang, generate_text(rng, 500, lang)) for lang in SYLLABLES]
    model = train_language_model(table(spark, examples, "lang string, text string"))
    segments_per_doc = (
        [generate_text(rng, rng.choice([0, 9, 40]), lang) for lang in SYLLABLES]
        for _ in range(25)
    )
    docs = documents(
        spark, [*map(" ".join, segments_per_doc), None, "", "καλημέρα κόσμε"]
    )
    ungrouped_rows = sorted(identify_languages(docs, model).collect())
    grouped_rows = sorted(
        identify_languages(docs, model, group_size=group_size).collect()
    )
    for row, expected in zip(grouped_rows, ungrouped_rows, strict=True):
        assert row.asDict().keys() == expected.asDict().keys()
        assert dict(row.languages) == pytest.approx(dict(expected.languages), abs=2e-3)
        assert row.languages or row.lang_pred == expected.lang_pred


def test_handles_more_languages_than_fit_in_one_broadcast(spark):
    # Synthetic languages, each with three unique ideographs.
    words = [
        "".join(chr(0x4E00 + 3 * n + i) for i in range(3)) + " " for n in range(300)
    ]
    examples = [(f"l{n:03}", word * 5) for n, word in enumerate(words)]
    model = train_language_model(table(spark, examples, "lang string, text string"))
    docs = documents(spark, [*words, words[7] * 30 + words[290] * 70])
    *monolingual, mixed = sorted(identify_languages(docs, model).collect())
    assert [row.lang_pred for row in monolingual] == [lang for lang, _ in examples]
    assert dict(mixed.languages) == pytest.approx({"l290": 0.7, "l007": 0.3}, abs=0.01)
