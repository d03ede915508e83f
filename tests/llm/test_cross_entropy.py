"""Test that cross-entropy scores match the reference models and identify in-domain texts."""

import random

import pytest

from fetchframe.llm.cross_entropy import cross_entropy_difference
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_texts, documents


@pytest.mark.parametrize("local_pairs", [0, 300, 1_000_000])
def test_losses_match_brute_force_for_any_bigram_broadcast_limit(spark, local_pairs):
    texts = make_edge_case_texts()
    is_target = [doc_id % 3 == 0 for doc_id in range(len(texts))]
    expected = brute_force.cross_entropies(
        texts, is_target, min_word_share=0.001, prior=20
    )

    docs = documents(spark, texts)
    scored = cross_entropy_difference(
        docs, docs.filter("doc_id % 3 = 0"), 0.001, 20, local_pairs
    )
    rows = scored.collect()
    assert len(rows) == len(texts)
    for row in rows:
        target, background = expected[row.doc_id]
        expected_row = (target, background, target and target - background)
        assert (row.target_bits, row.background_bits, row.score) == pytest.approx(
            expected_row, abs=1e-4
        )


def assert_matches_brute_force(spark, texts, **options):
    """Assert that the losses match brute force, using every third text as the target.

    The vocabulary contains every word that occurs at least twice in the target.
    """
    is_target = [doc_id % 3 == 0 for doc_id in range(len(texts))]
    expected = brute_force.cross_entropies(
        texts, is_target, min_word_share=0, prior=500
    )
    docs = documents(spark, texts)
    rows = sorted(
        cross_entropy_difference(
            docs, docs.filter("doc_id % 3 = 0"), **options
        ).collect()
    )
    for row, expected_row in zip(rows, expected, strict=True):
        assert (row.target_bits, row.background_bits) == pytest.approx(
            expected_row, abs=1e-4
        )


def test_vocabulary_includes_words_seen_twice_regardless_of_target_size(spark):
    assert_matches_brute_force(
        spark, ["la " * 250_000, "rare word", "new one", "rare word " * 2]
    )


@pytest.mark.parametrize("local_words, local_pairs", [(0, 1_000_000), (50, 300)])
def test_falls_back_to_join_for_words_not_broadcast(spark, local_words, local_pairs):
    options = {"local_words": local_words, "local_pairs": local_pairs}
    assert_matches_brute_force(spark, make_edge_case_texts(), **options)


def test_word_order_alone_identifies_texts_similar_to_external_target(spark):
    rng = random.Random(0)

    def generate_sequence(step):
        start = rng.randrange(20)
        return " ".join(f"w{(start + step * i) % 20}" for i in range(60))

    target = documents(
        spark, [generate_sequence(1) for _ in range(30)], range(1000, 1030)
    )
    docs = documents(spark, [generate_sequence(step) for step in (1, 3, 7, 9) * 10])
    for row in cross_entropy_difference(docs, target).collect():
        assert (row.score < 0) == (row.doc_id % 4 == 0)


def test_empty_target_gives_zero_scores(spark):
    docs = documents(spark, ["a b a b", "c"])
    assert {
        row.score for row in cross_entropy_difference(docs, docs.limit(0)).collect()
    } == {0}
