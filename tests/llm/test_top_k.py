"""Test that the threshold algorithm matches brute-force search and stops early when possible."""

import random

import numpy as np
import pytest

from fetchframe.llm.top_k import SortedLists, top_k_inner_products
from fetchframe.llm.vectors import quantize
from tests.llm import brute_force
from tests.llm.corpora import table

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def search(spark, queries, rows, k, **options):
    dfs = (table(spark, list(records), VECTORS_SCHEMA) for records in (queries, rows))
    return sorted(map(tuple, top_k_inner_products(*dfs, k, **options).collect()))


@pytest.mark.parametrize("block_size", [16, 4096])
def test_matches_brute_force_with_many_ties(spark, block_size):
    rng = random.Random(0)
    rows = {
        vec_id: [rng.randint(-2, 2) for _ in range(4)]
        for vec_id in rng.sample(range(-99, 999), 200)
    }
    rows |= {1000: [0, 0, 0, 0], 1001: [], 1002: [5], 1003: [1, 1, 1, 1, 9]}
    queries = dict(list(rows.items())[-40:])
    actual = search(spark, queries.items(), rows.items(), 5, block_size=block_size)
    assert actual == brute_force.top_k(queries, rows, 5)


@pytest.mark.parametrize("seed", range(40))
def test_sorted_lists_break_ties_by_lowest_row_index(seed):
    rng = np.random.default_rng(seed)
    n_rows = rng.integers(1, 200)
    n_dims = rng.integers(1, 5)
    max_abs = rng.integers(1, 20)
    vectors, queries = (
        rng.integers(-max_abs, max_abs + 1, (n, n_dims)) for n in (n_rows, 1 + seed % 3)
    )
    indices, _ = SortedLists(vectors.astype(float)).top(queries.astype(float), 4)
    assert (indices == np.argsort(-(queries @ vectors.T), kind="stable")[:, :4]).all()


def test_threshold_stops_search_early():
    sorted_lists = SortedLists(
        np.random.default_rng(0).normal(0, 100, (20_000, 3)).round()
    )
    sorted_lists.top(np.array([[3.0, -2.0, 1.0]]), 5)
    assert sorted_lists.rows_scored < 2_000


def test_skips_invalid_vectors_and_deduplicates_ids(spark):
    rows = [(1, [1]), (2, [2]), (2, [2]), (2, [3]), (3, None), (4, [None]), (None, [9])]
    assert search(spark, rows, rows, 5) == [(1, 1, 2, 3), (2, 1, 1, 3)]


def test_scores_are_exact_within_int64_and_saturate_on_overflow(spark):
    rows = [(1, [2**31 + 1]), (2, [2**31 + 2]), (3, [2**62]), (4, [-(2**63)])]
    scores = [score for *_, score in search(spark, rows[:1], rows, 3)]
    assert scores == [2**63 - 1, (2**31 + 1) * (2**31 + 2), -(2**63)]


def test_handles_empty_tables_and_conflicting_columns(spark):
    assert search(spark, [], [(1, [1])], 5) == search(spark, [(1, [1])], [], 5) == []
    df = table(spark, [(1, [1]), (2, [2])], VECTORS_SCHEMA)
    df = df.selectExpr(
        "*", "7 AS score", "7 AS rank", "7 AS row_block", "7 AS query_id"
    )
    assert {row.score for row in top_k_inner_products(df, df, 1).collect()} == {2}


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [float("nan")], [float("-inf")], [1.0, None], None, []]
    df = table(spark, [(vector,) for vector in vectors], "v array<float>")
    actual = [row[0] for row in df.select(quantize("v", 256)).collect()]
    assert actual == [[128, -1], None, None, None, None, []]
