"""Test that data mixing meets its targets, samples each source uniformly, and is deterministic."""

import math
import random
from collections import Counter

import pytest

from fetchframe.llm.mixing import assign_cyclic_weights, plan_mix, replicate_documents
from tests.llm import brute_force
from tests.llm.corpora import table

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    counts = {"B": 600, "a": 150, "b": 3, "é": 40, "￮": 90, "😀": 1, "": 60, None: 25}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [("w " * rng.randint(0, 40), source) for source in sources] + [
        (None, "void")
    ]
    return table(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], DOCUMENTS_SCHEMA
    )


def test_targets_are_capped_redistributed_and_met(docs, as_if_large):
    rows = plan_mix(docs, assign_cyclic_weights(docs, [1, 2, 3]), fan_in=8).collect()
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        assert row.size == len(brute_force.words(row.text))
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = brute_force.compute_source_targets(sizes, weights, sizes.total(), 3)
    assert (
        1
        < sum(targets[source] == 3 * sizes[source] > 0 for source in sizes)
        < len(sizes) - 2
    )

    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        rate = row.target / row.source_size if row.size else 0
        assert math.floor(rate) <= row.copies <= math.ceil(rate) <= 3
        assert abs(sampled_sizes[row.source] - row.target) <= 40 / 2


def test_sampling_depends_on_seed_but_not_partitioning(spark, docs):
    weights = table(spark, [("B", 1.0), ("a", 1.0)], WEIGHTS_SCHEMA)

    def get_copy_counts(df, seed):
        return dict(
            plan_mix(df, weights, 0.5, seed=seed).select("doc_id", "copies").collect()
        )

    assert (
        get_copy_counts(docs, 0)
        == get_copy_counts(docs.repartition(3), 0)
        != get_copy_counts(docs, 1)
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    text_expr = "repeat('w ', if(id % 2 = 0, 1, 30)) AS text"
    docs = spark.range(8000).selectExpr("id AS doc_id", text_expr, "'web' AS source")
    plan = plan_mix(docs, table(spark, [("web", 1.0)], WEIGHTS_SCHEMA), share=1.3)
    mean_copies = dict(plan.groupBy("size").avg("copies").collect())
    assert mean_copies == pytest.approx({1: 1.3, 30: 1.3}, abs=0.025)


def test_meets_target_with_skewed_document_lengths(spark):
    text_expr = "repeat('w ', if(id = 0, 1000, 10)) AS text"
    docs = spark.range(201).selectExpr("id AS doc_id", text_expr, "'web' AS source")
    rows = plan_mix(
        docs, table(spark, [("web", 1.0)], WEIGHTS_SCHEMA), share=0.45
    ).collect()
    assert abs(sum(row.size * row.copies for row in rows) - 0.45 * 3000) <= 10 / 2


def test_replicates_rows_and_drops_sources_with_zero_or_missing_weight(spark):
    docs = table(
        spark, [(1, "a b", "x"), (2, "c d", "y"), (3, "e f g h", "z")], DOCUMENTS_SCHEMA
    )
    weights = table(spark, [("x", 1.0), ("y", 0.0), ("unused", 5.0)], WEIGHTS_SCHEMA)
    assert [
        row.doc_id for row in replicate_documents(plan_mix(docs, weights)).collect()
    ] == [1, 1, 1]
