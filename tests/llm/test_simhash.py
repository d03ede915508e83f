"""Test that SimHash near-duplicate groups match a brute-force all-pairs comparison."""

import random
import re

import numpy as np
import pytest

from fetchframe.llm import gray_index
from fetchframe.llm.components import LINKS_SCHEMA, connected_components
from fetchframe.llm.gray_index import GrayIndex, gray_rank
from fetchframe.llm.simhash import (
    drop_near_copies,
    choose_key_block_count,
    group_near_duplicates,
    link_fingerprints,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_edge_case_texts,
    documents,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)


def make_similar_fingerprints(seed, count):
    """Generate distinct fingerprints, most within a small Hamming distance of another."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(set(fingerprints))


def test_groups_match_brute_force(spark, as_if_large):
    texts = make_edge_case_texts()
    fingerprints = dict(enumerate(map(brute_force.simhash, texts)))
    groups = brute_force.near_groups(fingerprints, 4)
    assert len(set(groups.values())) < len(set(fingerprints.values())) - 5

    docs = documents(spark, texts)
    actual = (
        group_near_duplicates(docs)
        .select("doc_id", "fingerprint", "component_id")
        .collect()
    )
    assert sorted(actual) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id]) for doc_id in groups
    ]
    deduplicated = drop_near_copies(docs).select("doc_id", "text").collect()
    assert sorted(deduplicated) == [
        (doc_id, texts[doc_id]) for doc_id in sorted(set(groups.values()))
    ]


def test_keeps_one_row_per_group_with_duplicate_input_rows(spark):
    docs = with_conflicting_columns(
        table(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
    )
    deduplicated = drop_near_copies(docs)
    assert deduplicated.columns == docs.columns
    expected = [make_edge_case_rows()[i] for i in (0, 2, 3, 5, 6)]
    assert sorted((row[:5] for row in deduplicated.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(1024, dtype=np.uint64) << np.uint64(54)
    ordered = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(ordered[1:] ^ ordered[:-1])) == {1}


@pytest.mark.parametrize("max_distance", [0, 2, 4, 7])
def test_gray_index_groups_match_brute_force(max_distance, monkeypatch):
    monkeypatch.setattr(gray_index, "_VISITS_AT_ONCE", 300)
    fingerprints = make_similar_fingerprints(max_distance, 700)
    index = GrayIndex(
        np.array(fingerprints, np.uint64), np.zeros(len(fingerprints), np.int64)
    )
    expected = brute_force.near_groups(
        dict(enumerate(index.fingerprints.tolist())), max_distance
    )
    assert dict(enumerate(index.groups(max_distance))) == expected


def test_dense_cluster_forms_single_group():
    fingerprints = np.arange(1 << 15, dtype=np.uint64)
    assert (
        not GrayIndex(fingerprints, np.zeros(len(fingerprints), np.int64))
        .groups(4)
        .any()
    )


@pytest.mark.parametrize("key_blocks, bucket_size", [(1, 5), (2, 3), (3, 1000)])
def test_splitting_oversized_buckets_preserves_components(
    spark, key_blocks, bucket_size
):
    unsigned = make_similar_fingerprints(key_blocks, 400)
    signed = np.array(unsigned, np.uint64).view(np.int64).tolist()
    df = table(spark, [(fingerprint,) for fingerprint in signed], "fingerprint long")
    edges = link_fingerprints(df, 4, key_blocks, bucket_size).collect()
    expected = brute_force.near_groups(dict(zip(signed, unsigned)), 4)
    assert brute_force.components(signed, edges) == expected


def test_key_block_count_grows_with_row_count():
    assert [choose_key_block_count(10**power, 4) for power in (3, 9, 11, 13)] == [
        2,
        3,
        4,
        5,
    ]


def test_finds_components_spanning_multiple_tasks(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-1000, 1000), 400)
    chain, star = nodes[:200], nodes[200:300]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [tuple(rng.sample(nodes[300:], 2)) for _ in range(60)]
    rng.shuffle(edges)
    actual = connected_components(table(spark, edges, LINKS_SCHEMA), links_per_task=40)
    expected = brute_force.components(nodes, edges).items()
    assert sorted(actual.collect()) == sorted(
        pair for pair in expected if pair[0] != pair[1]
    )


def test_deduplication_shuffles_text_once(spark, capsys):
    deduplicated = drop_near_copies(
        documents(spark, ["one text", "one text", "quite another"])
    )
    deduplicated.explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert (
        sum(
            "text#" in node or "valueSet#" in node and "_doc#" in node
            for node in exchanges
        )
        == 1
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [0, 2]
