"""Test the corpus pipeline end to end and each stage on edge-case input."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import COLUMNS, STAGES
from fetchframe.llm import bpe
from fetchframe.llm.jobs import RANKS_FILE
from fetchframe.plans.lineage import materialize
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)


def test_tokenizes_only_cleaned_deduplicated_documents(spark, tmp_path):
    rng = random.Random(0)
    bodies = [
        generate_text(rng, 2000, "aa" if doc_id % 2 else "bb") for doc_id in range(12)
    ]
    rows = [
        (
            doc_id,
            f"{body}\nkaki page {doc_id}",
            ("bb", "aa")[doc_id % 2],
            "small" if doc_id < 4 else "large",
        )
        for doc_id, body in enumerate(bodies)
    ]
    rows += [(20, bodies[1], None, "large"), (21, bodies[3] + " kaku", "aa", "large")]
    rows += [
        (22, "404", "aa", "large"),
        (23, "你好 世界", None, "large"),
        (24, None, "aa", None),
    ]
    docs = table(spark, [(*row, None) for row in rows], DOCUMENTS_SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path))
    output_rows = bpe.decode(result, bpe.read_ranks(RANKS_FILE)).collect()
    assert all(
        row.is_lossless and row.decoded.decode() == bodies[row.doc_id]
        for row in output_rows
    )
    assert Counter(row.source for row in output_rows) == {"large": 4, "small": 8}


@pytest.mark.parametrize(
    "stage, n_rows", [*zip(dict(STAGES).values(), [5, 7, 5, None, 7])]
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, stage, n_rows):
    docs = table(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
    result = stage(spark, with_conflicting_columns(docs), "unused")
    if stage is not corpus_pipeline.tokenize:
        assert result.dtypes == docs.select(*COLUMNS).dtypes
    actual_count = len(result.collect())
    assert actual_count == n_rows if n_rows else 4 <= actual_count <= 6
    assert stage(spark, docs.limit(0), "unused").collect() == []


def test_language_filter_does_not_require_labels(spark):
    filtered = corpus_pipeline.keep_known_languages(
        spark, documents(spark, ["word", "1", None]), ""
    )
    assert [row.doc_id for row in filtered.collect()] == [0]


@pytest.mark.parametrize("separator", [" ", "\n"])
def test_keeps_one_intact_text_from_large_near_duplicate_group(spark, separator):
    rng = random.Random(1)
    article = "\n".join(generate_text(rng, 50) for _ in range(8))
    texts = [article + separator + suffix for suffix in "abcdefgh"]
    cleaned = materialize(
        corpus_pipeline.drop_boilerplate(spark, documents(spark, texts), "")
    )
    deduplicated = corpus_pipeline.drop_near_duplicates(spark, cleaned, "").collect()
    assert [row.text for row in deduplicated] == texts[:1]


def test_stages_do_not_truncate_very_long_text(spark):
    text = "\n".join(generate_text(random.Random(seed), 1000) for seed in range(300))
    docs = table(spark, [(1, text, "aa", "web", len(text))], DOCUMENTS_SCHEMA)
    for _, stage in STAGES[:-1]:
        assert stage(spark, docs, "unused").collect() == docs.collect()
    tokenized = corpus_pipeline.tokenize(spark, docs, "unused")
    assert (
        bpe.decode(tokenized, bpe.read_ranks(RANKS_FILE)).first().decoded
        == text.encode()
    )
