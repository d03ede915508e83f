"""Compare alignments token by token with full-text encodings from tokenizers and SentencePiece."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, pairwise, product

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fetchframe.llm import jobs
from fetchframe.llm.token_alignment import align_tokens, count_id_pairs, score_links
from fetchframe.llm.tokenizer_pairs import PairEncoder, TokenizerFiles
from fetchframe.sources.inputs import read_input
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_edge_case_texts,
    documents,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)

COUNT_COLUMNS = "n_a n_b n_groups n_links n_best count_sum".split()
EDGE_CASE_TEXTS = [
    "a ",
    "a  ",
    " a",
    " ",
    "a \n b",
    "x▁y",
    "<s> <|endoftext|>",
    "<0x41>",
    "it 's",
    "é ß ",
]
EDGE_CASE_TEXTS += [
    "日本語 の 文章 🙂",
    "a  b  c\x85 d\x1c e",
    "\x00 �",
    "=" * 3000,
    "ha" * 900,
]
EDGE_CASE_TEXTS += ["a" + " " * 500, "er" * 700, "_" * 900, "1" + "0" * 999]


@pytest.fixture(scope="module")
def files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabularies")
    return TokenizerFiles.read(*jobs.ALIGNED_TOKENIZERS)


@pytest.fixture(scope="module")
def encode(files):
    """Return a reference encoder that maps end byte offsets to token IDs for each tokenizer."""
    tokenizer_a = Tokenizer.from_str(files.byte_level)
    tokenizer_b = SentencePieceProcessor()
    tokenizer_a.encode_special_tokens = True
    tokenizer_b.load_from_serialized_proto(files.sentence_piece)

    def get_piece_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[3:5], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def encode_text(text):
        b_ids = tokenizer_b.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, b_ids)) != f" {text}".encode():
            return {}, {}
        a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        a_ends = accumulate(map(len, a_encoding.tokens))
        b_ends = accumulate(map(len, map(get_piece_bytes, b_ids)))
        return dict(zip(a_ends, a_encoding.ids)), dict(zip(b_ends, b_ids))

    return encode_text


def reference_alignment(encode, texts):
    """Yield the expected ``COUNT_COLUMNS`` values and serialized token groups for each text."""
    groups_by_doc = []
    for encodings in map(encode, texts):
        boundaries = pairwise([0, *sorted(encodings[0].keys() & encodings[1].keys())])
        spans = (range(start + 1, end + 1) for start, end in boundaries)
        groups_by_doc.append(
            [
                [[ids[offset] for offset in span if offset in ids] for ids in encodings]
                for span in spans
            ]
        )
    links_by_doc = [
        Counter(pair for group in groups for pair in product(*group))
        for groups in groups_by_doc
    ]
    doc_freq = Counter(pair for links in links_by_doc for pair in links)
    max_doc_freq = Counter()
    for (a_id, _), n in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], n)
    for groups, links in zip(groups_by_doc, links_by_doc):
        yield (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                n
                for pair, n in links.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            ),
            sum(n * doc_freq[pair] for pair, n in links.items()),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )


@pytest.mark.parametrize("max_broadcast_pairs", [1, 2_000, 1_000_000])
def test_matches_reference_alignment(spark, files, encode, max_broadcast_pairs):
    texts = make_edge_case_texts() + EDGE_CASE_TEXTS
    aligned_df = align_tokens(documents(spark, texts).repartition(3), files)
    rows = (
        score_links(aligned_df, max_broadcast_pairs)
        .select("doc_id", *COUNT_COLUMNS, "groups")
        .collect()
    )
    expected = list(reference_alignment(encode, texts))
    assert any(n_links > 256 * n_groups for _, _, n_groups, n_links, *_ in expected)
    assert [row[1:] for row in sorted(rows)] == expected


def test_overlaps_match_intersecting_byte_spans(spark, files, encode):
    texts = [
        None,
        *EDGE_CASE_TEXTS[:14],
        "Unbelievably, 12345 naïve tokenizers disagree.",
        "",
    ]
    rows = sorted(align_tokens(documents(spark, texts), files, spans=True).collect())
    for row, (a_tokens, b_tokens) in zip(rows, map(encode, texts), strict=True):
        assert (row.a_ends, row.b_ends) == (list(a_tokens), list(b_tokens))
        span_pairs = product(
            enumerate(pairwise([0, *a_tokens])), enumerate(pairwise([0, *b_tokens]))
        )
        expected = [
            (i, j)
            for (i, a_span), (j, b_span) in span_pairs
            if a_span[0] < b_span[1] and b_span[0] < a_span[1]
        ]
        assert (row.overlaps, row.n_overlaps) == (expected, len(expected))


def test_per_word_encoding_matches_full_text_encoding(files, encode):
    rng = random.Random(0)
    alphabet = [*"ab's1.,é日▁🙂\n\t 　\x85", *" " * 6]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(5000)]
    encodings = PairEncoder(files).encode(
        [text.encode() for text in texts] + [b"not UTF-8 \xff"]
    )
    for i, text in enumerate([*texts, None]):
        actual = [
            encoding.ids[encoding.offsets[i] : encoding.offsets[i + 1]]
            for encoding in encodings
        ]
        assert [ids.tolist() for ids in actual] == [
            list(tokens.values()) for tokens in encode(text)
        ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, files, encode):
    docs_df = with_conflicting_columns(
        table(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
    )
    docs_df = docs_df.selectExpr(
        "*", "'mine' AS pair", "'mine' AS _row", "'mine' AS n_best"
    )
    rows = score_links(align_tokens(docs_df, files)).collect()
    expected = reference_alignment(encode, [row[1] for row in make_edge_case_rows()])
    actual = Counter(
        (*row[:5], *(row[name] for name in COUNT_COLUMNS), row.groups) for row in rows
    )
    assert actual == Counter(
        (*row, *values) for row, values in zip(make_edge_case_rows(), expected)
    )
    assert {(row.pair, row["_row"], row["count"]) for row in rows} == {("mine",) * 3}


def test_handles_tables_without_tokens(spark, files):
    assert score_links(align_tokens(documents(spark, []), files)).collect() == []
    aligned_df = align_tokens(documents(spark, [None, "", "▁"]), files, spans=True)
    assert count_id_pairs(aligned_df).collect() == []
    assert (
        score_links(aligned_df).select(*COUNT_COLUMNS, "groups").collect()
        == [(*[0] * 6, "")] * 3
    )


def test_report_on_realistic_documents(spark, sample, encode):
    docs = sorted(
        read_input(spark, sample.folder, "documents").select("doc_id", "text").collect()
    )
    reference = reference_alignment(encode, [row.text for row in docs])
    expected = [
        (row.doc_id, *counts, groups and hashlib.sha256(groups.encode()).hexdigest())
        for row, (*counts, groups) in zip(docs, reference)
    ]
    report_df = jobs.compute_token_alignments(spark, sample.folder).drop("n_overlaps")
    assert report_df.columns == ["doc_id", *COUNT_COLUMNS, "groups_sha256"]
    assert sorted(report_df.collect()) == expected
