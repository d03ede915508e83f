"""Test that backtracking BPE matches rank-based merging and that decoding round-trips."""

import random
import struct
import sys
import time
import unicodedata
import weakref
from functools import cache

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fetchframe.llm import bpe
from tests.llm.corpora import make_edge_case_texts, documents

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
VOCAB_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
ANY_TEXT = st.text(st.characters(exclude_categories=["Cs"]))
EDGE_CASE_TEXT = st.text("ae't sl\n\r\x1c\x85\xa0\u2003-=1éà", max_size=300)


def make_encoders(ranks):
    """Return the tokenizer under test and a tiktoken reference encoder that packs ids likewise."""
    reference_encoding = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def reference_encode(text):
        ids = reference_encoding.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    return bpe.Tokenizer(ranks), reference_encode


def assert_same_ids(tokenizer, reference_encode, texts):
    ids = tokenizer.encode([text.encode() for text in texts])
    assert ids == [reference_encode(text) for text in texts]
    assert tokenizer.decode(ids) == [text.encode() for text in texts]


@cache
def public_encoders(name):
    return make_encoders(bpe.read_ranks(name))


@pytest.mark.parametrize("name", VOCAB_FILES)
@settings(max_examples=300, deadline=None)
@given(st.lists(ANY_TEXT | EDGE_CASE_TEXT, min_size=1, max_size=3))
def test_encoding_matches_tiktoken_and_round_trips(name, texts):
    assert_same_ids(*public_encoders(name), texts)


def test_splits_newer_unicode_alphanumerics_like_tiktoken():
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    new_chars = [char for char in alphanumerics if unicodedata.category(char) == "Cn"]
    # These merges reveal whether the pre-tokenizer treats a character as a letter, digit or symbol.
    tokens = [
        bytes([first, second]) for first in b"a1!" for second in range(0xC0, 0x100)
    ]
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    assert_same_ids(
        *make_encoders(ranks),
        [f"a{char} 1{char} !{char}" for char in ["é", *new_chars]],
    )


@pytest.mark.parametrize("seed", range(20))
def test_handles_arbitrary_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(30)
    )
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(100)]
    assert_same_ids(*make_encoders(ranks), texts)


def test_encodes_very_long_piece_in_linear_time():
    tokenizer, reference_encode = public_encoders(VOCAB_FILES[0])
    letters = bytes(random.Random(0).choices(b"etaoinshr", k=300_000))
    texts = [letters, b"a" * 100_001, b"-" * 20_003]
    start_time = time.process_time()
    assert tokenizer.decode(tokenizer.encode(texts)) == texts
    assert time.process_time() - start_time < 20
    assert_same_ids(
        tokenizer, reference_encode, [text[:5_003].decode() for text in texts]
    )


def test_unreferenced_tokenizer_is_freed_immediately():
    tokenizer = bpe.Tokenizer(BYTE_RANKS)
    tokenizer.encode([b"some words"])
    tokenizer_ref = weakref.ref(tokenizer)
    del tokenizer
    assert tokenizer_ref() is None


def test_encodes_and_decodes_dataframe(spark):
    ranks = bpe.read_ranks(VOCAB_FILES[0])
    reference_encode = public_encoders(VOCAB_FILES[0])[1]
    docs = documents(spark, [*make_edge_case_texts(), "<|endoftext|>"])
    encoded = bpe.encode(docs, ranks, round_trip=True).withColumnRenamed(
        "decoded", "at_once"
    )
    for row in bpe.decode(encoded, ranks).collect():
        text = row.text or ""
        assert (row.token_ids, row.n_tokens) == (
            reference_encode(text),
            len(reference_encode(text)) // 4,
        )
        assert row.decoded == row.at_once == text.encode()


def test_replaces_invalid_utf8_and_decodes_null_ids_as_empty(spark):
    encoded = bpe.encode(
        spark.sql("SELECT string(X'61FF') AS text"), BYTE_RANKS, round_trip=True
    )
    assert encoded.select("decoded").first().decoded == "a\ufffd".encode()
    assert (
        bpe.decode(spark.sql("SELECT binary(NULL) AS token_ids"), BYTE_RANKS)
        .first()
        .decoded
        == b""
    )


def test_rejects_vocabulary_missing_single_byte_tokens(spark):
    with pytest.raises(ValueError, match="every single byte"):
        bpe.encode(documents(spark, ["a"]), {b"a": 0})
