"""Test that digest features match the reference and that similarity tracks text overlap."""

import math
import random
from base64 import b64decode
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fetchframe.llm import digests
from fetchframe.llm.digests import (
    MIN_VOTES,
    WINDOW,
    compare_digests,
    digest_similarity,
    with_fingerprints,
)
from tests.llm.corpora import (
    make_edge_case_texts,
    documents,
    replace_random_words,
    generate_text,
)


def reference_features(text):
    def rank_window(start):
        counts = Counter(text[start : start + WINDOW]).values()
        terms = (round(256 * n * math.log2(n)) / 256 for n in counts)
        entropy = math.log2(WINDOW) - sum(terms) / WINDOW
        return (
            1
            if entropy < digests.WEAK_ENTROPY
            else -abs(entropy - digests.COMMON_ENTROPY)
        )

    ranks = [(rank_window(start), start) for start in range(len(text) - WINDOW + 1)]
    if not ranks:
        return [text] if text else []
    spans = (
        ranks[max(offset, 0) : offset + WINDOW]
        for offset in range(1 - WINDOW, len(ranks))
    )
    votes = Counter(min(span)[1] for span in spans)
    return [
        text[start : start + WINDOW]
        for start in sorted(votes)
        if votes[start] >= MIN_VOTES
    ]


def reference_bloom_filters(text):
    """Return the set bits of each Bloom filter (up to 160 distinct features, five probes each)."""
    hashes = list(dict.fromkeys(map(xxh3_64_intdigest, reference_features(text))))
    chunks = (hashes[start : start + 160] for start in range(0, len(hashes), 160))
    return [
        {h // 2048**probe % 2048 for h in chunk for probe in range(5)}
        for chunk in chunks
    ]


def reference_similarity(left_filters, right_filters):
    """Return the fraction of all set bits matched by the other digest, corrected for chance."""

    def estimate_overlap(bits, other_bits):
        fill = len(bits) / 2048
        other_fill = len(other_bits) / 2048
        excess = len(bits & other_bits) - 2048 * fill * other_fill
        stddev = math.sqrt(2048 * fill * (1 - fill) * other_fill * (1 - other_fill))
        return excess / (1 - other_fill) if excess > 4 * stddev else 0

    total_overlap = sum(
        min(
            sum(estimate_overlap(bits, other_bits) for other_bits in other_filters),
            len(bits),
        )
        for filters, other_filters in (
            (left_filters, right_filters),
            (right_filters, left_filters),
        )
        for bits in filters
    )
    return total_overlap / sum(map(len, left_filters + right_filters))


def near(left_text, right_text):
    return compare_digests(*digests.digests([left_text.encode(), right_text.encode()]))


def test_features_match_reference(monkeypatch):
    monkeypatch.setattr(digests, "_BYTES_AT_ONCE", 500)
    texts = [(text or "").encode()[:3000] for text in make_edge_case_texts()[:60]]
    texts += [
        b"\0" * 90,
        b"ab" * 40,
        *(bytes(range(n)) for n in (WINDOW - 1, WINDOW, WINDOW + 1)),
    ]
    assert digests.select_features(texts) == [
        reference_features(text) for text in texts
    ]


@pytest.mark.parametrize("n_words", [200, 2_000, 50_000])
def test_similarity_tracks_text_overlap(n_words):
    rng = random.Random(n_words)
    text_a, text_b, text_c = (generate_text(rng, n_words) for _ in range(3))
    assert near(text_a, text_a) == 1
    assert near(text_a, replace_random_words(rng, text_a, n_words // 100)) > 0.75
    assert near(text_a + text_b, text_c + text_a) == pytest.approx(0.5, abs=0.15)
    assert near(text_a + text_b, text_a) == near(text_a, text_a + text_b)
    assert near(text_a, text_b) < 0.05


def test_similarity_of_short_and_empty_texts():
    assert near("", "") == near("tiny", "tiny") == 1
    assert near("", "tiny") == near("tiny", "other") == 0


def test_fingerprints_depend_only_on_text(spark):
    fingerprinted = with_fingerprints(documents(spark, make_edge_case_texts()))
    fingerprinted = fingerprinted.withColumn(
        "itself", digest_similarity("fingerprint", "fingerprint")
    )
    for row in fingerprinted.withColumn(
        "nothing", digest_similarity("fingerprint", "lang")
    ).collect():
        assert [row.fingerprint] == digests.digests([(row.text or "").encode()])
        assert (row.itself, row.nothing) == (1, None)


def test_digests_and_similarities_match_reference(spark):
    rng = random.Random(9)
    original = generate_text(rng, 2500)
    texts = [
        original,
        replace_random_words(rng, original, 30),
        original[:6000],
        generate_text(rng, 300) + original,
        generate_text(rng, 900),
    ]
    docs = with_fingerprints(documents(spark, texts))
    original_digest = digests.fingerprint(F.lit(original))
    rows = sorted(
        docs.withColumn(
            "near", digest_similarity("fingerprint", original_digest)
        ).collect()
    )
    for row, filters in zip(
        rows, expected := [reference_bloom_filters(text.encode()) for text in texts]
    ):
        bit_string = "".join(f"{byte:08b}" for byte in b64decode(row.fingerprint))
        assert bit_string == "".join(
            str(int(bit in bits)) for bits in filters for bit in range(2048)
        )
        assert row.near == pytest.approx(reference_similarity(filters, expected[0]))
