"""Byte-level BPE encoding and decoding with a given table of merge ranks.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: merging the pair's bytes by rank reproduces the same two tokens. The encoder therefore
never replays the merges for a whole piece. It greedily takes the longest matching token and
backtracks to shorter ones when a pair is incompatible. No position is tried twice, so encoding runs
in linear time.
"""

from __future__ import annotations

import os
import pickle
import struct
from base64 import b64decode
from collections.abc import Callable, Mapping
from itertools import pairwise
from weakref import WeakMethod

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fetchframe.llm.arrays import split_at_offsets, join_by_offsets
from fetchframe.llm.corpus import text_bytes, with_text_columns

# GPT-2 style pre-tokenization pattern. Splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16, as hexadecimal code points. tiktoken does not
# recognize them yet and splits them like punctuation, so this tokenizer must do the same.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

_MAX_RANKS = 1 << 21
# Per-worker cache capacities; together the caches use about 110 MB.
_REMEMBERED_CHUNKS = 500_000
_REMEMBERED_PAIRS = 600_000
_MAX_CACHED_CHUNK_LENGTH = 32


def read_ranks(filename: str, directory: str | None = None) -> dict[bytes, int]:
    """Read a file with one base64 token and rank per line, by default from ``$TOKENIZER_DIR``."""
    with open(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], filename), "rb"
    ) as lines:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode(
    docs_df: DataFrame, ranks: Mapping[bytes, int], round_trip: bool = False
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``, with the ids packed as little-endian 32-bit integers.

    No special tokens are used. Null or empty text produces no ids, and invalid UTF-8 is replaced
    with U+FFFD. With ``round_trip``, the ids are also decoded into ``decoded`` in the same pass.
    """
    tokenizer = _broadcast_tokenizer(docs_df, ranks)

    def encode_block(block: pa.RecordBatch) -> list:
        ids = tokenizer.value.encode(block["text"].to_pylist())
        columns = [[len(packed) // 4 for packed in ids], ids]
        return [*columns, tokenizer.value.decode(ids)] if round_trip else columns

    schema = "n_tokens long, token_ids binary" + (
        ", decoded binary" if round_trip else ""
    )
    return with_text_columns(docs_df, encode_block, schema, text=text_bytes())


def decode(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column; null ids decode to empty bytes.

    An id missing from ``ranks`` is an error, since the rows were encoded with another vocabulary.
    """
    tokenizer = _broadcast_tokenizer(df, ranks)

    def decode_block(block: pa.RecordBatch) -> list:
        return [tokenizer.value.decode(block["text"].to_pylist())]

    return with_text_columns(
        df, decode_block, "decoded binary", text=F.coalesce("token_ids", F.lit(b""))
    )


class Tokenizer:
    """Executor-side BPE tokenizer. Tokens are stored as Latin-1 strings, one character per byte."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._split_ascii = regex.compile(SPLIT_PATTERN).findall
        self._split_any = _restrict_to_unicode_16(SPLIT_PATTERN).findall
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._letters = {rank: token for token, rank in self._ranks.items()}
        self._longest = max(map(len, ranks))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in self._ranks.items():
            self._automaton.add_word(token, rank)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._bytes = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

        self._choices = _BoundedMethodCache(
            self._tokens_that_start, sum(map(len, ranks))
        )
        self._compatible = _BoundedMethodCache(self._merge_apart, _REMEMBERED_PAIRS)
        self._ids = _BoundedMethodCache(self._encode_chunk, _REMEMBERED_CHUNKS)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token ids for each text.

        Texts are first split into chunks at guaranteed piece boundaries, so each distinct chunk is
        pre-tokenized and encoded only once.
        """
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _guaranteed_split_mask(np.frombuffer(data, np.uint8))
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = split_at_offsets(data, chunk_offsets).dictionary_encode()
        cache = self._ids
        encode_chunk = self._encode_chunk
        ids = [
            (
                cache[chunk]
                if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH
                else encode_chunk(chunk)
            )
            for chunk in chunks.dictionary.to_numpy(zero_copy_only=False)
        ]
        ordered_ids = pa.array(ids, pa.large_binary()).take(chunks.indices)
        return join_by_offsets(
            ordered_ids, np.searchsorted(chunk_offsets, text_offsets)
        ).to_pylist()

    def decode(self, packed_ids: list[bytes]) -> list[bytes]:
        """Decode each row of packed token ids into bytes."""
        tokens = self._bytes.take(np.frombuffer(b"".join(packed_ids), "<u4"))
        if tokens.null_count:
            raise ValueError("a token id is not in the vocabulary")
        return join_by_offsets(
            tokens, np.cumsum([0, *map(len, packed_ids)]) // 4
        ).to_pylist()

    def _encode_chunk(self, chunk: bytes) -> bytes:
        ids = []
        split = self._split_ascii if chunk.isascii() else self._split_any
        for piece in split(chunk.decode("utf-8", "replace")):
            chars = piece.encode().decode("latin-1")
            ids += (
                [self._ranks[chars]] if chars in self._ranks else self._backtrack(chars)
            )
        return struct.pack(f"<{len(ids)}I", *ids)

    def _backtrack(self, chars: str) -> list[int]:
        """Encode one piece. Each prefix has a unique encoding, so dead ends are never retried."""
        longest_match = self._automaton.longest_prefix
        compatible = self._compatible
        ids, stack, dead_ends = [-1], [], set()
        position, candidates, length = 0, None, len(chars)
        while position < length:
            if candidates is None:
                lookahead = chars[position : position + self._longest]
                candidates = iter(self._choices[lookahead[: longest_match(lookahead)]])
            pair_key_base = ids[-1] * _MAX_RANKS
            for token_id, size in candidates:
                if (
                    compatible[pair_key_base + token_id]
                    and position + size not in dead_ends
                ):
                    ids.append(token_id)
                    stack.append((position, candidates))
                    position, candidates = position + size, None
                    break
            else:
                dead_ends.add(position)
                position, candidates = stack.pop()
                ids.pop()
        return ids[1:]

    def _tokens_that_start(self, chars: str) -> tuple[tuple[int, int], ...]:
        """Return ``(id, length)`` for each token that is a prefix of ``chars``, longest first."""
        prefixes = (chars[:length] for length in range(len(chars), 0, -1))
        vocab = self._automaton
        return tuple(
            (vocab.get(prefix), len(prefix)) for prefix in prefixes if prefix in vocab
        )

    def _merge_apart(self, pair_key: int) -> bool:
        """Return whether merging two tokens' bytes, lowest rank first, reproduces those tokens.

        ``pair_key`` is ``left * _MAX_RANKS + right``, where a left id of -1 means no token.
        """
        tokens = [
            self._letters[token_id]
            for token_id in divmod(pair_key, _MAX_RANKS)
            if token_id >= 0
        ]
        get_rank = self._ranks.get
        parts = list("".join(tokens))
        ranks = [get_rank(left + right, _MAX_RANKS) for left, right in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) < _MAX_RANKS:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _MAX_RANKS)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], _MAX_RANKS)
        return parts == tokens


class _BoundedMethodCache(dict):
    """A cache of a method's results, keyed by argument and cleared when it reaches capacity.

    The method is held by weak reference. A reference cycle with the tokenizer would keep the cache
    alive in a reused worker long after the job that populated it has finished.
    """

    def __init__(self, method: Callable, capacity: int):
        self._compute = WeakMethod(method)
        self._capacity = capacity

    def __missing__(self, key):
        if len(self) >= self._capacity:
            self.clear()
        result = self[key] = self._compute()(key)
        return result


class _BuildOnUnpickle:
    """Unpickles as ``factory(argument)``, so a worker can reuse the result across tasks."""

    def __init__(self, factory: Callable, argument):
        self._recipe = factory, (argument,)

    def __reduce__(self):
        return self._recipe


def _restrict_to_unicode_16(pattern: str) -> regex.Pattern:
    """Compile ``pattern`` with its letter and digit classes restricted to Unicode 16."""
    char_ranges = regex.sub(
        r"\w+", lambda match: chr(int(match[0], 16)), _AFTER_UNICODE_16
    )
    excluded = "".join(char_ranges.split())
    restricted_pattern = regex.sub(
        r"\\p\{[LN]\}", lambda match: f"[{match[0]}--[{excluded}]]", pattern
    )
    return regex.compile(restricted_pattern, regex.VERSION1)


def _guaranteed_split_mask(codes: np.ndarray) -> np.ndarray:
    """For each byte except the last, return whether a piece boundary is guaranteed to follow it.

    The pattern always splits between an ASCII letter and an ASCII non-letter, and between a visible
    one- or two-byte character and a space or line feed.
    """
    is_letter = ((codes | 0x20) >= ord("a")) & ((codes | 0x20) <= ord("z"))
    ends_visible_char = (codes > 0x20) & (codes < 0x7F)
    ends_visible_char[1:] |= (
        (codes[:-1] >= 0xC3) & (codes[:-1] <= 0xDF) & (codes[1:] >= 0x80)
    )
    next_codes = codes[1:]
    ends_word = is_letter[:-1] & ~is_letter[1:] & (next_codes < 0x80)
    return ends_word | (
        ends_visible_char[:-1] & ((next_codes == ord(" ")) | (next_codes == ord("\n")))
    )


def _broadcast_tokenizer(
    df: DataFrame, ranks: Mapping[bytes, int]
) -> Broadcast[Tokenizer]:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a rank for every single byte")
    if len(set(ranks.values())) < len(ranks) or max(ranks.values()) >= _MAX_RANKS:
        raise ValueError(f"ranks must be distinct and below {_MAX_RANKS}")
    # Broadcasts use standard pickle; the inner cloudpickle layer also ships the class to executors.
    payload = cloudpickle.dumps(_BuildOnUnpickle(Tokenizer, dict(ranks)))
    return df.sparkSession.sparkContext.broadcast(
        _BuildOnUnpickle(pickle.loads, payload)
    )
