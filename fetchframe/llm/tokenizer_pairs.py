"""Encode texts with a byte-level BPE tokenizer (A) and a SentencePiece BPE tokenizer (B)."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from itertools import count, repeat
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fetchframe.llm.arrays import split_at_offsets, join_by_offsets

# A task resets its cache once the words exceed this many bytes (about 100 MB including token ids).
_MAX_CACHE_BYTES = 6_000_000
_WORDS_PER_CALL, _WORDS_AT_ONCE = 32, 8192
_WORD_END = re.compile(rb"(?:[!-~]|[\xC3-\xDF][\x80-\xFF]) ")


@dataclass(frozen=True)
class TokenizerFiles:
    """The contents of a ``tokenizers`` JSON file (A) and a SentencePiece model (B)."""

    byte_level: str
    sentence_piece: bytes

    @classmethod
    def read(
        cls, byte_level: str, sentence_piece: str, folder: str = ""
    ) -> TokenizerFiles:
        """Read both files from ``folder`` (default ``$TOKENIZER_DIR``). Executors need no copy."""
        path = Path(folder or os.environ["TOKENIZER_DIR"])
        return cls(
            (path / byte_level).read_text("utf-8"), (path / sentence_piece).read_bytes()
        )


class Tokens(NamedTuple):
    """One tokenizer's concatenated output for a batch of texts.

    ``starts`` and ``ends`` are byte offsets across all texts that have tokens. ``offsets`` holds
    the index of each text's first token, followed by the total token count.
    """

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def documents(self) -> np.ndarray:
        """Return the document index of each token."""
        return np.arange(len(self.offsets) - 1).repeat(np.diff(self.offsets))


class PairEncoder:
    """Encodes texts within a Spark task, adding a prefix space and no special tokens.

    Neither tokenizer merges across a space that follows a visible character, so texts are split
    into words at those spaces and each distinct word is tokenized once and cached.
    """

    def __init__(self, files: TokenizerFiles):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_str(files.byte_level)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=files.sentence_piece)
        vocabs = _decode_byte_level_vocab(self._a), _pieces(self._b)
        if any(_WORD_END.search(token) for vocab in vocabs for token in vocab):
            raise ValueError(
                "tokens that reach from one word into the next are not supported"
            )
        self._spellings = [pa.array(vocab, pa.binary()) for vocab in vocabs]
        self._sizes = [np.array([len(token) for token in vocab]) for vocab in vocabs]
        self.n_ids = max(map(len, vocabs))
        self._forget()

    def encode(self, texts: list[bytes]) -> list[Tokens]:
        """Return the A and B tokens. Texts that are empty or fail either round trip have none."""
        prefixed_texts = [text and b" " + text for text in texts]
        data = b"".join(prefixed_texts)
        text_starts = np.cumsum([0, *map(len, prefixed_texts)])
        bounds = _find_word_boundaries(np.frombuffer(data, np.uint8), text_starts)
        words = split_at_offsets(data, bounds).dictionary_encode()
        cache_indices = self._entries(words.dictionary)[words.indices.to_numpy()]

        word_offsets = np.searchsorted(bounds, text_starts)
        is_invalid = self._ids[0].value_lengths().to_numpy()[cache_indices] == 0
        n_invalid = np.diff(np.append(0, np.cumsum(is_invalid))[word_offsets])
        valid_indices = pa.array(
            cache_indices, mask=(n_invalid > 0).repeat(np.diff(word_offsets))
        )
        result = []
        for cached_ids, sizes in zip(self._ids, self._sizes):
            ids_by_word = cached_ids.take(valid_indices)
            ids = ids_by_word.values.to_numpy()
            byte_offsets = np.append(0, np.cumsum(sizes[ids]))
            offsets = ids_by_word.offsets.to_numpy()[word_offsets]
            result.append(Tokens(ids, byte_offsets[:-1], byte_offsets[1:], offsets))
        return result

    def _forget(self) -> None:
        """Reset the cache. Entry 0 is an empty sentinel for words that fail to round-trip."""
        self._known, self._known_bytes = {}, 0
        self._ids = [pa.array([[]], pa.large_list(pa.int32()))] * 2

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding any cache misses."""
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._forget()
        words = distinct_words.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(map(self._known.get, words, repeat(0)), np.int64)
        id_chunks = [[cached_ids] for cached_ids in self._ids]
        n_entries = len(self._ids[0])
        # Encode words in concatenated runs. If a run fails to round-trip, retry it word by word.
        for run_length in (_WORDS_PER_CALL, 1):
            cache_misses = np.flatnonzero(cache_indices == 0)
            for start in range(0, len(cache_misses), _WORDS_AT_ONCE):
                batch = cache_misses[start : start + _WORDS_AT_ONCE]
                is_valid_word, *encodings = self._encode_runs(words[batch], run_length)
                batch = batch[is_valid_word]
                cache_indices[batch] = np.arange(n_entries, n_entries + len(batch))
                self._known.update(zip(words[batch], count(n_entries)))
                self._known_bytes += sum(map(len, words[batch]))
                n_entries += len(batch)
                for chunks, ids in zip(id_chunks, encodings):
                    chunks.append(ids)
        self._ids = list(map(pa.concat_arrays, id_chunks))
        return cache_indices

    def _encode_runs(self, words: np.ndarray, run_length: int) -> list:
        """Return a mask of words whose run round-trips in both A and B, then their A and B ids."""
        data = b"".join(words)
        lengths = np.fromiter(map(len, words), np.int64)
        ends = np.cumsum(lengths)
        is_run_end = ~_visible_char_end_mask(np.frombuffer(data, np.uint8))[ends - 1]
        is_run_end[::-run_length] = True
        runs = split_at_offsets(data, np.append(0, ends[is_run_end]))
        texts = [run.decode(errors="replace") for run in runs.to_pylist()]
        a_ids = [
            encoding.ids
            for encoding in self._a.encode_batch_fast(texts, add_special_tokens=False)
        ]
        b_ids = self._b.encode([text[1:] for text in texts], num_threads=1)

        encodings = [pa.array(ids, pa.large_list(pa.int32())) for ids in (a_ids, b_ids)]
        decoded_runs = (
            join_by_offsets(vocab.take(ids.values), ids.offsets)
            for ids, vocab in zip(encodings, self._spellings)
        )
        is_valid_run = pc.and_(
            *(pc.equal(decoded, runs.cast(pa.binary())) for decoded in decoded_runs)
        )
        is_valid_word = is_valid_run.to_numpy(False)[np.cumsum(is_run_end) - is_run_end]
        result = [is_valid_word]
        for ids_by_run, sizes in zip(encodings, self._sizes):
            ids = ids_by_run.filter(is_valid_run).flatten()
            byte_offsets = np.append(0, np.cumsum(sizes[ids.to_numpy()]))
            offsets = byte_offsets.searchsorted(
                np.append(0, np.cumsum(lengths[is_valid_word]))
            )
            result.append(pa.LargeListArray.from_arrays(offsets, ids))
        return result


def _visible_char_end_mask(byte_values: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that end a visible one- or two-byte character."""
    is_char_end = (byte_values > 0x20) & (byte_values < 0x7F)
    is_char_end[1:] |= (
        (byte_values[:-1] >= 0xC3)
        & (byte_values[:-1] <= 0xDF)
        & (byte_values[1:] >= 0x80)
    )
    return is_char_end


def _find_word_boundaries(
    byte_values: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Return the offsets of text starts and of spaces that follow a visible character.

    A trailing space stays with the preceding word because B produces no token for an empty text.
    """
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[1:-1] = _visible_char_end_mask(byte_values)[:-1] & (
        byte_values[1:] == ord(" ")
    )
    is_boundary[text_starts - 1] = False
    is_boundary[text_starts] = True
    return np.flatnonzero(is_boundary)


def _decode_byte_level_vocab(tokenizer: Tokenizer) -> list[bytes]:
    """Return each token's bytes. Printable bytes map to themselves, the rest to U+0100 onwards."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    byte_decoder = dict(zip(count(0x100), sorted(set(range(0x100)) - printable)))
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return [
        token.translate(byte_decoder).encode("latin-1", "replace") for token in tokens
    ]


def _pieces(model: SentencePieceProcessor) -> list[bytes]:
    """Return each token's bytes, decoding U+2581 as a space and ``<0xHH>`` as a single byte."""
    token_ids = list(range(model.get_piece_size()))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(token_ids, model.id_to_piece(token_ids))
    ]
