"""Apply a Hugging Face ``tokenizers`` tokenizer to Arrow arrays."""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from panelspark.llm.batches import (
    WorkerSingleton,
    lengths_to_offsets,
    concatenate_lists,
    get_string_buffers,
)

_ASCII_WHITESPACE = b" \t\n\v\f\r"
# Every non-ASCII whitespace character starts with one of these bytes in UTF-8.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IS_SPACE = np.isin(np.arange(256), list(_ASCII_WHITESPACE))
_IS_WORD_START = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), list(_UNICODE_SPACE_LEAD_BYTES)
)
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_IS_LETTER = np.isin(np.arange(256), list(_LATIN_LETTERS.encode("latin-1")))
_PLAIN_WORD_PATTERN = f"^[ \n]?[{_LATIN_LETTERS}]+$"

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_MAX_CACHE_BYTES = 12 * 2**20
_CHUNKS_PER_CALL = 256


def _chunk_boundary_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions where whitespace directly precedes a word."""
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[:-1] <= 0x20)
    is_boundary[candidates] = (
        _IS_SPACE[data[candidates]] & _IS_WORD_START[data[candidates + 1]]
    )
    is_boundary[offsets - 1] = False
    return is_boundary


def _is_preceded_by_letter(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each UTF-8 byte position follows an ASCII or U+00C0 to U+00FF letter."""
    lead_byte, last_byte = (data.take(positions - lag, mode="clip") for lag in (2, 1))
    return np.where(
        last_byte < 0x80,
        _IS_LETTER[last_byte],
        (lead_byte == 0xC3) & _IS_LETTER[last_byte | 0xC0],
    )


class _PlainWords:
    """Fast path that passes words of Latin-1 letters directly to an end-of-word BPE model.

    Normalisation and pre-tokenization cost more than the BPE merges. For these words they reduce to
    a per-letter mapping, which is precomputed once from the tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer):
        def normalise_letter(letter: str) -> str:
            tokens = tokenizer.encode(letter, add_special_tokens=False).tokens
            return "".join(tokens).removesuffix(suffix)

        suffix = tokenizer.model.end_of_word_suffix
        vocabulary = tokenizer.get_vocab()
        chars = map(chr, range(256))
        self._spellings = pa.array(
            [normalise_letter(char) if char.isalpha() else " " for char in chars]
        )
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._merger = Tokenizer(tokenizer.model)
        self._merger.pre_tokenizer = WhitespaceSplit()

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "_PlainWords | None":
        """Build the fast path, or return ``None`` if the tokenizer does not support it.

        The tokenizer must have an end-of-word suffix and match the fast path on every letter.
        """
        if not getattr(tokenizer.model, "end_of_word_suffix", None):
            return None
        fast_path = cls(tokenizer)
        sample_words = [_LATIN_LETTERS, f" {_LATIN_LETTERS[::-1]}", "\nWord"]
        expected = [
            tokenizer.encode(word, add_special_tokens=False).ids
            for word in sample_words
        ]
        return (
            fast_path
            if fast_path.encode(pa.array(sample_words)).to_pylist() == expected
            else None
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word."""
        strings = words.to_numpy(zero_copy_only=False)
        id_arrays = [np.empty(0, np.int32)]
        for start in range(0, len(strings), _CHUNKS_PER_CALL):
            joined = " ".join(strings[start : start + _CHUNKS_PER_CALL]).encode(
                "latin-1"
            )
            normalised, _ = get_string_buffers(
                self._spellings.take(np.frombuffer(joined, np.uint8))
            )
            [encoding] = self._merger.encode_batch_fast([normalised.tobytes().decode()])
            id_arrays.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_arrays)
        return pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(self._ends_word[ids]) + 1), ids
        )


class CachingEncoder:
    """Encoder that matches the tokenizer's output but tokenizes each distinct word only once.

    Texts are split into chunks before the last whitespace character preceding a word, and between a
    letter and a full stop or comma. This is valid for any tokenizer that adds no prefix space and
    whose tokens never span such a boundary, such as byte-level and end-of-word BPE. The cache holds
    the token ids of the first chunks seen, which include the frequent words.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self._plain_words = _PlainWords.of(self._tokenizer)
        self._known_chunks = pa.array([], pa.large_string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = get_string_buffers(texts)
        is_boundary = _chunk_boundary_mask(data, text_offsets)
        punctuation_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        is_boundary[punctuation_positions] = _is_preceded_by_letter(
            data, punctuation_positions
        )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, *buffers
        ).dictionary_encode()
        ids = self._ids_of(chunks.dictionary)
        return concatenate_lists(
            ids, chunks.indices, np.searchsorted(chunk_offsets, text_offsets)
        )

    def encodes_in_chunks(self) -> bool:
        """Check that chunked and full-text encoding agree on a sample with every boundary type."""
        chunks = ["It's", " one", ", ", " two", ".x", "\nthree \n", "\n4", "\t(five) "]
        full_text_ids, *chunk_ids = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in ("".join(chunks), *chunks)
        )
        return full_text_ids == sum(chunk_ids, [])

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        positions = pc.index_in(self._known_chunks, chunks)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
        new_ids = self._ids_of_new(chunks.take(miss_indices))
        ids = pa.concat_arrays([self._known_ids.filter(positions.is_valid()), new_ids])
        if self._known_chunks.nbytes < _MAX_CACHE_BYTES:
            self._known_chunks = pa.concat_arrays(
                [self._known_chunks, chunks.take(miss_indices)]
            )
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _ids_of_new(self, chunks: pa.Array) -> pa.ListArray:
        if self._plain_words is None:
            return self._tokenize(chunks)
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_indices = np.flatnonzero(is_plain)
        other_indices = np.flatnonzero(~is_plain)
        ids = [
            self._plain_words.encode(chunks.take(plain_indices)),
            self._tokenize(chunks.take(other_indices)),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([plain_indices, other_indices]))
        )

    def _tokenize(self, chunks: pa.Array) -> pa.ListArray:
        """Encode concatenated chunks to reduce tokenizer calls, then split the ids by offset."""
        data, byte_offsets = get_string_buffers(chunks)
        joins_previous = _chunk_boundary_mask(data, byte_offsets)[byte_offsets[:-1]]
        joins_previous[::_CHUNKS_PER_CALL] = False
        strings = chunks.to_numpy(zero_copy_only=False)
        char_offsets = lengths_to_offsets(pc.utf8_length(chunks).to_numpy())
        ids = [np.empty(0, np.int32)]
        token_ends = [np.empty(0, np.int64)]
        for start, stop in pairwise([*np.flatnonzero(~joins_previous), len(chunks)]):
            encoding = self._tokenizer.encode(
                "".join(strings[start:stop]), add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            token_ends.append(
                char_offsets[start]
                + np.array([end for _, end in encoding.offsets], np.int64)
            )
        list_offsets = np.searchsorted(
            np.concatenate(token_ends), char_offsets, side="right"
        )
        return pa.ListArray.from_arrays(list_offsets, np.concatenate(ids))


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | Path, special_as_text: bool = True
) -> WorkerSingleton:
    """Broadcast a tokenizer so that each worker builds one :class:`CachingEncoder`.

    Raises ``ValueError`` if the tokenizer does not support chunked encoding.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if not CachingEncoder(tokenizer_json, special_as_text).encodes_in_chunks():
        raise ValueError(f"{tokenizer_path} does not encode each word on its own")
    return WorkerSingleton(spark, CachingEncoder, tokenizer_json, special_as_text)
