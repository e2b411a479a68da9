"""Tokenize batches of texts, encoding each distinct word only once."""

from __future__ import annotations

import json
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillmine.functions import ColumnOrName
from tillmine.llm.documents import broadcast_model, apply_batch_udf
from tillmine.llm.vocabularies import load_tokenizer

# Maximum bytes of words a worker caches across batches. Frequent words tend to be cached first.
MEMO_BYTES = 12 << 20
# Texts are encoded in chunks of about this many bytes to bound the size of the word arrays.
SLICE_BYTES = 4 << 20
WORDS_PER_CALL = 256

# UTF-8 leading bytes that cannot start a whitespace character.
VISIBLE = np.zeros(256, bool)
VISIBLE[0x21:0x7F] = VISIBLE[0xC3:0xE1] = VISIBLE[0xE4:0xF5] = True


class TextEncoder:
    """A faster encoder with the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A byte-level BPE tokenizer never merges across the start of a space that precedes a visible
    character. Texts are split into words at those boundaries, only uncached words are tokenized,
    and the ids are reassembled with Arrow. Other tokenizers fall back to encoding whole texts.
    Broadcast the encoder so that each worker reuses its word cache across tasks.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        vocabulary = tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self._tokenizer = tokenizer
        self._by_words = _splits_at_spaces(tokenizer)
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Return each text's token ids as raw `dtype` bytes; `texts` must not contain nulls."""
        if not self._by_words:
            encoded = (
                np.array(self._ids_of(text.as_py()), self.dtype) for text in texts
            )
            return pa.array([ids.tobytes() for ids in encoded], pa.large_binary())

        texts = texts.cast(pa.large_binary())
        boundaries = (
            np.flatnonzero(np.diff(_to_buffers(texts)[0][:-1] // SLICE_BYTES)) + 1
        )
        chunks = (
            texts[start:end] for start, end in pairwise([0, *boundaries, len(texts)])
        )
        encoded = pa.concat_arrays([self._encode_by_words(chunk) for chunk in chunks])
        # Otherwise an idle worker would hold on to unused Arrow memory that later jobs need.
        pa.default_memory_pool().release_unused()
        return encoded

    def _encode_by_words(self, texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        text_offsets, data = _to_buffers(texts)
        is_word_start = _word_starts(data)
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = _to_binary_array(word_offsets, data).dictionary_encode()
        id_offsets, id_data = _to_buffers(
            self._recall(words.dictionary).take(words.indices)
        )
        return _to_binary_array(
            id_offsets[np.searchsorted(word_offsets, text_offsets)], id_data
        )

    def _recall(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Look up token ids for distinct words; cache misses are encoded and cached if they fit."""
        positions = pc.index_in(self._words, value_set=words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._encode_words(new_words)
        ids = pa.concat_arrays([self._ids.filter(positions.is_valid()), new_ids])
        if self._words.nbytes + new_words.nbytes <= MEMO_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Encode one chunk of words per call, then split the ids back into words by byte length."""
        offsets, data = _to_buffers(words)
        is_chunk_start = ~_word_starts(data)[offsets]
        is_chunk_start[:-1] |= np.diff(offsets) < 2
        is_chunk_start[::WORDS_PER_CALL] = True
        chunks = (
            data[a:b].tobytes().decode() for a, b in pairwise(offsets[is_chunk_start])
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids_of, chunks)), self.dtype)
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, "right"
        )
        return _to_binary_array(token_offsets * self.dtype.itemsize, ids.view(np.uint8))


def token_count(
    spark: SparkSession, text: ColumnOrName, vocabulary: str | None = None
) -> Column:
    """Count the tokens in `text` using a `tokenizers` file; null or empty text counts as 0."""
    encoder = broadcast_model(spark, TextEncoder(load_tokenizer(vocabulary)))

    def count_tokens(texts: pa.Array) -> pa.Array:
        n_bytes = pc.binary_length(encoder.value.encode(texts))
        return pc.divide(n_bytes, encoder.value.dtype.itemsize)

    return apply_batch_udf(count_tokens, "bigint", text)


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    """Return whether tokens cover the text byte for byte and stay within space-prefixed words."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(
            all("!" <= char <= "~" for char in token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of length `len(data) + 1` marking spaces followed by a visible character."""
    mask = np.zeros(len(data) + 1, bool)
    mask[: max(len(data) - 1, 0)] = (data[:-1] == 32) & VISIBLE[data[1:]]
    return mask


def _to_buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the array's zero-based offsets, including the end offset, and its data buffer."""
    if not len(values):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
