"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

import itertools
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from catalake.llm.arrays import build_binary_array, flatten_binary_array

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 256


def read_tokenizer_definition(path: str | None = None) -> str:
    """The content of a tokenizer file; by default of ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


class Encoder:
    """Encodes texts as token ids without special tokens, truncation or padding.

    Byte-level BPE never merges across the space before a word, or between a letter and the punctuation after it. For
    these tokenizers, each distinct word is encoded once and cached, which is several times faster. All other
    tokenizers fall back to encoding each text in full.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = _splits_before_words(config)
        self._words = self._word_ids = pa.array([], pa.binary())

        self._opens_word = np.ones(256, bool)
        self._opens_word[_WHITESPACE_LEAD_BYTES] = False
        self._closes_word = np.array(
            [byte < 0x80 and not chr(byte).isalpha() for byte in range(256)]
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in config["added_tokens"]:
            self._opens_word[token["content"].encode()[0]] = False
            self._closes_word[list(token["content"].encode())] = False
            self._token_bytes[token["id"]] = len(token["content"].encode())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a binary array of UTF-8 texts, returning the flattened token ids and the per-text offsets."""
        if not self._by_word:
            return self._encode_each(texts)

        data, offsets = flatten_binary_array(texts)
        is_letter = (data | 0x20) - ord("a") < 26
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & self._closes_word[data[1:]]
        is_boundary[self._word_starts(data)] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = build_binary_array(data, boundaries).dictionary_encode()
        id_bytes, id_offsets = flatten_binary_array(
            self._ids_of_words(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view("<u4"),
            id_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        space_positions = np.flatnonzero(data[:-1] == ord(" "))
        return space_positions[self._opens_word[data[space_positions + 1]]]

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids, packed as bytes, for each of the distinct ``words``, encoding any cache misses."""
        if len(self._words) > _WORD_CACHE_SIZE:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._words, self._word_ids = (
                cache[: _WORD_CACHE_SIZE // 2]
                for cache in (self._words, self._word_ids)
            )
        cache_idx = np.array(pc.index_in(words, self._words).fill_null(-1))
        data, offsets = flatten_binary_array(words)
        has_leading_space = np.isin(
            offsets[:-1], self._word_starts(data), kind="table"
        ) & (np.diff(offsets) > 1)
        for mask, encode in (
            (has_leading_space, self._encode_joined),
            (~has_leading_space, self._encode_each),
        ):
            cache_misses = np.flatnonzero(mask & (cache_idx < 0))
            cache_idx[cache_misses] = len(self._words) + np.arange(len(cache_misses))
            ids, id_offsets = encode(words.take(cache_misses))
            self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
            self._word_ids = pa.concat_arrays(
                [self._word_ids, build_binary_array(ids, id_offsets * 4)]
            )
        return self._word_ids.take(cache_idx)

    def _encode_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode space-prefixed words in concatenated batches, recovering word offsets from token byte lengths."""
        data, offsets = flatten_binary_array(words)
        ids, _ = self._encode_each(
            build_binary_array(data, np.append(offsets[::_WORDS_PER_CALL], len(data)))
        )
        return ids, np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right")

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids_per_text = [
            encode([text.decode()], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(
            itertools.chain.from_iterable(ids_per_text), "<u4"
        ), np.cumsum([0, *map(len, ids_per_text)])


def _splits_before_words(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
