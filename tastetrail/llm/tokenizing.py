"""Batch tokenization using a ``tokenizers`` vocabulary file."""

import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from tastetrail.errors import ConfigError
from tastetrail.llm.text import (
    lengths_to_offsets,
    bytes_and_offsets,
    from_bytes_and_offsets,
)

TOKEN_ID = np.dtype("<u4")

_WORDS_PER_STRING = 1000
# In UTF-8, every whitespace character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


class BulkEncoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    A byte-level vocabulary never merges across the space before a word, so texts are split at
    those spaces and each distinct piece is encoded once, which is several times faster. Other
    vocabularies fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, parse_special_tokens: bool = True) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = not parse_special_tokens
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _is_plain_byte_level(self._tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._starts_word = np.ones(256, bool)
        self._starts_word[_WHITESPACE_LEAD_BYTES] = False
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._starts_word[token.content.encode()[0]] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts and the per-text offsets."""
        if not self._by_words:
            return self._encode_each(texts)
        data, text_offsets = bytes_and_offsets(texts)
        is_boundary = self._word_starts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_bytes_and_offsets(data, word_offsets).dictionary_encode()
        word_ids = self._encode_words(words.dictionary).take(words.indices)
        id_bytes, id_offsets = bytes_and_offsets(word_ids)
        text_id_offsets = id_offsets[np.searchsorted(word_offsets, text_offsets)]
        return id_bytes.view(TOKEN_ID), text_id_offsets // TOKEN_ID.itemsize

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over byte offsets, including the end, marking spaces that precede a word."""
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[:-2] = (data[:-1] == ord(" ")) & self._starts_word[data[1:]]
        return is_word_start

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes.

        Words are concatenated into long strings for encoding, then separated by byte length.
        """
        data, offsets = bytes_and_offsets(words)
        joins_previous = self._word_starts(data)[offsets] & np.append(
            np.diff(offsets) > 1, False
        )
        joins_previous[::_WORDS_PER_STRING] = False
        strings = from_bytes_and_offsets(data, offsets[~joins_previous]).cast(
            pa.large_string()
        )
        ids, _ = self._encode_each(strings)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return from_bytes_and_offsets(
            ids.view(np.uint8), token_offsets * TOKEN_ID.itemsize
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text at a time so the tokenizer only uses the core allocated to the task.
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        encoded = [
            np.array(encode([text])[0].ids, TOKEN_ID) for text in texts.to_pylist()
        ]
        lengths = np.fromiter(map(len, encoded), np.int64)
        return np.concatenate([np.empty(0, TOKEN_ID), *encoded]), lengths_to_offsets(
            lengths
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether tokens map exactly to the input bytes and never span the start of a word."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            t.lstrip or t.rstrip or t.single_word or " " in t.content
            for t in added_tokens
        )
    )
