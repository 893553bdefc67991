"""Vectorised extraction of hashed character n-grams into a sparse matrix with one row per text."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastetrail.llm.text import slice_texts_by_bytes

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
MAX_NGRAM_LENGTH = 3

# Small enough for a block's n-grams to be sorted within the CPU cache.
_BLOCK_BYTES = 128 * 1024
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = np.uint32(ord(" "))


class SparseRows(NamedTuple):
    """Compressed sparse row (CSR) matrix with no empty rows.

    The ``features`` and ``values`` of row ``i`` start at offset ``borders[i]``.
    """

    borders: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def tf_idf(self, idf: np.ndarray) -> "SparseRows":
        """Convert counts to L2-normalised TF-IDF rows with log-scaled term frequencies."""
        values = (1 + np.log(self.values, dtype=np.float32)) * idf[self.features]
        norms = np.sqrt(np.add.reduceat(values * values, self.borders[:-1]))
        return self._replace(values=values / np.repeat(norms, np.diff(self.borders)))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per feature."""
        terms = weights.take(self.features, axis=0) * self.values[:, None]
        return np.add.reduceat(terms, self.borders[:-1])

    def rows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        offsets = self.borders[1:-1]
        return zip(
            np.split(self.features, offsets),
            np.split(self.values, offsets),
            strict=True,
        )


def ngram_counts(texts: pa.Array) -> Iterator[SparseRows]:
    """Count all n-grams of one to three characters, yielding one matrix per block of texts.

    Texts are lowercased and padded with spaces. Each run of ASCII digits, punctuation and
    whitespace collapses to one space, since it carries little information about the language.
    """
    for block in slice_texts_by_bytes(texts, _BLOCK_BYTES):
        yield _count_block_ngrams(
            [f" {text or ''} " for text in pc.utf8_lower(texts[block]).to_pylist()]
        )


def _count_block_ngrams(texts: list[str]) -> SparseRows:
    key_type = np.min_scalar_type(len(texts) << FEATURE_BITS)
    row_start_keys = np.arange(len(texts) + 1, dtype=key_type) << FEATURE_BITS
    row_keys = np.repeat(row_start_keys[:-1], [len(text) for text in texts])
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    is_separator = (chars < ord("a")) | ((chars > ord("z")) & (chars < 128))
    keep_mask = np.append(
        True, ~(is_separator[1:] & is_separator[:-1]) | (row_keys[1:] != row_keys[:-1])
    )
    chars = np.where(is_separator, _SPACE, chars)[keep_mask]
    row_keys = row_keys[keep_mask]

    keys = []
    hashes = np.zeros(len(chars) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + chars[offset:]) * _HASH_MULTIPLIER
        in_same_text = row_keys[offset:] == row_keys[: len(hashes)]
        keys.append((row_keys[offset:] | (hashes >> (32 - FEATURE_BITS)))[in_same_text])
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    features = (unique_keys & (FEATURES - 1)).astype(np.intp)
    return SparseRows(np.searchsorted(unique_keys, row_start_keys), features, counts)
