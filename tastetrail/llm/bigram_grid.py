"""Corpus bigram counts, stored as a block matrix.

Tokens are partitioned into stripes. A cell holds the bigrams whose context is in one stripe and
whose next token is in another. This spreads a frequent word over a whole row and column of cells,
and each task needs at most two stripes of the vocabulary.

A corpus has about half as many distinct bigrams as words, so one row per bigram would take several
times the size of the corpus. Each block is therefore shuffled as one compressed integer matrix.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.functions.columns import double, named_exprs
from tastetrail.llm.text import (
    compute_in_small_batches,
    with_row_positions,
    release_memory,
    text_blocks,
)
from tastetrail.storage.scratch import materialize_as_parquet

_BLOCK_BYTES = 6 * 1024 * 1024
# Leave headroom: a batch ends only after exceeding its limit, but should still fit in one block.
BATCH_BYTES = _BLOCK_BYTES * 15 // 16
_MIN_STRIPES = 3
# Tokens with a relative frequency of at least 1 / _SHORT_IDS get short ids. There can be at most
# _SHORT_IDS such tokens, so their hashes take at most 32 MB.
_SHORT_IDS = 1 << 22
_LONG_ID = 1 << 62


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress equal-length integer columns, grouping their bytes by significance first."""
    matrix = np.array(columns, "<i8")
    byte_planes = matrix.view(np.uint8).reshape(*matrix.shape, 8).transpose(0, 2, 1)
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack_columns(blocks: Iterable[pa.Scalar], columns: int) -> np.ndarray:
    """Decompress and concatenate blocks into a matrix with one row per packed column."""
    chunks = [np.empty((columns, 8, 0), np.uint8)]
    for block in blocks:
        byte_planes = np.frombuffer(zstandard.decompress(block.as_buffer()), np.uint8)
        chunks.append(
            byte_planes.reshape(columns, 8, len(byte_planes) // (8 * columns))
        )
    byte_planes = np.concatenate(chunks, axis=2)
    matrix = np.empty((columns, byte_planes.shape[2], 8), np.uint8)
    for byte_idx in range(8):
        matrix[:, :, byte_idx] = byte_planes[:, byte_idx]
    return matrix.view("<i8")[:, :, 0]


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> np.ndarray:
    """Return a matrix of the sorted distinct keys, followed by one row of sums per value array."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    offsets = np.flatnonzero(np.diff(sorted_keys, prepend=-1))
    return np.array(
        [sorted_keys[offsets], *(np.add.reduceat(v[order], offsets) for v in values)]
    )


def find_key_positions(sorted_keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return each wanted key's index in ``sorted_keys``, or ``len(sorted_keys)`` if missing."""
    positions = np.searchsorted(sorted_keys, wanted)
    if len(sorted_keys):
        positions[sorted_keys.take(positions, mode="clip") != wanted] = len(sorted_keys)
    return positions


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and token counts per text.

    Tokens are whitespace-separated words with A-Z lower-cased, followed by an empty string as the
    end-of-text token.
    """
    space, empty = (pa.scalar(value, texts.type) for value in (" ", ""))
    trimmed = pc.ascii_rtrim_whitespace(pc.ascii_lower(texts))
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(trimmed, empty, space)
    )
    words = pc.ascii_split_whitespace(terminated)
    encoded = words.flatten().dictionary_encode()
    vocab = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    long_ids = (hashes >> 2).astype(np.int64) | _LONG_ID
    return long_ids, encoded.indices.to_numpy(), words.value_lengths().to_numpy()


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, _BLOCK_BYTES):
        hashes, codes, _ = _tokenize(block["text"].fill_null(""))
        yield pa.record_batch({"token": hashes, "n": np.bincount(codes)})


@dataclass(frozen=True)
class Grid:
    """Maps tokens to ids and stripes, sized for ``n_tokens`` total and ``n_distinct`` unique tokens.

    A ``frequent`` token's id is its frequency rank, which compresses well and balances the stripes.
    Any other token, seen or unseen, uses a 62-bit hash as its id. The stripe is ``id % side``.
    """

    frequent: Broadcast
    stripe_shares: tuple[float, ...]
    n_tokens: int
    n_distinct: int
    cell_tokens: int

    @classmethod
    def over(cls, docs_df: DataFrame, cell_tokens: int) -> "Grid":
        """Build a grid with about ``cell_tokens`` bigrams per cell, half as many ids per stripe."""
        partial_df = docs_df.select("text").mapInArrow(
            _count_tokens, "token long, n long"
        )
        sums_df = partial_df.groupBy("token").agg(*named_exprs(n="sum(n)"))
        counts_df = compute_in_small_batches(sums_df, BATCH_BYTES)
        n_tokens, n_distinct = counts_df.selectExpr(
            "coalesce(sum(n), 0)", "count(*)"
        ).first()
        frequent_tokens = counts_df.filter(
            F.col("n") >= n_tokens / _SHORT_IDS
        ).toArrow()
        frequent_tokens = frequent_tokens.sort_by(
            [("n", "descending"), ("token", "ascending")]
        )
        n_stripes = math.ceil(
            max(
                _MIN_STRIPES,
                math.sqrt(n_tokens / cell_tokens),
                2 * n_distinct / cell_tokens,
            )
        )
        token_shares = frequent_tokens["n"].to_numpy() / max(n_tokens, 1)
        frequent_shares = np.bincount(
            np.arange(len(token_shares)) % n_stripes, token_shares, n_stripes
        )
        return cls(
            docs_df.sparkSession.sparkContext.broadcast(
                frequent_tokens["token"].to_numpy()
            ),
            tuple(frequent_shares + (1 - token_shares.sum()) / n_stripes),
            n_tokens,
            n_distinct,
            cell_tokens,
        )

    @property
    def side(self) -> int:
        return len(self.stripe_shares)

    def lanes(self, n_tokens: float) -> Column:
        """Return the number of salt buckets (lanes) per ``cell`` at this corpus size; usually 1."""
        shares_sql = f"array({', '.join(map(double, self.stripe_shares))})"
        cell_share = (
            f"{shares_sql}[cell DIV {self.side}] * {shares_sql}[cell % {self.side}]"
        )
        return F.expr(
            f"greatest(1, ceil({cell_share} * {double(n_tokens / (2 * self.cell_tokens))}))"
        )

    def row_of_cells(self) -> Column:
        """Explode to one row per ``cell`` whose contexts are in ``stripe``."""
        first_cell = f"stripe * {self.side}"
        return F.expr(
            f"explode(sequence({first_cell}, {first_cell} + {self.side - 1})) AS cell"
        )

    def column_of_cells(self) -> Column:
        """Explode to one row per ``cell`` whose next tokens are in ``stripe``."""
        return F.expr(
            f"explode(sequence(stripe, {self.side**2 - 1}L, {self.side}L)) AS cell"
        )

    def deal(self, docs_df: DataFrame, n_tokens: float, by_text: bool) -> DataFrame:
        """Count the bigrams in each ``block`` of texts, keyed by ``cell`` and ``lane`` (the salt).

        ``data`` packs context, token, count and the text's index in the block (0 unless
        ``by_text``). A text's first context is the end-of-text token. Only one row per block holds
        its ``doc_ids``.
        """

        def partition_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches, _BLOCK_BYTES):
                cells, data = self._cut_into_cells(block["text"], by_text)
                doc_ids = [block["doc_id"].to_pylist(), *[[]] * (len(cells) - 1)]
                yield pa.record_batch(
                    {
                        "block": np.full(len(cells), block["position"][0].as_py()),
                        "cell": cells,
                        "data": data,
                        "doc_ids": pa.array(doc_ids, pa.list_(pa.int64())),
                    }
                )

        blocks_df = with_row_positions(docs_df).mapInArrow(
            partition_blocks, "block long, cell long, data binary, doc_ids array<long>"
        )
        return blocks_df.withColumn(
            "lane", F.pmod(F.xxhash64("block"), self.lanes(n_tokens))
        )

    def _cut_into_cells(
        self, texts: pa.Array, by_text: bool
    ) -> tuple[np.ndarray, list[bytes]]:
        hashes, codes, lengths = _tokenize(texts)
        ranks = (
            pc.index_in(hashes, pa.array(self.frequent.value)).fill_null(-1).to_numpy()
        )
        ids, inverse = np.unique(
            np.where(ranks < 0, hashes, ranks), return_inverse=True
        )
        token = inverse[codes]
        text_idx = np.repeat(np.arange(len(texts)), lengths) if by_text else 0
        shape = len(ids), len(ids), len(texts)
        keys = np.ravel_multi_index((np.roll(token, 1), token, text_idx), shape)
        keys, counts = np.unique(keys, return_counts=True)
        context, token, text_idx = np.unravel_index(keys, shape)
        stripes = (ids % self.side).astype(np.min_scalar_type(self.side**2))
        cell = stripes[context] * self.side + stripes[token]
        order = np.argsort(cell, kind="stable")
        cells, offsets = np.unique(cell[order], return_index=True)
        return cells.astype(np.int64), [
            pack_columns(
                ids[context[rows]], ids[token[rows]], counts[rows], text_idx[rows]
            )
            for rows in np.split(order, offsets[1:])
        ]

    def count_bigrams(self, docs_df: DataFrame) -> DataFrame:
        """Count bigrams per ``cell``, packed as context, token and count.

        ``single`` holds the bigrams that occur once, and ``repeated`` holds the rest.
        """
        blocks_df = self.deal(docs_df, self.n_tokens, by_text=False).select(
            "cell", "lane", "data"
        )
        lane_counts_df = compute_in_small_batches(
            _merge_blocks(blocks_df, ["cell", "lane"], columns=4), BATCH_BYTES
        )
        is_salted = self.lanes(self.n_tokens) > 1
        partial_df = lane_counts_df.filter(is_salted).selectExpr(
            "cell", "explode(array(single, repeated)) data"
        )
        merged_df = materialize_as_parquet(
            _merge_blocks(partial_df, ["cell"], columns=3)
        )
        return lane_counts_df.filter(~is_salted).union(merged_df)


def _merge_blocks(blocks: DataFrame, keys: list[str], columns: int) -> DataFrame:
    def merge_group(group: pa.Table) -> pa.Table:
        release_memory()
        context, token, count = unpack_columns(group["data"], columns)[:3]
        contexts, context = np.unique(context, return_inverse=True)
        tokens, token = np.unique(token, return_inverse=True)
        pair_key, count = sum_by_key(context * len(tokens) + token, count)
        bigrams = np.array(
            [contexts[pair_key // len(tokens)], tokens[pair_key % len(tokens)], count]
        )
        single = pack_columns(*bigrams[:, count == 1])
        repeated = pack_columns(*bigrams[:, count > 1])
        return pa.table(
            {"cell": group["cell"][:1], "single": [single], "repeated": [repeated]}
        )

    return blocks.groupBy(*keys).applyInArrow(
        merge_group, "cell long, single binary, repeated binary"
    )
