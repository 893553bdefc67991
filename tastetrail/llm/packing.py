"""Cost-balanced packing of tokenised documents into training sequences.

Attention does not cross piece boundaries, so a sequence of one long piece costs far more than one
of many short pieces, and a training step waits for its most expensive sequence. Pieces are
therefore assigned greedily, longest first, to the lowest-cost sequence with enough free space.

Each task packs its own documents in pools of bounded size, so packing needs no shuffle.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastetrail.errors import ConfigError
from tastetrail.functions.columns import named_exprs
from tastetrail.llm.text import (
    lengths_to_offsets,
    from_bytes_and_offsets,
    with_row_positions,
    release_memory,
    text_blocks,
)
from tastetrail.llm.tokenizing import TOKEN_ID, BulkEncoder

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, cost double, row_id long, ids binary"
)


@dataclass(frozen=True)
class AttentionCost:
    """Cost model in which a piece of n tokens costs ``linear * n + quadratic * n**2``.

    The default ratio matches a transformer with hidden size 1024, where attending to 6 * 1024
    tokens takes as many operations as the rest of the layer.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 1024)

    def __call__(self, n_tokens):
        return n_tokens * (self.linear + self.quadratic * n_tokens)


def assign_pieces(
    lengths: Sequence[int], capacity: int, cost: AttentionCost
) -> np.ndarray:
    """Pack documents into the minimum number of sequences.

    Returns sorted ``(document, start, length, sequence, offset)`` rows. A piece is split only if it
    fits in no sequence. It then fills the sequence with the most free space, and the remainder is
    requeued by length. Ties resolve to the earlier document and the earlier sequence.
    """
    pending = [(-length, doc_idx, 0) for doc_idx, length in enumerate(lengths)]
    heapq.heapify(pending)
    # Piece lengths never increase, so a sequence that fits one piece also fits the next.
    candidates: list[tuple[float, int, int]] = []
    by_free_space = [
        (-capacity, 0.0, seq_idx) for seq_idx in range(-(-sum(lengths) // capacity))
    ]
    pieces = []
    while pending:
        neg_length, doc_idx, start = heapq.heappop(pending)
        while by_free_space and (by_free_space[0][0] <= neg_length or not candidates):
            neg_free_space, seq_cost, seq_idx = heapq.heappop(by_free_space)
            heapq.heappush(candidates, (seq_cost, seq_idx, -neg_free_space))
        seq_cost, seq_idx, free_space = heapq.heappop(candidates)
        length = min(-neg_length, free_space)
        pieces.append((doc_idx, start, length, seq_idx, capacity - free_space))
        if length < free_space:
            heapq.heappush(
                by_free_space, (length - free_space, seq_cost + cost(length), seq_idx)
            )
        if length < -neg_length:
            heapq.heappush(pending, (neg_length + length, doc_idx, start + length))
    return np.array(sorted(pieces), np.int64).reshape(-1, 5)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | PathLike,
    end_id: int,
    capacity: int = 2048,
    cost: AttentionCost | None = None,
    pool_bytes: int = 12 * 1024 * 1024,
    parse_special_tokens: bool = True,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece.

    Every token belongs to exactly one piece. A document is its token ids followed by ``end_id``,
    ``doc_tokens`` in total, so a null or empty text has one token. A piece covers ``length`` tokens
    from ``start`` and is placed at ``offset`` in sequence ``sequence_id``. ``ids`` stores its
    tokens as little-endian 32-bit integers. Duplicate rows are packed separately, and ``row_id``
    identifies a piece's input row when ``doc_id`` is not unique. Each pool of about ``pool_bytes``
    of text produces less than one sequence of padding.

    Special tokens that appear literally in a text are encoded as their special ids. If
    ``parse_special_tokens`` is false, they are treated as plain text, so that no document can
    inject an end-of-document token.

    The tokenizer file is read once on the driver and broadcast to the executors.
    """
    if capacity < 1:
        raise ConfigError("capacity must be at least 1")
    cost = cost or AttentionCost()
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = base_sequence_id = None
        for pool in text_blocks(batches, pool_bytes):
            if encoder is None:
                encoder = BulkEncoder(tokenizer_broadcast.value, parse_special_tokens)
                base_sequence_id = pool["position"][0].as_py()
            release_memory()
            ids, doc_offsets = encoder.encode(pool["text"])
            ids = np.insert(ids, doc_offsets[1:], end_id)
            doc_lengths = np.diff(doc_offsets) + 1
            doc_idx, start, length, seq_idx, offset = assign_pieces(
                doc_lengths.tolist(), capacity, cost
            ).T
            piece_tokens = from_bytes_and_offsets(
                ids.view(np.uint8), lengths_to_offsets(length) * TOKEN_ID.itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": pool["doc_id"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_lengths[doc_idx],
                    "sequence_id": base_sequence_id + seq_idx,
                    "offset": offset,
                    "cost": cost(length.astype(np.float64)),
                    "row_id": pool["position"].take(doc_idx),
                    "ids": piece_tokens.cast(pa.binary()),
                }
            )
            base_sequence_id += seq_idx.max() + 1

    return with_row_positions(docs).mapInArrow(pack_partition, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Build training sequences: ``sequence_id``, padded ``ids``, ``piece_lengths`` and ``cost``."""
    padding = f"X'{np.array(pad_id, TOKEN_ID).tobytes().hex()}'"
    concatenated_ids = (
        "aggregate(pieces.ids, X'', (before, piece) -> concat(before, piece))"
    )
    grouped = pieces.groupBy("sequence_id").agg(
        *named_exprs(
            pieces="sort_array(collect_list(struct(offset, length, ids)))",
            cost="sum(cost)",
        )
    )
    return grouped.selectExpr(
        "sequence_id",
        f"rpad({concatenated_ids}, {capacity * TOKEN_ID.itemsize}, {padding}) AS ids",
        "pieces.length AS piece_lengths",
        "cost",
    )
