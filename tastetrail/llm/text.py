"""Word pattern and helpers for processing text in size-bounded batches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.functions.columns import literal
from tastetrail.session import settings
from tastetrail.storage.scratch import materialize_as_parquet

# Regex matching a run of characters other than ASCII whitespace, as a SQL literal.
WORD = literal(r"[^\x20\x09-\x0D]+")


def compute_in_small_batches(
    df: DataFrame, batch_bytes: int = 8 * 1024 * 1024
) -> DataFrame:
    """Materialize the output of a Python text transform, capping Arrow batches at ``batch_bytes``.

    Each batch is copied several times outside the executor heap, where memory is neither limited
    nor spilled, and Spark's default batches of text are many times larger.
    """
    batch_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": str(batch_bytes)}
    with settings(df.sparkSession, batch_conf):
        return materialize_as_parquet(df)


def release_memory() -> None:
    """Release unused memory to the OS; Arrow and NumPy would otherwise each retain it for reuse."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_row_positions(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text, position)`` with non-null text and a unique position per row.

    Each partition is sorted, so a retried task reads the same rows in the same order and produces
    the same blocks. Positions are consecutive within a partition, and partitions are offset from
    each other by 2**33.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    return sorted_texts.withColumn("position", F.monotonically_increasing_id())


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; an oversized item gets its own."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        limit_index = np.searchsorted(
            end_offsets, end_offsets[start] - sizes[start] + limit, side="right"
        )
        stop = max(int(limit_index), start + 1)
        yield slice(start, stop)
        start = stop


def slice_texts_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes)


def text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that the ``text`` column of each slice holds about ``max_bytes``."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their ``len(texts) + 1`` offsets."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, binary.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow array without copying the bytes; the inverse of :func:`bytes_and_offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
