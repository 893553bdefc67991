"""Group near-duplicates by SimHash, with no false negatives within the Hamming distance limit.

Candidates are generated by covering locality-sensitive hashing (Pagh, 2016): a family of bit masks
such that any two fingerprints within the limit collide under at least one mask. Fingerprints are
deduplicated first, and an oversized bucket is split by a further covering family over the bits
that its mask still excludes. Pairwise comparisons therefore happen in small buckets only.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.errors import ConfigError
from tastetrail.functions.columns import named_exprs
from tastetrail.graphs.components import connected_components, find_component_roots
from tastetrail.llm.selection import row_hash, apply_row_decisions
from tastetrail.llm.text import (
    lengths_to_offsets,
    slice_by_size,
    bytes_and_offsets,
    compute_in_small_batches,
    slice_texts_by_bytes,
)
from tastetrail.operators.joins import Summary, lookup_join
from tastetrail.storage.scratch import materialize_as_parquet

BITS = 64
HASH_SEED = 42
_BLOCK_BYTES = 256 * 1024
_BLOCK_FINGERPRINTS = 32 * 1024


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash fingerprint as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates.
    Shingles are n-grams of ASCII-lowercased words, joined by spaces. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.uint64)
        for chunk in slice_texts_by_bytes(texts, _BLOCK_BYTES):
            trimmed = pc.ascii_trim_whitespace(
                pc.ascii_lower(texts[chunk].fill_null(""))
            )
            non_empty = np.flatnonzero(pc.binary_length(trimmed).to_numpy())
            hashes, offsets = _shingle_hashes(trimmed.take(non_empty), shingle_words)
            fingerprints[chunk.start + non_empty] = _majority_bits(hashes, offsets)
        return pa.array(fingerprints.view(np.int64))

    return fingerprint(text)


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened shingle hashes and per-text offsets for trimmed, non-empty texts."""
    words = pc.ascii_split_whitespace(texts)
    space, empty = (pa.scalar(value, texts.type) for value in (" ", ""))
    data, byte_offsets = bytes_and_offsets(
        pc.binary_join_element_wise(words.flatten(), empty, space)
    )
    word_offsets = words.offsets.to_numpy()
    n_shingles = np.maximum(np.diff(word_offsets) - shingle_words + 1, 1)
    offsets = lengths_to_offsets(n_shingles)
    starts = np.arange(offsets[-1]) + np.repeat(
        word_offsets[:-1] - offsets[:-1], n_shingles
    )
    ends = np.minimum(starts + shingle_words, np.repeat(word_offsets[1:], n_shingles))
    spans = map(
        slice, memoryview(byte_offsets[starts]), memoryview(byte_offsets[ends] - 1)
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(data.tobytes().__getitem__, spans),
        repeat(HASH_SEED),
    )
    return np.fromiter(hashes, np.uint64, len(starts)), offsets


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    fingerprints = np.zeros(len(offsets) - 1, np.uint64)
    thresholds = (np.diff(offsets) // 2).astype(np.uint64)
    for bit in range(BITS):
        votes = np.add.reduceat((hashes >> bit) & 1, offsets[:-1])
        fingerprints |= (votes > thresholds).astype(np.uint64) << bit
    return fingerprints


def covering_masks(max_distance: int, base_mask: int = 0) -> list[int]:
    """Return a covering family of masks, as signed longs, that all include ``base_mask``.

    Any ``max_distance`` bits outside ``base_mask`` are all cleared by at least one mask. Each bit
    outside it is labelled with a non-zero binary vector of length ``max_distance + 1``. Each such
    vector defines a mask that selects the bits whose label has an odd dot product with it. With
    fewer labels than dimensions, some vector is orthogonal to them all, and its mask clears them.
    """
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    unset_bits = [bit for bit in range(BITS) if not base_mask >> bit & 1]
    labels = {bit: vectors[k % len(vectors)] for k, bit in enumerate(unset_bits)}
    extra_masks = {
        sum(
            1 << bit
            for bit, label in labels.items()
            if (label & vector).bit_count() % 2
        )
        for vector in vectors
    }
    return sorted(
        base_mask | int(np.uint64(mask).view(np.int64)) for mask in extra_masks
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges spanning the near-duplicate components of distinct ``fingerprint`` values.

    A bucket emits at most one edge per member. Buckets larger than ``bucket_size`` are split until
    they fit, which terminates because every split adds bits to the mask.
    """
    if not 0 <= max_distance < BITS or bucket_size < 2**max_distance:
        raise ConfigError(
            "max_distance must not be negative, nor 2**max_distance over bucket_size"
        )
    bucket_key = ["mask", "masked"]
    pending, pending_masks = fingerprints.selectExpr("fingerprint", "0L AS mask"), [0]
    small_buckets = []
    while pending_masks:
        families = ", ".join(
            f"{mask}L, array({', '.join(f'{m}L' for m in covering_masks(max_distance, mask))})"
            for mask in pending_masks
        )
        entries = pending.selectExpr(
            "fingerprint", f"explode(map({families})[mask]) AS mask"
        )
        # Deduplicate, since different buckets may be refined to the same mask.
        entries = entries.distinct() if small_buckets else entries
        entries = entries.withColumn("masked", F.expr("fingerprint & mask"))
        sizes = Summary.of(
            entries.groupBy(*bucket_key).count().filter("count > 1"),
            *named_exprs(crowded=f"collect_set(if(count > {bucket_size}, mask, NULL))"),
        )
        members = materialize_as_parquet(lookup_join(entries, sizes, bucket_key))
        small_buckets.append(members.filter(f"count <= {bucket_size}"))
        pending, pending_masks = (
            members.filter(f"count > {bucket_size}"),
            sizes.measures["crowded"],
        )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["members"]
            for chunk in slice_by_size(
                buckets.value_lengths().to_numpy(), _BLOCK_FINGERPRINTS
            ):
                yield _spanning_edges(buckets[chunk], max_distance)

    grouped = reduce(DataFrame.union, small_buckets).groupBy(*bucket_key)
    buckets = grouped.agg(*named_exprs(members="collect_list(fingerprint)")).select(
        "members"
    )
    return buckets.mapInArrow(build_edges, "fingerprint long, linked long")


def _spanning_edges(buckets: pa.Array, max_distance: int) -> pa.RecordBatch:
    """Compare pairs within each bucket and link each fingerprint to its component's minimum."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    indices, matches = np.arange(len(members)), []
    for gap in range(1, sizes.max()):
        indices = indices[indices + gap < bucket_ends[indices]]
        distances = np.bitwise_count(
            (members[indices] ^ members[indices + gap]).view(np.uint64)
        )
        matches.append(indices[distances <= max_distance] + [[0], [gap]])
    fingerprints, codes = np.unique(members, return_inverse=True)
    roots = fingerprints[
        find_component_roots(*codes[np.hstack(matches)], len(fingerprints))
    ]
    non_root = roots != fingerprints
    return pa.record_batch(
        {"fingerprint": fingerprints[non_root], "linked": roots[non_root]}
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``is_first`` for every row.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    ``component_id`` is the group's smallest ``doc_id``, or null if all its ids are null.
    ``is_first`` marks that document, with ties on id broken by a hash of the text. Texts without
    words all have fingerprint 0 and so share a group. ``bucket_size`` affects only performance.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = compute_in_small_batches(
        docs.select("doc_id", fingerprint, row_hash(["text"]))
    )
    sort_key = "named_struct('unnamed', doc_id IS NULL, 'doc_id', doc_id, 'row_hash', row_hash)"
    distinct = materialize_as_parquet(
        fingerprints.groupBy("fingerprint").agg(
            *named_exprs(first=f"min({sort_key})", copies="count(*)")
        )
    )
    edges = link_fingerprints(distinct, max_distance, bucket_size)
    components = connected_components(edges).toDF("fingerprint", "component")
    # Most documents are in singleton groups, so exclude those from the lookup tables below.
    duplicates = materialize_as_parquet(
        lookup_join(distinct, components, "fingerprint", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "coalesce(component, fingerprint) AS component", "first"
        )
    )
    canonical = duplicates.groupBy("component").agg(*named_exprs(first="min(first)"))
    labels = lookup_join(duplicates.drop("first"), canonical, "component").drop(
        "component"
    )
    return lookup_join(fingerprints, labels, "fingerprint", "left").selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(first.doc_id, doc_id) AS component_id",
        f"coalesce(first = {sort_key}, true) AS is_first",
        "row_hash",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate documents, keeping only the first row of each :func:`near_duplicate_groups` group."""
    groups = near_duplicate_groups(docs, **options)
    return apply_row_decisions(docs, ["text"], groups, wanted="max(bigint(is_first))")
