"""Exact top-k inner-product search using Three-Phase Uniform Threshold (Cao and Wang, 2004).

Vectors are split into ``lists`` slices. A score is the sum of the slices' partial scores, so every
query has one score list per slice and candidate block.

1. Collect the head (top entries) of every list. The k-th best of their scores is a safe cutoff,
   because k candidates are known to reach it.
2. Send the cutoff to the blocks where an unseen candidate could still reach it, and prune the
   rest. To reach it, a candidate needs at least ``1 / lists`` of the cutoff in some list, so only
   entries that meet this uniform threshold are collected.
3. Look up the missing partial scores of candidates whose upper bound still reaches the cutoff, and
   rank the exact scores.

Each task pairs one query block with one candidate block and holds all slices of both, so phases 2
and 3 run in the same task, which emits at most k rows per query.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.errors import ConfigError
from tastetrail.functions.columns import double, named_exprs
from tastetrail.operators.joins import lookup_join
from tastetrail.operators.ranking import get_top_n_per_group
from tastetrail.storage.scratch import materialize_as_parquet

_LONG = np.iinfo(np.int64)
_NO_CUTOFF = _LONG.min
_SCORES_IN_MEMORY = 1 << 21
_SCORE_COLUMNS = ("query_id", "vec_id", "score")

# A phase takes partial scores indexed by (list, query, candidate) and per-query cutoffs. It returns
# the query and candidate indices of the pairs to score exactly, and a per-query upper bound on the
# score of any other candidate.
PhaseResult = tuple[np.ndarray, np.ndarray, np.ndarray]
Phase = Callable[[np.ndarray, np.ndarray], PhaseResult]


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantize ``(vec_id, embedding)`` to ``(vec_id, vector)`` using ``floor(scale * x)``.

    Drops null vectors and those with a component that is null, not finite, or too large for a
    long.
    """
    scaled_sql = f"{double(scale)} * double(x)"
    valid_embeddings = embeddings.select("vec_id", "embedding").filter(
        f"forall(embedding, x -> abs({scaled_sql}) < {double(_LONG.max)})"
    )
    return valid_embeddings.selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scaled_sql})) AS vector"
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    lists: int = 2,
    block_rows: int = 16384,
    head_factor: int = 5,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``(query_id, rank, vec_id, score)``.

    Both inputs must come from :func:`quantize`. Self-matches are excluded, and ties go to the
    smaller ``vec_id``. Rows with a null id are dropped, and ids are deduplicated by keeping the
    smallest vector. Short and empty vectors are zero-padded. Scores are clamped to the range of a
    long.

    The last three arguments only affect performance. The head of a list has ``head_factor`` times
    ``k`` entries; longer heads cost more to rank but leave fewer blocks to search again.
    """
    if min(k, lists, block_rows, head_factor) < 1:
        raise ConfigError("k, lists, block_rows and head_factor must be at least 1")
    queries = _deduplicate_vectors(queries)
    candidates = _deduplicate_vectors(candidates)
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_query_blocks = max(1, math.ceil(queries.count() / block_rows))
    num_candidate_blocks = max(parallelism, math.ceil(candidates.count() / block_rows))
    queries = queries.withColumn("row", _hash_block_id(num_query_blocks))
    candidates = candidates.withColumn("col", _hash_block_id(num_candidate_blocks))

    def select_heads(partial: np.ndarray, _: np.ndarray) -> PhaseResult:
        # Take one extra entry because a list may contain the query itself.
        return _select_head_candidates(partial, head_factor * k + 1)

    initial_queries = queries.withColumn("cutoff", F.lit(_NO_CUTOFF))
    tiled_queries = initial_queries.withColumn(
        "col", _explode_block_ids(num_candidate_blocks)
    )
    tiled_candidates = candidates.withColumn(
        "row", _explode_block_ids(num_query_blocks)
    )
    head_scores = materialize_as_parquet(
        _search_tiles(tiled_queries, tiled_candidates, select_heads, k, lists)
    )
    initial_top_k = materialize_as_parquet(_rank_top_k(head_scores, k))

    cutoffs = initial_top_k.filter(f"rank = {k}").selectExpr(
        "query_id", "score AS cutoff"
    )
    unpruned = lookup_join(head_scores, cutoffs, "query_id").filter("unseen >= cutoff")
    blocks_to_rescan = unpruned.selectExpr(
        "query_id AS vec_id", "col", "cutoff"
    ).distinct()
    tiled_queries = materialize_as_parquet(
        lookup_join(queries, blocks_to_rescan, "vec_id")
    )
    tiled_candidates = lookup_join(
        candidates, tiled_queries.select("row", "col").distinct(), "col"
    )
    rescan_scores = _search_tiles(
        tiled_queries, tiled_candidates, _select_above_threshold, k, lists
    )
    return _rank_top_k(
        initial_top_k.select(*_SCORE_COLUMNS)
        .union(rescan_scores.select(*_SCORE_COLUMNS))
        .distinct(),
        k,
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    by_id = vectors.filter("vec_id IS NOT NULL").groupBy(
        F.expr("bigint(vec_id) AS vec_id")
    )
    return materialize_as_parquet(by_id.agg(*named_exprs(vector="min(vector)")))


def _hash_block_id(blocks: int) -> Column:
    return F.expr(f"pmod(xxhash64(vec_id), {blocks})")


def _explode_block_ids(blocks: int) -> Column:
    return F.expr(f"explode(sequence(0L, {blocks - 1}L))")


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    order_by = [F.desc("score"), "vec_id"]
    top_k = get_top_n_per_group(
        scores.select(*_SCORE_COLUMNS), ["query_id"], order_by, k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _select_head_candidates(partial: np.ndarray, depth: int) -> PhaseResult:
    """Select the top ``depth`` entries of each list.

    The sum of each head's lowest score is an upper bound for all unselected candidates.
    """
    depth = min(depth, partial.shape[2])
    is_head = np.zeros(partial.shape[1:], bool)
    min_head_scores = []
    for scores in partial:
        head_idx = np.argpartition(scores, -depth)[:, -depth:]
        np.put_along_axis(is_head, head_idx, True, axis=1)
        min_head_scores.append(scores[np.arange(len(scores)), head_idx[:, 0]])
    return *np.nonzero(is_head), sum(min_head_scores)


def _select_above_threshold(partial: np.ndarray, cutoffs: np.ndarray) -> PhaseResult:
    thresholds = -(-cutoffs // len(partial))
    has_no_cutoff = cutoffs == _NO_CUTOFF
    is_collected = (partial >= thresholds[:, None]) | has_no_cutoff[:, None]
    query_idx, candidate_idx = np.nonzero(is_collected.any(axis=0))
    is_known = is_collected[:, query_idx, candidate_idx]
    upper_bounds = np.where(
        is_known, partial[:, query_idx, candidate_idx], thresholds[query_idx] - 1
    ).sum(axis=0)
    can_reach_cutoff = (upper_bounds >= cutoffs[query_idx]) | has_no_cutoff[query_idx]
    return query_idx[can_reach_cutoff], candidate_idx[can_reach_cutoff], cutoffs


def _search_tiles(
    queries: DataFrame, candidates: DataFrame, phase: Phase, k: int, lists: int
) -> DataFrame:
    """Cogroup queries and candidates by tile ``(row, col)`` and search each tile.

    Returns each query's top ``k`` of the pairs that ``phase`` selects in a tile, with their exact
    ``score``. ``unseen`` is an upper bound on the score of any candidate the phase skipped.
    """
    output_columns = [*_SCORE_COLUMNS, "unseen", "col"]

    def search_tile(
        tile_key: tuple[pa.Scalar, ...],
        query_block: pa.Table,
        candidate_block: pa.Table,
    ) -> pa.Table:
        matches = np.hstack(
            [
                np.empty((4, 0), np.int64),
                *_search_block(query_block, candidate_block, phase, k, lists),
            ]
        )
        return pa.table(
            [*matches, np.full(matches.shape[1], tile_key[1].as_py())], output_columns
        )

    tiles = queries.groupBy("row", "col").cogroup(candidates.groupBy("row", "col"))
    return tiles.applyInArrow(
        search_tile, ", ".join(f"{name} long" for name in output_columns)
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, phase: Phase, k: int, lists: int
) -> Iterator[np.ndarray]:
    if not len(queries) or not len(candidates):
        return
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    cutoffs = queries["cutoff"].to_numpy()
    matrix = _to_padded_matrix(
        pa.concat_arrays(queries["vector"].chunks + candidates["vector"].chunks)
    )
    norms = np.linalg.norm(matrix, axis=1)
    score_bound = lists * norms[: len(queries)].max() * norms[len(queries) :].max()
    # Use the fastest dtype that keeps the arithmetic exact for these vectors.
    int_dtype = np.int64 if score_bound < 2**62 else object
    matrix = matrix.astype(np.float64 if score_bound < 2**52 else int_dtype)
    slices = [
        np.split(part, [len(queries)]) for part in np.array_split(matrix, lists, axis=1)
    ]
    batch_size = max(1, _SCORES_IN_MEMORY // (lists * len(candidate_ids)))
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        partial = np.array(
            [
                query_part[batch] @ candidate_part.T
                for query_part, candidate_part in slices
            ],
            int_dtype,
        )
        query_idx, candidate_idx, unseen_bounds = phase(
            partial, cutoffs[batch].astype(int_dtype)
        )
        scores_and_bounds = np.array(
            [partial[:, query_idx, candidate_idx].sum(axis=0), unseen_bounds[query_idx]]
        )
        id_pairs = query_ids[start + query_idx], candidate_ids[candidate_idx]
        matches = np.array(
            [*id_pairs, *scores_and_bounds.clip(_LONG.min, _LONG.max)], np.int64
        )
        yield _top_k_per_query(matches[:, matches[0] != matches[1]], k)


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to a matrix with zero-padded rows."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), sizes.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _top_k_per_query(found: np.ndarray, k: int) -> np.ndarray:
    query_ids, candidate_ids, scores, _ = found
    ranked = found[:, np.lexsort((candidate_ids, ~scores, query_ids))]
    return ranked[
        :, np.arange(len(candidate_ids)) - np.searchsorted(ranked[0], ranked[0]) < k
    ]
