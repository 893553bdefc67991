"""Title recommendations using collaborative filtering on search history."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.domain import GENRES
from tastetrail.functions.columns import literal, named_exprs
from tastetrail.learning.factors import as_matrix, co_search_factors, vector_sum
from tastetrail.operators.joins import Summary, lookup_join
from tastetrail.operators.ranking import add_global_row_number, get_top_n_per_group
from tastetrail.operators.search import titles
from tastetrail.storage.scratch import materialize, materialize_with_metrics

# Pseudocount added to each title's audience size to downweight titles with few users.
_SHRINKAGE = 20
_TILE_SIZE = 8192
# Round scores so that floating-point noise from summation order does not break ties.
_SCORE_DIGITS = 7


def recommend_titles(
    history: DataFrame, labels: DataFrame, top_n: int = 10, rank: int = 32
) -> DataFrame:
    """Recommend the ``top_n`` titles in ``history`` that each user has not yet searched for.

    A candidate's score is the sum of two terms: the share of each of the user's titles' audiences
    that also searched for it, estimated with ``rank`` latent factors, and its popularity within
    its genre, weighted by the user's genre affinity. Both terms are dot products, so every title
    is scored.
    """
    user_keywords = materialize(
        history.filter("user_id IS NOT NULL")
        .join(titles(labels), "keyword")
        .select("user_id", "keyword", "genre")
        .distinct()
    )
    audience_sizes = user_keywords.groupBy("keyword", "genre").agg(
        *named_exprs(audience="count(*)")
    )
    indexed_titles, n_titles = add_global_row_number(
        audience_sizes, ["keyword"], "title"
    )
    genre_flags = [f"int(genre = {literal(genre)})" for genre in GENRES]
    genre_audiences = ", ".join(
        f"greatest(sum({flag} * audience), 1)" for flag in genre_flags
    )
    catalogue = Summary.of(
        indexed_titles, *named_exprs(genre_audiences=f"array({genre_audiences})")
    )
    interactions = materialize(
        lookup_join(user_keywords.drop("genre"), catalogue, "keyword").drop("keyword")
    )
    source_factors, target_factors = co_search_factors(
        interactions.select("user_id", "title"), rank
    )

    genre_affinity = ", ".join(f"sum({flag}) + 0.5D" for flag in genre_flags)
    user_vectors = (
        lookup_join(interactions, source_factors, "title")
        .groupBy("user_id")
        .agg(
            vector_sum(rank, f"1 / (audience + {_SHRINKAGE})"),
            *named_exprs(taste=f"array({genre_affinity})"),
        )
        .selectExpr("user_id", "vector || taste AS vector")
    )
    genre_totals = zip(genre_flags, catalogue.measures["genre_audiences"], strict=True)
    popularity = ", ".join(
        f"{flag} * audience / {total}" for flag, total in genre_totals
    )
    title_vectors = lookup_join(target_factors, catalogue, "title").selectExpr(
        "title", f"vector || array({popularity}) AS vector"
    )
    scored = _top_unseen_per_tile(
        user_vectors, title_vectors, interactions, n_titles, top_n, rank + len(GENRES)
    )
    order_by = [F.desc("score"), "title"]
    top_titles = get_top_n_per_group(
        scored, ["user_id"], order_by, top_n, "suggestion_rank"
    )
    return lookup_join(top_titles, catalogue, "title").select(
        "user_id", "suggestion_rank", "keyword", "score"
    )


def _top_unseen_per_tile(
    user_vectors: DataFrame,
    title_vectors: DataFrame,
    interactions: DataFrame,
    n_titles: int,
    top_n: int,
    vector_size: int,
) -> DataFrame:
    """Score user blocks against title blocks, keeping each user's top unseen titles per tile."""

    def get_top_titles_in_tile(user_block: pa.Table, title_block: pa.Table) -> pa.Table:
        title_block = title_block.sort_by("title")
        title_ids = title_block["title"].to_numpy()
        title_matrix = as_matrix(title_block["vector"], vector_size)
        user_indices = []
        top_title_ids = []
        top_scores = []
        user_rows = zip(
            as_matrix(user_block["vector"], vector_size),
            user_block["seen"].to_pylist(),
            strict=True,
        )
        for user_index, (user_vector, seen) in enumerate(user_rows):
            unseen = np.delete(
                np.arange(len(title_ids)), np.searchsorted(title_ids, seen or [])
            )
            scores = (title_matrix @ user_vector).round(_SCORE_DIGITS)[unseen]
            exceeds_limit = len(scores) > top_n
            threshold = (
                np.partition(scores, -top_n)[-top_n] if exceeds_limit else -np.inf
            )
            candidates = np.flatnonzero(scores >= threshold)
            top_indices = candidates[
                np.argsort(-scores[candidates], kind="stable")[:top_n]
            ]
            user_indices += [user_index] * len(top_indices)
            top_title_ids += title_ids[unseen[top_indices]].tolist()
            top_scores += scores[top_indices].tolist()
        return pa.table(
            {
                "user_id": user_block["user_id"].take(
                    pa.array(user_indices, pa.int64())
                ),
                "title": pa.array(top_title_ids, pa.int64()),
                "score": pa.array(top_scores, pa.float64()),
            }
        )

    user_vectors, metrics = materialize_with_metrics(
        user_vectors, *named_exprs(users="count(*)")
    )
    parallelism = user_vectors.sparkSession.sparkContext.defaultParallelism
    n_user_blocks = max(parallelism, math.ceil(metrics["users"] / _TILE_SIZE))
    tile_column = f"title DIV {_TILE_SIZE}"
    seen_titles = interactions.groupBy("user_id", *named_exprs(col=tile_column)).agg(
        *named_exprs(seen="collect_list(title)")
    )
    all_tile_columns = f"explode(sequence(0L, {n_titles // _TILE_SIZE}L))"
    user_blocks = user_vectors.select(
        "*",
        *named_exprs(
            row=f"pmod(xxhash64(user_id), {n_user_blocks})", col=all_tile_columns
        ),
    )
    title_blocks = title_vectors.select(
        "*",
        *named_exprs(
            row=f"explode(sequence(0L, {n_user_blocks - 1}L))", col=tile_column
        ),
    )
    return (
        user_blocks.join(seen_titles.hint("merge"), ["user_id", "col"], "left")
        .groupBy("row", "col")
        .cogroup(title_blocks.groupBy("row", "col"))
        .applyInArrow(
            get_top_titles_in_tile, "user_id string, title long, score double"
        )
    )
