"""Title similarity based on audience overlap.

The co-occurrence matrix is the Gram matrix of the user-by-title matrix, computed in square tiles.
Users with few titles are expanded into pairs, which are partially aggregated before the shuffle.
Heavy users, such as shop kiosks, are never expanded into pairs: each tile receives their row and
column title lists and updates the whole block at once. Each tile emits only the top matches per
title, so the result is exact over all users while no task holds more than one tile in memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.functions.columns import named_exprs
from tastetrail.operators.joins import lookup_join
from tastetrail.operators.ranking import add_global_row_number, get_top_n_per_group
from tastetrail.operators.search import titles
from tastetrail.storage.scratch import materialize

_MATCH_SCHEMA = "title bigint, related bigint, common_users bigint, similarity double"


def related_keywords(
    log: DataFrame, labels: DataFrame, top_n: int = 10, min_common_users: int = 2
) -> DataFrame:
    """Return the ``top_n`` related titles per title by Jaccard similarity of their audiences."""
    title_ids, _ = add_global_row_number(
        titles(labels).select("keyword"), ["keyword"], "title"
    )
    interactions = (
        log.filter("user_id IS NOT NULL")
        .join(title_ids, "keyword")
        .select("user_id", "title")
    )
    return (
        similar_titles(materialize(interactions.distinct()), top_n, min_common_users)
        .join(title_ids, "title")
        .join(title_ids.toDF("related_keyword", "related"), "related")
        .select(
            "keyword", "related_rank", "related_keyword", "common_users", "similarity"
        )
    )


def similar_titles(
    interactions: DataFrame,
    top_n: int,
    min_common_users: int,
    skew_threshold: int = 64,
    tile_size: int = 512,
) -> DataFrame:
    """Return the top matches per title from distinct ``(user_id, title)`` rows.

    Title IDs must be consecutive integers, and ties break on the lower ID. ``skew_threshold``
    (titles per user) and ``tile_size`` affect only performance.
    """
    audience_sizes = interactions.groupBy("title").agg(
        *named_exprs(audience="count(*)")
    )
    heavy_users = (
        interactions.groupBy("user_id").count().filter(f"count > {skew_threshold}")
    )
    entries = lookup_join(
        lookup_join(interactions, audience_sizes, "title"),
        heavy_users,
        "user_id",
        "left",
    ).select(
        "user_id",
        *named_exprs(entry="struct(title, audience)", busy="count IS NOT NULL"),
    )
    pair_counts = _count_cooccurrences(entries.filter("NOT busy"))
    blocks = _build_tile_blocks(entries.filter("busy"), tile_size)

    def get_top_matches_in_tile(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tile = _CooccurrenceTile(tile_size)
        for batch in batches:
            tile.add(batch)
        yield tile.best_matches(top_n, min_common_users)

    matches = (
        pair_counts.unionByName(blocks)
        .select(
            "*",
            *named_exprs(
                tile_row=f"rows[0].title DIV {tile_size}",
                tile_column=f"columns[0].title DIV {tile_size}",
            ),
        )
        .groupBy("tile_row", "tile_column")
        .applyInArrow(get_top_matches_in_tile, _MATCH_SCHEMA)
    )
    order_by = [F.desc("similarity"), "related"]
    return get_top_n_per_group(matches, ["title"], order_by, top_n, "related_rank")


def _count_cooccurrences(entries: DataFrame) -> DataFrame:
    """Count common users per title pair. Expects heavy users to be filtered out."""
    return (
        entries.groupBy("user_id")
        .agg(*named_exprs(entries="collect_list(entry)"))
        .selectExpr("entries", "inline(entries) AS (a, audience_a)")
        .selectExpr("a", "audience_a", "inline(entries) AS (b, audience_b)")
        .filter("a < b")
        .groupBy("a", "audience_a", "b", "audience_b")
        .agg(
            *named_exprs(
                users="count(*)",
                low="array(struct(a AS title, audience_a AS audience))",
                high="array(struct(b AS title, audience_b AS audience))",
            )
        )
        .selectExpr("stack(2, low, high, high, low) AS (rows, columns)", "users")
    )


def _build_tile_blocks(entries: DataFrame, tile_size: int) -> DataFrame:
    """Build one row per user and tile, listing the user's titles on each axis of the tile."""
    row_blocks = entries.groupBy("user_id", F.expr(f"entry.title DIV {tile_size}")).agg(
        *named_exprs(rows="collect_list(entry)")
    )
    column_blocks = row_blocks.selectExpr("user_id", "rows AS columns")
    return row_blocks.join(column_blocks, "user_id").selectExpr(
        "rows", "columns", "1L AS users"
    )


class _CooccurrenceTile:
    """Common user counts for one square tile of the title co-occurrence matrix."""

    def __init__(self, side: int) -> None:
        self.side = side
        self.common = np.zeros((side, side), np.int64)
        self.titles = np.zeros((2, side), np.int64)
        self.audiences = np.zeros((2, side), np.int64)

    def add(self, batch: pa.RecordBatch) -> None:
        rows, row_offsets = self._place(0, batch["rows"])
        columns, column_offsets = self._place(1, batch["columns"])
        user_counts = batch["users"].to_numpy()
        is_single_cell = (np.diff(row_offsets) == 1) & (np.diff(column_offsets) == 1)
        cells = (
            rows[row_offsets[:-1][is_single_cell]],
            columns[column_offsets[:-1][is_single_cell]],
        )
        np.add.at(self.common, cells, user_counts[is_single_cell])
        for i in np.flatnonzero(~is_single_cell):
            block_rows = rows[row_offsets[i] : row_offsets[i + 1]]
            block_columns = columns[column_offsets[i] : column_offsets[i + 1]]
            self.common[np.ix_(block_rows, block_columns)] += user_counts[i]

    def best_matches(self, top_n: int, min_common_users: int) -> pa.RecordBatch:
        is_different_title = self.titles[0][:, None] != self.titles[1]
        row, column = np.nonzero((self.common >= min_common_users) & is_different_title)
        overlap = self.common[row, column]
        similarity = overlap / (
            self.audiences[0, row] + self.audiences[1, column] - overlap
        )
        rank_in_row = np.arange(len(row)) - np.searchsorted(row, row)
        top_indices = np.lexsort((column, -similarity, row))[rank_in_row < top_n]
        return pa.record_batch(
            {
                "title": self.titles[0, row[top_indices]],
                "related": self.titles[1, column[top_indices]],
                "common_users": overlap[top_indices],
                "similarity": similarity[top_indices],
            }
        )

    def _place(
        self, axis: int, entry_lists: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Store one axis's titles and audience sizes; return local indices and list offsets."""
        title, audience = (
            field.to_numpy() for field in entry_lists.flatten().flatten()
        )
        indices = title % self.side
        self.titles[axis, indices], self.audiences[axis, indices] = title, audience
        offsets = entry_lists.offsets.to_numpy()
        return indices, offsets - offsets[0]
