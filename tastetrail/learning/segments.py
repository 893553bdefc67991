"""Taste segmentation: cluster contracts with similar viewing-time distributions."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.domain import CATEGORIES, VIEWING_RANGE, Categories, DateRange
from tastetrail.functions.columns import double, named_exprs, quoted
from tastetrail.operators.tastes import pivot_category_durations
from tastetrail.storage.scratch import materialize


@dataclass(frozen=True)
class Segmentation:
    """``members`` has one row per contract; ``segments`` has each segment's size and centroid."""

    members: DataFrame
    segments: DataFrame


def taste_segments(
    log_df: DataFrame,
    date_range: DateRange = VIEWING_RANGE,
    categories: Categories = CATEGORIES,
    min_stable_fraction: float = 0.99,
) -> Segmentation:
    """Cluster contracts by share of viewing time into ``len(categories) + 1`` segments.

    Runs k-means, initialised from the favourite categories plus a uniform centroid for mixed
    tastes. No iteration can increase the cost, so the fit is at least as good as grouping by
    favourite category, which random initialisation cannot guarantee. Converges when at least
    ``min_stable_fraction`` of all contracts are nearest to the centroid of their own segment.
    """
    n_categories = len(categories)
    shares_df = materialize(_category_shares(log_df, date_range, categories))
    mean_shares = F.expr(
        f"array({', '.join(f'avg(mix[{i}])' for i in range(n_categories))}) AS mean"
    )

    def collect_cluster_stats(centroids: np.ndarray, previous: np.ndarray) -> list:
        assigned_df = _assign_clusters(
            _assign_clusters(shares_df, centroids, "segment"), previous, "earlier"
        )
        count_exprs = named_exprs(
            contracts="count(*)", stayed="count_if(segment = earlier)"
        )
        return assigned_df.groupBy("segment").agg(mean_shares, *count_exprs).collect()

    centroids = np.eye(n_categories)
    cluster_stats = collect_cluster_stats(centroids, centroids)
    means = np.vstack([centroids, np.full(n_categories, 1 / n_categories)])
    while True:
        for row in cluster_stats:
            means[row.segment] = row.mean
        cluster_stats = collect_cluster_stats(means, centroids)
        if (
            sum(
                row.stayed - min_stable_fraction * row.contracts
                for row in cluster_stats
            )
            >= 0
        ):
            break
        centroids = means.copy()

    members_df = _assign_clusters(shares_df, centroids, "segment")
    distance = F.sqrt(F.get(_squared_distances(means), "segment")).alias("distance")
    segments_df = members_df.groupBy("segment").agg(
        *named_exprs(contracts="count(*)"), mean_shares
    )
    share_cols = named_exprs(
        **{category.column: f"mean[{i}]" for i, category in enumerate(categories)}
    )
    return Segmentation(
        members_df.select("contract", "segment", distance),
        segments_df.select("segment", "contracts", *share_cols),
    )


def _category_shares(
    log_df: DataFrame, date_range: DateRange, categories: Categories
) -> DataFrame:
    duration_cols = [quoted(category.column) for category in categories]
    return (
        pivot_category_durations(
            log_df.filter("total_duration > 0"), date_range, categories
        )
        .select("*", *named_exprs(total=" + ".join(duration_cols)))
        .filter("total > 0")
        .select(
            "contract",
            *named_exprs(
                mix=f"array({', '.join(f'{c} / total' for c in duration_cols)})"
            ),
        )
    )


def _squared_distances(centroids: np.ndarray) -> Column:
    """Return the squared distance from ``mix`` to each centroid.

    Expanding the square keeps equal shares exactly tied.
    """
    squared_norm = " + ".join(f"mix[{i}] * mix[{i}]" for i in range(centroids.shape[1]))

    def build_distance_sql(centroid: np.ndarray) -> str:
        dot_product = " + ".join(
            f"{double(value)} * mix[{i}]" for i, value in enumerate(centroid)
        )
        return f"greatest({squared_norm} + {double(centroid @ centroid)} - 2 * ({dot_product}), 0)"

    return F.expr(f"array({', '.join(map(build_distance_sql, centroids))})")


def _assign_clusters(
    shares_df: DataFrame, centroids: np.ndarray, output_col: str
) -> DataFrame:
    """Add the index of the nearest centroid, breaking ties by lowest index."""
    nearest = F.expr(f"int(array_position({output_col}, array_min({output_col}))) - 1")
    return shares_df.withColumn(output_col, _squared_distances(centroids)).withColumn(
        output_col, nearest
    )
