"""Minimum covariance determinant (MCD) estimates for any number of groups, in Spark SQL.

A group's MCD estimate is the mean and covariance of the half of its points whose covariance has
the smallest determinant, which makes it robust to outliers. It is found by concentration steps, or
C-steps (Rousseeuw and Van Driessen, 1999): keep the points closest to the current estimate,
re-estimate, and repeat until the determinant stops decreasing.

Each step is one aggregation. Points are pre-aggregated by group and narrow distance bin (shell), so
however large a group is, only its bin totals are shuffled to a single task. Matrices are flat
arrays in row-major order.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.functions.columns import double, named_exprs
from tastetrail.operators.joins import Summary, lookup_join
from tastetrail.session import settings

_BINS_PER_DOUBLING = 16
_MEDIAN_BINS_PER_SPREAD = 16
_REWEIGHTING_LEVEL = 0.975
# When there are too many groups to broadcast, points are joined and then aggregated by group. AQE
# splits a skewed key in such a join only when forced to.
_SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def chi_square_cdf(x: float, dof: int) -> float:
    """Return the chi-square CDF with ``dof`` degrees of freedom. Valid for ``x`` up to 1000."""
    shape, half_x = dof / 2, x / 2
    term = math.exp(shape * math.log(half_x) - half_x - math.lgamma(shape + 1))
    total, k = 0.0, 0
    while k < half_x or term > 1e-17:
        total += term
        k += 1
        term *= half_x / (shape + k)
    return min(total, 1.0)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the squared Mahalanobis distance covering ``probability`` of a normal distribution."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


@dataclass(frozen=True)
class RobustCovariance:
    """Estimates location and scatter from ``(group, x)`` rows, where ``x`` is an array of doubles.

    ``min_spreads`` has one positive value per coordinate, whose square is added to the variance.
    This keeps the matrix invertible when most points share a coordinate value, and sets the smallest
    meaningful difference. Coordinates should span no more than a few thousand spreads.
    ``support`` is the fraction of each group that the estimate must cover.
    """

    min_spreads: Sequence[float]
    support: float = 0.5
    tolerance: float = 1e-3
    max_steps: int = 30

    def fit(self, points_df: DataFrame) -> Summary:
        """Return ``(group, center, precision, log_det)`` per group, scanning the input once per step.

        C-steps run from two initial estimates, the mean and the median, and the result with the
        smaller determinant is kept. It gets a consistency correction for using only the innermost
        points, and is then re-estimated from all of its inliers (the reweighting step).
        """
        with settings(points_df.sparkSession, _SKEW_JOIN_CONF):
            return self._fit(points_df)

    def _fit(self, points_df: DataFrame) -> Summary:
        estimates = Summary.of(self._starts(points_df))
        for _ in range(self.max_steps):
            updated_df = self._concentrate(self.distances(points_df, estimates))
            estimates = Summary.of(
                updated_df, *named_exprs(gain="max(earlier_log_det - log_det)")
            )
            if (estimates.measures["gain"] or 0.0) < self.tolerance:
                break
        best_sql = "min_by(struct(center, precision, log_det), struct(round(log_det, 9), start))"
        raw_mcd_df = (
            estimates.rows.groupBy("group")
            .agg(*named_exprs(best=best_sql))
            .select("group", "best.*")
        )
        inliers_df = self.distances(points_df, raw_mcd_df).filter(
            F.col("squared_distance") <= self.cutoff(_REWEIGHTING_LEVEL)
        )
        sums_df = inliers_df.groupBy("group").agg(*named_exprs(**self._sums))
        return Summary.of(self._estimate(sums_df, _REWEIGHTING_LEVEL, "group"))

    def distances(
        self, points_df: DataFrame, estimates: DataFrame | Summary
    ) -> DataFrame:
        """Add the group's estimate and the Mahalanobis ``squared_distance``; null if it has none."""
        offsets = {f"_d{i}": f"x[{i}] - center[{i}]" for i in self._axes}
        quadratic_form = " + ".join(
            f"{1 if i == j else 2} * precision[{i * len(self._axes) + j}] * _d{i} * _d{j}"
            for i, j in combinations_with_replacement(self._axes, 2)
        )
        joined_df = lookup_join(points_df, estimates, "group", "left").select(
            "*", *named_exprs(**offsets)
        )
        return joined_df.withColumn(
            "squared_distance", F.expr(f"abs({quadratic_form})")
        ).drop(*offsets)

    def cutoff(self, probability: float) -> float:
        """Return the squared distance covering ``probability`` of a normally distributed group."""
        return chi_square_quantile(probability, len(self._axes))

    @property
    def _axes(self) -> range:
        return range(len(self.min_spreads))

    @property
    def _sums(self) -> dict[str, str]:
        pairs = combinations_with_replacement(self._axes, 2)
        return {
            "n": "count(*)",
            **{f"s{i}": f"sum(x[{i}])" for i in self._axes},
            **{f"s{i}_{j}": f"sum(x[{i}] * x[{j}])" for i, j in pairs},
        }

    def _starts(self, points_df: DataFrame) -> DataFrame:
        # Rounding bounds the number of distinct values that the exact median keeps in memory.
        bin_widths = [
            double(spread / _MEDIAN_BINS_PER_SPREAD) for spread in self.min_spreads
        ]
        medians = ", ".join(
            f"median(rint(x[{i}] / {w})) * {w}" for i, w in enumerate(bin_widths)
        )
        diagonal = ", ".join(
            double((i == j) / self.min_spreads[i] ** 2)
            for i, j in product(self._axes, repeat=2)
        )
        sums_df = points_df.groupBy("group").agg(
            *named_exprs(**self._sums, median=f"array({medians})")
        )
        mean_init = "struct('mean' AS start, center, precision)"
        median_init = f"struct('median' AS start, median AS center, array({diagonal}) AS precision)"
        return self._estimate(sums_df, 1.0, "group", "median").selectExpr(
            "group",
            f"inline(array({mean_init}, {median_init}))",
            "double('inf') AS log_det",
        )

    def _concentrate(self, distances_df: DataFrame) -> DataFrame:
        """Run one C-step: re-estimate from the closest points, partly weighting the boundary bin."""
        bin_sql = (
            f"floor({_BINS_PER_DOUBLING} * log2(squared_distance + 1e-6)) AS shell"
        )
        bins_df = distances_df.groupBy("group", "start", F.expr(bin_sql)).agg(
            *named_exprs(**self._sums, log_det="max(log_det)")
        )
        support_size = f"ceil({double(self.support)} * (1 + sum(n) OVER (PARTITION BY group, start)))"
        n_closer = "sum(n) OVER (PARTITION BY group, start ORDER BY shell) - n"
        weight = f"greatest(0, least(1, ({support_size} - ({n_closer})) / n)) AS weight"
        weighted_sums = {name: f"sum(weight * {name})" for name in self._sums}
        sums_df = (
            bins_df.selectExpr("*", weight)
            .groupBy("group", "start")
            .agg(*named_exprs(**weighted_sums, earlier_log_det="max(log_det)"))
        )
        return self._estimate(
            sums_df, self.support, "group", "start", "earlier_log_det"
        )

    def _estimate(
        self, sums_df: DataFrame, coverage: float, *keep_cols: str
    ) -> DataFrame:
        """Compute each group's estimate from the sums over its innermost ``coverage`` fraction."""
        n_dims = len(self._axes)
        consistency_factor = double(
            coverage / chi_square_cdf(self.cutoff(coverage), n_dims + 2)
        )
        center = ", ".join(f"s{i} / n" for i in self._axes)
        scatter = ", ".join(
            f"{consistency_factor} * (s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n"
            f" + {double((i == j) * self.min_spreads[i] ** 2)}"
            for i, j in product(self._axes, repeat=2)
        )
        estimate_cols = named_exprs(
            center=f"array({center})",
            solved=_matrix_inverse_sql(f"array({scatter})", n_dims),
        )
        return sums_df.select(*keep_cols, *estimate_cols).selectExpr(
            *keep_cols, "center", "solved.m AS precision", "solved.log_det"
        )


def _matrix_inverse_sql(matrix: str, size: int) -> str:
    """Build Gauss-Jordan SQL for a positive definite matrix's inverse ``m`` and ``log_det``."""
    row = f"(cell DIV {size})"
    column = f"(cell % {size})"
    pivot = f"a.m[k * {size} + k]"
    return f"""
        aggregate(
            sequence(0, {size - 1}),
            named_struct('m', {matrix}, 'log_det', 0D),
            (a, k) -> named_struct(
                'm', transform(a.m, (value, cell) -> CASE
                    WHEN {row} = k AND {column} = k THEN 1 / {pivot}
                    WHEN {row} = k THEN value / {pivot}
                    WHEN {column} = k THEN -value / {pivot}
                    ELSE value - a.m[{row} * {size} + k] * a.m[k * {size} + {column}] / {pivot}
                END),
                'log_det', a.log_det + ln({pivot})))"""
