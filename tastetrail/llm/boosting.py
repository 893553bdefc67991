"""Gradient-boosted decision trees, trained with aggregations and applied as one SQL expression.

Features are discretised into quantile bins, and examples with identical bins are aggregated into
one row. Each tree level is then a single aggregation of the logistic loss's gradient and Hessian
per node, feature and bin. Only that histogram, whose size is bounded by the hyperparameters, is
collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.functions.columns import double, named_exprs, quoted
from tastetrail.storage.scratch import materialize_with_metrics

_ROWS_PER_TASK = 500_000
# Feature values are quantised to this step to bound the aggregation state of the exact quantiles.
_RESOLUTION = 0.01

# Maps node -> feature -> (bin edge, gradient sum, Hessian sum) tuples, sorted by bin edge.
Histograms = dict[int, dict[str, list[tuple[float, float, float]]]]


@dataclass
class Tree:
    """A decision tree rooted at node 1. Values <= node n's threshold go to 2n, others to 2n + 1."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=lambda: {1: 0.0})

    def leaf_sql(self) -> str:
        return self._descend(1, str)

    def value_sql(self) -> str:
        return self._descend(1, lambda node: double(self.values[node]))

    def _descend(self, node: int, render_leaf) -> str:
        if node not in self.splits:
            return render_leaf(node)
        feature, threshold = self.splits[node]
        left = self._descend(2 * node, render_leaf)
        right = self._descend(2 * node + 1, render_leaf)
        return f"if({quoted(feature)} <= {double(threshold)}, {left}, {right})"


@dataclass
class BoostedTrees:
    """A fitted model whose log odds are ``bias`` plus the sum of the tree outputs."""

    bias: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Return the positive-class probability, computed from the feature columns."""
        log_odds = " + ".join(
            [double(self.bias), *(tree.value_sql() for tree in self.trees)]
        )
        return F.expr(f"1 / (1 + exp(-({log_odds})))")


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. ``l2`` regularises leaf values; a split's gain must exceed ``min_gain``."""

    trees: int = 12
    depth: int = 3
    bins: int = 32
    learning_rate: float = 0.5
    l2: float = 1.0
    min_gain: float = 0.1

    def fit(
        self, train_df: DataFrame, features: Sequence[str], label_col: str
    ) -> BoostedTrees:
        """Fit a classifier for a boolean label on non-null numeric features, using all labelled rows.

        Ties between splits are broken by feature name, then by lowest threshold. With no examples
        the model predicts 0.5. Boosting stops early once no split exceeds ``min_gain``.
        """
        labelled_df = train_df.filter(F.col(label_col).isNotNull())
        count_exprs = named_exprs(
            n="count(*)", positives=f"count_if({quoted(label_col)})"
        )
        binned_df, totals = materialize_with_metrics(
            labelled_df.groupBy(*self._bin_edges(labelled_df, features)).agg(
                *count_exprs
            ),
            *named_exprs(rows="count(*)", n="sum(n)", positives="sum(positives)"),
        )
        if not totals["rows"]:
            return BoostedTrees(0.0)
        binned_df = binned_df.coalesce(math.ceil(totals["rows"] / _ROWS_PER_TASK))
        negatives = totals["n"] - totals["positives"]
        model = BoostedTrees(math.log((totals["positives"] + 1) / (negatives + 1)))
        while len(model.trees) < self.trees:
            tree = self._grow(binned_df.withColumn("p", model.probability()), features)
            if not tree.splits:
                break
            model.trees.append(tree)
        return model

    def _bin_edges(self, train_df: DataFrame, features: Sequence[str]) -> list[Column]:
        """Map each feature to its bin's upper edge, which takes the same branch as the raw value."""
        levels = [k / self.bins for k in range(1, self.bins)]
        quantile_exprs = [
            F.percentile(F.ceil(F.col(name) / _RESOLUTION), levels) for name in features
        ]
        binned_cols = []
        for name, quantiles in zip(
            features, train_df.agg(*quantile_exprs).first(), strict=True
        ):
            edges = sorted(
                {math.floor(quantile) * _RESOLUTION for quantile in quantiles or [0]}
            )
            cases = " ".join(
                f"WHEN {quoted(name)} <= {e} THEN {e}" for e in map(double, edges)
            )
            binned_cols.append(
                F.expr(f"CASE {cases} ELSE double('inf') END").alias(name)
            )
        return binned_cols

    def _grow(self, scored_df: DataFrame, features: Sequence[str]) -> Tree:
        tree = Tree()
        for level in range(self.depth):
            prev_split_count = len(tree.splits)
            for node, histogram in _build_histograms(
                scored_df, features, tree, 2**level
            ).items():
                self._split(tree, node, histogram)
            if len(tree.splits) == prev_split_count:
                break
        return tree

    def _split(self, tree: Tree, node: int, histogram: dict) -> None:
        """Apply the split that most reduces the second-order approximation of the node's loss."""
        best_gain = self.min_gain
        for feature, bins in histogram.items():
            gradient = sum(b[1] for b in bins)
            hessian = sum(b[2] for b in bins)
            left_gradient = left_hessian = 0.0
            for edge, bin_gradient, bin_hessian in bins[:-1]:
                left_gradient += bin_gradient
                left_hessian += bin_hessian
                child_stats = [
                    (left_gradient, left_hessian + self.l2),
                    (gradient - left_gradient, hessian - left_hessian + self.l2),
                ]
                gain = sum(g * g / h for g, h in child_stats) - gradient**2 / (
                    hessian + self.l2
                )
                # Floating-point sums are order-dependent, so rounding error must not break ties.
                if gain > best_gain * (1 + 1e-9):
                    best_gain = gain
                    tree.splits[node] = feature, edge
                    for child, (g, h) in enumerate(child_stats, 2 * node):
                        tree.values[child] = -self.learning_rate * g / h


def _build_histograms(
    scored_df: DataFrame, features: Sequence[str], tree: Tree, first_node: int
) -> Histograms:
    edges_sql = ", ".join(map(quoted, features))
    sums_df = (
        scored_df.selectExpr("*", f"{tree.leaf_sql()} AS node")
        .filter(f"node >= {first_node}")
        .selectExpr(
            "node",
            "n",
            "positives",
            "p",
            f"posexplode(array({edges_sql})) AS (feature, edge)",
        )
        .groupBy("node", "feature", "edge")
        .agg(
            *named_exprs(
                gradient="sum(n * p - positives)", curvature="sum(n * p * (1 - p))"
            )
        )
    )
    histograms: Histograms = defaultdict(lambda: defaultdict(list))
    for node, name, *bin_sums in sorted(
        (r[0], features[r[1]], *r[2:]) for r in sums_df.collect()
    ):
        histograms[node][name].append(tuple(bin_sums))
    return histograms
