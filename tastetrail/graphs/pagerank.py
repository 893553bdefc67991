"""Weighted PageRank with a guaranteed per-node error bound.

With uniform teleportation and uniform redistribution from dangling nodes, PageRank is proportional
to the solution of ``x = 1 + damping * incoming_contributions(x)``, so an iteration needs no global
sum. If no node's residual (its change in the next iteration) exceeds ``e``, then every node has a
relative error of at most ``e``.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.functions.columns import double, named_exprs
from tastetrail.operators.joins import lookup_join
from tastetrail.storage.scratch import materialize, materialize_as_parquet

_STEPS_PER_CYCLE = 8
_STEP_DELTAS = [f"(x{step + 1} - x{step})" for step in range(_STEPS_PER_CYCLE)]


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    shard_links: int = 100_000,
) -> DataFrame:
    """Compute ``(node, inflow, outflow, score)`` from distinct ``(source, target, weight)`` edges.

    Scores sum to 1, and each has a relative error of at most ``tolerance``. To limit join skew,
    a node's outgoing edges are split into shards of about ``shard_links`` edges.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must be below 1 and the tolerance above 0")
    edges = materialize(edges)
    nodes = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, came, left)"
        )
        .groupBy("node")
        .agg(
            *named_exprs(
                inflow="sum(came)",
                outflow="sum(left)",
                shards=f"count_if(left > 0) DIV {shard_links} + 1",
            )
        )
    )
    transitions = materialize_as_parquet(_build_transitions(edges, nodes, damping))
    scores = transitions.filter("own").selectExpr("node", "shards", "1D AS x0")
    # Normalising by the total can double the relative error.
    residual_threshold = tolerance / (2 + tolerance)
    while True:
        history = materialize_as_parquet(
            _run_power_iterations(scores, transitions.drop("shards"))
        )
        estimate, max_residual, total = _extrapolate_scores(history)
        scores = history.select("node", "shards", *named_exprs(x0=estimate))
        if max_residual <= residual_threshold:
            score = (F.col("x0") / total).alias("score")
            return nodes.join(scores, "node").select("node", "inflow", "outflow", score)


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Compute damped transition weights and add ``own`` self-loops that preserve score history."""
    outgoing = lookup_join(
        edges.withColumnRenamed("source", "node"), nodes, "node"
    ).selectExpr(
        "node",
        "pmod(xxhash64(target), shards) AS shard",
        "target",
        f"{damping}D * weight / outflow AS share",
        "false AS own",
        "shards",
    )
    return outgoing.union(
        nodes.selectExpr("node", "0L", "node", "0D", "true", "shards")
    )


def _run_power_iterations(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one cycle of power iterations, adding a score column ``x1``, ``x2``, ... for each."""
    for step in range(_STEPS_PER_CYCLE):
        passthrough_aggs = {
            name: f"max({name}) FILTER (WHERE own)" for name in scores.columns[1:]
        }
        scores = (
            scores.selectExpr("*", "explode(sequence(0L, shards - 1)) AS shard")
            .join(transitions, ["node", "shard"])
            .groupBy(*named_exprs(node="target"))
            .agg(
                *named_exprs(
                    **passthrough_aggs, **{f"x{step + 1}": f"1 + sum(share * x{step})"}
                )
            )
        )
    return scores


def _extrapolate_scores(history: DataFrame) -> tuple[str, float, float]:
    """Return the SQL expression for the next scores, the maximum residual and the score total.

    Reduced rank extrapolation combines a cycle's iterates to minimise the residual, which roughly
    halves the number of cycles. It is used only when it improves on the last iterate, so it never
    slows convergence.
    """
    index_pairs = list(combinations_with_replacement(range(_STEPS_PER_CYCLE), 2))
    dot_products = history.selectExpr(
        *(f"sum({_STEP_DELTAS[i]} * {_STEP_DELTAS[j]})" for i, j in index_pairs)
    ).first()
    gram = np.zeros((_STEPS_PER_CYCLE, _STEPS_PER_CYCLE))
    for (i, j), value in zip(index_pairs, dot_products, strict=True):
        gram[i, j] = gram[j, i] = value or 0.0
    candidate_weights = [np.eye(_STEPS_PER_CYCLE)[-1]]
    solution = np.linalg.lstsq(gram, np.ones(_STEPS_PER_CYCLE), rcond=None)[0]
    if solution.sum() > 0:
        candidate_weights.append(solution / solution.sum())

    def weighted_sum_sql(weights: np.ndarray, terms: list[str]) -> str:
        return " + ".join(
            f"{double(w)} * {term}" for w, term in zip(weights, terms, strict=True)
        )

    residuals = [
        f"abs({weighted_sum_sql(weights, _STEP_DELTAS)})"
        for weights in candidate_weights
    ]
    estimates = [
        weighted_sum_sql(weights, history.columns[-_STEPS_PER_CYCLE:])
        for weights in candidate_weights
    ]
    metrics = history.selectExpr(
        *(
            f"array(nvl(sum({residual}), 0), nvl(max({residual}), 0), nvl(sum({estimate}), 1))"
            for residual, estimate in zip(residuals, estimates, strict=True)
        )
    ).first()
    (_, max_residual, total), estimate = min(zip(metrics, estimates, strict=True))
    return estimate, max_residual, total
