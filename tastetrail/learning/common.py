"""Shared utilities for the prediction jobs."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.functions.columns import double, named_exprs
from tastetrail.storage.scratch import materialize


def held_out(key: str) -> Column:
    """Check whether a key hashes into the evaluation holdout set (about 3/16 of keys)."""
    return F.expr(f"left(sha2({key}, 256), 1) IN ('0', '1', '2')")


def predict_class_probabilities(
    examples: DataFrame, scoring_data: DataFrame, features: Sequence[str], classes: int
) -> DataFrame:
    """Fit a logistic regression on ``examples`` and add ``probabilities`` to ``scoring_data``.

    ``features`` are SQL expressions and the target column is ``label``. One all-zero example per
    class is added as a prior, so classes missing from the examples get a nonzero probability.
    """

    def to_double_array(expressions: Sequence[str]) -> Column:
        return F.expr(f"array({', '.join(f'double({e})' for e in expressions)})")

    prior = scoring_data.sparkSession.range(classes, numPartitions=1).select(
        to_double_array(["0"] * len(features)), "id"
    )
    # Collapse duplicate examples into weighted rows so each training iteration scans less data.
    training_data = (
        examples.select(to_double_array(features).alias("features"), "label")
        .union(prior)
        .groupBy("features", "label")
        .count()
        .withColumn("features", array_to_vector("features"))
    )
    estimator = LogisticRegression(
        family="multinomial", weightCol="count", regParam=0.002, tol=1e-4
    )
    model = estimator.fit(materialize(training_data))

    # Score directly from the coefficients to avoid serialising the fitted model into tasks, since
    # it references its training data and session.
    def margin_sql(intercept: float, weights: Sequence[float]) -> str:
        terms = (
            f"{double(w)} * double({f})" for w, f in zip(weights, features, strict=True)
        )
        return " + ".join([double(intercept), *terms])

    margins = map(
        margin_sql, model.interceptVector.toArray(), model.coefficientMatrix.toArray()
    )
    return (
        scoring_data.select("*", *named_exprs(margins=f"array({', '.join(margins)})"))
        .select(
            "*",
            *named_exprs(odds="transform(margins, m -> exp(m - array_max(margins)))"),
        )
        .select(
            "*", *named_exprs(total="aggregate(odds, 0D, (total, odd) -> total + odd)")
        )
        .select(
            *scoring_data.columns,
            *named_exprs(probabilities="transform(odds, odd -> odd / total)"),
        )
    )
