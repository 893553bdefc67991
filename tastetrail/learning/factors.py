"""Low-rank factorisation of the title co-occurrence matrix without materialising it.

Multiplying by the matrix takes two aggregations over the interactions: by user, then by title.
Repeating this from random vectors converges to the dominant eigenspace (subspace iteration). No
interactions are dropped, and partial aggregation before each shuffle limits skew from heavy users
and popular titles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.functions.columns import named_exprs
from tastetrail.operators.joins import lookup_join
from tastetrail.storage.scratch import materialize_as_parquet


def co_search_factors(
    interactions: DataFrame, rank: int, iterations: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Compute two ``(title, vector)`` factor tables from distinct ``(user_id, title)`` rows.

    The dot product of one title's vector in the first table and another's in the second estimates
    their common users, with each user weighted by the inverse of their title count.
    """
    random_signs = (
        f"transform(sequence(1, {rank}), k -> if(xxhash64(title, k) < 0, -1D, 1D))"
    )
    basis = (
        interactions.select("title")
        .distinct()
        .select("*", *named_exprs(vector=random_signs))
    )
    product = _multiply_cooccurrence(interactions, basis, rank)
    for _ in range(iterations):
        basis = _orthonormalize(product, rank)
        product = _multiply_cooccurrence(interactions, basis, rank)
    return basis, product


def vector_sum(rank: int, weight: str = "1", aggregate: str = "sum") -> Column:
    """Build a weighted element-wise aggregate of the ``vector`` column."""
    element_exprs = ", ".join(
        f"{aggregate}({weight} * vector[{k}])" for k in range(rank)
    )
    return F.expr(f"array({element_exprs}) AS vector")


def as_matrix(vectors: pa.Array, vector_size: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a NumPy matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(-1, vector_size)


def _multiply_cooccurrence(
    interactions: DataFrame, vectors: DataFrame, rank: int
) -> DataFrame:
    mean_vector = vector_sum(rank, aggregate="avg")
    user_vectors = (
        lookup_join(interactions, vectors, "title").groupBy("user_id").agg(mean_vector)
    )
    return materialize_as_parquet(
        lookup_join(interactions, user_vectors, "user_id")
        .groupBy("title")
        .agg(vector_sum(rank))
    )


def _orthonormalize(vectors: DataFrame, rank: int) -> DataFrame:
    """Orthonormalise the columns of the factor matrix, zeroing linearly dependent directions."""

    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = as_matrix(batch["vector"], rank)
            yield pa.record_batch(
                {"cell": np.arange(rank**2), "value": (rows.T @ rows).ravel()}
            )

    gram = np.zeros(rank**2)
    partial_grams = vectors.mapInArrow(compute_partial_grams, "cell long, value double")
    for cell, value in partial_grams.groupBy("cell").sum("value").collect():
        gram[cell] = value
    eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(rank, rank))
    whitening_matrix = eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-12 * eigenvalues.max(), eigenvalues, np.inf)
    )

    @F.arrow_udf("array<double>")
    def apply_whitening(batch: pa.Array) -> pa.Array:
        values = (as_matrix(batch, rank) @ whitening_matrix).ravel()
        return pa.ListArray.from_arrays(np.arange(len(batch) + 1) * rank, values)

    return vectors.withColumn("vector", apply_whitening("vector"))
