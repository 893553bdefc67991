import math

import duckdb
import numpy as np
import pytest

from tastetrail.llm import top_k
from tastetrail.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from tastetrail.llm.top_k import quantize, top_inner_products
from tests.llm.support import with_clashing_columns
from tests.support import row_multiset, rows, table

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"
VECTOR_SCHEMA = "vec_id long, vector array<long>"


def clamp_to_long(score: int) -> int:
    return min(max(score, -(2**63)), 2**63 - 1)


def brute_force_top_k(vectors: dict, query_ids, k: int):
    expected = []
    for query_id in query_ids:
        scores = [
            (
                -clamp_to_long(sum(map(int.__mul__, vectors[query_id], vector))),
                candidate_id,
            )
            for candidate_id, vector in vectors.items()
            if candidate_id != query_id
        ]
        expected += [
            (query_id, rank, candidate_id, -s)
            for rank, (s, candidate_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return row_multiset(*expected)


@pytest.mark.parametrize(
    ("lists", "k", "largest"),
    [(1, 5, 2), (2, 5, 2), (3, 500, 50), (9, 3, 2**27), (2, 5, 2**31), (2, 200, 2**33)],
)
@pytest.mark.parametrize("head_factor", [1, 5])
def test_ties_duplicates_and_negative_scores_match_brute_force(
    spark, lists, k, largest, head_factor
):
    rng = np.random.default_rng(lists)
    vectors = {
        n: rng.integers(-largest, largest + 1, 7).tolist() for n in range(-20, 130)
    }
    vectors |= dict.fromkeys(range(130, 200), vectors[0]) | {
        200: [],
        210: [1],
        220: [0] * 7,
    }
    vectors_df = table(spark, VECTOR_SCHEMA, list(vectors.items()))
    result = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, k, lists, 20, head_factor
    )
    assert rows(result) == brute_force_top_k(
        vectors, [n for n in vectors if n % 10 == 0], k
    )


def test_threshold_search_finds_best_match_outside_list_heads(spark):
    unbalanced_vectors = {n: [10, -10] if n % 2 else [-10, 10] for n in range(1, 400)}
    vectors_df = table(
        spark, VECTOR_SCHEMA, [(0, [1, 1]), *unbalanced_vectors.items(), (400, [3, 3])]
    )
    result = top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, k=2)
    assert rows(result) == row_multiset((0, 1, 400, 6), (0, 2, 1, 0))


def test_second_pass_skips_blocks_pruned_by_cutoff(spark, monkeypatch):
    search_tiles = top_k._search_tiles
    candidate_counts = []

    def search_tiles_spy(queries, candidates, *args):
        candidate_counts.append(candidates.count())
        return search_tiles(queries, candidates, *args)

    monkeypatch.setattr(top_k, "_search_tiles", search_tiles_spy)
    vectors_df = table(spark, VECTOR_SCHEMA, [(n, [n, n]) for n in range(1, 401)])
    result = top_inner_products(vectors_df.filter("vec_id = 1"), vectors_df, k=2)
    assert rows(result) == row_multiset((1, 1, 400, 800), (1, 2, 399, 798))
    assert candidate_counts == [400, 0]


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [(0, [0.5, -0.01]), (1, [1.0, 1.0]), (2, [-1.0, 0.0])]
    invalid_embeddings = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1e30, 1.0],
    ]
    values = [
        *valid_rows,
        valid_rows[1],
        (2, [5.0, 5.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_embeddings, 3),
    ]
    vectors_df = quantize(
        with_clashing_columns(table(spark, EMBEDDING_SCHEMA, values)), 64
    )
    expected = brute_force_top_k({0: [32, -1], 1: [64, 64], 2: [-64, 0]}, range(3), 20)
    assert (
        rows(top_inner_products(vectors_df, with_clashing_columns(vectors_df), 20))
        == expected
    )


@pytest.mark.parametrize("values", [[], [(0, [1])]])
def test_returns_no_rows_without_candidates(spark, values):
    vectors_df = table(spark, VECTOR_SCHEMA, values)
    assert top_inner_products(vectors_df, vectors_df, 3).count() == 0


def test_nearest_embeddings_matches_brute_force_and_reference_sql(spark, data_dir):
    embedding_rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()
    vectors = {
        row.vec_id: [math.floor(64 * x) for x in row.embedding]
        for row in embedding_rows
    }
    result = nearest_embeddings(spark, data_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert rows(result) == brute_force_top_k(
        vectors, [n for n in vectors if n % 20 == 0], 20
    )
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
        )
        assert rows(result) == rows(
            connection.sql(NEAREST_EMBEDDINGS_SQL).to_arrow_table()
        )
