from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastetrail.llm.covariance import (
    RobustCovariance,
    chi_square_cdf,
    chi_square_quantile,
)
from tastetrail.llm.quality import judge_quality, filter_by_quality, text_statistics
from tastetrail.llm.queries import quality_outliers
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_doc,
    documents,
    generate_text,
    uses_python_udf,
    texts,
    with_clashing_columns,
    words,
)
from tests.support import row_multiset, rows, table

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_expected_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[k : k + 5]) for k in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        k + j
        for k, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = np.random.default_rng(1)
    repetitive_texts = [
        " ".join(rng.choice(["a", "b", "a\n"], size)) for size in range(40)
    ]
    values = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        generate_text(1, 60_000) + " " + generate_text(1, 30_000),
    ]
    result = text_statistics(texts(spark, values), "doc_id")
    assert not uses_python_udf(result)
    expected = [
        (doc_id, *compute_expected_counts(text)) for doc_id, text in enumerate(values)
    ]
    assert rows(result.select("doc_id", *COUNT_COLUMNS)) == row_multiset(*expected)


def test_chi_square_matches_reference_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_square_quantile(0.999, 6) == pytest.approx(22.458, abs=1e-3)
    assert chi_square_cdf(3.841, 1) == pytest.approx(0.95, abs=1e-4)


def test_center_and_covariance_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(2)
    true_params = {
        "a": ([0, 0], [[1, 0.8], [0.8, 1]]),
        "b": ([10, -5], [[4, -1], [-1, 1]]),
    }
    values = []
    for group, (center, covariance) in true_params.items():
        values += [
            (group, list(x)) for x in rng.multivariate_normal(center, covariance, 2000)
        ]
        values += [
            (group, list(x)) for x in rng.normal(np.add(center, [12, 9]), 2, (1000, 2))
        ]
    points = table(spark, "group string, x array<double>", values)
    estimator = RobustCovariance([0.01, 0.01])
    estimates = estimator.fit(points)
    for estimate in estimates.rows.collect():
        covariance = np.linalg.inv(np.reshape(estimate.precision, (2, 2)))
        assert estimate.center == pytest.approx(
            true_params[estimate.group][0], abs=0.15
        )
        assert covariance == pytest.approx(
            np.array(true_params[estimate.group][1]), rel=0.25
        )
        assert estimate.log_det == pytest.approx(np.log(np.linalg.det(covariance)))
    for point in estimator.distances(points, estimates).take(20):
        offset = np.subtract(point.x, point.center)
        expected = offset @ np.reshape(point.precision, (2, 2)) @ offset
        assert point.squared_distance == pytest.approx(expected)


def test_detects_outliers_per_group_with_fallback_for_small_groups(spark):
    def generate_tabular_text(seed):
        return generate_text(seed).replace(" ", " | ")

    values = [make_doc(n, generate_text(n)) for n in range(120)]
    values += [
        make_doc(n, generate_tabular_text(n), None, None) for n in range(200, 240)
    ]
    values += [make_doc(n, generate_tabular_text(n)) for n in range(300, 330)]
    values += [
        make_doc(400, generate_text(400), None, None),
        make_doc(401, generate_text(401).upper()),
    ]
    values += [
        make_doc(500, generate_text(500), source="rare"),
        make_doc(501, generate_tabular_text(501), source="rare"),
    ]
    values += [make_doc(502, generate_text(502, 50_000))]
    result = judge_quality(documents(spark, values))
    assert not uses_python_udf(result)
    rejected_ids = {row.doc_id for row in result.filter("NOT kept").collect()}
    assert rejected_ids == {*range(300, 330), 400, 401, 501}


def test_base_rule_boundary_values(spark):
    def make_text_with_repeat(length):
        distinct = [f"w{k}" for k in range(length - 5)]
        return " ".join(distinct + distinct[:5])

    values = [
        generate_text(1, 9),
        generate_text(1, 10),
        make_text_with_repeat(50),
        make_text_with_repeat(49),
        None,
        "",
    ]
    result = sorted(judge_quality(texts(spark, values)).collect())
    assert [row.base_failed for row in result] == [True, False, False, True, True, True]
    assert not any(
        row.kept or row.distance is not None for row in result if row.base_failed
    )


def test_filter_preserves_duplicates_null_ids_and_input_columns(spark):
    valid_rows = [make_doc(1, generate_text(1))] * 30 + [
        make_doc(None, generate_text(1))
    ]
    docs = with_clashing_columns(
        documents(spark, [*valid_rows, make_doc(1, "too short"), make_doc(None, None)])
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df) == rows(
        with_clashing_columns(documents(spark, valid_rows))
    )


def test_empty_input_returns_no_rows(spark):
    assert judge_quality(documents(spark, [])).count() == 0


def test_quality_predictions_match_reviewed_labels(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    labeled_df = (
        quality_outliers(spark, data_dir)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
    )
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert pass_rates[1] > 0.98
    assert pass_rates[0] < 0.05
