"""Tests comparing estimates with exact results on the largest sample dataset and on edge cases."""

import math

import pytest

from tastetrail.operators import sketches
from tastetrail.operators.sampling import estimate_stability
from tastetrail.operators.search import with_period
from tastetrail.queries import estimates
from tastetrail.queries.expected import build_expected_sql
from tests.support import (
    april_date,
    row_multiset,
    run_duckdb_query,
    rows,
    search,
    table,
    view,
)

RECORDS_SUBQUERY = f"({build_expected_sql('categorize_apps')})"


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def test_rolling_reach_is_within_five_percent(spark, large_dir):
    sql = f"""
        SELECT last_day, category, count(DISTINCT contract), count(DISTINCT mac)
        FROM (SELECT DISTINCT log_date AS last_day FROM content_log)
        JOIN {RECORDS_SUBQUERY} ON log_date BETWEEN last_day - 19 AND last_day
        GROUP BY ALL
    """
    exact = {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2)
        for row in rows(run_duckdb_query(large_dir, sql))
    }
    estimated = rows(estimates.approx_rolling_reach(spark, large_dir))
    assert {row[:2]: row[2:] for row in estimated} == exact


def test_reach_counts_empty_strings_but_not_nulls_or_days_outside_window(spark):
    records = [view("", 1, "VOD", mac=None), view(None, 20, "VOD", mac="")]
    records += [view(None, 21, None, mac=None)]
    reach_df = sketches.estimate_rolling_reach(
        sketches.build_reach_sketches(table(spark, "content_log", records))
    )
    assert rows(reach_df) == row_multiset(
        (april_date(1), "Phim Truyện", 1, 0),
        (april_date(20), "Phim Truyện", 1, 1),
        (april_date(21), "Phim Truyện", 0, 1),
        (april_date(21), "Other", 0, 0),
    )


def test_quantiles_are_within_rank_error_tolerance(spark, large_dir):
    sql = f"""
        SELECT category, list(watched ORDER BY watched) FROM (
            SELECT category, sum(total_duration)::BIGINT AS watched FROM {RECORDS_SUBQUERY}
            WHERE contract IS NOT NULL AND total_duration > 0 GROUP BY contract, log_date, category
        ) GROUP BY category
    """
    durations = dict(rows(run_duckdb_query(large_dir, sql)).keys())
    result = estimates.approx_duration_quantiles(spark, large_dir).collect()
    assert {row.category: row.contract_days for row in result} == {
        category: len(values) for category, values in durations.items()
    }
    for category, size, *quantiles in result:
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((q - 0.002) * size), 1)
            max_rank = min(math.ceil((q + 0.002) * size), size)
            assert (
                durations[category][min_rank - 1]
                <= estimate
                <= durations[category][max_rank - 1]
            )


def test_quantiles_use_only_positive_durations_of_non_null_contracts(spark):
    records = [view("", 1, None, n) for n in (5, 5, -7, 0, None)] + [
        view(None, 1, None, 9)
    ]
    result_df = sketches.estimate_duration_quantiles(
        table(spark, "content_log", records)
    )
    assert rows(result_df) == row_multiset(("Other", 1, 10, 10, 10))


def test_finds_frequent_keywords_when_cardinality_exceeds_sketch_size(spark):
    keyword_expr = """
        CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 1500 IN (1, 2, 4) THEN ''
            WHEN id % 1500 = 5 THEN 'rare' ELSE string(id) END AS keyword
    """
    searches_df = spark.range(600_000, numPartitions=3).selectExpr(
        "'202206' AS period", keyword_expr
    )
    searches_df = searches_df.union(spark.range(900_000).selectExpr("'202206'", "NULL"))
    estimated = {
        row.keyword: row.searches
        for row in sketches.find_frequent_keywords(searches_df).collect()
    }
    assert estimated == pytest.approx({"hot": 200_000, "": 1_200}, abs=600)


def test_frequent_keywords_are_within_error_bounds_on_sample_data(spark, large_dir):
    sql = """
        SELECT folder[:6] AS period, keyword, count(*),
            sum(count(*)) OVER (PARTITION BY period)::INT
        FROM search_log WHERE keyword IS NOT NULL AND folder LIKE '2022%' GROUP BY period, keyword
    """
    estimated = {
        row[:2]: row[2]
        for row in rows(estimates.approx_frequent_keywords(spark, large_dir))
    }
    for period, keyword, exact_count, total in rows(run_duckdb_query(large_dir, sql)):
        if (period, keyword) in estimated:
            assert (
                abs(estimated.pop((period, keyword)) - exact_count)
                <= 0.001 * total
                <= exact_count
            )
        else:
            assert exact_count < 0.002 * total
    assert not estimated


def test_sampled_stability_approximates_exact_percentage(spark, large_dir):
    eligible_sql = (
        f"FROM ({build_expected_sql('trend_labels_all_pairs')}) WHERE classified"
    )
    sql = f"SELECT count(*), 100 * avg((trending_type = 'Changed')::INT) {eligible_sql}"
    ((population_size, exact_percentage),) = rows(run_duckdb_query(large_dir, sql))
    estimate_df = estimates.approx_search_stability(spark, large_dir)
    sample_size, changed_count, percentage, margin = estimate_df.first()
    assert (
        abs(sample_size - population_size / 10) <= 1.5 * math.sqrt(population_size) + 1
    )
    assert percentage == pytest.approx(100 * changed_count / sample_size)
    assert abs(percentage - exact_percentage) <= 200 / math.sqrt(sample_size)
    assert margin == pytest.approx(
        1.96 * math.sqrt(percentage * (100 - percentage) / sample_size)
    )


@pytest.mark.parametrize(
    ("fraction", "expected"), [(1, (1, 1, 100, 0)), (0, (0, 0, None, None))]
)
def test_sampled_stability_with_full_and_empty_samples(spark, fraction, expected):
    records = [
        search(u, k, f)
        for u in ("", None)
        for k, f in (("a", "202206"), ("b", "202207"))
    ]
    labels_df = table(spark, "keyword_labels", [("a", "Action"), ("b", "Romance")])
    searches_df = with_period(table(spark, "search_log", records))
    assert rows(
        estimate_stability(searches_df, labels_df, fraction=fraction)
    ) == row_multiset(expected)
