"""Tests for top keywords, trend labels and the job that builds the search fact table."""

from dataclasses import replace

import pytest

from tastetrail.classification.call_log import CallStats
from tastetrail.config import SearchConfig
from tastetrail.domain import Month, MonthPair
from tastetrail.errors import ConfigError, InputError
from tastetrail.operators import search as operators
from tastetrail.plans.search import run_search_job
from tests.support import (
    ScriptedModel,
    row_multiset,
    rows,
    search,
    table,
    write_parquet,
)

GENRES = {"a": "Action", "b": "Action", "c": "K-DRAMA"}
JUNE_KEYWORDS_BY_USER = {
    "u1": "aac",
    "u2": "ca",
    "u3": "a",
    "u4": [None, None, "a"],
    "u5": "z",
    None: "a",
}
JULY_KEYWORDS_BY_USER = {"u1": "b", "u2": "c", "u4": "a", "u5": "z", None: "a"}


def make_month_searches(keywords_by_user, folder):
    return [
        search(user_id, keyword, folder)
        for user_id, keywords in keywords_by_user.items()
        for keyword in keywords
    ]


def test_label_trends_keeps_users_without_genre(spark):
    searches_df = table(
        spark,
        "search_log",
        make_month_searches(JUNE_KEYWORDS_BY_USER, "202206")
        + make_month_searches(JULY_KEYWORDS_BY_USER, "202207"),
    )
    pairs_df = operators.get_top_keyword_pairs(operators.with_period(searches_df))
    labelled_df = operators.label_trends(
        pairs_df, table(spark, "keyword_labels", GENRES.items())
    )
    assert rows(labelled_df) == row_multiset(
        ("u1", "a", "b", "Action", "Action", "Unchanged", "Unchanged"),
        ("u2", "a", "c", "Action", "K-DRAMA", "Changed", "Action-K-DRAMA"),
        ("u4", None, "a", None, "Action", "Changed", "Action"),
        ("u5", "z", "z", None, None, "Changed", ""),
    )


def test_top_keywords_break_ties_by_code_point_with_nulls_last(spark):
    keywords_by_user = {
        "emoji": ["🎬", "～"],
        "case": "aZ",
        "null": [None, "z"],
        "empty": [None, "", "a"],
    }
    searches_df = operators.with_period(
        table(spark, "search_log", make_month_searches(keywords_by_user, "202206"))
    )
    counts_df = operators.count_user_keywords(searches_df)
    for top_keywords_df in (
        operators.get_monthly_top_keywords(counts_df),
        operators.get_monthly_top_keywords_with_ties(counts_df),
    ):
        assert rows(top_keywords_df.select("user_id", "keyword")) == row_multiset(
            ("emoji", "～"), ("case", "Z"), ("null", "z"), ("empty", "")
        )


@pytest.fixture
def config(spark, tmp_path):
    for folder, keywords_by_user in (
        ("20220601", JUNE_KEYWORDS_BY_USER),
        ("20220701", JULY_KEYWORDS_BY_USER),
        ("20230601", JULY_KEYWORDS_BY_USER),
    ):
        path = tmp_path / "in" / folder / "part.parquet"
        write_parquet(
            path,
            "search_log",
            make_month_searches(keywords_by_user, "overridden by the path"),
        )
    return SearchConfig(str(tmp_path / "in"), str(tmp_path / "fact"), batch_size=2)


def test_job_writes_fact_table_and_reuses_cached_responses(spark, config, tmp_path):
    stub = ScriptedModel(tmp_path, GENRES)

    result = run_search_job(spark, config, stub.model(fail_on="b"))
    assert stub.new_calls() == [["a", "z"], ["b", "c"]]
    assert (result.calls, result.fact.count()) == (CallStats(made=2, failed=1), 0)

    run_search_job(spark, config, stub.model())
    assert stub.new_calls() == [["b", "c"]]

    assert run_search_job(spark, config, stub.model()).written
    assert stub.new_calls() == []
    fact_df = spark.read.parquet(config.output_path)
    assert " ".join(fact_df.columns) == (
        "user_id most_search_June most_search_July category_june category_july "
        "Trending_Type Previous"
    )
    assert rows(fact_df.select("user_id", "Previous")) == row_multiset(
        ("u1", "Unchanged"), ("u2", "Action-K-DRAMA")
    )

    limited_result = run_search_job(
        spark, replace(config, max_keywords=3), stub.model()
    )
    assert rows(limited_result.fact.select("user_id")) == row_multiset(("u1",))


@pytest.mark.parametrize(
    ("genres", "write", "users"), [({}, True, 0), (GENRES, False, 2)]
)
def test_job_skips_write_when_genres_are_missing_or_output_is_disabled(
    spark, config, tmp_path, genres, write, users
):
    model = ScriptedModel(tmp_path, genres).model()
    result = run_search_job(spark, replace(config, write_output=write), model)
    assert (result.written, result.fact.count()) == (False, users)
    assert not (tmp_path / "fact").exists()


def test_job_compares_any_two_months(spark, config, tmp_path):
    config = replace(config, months=MonthPair(Month("202206"), Month("202306")))
    run_search_job(spark, config, ScriptedModel(tmp_path, GENRES).model())
    fact_df = spark.read.parquet(config.output_path)
    assert rows(
        fact_df.select("category_june2022", "category_june2023")
    ) == row_multiset(("Action", "Action"), ("Action", "K-DRAMA"))


def test_job_requires_model_and_data_for_both_months(spark, config, tmp_path):
    with pytest.raises(ConfigError, match="no genre model"):
        run_search_job(spark, config, None)
    config = replace(config, months=MonthPair(Month("202206"), Month("202208")))
    with pytest.raises(InputError, match="202208"):
        run_search_job(spark, config, ScriptedModel(tmp_path, GENRES).model())
