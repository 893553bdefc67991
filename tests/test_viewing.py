"""Tests for the viewing fact table and the job that builds it from day files."""

from dataclasses import replace

import pytest

from tastetrail.config import ContentConfig
from tastetrail.domain import CATEGORIES, Category, DateRange, Tiers
from tastetrail.errors import ConfigError, InputError
from tastetrail.functions.viewing import tier
from tastetrail.operators import engagement, viewing
from tastetrail.plans.content import run_content_job
from tests.support import (
    april_date,
    row_multiset,
    make_log_line,
    rows,
    table,
    view,
    write_text,
)


@pytest.fixture
def log(spark):
    return table(
        spark,
        "content_log",
        [
            view("A", 1, "VOD", 10, "m1"),
            view("A", 1, "FIMS", 5, "m1"),
            view("A", 1, "SPORT", 7, "m2"),
            view("A", 2, "SPORT", 8, "m1"),
            view("A", 21, "SPORT", 99, "m1"),
            view("B", 1, "vod", 9, "m3"),
            view("B", 2, None, 4, None),
            view("C", 2, "CHILD", None, "m4"),
            view("", 20, "RELAX", -3, "m5"),
            view(None, 3, "RELAX", 3, "m5"),
        ],
    )


def test_fact_breaks_ties_by_category_order_and_counts_other_apps_as_activity(log):
    assert rows(viewing.build_viewing_fact(log)) == row_multiset(
        ("A", 0, 15, 0, 15, 0, 3, 2, "Phim Truyện", "Phim Truyện, Thể Thao"),
        ("B", 0, 0, 0, 0, 0, 1, 2, "Giải Trí", "No watch"),
        ("C", 0, 0, 0, 0, 0, 1, 1, "Giải Trí", "No watch"),
        ("", -3, 0, 0, 0, 0, 1, 1, "Phim Truyện", "No watch"),
    )


def test_date_range_and_categories_are_configurable(log):
    categories = [
        CATEGORIES[3],
        Category("Kids' {films}.", "films", ("VOD", "FIMS", "vod")),
    ]
    fact_df = viewing.build_viewing_fact(
        log, DateRange(april_date(1), april_date(2)), categories
    )
    assert rows(
        fact_df.select("contract", "the_thao", "films", "most_watched")
    ) == row_multiset(
        ("A", 15, 15, "Thể Thao"),
        ("B", 0, 9, "Kids' {films}."),
        ("C", 0, 0, "Thể Thao"),
    )


def test_fact_supports_distinct_device_counts(log):
    fact_df = viewing.build_fact_from_profiles(
        viewing.build_daily_profiles(log, distinct_devices=True)
    )
    assert rows(
        fact_df.filter("contract = 'A'").select("totaldevices")
    ) == row_multiset((2,))


def test_input_error_lists_missing_columns(log):
    with pytest.raises(InputError, match="app_name, total_duration"):
        viewing.build_daily_profiles(log.drop("app_name", "total_duration"))


def test_tier_boundaries(spark):
    days_df = table(spark, "days int", [(None,), (9,), (10,), (19,), (20,)])
    assert rows(days_df.select("days", tier("days"))) == row_multiset(
        (None, None), (9, "Low"), (10, "Medium"), (19, "Medium"), (20, "High")
    )


@pytest.mark.parametrize(
    ("observed", "level"),
    [(None, "High"), (5, "High"), (6, "Medium"), (10, "Medium"), (11, "Low")],
)
def test_relative_engagement_does_not_round(spark, observed, level):
    log_df = table(
        spark, "content_log", [view("A", 1), view("A", 2), view("A", 3), view(None, 4)]
    )
    result_df = engagement.relative_engagement(log_df, observed_days=observed)
    assert rows(result_df) == row_multiset(("A", 3, observed or 4, level))


def test_tier_is_unchanged_when_one_active_day_replaces_another_in_rolling_window(
    spark,
):
    log_df = table(
        spark, "content_log", [view("A", 1), view("A", 2), view("A", 4), view(None, 9)]
    )
    assert rows(
        engagement.tier_history(log_df, window_days=3, tiers=Tiers(3, 2))
    ) == row_multiset(
        ("A", april_date(1), april_date(1), "Low", False),
        ("A", april_date(2), april_date(4), "Medium", False),
        ("A", april_date(5), april_date(9), "Low", True),
    )


@pytest.fixture
def config(tmp_path):
    # The truncated JSON line and the string-typed duration are synthetic test data.
    first_day_lines = [
        make_log_line("A", "VOD", 5),
        make_log_line("A", "VOD", 5),
        '{"_sou',
        "",
    ]
    first_day_lines += [make_log_line(None), make_log_line("A", "VOD", "1")]
    input_dir = tmp_path / "day [files] 100%"
    write_text(input_dir / "20220401.json", "\r\n".join(first_day_lines))
    write_text(
        input_dir / "20220403.json" / "part-0", '{"Contract":"A","AppName":"SPORT"}\n'
    )
    for ignored_file in ("20220402.JSON", "20220402.json.tmp", "20220404.json"):
        write_text(input_dir / ignored_file, make_log_line("X"))
    return ContentConfig(
        str(input_dir), str(tmp_path / "fact"), DateRange(april_date(1), april_date(3))
    )


def test_job_reports_skipped_input_and_writes_published_column_names(spark, config):
    run_content_job(spark, config)
    result = run_content_job(spark, config)

    assert (result.contracts, result.skipped_lines, result.missing_days) == (
        1,
        4,
        [april_date(2)],
    )
    output_df = spark.read.parquet(config.output_path)
    category_columns = [category.label for category in CATEGORIES]
    summary_columns = ["TotalDevices", "ActiveDays", "Most_Watched", "Taste"]
    assert output_df.columns == ["Contract", *category_columns, *summary_columns]
    assert rows(output_df) == row_multiset(
        ("A", 0, 10, 0, 0, 0, 2, 2, "Phim Truyện", "Phim Truyện")
    )


def test_job_skips_write_when_output_is_disabled(spark, config, tmp_path):
    result = run_content_job(spark, replace(config, write_output=False))
    assert (result.fact.count(), result.contracts, result.skipped_lines) == (1, 1, 4)
    assert not (tmp_path / "fact").exists()


def test_job_counts_skipped_lines_when_all_records_are_invalid(spark, tmp_path):
    write_text(tmp_path / "in" / "20220401.json", "junk\nmore junk\n")
    result = run_content_job(
        spark, ContentConfig(str(tmp_path / "in"), str(tmp_path / "fact"))
    )
    assert (result.contracts, result.skipped_lines) == (0, 2)


def test_job_fails_without_writing_when_date_range_has_no_files(
    spark, config, tmp_path
):
    with pytest.raises(InputError, match="no day file"):
        run_content_job(
            spark, replace(config, days=DateRange(april_date(10), april_date(12)))
        )
    assert not (tmp_path / "fact").exists()


def test_job_refuses_to_overwrite_its_input(spark, config, tmp_path):
    with pytest.raises(ConfigError, match="would overwrite"):
        run_content_job(spark, replace(config, output_path=str(tmp_path)))
