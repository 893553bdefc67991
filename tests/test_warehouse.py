"""Tests for loading fact tables and publishing dimension tables and views."""

import pytest

from tastetrail.errors import InputError
from tastetrail.operators.viewing import build_viewing_fact
from tastetrail.plans.content import write_content_fact
from tastetrail.warehouse import views
from tastetrail.warehouse.catalog import Warehouse
from tastetrail.warehouse.facts import (
    CONTENT_FACT,
    SEARCH_FACT,
    get_search_column_mapping,
)
from tests.support import row_multiset, rows, table, view, write_parquet

SEARCH_FACT_SCHEMA = ", ".join(
    f"{name} string" for name in get_search_column_mapping().values()
)


def make_search_fact_row(user_id, trend):
    return str(user_id), "a", "b", "Action", "Horror", trend, trend


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), database=tmp_path.name)


@pytest.fixture
def outputs(spark, tmp_path):
    log_df = table(spark, "content_log", [view("A", 1, "SPORT", 7)])
    write_content_fact(build_viewing_fact(log_df), str(tmp_path / "content"))
    write_parquet(
        tmp_path / "search" / "a.parquet",
        SEARCH_FACT_SCHEMA,
        [make_search_fact_row(1, "Changed")],
    )
    return str(tmp_path / "content"), str(tmp_path / "search")


def test_views_are_queryable_by_name_and_reflect_reloaded_facts(
    spark, warehouse, outputs
):
    assert rows(warehouse.load_facts(*outputs)) == row_multiset(
        (CONTENT_FACT, 1), (SEARCH_FACT, 1)
    )
    warehouse.publish_views()
    warehouse.publish_views()
    sport_query = f"SELECT contract, `Thể Thao` FROM {warehouse.database}.analytics_content_behavior"
    assert rows(spark.sql(sport_query)) == row_multiset(("A", 7))

    log_df = table(spark, "content_log", [view("B", 1, "SPORT", 9)])
    write_content_fact(build_viewing_fact(log_df), outputs[0])
    assert rows(spark.sql(sport_query)) == row_multiset(("A", 7))
    warehouse.load_facts(*outputs)
    assert rows(spark.sql(sport_query)) == row_multiset(("B", 9))
    assert rows(warehouse.reports()) == row_multiset(
        ("engagement", "Low", 1, None),
        ("stability", "Changed", 1, 100.0),
        ("transitions", "Action → Horror", 1, None),
    )


def test_dimension_tables_match_published_schemas(warehouse, outputs):
    warehouse.load_facts(*outputs)
    dimensions = (
        warehouse.build_content_dimensions() | warehouse.build_search_dimensions()
    )
    assert {name: warehouse.table(name).dtypes for name in dimensions} == {
        "dim_contract": [("Contract", "string")],
        "dim_content_category": [("category", "string")],
        "dim_most_watched": [("category", "string")],
        "dim_device_profile": [("TotalDevices", "bigint")],
        "dim_activity_level": [("activity_level", "string")],
        "dim_user": [("user_id", "string")],
        "dim_keyword": [("keyword", "string")],
        "dim_category": [("category", "string")],
        "dim_trend_type": [("Trending_Type", "string")],
        "dim_period": [("period_name", "string"), ("year", "int"), ("month", "int")],
    }


def test_load_and_publish_require_both_fact_tables_to_be_valid(
    warehouse, outputs, tmp_path
):
    with pytest.raises(InputError, match="no Parquet data"):
        warehouse.load_facts(outputs[0], str(tmp_path / "absent"))
    with pytest.raises(InputError, match="Trending_Type"):
        warehouse.load_facts(outputs[0], outputs[0])
    with pytest.raises(InputError, match=CONTENT_FACT):
        warehouse.publish_views()


def test_stability_percentages_are_rounded_as_doubles(spark):
    fact_rows = [
        make_search_fact_row(n, "Changed" if n < 201 else "Unchanged")
        for n in range(20_000)
    ]
    stability_df = views.evaluate_view(
        views.SEARCH_STABILITY, table(spark, SEARCH_FACT_SCHEMA, fact_rows)
    )
    assert rows(stability_df) == row_multiset(
        ("Changed", 201, 1.0), ("Unchanged", 19_799, 99.0)
    )
