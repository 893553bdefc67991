"""Dimension tables: the distinct values by which the facts can be sliced."""

from pyspark.sql import DataFrame

from tastetrail.domain import (
    ACTIVITY_DAYS,
    CATEGORIES,
    SEARCH_MONTHS,
    Categories,
    MonthPair,
)
from tastetrail.functions.columns import literal
from tastetrail.functions.viewing import tier_sql


def content_dimensions(
    fact: DataFrame, categories: Categories = CATEGORIES
) -> dict[str, DataFrame]:
    """The five viewing dimensions by table name, from the fact under its working names."""
    labels = ", ".join(literal(category.label) for category in categories)
    return {
        "dim_contract": _select_distinct_members(fact, "Contract", "contract"),
        "dim_content_category": _build_static_dimension(
            fact, f"explode(array({labels})) AS category"
        ),
        "dim_most_watched": _select_distinct_members(fact, "category", "most_watched"),
        "dim_device_profile": _select_distinct_members(
            fact, "TotalDevices", "totaldevices"
        ),
        "dim_activity_level": _select_distinct_members(
            fact, "activity_level", tier_sql("activedays", ACTIVITY_DAYS)
        ),
    }


def search_dimensions(
    fact: DataFrame, months: MonthPair = SEARCH_MONTHS
) -> dict[str, DataFrame]:
    """The five search dimensions by table name, from the fact under its working names."""
    periods = ", ".join(
        f"'{m.name}', {m.year}, {m.number}" for m in (months.before, months.after)
    )
    return {
        "dim_user": _select_distinct_members(fact, "user_id", "user_id"),
        "dim_keyword": _select_distinct_members(
            fact, "keyword", "most_search_before", "most_search_after"
        ),
        "dim_category": _select_distinct_members(
            fact, "category", "category_before", "category_after"
        ),
        "dim_trend_type": _select_distinct_members(
            fact, "Trending_Type", "trending_type"
        ),
        "dim_period": _build_static_dimension(
            fact, f"stack(2, {periods}) AS (period_name, year, month)"
        ),
    }


def _select_distinct_members(fact: DataFrame, name: str, *values: str) -> DataFrame:
    """The distinct non-null values of one or more expressions, as a single column."""
    return (
        fact.selectExpr(f"explode(array({', '.join(values)})) AS {name}")
        .dropna()
        .distinct()
    )


def _build_static_dimension(fact: DataFrame, generator: str) -> DataFrame:
    """Members that come from the configuration and not from the fact's rows."""
    return fact.sparkSession.range(1, numPartitions=1).selectExpr(generator)
