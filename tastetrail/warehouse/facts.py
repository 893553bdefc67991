"""Column mappings for the two fact tables. Dashboards depend on the stored column names."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tastetrail.domain import CATEGORIES, SEARCH_MONTHS, Categories, MonthPair
from tastetrail.functions.columns import literal, quoted

CONTENT_FACT = "fact_content_interactions"
SEARCH_FACT = "fact_search_behavior"


def get_content_column_mapping(categories: Categories = CATEGORIES) -> dict[str, str]:
    """Map the viewing fact table's internal column names to their stored names."""
    return {
        "contract": "Contract",
        **{category.column: category.label for category in categories},
        "totaldevices": "TotalDevices",
        "activedays": "ActiveDays",
        "most_watched": "Most_Watched",
        "taste": "Taste",
    }


def get_search_column_mapping(months: MonthPair = SEARCH_MONTHS) -> dict[str, str]:
    """Map the search fact table's internal column names to their stored names."""
    before, after = months.names
    return {
        "user_id": "user_id",
        "most_search_before": f"most_search_{before}",
        "most_search_after": f"most_search_{after}",
        "category_before": f"category_{before.lower()}",
        "category_after": f"category_{after.lower()}",
        "trending_type": "Trending_Type",
        "previous": "Previous",
    }


def to_stored_columns(fact: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select the mapped columns, renaming them from internal to stored names."""
    return fact.selectExpr(
        *(f"{quoted(old)} AS {quoted(new)}" for old, new in column_mapping.items())
    )


def from_stored_columns(
    fact: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Select the mapped columns, renaming them from stored to internal names."""
    return to_stored_columns(
        fact, {stored: internal for internal, stored in column_mapping.items()}
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, column_count, row_count)`` for each table."""
    counts = (
        df.selectExpr(
            f"{literal(name)} AS table_name",
            f"{len(df.columns)} AS column_count",
            "count(*) AS row_count",
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)
