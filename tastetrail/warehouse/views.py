"""Definitions of the analytics views and marts.

Each is defined once, as a SQL query over a single source. The same query is registered in the
catalog and run against DataFrames, so the two stay in sync.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tastetrail.domain import CATEGORIES, SEARCH_MONTHS, Categories, MonthPair
from tastetrail.functions.columns import quoted
from tastetrail.functions.viewing import tier_sql
from tastetrail.warehouse.facts import (
    CONTENT_FACT,
    SEARCH_FACT,
    get_search_column_mapping,
)

CONTENT_BEHAVIOR = "analytics_content_behavior"
SEARCH_BEHAVIOR = "analytics_search_behavior"
CONTRACT_ENGAGEMENT = "mart_contract_engagement"
INTEREST_CHANGES = "mart_interest_change_summary"
SEARCH_STABILITY = "mart_search_stability"


@dataclass(frozen=True)
class View:
    """A view defined as ``SELECT columns FROM source`` with an optional ``GROUP BY``."""

    source: str
    columns: list[str]
    group_by: str | None = None

    def sql(self, source: str) -> str:
        """Return the view's SQL query with ``source`` in the ``FROM`` clause."""
        group_by_clause = f" GROUP BY {self.group_by}" if self.group_by else ""
        return f"SELECT {', '.join(self.columns)} FROM {source}{group_by_clause}"


def get_view_definitions(
    categories: Categories = CATEGORIES, months: MonthPair = SEARCH_MONTHS
) -> dict[str, View]:
    """Return all view definitions by name, in dependency order."""
    search_cols = get_search_column_mapping(months)
    transition_key = f"{search_cols['category_before']}, {search_cols['category_after']}, trending_type"
    user_count = "count(DISTINCT user_id)"
    # The unpartitioned window has only one row per trend type. Rounding intentionally uses doubles.
    percentage = f"round({user_count} * 100D / sum({user_count}) OVER () * 100) / 100"
    return {
        CONTENT_BEHAVIOR: View(
            CONTENT_FACT,
            _alias_as_lowercase(
                "Contract", "Most_Watched", "Taste", "ActiveDays", "TotalDevices"
            )
            + [quoted(category.label) for category in categories],
        ),
        SEARCH_BEHAVIOR: View(SEARCH_FACT, _alias_as_lowercase(*search_cols.values())),
        CONTRACT_ENGAGEMENT: View(
            CONTENT_BEHAVIOR,
            [
                "contract",
                f"{tier_sql('activedays')} AS engagement_level",
                "most_watched",
                "taste",
            ],
        ),
        INTEREST_CHANGES: View(
            SEARCH_BEHAVIOR,
            [transition_key, "count(*) AS users"],
            group_by=transition_key,
        ),
        SEARCH_STABILITY: View(
            SEARCH_BEHAVIOR,
            ["trending_type", f"{user_count} AS users", f"{percentage} AS percentage"],
            group_by="trending_type",
        ),
    }


def evaluate_view(
    name: str,
    stored_fact: DataFrame,
    categories: Categories = CATEGORIES,
    months: MonthPair = SEARCH_MONTHS,
) -> DataFrame:
    """Evaluate a view directly against its fact DataFrame, without using the catalog."""
    view = get_view_definitions(categories, months).get(name)
    if view is None:
        if name not in (CONTENT_FACT, SEARCH_FACT):
            raise KeyError(f"there is no view called {name}")
        return stored_fact
    source = evaluate_view(view.source, stored_fact, categories, months)
    return source.sparkSession.sql(view.sql("{source}"), source=source)


def _alias_as_lowercase(*columns: str) -> list[str]:
    return [f"{column} AS {column.lower()}" for column in columns]
