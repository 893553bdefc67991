"""Column expressions for viewing categories, tastes and engagement tiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastetrail.domain import (
    CATEGORIES,
    ENGAGEMENT_DAYS,
    OTHER,
    Categories,
    DateRange,
    Tiers,
)
from tastetrail.functions.columns import largest, literal, named_exprs, quoted

NO_TASTE = "No watch"

# A record is late if it reaches the log store more than one calendar day after its log date.
IS_LATE = "datediff(to_date(received_at), log_date) > 1"


def _app_in(*categories) -> str:
    apps = ", ".join(literal(app) for category in categories for app in category.apps)
    return f"app_name IN ({apps})"


def app_category(categories: Categories = CATEGORIES) -> Column:
    """Map ``app_name`` to its category by exact match; unknown and null apps map to ``Other``."""
    branches = " ".join(
        f"WHEN {_app_in(c)} THEN {literal(c.label)}" for c in categories
    )
    return F.expr(f"CASE {branches} ELSE {literal(OTHER.label)} END AS category")


def category_sums(categories: Categories = CATEGORIES) -> list[Column]:
    """Build sums of ``total_duration`` for each category and for ``Other``, defaulting to 0."""
    durations = {c.column: f"if({_app_in(c)}, total_duration, 0)" for c in categories}
    durations[OTHER.column] = f"if({_app_in(*categories)}, 0, total_duration)"
    return named_exprs(
        **{name: f"coalesce(sum({expr}), 0)" for name, expr in durations.items()}
    )


def most_watched(categories: Categories = CATEGORIES) -> Column:
    """Return the category with the longest duration, choosing the first listed on ties."""
    return largest({c.label: c.column for c in categories})


def watched(categories: Categories = CATEGORIES) -> Column:
    """Return an array with each category's label if its duration is positive, otherwise null."""
    labels = ", ".join(
        f"if({quoted(c.column)} > 0, {literal(c.label)}, NULL)" for c in categories
    )
    return F.expr(f"array({labels})")


def taste(categories: Categories = CATEGORIES) -> Column:
    """Return the watched categories as a comma-separated string, or ``NO_TASTE`` if none."""
    joined_labels = F.array_join(watched(categories), ", ")
    return F.coalesce(F.nullif(joined_labels, F.lit("")), F.lit(NO_TASTE))


def tier_sql(value: str, tiers: Tiers = ENGAGEMENT_DAYS) -> str:
    """Build SQL that buckets ``value`` into tiers, as a string that warehouse views can embed."""
    high, medium, low = map(literal, tiers.labels)
    return (
        f"CASE WHEN {value} >= {tiers.high} THEN {high} "
        f"WHEN {value} >= {tiers.medium} THEN {medium} "
        f"WHEN {value} IS NOT NULL THEN {low} END"
    )


def tier(value: str, tiers: Tiers = ENGAGEMENT_DAYS) -> Column:
    """Return the tier label for ``value``, or null if the value is null."""
    return F.expr(tier_sql(value, tiers))


def in_date_range(date_range: DateRange) -> Column:
    """Build an inclusive ``log_date`` filter that supports partition and row group pruning."""
    return F.expr(
        f"log_date >= DATE '{date_range.start}' AND log_date <= DATE '{date_range.end}'"
    )
