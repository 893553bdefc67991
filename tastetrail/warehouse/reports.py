"""The three dashboard reports, each built from a single mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.functions.columns import named_exprs


def build_engagement_report(contract_engagement: DataFrame) -> DataFrame:
    """Count contracts per engagement level, sorted alphabetically by level."""
    counts = contract_engagement.groupBy("engagement_level").agg(
        *named_exprs(contracts="count(*)")
    )
    return counts.orderBy("engagement_level")


def build_stability_report(search_stability: DataFrame) -> DataFrame:
    """Return counts of users whose genre changed or stayed the same, sorted by trend type."""
    return search_stability.orderBy("trending_type")


def build_transitions_report(interest_changes: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most common genre transitions, sorted by descending user count."""
    before_col, after_col = interest_changes.columns[:2]
    return (
        interest_changes.filter("trending_type = 'Changed'")
        .selectExpr(f"{before_col} || ' → ' || {after_col} AS transition", "users")
        .orderBy(F.desc("users"), "transition")
        .limit(limit)
    )


def build_combined_report(
    contract_engagement: DataFrame,
    search_stability: DataFrame,
    interest_changes: DataFrame,
) -> DataFrame:
    """Union the three reports into one table of ``(report, label, members, percentage)``."""
    return (
        build_engagement_report(contract_engagement)
        .selectExpr("'engagement'", "*", "double(NULL)")
        .union(build_stability_report(search_stability).selectExpr("'stability'", "*"))
        .union(
            build_transitions_report(interest_changes).selectExpr(
                "'transitions'", "*", "NULL"
            )
        )
        .toDF("report", "label", "members", "percentage")
    )
