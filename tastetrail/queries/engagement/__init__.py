"""Queries for contract engagement and how it changes over time."""

from pyspark.sql import DataFrame, SparkSession

from tastetrail.operators import engagement, tastes
from tastetrail.operators.viewing import build_viewing_fact
from tastetrail.queries.inputs import content_log


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each contract's active days in the viewing range, regardless of category."""
    return engagement.active_days(content_log(spark, data_dir))


def relative_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign engagement levels by share of observed days, to support ranges of any length."""
    return engagement.relative_engagement(content_log(spark, data_dir))


def engagement_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement level intervals per contract, evaluated daily over the trailing 20 days."""
    return engagement.tier_history(content_log(spark, data_dir))


def engagement_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts' engagement level transitions from the viewing range to the next."""
    return engagement.tier_migration(content_log(spark, data_dir))


def engagement_taste_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contracts and duration by engagement level and top category, with subtotals."""
    return tastes.summarize_engagement_by_taste(
        build_viewing_fact(content_log(spark, data_dir))
    )


def viewing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's viewing streaks, longest gap and days since last activity."""
    return engagement.streaks(content_log(spark, data_dir))


def viewing_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each weekly cohort's active contracts in every subsequent week."""
    return engagement.cohort_retention(content_log(spark, data_dir))
