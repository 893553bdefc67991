"""Contract engagement metrics: tiers, tier history, streaks and cohort retention.

The log is first deduplicated to one row per contract and day. A window partitioned by contract is
then bounded by the number of calendar days, however many records the contract has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.domain import (
    ENGAGEMENT_DAYS,
    ENGAGEMENT_PERCENT,
    VIEWING_RANGE,
    DateRange,
    Tiers,
)
from tastetrail.functions.columns import named_exprs, share
from tastetrail.functions.viewing import in_date_range, tier, tier_sql
from tastetrail.operators.viewing import filter_contract_records


def contract_days(log: DataFrame, date_range: DateRange | None = None) -> DataFrame:
    """Return the distinct ``(contract, log_date)`` pairs with at least one record."""
    return (
        filter_contract_records(log, date_range)
        .select("contract", "log_date")
        .distinct()
    )


def active_days(log: DataFrame, date_range: DateRange = VIEWING_RANGE) -> DataFrame:
    """Count each contract's active days in a date range."""
    return (
        contract_days(log, date_range)
        .groupBy("contract")
        .agg(*named_exprs(activedays="int(count(*))"))
    )


def relative_engagement(
    log: DataFrame,
    date_range: DateRange = VIEWING_RANGE,
    percent_tiers: Tiers = ENGAGEMENT_PERCENT,
    observed_days: int | None = None,
) -> DataFrame:
    """Assign each contract a tier by the percentage of observed days on which it was active.

    ``observed_days`` defaults to the number of distinct log dates in the range.
    """
    if observed_days is None:
        observed_days_col = (
            log.filter(in_date_range(date_range))
            .selectExpr("int(count(DISTINCT log_date))")
            .scalar()
        )
    else:
        observed_days_col = F.lit(observed_days)
    return (
        active_days(log, date_range)
        .withColumn("observed_days", observed_days_col)
        .withColumn(
            "engagement_level",
            tier("100 * activedays DIV observed_days", percent_tiers),
        )
    )


def tier_history(
    log: DataFrame, window_days: int = 20, tiers: Tiers = ENGAGEMENT_DAYS
) -> DataFrame:
    """Build an SCD Type 2 history of each contract's daily tier, based on a trailing window.

    The active day count changes only when a day enters or leaves the window, so only those dates
    are evaluated and no date spine is needed.
    """
    over_clause = "OVER (PARTITION BY contract ORDER BY valid_from)"
    changes = contract_days(log).selectExpr(
        "contract",
        f"stack(2, log_date, 1, log_date + {window_days}, -1) AS (valid_from, change)",
    )
    tier_changes = (
        changes.select("*", *named_exprs(activedays=f"sum(change) {over_clause}"))
        .withColumn("engagement_level", tier("activedays", tiers))
        .select("*", *named_exprs(earlier_level=f"lag(engagement_level) {over_clause}"))
        .withColumn("last_day", _latest_day(log))
        .filter(
            "engagement_level IS DISTINCT FROM earlier_level AND valid_from <= last_day"
        )
    )
    return tier_changes.select(
        "*", *named_exprs(next_start=f"lead(valid_from) {over_clause}")
    ).selectExpr(
        "contract",
        "valid_from",
        "coalesce(next_start - 1, last_day) AS valid_to",
        "engagement_level",
        "next_start IS NULL AS is_current",
    )


def tier_migration(
    log: DataFrame, before: DateRange = VIEWING_RANGE, tiers: Tiers = ENGAGEMENT_DAYS
) -> DataFrame:
    """Count contracts per tier transition between a date range and the next.

    A contract with no active days in a range is ``Inactive`` for that range.
    """
    after = before.following()

    def level_sql(days_column: str) -> str:
        return f"if({days_column} = 0, 'Inactive', {tier_sql(days_column, tiers)})"

    return (
        contract_days(log, DateRange(before.start, after.end))
        .groupBy("contract")
        .agg(
            F.count_if(in_date_range(before)).alias("days_before"),
            F.count_if(in_date_range(after)).alias("days_after"),
        )
        .groupBy(
            *named_exprs(
                level_before=level_sql("days_before"),
                level_after=level_sql("days_after"),
            )
        )
        .agg(*named_exprs(contracts="count(*)"))
        .withColumn("share", share("contracts", "level_before"))
    )


def streaks(log: DataFrame) -> DataFrame:
    """Summarize each contract's active-day streaks, longest gap and days since last activity."""
    over_clause = "OVER (PARTITION BY contract ORDER BY log_date)"
    streak_days = (
        contract_days(log)
        .select(
            "*",
            *named_exprs(pause=f"datediff(log_date, lag(log_date) {over_clause}) - 1"),
        )
        .select(
            "*",
            *named_exprs(
                streak_start=f"max(if(pause = 0, NULL, log_date)) {over_clause}"
            ),
        )
        .select("*", *named_exprs(run="datediff(log_date, streak_start) + 1"))
    )
    summary = streak_days.groupBy("contract").agg(
        *named_exprs(
            activedays="int(count(*))",
            streaks="int(count_if(run = 1))",
            longest_streak="max(run)",
            longest_start="min_by(streak_start, struct(-run, streak_start))",
            longest_break="coalesce(max(pause), 0)",
            last_active="max(log_date)",
        )
    )
    days_since_active = F.datediff(_latest_day(log), "last_active")
    return summary.withColumn("days_silent", days_since_active).drop("last_active")


def cohort_retention(log: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of contracts grouped by their first active week."""
    contract_weeks = filter_contract_records(log).selectExpr(
        "contract", "trunc(log_date, 'week') AS week"
    )
    return (
        contract_weeks.distinct()
        .select(
            "week", *named_exprs(cohort_week="min(week) OVER (PARTITION BY contract)")
        )
        .groupBy(
            "cohort_week",
            *named_exprs(week_offset="int(datediff(week, cohort_week) DIV 7)"),
        )
        .agg(*named_exprs(active_contracts="count(*)"))
        .selectExpr(
            "cohort_week",
            "week_offset",
            "max(active_contracts) OVER (PARTITION BY cohort_week) AS cohort_size",
            "active_contracts",
        )
        .select("*", *named_exprs(retention="active_contracts / cohort_size"))
    )


def _latest_day(log: DataFrame) -> Column:
    return log.select(F.max("log_date")).scalar()
