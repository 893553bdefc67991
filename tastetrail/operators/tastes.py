"""Viewing preference analysis: category transitions, affinity and viewing concentration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.domain import CATEGORIES, VIEWING_RANGE, Categories, DateRange
from tastetrail.functions.columns import named_exprs, quoted
from tastetrail.functions.search import trend_type
from tastetrail.functions.viewing import (
    category_sums,
    in_date_range,
    most_watched,
    tier,
    watched,
)
from tastetrail.operators.ranking import add_global_row_number
from tastetrail.operators.viewing import filter_contract_records


def pivot_category_durations(
    log: DataFrame,
    date_range: DateRange | None = None,
    categories: Categories = CATEGORIES,
) -> DataFrame:
    """Return one row per contract with a duration column for every category and for ``Other``."""
    return (
        filter_contract_records(log, date_range)
        .groupBy("contract")
        .agg(*category_sums(categories))
    )


def count_taste_transitions(
    log: DataFrame,
    before_range: DateRange = VIEWING_RANGE,
    categories: Categories = CATEGORIES,
) -> DataFrame:
    """Count contracts per favourite-category transition from one date range to the next."""
    favourites = (
        filter_contract_records(
            log, DateRange(before_range.start, before_range.following().end)
        )
        .groupBy("contract", in_date_range(before_range).alias("is_before"))
        .agg(*category_sums(categories))
        .filter(" OR ".join(f"{quoted(c.column)} > 0" for c in categories))
        .withColumn("favourite", most_watched(categories))
    )
    transitions = favourites.groupBy("contract").agg(
        *named_exprs(
            category_before="max(favourite) FILTER (WHERE is_before)",
            category_after="max(favourite) FILTER (WHERE NOT is_before)",
        )
    )
    return (
        transitions.dropna()
        .withColumn("trending_type", trend_type("category_before", "category_after"))
        .groupBy("category_before", "category_after", "trending_type")
        .agg(*named_exprs(contracts="count(*)"))
    )


def summarize_engagement_by_taste(
    viewing_fact: DataFrame, categories: Categories = CATEGORIES
) -> DataFrame:
    """Aggregate the viewing fact by engagement level and favourite category, with ``ALL`` subtotals."""
    duration_sql = " + ".join(quoted(c.column) for c in categories)
    return (
        viewing_fact.withColumn("engagement_level", tier("activedays"))
        .cube("engagement_level", "most_watched")
        .agg(
            *named_exprs(
                contracts="count(*)",
                total_duration=f"sum({duration_sql})",
                mean_activedays="avg(activedays)",
            )
        )
        .fillna("ALL", ["engagement_level", "most_watched"])
    )


def compute_viewing_concentration(
    log: DataFrame, date_range: DateRange = VIEWING_RANGE, num_buckets: int = 100
) -> DataFrame:
    """Rank contracts by viewing time into equal-sized buckets and compute each bucket's time share."""
    durations = (
        filter_contract_records(log, date_range)
        .groupBy("contract")
        .agg(*named_exprs(watched="sum(greatest(total_duration, 0))"))
    )
    ranked, num_contracts = add_global_row_number(
        durations, [F.desc("watched"), "contract"], "place"
    )
    bucket_sql = f"int({num_buckets} * (place - 1) DIV {max(num_contracts, 1)} + 1)"
    buckets = ranked.groupBy(*named_exprs(percentile_group=bucket_sql)).agg(
        *named_exprs(contracts="count(*)", total_duration="sum(watched)")
    )
    # These unpartitioned windows process only one row per bucket.
    grand_total_sql = "sum(total_duration) OVER ()"
    running_total_sql = "sum(total_duration) OVER (ORDER BY percentile_group)"
    return buckets.select(
        "*",
        *named_exprs(
            share=f"try_divide(total_duration, {grand_total_sql})",
            cumulative_share=f"try_divide({running_total_sql}, {grand_total_sql})",
        ),
    )


def compute_category_affinity(
    log: DataFrame,
    date_range: DateRange = VIEWING_RANGE,
    categories: Categories = CATEGORIES,
) -> DataFrame:
    """Compute confidence and lift for each ordered pair of categories that are watched together.

    Contracts are first counted per combination of watched categories. Five categories allow only
    32 combinations, so all later steps process very few rows.
    """
    taste_counts = (
        pivot_category_durations(log, date_range, categories)
        .groupBy(watched(categories).alias("taste"))
        .agg(*named_exprs(contracts="count(*)"))
        .select("*", *named_exprs(everyone="sum(contracts) OVER ()"))
    )
    # A category paired with itself counts all its viewers, so the window maximum is that total.
    cooccurrences = (
        taste_counts.select(
            "*", *named_exprs(category_a="explode(array_compact(taste))")
        )
        .select("*", *named_exprs(category_b="explode(array_compact(taste))"))
        .groupBy("category_a", "category_b", "everyone")
        .agg(*named_exprs(contracts="sum(contracts)"))
        .select(
            "*",
            *named_exprs(
                confidence="contracts / max(contracts) OVER (PARTITION BY category_a)",
                watchers_b="max(contracts) OVER (PARTITION BY category_b)",
            ),
        )
    )
    return cooccurrences.filter("category_a <> category_b").selectExpr(
        "category_a",
        "category_b",
        "contracts",
        "confidence",
        "confidence * everyone / watchers_b AS lift",
    )
