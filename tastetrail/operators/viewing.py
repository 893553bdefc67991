"""Aggregate viewing records into daily profiles, per-contract totals and the viewing fact.

Spark partially aggregates before each shuffle here, so skew from the guest contract is not a
concern. Building the fact takes two shuffles and no joins, regardless of the number of days.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.domain import CATEGORIES, VIEWING_RANGE, Categories, DateRange
from tastetrail.errors import require_columns
from tastetrail.functions.columns import named_exprs, quoted
from tastetrail.functions.viewing import (
    app_category,
    category_sums,
    in_date_range,
    most_watched,
    taste,
)

RECORD_COLUMNS = ("contract", "log_date", "mac", "app_name", "total_duration")


def filter_contract_records(
    log: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Return records with a non-null contract, optionally filtered to a date range."""
    records = log.filter("contract IS NOT NULL")
    return records.filter(in_date_range(date_range)) if date_range else records


def build_daily_profiles(
    log: DataFrame, categories: Categories = CATEGORIES, distinct_devices: bool = False
) -> DataFrame:
    """Aggregate category durations, ``other_duration`` and ``totaldevices`` per contract and day.

    By default, ``totaldevices`` is the daily record count, which is what the warehouse has always
    reported under that name. Set ``distinct_devices`` to count distinct devices instead.
    """
    require_columns(log, RECORD_COLUMNS, "the viewing log")
    device_count_sql = "count(DISTINCT mac)" if distinct_devices else "count(*)"
    return (
        filter_contract_records(log)
        .groupBy("contract", "log_date")
        .agg(*category_sums(categories), *named_exprs(totaldevices=device_count_sql))
    )


def aggregate_contract_totals(
    *dfs: DataFrame, categories: Categories = CATEGORIES
) -> DataFrame:
    """Aggregate daily profiles and existing totals by contract; inputs must cover disjoint days.

    Durations and active days are summed and ``totaldevices`` takes the maximum, so the days can
    be combined in any order or grouping.
    """
    agg_exprs = {c.column: f"sum({quoted(c.column)})" for c in categories}
    agg_exprs |= {
        "totaldevices": "max(totaldevices)",
        "activedays": "int(sum(activedays))",
    }

    def to_totals_schema(df: DataFrame) -> DataFrame:
        with_active_days = (
            df if "activedays" in df.columns else df.withColumn("activedays", F.lit(1))
        )
        return with_active_days.select("contract", *agg_exprs)

    unioned = reduce(DataFrame.unionByName, map(to_totals_schema, dfs))
    return unioned.groupBy("contract").agg(*named_exprs(**agg_exprs))


def with_taste(totals: DataFrame, categories: Categories = CATEGORIES) -> DataFrame:
    """Add ``most_watched`` and ``taste`` to rows that have a duration per category."""
    return totals.withColumns(
        {"most_watched": most_watched(categories), "taste": taste(categories)}
    )


def build_fact_from_profiles(
    profiles: DataFrame, categories: Categories = CATEGORIES
) -> DataFrame:
    """Build the viewing fact from daily profiles without applying a date filter."""
    return with_taste(
        aggregate_contract_totals(profiles, categories=categories), categories
    )


def build_viewing_fact(
    log: DataFrame,
    date_range: DateRange = VIEWING_RANGE,
    categories: Categories = CATEGORIES,
) -> DataFrame:
    """Build the per-contract fact: durations, devices, active days, top category and taste."""
    return build_fact_from_profiles(
        build_daily_profiles(log, categories).filter(in_date_range(date_range)),
        categories,
    )


def compute_category_distribution(
    log: DataFrame, categories: Categories = CATEGORIES
) -> DataFrame:
    """Count records and distinct app names per day and category, including ``Other``."""
    app_counts = log.groupBy("log_date", "app_name").agg(
        *named_exprs(records="count(*)")
    )
    return app_counts.groupBy("log_date", app_category(categories)).agg(
        *named_exprs(records="sum(records)", app_names="count(app_name)")
    )


def sum_category_durations(
    log: DataFrame, categories: Categories = CATEGORIES
) -> DataFrame:
    """Sum durations per contract and category in long format; null if all durations are null."""
    return (
        filter_contract_records(log)
        .groupBy("contract", app_category(categories))
        .agg(*named_exprs(total_duration="sum(total_duration)"))
    )


def count_devices(log: DataFrame, date_range: DateRange = VIEWING_RANGE) -> DataFrame:
    """Return each contract's peak daily records, peak daily devices and total distinct devices."""
    daily_device_records = (
        filter_contract_records(log, date_range)
        .groupBy("contract", "log_date", "mac")
        .agg(*named_exprs(records="count(*)", device="int(mac IS NOT NULL)"))
    )
    per_day_or_device = daily_device_records.groupingSets(
        [["contract", "log_date"], ["contract", "mac"]], "contract", "log_date", "mac"
    ).agg(
        *named_exprs(
            records="sum(records)", devices="sum(device)", is_day="grouping(mac) = 1"
        )
    )
    return per_day_or_device.groupBy("contract").agg(
        *named_exprs(
            totaldevices="max(records) FILTER (WHERE is_day)",
            max_daily_devices="max(devices) FILTER (WHERE is_day)",
            devices="count(mac)",
        )
    )
