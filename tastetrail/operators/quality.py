"""Data quality checks that detect bad raw input before it affects the fact tables."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.domain import (
    CATEGORIES,
    OTHER,
    VIEWING_RANGE,
    Categories,
    Category,
    DateRange,
)
from tastetrail.functions.columns import named_exprs, quoted
from tastetrail.functions.viewing import IS_LATE, app_category
from tastetrail.operators.lines import parse_lines
from tastetrail.operators.viewing import RECORD_COLUMNS, build_viewing_fact

SECONDS_PER_DAY = 86_400


def viewing_quality(log: DataFrame) -> DataFrame:
    """Count duplicates, missing values, out-of-range durations and late-arriving records per day.

    Only the distinct count shuffles one row per record. It is aggregated separately from the other
    metrics so that each shuffled row holds just a date and an ID.
    """
    checks = {
        "no_contract": "count_if(coalesce(contract, '') = '')",
        "no_mac": "count_if(coalesce(mac, '') = '')",
        "no_app": "count_if(coalesce(app_name, '') = '')",
        "no_duration": "count_if(total_duration IS NULL)",
        "negative_duration": "count_if(total_duration < 0)",
        "long_duration": f"count_if(total_duration > {SECONDS_PER_DAY})",
        "late_rows": f"count_if({IS_LATE})",
    }
    metrics = log.groupBy("log_date").agg(*named_exprs(records="count(*)", **checks))
    distinct_counts = log.groupBy("log_date").agg(
        *named_exprs(originals="count(DISTINCT record_id)")
    )
    return metrics.join(distinct_counts, "log_date").selectExpr(
        "log_date", "records", "records - originals AS repeated_rows", *checks
    )


def find_unmapped_apps(
    log: DataFrame, categories: Categories = CATEGORIES
) -> DataFrame:
    """Return apps categorised as ``Other``, with any suggested category in ``resembles``.

    A category is suggested if the name matches one of its apps, ignoring case, padding or a suffix
    such as ``_HD``. These apps are candidates for a new mapping rule.
    """

    def match_category(category: Category) -> Column:
        pattern = rf"(?i)^\s*({'|'.join(map(re.escape, category.apps))})(?![a-z0-9])"
        return F.when(F.col("app_name").rlike(pattern), category.label)

    return (
        log.filter(app_category(categories) == OTHER.label)
        .groupBy("app_name")
        .agg(
            *named_exprs(
                records="count(*)",
                contracts="count(DISTINCT contract)",
                total_duration="coalesce(sum(total_duration), 0)",
            )
        )
        .withColumn("resembles", F.coalesce(*map(match_category, categories)))
    )


def measure_duplicate_impact(
    log: DataFrame,
    date_range: DateRange = VIEWING_RANGE,
    categories: Categories = CATEGORIES,
) -> DataFrame:
    """Return contracts whose fact metrics differ from their deduplicated (``_once``) values."""
    duration_sql = " + ".join(quoted(category.column) for category in categories)
    metrics = {
        "total_duration": duration_sql,
        "totaldevices": "totaldevices",
        "favourite": "most_watched",
    }
    deduped_log = log.select("record_id", *RECORD_COLUMNS).distinct()
    raw_fact = build_viewing_fact(log, date_range, categories).select(
        "contract", *named_exprs(**metrics)
    )
    deduped_fact = build_viewing_fact(deduped_log, date_range, categories).select(
        "contract",
        *named_exprs(**{f"{name}_once": sql for name, sql in metrics.items()}),
    )
    mismatch_sql = " OR ".join(f"{name} <> {name}_once" for name in metrics)
    return raw_fact.join(deduped_fact, "contract").filter(mismatch_sql)


def day_file_audit(
    lines: DataFrame, date_range: DateRange = VIEWING_RANGE
) -> DataFrame:
    """Report file presence and line, valid record and contract counts for each day in the range."""
    file_filter = f"file_name BETWEEN '{date_range.start:%Y%m%d}.json' AND '{date_range.end:%Y%m%d}.json'"
    metrics = {
        "line_count": "count(*)",
        "records": "count_if(status = 'ok')",
        "wrapped_records": "count_if(status = 'ok' AND wrapped)",
        "contracts": "count(DISTINCT contract)",
    }
    daily_counts = (
        parse_lines(lines.filter(file_filter))
        .groupBy("log_date")
        .agg(*named_exprs(**metrics))
    )
    calendar = lines.sparkSession.range(
        len(date_range.dates()), numPartitions=1
    ).selectExpr(f"DATE '{date_range.start}' + int(id) AS log_date")
    return (
        calendar.join(daily_counts, "log_date", "left")
        .selectExpr("log_date", "line_count IS NOT NULL AS present", *metrics)
        .fillna(0)
    )


def profile_search_folders(searches: DataFrame) -> DataFrame:
    """Count total and distinct searches, users, nulls and out-of-period searches per folder."""
    return searches.groupBy("folder", "period").agg(
        *named_exprs(
            searches="count(*)",
            distinct_searches="count(DISTINCT search_id)",
            users="count(DISTINCT user_id)",
            no_user="count_if(user_id IS NULL)",
            no_keyword="count_if(keyword IS NULL)",
            other_month="count_if(year(searched_at) * 100 + month(searched_at) <> int(period))",
        )
    )
