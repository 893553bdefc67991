"""Aggregate searches into each user's top keywords and build the search fact table.

Intermediate column names refer to the two compared months as ``before`` and ``after``;
:func:`rename_month_columns` replaces these suffixes with the actual month names.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.domain import KEYWORD_BUDGET, SEARCH_MONTHS, MonthPair
from tastetrail.errors import require_columns
from tastetrail.functions.columns import named_exprs
from tastetrail.functions.search import (
    GENRE_LIST,
    HAS_PERIOD,
    PERIOD,
    top_keyword_sql,
    in_month_sql,
    trend_path,
    trend_type,
)
from tastetrail.operators.joins import Summary, lookup_join
from tastetrail.operators.ranking import get_top_n


def with_period(log: DataFrame, months: MonthPair | None = None) -> DataFrame:
    """Add ``period`` from the folder name and filter to ``months`` (default: all valid months)."""
    require_columns(log, ["folder", "user_id", "keyword"], "the search log")
    if months:
        log = log.filter(
            f"{in_month_sql(months.before)} OR {in_month_sql(months.after)}"
        )
    else:
        log = log.filter(HAS_PERIOD)
    return log.selectExpr("*", f"{PERIOD} AS period")


def rename_month_columns(df: DataFrame, months: MonthPair = SEARCH_MONTHS) -> DataFrame:
    """Rename columns such as ``category_before`` to ``category_june``."""
    month_names = dict(
        zip(("before", "after"), map(str.lower, months.names), strict=True)
    )
    parts = (column.rpartition("_") for column in df.columns)
    return df.toDF(
        *(
            prefix + sep + month_names.get(suffix, suffix)
            for prefix, sep, suffix in parts
        )
    )


def filter_classified_keywords(mapping: DataFrame) -> DataFrame:
    """Return the mapping's ``(keyword, genre)`` rows that have a non-empty genre."""
    return mapping.filter("genre <> ''").select("keyword", "genre")


def titles(mapping: DataFrame) -> DataFrame:
    """Return the mapping's ``(keyword, genre)`` rows that have one of the four known genres."""
    return mapping.filter(f"genre IN ({GENRE_LIST})").select("keyword", "genre")


def count_user_keywords(searches: DataFrame) -> DataFrame:
    """Count searches per month, signed-in user and keyword, including null keywords."""
    return (
        searches.filter("user_id IS NOT NULL")
        .groupBy("period", "user_id", "keyword")
        .agg(*named_exprs(searches="count(*)"))
    )


def get_monthly_top_keywords(keyword_counts: DataFrame) -> DataFrame:
    """Return each user's most searched keyword per month from :func:`count_user_keywords` output."""
    return keyword_counts.groupBy("period", "user_id").agg(
        *named_exprs(keyword=top_keyword_sql("searches"), searches="max(searches)")
    )


def get_monthly_top_keywords_with_ties(keyword_counts: DataFrame) -> DataFrame:
    """Extend :func:`get_monthly_top_keywords` with total searches and a count of tied top keywords."""
    by_frequency = keyword_counts.groupBy("period", "user_id", "searches").agg(
        *named_exprs(first_keyword="min(keyword)", keywords="count(*)")
    )
    return by_frequency.groupBy("period", "user_id").agg(
        *named_exprs(
            keyword="max_by(first_keyword, searches)",
            searches="max(searches)",
            total_searches="sum(searches * keywords)",
            tied_keywords="max_by(keywords, searches)",
        )
    )


def count_keywords_for_month_pair(
    searches: DataFrame, months: MonthPair = SEARCH_MONTHS
) -> DataFrame:
    """Count searches per signed-in user and keyword in each of the two months."""
    return (
        searches.filter("user_id IS NOT NULL")
        .groupBy("user_id", "keyword")
        .agg(
            *named_exprs(
                searches_before=f"count_if(period = '{months.before.code}')",
                searches_after=f"count_if(period = '{months.after.code}')",
            )
        )
    )


def get_top_keyword_pairs(
    searches: DataFrame, months: MonthPair = SEARCH_MONTHS
) -> DataFrame:
    """Return each month's top keyword for users who searched in both months, without a join."""
    return get_top_keyword_pairs_from_counts(
        count_keywords_for_month_pair(searches, months)
    )


def get_top_keyword_pairs_from_counts(keyword_counts: DataFrame) -> DataFrame:
    """Compute :func:`get_top_keyword_pairs` from :func:`count_keywords_for_month_pair` output."""
    return (
        keyword_counts.groupBy("user_id")
        .agg(
            *named_exprs(
                most_search_before=top_keyword_sql("searches_before"),
                most_search_after=top_keyword_sql("searches_after"),
                paired="max(searches_before) > 0 AND max(searches_after) > 0",
            )
        )
        .filter("paired")
        .drop("paired")
    )


def unpivot_top_keywords(pairs: DataFrame) -> DataFrame:
    """Unpivot both months' non-null top keywords into one column, keeping duplicates."""
    keywords = pairs.selectExpr(
        "explode(array(most_search_before, most_search_after)) AS keyword"
    )
    return keywords.filter("keyword IS NOT NULL")


def count_top_keywords(pairs: DataFrame) -> DataFrame:
    """Count the user-months in ``pairs`` where each keyword ranks first (not its search volume)."""
    return (
        unpivot_top_keywords(pairs)
        .groupBy("keyword")
        .agg(*named_exprs(freq="count(*)"))
    )


def select_keywords_within_budget(
    pairs: DataFrame, budget: int = KEYWORD_BUDGET
) -> DataFrame:
    """Select up to ``budget`` keywords to classify: those ranked first in the most user-months."""
    return get_top_n(
        count_top_keywords(pairs), [F.desc("freq"), "keyword"], budget, "keyword_rank"
    )


def look_up_genres(pairs: DataFrame, mapping: DataFrame | Summary) -> DataFrame:
    """Add the genres of both top keywords, using null for unmapped keywords.

    The mapping is broadcast if it is small enough; otherwise skewed join keys are split. Spark has
    size statistics for a stored table, but a computed mapping must be passed as a ``Summary`` that
    carries its measured size.
    """
    enriched = pairs
    for suffix in ("before", "after"):
        lookup_cols = f"most_search_{suffix}", f"category_{suffix}"
        if isinstance(mapping, Summary):
            genres = replace(
                mapping,
                rows=filter_classified_keywords(mapping.rows).toDF(*lookup_cols),
            )
            enriched = lookup_join(enriched, genres, lookup_cols[0], "left")
        else:
            enriched = enriched.join(
                filter_classified_keywords(mapping).toDF(*lookup_cols),
                lookup_cols[0],
                "left",
            )
    return enriched.select(*pairs.columns, "category_before", "category_after")


def label_trends(pairs: DataFrame, mapping: DataFrame | Summary) -> DataFrame:
    """Add genres, ``trending_type`` and the genre transition (``previous``) to each user's pair."""
    genre_cols = "category_before", "category_after"
    return look_up_genres(pairs, mapping).withColumns(
        {"trending_type": trend_type(*genre_cols), "previous": trend_path(*genre_cols)}
    )


def search_fact(pairs: DataFrame, mapping: DataFrame | Summary) -> DataFrame:
    """Return trend-labelled rows for users whose top keywords both have a genre."""
    return label_trends(pairs, mapping).dropna(
        subset=["category_before", "category_after"]
    )


def build_budgeted_search_fact(
    pairs: DataFrame, mapping: DataFrame, budget: int = KEYWORD_BUDGET
) -> DataFrame:
    """Build :func:`search_fact` with the mapping restricted to the top ``budget`` keywords."""
    return search_fact(
        pairs,
        mapping.join(select_keywords_within_budget(pairs, budget), "keyword", "semi"),
    )
