"""Queries that prioritize keywords for classification and reduce model calls by text matching."""

from pyspark.sql import DataFrame, SparkSession

from tastetrail.operators import keywords, search, trends
from tastetrail.queries import inputs


def keyword_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each keyword is the top keyword of a user active in both months."""
    return search.count_top_keywords(inputs.load_top_keyword_pairs(spark, data_dir))


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000 most frequent monthly top keywords among users active in both months."""
    return search.select_keywords_within_budget(
        inputs.load_top_keyword_pairs(spark, data_dir)
    )


def classification_budget_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count model calls, covered users and changed users for a range of keyword budgets."""
    keyword_pairs = inputs.load_top_keyword_pairs(spark, data_dir)
    return trends.compute_budget_coverage(keyword_pairs, inputs.labels(spark, data_dir))


def unclassified_keyword_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report top keywords with no label or model classification, and the users affected."""
    return keywords.unclassified_backlog(
        inputs.load_top_keyword_pairs(spark, data_dir),
        inputs.read_compared_month_searches(spark, data_dir),
        inputs.labels(spark, data_dir),
        inputs.read_model_calls(spark, data_dir),
    )


def keyword_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group keywords that differ only in case, diacritics or spacing under a canonical spelling."""
    return keywords.spelling_groups(inputs.search_log(spark, data_dir))


def keyword_typo_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign unlabelled keywords the genre of a title within an edit distance of 1."""
    return keywords.typo_matches(
        inputs.search_log(spark, data_dir), inputs.labels(spark, data_dir)
    )


def search_fact_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search fact with each title's spelling variants merged, to cover more users."""
    searches = inputs.read_compared_month_searches(spark, data_dir)
    fact = keywords.search_fact_by_title(searches, inputs.labels(spark, data_dir))
    return search.rename_month_columns(fact)
