"""Queries for users' top search interests and month-over-month trends."""

from pyspark.sql import DataFrame, SparkSession

from tastetrail.classification.models import build_label_model
from tastetrail.config import SearchConfig
from tastetrail.operators import search, trends
from tastetrail.operators.responses import keyword_mapping
from tastetrail.operators.search import rename_month_columns
from tastetrail.plans.search import build_search_fact, reclassify, run_search_job
from tastetrail.queries import inputs
from tastetrail.storage.scratch import materialize_as_parquet


def search_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the search fact from search folders, using a label-backed stub model."""
    config = SearchConfig(
        inputs.search_folders(spark, data_dir), inputs.new_scratch_path(spark, "fact")
    )
    model = build_label_model(inputs.labels(spark, data_dir))
    return rename_month_columns(run_search_job(spark, config, model).fact)


def search_reclassification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user changes after reclassifying with labels instead of logged model responses."""
    config = SearchConfig(
        inputs.search_folders(spark, data_dir), inputs.new_scratch_path(spark, "fact")
    )
    logged_mapping = materialize_as_parquet(
        keyword_mapping(inputs.read_model_calls(spark, data_dir))
    )
    run_search_job(spark, config, build_label_model(logged_mapping))
    return rename_month_columns(
        reclassify(spark, config, build_label_model(inputs.labels(spark, data_dir)))
    )


def search_fact_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the search fact from logged responses without calling the model."""
    mapping = keyword_mapping(inputs.read_model_calls(spark, data_dir))
    keyword_pairs = inputs.load_top_keyword_pairs(spark, data_dir)
    return rename_month_columns(
        build_search_fact(
            keyword_pairs, mapping, inputs.new_scratch_path(spark, "fact")
        ).fact
    )


def user_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per month, user and keyword."""
    return search.count_user_keywords(inputs.read_all_month_searches(spark, data_dir))


def top_keyword_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top keyword per month and its margin over the runner-up."""
    return search.get_monthly_top_keywords_with_ties(
        user_keyword_counts(spark, data_dir)
    )


def period_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top keywords of each user active in both compared months."""
    return rename_month_columns(inputs.load_top_keyword_pairs(spark, data_dir))


def trend_labels_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label trends for users active in both months, including those with unclassified keywords."""
    keyword_pairs = inputs.load_top_keyword_pairs(spark, data_dir)
    user_trends = search.label_trends(keyword_pairs, inputs.labels(spark, data_dir))
    classified_expr = (
        "category_before IS NOT NULL AND category_after IS NOT NULL AS classified"
    )
    return rename_month_columns(user_trends.selectExpr("*", classified_expr))


def monthly_genre_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre transition matrix for each pair of consecutive months."""
    top_keywords = inputs.load_monthly_top_keywords(spark, data_dir)
    return trends.count_monthly_genre_transitions(
        top_keywords, inputs.labels(spark, data_dir)
    )


def keywords_behind_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five destination keywords by user count for each genre change."""
    fact = inputs.build_labelled_search_fact(spark, data_dir)
    return rename_month_columns(trends.get_top_keywords_per_transition(fact))


def genre_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the shift in each user's search genre distribution between the compared months."""
    searches = inputs.read_compared_month_searches(spark, data_dir)
    return rename_month_columns(
        trends.compute_genre_mix_shift(searches, inputs.labels(spark, data_dir))
    )


def trend_tie_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users whose trend label depends on the tie-breaker for their top keyword."""
    searches = inputs.read_compared_month_searches(spark, data_dir)
    return trends.compute_tie_sensitivity(searches, inputs.labels(spark, data_dir))


def search_audience_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned search users per month."""
    return trends.compute_monthly_retention(
        inputs.read_all_month_searches(spark, data_dir)
    )


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's top 20 rising and top 20 falling keywords by change in audience."""
    searches = inputs.read_compared_month_searches(spark, data_dir)
    return rename_month_columns(
        trends.trending_keywords(searches, inputs.labels(spark, data_dir))
    )
