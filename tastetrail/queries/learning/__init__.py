"""Machine learning queries that derive predictions and segments from the logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tastetrail.domain import SEARCH_MONTHS
from tastetrail.learning import forecasts, keyword_genres
from tastetrail.learning.recommendations import recommend_titles
from tastetrail.learning.segments import taste_segments
from tastetrail.operators.search import rename_month_columns
from tastetrail.queries import inputs
from tastetrail.storage.parquet import overwrite

FORECAST_DATE = date(2022, 5, 4)


def learned_keyword_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a genre classifier on the labels, save it and apply it to every known keyword."""
    labels = inputs.labels(spark, data_dir)
    examples = keyword_genres.labelled_examples(labels)
    model = keyword_genres.train_genre_classifier(
        examples, inputs.new_scratch_path(spark, "model")
    )
    keywords = (
        inputs.search_log(spark, data_dir)
        .select("keyword")
        .union(labels.select("keyword"))
        .dropna()
        .distinct()
        .join(examples.select("keyword", "data_split"), "keyword", "left")
        .fillna("unlabelled", ["data_split"])
    )
    return keyword_genres.predict_genres(keywords, model)


def learned_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment contracts by category share of viewing time and write each segment's mix and size."""
    segmentation = taste_segments(inputs.content_log(spark, data_dir))
    overwrite(segmentation.segments, inputs.new_scratch_path(spark, "segments"))
    return segmentation.members


def learned_inactivity_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each contract's inactivity risk for the next 10 days, alongside the actual outcome."""
    return forecasts.predict_inactivity_risk(
        inputs.content_log(spark, data_dir), FORECAST_DATE
    )


def learned_next_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's top genre in the later month from their search history."""
    searches = inputs.read_all_month_searches(spark, data_dir)
    return rename_month_columns(
        forecasts.predict_next_genre(searches, inputs.labels(spark, data_dir))
    )


def learned_keyword_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 new titles per user, training on searches through the earlier month."""
    history = inputs.read_all_month_searches(spark, data_dir).filter(
        f"period <= '{SEARCH_MONTHS.before.code}'"
    )
    return recommend_titles(history, inputs.labels(spark, data_dir))
