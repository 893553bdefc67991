"""Queries that run the streaming jobs by replaying the archive in micro-batches."""

import math

from pyspark.sql import DataFrame, SparkSession

from tastetrail.classification.models import build_label_model
from tastetrail.queries import inputs
from tastetrail.sources.day_files import read_day_file_stream
from tastetrail.sources.replay import REPLAY_BATCHES, replay_stream
from tastetrail.storage.location import Location
from tastetrail.storage.scratch import create_scratch_folder
from tastetrail.streaming import search, viewing


def stream_content_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each contract's viewing totals and engagement level."""
    job = viewing.ContentFactStream(spark, create_scratch_folder(spark))
    return job.catch_up(_replay_viewing_stream(spark, data_dir))


def stream_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily totals per category, deduplicating redelivered records."""
    job = viewing.CategoryTotalsStream(spark, create_scratch_folder(spark))
    return job.catch_up(_replay_viewing_stream(spark, data_dir))


def stream_day_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream daily files from a folder, ingest each file once and compute daily totals."""
    folder = inputs.day_files(spark, data_dir)
    num_part_files = Location(spark, folder).count("*.json/part-*")
    lines = read_day_file_stream(
        spark, folder, math.ceil(num_part_files / REPLAY_BATCHES) or 1
    )
    return viewing.DayFileIngest(spark, create_scratch_folder(spark)).catch_up(lines)


def stream_search_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each user's monthly top keyword, genre and trend."""
    job = search.SearchTrendStream(
        spark, create_scratch_folder(spark), inputs.labels(spark, data_dir)
    )
    return job.catch_up(_replay_search_stream(spark, data_dir))


def stream_genre_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per genre in 24-hour windows that slide every six hours."""
    job = search.GenreDemandStream(
        spark, create_scratch_folder(spark), inputs.labels(spark, data_dir)
    )
    return job.catch_up(_replay_search_stream(spark, data_dir))


def stream_search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the search stream by user."""
    job = search.SessionStream(spark, create_scratch_folder(spark))
    return job.catch_up(_replay_search_stream(spark, data_dir))


def stream_keyword_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each keyword with a label-backed stub model once three users have searched it."""
    model = build_label_model(inputs.labels(spark, data_dir))
    job = search.KeywordClassificationStream(spark, create_scratch_folder(spark), model)
    return job.catch_up(_replay_search_stream(spark, data_dir))


def _replay_viewing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    log_df = inputs.content_log(spark, data_dir)
    return replay_stream(
        log_df, inputs.new_scratch_path(spark, "arrivals"), arrival="received_at"
    )


def _replay_search_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    searches = inputs.search_log(spark, data_dir)
    return replay_stream(
        searches, inputs.new_scratch_path(spark, "arrivals"), arrival="folder"
    )
