"""Input loaders shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from tastetrail.domain import SEARCH_MONTHS
from tastetrail.operators import search
from tastetrail.sources import replay
from tastetrail.sources.tables import read_table, read_table_with_inferred_schema
from tastetrail.storage.scratch import create_scratch_folder


def content_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed viewing records."""
    return read_table(spark, data_dir, "content_log")


def search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all searches, regardless of source folder."""
    return read_table(spark, data_dir, "search_log")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually verified keyword genre labels."""
    return read_table(spark, data_dir, "keyword_labels")


def read_model_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged model calls with their raw responses."""
    return read_table(spark, data_dir, "model_responses")


def read_all_month_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read searches for all valid months, adding a ``period`` column."""
    return search.with_period(search_log(spark, data_dir))


def read_compared_month_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read searches for the two compared months, adding a ``period`` column."""
    return search.with_period(search_log(spark, data_dir), SEARCH_MONTHS)


def load_top_keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users active in both compared months, with their top keyword in each."""
    return search.get_top_keyword_pairs(read_compared_month_searches(spark, data_dir))


def load_monthly_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top keyword per user and month."""
    return search.get_monthly_top_keywords(
        search.count_user_keywords(read_all_month_searches(spark, data_dir))
    )


def build_labelled_search_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search fact, using the labels as the genre mapping for keywords within budget."""
    return search.build_budgeted_search_fact(
        load_top_keyword_pairs(spark, data_dir), labels(spark, data_dir)
    )


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in shared scratch storage."""
    return f"{create_scratch_folder(spark)}/{name}"


def day_files(spark: SparkSession, data_dir: str) -> str:
    """Restore archived viewing lines as daily files in a scratch folder and return its path."""
    lines = read_table(spark, data_dir, "content_lines")
    return replay.restore_day_files(lines, new_scratch_path(spark, "viewing"))


def search_folders(spark: SparkSession, data_dir: str) -> str:
    """Restore archived searches to their source layout in a scratch folder and return its path."""
    searches = read_table_with_inferred_schema(spark, data_dir, "search_log")
    return replay.restore_search_folders(searches, new_scratch_path(spark, "searches"))


def restore_search_folders_with_exports(spark: SparkSession, data_dir: str) -> str:
    """Run :func:`search_folders`, add the archived CSV exports and return the root path."""
    exports = read_table(spark, data_dir, "search_exports")
    return replay.restore_exports(exports, search_folders(spark, data_dir))
