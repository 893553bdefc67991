"""Queries that sample and pseudonymize search data for sharing."""

from pyspark.sql import DataFrame, SparkSession

from tastetrail.config import SampleConfig
from tastetrail.operators import sampling
from tastetrail.plans.sharing import run_sample_job, write_pseudonymized_searches
from tastetrail.queries import inputs
from tastetrail.sources.tables import read_table_with_inferred_schema


def anonymized_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 200 users and write all their Parquet and CSV searches with pseudonymized IDs."""
    config = SampleConfig(
        inputs.restore_search_folders_with_exports(spark, data_dir),
        inputs.new_scratch_path(spark, "sample"),
    )
    sample = run_sample_job(spark, config)
    return sample.select("anon_user_id", "file_format", "keyword", "platform")


def pseudonymize_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the search log with each user ID replaced by a stable pseudonym."""
    searches = read_table_with_inferred_schema(spark, data_dir, "search_log")
    return write_pseudonymized_searches(
        searches, inputs.new_scratch_path(spark, "searches")
    )


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pseudonymized IDs for a deterministic sample of 200 users from the search log."""
    return sampling.sample_user_ids(inputs.search_log(spark, data_dir)).select(
        "anon_user_id"
    )


def sampled_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all search log rows for the sampled users, with pseudonymized IDs."""
    return sampling.sample_rows_by_user(inputs.search_log(spark, data_dir))
