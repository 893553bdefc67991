"""Queries that aggregate viewing duration by contract and category and build the viewing fact."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from tastetrail.config import ContentConfig
from tastetrail.domain import VIEWING_RANGE
from tastetrail.functions.viewing import app_category
from tastetrail.operators import tastes, viewing
from tastetrail.plans.content import run_content_job, write_content_fact
from tastetrail.plans.incremental import (
    ContractTotalsStore,
    ProfileStore,
    overwrite_daily_profiles,
)
from tastetrail.queries import inputs
from tastetrail.sources.tables import read_table_with_inferred_schema
from tastetrail.storage.scratch import create_scratch_folder


def content_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the viewing fact from the daily JSON files in the viewing range."""
    config = ContentConfig(
        inputs.day_files(spark, data_dir), inputs.new_scratch_path(spark, "fact")
    )
    return run_content_job(spark, config).fact


def content_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the viewing fact from the parsed log."""
    fact = viewing.build_viewing_fact(inputs.content_log(spark, data_dir))
    return write_content_fact(fact, inputs.new_scratch_path(spark, "fact"))


def content_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one profile per contract and day to support rollups over any date range."""
    log_df = read_table_with_inferred_schema(spark, data_dir, "content_log")
    return overwrite_daily_profiles(log_df, inputs.new_scratch_path(spark, "profiles"))


def content_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write totals through the end of the viewing range, then incrementally merge later days."""
    log_df = inputs.content_log(spark, data_dir)
    store = ContractTotalsStore(spark, inputs.new_scratch_path(spark, "totals"))
    store.merge(log_df.filter(f"log_date <= DATE '{VIEWING_RANGE.end}'"))
    store.merge(log_df.filter(f"log_date > DATE '{VIEWING_RANGE.end}'"))
    return store.read()


def late_day_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load data as of the end of the viewing range, backfill late records and return the changes."""
    log_df = viewing.filter_contract_records(
        inputs.content_log(spark, data_dir), VIEWING_RANGE
    )
    cutoff = datetime.combine(VIEWING_RANGE.following().start, time())
    folder = create_scratch_folder(spark)
    store = ProfileStore(f"{folder}/profiles", f"{folder}/fact")
    store.load(log_df.filter(f"received_at < TIMESTAMP_NTZ '{cutoff}'"))
    return store.backfill(log_df, cutoff)


def categorize_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the app category to each viewing record."""
    return inputs.content_log(spark, data_dir).select("*", app_category())


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per day and category to show gaps in category rule coverage."""
    return viewing.compute_category_distribution(inputs.content_log(spark, data_dir))


def category_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum viewing duration per contract and category in long format, including ``Other``."""
    return viewing.sum_category_durations(inputs.content_log(spark, data_dir))


def category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each contract's viewing duration over the full log into one column per category."""
    return tastes.pivot_category_durations(inputs.content_log(spark, data_dir))


def distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each contract's distinct devices with the record count the fact reports as devices."""
    return viewing.count_devices(inputs.content_log(spark, data_dir))


def viewing_taste_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contracts' top category transitions from the viewing range to the next."""
    return tastes.count_taste_transitions(inputs.content_log(spark, data_dir))


def viewing_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract percentile's share of total viewing duration."""
    return tastes.compute_viewing_concentration(inputs.content_log(spark, data_dir))


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for categories watched by the same contracts."""
    return tastes.compute_category_affinity(inputs.content_log(spark, data_dir))
