"""Low-cost approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tastetrail.operators import sketches
from tastetrail.operators.sampling import estimate_stability
from tastetrail.queries import inputs
from tastetrail.storage.parquet import overwrite


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 20-day distinct contracts and devices per category from stored sketches."""
    daily_sketches = sketches.build_reach_sketches(inputs.content_log(spark, data_dir))
    return sketches.estimate_rolling_reach(
        overwrite(daily_sketches, inputs.new_scratch_path(spark, "sketches"))
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily viewing duration per category."""
    return sketches.estimate_duration_quantiles(inputs.content_log(spark, data_dir))


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's frequent keywords without counting the long tail."""
    return sketches.find_frequent_keywords(
        inputs.read_all_month_searches(spark, data_dir)
    )


def approx_search_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentage of users who changed genre from a 10% sample, with error margin."""
    return estimate_stability(
        inputs.read_compared_month_searches(spark, data_dir),
        inputs.labels(spark, data_dir),
    )
