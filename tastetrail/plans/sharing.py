"""Jobs that prepare search data for sharing outside the team."""

from pyspark.sql import DataFrame, SparkSession

from tastetrail.config import SampleConfig
from tastetrail.operators.sampling import (
    sample_user_ids,
    pseudonymize,
    filter_to_sampled_users,
)
from tastetrail.sources.erased_users import exclude_erased_users
from tastetrail.sources.mixed_files import find_mixed_files
from tastetrail.storage.parquet import (
    overwrite,
    validate_output_outside_tree,
    validate_output_path,
)


def run_sample_job(spark: SparkSession, config: SampleConfig) -> DataFrame:
    """Write all rows for a reproducible sample of users, keeping every column but the raw id."""
    validate_output_outside_tree(spark, config.output_path, config.base_path)
    validate_output_path(spark, config.output_path, config.erasure_requests_path)
    files = find_mixed_files(spark, config.base_path)
    users = exclude_erased_users(
        files.read(only=["user_id"]), config.erasure_requests_path
    )
    sampled_users = sample_user_ids(users, config.users, config.seed, config.salt)
    sample = filter_to_sampled_users(files.read(), sampled_users, config.salt)
    # The sample keeps a small fraction of each input partition; rebalance to avoid small files.
    return overwrite(sample.hint("rebalance"), config.output_path)


def write_pseudonymized_searches(
    searches: DataFrame, output_path: str, salt: str = ""
) -> DataFrame:
    """Write a copy of the searches with user ids replaced by pseudonyms."""
    return overwrite(pseudonymize(searches, salt), output_path)
