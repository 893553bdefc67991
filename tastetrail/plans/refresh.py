"""The end-to-end pipeline, from raw input files to dashboard reports."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tastetrail.classification.models import Model, require_model
from tastetrail.config import Config, ContentConfig, SearchConfig
from tastetrail.errors import ConfigError, InputError
from tastetrail.plans.content import run_content_job
from tastetrail.plans.search import run_search_job, store_search_fact
from tastetrail.session import run_in_parallel
from tastetrail.sources.day_files import find_day_files
from tastetrail.sources.erased_users import compute_erasure_fingerprint
from tastetrail.sources.search_files import list_month_folders
from tastetrail.storage.location import Location
from tastetrail.storage.parquet import read_and_validate
from tastetrail.storage.stamps import (
    matches_fingerprint,
    write_fingerprint,
    compute_fingerprint,
)
from tastetrail.warehouse.catalog import Warehouse

logger = logging.getLogger(__name__)

REFRESH_SECTIONS = ("content_interactions", "search", "warehouse")


def run_full_refresh(spark: SparkSession, config: Config, model: Model) -> DataFrame:
    """Build both facts, publish the warehouse and return its reports.

    A stage is skipped if its output was built from the same config, input files and model. As a
    result, an interrupted refresh resumes, an unchanged one writes nothing, and new input files or
    erasure requests rebuild their downstream outputs. If no keyword is classified, the refresh
    fails rather than report a stale search fact as current.
    """
    config.require(*REFRESH_SECTIONS)
    require_model(model)
    if not (config.content_interactions.write_output and config.search.write_output):
        raise ConfigError(
            "a full refresh needs write_output switched on for both facts"
        )
    run_in_parallel(
        spark,
        lambda: _refresh_content(spark, config.content_interactions),
        lambda: _refresh_search(spark, config.search, model),
    )
    return publish_warehouse(spark, config).reports()


def publish_warehouse(spark: SparkSession, config: Config) -> Warehouse:
    """Load the stored facts, and publish the dimensions, analytics views and marts over them."""
    config.require(*REFRESH_SECTIONS)
    content_config = config.content_interactions
    search_config = config.search
    fact_paths = content_config.output_path, search_config.output_path
    # Spark generates unique file names on every write, so the names identify a fact's version.
    fingerprint = compute_fingerprint(
        content_config,
        search_config,
        [Location(spark, path).names() for path in fact_paths],
    )
    warehouse = Warehouse(
        spark,
        config.warehouse.path,
        config.warehouse.database,
        content_config.categories,
        search_config.months,
        fingerprint,
    )
    for table_name, row_count in warehouse.load_facts(*fact_paths).collect():
        logger.info("%s has %d rows", table_name, row_count)
    run_in_parallel(
        spark,
        warehouse.build_content_dimensions,
        warehouse.build_search_dimensions,
        warehouse.publish_views,
    )
    return warehouse


def _refresh_content(spark: SparkSession, config: ContentConfig) -> None:
    files = find_day_files(spark, config.base_path, config.days)
    fingerprint = compute_fingerprint(config, files.folder.signature(files.names))
    output = Location(spark, config.output_path)
    if matches_fingerprint(output, fingerprint):
        logger.info("the viewing fact is up to date")
        return
    run_content_job(spark, config)
    write_fingerprint(output, fingerprint)


def _refresh_search(spark: SparkSession, config: SearchConfig, model: Model) -> None:
    months = config.months.before, config.months.after
    folders = [
        name
        for month in months
        for name in list_month_folders(spark, config.base_path, month)
    ]
    input_signature = Location(spark, config.base_path).signature(folders)
    erasure_fingerprint = compute_erasure_fingerprint(
        spark, config.erasure_requests_path
    )
    fingerprint = compute_fingerprint(
        config, model.identity, input_signature, erasure_fingerprint
    )
    output = Location(spark, config.output_path)
    if matches_fingerprint(output, fingerprint):
        logger.info("the search fact is up to date")
        return
    result = run_search_job(spark, config, model)
    if not output.exists():
        store_search_fact(result.fact, config.output_path, config.months)
    elif (
        not result.written and not read_and_validate(spark, [output.pattern]).isEmpty()
    ):
        raise InputError(
            f"no keyword has a genre ({result.calls.failed} model calls failed), "
            f"so the search fact at {output} is out of date"
        )
    # Skip the fingerprint if any model calls failed, so the next refresh retries only those calls.
    if result.written and not result.calls.failed:
        write_fingerprint(output, fingerprint)
