"""Batch jobs that process the raw viewing files."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession

from tastetrail.config import ContentConfig
from tastetrail.domain import CATEGORIES, Categories
from tastetrail.functions.columns import named_exprs
from tastetrail.operators.lines import ZONE_PARTITIONS, parse_lines, with_zone
from tastetrail.operators.viewing import build_daily_profiles, build_fact_from_profiles
from tastetrail.sources.day_files import find_day_files
from tastetrail.storage.parquet import (
    overwrite,
    overwrite_partitions,
    validate_output_path,
)
from tastetrail.storage.scratch import materialize
from tastetrail.warehouse.facts import (
    get_content_column_mapping,
    from_stored_columns,
    to_stored_columns,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ContentJobResult:
    """The viewing fact from a job run, with its row count, skipped line count and missing days."""

    fact: DataFrame
    contracts: int
    skipped_lines: int
    missing_days: list[date]


def run_content_job(spark: SparkSession, config: ContentConfig) -> ContentJobResult:
    """Build the viewing fact in a single pass over the daily files in a date range.

    Missing days are reported and skipped. A range with no files raises an error.
    """
    validate_output_path(spark, config.output_path, config.base_path)
    files = find_day_files(spark, config.base_path, config.days)
    lines = parse_lines(files.read())
    if files.missing:
        logger.warning("no viewing file for %s", ", ".join(map(str, files.missing)))

    # Every invalid line has a null contract, and the daily profiles drop exactly those rows.
    input_metrics = Observation()
    output_metrics = Observation()
    lines = lines.observe(
        input_metrics, *named_exprs(skipped="count_if(contract IS NULL)")
    )
    profiles = build_daily_profiles(lines, config.categories, config.distinct_devices)
    fact = build_fact_from_profiles(profiles, config.categories).observe(
        output_metrics, *named_exprs(rows="count(*)")
    )
    if config.write_output:
        fact = write_content_fact(fact, config.output_path, config.categories)
    else:
        fact = materialize(fact)

    contract_count = output_metrics.get["rows"]
    # Spark drops observed metrics upstream of an empty result. In that case all lines were skipped.
    skipped_count = (
        input_metrics.get["skipped"] if contract_count else files.read().count()
    )
    logger.info(
        "viewing fact has %d contracts; %d lines were skipped",
        contract_count,
        skipped_count,
    )
    return ContentJobResult(fact, contract_count, skipped_count, files.missing)


def write_content_fact(
    fact: DataFrame, path: str, categories: Categories = CATEGORIES
) -> DataFrame:
    """Overwrite the stored viewing fact and return it with internal column names."""
    column_mapping = get_content_column_mapping(categories)
    return from_stored_columns(
        overwrite(to_stored_columns(fact, column_mapping), path), column_mapping
    )


def ingest_lines(lines: DataFrame, output_path: str) -> DataFrame:
    """Write raw lines as typed records partitioned by day, and quarantine invalid lines.

    A single write populates ``zone=records`` and ``zone=quarantine``. Previously ingested files
    are preserved. Re-ingesting a file replaces all its rows in both zones.
    """
    records = with_zone(parse_lines(lines))
    return overwrite_partitions(
        records, output_path, ZONE_PARTITIONS, offered=lines.select("file_name")
    )
