"""Queries for raw data ingestion and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from tastetrail.domain import SEARCH_MONTHS, VIEWING_RANGE
from tastetrail.operators import quality
from tastetrail.operators.lines import parse_lines
from tastetrail.plans.content import ingest_lines
from tastetrail.queries import inputs
from tastetrail.sources.day_files import find_day_files
from tastetrail.sources.replay import unescape_path_segment
from tastetrail.sources.search_files import read_months
from tastetrail.sources.tables import read_table

_FIELDS = ("contract", "mac", "app_name", "total_duration")
_SEARCH_COLUMNS = {
    "search_id": "bigint",
    **dict.fromkeys(
        ("user_id", "keyword", "platform", "network", "app_version"), "string"
    ),
}


def content_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw viewing lines as typed records partitioned by day, quarantining invalid lines."""
    lines = read_table(spark, data_dir, "content_lines")
    ingested_df = ingest_lines(lines, inputs.new_scratch_path(spark, "lines"))
    return ingested_df.select("line_id", "log_date", "status", *_FIELDS)


def flatten_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid viewing lines into records, flagging those wrapped in a JSON envelope."""
    parsed_df = parse_lines(read_table(spark, data_dir, "content_lines"))
    return parsed_df.filter("status = 'ok'").select("line_id", "wrapped", *_FIELDS)


def scan_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid records from the viewing range's daily files, deriving dates from file names."""
    files = find_day_files(spark, inputs.day_files(spark, data_dir), VIEWING_RANGE)
    return (
        parse_lines(files.read()).filter("status = 'ok'").select("log_date", *_FIELDS)
    )


def day_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which daily files exist in the viewing range, with valid record and contract counts."""
    return quality.day_file_audit(read_table(spark, data_dir, "content_lines"))


def content_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, missing values, implausible durations and late arrivals per day."""
    return quality.viewing_quality(inputs.content_log(spark, data_dir))


def app_rule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find apps that match no category rule, with their volume and closest category."""
    return quality.find_unmapped_apps(inputs.content_log(spark, data_dir))


def repeat_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts whose duration, device count or top category is affected by duplicates."""
    return quality.measure_duplicate_impact(inputs.content_log(spark, data_dir))


def scan_period_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the search folders of the two compared months, tagging rows by source path."""
    folder = inputs.search_folders(spark, data_dir)
    searches = read_months(spark, folder, SEARCH_MONTHS.before, SEARCH_MONTHS.after)
    return searches.withColumn("folder", unescape_path_segment("folder"))


def search_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each search folder of the two compared months."""
    return quality.profile_search_folders(scan_period_parquet(spark, data_dir))
