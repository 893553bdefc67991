"""Schemas and readers for the archive, a folder with one Parquet table per raw feed."""

from pyspark.sql import DataFrame, SparkSession

from tastetrail.storage.parquet import read_and_validate

SCHEMAS = {
    "content_log": (
        "record_id bigint, log_date date, contract string, mac string, app_name string, "
        "total_duration bigint, received_at timestamp_ntz"
    ),
    "content_lines": "line_id bigint, file_name string, raw_line string",
    "search_log": (
        "search_id bigint, folder string, user_id string, keyword string, "
        "searched_at timestamp_ntz, platform string"
    ),
    "search_exports": "file_path string, csv_text string",
    "model_responses": (
        "batch_id bigint, keywords array<string>, response string, call_error string"
    ),
    "keyword_labels": "keyword string, genre string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an archive table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read an archive table with an inferred schema, for jobs that validate or copy its columns."""
    return read_and_validate(spark, [f"{data_dir}/{table_name}.parquet"])
