"""Consolidate raw search files into a typed, deduplicated archive."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetrail.functions.columns import named_exprs
from tastetrail.functions.search import HAS_PERIOD, PERIOD
from tastetrail.sources.mixed_files import find_mixed_files
from tastetrail.sources.search_files import REQUIRED_COLUMNS
from tastetrail.storage.parquet import overwrite, validate_output_outside_tree

# Deduplication key columns and their data types in the archive.
SEARCH_TYPES = {
    "search_id": "bigint",
    "user_id": "string",
    "keyword": "string",
    "searched_at": "timestamp_ntz",
    "platform": "string",
}


def run_archive_job(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    decode_folder_name: Callable[[str], Column] = F.col,
) -> DataFrame:
    """Overwrite the archive with deduplicated searches from all Parquet files under a folder.

    Each row has its occurrence count (``deliveries``), its first source folder by name
    (``first_folder``) and the data type of ``user_id`` in that folder (``id_type``). Numeric ids
    become plain digit strings. Rows are partitioned by the earliest ``period`` among their source
    folders, which is null if no folder name starts with a month.

    The source folder is the top-level folder containing the file. ``decode_folder_name`` takes the
    name of the folder column and returns an expression that decodes its values.
    """
    validate_output_outside_tree(spark, output_path, input_path)
    files = find_mixed_files(spark, input_path, formats=["parquet"])
    files.require_in_every_file(REQUIRED_COLUMNS)
    raw_searches = files.read(only=list(SEARCH_TYPES), type_of="user_id")
    cast_exprs = {
        name: f"CAST({name if name in raw_searches.columns else 'NULL'} AS {data_type})"
        for name, data_type in SEARCH_TYPES.items()
    }
    folder_sql = "substring_index(origin, '/', 1)"
    first_source_sql = "min(struct(folder, stored_type))"
    searches = (
        raw_searches.select(
            "stored_type", *named_exprs(**cast_exprs, folder=folder_sql)
        )
        .withColumn("folder", decode_folder_name("folder"))
        .groupBy(*SEARCH_TYPES)
        .agg(
            *named_exprs(
                deliveries="count(*)",
                first_folder=f"{first_source_sql}.folder",
                id_type=f"{first_source_sql}.stored_type",
                period=f"min({PERIOD}) FILTER (WHERE {HAS_PERIOD})",
            )
        )
    )
    return overwrite(searches, output_path, "period")
