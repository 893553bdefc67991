"""Validated Parquet reads, full-table overwrites and dynamic partition overwrites."""

import posixpath
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetrail.errors import ConfigError, InputError, require_columns
from tastetrail.session import settings
from tastetrail.storage.location import Location

_MISSING_DATA_ERROR_CLASSES = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
# Creating a file has a fixed cost, so avoid coalescing all small partitions into one task.
_SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"
}


def read_if_present(
    spark: SparkSession, paths: Sequence[str], **options
) -> DataFrame | None:
    """Read Parquet paths, or return ``None`` if a path is missing or there are no data files."""
    try:
        return spark.read.options(**options).parquet(*paths)
    except AnalysisException as error:
        if error.getCondition() in _MISSING_DATA_ERROR_CLASSES:
            return None
        raise


def read_and_validate(
    spark: SparkSession,
    paths: Sequence[str],
    required_cols: Iterable[str] = (),
    **options,
) -> DataFrame:
    """Read Parquet paths as one DataFrame; raise on missing paths, files or required columns."""
    if not paths:
        raise InputError("no Parquet paths were given")
    description = (
        paths[0] if len(paths) == 1 else f"{paths[0]} (and {len(paths) - 1} more)"
    )
    df = read_if_present(spark, paths, **options)
    if df is None:
        raise InputError(f"no Parquet data at {description}")
    return require_columns(df, required_cols, description)


def validate_output_path(
    spark: SparkSession, output_dir: str, *input_paths: str | None
) -> None:
    """Raise if overwriting the output folder would delete an input."""
    for path in filter(None, input_paths):
        if Location(spark, output_dir).contains(Location(spark, path)):
            raise ConfigError(f"the output folder {output_dir} would overwrite {path}")


def validate_output_outside_tree(
    spark: SparkSession, output_dir: str, input_dir: str
) -> None:
    """Run :func:`validate_output_path` and also reject output inside a recursively read input."""
    validate_output_path(spark, output_dir, input_dir)
    if Location(spark, input_dir).contains(Location(spark, output_dir)):
        raise ConfigError(
            f"the output folder {output_dir} would be read as input by the next run"
        )


def overwrite(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite a Parquet table, including all its partitions, and read it back."""
    output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, partitionBy=partition_by or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str], offered: DataFrame
) -> DataFrame:
    """Overwrite the partitions for the processed days or files and return the full table.

    ``offered`` holds the processed values of one partition column. Existing partitions with those
    values are overwritten even if ``rows`` no longer has any data for them.

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    spark = rows.sparkSession
    reader = spark.read.schema(rows.schema)
    existing_files = []
    if Location(spark, path).exists():
        existing_files = _pick_file_per_partition(reader.parquet(path), offered)
    writer = rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    with settings(spark, _SMALL_PARTITIONS_CONF):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            path
        )
    for file in existing_files:
        if Location(spark, file).exists():
            empty_df = rows.drop(*partition_by).limit(0)
            empty_df.write.mode("overwrite").parquet(posixpath.dirname(file))
    return reader.parquet(path).select(*rows.columns)


def _pick_file_per_partition(existing_df: DataFrame, offered: DataFrame) -> list[str]:
    """Return one file from each existing partition listed in ``offered``.

    Spark stores empty-string partition values as null, so the two are treated as equal.
    """
    partition_col = F.coalesce(F.col(*offered.columns).cast("string"), F.lit(""))
    partition_values = [
        value for (value,) in offered.select(partition_col).distinct().collect()
    ]
    # With distinct(), a task holds one entry per file; min() on a string would sort all its rows.
    files_df = (
        existing_df.filter(partition_col.isin(partition_values))
        .select("_metadata.file_path")
        .distinct()
    )
    file_by_partition = {
        posixpath.dirname(uri): unquote(uri) for (uri,) in files_df.collect()
    }
    return list(file_by_partition.values())
