"""Read search logs from Parquet folders whose names start with their month."""

from dataclasses import replace
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastetrail.domain import Month
from tastetrail.errors import InputError
from tastetrail.functions.columns import cast_to_string
from tastetrail.session import run_in_parallel
from tastetrail.sources.mixed_files import TOP_ENTRY, find_mixed_files
from tastetrail.storage.location import Location
from tastetrail.storage.parquet import read_and_validate

REQUIRED_COLUMNS = ("user_id", "keyword")


def list_month_folders(spark: SparkSession, input_dir: str, month: Month) -> list[str]:
    """List the folder names that start with the month code; raise if there are none."""
    names = Location(spark, input_dir).names(f"{month.code}*")
    if not names:
        raise InputError(f"{input_dir} has no search folder for {month.code}")
    return names


def read_months(spark: SparkSession, input_dir: str, *months: Month) -> DataFrame:
    """Read only the given months' folders, deriving ``folder`` and ``period`` from the path.

    Raises if any non-empty file, in any of those folders, is missing ``user_id`` or ``keyword``.
    Columns whose types differ between files are cast to string, so user 7 matches user ``"7"``.
    """
    if not months:
        raise InputError("no months were given")
    root = Location(spark, input_dir)
    folder_col = F.substring_index(root.relative_file_path(), "/", 1)

    def read_month(month: Month) -> DataFrame:
        paths = [
            (root / name).pattern
            for name in list_month_folders(spark, input_dir, month)
        ]
        period_col = F.lit(month.code)
        try:
            searches_df = read_and_validate(
                spark, paths, REQUIRED_COLUMNS, mergeSchema=True
            )
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
            return _read_mixed_schema_month(root, month).withColumn(
                "period", period_col
            )
        _validate_required_columns(root, paths, searches_df.schema)
        return searches_df.withColumns({"folder": folder_col, "period": period_col})

    return reduce(
        union_by_name, run_in_parallel(spark, *(partial(read_month, m) for m in months))
    )


def _read_mixed_schema_month(root: Location, month: Month) -> DataFrame:
    """Read a month whose schemas Spark cannot merge, skipping paths that Spark treats as hidden."""
    all_files = find_mixed_files(
        root.spark, root.path, REQUIRED_COLUMNS, ["parquet"], month.code
    )
    files = replace(
        all_files, pieces=all_files.pieces.filter(~F.col("path").rlike("/[_.]"))
    )
    files.require_in_every_file(REQUIRED_COLUMNS)
    return (
        files.read(top_entry=True)
        .withColumn("folder", F.col(TOP_ENTRY))
        .drop(TOP_ENTRY)
    )


def _validate_required_columns(
    root: Location, paths: list[str], schema: StructType
) -> None:
    """Check in one job for files missing required columns, which Spark silently reads as null.

    Each required column defaults to a sentinel outside the normal value range. Filtering on the
    sentinel lets Spark skip files that have the column using only their footer statistics.
    """
    probe_schema, predicates = StructType(), []
    for name in REQUIRED_COLUMNS:
        data_type = schema[name].dataType
        sentinel = (
            "'\U0010ffff'" if data_type.typeName() in ("string", "binary") else "-128"
        )
        default_expr = f"CAST({sentinel} AS {data_type.simpleString()})"
        probe_schema.add(name, data_type, metadata={"EXISTS_DEFAULT": default_expr})
        predicates.append(f"{name} = {default_expr}")
    defaulted_df = (
        root.spark.read.schema(probe_schema)
        .parquet(*paths)
        .filter(" OR ".join(predicates))
    )
    for (path,) in (
        defaulted_df.select(root.relative_file_path()).distinct().toLocalIterator()
    ):
        read_and_validate(root.spark, [(root / path).pattern], REQUIRED_COLUMNS)


def union_by_name(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union by name, filling missing columns with null and casting conflicting types to string."""
    first_dtypes = dict(first.dtypes)
    conflicting_cols = [
        name for name, dtype in second.dtypes if first_dtypes.get(name, dtype) != dtype
    ]

    def align_types(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                c: cast_to_string(c, dtype)
                for c, dtype in df.dtypes
                if c in conflicting_cols
            }
        )

    return align_types(first).unionByName(align_types(second), allowMissingColumns=True)
