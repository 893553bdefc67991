"""Readers for daily viewing files: ``YYYYMMDD.json``, a JSON Lines file or folder of part files."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetrail.domain import DateRange
from tastetrail.errors import InputError
from tastetrail.storage.location import Location


@dataclass(frozen=True)
class DayFiles:
    """The available daily files and missing dates in a folder for a date range."""

    folder: Location
    days: DateRange
    names: list[str]
    missing: list[date]

    def read(self) -> DataFrame:
        """Read all available daily files as ``(file_name, raw_line)`` in one splittable scan."""
        if not self.names:
            raise InputError(f"{self.folder} has no day file for {self.days}")
        paths = [(self.folder / name).pattern for name in self.names]
        return _with_file_name(
            self.folder.spark.read.text(paths, lineSep="\n"), self.folder
        )


def find_day_files(spark: SparkSession, folder: str, date_range: DateRange) -> DayFiles:
    """Find a folder's daily files for a date range by exact file name match."""
    location = Location(spark, folder)
    existing_files = set(location.names("*.json"))
    expected_files = {f"{day:%Y%m%d}.json": day for day in date_range.dates()}
    return DayFiles(
        location,
        date_range,
        names=[name for name in expected_files if name in existing_files],
        missing=[
            day for name, day in expected_files.items() if name not in existing_files
        ],
    )


def read_day_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream ``(file_name, raw_line)`` rows from daily files as they arrive in a folder."""
    location = Location(spark, folder)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.text(f"{location.pattern}/{'[0-9]' * 8}.json", lineSep="\n")
    return _with_file_name(lines, location)


def _with_file_name(lines: DataFrame, folder: Location) -> DataFrame:
    file_name = F.substring_index(folder.relative_file_path(), "/", 1)
    return lines.select(file_name, "value").toDF("file_name", "raw_line")
