"""Replay archived tables in the input formats and directory layouts that the jobs consume.

Rows are written unchanged to a new folder. Spark's writers cannot control file names, so the
executors write through Arrow, which supports local, HDFS, S3 and GCS paths. Part files are named
by partition ID, so task retries are idempotent: a retry overwrites the previous attempt.
"""

import posixpath
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.storage.location import Location

REPLAY_BATCHES = 3
_EMPTY_NAME_PLACEHOLDER = "%"

FileWriter = Callable[[pa.NativeFile, Iterator[pa.RecordBatch]], None]


def restore_day_files(lines_df: DataFrame, output_dir: str) -> str:
    """Restore archived viewing log lines as one folder of text part files per original file."""
    df = lines_df.selectExpr("file_name", r"raw_line || '\n' AS text")
    return _write_files_by_name(
        df, "file_name", output_dir, _write_text, part_name="part-{:05d}.txt"
    )


def restore_search_folders(
    searches_df: DataFrame, output_dir: str, prefix: str = "part"
) -> str:
    """Restore archived searches to their original folders as Parquet files named by ``prefix``."""
    return _write_files_by_name(
        searches_df,
        "folder",
        output_dir,
        _write_parquet,
        part_name=prefix + "-{:05d}.parquet",
    )


def restore_exports(exports_df: DataFrame, output_dir: str) -> str:
    """Write each archived CSV export to its relative path."""
    return _write_files_by_name(
        exports_df.select("file_path", "csv_text"), "file_path", output_dir, _write_text
    )


def replay_stream(
    df: DataFrame, staging_dir: str, arrival: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a DataFrame as a stream of micro-batches, range-partitioned by ``arrival``.

    Partitions are evenly sized, even when many rows share an arrival time, and are read in no
    particular order.
    """
    files_per_batch = max(df.rdd.getNumPartitions(), 1)
    indexed_df = df.withColumn("_row", F.monotonically_increasing_id())
    partitioned_df = indexed_df.repartitionByRange(
        batches * files_per_batch, arrival, "_row"
    )
    partitioned_df.drop("_row").write.parquet(staging_dir)
    reader = df.sparkSession.readStream.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(df.schema).parquet(staging_dir)


def unescape_path_segment(name: str) -> Column:
    """Decode the path segments in column ``name`` that were escaped when files were restored."""
    decoded = (
        f"url_decode(regexp_replace({name}, '{_EMPTY_NAME_PLACEHOLDER}(?=/|$)', ''))"
    )
    return F.expr(f"if(contains({name}, '%'), {decoded}, {name})")


def _escape_path_segment(name: str) -> str:
    """Escape a name as one non-hidden, traversal-safe path segment; plain names are unchanged."""
    escaped = quote(name, safe="") or _EMPTY_NAME_PLACEHOLDER
    has_reserved_prefix = escaped.startswith((".", "_temporary"))
    return f"%{ord(escaped[0]):X}{escaped[1:]}" if has_reserved_prefix else escaped


def _write_files_by_name(
    df: DataFrame,
    name: str,
    output_dir: str,
    write_file: FileWriter,
    part_name: str | None = None,
) -> str:
    """Write one file per value of column ``name``, or a folder of parts if ``part_name`` is set."""
    root_uri = Location(df.sparkSession, output_dir).arrow_uri()

    def build_relative_path(key: str) -> str:
        if part_name is None:
            return "/".join(map(_escape_path_segment, key.split("/")))
        return f"{_escape_path_segment(key)}/{part_name.format(TaskContext.get().partitionId())}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(root_uri)
        for key, runs in groupby(
            _split_batches_by_key(batches, name), key=itemgetter(0)
        ):
            path = f"{root}/{build_relative_path(key)}"
            file_system.create_dir(posixpath.dirname(path))
            with file_system.open_output_stream(path, compression=None) as file:
                write_file(file, map(itemgetter(1), runs))
        yield from ()

    clustered_df = df.hint("rebalance", name).sortWithinPartitions(name)
    clustered_df.mapInArrow(write_partition, "unused int").write.format("noop").mode(
        "append"
    ).save()
    return output_dir


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch], name: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split sorted batches into ``(key, batch)`` pairs by column ``name``, dropping that column."""
    for batch in batches:
        runs = pc.run_end_encode(batch[name])
        payload = batch.drop_columns([name])
        bounds = pairwise([0, *runs.run_ends.to_pylist()])
        for key, (start, end) in zip(runs.values.to_pylist(), bounds, strict=True):
            yield key, payload[start:end]


def _write_text(file: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> None:
    for batch in batches:
        file.write("".join(batch[0].to_pylist()).encode())


def _write_parquet(file: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> None:
    first_batch = next(batches)
    with pq.ParquetWriter(file, first_batch.schema) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
