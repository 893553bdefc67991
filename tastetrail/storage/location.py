"""Folder listings and small marker files, on whichever file system Spark is configured for."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import urlsplit

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tastetrail.functions.columns import literal


@dataclass(frozen=True)
class Location:
    """A file or folder on local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped so that Spark readers do not expand them."""
        return re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path)

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _entry(self, name: str):
        return self._handle.suffix(f"/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._handle).toString()

    def arrow_uri(self) -> str:
        """Return an Arrow-compatible absolute URI, for tasks that open files directly."""
        uri = self._file_system.makeQualified(self._handle).toUri().toASCIIString()
        return re.sub("^s3a:", "s3:", uri)

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._handle)

    def file_size(self) -> int | None:
        """Return the size in bytes, or ``None`` for a folder or a missing file."""
        return (
            self._file_system.getFileStatus(self._handle).getLen()
            if self.is_file()
            else None
        )

    def contains(self, other: Location) -> bool:
        """Return whether ``other`` is this location or one of its descendants."""
        return f"{other.qualified()}/".startswith(f"{self.qualified().rstrip('/')}/")

    def names(self, glob_pattern: str = "*") -> list[str]:
        """Return the sorted names of matching entries; empty if the folder is missing."""
        return sorted(self.names_backwards(glob_pattern))

    def names_backwards(self, glob_pattern: str) -> Iterator[str]:
        """Iterate over :meth:`names` in reverse order, fetching each name lazily."""
        return (
            status.getPath().getName()
            for status in reversed(self._matches(glob_pattern))
        )

    def count(self, glob_pattern: str) -> int:
        """Count the entries that match the glob pattern."""
        return len(self._matches(glob_pattern))

    def _matches(self, glob_pattern: str) -> Sequence:
        glob_location = Location(self.spark, self.pattern) / glob_pattern
        return self._file_system.globStatus(glob_location._handle) or []

    def write_note(self, name: str, payload: dict) -> None:
        """Atomically write a small JSON marker file to this folder."""
        temp_path = self._entry(f"{name}.draft")
        stream = self._file_system.create(temp_path, True)
        try:
            stream.write(json.dumps(payload).encode())
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._entry(name)):
            raise OSError(f"could not write {self / name}")

    def read_note(self, name: str) -> dict | None:
        """Read a JSON marker file from this folder, or return ``None`` if it is missing."""
        marker_path = self._entry(name)
        if not self._file_system.exists(marker_path):
            return None
        stream = self._file_system.open(marker_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def signature(self, names: list[str]) -> tuple[int, int | None]:
        """Return the file count and a metadata hash of the data files under the given entries.

        Hashes each path, size and modification time from Spark's listing without opening any file.
        """
        paths = [(self / name).pattern for name in names]
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        summary_df = files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        )
        return tuple(summary_df.first())

    def create_temporary(self) -> None:
        """Create this folder, which must not exist yet, and delete it on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._handle)
        self._file_system.deleteOnExit(self._handle)

    def relative_file_path(self) -> Column:
        """Return each row's relative source file path, for a file scan under this folder."""
        uri = urlsplit(self._file_system.makeQualified(self._handle).toUri().toString())
        prefix = literal(f"{uri.netloc}{uri.path.rstrip('/')}/")
        start = f"instr(_metadata.file_path, {prefix}) + length({prefix})"
        rel_path = f"substring(_metadata.file_path, {start})"
        # URL decoding is expensive and this runs per row, so only decode paths that need it.
        return F.expr(
            f"if(contains({rel_path}, '%'), url_decode(replace({rel_path}, '+', '%2B')), {rel_path})"
        )
