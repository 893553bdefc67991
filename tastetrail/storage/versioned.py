"""Versioned Parquet tables with incremental updates and atomic commits."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastetrail.errors import InputError
from tastetrail.functions.columns import named_exprs
from tastetrail.operators.joins import Summary, lookup_join
from tastetrail.storage.location import Location

_COMMIT = "_COMMIT"
# Scans of sorted data skip Parquet pages whose min/max statistics cannot match the filter.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}
# Push down up to this many keys as a scan filter; use a semi join for more.
_MAX_FILTER_KEYS = 200

# Metadata stored with a version: static values, or metrics observed during the write.
CommitMetadata = dict | Observation | None


@dataclass(frozen=True)
class _Version:
    """A commit of ``rows`` rows that covers all versions from ``since`` through ``number``."""

    number: int
    since: int
    rows: int
    schema: dict
    notes: dict


class VersionedTable:
    """A folder of numbered Parquet versions, each visible once its commit marker is written.

    A version is either a full snapshot or a delta. Without a ``key``, deltas are appended; with
    one, the latest row per key wins. An update therefore writes only what changed. Once
    ``compact_every`` small versions accumulate they are compacted, and an older version is included
    only if their combined size reaches its own. Each row is thus rewritten O(log n) times.

    Files are sorted by the SQL expressions in ``order``, by default the key, so that lookups of a
    few keys skip most of the data. Streams pass their batch ID as ``version``, so a replayed batch
    overwrites the same version. The table assumes a single writer and never deletes old versions;
    see :meth:`superseded`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        compact_every: int = 16,
        order: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = Location(spark, folder)
        self.key = list(key)
        self.compact_every = compact_every
        self.order = list(order or key)

    def exists(self, before: int | None = None) -> bool:
        """Return whether any commit exists, optionally before a given version."""
        return any(self._live(before))

    def notes(self, before: int | None = None) -> dict:
        """Return the latest commit's metadata, optionally before a given version."""
        return next((version.notes for version in self._live(before)), {})

    def read(
        self,
        before: int | None = None,
        of: DataFrame | None = None,
        where: str = "true",
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot before a given version.

        ``of`` holds the values to look up for one key column. ``where`` is a SQL predicate that
        must hold for a key's latest row whenever it holds for an older one. Both filters apply at
        scan time, before rows are deduplicated across versions.
        """
        live_versions = list(self._live(before))
        if not live_versions:
            raise InputError(f"nothing is stored at {self.folder}")
        df = self._scan(live_versions).filter(where)
        df = df if of is None else _filter_by_keys(df, of)
        return self._visible(self._newest(df) if len(live_versions) > 1 else df)

    def written_at(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by the given version."""
        df = self._scan([next(self._live(version + 1))])
        return self._visible(df.filter(f"_version = {version}"))

    def replace(
        self, rows: DataFrame, version: int | None = None, notes: CommitMetadata = None
    ) -> None:
        """Commit ``rows`` as a full snapshot that replaces the table's contents."""
        number = self._next_number() if version is None else version
        self._commit(_with_version_columns(rows, number), number, 0, notes)

    def add(
        self,
        rows: DataFrame,
        version: int | None = None,
        notes: CommitMetadata = None,
        removed: str = "false",
    ) -> None:
        """Append rows, or upsert them if the table has a key.

        A row matching the SQL predicate ``removed`` is a tombstone that deletes its key.
        """
        number = self._next_number() if version is None else version
        changes_df = _with_version_columns(rows, number, removed)
        start_version = number
        if to_compact := self._worth_folding(list(self._live(number))):
            changes_df = self._newest(self._scan(to_compact).unionByName(changes_df))
            start_version = to_compact[-1].since
            changes_df = (
                changes_df if start_version else changes_df.filter("NOT _removed")
            )
        self._commit(changes_df, number, start_version, notes)

    def superseded(self) -> list[str]:
        """List version folders that current reads no longer need, for a retention job to delete."""
        live_numbers = {version.number for version in self._live()}
        obsolete_numbers = {
            number
            for number in self._numbers()
            if number < max(live_numbers, default=0)
        } - live_numbers
        return [self._location(number).path for number in sorted(obsolete_numbers)]

    def _location(self, number: int) -> Location:
        return self.folder / f"v{number:010d}"

    def _numbers(self) -> Iterator[int]:
        return (
            int(name[1:]) for name in self.folder.names_backwards("v" + "[0-9]" * 10)
        )

    def _live(self, before: int | None = None) -> Iterator[_Version]:
        """Yield committed versions that have not been superseded, newest first."""
        for number in self._numbers():
            if before is not None and number >= before:
                continue
            if marker := self._location(number).read_note(_COMMIT):
                yield _Version(number, **marker)
                if not (before := marker["since"]):
                    return

    def _worth_folding(self, versions: list[_Version]) -> list[_Version]:
        """Select the versions to compact, or none if fewer than ``compact_every`` qualify.

        Picks the longest run of latest versions whose oldest is no larger than the rest combined.
        """
        running_totals = accumulate(version.rows for version in versions)
        run_lengths = [
            n
            for n, total in enumerate(running_totals, start=1)
            if 2 * versions[n - 1].rows <= total
        ]
        return (
            versions[: run_lengths[-1]]
            if run_lengths and run_lengths[-1] >= self.compact_every
            else []
        )

    def _next_number(self) -> int:
        return next((version.number + 1 for version in self._live()), 0)

    def _scan(self, versions: list[_Version]) -> DataFrame:
        paths = [self._location(version.number).pattern for version in versions]
        return self.spark.read.schema(StructType.fromJson(versions[0].schema)).parquet(
            *paths
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        if not self.key:
            return rows
        window = Window.partitionBy(*self.key).orderBy(F.desc("_version"), "_removed")
        ranked_df = rows.withColumn("_age", F.row_number().over(window))
        return ranked_df.filter("_age = 1").drop("_age")

    @staticmethod
    def _visible(rows: DataFrame) -> DataFrame:
        return rows.filter("NOT _removed").drop("_version", "_removed")

    def _commit(
        self, rows: DataFrame, number: int, start_version: int, notes: CommitMetadata
    ) -> None:
        target = self._location(number)
        observation = Observation()
        if self.order:
            rows = rows.sortWithinPartitions(*map(F.expr, self.order))
        writer = rows.observe(observation, *named_exprs(rows="count(*)")).write.options(
            **_SMALL_PAGE_OPTIONS
        )
        writer.mode("overwrite").parquet(target.path)
        notes = notes.get if isinstance(notes, Observation) else notes
        marker = {
            "since": start_version,
            "schema": rows.schema.jsonValue(),
            "notes": notes or {},
        }
        target.write_note(_COMMIT, marker | observation.get)


def _filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    (key_col,) = keys_df.columns
    keys = Summary.of(keys_df.distinct(), *named_exprs(keys="count(*)"))
    if keys.measures["keys"] > _MAX_FILTER_KEYS:
        return lookup_join(rows, keys, key_col, "semi").select(*rows.columns)
    return rows.filter(F.col(key_col).isin([key for (key,) in keys.rows.collect()]))


def _with_version_columns(
    rows: DataFrame, number: int, removed: str = "false"
) -> DataFrame:
    return rows.selectExpr(
        "*", f"bigint({number}) AS _version", f"{removed} AS _removed"
    )
