"""Crash-safe hard deletes from stored tables.

Overwriting a partition deletes its files first, so a crash at that point would lose the rows that
should be retained. Those rows are therefore committed to a write-ahead journal, which is cleared
after the overwrite. On recovery, a complete journal is replayed. It never contains erased rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.operators.joins import Summary, lookup_join
from tastetrail.session import settings
from tastetrail.storage.location import Location
from tastetrail.storage.parquet import overwrite, overwrite_partitions, read_if_present

_PENDING_ERASURE_MARKER = "_TO_APPLY"
_NO_PARTITION_TYPE_INFERENCE_CONF = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
}


@dataclass(frozen=True)
class ErasableTable:
    """A Parquet table that is either unpartitioned or partitioned by one non-null string column."""

    location: Location
    id_column: str
    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame | None:
        """Read the table, or return ``None`` if it has no data files."""
        with settings(self.location.spark, _NO_PARTITION_TYPE_INFERENCE_CONF):
            df = read_if_present(self.location.spark, [self.location.pattern])
        # Spark reads an empty-string partition value as null.
        return None if df is None else df.fillna("", list(self.partition_by))

    def erase(self, ids: DataFrame) -> None:
        """Delete rows matching the single-column ``ids``, rewriting only affected partitions."""
        self.finish_interrupted()
        if (existing_df := self.read()) is None:
            return
        ids_to_erase = Summary.of(
            ids.toDF("id").distinct().withColumn("erased", F.lit(True))
        )
        partition_col = F.concat(F.lit(""), *self.partition_by).alias("part")
        keyed_df = existing_df.select(
            F.struct("*").alias("row"), partition_col, F.col(self.id_column).alias("id")
        )
        flagged_df = lookup_join(keyed_df, ids_to_erase, "id", "left")
        # Safe to collect: there is at most one value per partition folder.
        affected_partitions = [
            value
            for (value,) in flagged_df.filter("erased")
            .select("part")
            .distinct()
            .collect()
        ]
        if not affected_partitions:
            return
        # Erased rows become null entries so the journal also records fully erased partitions.
        journal_df = flagged_df.filter(
            F.col("part").isin(affected_partitions)
        ).selectExpr("part", "if(erased, NULL, row) AS row")
        self._journal.write_note(
            _PENDING_ERASURE_MARKER,
            {"entries": overwrite(journal_df, self._journal.path).count()},
        )
        self.finish_interrupted()

    def finish_interrupted(self) -> None:
        """Apply and clear the committed erasure journal, if there is one."""
        marker = self._journal.read_note(_PENDING_ERASURE_MARKER)
        journal_df = marker and read_if_present(
            self.location.spark, [self._journal.pattern]
        )
        if journal_df is None:
            return
        # Missing entries mean the journal was already applied and its cleanup was interrupted.
        if journal_df.count() == marker["entries"]:
            retained_df = journal_df.filter("row IS NOT NULL").select("row.*")
            if self.partition_by:
                partitions_df = journal_df.select("part").toDF(*self.partition_by)
                overwrite_partitions(
                    retained_df, self.location.path, self.partition_by, partitions_df
                )
            else:
                overwrite(retained_df, self.location.path)
        overwrite(self.location.spark.range(0), self._journal.path)

    @property
    def _journal(self) -> Location:
        return Location(
            self.location.spark, f"{self.location.path.rstrip('/')}_erasure_journal"
        )
