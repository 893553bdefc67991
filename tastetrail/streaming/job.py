"""Base classes for streaming jobs, with one folder for checkpoint and tables and two triggers."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tastetrail.session import settings
from tastetrail.storage.versioned import VersionedTable

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that resumes from the checkpoint and tables in its shared ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformation and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or with ``availableNow`` if it is unset.

        ``state_partitions`` defaults to one per core. The partition count cannot be changed after
        the first run.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        num_partitions = state_partitions or self.spark.sparkContext.defaultParallelism
        writer = self.writer(stream_df).trigger(**trigger)
        overrides = {
            **_ROCKSDB_STATE_STORE_CONF,
            "spark.sql.shuffle.partitions": str(num_partitions),
        }
        with settings(stream_df.sparkSession, overrides):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


class UpsertJob(StreamJob):
    """A streaming job that applies each micro-batch to versioned tables.

    Each batch reads the preceding table snapshots and commits with its batch ID as the version.
    Replaying it after a failure is therefore idempotent: no data is lost or double-counted.
    """

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming transformation; aggregations emit only the groups a batch updated."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`changes`."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )

    def table(
        self, name: str, *key_cols: str, order: Sequence[str] = ()
    ) -> VersionedTable:
        """Return the named versioned table in this job's folder."""
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", key_cols, order=order
        )

    def staged(self, batch_df: DataFrame) -> DataFrame:
        """Stage a micro-batch as Parquet so it can be reread and use adaptive query execution."""
        path = f"{self.folder}/staged_batch"
        batch_df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(batch_df.schema).parquet(path)
