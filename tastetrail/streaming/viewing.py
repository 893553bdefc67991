"""Streaming jobs for viewing records and daily log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tastetrail.domain import CATEGORIES, OTHER, Categories
from tastetrail.errors import require_columns
from tastetrail.functions.columns import named_exprs
from tastetrail.functions.viewing import (
    IS_LATE,
    app_category,
    category_sums,
    most_watched,
    tier,
)
from tastetrail.operators.joins import NUM_SALTS
from tastetrail.operators.lines import ZONE_PARTITIONS, parse_lines, with_zone
from tastetrail.operators.viewing import RECORD_COLUMNS, filter_contract_records
from tastetrail.streaming.job import StreamJob, UpsertJob

# A frequent-items sketch is exact as long as it has a counter for every distinct value. This limit
# covers about 2,700 years of dates. Counters consume memory only once they are used.
_COUNTED_DAYS = 1_000_000


class ContentFactStream(UpsertJob):
    """Maintains each contract's totals, most-watched category and engagement level.

    Spark's state store holds each contract's sums and daily record counts, so a day that spans
    multiple batches is counted once. Each batch reads and writes only the contracts it contains.
    """

    def __init__(
        self, spark: SparkSession, folder: str, categories: Categories = CATEGORIES
    ) -> None:
        super().__init__(spark, folder)
        self.categories = categories
        self.fact = self.table("fact", "contract")

    def changes(self, stream: DataFrame) -> DataFrame:
        records = filter_contract_records(
            require_columns(stream, RECORD_COLUMNS, "the viewing log")
        )
        activity_exprs = named_exprs(
            totaldevices=f"approx_top_k(unix_date(log_date), 1, {_COUNTED_DAYS})[0].count",
            activedays="size(collect_set(log_date))",
        )
        totals = records.groupBy("contract").agg(
            *category_sums(self.categories), *activity_exprs
        )
        return totals.drop(OTHER.column).withColumns(
            {
                "most_watched": most_watched(self.categories),
                "engagement_level": tier("activedays"),
            }
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.fact.add(batch, batch_id)

    def result(self) -> DataFrame:
        return self.fact.read()


class CategoryTotalsStream(UpsertJob):
    """Deduplicates records, then totals count, duration and late arrivals per day and category."""

    def __init__(
        self, spark: SparkSession, folder: str, categories: Categories = CATEGORIES
    ) -> None:
        super().__init__(spark, folder)
        self.categories = categories
        self.totals = self.table("totals")

    def changes(self, stream: DataFrame) -> DataFrame:
        """Deduplicate records by ``record_id`` across batches.

        A first pass deduplicates on a salted key (``lane`` is the salt), so that a heavily
        redelivered record does not overload a single task.
        """
        records = stream.select(
            "record_id",
            "log_date",
            app_category(self.categories),
            *named_exprs(total_duration="coalesce(total_duration, 0)", late=IS_LATE),
            *named_exprs(lane=f"spark_partition_id() % {NUM_SALTS}"),
        )
        return records.dropDuplicates(["record_id", "lane"]).dropDuplicates(
            ["record_id"]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        metric_exprs = named_exprs(
            records="1L", total_duration="total_duration", late_records="bigint(late)"
        )
        metrics = batch.select("log_date", "category", *metric_exprs)
        if self.totals.exists(before=batch_id):
            metrics = metrics.unionByName(self.totals.read(before=batch_id))
        sum_exprs = named_exprs(
            **{name: f"sum({name})" for name in metrics.columns[2:]}
        )
        self.totals.replace(
            metrics.groupBy("log_date", "category").agg(*sum_exprs), batch_id
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class DayFileIngest(StreamJob):
    """Appends records from new daily log files, partitioned by date, and quarantines bad lines.

    A single file sink writes both zones, so its commit log makes a file's lines visible atomically
    and exactly once. Use :func:`tastetrail.sources.day_files.read_day_file_stream` as the source.
    """

    _STORED = (
        "zone string, log_date date, file_name string, status string, raw_line string, "
        "contract string, mac string, app_name string, total_duration bigint"
    )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        lines = parse_lines(stream).filter("status NOT IN ('stray_file', 'blank')")
        return (
            with_zone(lines)
            .writeStream.format("parquet")
            .partitionBy(*ZONE_PARTITIONS)
            .option("path", f"{self.folder}/lines")
        )

    def stored_lines(self) -> DataFrame:
        """Read all ingested lines. Filters on ``zone`` or ``log_date`` enable partition pruning."""
        return self.spark.read.schema(self._STORED).parquet(f"{self.folder}/lines")

    def result(self) -> DataFrame:
        agg_exprs = named_exprs(
            records="count_if(zone = 'records')",
            bad_lines="count_if(zone = 'quarantine')",
            contracts="count(DISTINCT contract)",
            total_duration="coalesce(sum(total_duration), 0)",
        )
        return self.stored_lines().groupBy("log_date").agg(*agg_exprs)
