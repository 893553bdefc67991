"""Update viewing aggregates incrementally, without rescanning the full log."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetrail.domain import CATEGORIES, VIEWING_RANGE, Categories, DateRange
from tastetrail.functions.columns import named_exprs
from tastetrail.functions.viewing import in_date_range, tier
from tastetrail.operators import viewing
from tastetrail.plans.content import write_content_fact
from tastetrail.storage.parquet import (
    overwrite_partitions,
    read_and_validate,
    validate_output_path,
)
from tastetrail.storage.scratch import materialize
from tastetrail.storage.versioned import VersionedTable
from tastetrail.warehouse.facts import get_content_column_mapping, from_stored_columns


class ContractTotalsStore:
    """Per-contract totals, updated incrementally as complete days of data arrive.

    The merged dates are committed atomically with the totals. A day submitted twice is counted
    once, and an interrupted merge leaves the previous totals intact.
    """

    def __init__(
        self, spark: SparkSession, folder: str, categories: Categories = CATEGORIES
    ) -> None:
        self.table = VersionedTable(spark, folder)
        self.categories = categories

    def merged_days(self) -> set[date]:
        """Return the dates already included in the totals."""
        return set(map(date.fromisoformat, self.table.notes().get("days", [])))

    def merge(self, log: DataFrame) -> list[date]:
        """Merge the log's unprocessed dates into the totals and return those dates."""
        merged_dates = self.merged_days()
        incoming_dates = _collect_distinct_dates(log)
        new_dates = sorted(incoming_dates - merged_dates)
        if new_dates or not self.table.exists():
            dfs = [
                viewing.build_daily_profiles(
                    _filter_by_dates(log, new_dates), self.categories
                )
            ]
            if merged_dates:
                dfs.append(self.table.read())
            totals = viewing.aggregate_contract_totals(*dfs, categories=self.categories)
            self.table.replace(
                totals, notes={"days": sorted(map(str, merged_dates | incoming_dates))}
            )
        return new_dates

    def read(self) -> DataFrame:
        """Read the latest committed totals."""
        return self.table.read()


@dataclass(frozen=True)
class ProfileStore:
    """Daily profiles partitioned by date, and the viewing fact rolled up from them."""

    profiles_path: str
    fact_path: str
    days: DateRange = VIEWING_RANGE
    categories: Categories = CATEGORIES

    def load(self, log: DataFrame) -> DataFrame:
        """Overwrite only the profile partitions for the log's dates, then rebuild the fact."""
        validate_output_path(log.sparkSession, self.fact_path, self.profiles_path)
        profiles = overwrite_daily_profiles(log, self.profiles_path, self.categories)
        fact = viewing.build_fact_from_profiles(
            profiles.filter(in_date_range(self.days)), self.categories
        )
        return write_content_fact(fact, self.fact_path, self.categories)

    def backfill(self, log: DataFrame, received_from: datetime) -> DataFrame:
        """Recompute days with late-arriving records and report changes per affected contract.

        Each day is recomputed from all its records, so the backfill is idempotent.
        """
        late_arrivals = viewing.filter_contract_records(log, self.days).filter(
            f"received_at >= TIMESTAMP_NTZ '{received_from}'"
        )
        late_arrivals = materialize(
            late_arrivals.groupBy("contract", "log_date").count()
        )
        column_mapping = get_content_column_mapping(self.categories)
        fact = from_stored_columns(
            read_and_validate(log.sparkSession, [self.fact_path]), column_mapping
        )
        # Materialize the previous metrics before the fact is overwritten.
        affected_contracts = materialize(
            late_arrivals.groupBy("contract")
            .agg(*named_exprs(late_records="sum(count)"))
            .join(_select_snapshot_metrics(fact, "before"), "contract", "left")
            .fillna(0)
        )
        if late_dates := _collect_distinct_dates(late_arrivals):
            fact = self.load(_filter_by_dates(log, sorted(late_dates)))
        metric_columns = [
            f"{metric}_{suffix}"
            for metric in ("activedays", "totaldevices", "level")
            for suffix in ("before", "after")
        ]
        return affected_contracts.join(
            _select_snapshot_metrics(fact, "after"), "contract"
        ).select("contract", "late_records", *metric_columns)


def overwrite_daily_profiles(
    log: DataFrame, path: str, categories: Categories = CATEGORIES
) -> DataFrame:
    """Overwrite the profile partitions for the log's dates and return all stored profiles.

    If a date in the log produces no profiles, its partition is cleared.
    """
    profiles = viewing.build_daily_profiles(log, categories)
    return overwrite_partitions(
        profiles, path, ["log_date"], offered=log.select("log_date")
    )


def _collect_distinct_dates(df: DataFrame) -> set[date]:
    """Collect the distinct log dates; one value per day is small enough for the driver."""
    return {log_date for (log_date,) in df.select("log_date").distinct().collect()}


def _filter_by_dates(log: DataFrame, dates: list[date]) -> DataFrame:
    return log.filter(F.col("log_date").isin(dates))


def _select_snapshot_metrics(fact: DataFrame, suffix: str) -> DataFrame:
    metrics = fact.select("contract", "activedays", "totaldevices", tier("activedays"))
    return metrics.toDF(
        "contract", f"activedays_{suffix}", f"totaldevices_{suffix}", f"level_{suffix}"
    )
