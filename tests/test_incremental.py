"""Tests for incremental merges, daily reruns and backfills of late-arriving records."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tastetrail.operators import viewing
from tastetrail.plans.incremental import (
    ContractTotalsStore,
    ProfileStore,
    overwrite_daily_profiles,
)
from tastetrail.sources.tables import read_table
from tests.support import april_date, row_multiset, rows, table, view


def test_totals_are_independent_of_merge_order_and_batching(spark, data_dir, tmp_path):
    log_df = read_table(spark, data_dir, "content_log")
    store = ContractTotalsStore(spark, str(tmp_path))
    for date_filter in ("day(log_date) % 3 = 2", "day(log_date) % 2 = 0", "true"):
        assert store.merge(log_df.filter(date_filter))
    assert store.merge(log_df) == []
    assert rows(store.read()) == rows(
        viewing.aggregate_contract_totals(viewing.build_daily_profiles(log_df))
    )


def test_failed_merge_preserves_totals_and_can_be_retried(spark, tmp_path):
    day1_df = table(spark, "content_log", [view("A", 1), view("A", 1), view("B", 1)])
    day2_df = table(spark, "content_log", [view("A", 2), view("C", 2)])
    store = ContractTotalsStore(spark, str(tmp_path))
    store.merge(day1_df)
    totals_before = rows(store.read())

    failing_df = day2_df.withColumn(
        "total_duration", F.raise_error("disk lost").cast("bigint")
    )
    with pytest.raises(Exception, match="disk lost"):
        store.merge(failing_df)
    assert rows(store.read()) == totals_before

    restarted_store = ContractTotalsStore(spark, str(tmp_path))
    assert restarted_store.merge(day2_df) == [april_date(2)]
    totals_df = restarted_store.read().select(
        "contract", "phim_truyen", "totaldevices", "activedays"
    )
    assert rows(totals_df) == row_multiset(
        ("A", 3, 2, 2), ("B", 1, 1, 1), ("C", 1, 1, 1)
    )


def test_daily_rerun_overwrites_only_its_partition(spark, tmp_path):
    overwrite_daily_profiles(
        table(spark, "content_log", [view("A", 1), view("A", 2)]), str(tmp_path)
    )
    stored_df = overwrite_daily_profiles(
        table(spark, "content_log", [view("B", 2)]), str(tmp_path)
    )
    assert rows(stored_df.select("contract", "log_date")) == row_multiset(
        ("A", april_date(1)), ("B", april_date(2))
    )


def test_daily_rerun_with_only_null_contracts_clears_partition(spark, tmp_path):
    overwrite_daily_profiles(
        table(spark, "content_log", [view("A", 1), view("A", 2)]), str(tmp_path)
    )
    stored_df = overwrite_daily_profiles(
        table(spark, "content_log", [view(None, 2)]), str(tmp_path)
    )
    assert rows(stored_df.select("contract", "log_date")) == row_multiset(
        ("A", april_date(1))
    )


def test_backfill_rewrites_only_partitions_with_late_data_and_is_idempotent(
    spark, tmp_path
):
    on_time = [view("A", day) for day in range(1, 10)] + [view("B", 9)]
    late = [
        view("A", 9, days_late=12),
        view("A", 20, days_late=1),
        view("N", 20, days_late=3),
    ]
    log_df = table(spark, "content_log", on_time + late)
    store = ProfileStore(str(tmp_path / "profiles"), str(tmp_path / "fact"))
    store.load(table(spark, "content_log", on_time))
    unaffected_partition = tmp_path / "profiles" / "log_date=2022-04-01"
    files_before = set(unaffected_partition.iterdir())

    assert rows(store.backfill(log_df, datetime(2022, 4, 21))) == row_multiset(
        ("A", 2, 9, 10, 1, 2, "Low", "Medium"), ("N", 1, 0, 1, 0, 1, None, "Low")
    )
    store.backfill(log_df, datetime(2022, 4, 21))
    assert set(unaffected_partition.iterdir()) == files_before
    assert rows(spark.read.parquet(store.fact_path)) == rows(
        viewing.build_viewing_fact(log_df)
    )
