"""Tests for erasing user data from every table that contains it."""

import pyarrow.parquet as pq
import pytest

from tastetrail.operators.search import with_period, get_top_keyword_pairs, search_fact
from tastetrail.plans.erasure import (
    SEARCH_LOG_TABLE,
    PSEUDONYMIZED_LOG_TABLE,
    SearchStore,
)
from tastetrail.storage import erasing
from tastetrail.storage.parquet import overwrite_partitions
from tests.support import row_multiset, get_file_mtimes, rows, search, table

RETAINED_SEARCHES = [
    search("07", "a", "20220601"),
    search("07", "a", "20220701"),
    search(None, "a", "007"),
]
ERASED_SEARCHES = [
    search("7", "secret", folder) for folder in ("20220601", "20220702", "20220702", "")
]


@pytest.fixture
def store(spark, tmp_path):
    log_df = table(spark, "search_log", RETAINED_SEARCHES + ERASED_SEARCHES)
    labels_df = table(spark, "keyword_labels", [("a", "Action"), ("secret", "Horror")])
    search_store = SearchStore(spark, str(tmp_path), salt="made up")
    search_store.load(
        log_df, search_fact(get_top_keyword_pairs(with_period(log_df)), labels_df)
    )
    return search_store


@pytest.fixture
def requests(spark):
    return table(spark, "user_id string", [("7",), ("7",), ("unknown",), (None,)])


def assert_only_retained_users_remain(store, store_dir):
    for name in (SEARCH_LOG_TABLE, PSEUDONYMIZED_LOG_TABLE):
        stored_df = store.tables[name].read().select("folder", "keyword")
        assert rows(stored_df) == row_multiset(
            *((row[1], "a") for row in RETAINED_SEARCHES)
        )
    for path in store_dir.rglob("*.parquet"):
        for row in pq.ParquetFile(path).read().to_pylist():
            assert not set(row.values()) & {"7", "secret", "Horror"}


def test_erasure_rewrites_only_affected_partitions_and_is_idempotent(
    store, requests, tmp_path
):
    unaffected_mtimes = get_file_mtimes(tmp_path / SEARCH_LOG_TABLE / "folder=20220701")
    partition_counts = [
        ("20220601", 2, 1),
        ("20220701", 1, 1),
        ("20220702", 2, 0),
        ("007", 1, 1),
    ]
    affected_star_tables = [
        "fact_search_behavior",
        "dim_user",
        "dim_keyword",
        "dim_category",
    ]
    assert rows(store.erase(requests)) == row_multiset(
        *(
            (name, *counts)
            for name in (SEARCH_LOG_TABLE, PSEUDONYMIZED_LOG_TABLE)
            for counts in [*partition_counts, ("", 1, 0)]
        ),
        *((name, "ALL", 2, 1) for name in affected_star_tables),
        ("dim_trend_type", "ALL", 1, 1),
        ("dim_period", "ALL", 2, 2),
    )
    assert_only_retained_users_remain(store, tmp_path)
    assert (
        get_file_mtimes(tmp_path / SEARCH_LOG_TABLE / "folder=20220701")
        == unaffected_mtimes
    )

    mtimes_after_erasure = get_file_mtimes(tmp_path)
    assert store.erase(requests).filter("rows_before <> rows_after").count() == 0
    assert get_file_mtimes(tmp_path) == mtimes_after_erasure


def test_erasure_matches_user_id_stored_as_double(spark, store, tmp_path):
    store.erase(table(spark, "user_id double", [(7.0,), (None,)]))
    assert_only_retained_users_remain(store, tmp_path)


def test_interrupted_partition_overwrite_recovers_retained_rows(
    store, requests, tmp_path, monkeypatch
):
    def truncate_and_interrupt(retained_df, *args):
        overwrite_partitions(retained_df.limit(0), *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(erasing, "overwrite_partitions", truncate_and_interrupt)
        store.erase(requests)
    assert (
        store.tables[SEARCH_LOG_TABLE].read().filter("folder = '20220601'").count() == 0
    )

    store.erase(requests)
    assert_only_retained_users_remain(store, tmp_path)
