"""Tests for versioned tables, partition overwrites and scratch storage."""

from types import SimpleNamespace

import pytest

from tastetrail.errors import ConfigError, InputError
from tastetrail.storage.parquet import overwrite_partitions
from tastetrail.storage.scratch import _get_scratch_root
from tastetrail.storage.versioned import VersionedTable
from tests.support import (
    row_multiset,
    get_file_mtimes,
    row_traffic,
    rows,
    table,
    write_parquet,
)

SCHEMA = "key string, value int"


@pytest.mark.parametrize("compact_every", [2, 16])
def test_upserts_and_deletes_are_applied_in_order(spark, tmp_path, compact_every):
    versioned_table = VersionedTable(spark, str(tmp_path), ["key"], compact_every)
    batches = [
        [("a", 1), ("b", 1), (None, 1)],
        [("a", 2), ("b", None), ("c", 2)],
        [(None, 3), ("c", None), ("c", 3)],
        [("d", 4)],
    ]
    for batch in batches:
        versioned_table.add(table(spark, SCHEMA, batch), removed="value IS NULL")

    assert rows(versioned_table.read()) == row_multiset(
        ("a", 2), ("c", 3), (None, 3), ("d", 4)
    )
    assert rows(versioned_table.read(before=2)) == row_multiset(
        ("a", 2), ("c", 2), (None, 1)
    )
    assert rows(versioned_table.written_at(2)) == row_multiset((None, 3), ("c", 3))
    assert len(versioned_table.superseded()) == (2 if compact_every == 2 else 0)


def test_small_deltas_are_compacted_without_rewriting_large_base(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), ["key"], compact_every=2)
    base_rows = [(str(n), 0) for n in range(300)]
    for batch in (base_rows, [("0", None)], [("1", 1)], [("1", 2)]):
        versioned_table.add(table(spark, SCHEMA, batch), removed="value IS NULL")

    assert [path[-1] for path in versioned_table.superseded()] == ["1", "2"]
    assert spark.read.parquet(str(tmp_path / "v0000000003")).count() == 2
    assert rows(versioned_table.read()) == row_multiset(("1", 2), *base_rows[2:])
    for lookup_rows in (base_rows[:3], base_rows[:250]):
        keys_df = table(spark, SCHEMA, lookup_rows).select("key")
        assert rows(versioned_table.read(of=keys_df)) == row_multiset(
            ("1", 2), *lookup_rows[2:]
        )


def test_writing_same_version_is_idempotent(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    for version in (0, 1, 1):
        versioned_table.add(table(spark, SCHEMA, [("a", version)]), version)
    assert rows(versioned_table.read()) == row_multiset(("a", 0), ("a", 1))


def test_uncommitted_write_is_ignored_and_overwritten(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(InputError, match="nothing is stored"):
        versioned_table.read()
    versioned_table.replace(table(spark, SCHEMA, [("old", 1)]), notes={"step": 1})
    write_parquet(tmp_path / "v0000000001" / "part.parquet", SCHEMA, [("half", 2)])
    assert (rows(versioned_table.read()), versioned_table.notes()) == (
        row_multiset(("old", 1)),
        {"step": 1},
    )

    versioned_table.replace(table(spark, SCHEMA, [("new", 3)]))
    assert rows(versioned_table.read()) == row_multiset(("new", 3))


def test_overwrite_peak_memory_does_not_grow_with_existing_partition_size(
    spark, tmp_path
):
    def measure_overwrite_peak_memory(row_count):
        path = str(tmp_path / f"table_{row_count}")
        existing_df = spark.range(row_count, numPartitions=1).selectExpr(
            "'a' AS key", "0 AS value"
        )
        existing_df.write.parquet(path, partitionBy="key")
        new_df = table(spark, SCHEMA, [("a", 1)])
        with row_traffic(spark, tmp_path / f"events_{row_count}") as metrics:
            result_df = overwrite_partitions(
                new_df, path, ["key"], new_df.select("key")
            )
        assert rows(result_df) == row_multiset(("a", 1))
        return metrics["most_memory"]

    assert (
        0
        < measure_overwrite_peak_memory(1_000_000)
        <= measure_overwrite_peak_memory(1_000)
    )


def test_overwrite_clears_target_partitions_without_new_rows(spark, tmp_path):
    keys = ["replaced", "kept", "emptied", "50% a/b", None]
    existing_df = table(
        spark, SCHEMA, [(key, value) for key in keys for value in (1, 2)]
    )
    existing_df.write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path), "append", "key"
    )
    mtimes_before = get_file_mtimes(tmp_path / "key=kept")

    target_partitions_df = table(
        spark, "key string", [(key,) for key in keys if key != "kept"]
    )
    new_df = table(spark, SCHEMA, [("replaced", 3)])
    result_df = overwrite_partitions(
        new_df, str(tmp_path), ["key"], target_partitions_df
    )
    assert rows(result_df) == row_multiset(("replaced", 3), ("kept", 1), ("kept", 2))
    assert get_file_mtimes(tmp_path / "key=kept") == mtimes_before


def make_fake_cluster_session(**conf):
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    checkpoint_conf = {"spark.checkpoint.dir": "hdfs:///checkpoints"}
    assert (
        _get_scratch_root(make_fake_cluster_session(**checkpoint_conf))
        == "hdfs:///checkpoints"
    )
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        _get_scratch_root(make_fake_cluster_session())
