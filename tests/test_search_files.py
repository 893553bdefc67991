"""Tests for discovering and reading search log files."""

import csv
import io
import random
from decimal import Decimal

import pytest

from tastetrail.domain import Month
from tastetrail.errors import InputError
from tastetrail.sources.replay import restore_exports
from tastetrail.sources.search_files import read_months
from tastetrail.storage.parquet import read_and_validate
from tests.support import row_multiset, rows, table, write_parquet, write_text

SEARCH_SCHEMA = "user_id string, keyword string"
JUNE, JULY = Month("202206"), Month("202207")


def test_reads_only_paths_with_requested_month_prefix(spark, tmp_path):
    write_parquet(tmp_path / "20220601" / "a.parquet", SEARCH_SCHEMA, [("1", "a")])
    write_parquet(tmp_path / "202206 re+try" / "a.parquet", SEARCH_SCHEMA, [("2", "b")])
    write_parquet(tmp_path / "20220731.parquet", SEARCH_SCHEMA, [("3", "c")])
    for ignored_folder in ("backup_202206", "20220501"):
        write_text(
            tmp_path / ignored_folder / "a.parquet",
            "not Parquet, so reading it would fail",
        )

    assert rows(read_months(spark, str(tmp_path), JUNE, JULY)) == row_multiset(
        ("1", "a", "20220601", "202206"),
        ("2", "b", "202206 re+try", "202206"),
        ("3", "c", "20220731.parquet", "202207"),
    )


def test_missing_months_paths_or_columns_raise_input_error(spark, tmp_path):
    write_parquet(tmp_path / "20220601" / "a.parquet", "platform string", [("web",)])
    with pytest.raises(InputError, match="user_id, keyword"):
        read_months(spark, str(tmp_path), JUNE)
    with pytest.raises(InputError, match="no search folder for 202207"):
        read_months(spark, str(tmp_path), JULY)
    with pytest.raises(InputError, match="no Parquet paths"):
        read_and_validate(spark, [])


@pytest.mark.parametrize("folder", ["20220601", "20220615", "20220630"])
@pytest.mark.parametrize(
    ("kept", "missing"), [("user_id", "keyword"), ("keyword", "user_id")]
)
def test_missing_column_error_identifies_invalid_file(
    spark, tmp_path, folder, kept, missing
):
    for valid_folder in ("20220602", "20220615"):
        write_parquet(
            tmp_path / valid_folder / "a.parquet", SEARCH_SCHEMA, [("1", "k")]
        )
    write_parquet(tmp_path / folder / "b.parquet", f"{kept} string", [("1",)])
    with pytest.raises(
        InputError, match=f"{folder}/b.parquet lacks required columns: {missing}$"
    ):
        read_months(spark, str(tmp_path), JUNE)


def test_null_and_extreme_values_are_not_treated_as_missing_columns(spark, tmp_path):
    schema = "user_id bigint, keyword string"
    write_parquet(tmp_path / "20220601" / "a.parquet", schema, [(None, None)])
    write_parquet(tmp_path / "20220602" / "a.parquet", schema, [(-128, "\U0010ffff")])
    assert read_months(spark, str(tmp_path), JUNE).count() == 2


@pytest.mark.parametrize(
    ("folder", "kind", "user"),
    [
        ("20220601", "bigint", 70000000),
        ("20220602", "double", 7e7),
        ("20220701", "double", 7e7),
        ("20220701", "decimal(10,2)", Decimal(70000000)),
    ],
)
def test_user_id_is_stable_under_schema_drift(spark, tmp_path, folder, kind, user):
    write_parquet(
        tmp_path / "20220601" / "a.parquet", SEARCH_SCHEMA, [("070000000", "a")]
    )
    write_parquet(
        tmp_path / "20220601" / "_hidden.parquet", SEARCH_SCHEMA, [("1", "hidden")]
    )
    write_parquet(tmp_path / "20220630.parquet", SEARCH_SCHEMA, [("70000000", "b")])
    write_parquet(
        tmp_path / "20220731" / "a.parquet", f"user_id {kind}, keyword string", []
    )
    numeric_id_rows = [(user, "c"), (None, "d")]
    write_parquet(
        tmp_path / folder / "b.parquet",
        f"user_id {kind}, keyword string",
        numeric_id_rows,
    )
    write_text(
        tmp_path / "20220501" / "a.parquet", "not Parquet, so reading it would fail"
    )

    searches_df = read_months(spark, str(tmp_path), JUNE, JULY)
    assert rows(
        searches_df.select("user_id", "keyword", "folder", "period")
    ) == row_multiset(
        ("070000000", "a", "20220601", "202206"),
        ("70000000", "b", "20220630.parquet", "202206"),
        ("70000000", "c", folder, folder[:6]),
        (None, "d", folder, folder[:6]),
    )


def test_missing_column_error_identifies_invalid_file_under_schema_drift(
    spark, tmp_path
):
    write_parquet(tmp_path / "20220601" / "a.parquet", SEARCH_SCHEMA, [("1", "k")])
    write_parquet(tmp_path / "20220602" / "b.parquet", "user_id bigint", [(1,)])
    with pytest.raises(
        InputError, match="20220602/b.parquet lacks required columns: keyword$"
    ):
        read_months(spark, str(tmp_path), JUNE)


def test_restore_exports_prevents_path_traversal(spark, tmp_path):
    paths = ["../out.csv", "/root.csv", "a/../../b.csv", "a//b.csv", "plain/name_1.csv"]
    output_dir = tmp_path / "tree"
    restore_exports(
        table(spark, "search_exports", [(path, path) for path in paths]),
        str(output_dir),
    )

    restored_files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert all(output_dir in path.parents for path in restored_files)
    assert sorted(path.read_text() for path in restored_files) == sorted(paths)
    assert (output_dir / "plain" / "name_1.csv").exists()
