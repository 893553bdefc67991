"""Tests for consolidating search log files with inconsistent column types."""

import pytest

from tastetrail.errors import ConfigError, InputError
from tastetrail.plans.archive import run_archive_job
from tests.support import row_multiset, rows, write_parquet, write_text

LONG_ID = 123456789012345


def deliver(path, id_type, *user_ids):
    schema = f"keyword string, user_id {id_type}, search_id int"
    write_parquet(path, schema, [("k", user_id, 1) for user_id in user_ids])


def test_deduplicates_searches_into_earliest_month_partition(spark, tmp_path):
    input_dir = tmp_path / "in"
    deliver(
        input_dir / "20220701" / "a.parquet", "string", str(LONG_ID), "007", None, None
    )
    deliver(
        input_dir / "20220605" / "_old" / "a.parquet", "double", float(LONG_ID), 7.5
    )
    deliver(input_dir / "2022" / "_a.parquet", "bigint", LONG_ID, 2**62 + 1)
    write_text(input_dir / "ignored.csv", "user_id,keyword\n1,k\n")

    archive_df = run_archive_job(spark, str(input_dir), str(tmp_path / "out"))
    assert dict(archive_df.dtypes)["search_id"] == "bigint"
    assert rows(
        archive_df.drop("search_id", "keyword", "searched_at", "platform")
    ) == row_multiset(
        (str(LONG_ID), 3, "2022", "bigint", "202206"),
        (str(2**62 + 1), 1, "2022", "bigint", None),
        ("7.5", 1, "20220605", "double", "202206"),
        ("007", 1, "20220701", "string", "202207"),
        (None, 2, "20220701", "string", "202207"),
    )

    deliver(tmp_path / "other" / "20220801" / "a.parquet", "double", 8.0)
    archive_df = run_archive_job(spark, str(tmp_path / "other"), str(tmp_path / "out"))
    assert rows(archive_df.select("user_id", "period")) == row_multiset(("8", "202208"))
    assert [path.name for path in (tmp_path / "out").glob("period=*")] == [
        "period=202208"
    ]


def test_rejects_invalid_input_before_writing_output(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_text(input_dir / "a.csv", "user_id,keyword\n1,k\n")
    with pytest.raises(InputError, match="no Parquet file"):
        run_archive_job(spark, str(input_dir), str(output_dir))
    deliver(input_dir / "1" / "a.parquet", "string", "1")
    write_parquet(input_dir / "2" / "_b.parquet", "platform string", [])
    with pytest.raises(
        InputError, match="2/_b.parquet lacks required columns: user_id, keyword"
    ):
        run_archive_job(spark, str(input_dir), str(output_dir))
    with pytest.raises(ConfigError, match="read as input"):
        run_archive_job(spark, str(input_dir), str(input_dir / "archive"))
    assert not output_dir.exists()
