"""Tests for pseudonymization and user-level sampling."""

from dataclasses import replace

import pytest

from tastetrail.config import SampleConfig
from tastetrail.errors import ConfigError, InputError
from tastetrail.operators.sampling import pseudonymize
from tastetrail.plans.sharing import run_sample_job
from tests.support import row_multiset, rows, table, write_parquet, write_text


def test_pseudonyms_are_deterministic_and_depend_on_salt(spark):
    users_df = table(spark, "user_id string", [("42",), ("",), (None,)])
    assert rows(pseudonymize(users_df)) == row_multiset(
        ("73475cb40a568e8d",), ("e3b0c44298fc1c14",), (None,)
    )
    assert rows(pseudonymize(users_df)) & rows(
        pseudonymize(users_df, salt="pepper")
    ) == row_multiset((None,))
    assert rows(pseudonymize(table(spark, "user_id int", [(42,)]))) == row_multiset(
        ("73475cb40a568e8d",)
    )


def test_sample_keeps_all_rows_of_sampled_users_and_drops_raw_id(spark, tmp_path):
    user_ids = [str(n) for n in range(40)]
    search_rows = [(user_id, "k") for user_id in [*user_ids, *user_ids, None]]
    write_parquet(
        tmp_path / "in" / "a.parquet", "user_id string, keyword string", search_rows
    )
    write_text(
        tmp_path / "in" / "b.csv",
        "network,user_id\n" + "".join(f"5g,{user_id}\n" for user_id in user_ids),
    )
    config = SampleConfig(str(tmp_path / "in"), str(tmp_path / "sample"), users=5)

    def count_sampled_rows_by_user(config):
        return dict(
            run_sample_job(spark, config).groupBy("anon_user_id").count().collect()
        )

    counts_by_user = count_sampled_rows_by_user(config)
    assert list(counts_by_user.values()) == [3] * 5
    output_columns = set(spark.read.parquet(config.output_path).columns)
    assert output_columns == {
        "anon_user_id",
        "keyword",
        "network",
        "origin",
        "file_format",
    }
    assert count_sampled_rows_by_user(config) == counts_by_user
    assert count_sampled_rows_by_user(replace(config, seed=1)) != counts_by_user
    assert len(count_sampled_rows_by_user(replace(config, users=1000))) == 40


def test_sample_rejects_output_path_inside_input_path(spark, tmp_path):
    with pytest.raises(ConfigError, match="read as input"):
        run_sample_job(spark, SampleConfig(str(tmp_path), str(tmp_path / "sample")))


def test_sample_rejects_input_without_user_id_column(spark, tmp_path):
    write_text(tmp_path / "in" / "b.csv", "keyword\na\n")
    with pytest.raises(InputError, match="user_id"):
        run_sample_job(
            spark, SampleConfig(str(tmp_path / "in"), str(tmp_path / "sample"))
        )
    assert not (tmp_path / "sample").exists()
