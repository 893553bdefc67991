"""End-to-end pipeline tests driven by a single configuration file."""

from dataclasses import replace

import pytest

from tastetrail.cli import main
from tastetrail.config import load_config
from tastetrail.errors import ConfigError, InputError
from tastetrail.plans.refresh import run_full_refresh
from tastetrail.plans.search import reclassify, run_search_job
from tastetrail.plans.sharing import run_sample_job
from tastetrail.warehouse.catalog import Warehouse
from tests.support import (
    ScriptedModel,
    row_multiset,
    get_file_mtimes,
    make_log_line,
    rows,
    write_parquet,
    write_text,
)

GENRES = {"a": "Action", "b": "Horror"}
EXPECTED_REPORTS = row_multiset(
    ("engagement", "Low", 1, None),
    ("stability", "Changed", 1, 50.0),
    ("stability", "Unchanged", 1, 50.0),
    ("transitions", "Action → Horror", 1, None),
)
CONFIG_TEMPLATE = """
[content_interactions]
base_path = "{root}/viewing"
output_path = "{root}/out/content"
start_date = 2022-04-01
end_date = 2022-04-02

[search]
base_path = "{root}/searches"
output_path = "{root}/out/search"
batch_size = 1

[model]
labels_path = "{root}/labels.parquet"

[warehouse]
path = "{root}/out/warehouse"
database = "{root.name}"

[sample]
base_path = "{root}/searches"
output_path = "{root}/out/sample"

[spark]
log_level = "OFF"
"""


@pytest.fixture
def config_file(spark, tmp_path):
    write_text(tmp_path / "viewing" / "20220401.json", make_log_line("A"))
    for folder, keywords in (("20220601", "aa"), ("20220701", "ab")):
        path = tmp_path / "searches" / folder / "part.parquet"
        write_parquet(
            path, "user_id string, keyword string", zip("12", keywords, strict=True)
        )
    write_parquet(tmp_path / "labels.parquet", "keyword_labels", GENRES.items())
    write_text(tmp_path / "config.toml", CONFIG_TEMPLATE.format(root=tmp_path))
    return str(tmp_path / "config.toml")


def test_rerun_is_noop_until_new_file_arrives(spark, config_file, tmp_path):
    config = load_config(config_file)
    stub = ScriptedModel(tmp_path, GENRES)
    assert rows(run_full_refresh(spark, config, stub.model())) == EXPECTED_REPORTS
    catalog_tables = spark.catalog.listTables(tmp_path.name)
    published_names = {entry.name for entry in catalog_tables if not entry.isTemporary}
    assert len(published_names) == 2 + 10 + 2 + 3
    assert published_names == {
        entry.name for entry in catalog_tables if entry.isTemporary
    }
    mtimes_before = get_file_mtimes(tmp_path / "out")

    spark.sql(f"DROP DATABASE {tmp_path.name} CASCADE")
    assert rows(run_full_refresh(spark, config, stub.model())) == EXPECTED_REPORTS
    assert get_file_mtimes(tmp_path / "out") == mtimes_before

    write_text(tmp_path / "viewing" / "20220402.json", make_log_line("B"))
    assert ("engagement", "Low", 2, None) in rows(
        run_full_refresh(spark, config, stub.model())
    )
    assert get_file_mtimes(tmp_path / "out" / "search").items() <= mtimes_before.items()
    assert stub.new_calls() == [["a"], ["b"]]


def test_interrupted_run_resumes_after_completed_stages(
    spark, config_file, tmp_path, monkeypatch
):
    def raise_interrupted(warehouse):
        raise InterruptedError

    config = load_config(config_file)
    stub = ScriptedModel(tmp_path, GENRES)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "build_search_dimensions", raise_interrupted)
        run_full_refresh(spark, config, stub.model())
    mtimes_before = get_file_mtimes(tmp_path / "out")

    assert rows(run_full_refresh(spark, config, stub.model())) == EXPECTED_REPORTS
    assert mtimes_before.items() < get_file_mtimes(tmp_path / "out").items()
    assert stub.new_calls() == [["a"], ["b"]]


@pytest.mark.parametrize("failing", ["b", "ab"])
def test_failed_model_calls_are_retried_on_next_run(
    spark, config_file, tmp_path, failing
):
    config = load_config(config_file)
    stub = ScriptedModel(tmp_path, GENRES)
    assert (
        rows(run_full_refresh(spark, config, stub.model(fail_on=failing)))
        != EXPECTED_REPORTS
    )
    stub.new_calls()
    assert rows(run_full_refresh(spark, config, stub.model())) == EXPECTED_REPORTS
    assert stub.new_calls() == [[keyword] for keyword in failing]


def test_responses_are_cached_per_model_version(spark, config_file, tmp_path):
    config = load_config(config_file)
    stub = ScriptedModel(tmp_path, GENRES)
    run_full_refresh(spark, config, stub.model(version="1"))
    stub.new_calls()
    stub.genres = {"a": "Horror"}
    reports = rows(run_full_refresh(spark, config, stub.model(version="2")))
    assert reports == row_multiset(
        ("engagement", "Low", 1, None), ("stability", "Unchanged", 1, 100.0)
    )
    assert stub.new_calls() == [["a"], ["b"]]
    assert (
        rows(run_full_refresh(spark, config, stub.model(version="1")))
        == EXPECTED_REPORTS
    )
    assert stub.new_calls() == []


def test_new_instruction_does_not_fall_back_to_stale_responses(
    spark, config_file, tmp_path
):
    config = load_config(config_file).search
    stub = ScriptedModel(tmp_path, GENRES)

    def run_reclassify(**model_options):
        changes_df = reclassify(spark, config, stub.model(**model_options))
        return dict(changes_df.select("user_id", "outcome").collect()), stub.new_calls()

    assert run_reclassify() == ({"1": "added", "2": "added"}, [["a"], ["b"]])
    prompt_options = {"instruction": "Be [brief]."}
    assert run_reclassify(fail_on="b", **prompt_options) == (
        {"1": "same", "2": "dropped"},
        [["a"], ["b"]],
    )
    stub.genres = {"b": "Action"}
    assert run_reclassify(**prompt_options) == ({"1": "same", "2": "added"}, [["b"]])
    assert run_reclassify() == ({"1": "same", "2": "relabelled"}, [])
    mtimes_before = get_file_mtimes(tmp_path / "out" / "search")
    assert run_reclassify(version="down", fail_on="ab")[0] == {
        "1": "dropped",
        "2": "dropped",
    }
    assert get_file_mtimes(tmp_path / "out" / "search") == mtimes_before


def test_refresh_rejects_stale_fact_when_new_data_has_no_genres(
    spark, config_file, tmp_path
):
    config = load_config(config_file)
    model = ScriptedModel(tmp_path, GENRES).model()
    run_full_refresh(spark, config, model)
    for folder in ("20220602", "20220702"):
        path = tmp_path / "searches" / folder / "part.parquet"
        write_parquet(
            path, "user_id string, keyword string", [("1", "tv"), ("2", "tv")] * 2
        )
    with pytest.raises(InputError, match="out of date"):
        run_full_refresh(spark, config, model)


def test_erased_users_are_not_reingested_from_source_files(
    spark, config_file, tmp_path
):
    config = load_config(config_file)
    model = ScriptedModel(tmp_path, GENRES).model()
    erasure_options = {"erasure_requests_path": str(tmp_path / "requests")}
    config = replace(config, search=replace(config.search, **erasure_options))
    with pytest.raises(InputError, match="no Parquet data at .*requests"):
        run_full_refresh(spark, config, model)

    write_parquet(
        tmp_path / "requests" / "a.parquet", "user_id string", [("02",), (None,)]
    )
    assert rows(run_full_refresh(spark, config, model)) == EXPECTED_REPORTS
    write_parquet(
        tmp_path / "requests" / "b.parquet", "user_id string", [("2",), ("2",)]
    )
    run_full_refresh(spark, config, model)
    assert rows(spark.table(f"{tmp_path.name}.dim_user")) == row_multiset(("1",))
    assert rows(spark.table(f"{tmp_path.name}.dim_keyword")) == row_multiset(("a",))
    sample_df = run_sample_job(spark, replace(config.sample, **erasure_options))
    assert rows(sample_df.select("keyword")) == row_multiset(("a",), ("a",))


def test_jobs_reject_erasure_requests_inside_output_path(spark, config_file, tmp_path):
    def with_requests_in_output(job_config):
        return replace(
            job_config, erasure_requests_path=f"{job_config.output_path}/requests"
        )

    config = load_config(config_file)
    model = ScriptedModel(tmp_path, GENRES).model()
    with pytest.raises(ConfigError, match="would overwrite"):
        run_search_job(spark, with_requests_in_output(config.search), model)
    with pytest.raises(ConfigError, match="would overwrite"):
        run_sample_job(spark, with_requests_in_output(config.sample))


def test_refresh_fails_fast_on_missing_config(spark, config_file, tmp_path):
    config = replace(load_config(config_file), warehouse=None)
    with pytest.raises(ConfigError, match="warehouse"):
        run_full_refresh(spark, config, ScriptedModel(tmp_path, GENRES).model())
    assert not (tmp_path / "out").exists()


def test_cli_runs_individual_stages(spark, config_file, tmp_path, capsys):
    def run_cli(*command):
        assert main([*command, "--config", config_file]) == 0
        return capsys.readouterr().out

    assert main(["warehouse", "--config", config_file]) == 1
    assert "no Parquet data" in capsys.readouterr().err
    assert "Phim Truyện" in run_cli("content")
    assert "Action-Horror" in run_cli("search")
    assert "Action → Horror" in run_cli("warehouse")
    assert "Action → Horror" in run_cli("refresh")
    assert "|42 " in run_cli(
        "sql", 'SELECT 41 + "Phim Truyện" FROM analytics_content_behavior'
    )
    assert "2022-04-01" in run_cli("watch", str(tmp_path / "records"))
    assert "anon_user_id" in run_cli("sample")
    assert "Horror" in run_cli("classify", str(tmp_path / "vocabulary"))
    assert "same" in run_cli("reclassify")
    assert "202207" in run_cli(
        "archive", str(tmp_path / "searches"), str(tmp_path / "archive")
    )
    write_parquet(tmp_path / "requests.parquet", "user_id string", [("2",)])
    run_cli(
        "erase", str(tmp_path / "out" / "warehouse"), str(tmp_path / "requests.parquet")
    )
    assert rows(spark.table(f"{tmp_path.name}.dim_user")) == row_multiset(("1",))


def test_cli_lists_and_runs_predefined_queries(
    spark, config_file, data_dir, tmp_path, capsys
):
    assert main(["list"]) == 0
    assert "engagement_distribution" in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    command = ["query", "engagement_distribution", data_dir, "--output", output_path]
    assert main([*command, "--config", config_file]) == 0
    assert spark.read.parquet(output_path).columns == ["engagement_level", "contracts"]
