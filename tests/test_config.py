"""Tests for loading and validating configuration files."""

from pathlib import Path

import pytest

from tastetrail.config import load_config, parse_config
from tastetrail.domain import CATEGORIES, SEARCH_MONTHS, VIEWING_RANGE, Category
from tastetrail.errors import ConfigError
from tests.support import write_text

PATHS = {"base_path": "in", "output_path": "out"}
CONTENT_CONFIG = {**PATHS, "start_date": "20220401", "end_date": "20220420"}


def test_example_config_matches_defaults():
    config = load_config(str(Path(__file__).parents[1] / "config.example.toml"))
    assert config.content_interactions.days == VIEWING_RANGE
    assert config.content_interactions.categories == CATEGORIES
    assert config.search.months == SEARCH_MONTHS


def test_loads_yaml_config(tmp_path):
    pytest.importorskip("yaml")
    write_text(
        tmp_path / "config.yaml", "search:\n  base_path: in\n  output_path: out/\n"
    )
    assert (
        load_config(str(tmp_path / "config.yaml")).search.call_log_path == "out_calls"
    )


def test_categories_can_be_reordered_and_added():
    categories = ["Thể Thao", {"label": "Đài Radio", "apps": ["RADIO"]}]
    config = parse_config(
        {"content_interactions": {**CONTENT_CONFIG, "categories": categories}}
    )
    assert config.content_interactions.categories == (
        CATEGORIES[3],
        Category("Đài Radio", "dai_radio", ("RADIO",)),
    )


@pytest.mark.parametrize(
    ("section", "settings", "complaint"),
    [
        ("serach", PATHS, "unknown configuration section"),
        ("search", {"base_path": "in"}, "output_path"),
        ("search", {**PATHS, "output_path": ""}, "output_path must be a path"),
        ("search", {**PATHS, "batchsize": 5}, "batchsize"),
        ("search", {**PATHS, "batch_size": 0}, "batch_size must be a positive number"),
        ("search", {**PATHS, "write_output": "no"}, "true or false"),
        ("search", {**PATHS, "months": ["202206", "202213"]}, "YYYYMM"),
        ("search", {**PATHS, "months": ["202207", "202206"]}, "must come after"),
        ("content_interactions", PATHS, "start_date"),
        (
            "content_interactions",
            {**CONTENT_CONFIG, "end_date": "20220331"},
            "ends before it starts",
        ),
        (
            "content_interactions",
            {**CONTENT_CONFIG, "categories": ["Radio"]},
            "not a built-in",
        ),
        ("content_interactions", {**CONTENT_CONFIG, "categories": []}, "one or more"),
        ("model", {"name": "genres-1"}, "either url and name"),
    ],
)
def test_invalid_config_raises_descriptive_error(section, settings, complaint):
    with pytest.raises(ConfigError, match=complaint):
        parse_config({section: settings})


def test_missing_or_malformed_file_raises_config_error(tmp_path):
    with pytest.raises(ConfigError, match="no configuration file"):
        load_config(str(tmp_path / "config.toml"))
    write_text(tmp_path / "config.toml", "[search")
    with pytest.raises(ConfigError, match="cannot be read"):
        load_config(str(tmp_path / "config.toml"))
