"""Job configuration classes and TOML/YAML loading."""

from __future__ import annotations

import re
import tomllib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path
from typing import Any

from tastetrail import domain
from tastetrail.domain import Categories, Category, DateRange, Month, MonthPair
from tastetrail.errors import ConfigError
from tastetrail.functions.text import normalize_text
from tastetrail.operators.sampling import SAMPLE_SEED, SAMPLE_USERS


def _check_fields(
    settings: object, is_valid: Callable[[Any], bool], expected: str, *names: str
) -> None:
    for name in names:
        if not is_valid(value := getattr(settings, name)):
            raise ConfigError(f"{name} must be {expected}, not {value!r}")


def _check_paths(settings: object, *names: str) -> None:
    _check_fields(
        settings, lambda value: isinstance(value, str) and value != "", "a path", *names
    )


def _check_optional_paths(settings: object, *names: str) -> None:
    _check_paths(
        settings, *(name for name in names if getattr(settings, name) is not None)
    )


def _check_positive_ints(settings: object, *names: str) -> None:
    _check_fields(
        settings,
        lambda value: type(value) is int and value > 0,
        "a positive number",
        *names,
    )


def _check_booleans(settings: object, *names: str) -> None:
    _check_fields(
        settings, lambda value: isinstance(value, bool), "true or false", *names
    )


@dataclass(frozen=True)
class ContentConfig:
    """Settings for building the viewing fact in ``output_path`` from day files in ``base_path``."""

    base_path: str
    output_path: str
    days: DateRange = domain.VIEWING_RANGE
    categories: Categories = domain.CATEGORIES
    distinct_devices: bool = False
    write_output: bool = True

    def __post_init__(self) -> None:
        _check_paths(self, "base_path", "output_path")
        _check_booleans(self, "distinct_devices", "write_output")
        columns = {category.column for category in self.categories if category.apps}
        if not 0 < len(columns) == len(self.categories):
            raise ConfigError(
                "categories must be one or more, all different and each with apps"
            )


@dataclass(frozen=True)
class SearchConfig:
    """Settings for building the search fact in ``output_path`` from the folders in ``base_path``.

    Users listed in the Parquet table at ``erasure_requests_path`` are excluded.
    """

    base_path: str
    output_path: str
    calls_path: str | None = None
    months: MonthPair = domain.SEARCH_MONTHS
    max_keywords: int = domain.KEYWORD_BUDGET
    batch_size: int = domain.BATCH_SIZE
    write_output: bool = True
    erasure_requests_path: str | None = None

    def __post_init__(self) -> None:
        _check_paths(self, "base_path", "output_path")
        _check_optional_paths(self, "erasure_requests_path")
        _check_positive_ints(self, "max_keywords", "batch_size")
        _check_booleans(self, "write_output")

    @property
    def call_log_path(self) -> str:
        """The model call log path: ``calls_path`` if set, otherwise next to the fact table."""
        return self.calls_path or f"{self.output_path.rstrip('/')}_calls"


@dataclass(frozen=True)
class SampleConfig:
    """Settings for sampling the Parquet and CSV files under ``base_path`` into ``output_path``.

    Users listed in the Parquet table at ``erasure_requests_path`` are never sampled.
    """

    base_path: str
    output_path: str
    users: int = SAMPLE_USERS
    seed: int = SAMPLE_SEED
    salt: str = field(default="", repr=False)
    erasure_requests_path: str | None = None

    def __post_init__(self) -> None:
        _check_paths(self, "base_path", "output_path")
        _check_optional_paths(self, "erasure_requests_path")
        _check_positive_ints(self, "users")


@dataclass(frozen=True)
class WarehouseConfig:
    """The warehouse storage path and the database its tables are registered in."""

    path: str
    database: str = "default"

    def __post_init__(self) -> None:
        _check_paths(self, "path")


@dataclass(frozen=True)
class ModelConfig:
    """Settings for either a hosted model (``url`` and ``name``) or a Parquet label lookup table."""

    url: str | None = None
    name: str | None = None
    api_key_variable: str | None = None
    max_concurrent_calls: int = 4
    labels_path: str | None = None
    instruction: str | None = None

    def __post_init__(self) -> None:
        _check_positive_ints(self, "max_concurrent_calls")
        if bool(self.url and self.name) == bool(self.labels_path):
            raise ConfigError("give either url and name, or labels_path")


@dataclass(frozen=True)
class SparkConfig:
    """SparkSession settings for the CLI."""

    app_name: str = "tastetrail"
    master: str | None = None
    log_level: str = "WARN"
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Config:
    """A parsed configuration file. Each job requires only some of its sections."""

    content_interactions: ContentConfig | None = None
    search: SearchConfig | None = None
    sample: SampleConfig | None = None
    warehouse: WarehouseConfig | None = None
    model: ModelConfig | None = None
    spark: SparkConfig = field(default_factory=SparkConfig)

    def require(self, *sections: str) -> None:
        """Raise a ``ConfigError`` listing any of ``sections`` that are missing."""
        missing = [name for name in sections if getattr(self, name) is None]
        if missing:
            raise ConfigError(f"the configuration lacks sections: {', '.join(missing)}")


def load_config(path: str) -> Config:
    """Load and validate a ``.toml`` file or, if PyYAML is installed, a ``.yaml`` file."""
    config_file = Path(path)
    if not config_file.is_file():
        raise ConfigError(f"there is no configuration file at {path}")
    parse = tomllib.loads
    syntax_error = tomllib.TOMLDecodeError
    if config_file.suffix in (".yaml", ".yml"):
        try:
            import yaml
        except ImportError as error:
            raise ConfigError(
                "reading YAML needs PyYAML; install it or use TOML"
            ) from error
        parse = yaml.safe_load
        syntax_error = yaml.YAMLError
    try:
        return parse_config(parse(config_file.read_text(encoding="utf-8")) or {})
    except syntax_error as error:
        raise ConfigError(f"{path} cannot be read: {error}") from error


def parse_config(raw_config: Mapping[str, Mapping[str, Any]]) -> Config:
    """Parse and validate each config section so that errors surface before any job starts."""
    sections = {}
    for name, settings in raw_config.items():
        if name not in _SECTION_PARSERS:
            raise ConfigError(f"unknown configuration section: {name}")
        try:
            sections[name] = _SECTION_PARSERS[name](**settings)
        except (TypeError, ValueError) as error:
            raise ConfigError(f"in section {name}: {error}") from error
    return Config(**sections)


def _parse_content_section(
    start_date: object,
    end_date: object,
    categories: list | None = None,
    **settings: Any,
) -> ContentConfig:
    if categories is not None:
        settings["categories"] = tuple(map(_parse_category, categories))
    date_range = DateRange(
        date.fromisoformat(str(start_date)), date.fromisoformat(str(end_date))
    )
    return ContentConfig(days=date_range, **settings)


def _parse_category(entry: str | Mapping[str, Any]) -> Category:
    """Look up a built-in category by label, or build a custom one from ``label`` and ``apps``."""
    if isinstance(entry, Mapping) and entry.keys() == {"label", "apps"}:
        column = re.sub(r"\W+", "_", normalize_text(entry["label"]))
        return Category(entry["label"], column, tuple(entry["apps"]))
    for category in domain.CATEGORIES:
        if category.label == entry:
            return category
    raise ConfigError(f"{entry!r} is not a built-in category; give its label and apps")


def _parse_search_section(months: list | None = None, **settings: Any) -> SearchConfig:
    if months is not None:
        settings["months"] = MonthPair(*(Month(str(code)) for code in months))
    return SearchConfig(**settings)


_SECTION_PARSERS = {
    "content_interactions": _parse_content_section,
    "search": _parse_search_section,
    "sample": SampleConfig,
    "warehouse": WarehouseConfig,
    "model": ModelConfig,
    "spark": SparkConfig,
}
