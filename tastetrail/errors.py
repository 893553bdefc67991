"""Validation errors that jobs raise before writing any output, and the required-column check."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class ConfigError(ValueError):
    """A setting is missing or invalid."""


class InputError(ValueError):
    """Required input files, tables or columns are missing."""


def require_columns(
    df: DataFrame, required: Iterable[str], dataset_name: str
) -> DataFrame:
    """Return ``df``, or raise an ``InputError`` listing all missing required columns."""
    columns = df.columns
    missing = [name for name in required if name not in columns]
    if missing:
        raise InputError(f"{dataset_name} lacks required columns: {', '.join(missing)}")
    return df
