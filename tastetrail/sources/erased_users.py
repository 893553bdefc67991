"""Filtering of users who requested erasure, whose records may remain or reappear in raw data."""

from pyspark.sql import Column, DataFrame, SparkSession

from tastetrail.errors import require_columns
from tastetrail.functions.columns import cast_to_string
from tastetrail.operators.joins import lookup_join
from tastetrail.storage.parquet import read_and_validate

_ERASED_USER_KEY = "_erased_user"


def exclude_erased_users(searches: DataFrame, requests_path: str | None) -> DataFrame:
    """Anti-join on ``user_id`` against a Parquet table of erasure requests, if a path is given.

    IDs are matched exactly as strings, and guest searches are always kept. A missing or invalid
    table raises an error so that a mistyped path cannot reintroduce erased users.
    """
    if requests_path is None:
        return searches
    require_columns(searches, ["user_id"], "the search data")
    erased_users = _read_erased_users(searches.sparkSession, requests_path)
    return lookup_join(
        searches.select("*", _user_join_key(searches)),
        erased_users,
        _ERASED_USER_KEY,
        "anti",
    ).drop(_ERASED_USER_KEY)


def compute_erasure_fingerprint(
    spark: SparkSession, requests_path: str | None
) -> tuple:
    """Compute a fingerprint of the set of erased user IDs, independent of storage layout."""
    if requests_path is None:
        return ()
    erased_users = _read_erased_users(spark, requests_path)
    return tuple(
        erased_users.selectExpr(
            "count(*)", f"bit_xor(xxhash64({_ERASED_USER_KEY}))"
        ).first()
    )


def _read_erased_users(spark: SparkSession, requests_path: str) -> DataFrame:
    requests = read_and_validate(spark, [requests_path], ["user_id"])
    return requests.select(_user_join_key(requests)).dropna().distinct()


def _user_join_key(df: DataFrame) -> Column:
    return cast_to_string("user_id", dict(df.dtypes)["user_id"]).alias(_ERASED_USER_KEY)
