"""Lookup joins that handle skewed join keys."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.functions.columns import quoted
from tastetrail.storage.scratch import materialize_with_metrics

JoinKeys = str | list[str]

BROADCAST_BYTES = 32 * 1024 * 1024
NUM_SALTS = 32
HOT_KEY_FRACTION = 0.01
_ROW_OVERHEAD_BYTES = 32
_SKEW_JOIN_CONF_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)


@dataclass(frozen=True)
class Summary:
    """A materialized DataFrame, with its size and other metrics collected in the same pass."""

    rows: DataFrame
    size_bytes: int
    measures: dict

    @classmethod
    def of(cls, df: DataFrame, *measures: Column) -> "Summary":
        size_expr = F.expr(
            f"sum(octet_length(string(struct(*))) + {_ROW_OVERHEAD_BYTES}) AS bytes"
        )
        materialized_df, metrics = materialize_with_metrics(df, size_expr, *measures)
        return cls(materialized_df, metrics["bytes"] or 0, metrics)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Summary,
    on: JoinKeys,
    how: str = "inner",
    max_broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join a batch or streaming DataFrame to a derived lookup table with few rows per key.

    Spark can only estimate the size of a derived table and may broadcast the wrong side, so the
    lookup is materialized and measured first, and broadcast only if it is small. Otherwise both
    sides are shuffled and adaptive query execution (AQE) splits the skewed partitions. Where AQE
    is unavailable, as in streaming, hot keys are salted.
    """
    summary = lookup if isinstance(lookup, Summary) else Summary.of(lookup)
    lookup_df = summary.rows
    if summary.size_bytes <= max_broadcast_bytes:
        return df.join(F.broadcast(lookup_df), on, how)
    if df.isStreaming:
        return _salted_join(df, lookup_df, on, how, is_hot="true")
    if all(
        df.sparkSession.conf.get(conf_key).lower() == "true"
        for conf_key in _SKEW_JOIN_CONF_KEYS
    ):
        return df.join(lookup_df.hint("merge"), on, how)
    return _salted_join(df, lookup_df, on, how, _hot_key_predicate(df, on))


def _key_list(on: JoinKeys) -> list[str]:
    return [on] if isinstance(on, str) else on


def _hot_key_predicate(df: DataFrame, on: JoinKeys) -> str:
    """Build a SQL predicate matching every key that holds ``HOT_KEY_FRACTION`` of the rows.

    It may also match a few false positives.
    """
    key_hash = (
        f"xxhash64({', '.join(f'string({quoted(key)})' for key in _key_list(on))})"
    )
    (hot_hashes,) = (
        df.selectExpr(f"{key_hash} AS key").freqItems(["key"], HOT_KEY_FRACTION).first()
    )
    return f"{key_hash} IN ({', '.join(map(str, hot_hashes)) or 'NULL'})"


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: JoinKeys, how: str, is_hot: str
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys and replicating their lookup rows."""
    num_salts_sql = f"if({is_hot}, {NUM_SALTS}L, 1L)"
    salted_df = df.selectExpr("*", f"pmod(xxhash64(*), {num_salts_sql}) AS _salt")
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0L, {num_salts_sql} - 1)) AS _salt"
    )
    return salted_df.join(
        replicated_df.hint("merge"), [*_key_list(on), "_salt"], how
    ).drop("_salt")
