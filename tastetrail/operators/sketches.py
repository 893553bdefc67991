"""Approximate aggregations using mergeable sketches of bounded size."""

import math

from pyspark.sql import DataFrame

from tastetrail.domain import CATEGORIES, Categories
from tastetrail.functions.columns import named_exprs
from tastetrail.functions.viewing import app_category
from tastetrail.operators.viewing import filter_contract_records

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5_000


def build_reach_sketches(
    log: DataFrame, categories: Categories = CATEGORIES
) -> DataFrame:
    """Build HyperLogLog sketches of contracts and devices per day and category."""

    def hll_sketch_sql(column: str) -> str:
        # A sketch skips empty strings, so every value gets a prefix; nulls stay null.
        return f"hll_sketch_agg('#' || {column}, {_REGISTER_BITS})"

    return log.groupBy("log_date", app_category(categories)).agg(
        *named_exprs(
            contract_sketch=hll_sketch_sql("contract"),
            device_sketch=hll_sketch_sql("mac"),
        )
    )


def estimate_rolling_reach(sketches: DataFrame, window_days: int = 20) -> DataFrame:
    """Estimate distinct contracts and devices per category in each log date's trailing window."""
    window_ends_sql = (
        f"explode(sequence(log_date, log_date + {window_days - 1})) AS log_date"
    )
    return (
        sketches.selectExpr(
            window_ends_sql, "category", "contract_sketch", "device_sketch"
        )
        .join(sketches.select("log_date"), "log_date", "semi")
        .groupBy("log_date", "category")
        .agg(
            *named_exprs(
                contracts="hll_sketch_estimate(hll_union_agg(contract_sketch))",
                devices="hll_sketch_estimate(hll_union_agg(device_sketch))",
            )
        )
    )


def estimate_duration_quantiles(
    log: DataFrame, categories: Categories = CATEGORIES
) -> DataFrame:
    """Estimate the p50, p90 and p99 of daily viewing time per contract in each category."""
    quantiles_sql = (
        f"percentile_approx(watched, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        filter_contract_records(log)
        .filter("total_duration > 0")
        .groupBy("contract", "log_date", app_category(categories))
        .agg(*named_exprs(watched="sum(total_duration)"))
        .groupBy("category")
        .agg(*named_exprs(contract_days="count(*)", found=quantiles_sql))
        .select(
            "category",
            "contract_days",
            *named_exprs(p50="found[0]", p90="found[1]", p99="found[2]"),
        )
    )


def find_frequent_keywords(
    searches: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find keywords with a monthly search share of at least ``min_support``, and none below half that.

    A frequent-items sketch with ``m`` counters has an error below ``4 / m`` of all searches. The
    sketch is sized for an error under a tenth of ``min_support``, and the filter threshold lies
    midway between the two bounds, so both guarantees hold for any input.
    """
    max_items_tracked = math.ceil(40 / min_support)
    k = math.ceil(2 / min_support)
    return (
        searches.filter("keyword IS NOT NULL")
        .groupBy("period")
        .agg(
            *named_exprs(
                total="count(*)", top=f"approx_top_k(keyword, {k}, {max_items_tracked})"
            )
        )
        .selectExpr("period", "total", "inline(top) AS (keyword, searches)")
        .filter(f"searches >= {0.75 * min_support}D * total")
        .drop("total")
    )
