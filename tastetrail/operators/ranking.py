"""Ranking operators that avoid shuffling a large table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastetrail.functions.columns import named_exprs
from tastetrail.storage.scratch import materialize

SortColumns = Sequence[Column | str]

# The largest top-N result that is sorted in a single task.
TOP_K_SORT_THRESHOLD = 2_000


def get_top_n(
    df: DataFrame, order_by: SortColumns, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1.

    For a small limit, each task emits only its local top rows. A large limit requires a full sort.
    """
    if limit > TOP_K_SORT_THRESHOLD:
        ranked, _ = add_global_row_number(df, order_by, rank_col)
        return ranked.filter(f"{rank_col} <= {limit}").withColumn(
            rank_col, F.col(rank_col).cast("int")
        )
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortColumns,
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    Spark applies a small limit in every task before the shuffle, so each group shuffles only a few
    rows per input partition, regardless of its size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")


def add_global_row_number(
    df: DataFrame, order_by: SortColumns, rank_col: str
) -> tuple[DataFrame, int]:
    """Add a global row number starting at 1 and return the result with its row count.

    A distributed sort puts consecutive ranges in consecutive partitions. A row's rank is its
    position within its partition plus the row counts of all preceding partitions.
    """
    sorted_df = _sort_into_range_partitions(df, order_by)
    # Only one row per partition is collected to the driver.
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.count("*"), F.min("_place")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total_rows = 0
    for partition_id, row_count, first_row_id in partition_stats:
        offsets[partition_id] = total_rows + 1 - first_row_id
        total_rows += row_count
    ranked = sorted_df.withColumn(
        rank_col, F.col("_place") + _lookup_by_partition(offsets)
    )
    return ranked.drop("_part", "_place"), total_rows


def add_running_total(
    df: DataFrame, order_by: SortColumns, value_col: str, total_col: str
) -> DataFrame:
    """Add a global running total of the integer column ``value_col``, including the current row.

    Each range partition of a distributed sort is summed in its own task, offset by the total of
    the preceding partitions.
    """
    sorted_df = _sort_into_range_partitions(df, order_by)
    partition_sums = dict(sorted_df.groupBy("_part").agg(F.sum(value_col)).collect())
    num_partitions = max(partition_sums, default=0) + 1
    offsets = list(
        accumulate(
            (partition_sums.get(i) or 0 for i in range(num_partitions)), initial=0
        )
    )
    window = (
        Window.partitionBy("_part")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = sorted_df.repartitionById(num_partitions, "_part").withColumn(
        total_col, F.sum(value_col).over(window) + _lookup_by_partition(offsets)
    )
    return totals.drop("_part", "_place")


def _sort_into_range_partitions(df: DataFrame, order_by: SortColumns) -> DataFrame:
    position_cols = named_exprs(
        _part="spark_partition_id()", _place="monotonically_increasing_id()"
    )
    return materialize(df.orderBy(*order_by).select("*", *position_cols))


def _lookup_by_partition(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})[_part]")
