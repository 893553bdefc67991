"""Filter or replicate full documents using decisions computed on a narrow projection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.functions.columns import named_exprs, quoted
from tastetrail.operators.joins import Summary, lookup_join


def row_hash(columns: Sequence[str]) -> Column:
    """Hash the columns a decision depends on, to distinguish rows that share a ``doc_id``."""
    values = ", ".join(f"{quoted(name)}, {quoted(name)} IS NULL" for name in columns)
    return F.expr(f"xxhash64({values}) AS row_hash")


def apply_row_decisions(
    docs: DataFrame, columns: Sequence[str], decisions: DataFrame, wanted: str
) -> DataFrame:
    """Return zero or more copies of each document, according to ``decisions``.

    ``decisions`` has one row per row of ``docs``, keyed by ``doc_id`` and the :func:`row_hash` of
    ``columns``. ``wanted`` is a SQL aggregate over each key's decisions that gives its output row
    count. The lookup table holds only keys whose count changes, so the texts are not shuffled as
    long as it is small enough to broadcast.
    """
    join_key = "named_struct('doc_id', bigint(doc_id), 'row_hash', row_hash) AS key"
    counts = decisions.groupBy(F.expr(join_key)).agg(
        *named_exprs(found="count(*)", wanted=wanted)
    )
    changes = Summary.of(
        counts.filter("wanted <> found"),
        *named_exprs(uneven="count_if(wanted % found > 0)"),
    )
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", row_hash(columns))
    joined = lookup_join(keyed.selectExpr("row", join_key), changes, "key", "left")
    copy_counts = joined.filter("coalesce(wanted % found, 0) = 0").selectExpr(
        "row", "coalesce(wanted DIV found, 1) AS times"
    )
    if changes.measures["uneven"]:
        # The target count does not divide evenly among the duplicates, so replicate just one.
        deduplicated = joined.filter("wanted % found > 0").dropDuplicates(["key"])
        copy_counts = copy_counts.union(deduplicated.select("row", "wanted"))
    copies = copy_counts.filter("times > 0").selectExpr(
        "row", "explode(sequence(1L, times))"
    )
    return copies.select("row.*")
