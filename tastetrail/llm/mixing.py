"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of its documents, reshuffled for every epoch. A document's virtual finish
time is its source's cumulative word count up to and including it, divided by the source's target.
Sorting by that time interleaves the sources so that every prefix of the mix, not just the whole,
has the target proportions. The mix is truncated at the word budget.

Both running totals use range-partitioned sorts, so no source is forced through a single task. All
transformations are Spark SQL expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.errors import ConfigError
from tastetrail.functions.columns import double, named_exprs
from tastetrail.llm.selection import row_hash, apply_row_decisions
from tastetrail.llm.text import WORD
from tastetrail.operators.joins import Summary, lookup_join
from tastetrail.operators.ranking import add_global_row_number, add_running_total
from tastetrail.storage.scratch import materialize_as_parquet

_ROW_HASH_COLUMNS = ("text", "source")
# Wrap the source in a struct to make the join key null-safe.
_QUEUE = "named_struct('source', string(source)) AS queue"


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)`` rows, assigning the weights in ``cycle`` round-robin.

    Sources are ordered by code point, with null last.
    """
    sources, _ = add_global_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "rank"
    )
    weights = ", ".join(map(double, cycle))
    return sources.selectExpr(
        "source", f"array({weights})[(rank - 1) % {len(cycle)}] AS weight"
    )


@dataclass(frozen=True)
class MixResult:
    """Result of :func:`mix_sources`, available as a schedule, a report or the mixed documents."""

    _docs: DataFrame
    _rows: DataFrame
    _sent: DataFrame

    def schedule(self) -> DataFrame:
        """Return one row per document occurrence in the mix.

        ``mixed_words`` is the running word count up to and including that occurrence.
        """
        return self._sent.select(
            "doc_id", "queue.source", "size", "epoch", "finish", "mixed_words"
        )

    def report(self) -> DataFrame:
        """Return each input row's occurrence count (``times``) and total words used (``taken``)."""
        occurrence_counts = self._sent.groupBy("row").agg(
            *named_exprs(times="count(*)")
        )
        with_counts = self._rows.join(
            occurrence_counts.hint("merge"), "row", "left"
        ).fillna(0, ["times"])
        return with_counts.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "times * size AS taken",
            "queue.source",
            "times",
            "row_hash",
        )

    def documents(self) -> DataFrame:
        """Return the input rows, each repeated as many times as it occurs in the mix."""
        return apply_row_decisions(
            self._docs, _ROW_HASH_COLUMNS, self.report(), wanted="sum(times)"
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixResult:
    """Mix ``(doc_id, text, source)`` rows according to a ``(source, weight)`` table.

    The budget is ``budget_share`` of the total word count and is allocated by weight. Each source
    is capped at ``max_epochs`` times its size, and the excess is redistributed to the others. Every
    source ends within about one document of its target. The mix is deterministic for a given seed.

    Null is treated as a regular source. Sources with no words or no positive weight are excluded.
    Null and blank texts have size 0 and keep their position in the queue. Duplicate rows are
    separate documents, and ties in finish time are broken by source order.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ConfigError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    word_count_expr = f"bigint(regexp_count(coalesce(text, ''), {WORD}))"
    doc_sizes = materialize_as_parquet(
        docs.select(
            "doc_id",
            F.expr(_QUEUE),
            row_hash(_ROW_HASH_COLUMNS),
            *named_exprs(size=word_count_expr, row="monotonically_increasing_id()"),
        )
    )
    source_sizes = doc_sizes.groupBy("queue").agg(*named_exprs(source_size="sum(size)"))
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(F.expr(_QUEUE))
        .agg(*named_exprs(weight="max(weight)"))
    )
    sources = materialize_as_parquet(
        source_sizes.join(source_weights.hint("merge"), "queue", "left")
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    rows = lookup_join(
        doc_sizes,
        Summary.of(_compute_word_targets(sources, budget, max_epochs)),
        "queue",
    )
    sort_keys = ["finish", "queue", "epoch", "draw", "row"]
    mixed = add_running_total(
        _with_virtual_finish_times(rows, max_epochs, seed),
        sort_keys,
        "size",
        "mixed_words",
    )
    return MixResult(docs, rows, mixed.filter(F.col("mixed_words") <= budget))


def _compute_word_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The words per unit of weight increase until the uncapped sources cover the remaining budget.
    """
    max_words = f"{max_epochs} * source_size"
    level = 0.0
    while True:
        is_capped = f"{max_words} <= {double(level)} * weight"
        capped_words, uncapped_weight = sources.selectExpr(
            f"sum(if({is_capped}, {max_words}, 0))",
            f"double(sum(if({is_capped}, 0, weight)))",
        ).first()
        next_level = (
            (budget - capped_words) / uncapped_weight if uncapped_weight else level
        )
        if next_level <= level * (1 + 1e-12):
            break
        level = next_level
    target_expr = (
        f"least(double({max_words}), {double(level)} * coalesce(weight, 0)) AS target"
    )
    return sources.selectExpr("queue", "source_size", target_expr)


def _with_virtual_finish_times(df: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """Return one row per document and epoch with its virtual ``finish`` time.

    ``finish`` is 1 at the point where the source reaches its target.
    """
    occurrences = (
        df.filter("target > 0")
        .selectExpr("*", f"explode(sequence(0, {max_epochs - 1})) AS epoch")
        .withColumn("draw", F.expr(f"xxhash64({seed}, epoch, doc_id, row_hash)"))
        .drop("source_size", "row_hash")
    )
    running_totals = materialize_as_parquet(
        add_running_total(
            occurrences, ["queue", "epoch", "draw", "row"], "size", "queued_words"
        )
    )
    queue_offsets = running_totals.groupBy("queue").agg(
        *named_exprs(earlier_words="min(queued_words - size)")
    )
    finish = F.expr("(queued_words - earlier_words) / target")
    with_finish = lookup_join(running_totals, queue_offsets, "queue").withColumn(
        "finish", finish
    )
    return with_finish.drop("queued_words", "earlier_words", "target")
