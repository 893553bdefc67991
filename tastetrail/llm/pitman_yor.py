"""Scoring texts with a hierarchical Pitman-Yor bigram model (Teh, 2006).

Every context word has a Chinese restaurant, whose customers are the tokens that follow it. Each
of its tables sends one customer to a parent restaurant that all contexts share, and the parent's
tables draw from the uniform distribution over the known tokens and one unknown.

The seating is sampled by blocked Gibbs sweeps over the whole corpus, each in two steps:

1. Per cell of the bigram grid, reseat every bigram's customers. Given the parent's token masses
   and one gamma variable per restaurant, bigrams are independent of each other.
2. Per stripe of the vocabulary, add up the tables, reseat the parent's customers, and draw those
   masses and gamma variables afresh. Mass that the parent leaves to new tables is spread evenly.

Predictive probabilities are averaged over the seatings of the last sweeps. No count is pruned,
and counts and seatings stay in the cluster; only a few totals per stripe are collected.
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.errors import ConfigError
from tastetrail.llm.bigram_grid import (
    BATCH_BYTES,
    Grid,
    pack_columns,
    find_key_positions,
    sum_by_key,
    unpack_columns,
)
from tastetrail.llm.seating import sample_table_counts
from tastetrail.llm.text import compute_in_small_batches, release_memory
from tastetrail.storage.scratch import materialize_as_parquet

# Logarithms are added as multiples of this unit, so that their order does not affect the sum.
_LOG_UNIT = 2.0**-32
_TYPICAL_TOKEN_BYTES = 6


class Prior(NamedTuple):
    """What each table takes off its customers' count, and the pull towards the parent."""

    discount: float
    strength: float

    def draw_opening(self, tables, rng: np.random.Generator):
        """The gamma variable that uncouples the dishes of a restaurant with so many tables."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def backoff(self, tables):
        """The weight that restaurants with so many tables leave to their parent."""
        return self.strength + self.discount * tables


class _ParentTotals(NamedTuple):
    """The totals of the parent restaurant after a sweep."""

    customers: int
    tables: int
    mass: float


@dataclass(frozen=True)
class PitmanYor:
    """The settings of a fit: ``burn_in`` sweeps are discarded, and the next ``samples`` are kept.

    ``cell_tokens`` is the number of bigrams that one task handles at a time.
    """

    context: Prior = Prior(0.85, 20.0)
    parent: Prior = Prior(0.6, 100.0)
    burn_in: int = 5
    samples: int = 4
    seed: int = 0
    cell_tokens: int = 2_000_000

    def __post_init__(self) -> None:
        if not all(
            0 < p.discount < 1 and p.strength > 0 for p in (self.context, self.parent)
        ):
            raise ConfigError(
                "discounts must lie between 0 and 1, and strengths be positive"
            )
        if min(self.burn_in, self.samples, self.cell_tokens) < 1:
            raise ConfigError("burn_in, samples and cell_tokens must be at least 1")

    def fit(self, docs: DataFrame) -> "PitmanYorModel":
        """Learn from every ``text``; repeats count each time. A rerun gives the same model."""
        grid = Grid.over(docs, self.cell_tokens)
        sampler = _Sampler(self, grid.side, grid.n_distinct)
        bigrams = grid.count_bigrams(docs)
        # A bigram seen once sits at one table in every seating, so no sweep needs to read it.
        settled = materialize_as_parquet(
            sampler.settle(_unpivot_payloads(bigrams, "cell", bigrams="single"))
        )
        movable = _unpivot_payloads(bigrams, "cell", bigrams="repeated")
        inputs = movable
        parent = _ParentTotals(0, grid.n_distinct, 0.0)
        kept = [
            _unpivot_payloads(bigrams, "cell", single="single", repeated="repeated")
        ]
        parents = []
        for sweep in range(self.burn_in + self.samples):
            is_sample = sweep >= self.burn_in
            cells = sampler.seat_contexts(inputs, parent, sweep)
            cells = materialize_as_parquet(cells) if is_sample else cells
            stripes = sampler.seat_parent(cells, settled, parent, sweep)
            stripes = stripes if is_sample else stripes.drop("opened", "served")
            stripes = materialize_as_parquet(
                stripes if sweep == self.burn_in else stripes.drop("words")
            )
            totals = stripes.select(*_ParentTotals._fields).collect()
            parent = _ParentTotals(*map(math.fsum, zip(*totals, strict=True)))
            inputs = movable.union(_replicate_to_cells(grid, stripes, "weights"))
            if sweep == self.burn_in:
                kept.append(
                    _replicate_to_cells(grid, stripes, "words", "words", "words")
                )
            if is_sample:
                kept.append(_unpivot_payloads(cells, "cell", tables="tables"))
                kept.append(
                    _replicate_to_cells(
                        grid, stripes, f"seating {len(parents)}", "opened", "served"
                    )
                )
                parents.append(parent)
        return PitmanYorModel(self, grid, reduce(DataFrame.union, kept), tuple(parents))


def _unpivot_payloads(rows: DataFrame, key: Column | str, **columns: str) -> DataFrame:
    """Binary columns as rows ``(key, kind, data)``, so that one task can get several kinds."""
    pairs = ", ".join(f"'{kind}', {column}" for kind, column in columns.items())
    stacked = F.expr(f"stack({len(columns)}, {pairs}) AS (kind, data)")
    return rows.select("*", stacked).select(key, "kind", "data")


def _replicate_to_cells(
    grid: Grid,
    stripes: DataFrame,
    kind: str,
    of_contexts: str = "openings",
    of_tokens: str = "masses",
) -> DataFrame:
    """Send a column of each stripe along its row of cells, and another along its column."""
    along_rows = _unpivot_payloads(
        stripes, grid.row_of_cells(), **{f"context {kind}": of_contexts}
    )
    along_columns = _unpivot_payloads(
        stripes, grid.column_of_cells(), **{f"token {kind}": of_tokens}
    )
    return along_rows.union(along_columns)


def _unpack_payloads(pieces: pa.Table, kind: str, columns: int) -> np.ndarray:
    return unpack_columns(
        pieces["data"].filter(pc.equal(pieces["kind"], kind)), columns
    )


def _float_to_bits(values: np.ndarray) -> np.ndarray:
    return values.astype(np.float32).view(np.int32)


def _lookup_weights(weights: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    ids, bits = weights
    return (
        bits[np.searchsorted(ids, wanted)]
        .astype(np.int32)
        .view(np.float32)
        .astype(np.float64)
    )


@dataclass(frozen=True)
class _Sampler:
    """The steps of a sweep. Random numbers depend on the sweep and the block, never on the task."""

    settings: PitmanYor
    side: int
    n_distinct: int

    def _random(self, *stream: int) -> np.random.Generator:
        return np.random.default_rng([self.settings.seed, *stream])

    def seat_contexts(
        self, pieces: DataFrame, parent: _ParentTotals, sweep: int
    ) -> DataFrame:
        """Per cell, each bigram's ``tables``, and their sums by context and by token.

        Both sums pack id, count, tables opened as a context, and tables served as a token. Without
        weights, as in the first sweep, tables grow with the power law of the discount.
        """
        discount = self.settings.context.discount
        spare = self._random(sweep, 0).gamma(
            self.settings.parent.backoff(parent.tables)
        )

        def seat(group: pa.Table) -> pa.Table:
            cell = group["cell"][0].as_py()
            context, token, count = _unpack_payloads(group, "bigrams", 3)
            if sweep == 0:
                tables = np.rint(count**discount).astype(np.int64)
            else:
                mass = _lookup_weights(
                    _unpack_payloads(group, "token weights", 2), token
                )
                chance = (mass + spare / (self.n_distinct + 1)) / (parent.mass + spare)
                opening = (
                    _lookup_weights(
                        _unpack_payloads(group, "context weights", 2), context
                    )
                    * chance
                )
                tables = sample_table_counts(
                    count, opening, discount, self._random(sweep, 1, cell)
                )
            none = np.zeros_like(count)
            return pa.table(
                {
                    "cell": [cell],
                    "tables": [pack_columns(tables)],
                    "by_context": [
                        pack_columns(*sum_by_key(context, none, tables, none))
                    ],
                    "by_token": [pack_columns(*sum_by_key(token, count, none, tables))],
                }
            )

        schema = "cell long, tables binary, by_context binary, by_token binary"
        return pieces.groupBy("cell").applyInArrow(seat, schema)

    def _to_stripes(self, cells: DataFrame) -> DataFrame:
        sides = f"cell DIV {self.side}, 'moved', by_context, cell % {self.side}, 'moved', by_token"
        return cells.selectExpr(f"stack(2, {sides}) AS (stripe, kind, data)")

    def settle(self, singles: DataFrame) -> DataFrame:
        """The sums over the bigrams seen once, as one piece for every stripe."""

        def add_up(group: pa.Table) -> pa.Table:
            sums = pack_columns(*sum_by_key(*_unpack_payloads(group, "moved", 4)))
            return pa.table(
                {"stripe": group["stripe"][:1], "kind": ["settled"], "data": [sums]}
            )

        sums = self._to_stripes(
            self.seat_contexts(singles, _ParentTotals(0, 0, 0.0), sweep=0)
        )
        every = singles.sparkSession.range(self.side).selectExpr(
            "id", "'present'", "X''"
        )
        return (
            sums.union(every)
            .groupBy("stripe")
            .applyInArrow(add_up, sums.schema.toNullable())
        )

    def seat_parent(
        self, cells: DataFrame, settled: DataFrame, parent: _ParentTotals, sweep: int
    ) -> DataFrame:
        """Per stripe: its words, their seating, the next weights and the parent's totals."""
        prior = self.settings.parent
        opening = prior.draw_opening(parent.tables, self._random(sweep, 2)) / (
            self.n_distinct + 1
        )

        def seat(group: pa.Table) -> pa.Table:
            stripe = group["stripe"][0].as_py()
            rng = self._random(sweep, 3, stripe)
            moved = sum_by_key(*_unpack_payloads(group, "moved", 4))
            ids, count, opened, served = sum_by_key(
                *np.hstack([moved, _unpack_payloads(group, "settled", 4)])
            )
            tables = sample_table_counts(
                served, np.full(len(ids), opening), prior.discount, rng
            )
            mass = rng.gamma(served - prior.discount * tables)
            movable = np.searchsorted(ids, moved[0])
            openings = self.settings.context.draw_opening(opened[movable], rng)
            row = {
                "stripe": stripe,
                "words": pack_columns(ids, count),
                "opened": pack_columns(opened),
                "served": pack_columns(served, tables),
                "openings": pack_columns(moved[0], _float_to_bits(openings)),
                "masses": pack_columns(moved[0], _float_to_bits(mass[movable])),
                **_ParentTotals(served.sum(), tables.sum(), mass.sum())._asdict(),
            }
            return pa.Table.from_pylist([row])

        schema = (
            "stripe long, words binary, opened binary, served binary, openings binary, "
            "masses binary, customers long, tables long, mass double"
        )
        return (
            self._to_stripes(cells)
            .union(settled)
            .groupBy("stripe")
            .applyInArrow(seat, schema)
        )


class _CellPredictions:
    """The predictions for one cell. Every array ends with an entry for what was never seen."""

    def __init__(
        self,
        pieces: pa.Table,
        settings: PitmanYor,
        parents: tuple[_ParentTotals, ...],
        n_distinct: int,
    ) -> None:
        def with_unseen(kind: str, columns: int) -> np.ndarray:
            return np.pad(_unpack_payloads(pieces, kind, columns), ((0, 0), (0, 1)))

        prior, shared = settings.context, settings.parent
        self.contexts, context_counts = _unpack_payloads(pieces, "context words", 2)
        self.tokens, token_counts = _unpack_payloads(pieces, "token words", 2)
        self.customers = np.append(context_counts, 0) + prior.strength
        self.counts = np.append(token_counts, 0)
        self.backoff = np.empty((len(self.customers), len(parents)))
        self.parent_chance = np.empty((len(self.counts), len(parents)))
        for sample, parent in enumerate(parents):
            self.backoff[:, sample] = prior.backoff(
                *with_unseen(f"context seating {sample}", 1)
            )
            served, tables = with_unseen(f"token seating {sample}", 2)
            weight = served - shared.discount * tables
            weight += shared.backoff(parent.tables) / (n_distinct + 1)
            self.parent_chance[:, sample] = weight / (
                shared.strength + parent.customers
            )

        repeated = _unpack_payloads(pieces, "repeated", 3)
        context, token, count = np.hstack(
            [repeated, _unpack_payloads(pieces, "single", 3)]
        )
        tables = np.ones(len(count))
        sampled = _unpack_payloads(pieces, "tables", 1).reshape(
            len(parents), repeated.shape[1]
        )
        tables[: repeated.shape[1]] = sampled.mean(axis=0)
        pairs = self._locate(context, token)[2]
        order = np.argsort(pairs, kind="stable")
        self.pairs = pairs[order]
        self.own_weight = np.append((count - prior.discount * tables)[order], 0)

    def _locate(self, context: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, ...]:
        row = find_key_positions(self.contexts, context)
        column = find_key_positions(self.tokens, token)
        return row, column, row * len(self.counts) + column

    def predict(
        self, context: np.ndarray, token: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Each token's mean probability after its context, and its count in the training texts."""
        row, column, pair = self._locate(context, token)
        backoff = self.backoff.take(row, axis=0)
        chance = self.parent_chance.take(column, axis=0)
        inherited = np.einsum("is,is->i", backoff, chance) / backoff.shape[1]
        weight = self.own_weight[find_key_positions(self.pairs, pair)] + inherited
        return weight / self.customers[row], self.counts[column]


@dataclass(frozen=True)
class PitmanYorModel:
    """Counts and sampled seatings, as ``pieces`` that are addressed to the cells of a grid."""

    settings: PitmanYor
    grid: Grid
    pieces: DataFrame
    parents: tuple[_ParentTotals, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """One row per input row, repeated ones included.

        Tokens are the words with A-Z lower-cased, and one end; a null or blank text has only that.
        Of a text's ``n_tokens``, ``n_known`` occur in the training texts. ``score`` is the text's
        log10 probability, and ``perplexity`` its inverse probability per token. ``base_score`` is
        the log10 probability under unigram counts with a half added, for comparison. A model that
        saw no text knows only the unknown token, and gives every text probability 1.
        """
        settings, parents = self.settings, self.parents
        n_tokens = self.grid.n_tokens
        n_distinct = self.grid.n_distinct

        def score_cell(blocks: pa.Table, pieces: pa.Table) -> pa.Table:
            release_memory()
            cell = _CellPredictions(pieces, settings, parents, n_distinct)
            sums = []
            for block in blocks["data"]:
                context, token, times, text = unpack_columns([block], 4)
                chance, count = cell.predict(context, token)
                base = (count + 0.5) / (n_tokens + 0.5 * (n_distinct + 1))
                logs = np.rint(-np.log10([base, chance]) / _LOG_UNIT).astype(np.int64)
                sums.append(
                    pack_columns(
                        *sum_by_key(text, times, times * (count > 0), *(times * logs))
                    )
                )
            scored = blocks.select(["block", "doc_ids"])
            return scored.append_column("data", pa.array(sums, pa.binary()))

        (size,) = docs.selectExpr("sum(octet_length(text))").first()
        expected_tokens = (size or 0) / _TYPICAL_TOKEN_BYTES
        lanes = F.explode(F.sequence(F.lit(0), self.grid.lanes(expected_tokens) - 1))
        blocks = self.grid.deal(docs, expected_tokens, by_text=True).groupBy(
            "cell", "lane"
        )
        cells = blocks.cogroup(
            self.pieces.withColumn("lane", lanes).groupBy("cell", "lane")
        )
        sums = cells.applyInArrow(
            score_cell, "block long, doc_ids array<long>, data binary"
        )
        scores = sums.groupBy("block").applyInArrow(
            _sum_cell_scores,
            "doc_id long, n_tokens long, n_known long, base_score double, score double",
        )
        stored = compute_in_small_batches(scores, BATCH_BYTES)
        return stored.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _sum_cell_scores(block: pa.Table) -> pa.Table:
    _, n_tokens, n_known, base, model = sum_by_key(*unpack_columns(block["data"], 5))
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "n_tokens": n_tokens,
            "n_known": n_known,
            "base_score": -base * _LOG_UNIT,
            "score": -model * _LOG_UNIT,
        }
    )
