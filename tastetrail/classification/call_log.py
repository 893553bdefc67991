"""Persistent log of model calls, used to avoid paying to classify the same keyword twice."""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tastetrail.classification.calls import CALL_SCHEMA, assign_batches, call_model
from tastetrail.classification.models import Model, require_model
from tastetrail.domain import BATCH_SIZE
from tastetrail.functions.columns import named_exprs
from tastetrail.operators.ranking import SortColumns, add_global_row_number
from tastetrail.operators.responses import (
    CALL_FAILED,
    get_answered_keywords,
    get_latest_genres,
    get_unresolved_failed_calls,
    questions,
)
from tastetrail.storage.scratch import create_scratch_folder
from tastetrail.storage.versioned import VersionedTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CallStats:
    """Total and failed call counts for a run."""

    made: int = 0
    failed: int = 0


class CallLog:
    """Log of each call's keywords and raw response or error, one row per ``batch_id``.

    Responses are committed with their ``model`` identity before anything reads them. Calls are
    re-executed only if their task is lost before the commit.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.table = VersionedTable(spark, folder, key=["batch_id"])

    def read(
        self, model: Model | None = None, first_call: int | None = None
    ) -> DataFrame:
        """Read logged calls, optionally filtered by applicable model and minimum ``batch_id``."""
        if not self.table.exists():
            return self.spark.createDataFrame([], CALL_SCHEMA)
        calls = self.table.read(
            where="true" if first_call is None else f"batch_id >= {first_call}"
        )
        if model:
            calls = calls.filter(
                F.col("model").isNull() | (F.col("model") == model.identity)
            )
        return calls.drop("model")

    def next_batch_id(self) -> int:
        """Return the ``batch_id`` to assign to the next new call."""
        return self.table.notes().get("next_batch_id", 0)

    def mapping(self, model: Model | None = None) -> DataFrame:
        """Return the latest ``(keyword, genre)`` for requested keywords, from one model or all."""
        return get_latest_genres(questions(self.read(model))).select("keyword", "genre")

    def adopt(self, calls: DataFrame) -> None:
        """Import externally recorded calls, which then apply to every model."""
        self._store(
            calls.select("batch_id", "keywords", "response", "call_error"), None
        )

    def classify(
        self,
        keywords: DataFrame,
        order_by: SortColumns,
        model: Model,
        batch_size: int = BATCH_SIZE,
    ) -> CallStats:
        """Classify the distinct ``keywords`` the model has not answered, sorted by ``order_by``."""
        require_model(model)
        if self.table.exists():
            keywords = keywords.join(
                get_answered_keywords(self.read(model)), "keyword", "anti"
            )
        return self.ask_for(keywords, order_by, model, batch_size)

    def classify_ranked(
        self, ranked_df: DataFrame, model: Model, batch_size: int = BATCH_SIZE
    ) -> CallStats:
        """Like :meth:`classify`, for materialized keywords with ``keyword_rank`` 1, 2, 3, etc."""
        if self.table.exists():
            return self.classify(ranked_df, ["keyword_rank"], model, batch_size)
        return self._ask_in_batches(
            ranked_df, ranked_df.count(), require_model(model), batch_size
        )

    def ask_for(
        self,
        keywords: DataFrame,
        order_by: SortColumns,
        model: Model,
        batch_size: int = BATCH_SIZE,
    ) -> CallStats:
        """Classify all the distinct ``keywords`` without checking for previous calls."""
        return self._ask_in_batches(
            *add_global_row_number(keywords, order_by, "keyword_rank"),
            model,
            batch_size,
        )

    def retry_failed(self, model: Model) -> CallStats:
        """Retry unresolved failed calls and upsert the results by ``batch_id``."""
        require_model(model)
        failed_calls = get_unresolved_failed_calls(self.read()).select(
            "batch_id", "keywords"
        )
        numbered_calls, num_calls = add_global_row_number(
            failed_calls, ["batch_id"], "turn"
        )
        batches = numbered_calls.selectExpr(
            "batch_id", "posexplode(keywords) AS (keyword_rank, keyword)", "turn"
        )
        return self._ask(batches, num_calls, model)

    def _ask_in_batches(
        self, ranked_df: DataFrame, num_keywords: int, model: Model, batch_size: int
    ) -> CallStats:
        first_batch_id = self.next_batch_id()
        batches = assign_batches(ranked_df, batch_size, first_batch_id).selectExpr(
            "batch_id",
            "keyword_rank",
            "keyword",
            f"batch_id - {first_batch_id} + 1 AS turn",
        )
        return self._ask(batches, math.ceil(num_keywords / batch_size), model)

    def _ask(self, batches: DataFrame, num_calls: int, model: Model) -> CallStats:
        """Execute the calls with ``turn`` 1 to ``num_calls``, committing the results in chunks."""
        made = failed = 0
        for chunk in _iter_batch_chunks(
            batches, num_calls, model.calls_per_commit or num_calls
        ):
            stats = self._store(call_model(chunk, model), model.identity)
            made = made + stats.made
            failed = failed + stats.failed
            logger.info("made %d of %d model calls, %d failed", made, num_calls, failed)
        return CallStats(made, failed)

    def _store(self, calls: DataFrame, model_identity: str | None) -> CallStats:
        calls = calls.withColumn("model", F.lit(model_identity).cast("string"))
        observation = Observation()
        metrics = named_exprs(
            made="count(*)",
            failed=f"count_if({CALL_FAILED})",
            next_batch_id=f"greatest(max(batch_id) + 1, {self.next_batch_id()})",
        )
        self.table.add(calls.observe(observation, *metrics), notes=observation)
        return CallStats(observation.get["made"], observation.get["failed"])


def _iter_batch_chunks(
    batches: DataFrame, num_calls: int, chunk_size: int
) -> Iterator[DataFrame]:
    """Yield chunks of ``chunk_size`` calls in ``turn`` order. Each scans only its own rows."""
    if num_calls > chunk_size:
        spark = batches.sparkSession
        folder = f"{create_scratch_folder(spark)}/pending"
        chunked_df = batches.withColumn(
            "instalment", F.expr(f"(turn - 1) DIV {chunk_size}")
        )
        chunked_df.write.partitionBy("instalment").parquet(folder)
        for chunk_id in range(math.ceil(num_calls / chunk_size)):
            yield spark.read.schema(batches.schema).parquet(
                f"{folder}/instalment={chunk_id}"
            )
    elif num_calls:
        yield batches
