"""Batch keywords into requests and call the model."""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from tastetrail.classification.models import Model, Request
from tastetrail.classification.prompt import INSTRUCTION, prompt
from tastetrail.domain import BATCH_SIZE
from tastetrail.functions.columns import named_exprs

CALL_SCHEMA = (
    "batch_id bigint, keywords array<string>, response string, call_error string"
)


def assign_batches(
    ranked_df: DataFrame, batch_size: int = BATCH_SIZE, first_batch_id: int = 0
) -> DataFrame:
    """Add a ``batch_id`` per group of consecutive ``keyword_rank``, from ``first_batch_id``."""
    return ranked_df.select(
        "*",
        *named_exprs(
            batch_id=f"{first_batch_id} + (keyword_rank - 1) DIV {batch_size}"
        ),
    )


def build_requests(keywords_df: DataFrame, instruction: str = INSTRUCTION) -> DataFrame:
    """Return one row per ``batch_id`` with its keywords in rank order, hints and prompt."""
    hint_expr = "hint" if "hint" in keywords_df.columns else "string(NULL) AS hint"
    return (
        keywords_df.groupBy("batch_id")
        .agg(
            *named_exprs(
                entries=f"sort_array(collect_list(struct(keyword_rank, keyword, {hint_expr})))"
            )
        )
        .select(
            "batch_id", *named_exprs(keywords="entries.keyword", hints="entries.hint")
        )
        .withColumn("prompt", prompt("keywords", instruction))
    )


def call_model(keywords_df: DataFrame, model: Model) -> DataFrame:
    """Call the model once per batch of ``(batch_id, keyword_rank, keyword)`` rows.

    Calls are sequential within a task, so the partition count limits concurrency. Every action on
    the result calls the model again, so write it to storage before using it.
    """
    if model.add_hints:
        keywords_df = model.add_hints(keywords_df)
    partitioned_df = keywords_df.repartition(model.max_concurrent_calls, "batch_id")
    requests = build_requests(partitioned_df, model.instruction)
    return requests.mapInArrow(
        partial(_process_request_batches, model.answer, model.instruction), CALL_SCHEMA
    )


def _process_request_batches(
    answer: Callable[[Request], str],
    instruction: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        requests = (
            Request(**row, instruction=instruction) for row in batch.to_pylist()
        )
        results = [_try_model_call(answer, request) for request in requests]
        yield pa.record_batch(
            {
                "batch_id": batch["batch_id"],
                "keywords": batch["keywords"],
                "response": pa.array(
                    [response for response, _ in results], pa.string()
                ),
                "call_error": pa.array([error for _, error in results], pa.string()),
            }
        )


def _try_model_call(
    answer: Callable[[Request], str], request: Request
) -> tuple[bytes | None, bytes | None]:
    """Return UTF-8 ``(response, error)``, catching exceptions so one call cannot fail the job."""
    try:
        response = answer(request)
        if not isinstance(response, str):
            raise TypeError(
                f"the model returned {type(response).__name__} and not text"
            )
    except Exception as error:
        return None, f"{type(error).__name__}: {error}".encode(errors="replace")
    return response.encode(errors="replace"), None
