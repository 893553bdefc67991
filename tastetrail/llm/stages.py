"""Run corpus pipeline stages with checkpoints, so an interruption loses only the current stage."""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tastetrail.llm.tables import read_corpus_table
from tastetrail.storage.location import Location
from tastetrail.storage.stamps import compute_fingerprint

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    """A stage's name, output row count and Parquet output path."""

    name: str
    rows: int
    path: str


def run_with_checkpoints(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus_dir: str,
    output_dir: str,
) -> list[StageResult]:
    """Apply named stages to a corpus's ``documents``, checkpointing each in ``output_dir``.

    A stage is skipped if it has already completed with the same input files and upstream stages.
    Stages are identified by name only, so a stage with changed settings needs a new name. Each
    attempt writes a new directory, and a commit marker beside it records the successful one.
    Nothing is overwritten.
    """
    root, results = Location(spark, output_dir), []
    docs = read_corpus_table(spark, corpus_dir, "documents")
    input_version = Location(spark, corpus_dir).signature(["documents.parquet"])
    for name, stage in stages:
        marker_name = f"{name}-{compute_fingerprint(input_version)[:16]}.json"
        if (marker := root.read_note(marker_name)) is None:
            marker = {"folder": f"{name}-{uuid.uuid4().hex}"}
            stage(spark, docs, corpus_dir).write.parquet((root / marker["folder"]).path)
            root.write_note(marker_name, marker)
        input_version = marker["folder"]
        checkpoint = root / marker["folder"]
        docs = spark.read.parquet(checkpoint.pattern)
        results.append(StageResult(name, docs.count(), checkpoint.path))
    return results
