"""Five-stage pipeline that turns raw documents into a packing layout for training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes only the previous stage's output. All but
the last return rows of ``docs`` with their columns unchanged, including any extra columns.
Texts are never truncated, and every stage accepts an empty DataFrame.

When run as a script, the pipeline checkpoints each stage, resumes after an interruption, and
outputs the sequences themselves instead of their layout.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tastetrail.llm import queries
from tastetrail.llm.language import filter_by_language
from tastetrail.llm.quality import filter_by_quality
from tastetrail.llm.simhash import drop_near_duplicates
from tastetrail.llm.stages import run_with_checkpoints
from tastetrail.llm.tables import read_corpus_table
from tastetrail.session import build_session
from tastetrail.storage.scratch import materialize_as_parquet

# Executor heaps have reached their limit by the last stage, leaving little memory for Python.
_POOL_BYTES = 3 * 1024 * 1024


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or do not clearly match a labelled language.

    Unlabelled documents are allowed, but if none is labelled, no language is known and all rows
    are dropped. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_language(docs, queries.train_default_language_model(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, very short, repetitive or outliers for their language and source.

    A null language or source forms its own group. Duplicate rows are either all kept or all
    dropped.
    """
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of near-duplicates.

    Identical rows count as duplicates, as do all texts without words.
    """
    return drop_near_duplicates(docs, **queries.SIMHASH_PARAMS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix, emitting each row zero to three times.

    A null source forms its own group, a null text has no words, and duplicate rows each count.
    """
    return queries.build_default_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per segment. Duplicates are all packed, and a null text is one end token."""
    return queries.build_default_packing_layout(docs, pool_bytes=_POOL_BYTES)


def build_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack as in :func:`pack_sequences` and return one row of padded token ids per sequence."""
    return queries.build_default_sequences(docs, pool_bytes=_POOL_BYTES)


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Turn a corpus into training sequences, and print each stage's row count and folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="where the results are kept; give it again to resume"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus_pipeline")
    stages = [*STAGES[:-1], ("sequences", build_sequences)]
    for name, row_count, path in run_with_checkpoints(
        spark, stages, args.corpus, args.output
    ):
        print(f"{name:20}{row_count:>14} {path}")


if __name__ == "__main__":
    main()
