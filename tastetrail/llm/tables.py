"""Corpus schemas and reader. A corpus is a directory with one Parquet table per content type."""

import math

from pyspark.sql import DataFrame, SparkSession

from tastetrail.storage.location import Location

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_TASK_BYTES = 512 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema.

    A single medium-sized file usually has one row group and would be processed by one task, so it
    is repartitioned by id. All other tables keep their input partitioning.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    file_size = Location(spark, path).file_size() or 0
    if not _TASK_BYTES < file_size <= _ROW_GROUP_BYTES:
        return df
    n_partitions = min(
        spark.sparkContext.defaultParallelism, math.ceil(file_size / _TASK_BYTES)
    )
    return df.repartition(n_partitions, df.columns[0])
