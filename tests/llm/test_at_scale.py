"""Tests for cluster-scale behavior: data skew handling and deterministic task retries."""

import pytest
from pyspark import TaskContext

from tastetrail.llm.chat import format_conversations
from tastetrail.llm.packing import pack_documents
from tastetrail.llm.quality import judge_quality
from tastetrail.llm.queries import TOKENIZER, build_default_mix
from tastetrail.llm.simhash import drop_near_duplicates
from tastetrail.llm.tokenizing import resolve_tokenizer_path
from tastetrail.session import settings
from tests.llm.support import make_doc, documents, generate_text, texts
from tests.support import row_traffic, rows

SIZE = 6000
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def one_conversation_per_source(docs):
    turns = docs.selectExpr(
        "hash(source) AS conv_id", "doc_id AS turn", "lang AS role", "text"
    )
    return format_conversations(turns, turns_per_part=64)


@pytest.mark.parametrize(
    ("operator", "rows_per_document"),
    [
        (judge_quality, 1),
        (drop_near_duplicates, 7),
        (lambda docs: build_default_mix(docs).documents(), 3),
        (one_conversation_per_source, 1),
    ],
)
def test_distributes_hot_key_across_tasks(spark, tmp_path, operator, rows_per_document):
    uniform_docs = [
        make_doc(n, generate_text(n, 20), source=str(n % 7))
        for n in range(SIZE)
        if n % 3
    ]
    docs = documents(
        spark,
        uniform_docs
        + [make_doc(n, generate_text(0), source="hot") for n in range(0, SIZE, 3)],
    )
    docs.write.parquet(str(tmp_path / "docs"))
    with settings(spark, MANY_PARTITIONS_CONF), row_traffic(
        spark, tmp_path / "events"
    ) as metrics:
        assert operator(spark.read.parquet(str(tmp_path / "docs"))).collect()
    assert metrics["most_fetched"] < rows_per_document * SIZE / 6


def test_packing_is_deterministic_on_task_retry(spark):
    def fail_once_after_packing(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    docs = texts(spark, [generate_text(n, n) for n in range(200)])
    packed = pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER), 1, capacity=128, pool_bytes=10_000
    )
    assert rows(packed.mapInArrow(fail_once_after_packing, packed.schema)) == rows(
        packed
    )
