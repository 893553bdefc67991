import pytest
from pyspark.sql import functions as F

from tastetrail.llm.stages import run_with_checkpoints
from tastetrail.llm.tables import SCHEMAS
from tests.llm.support import make_doc
from tests.support import get_file_mtimes, write_parquet


def test_reruns_only_incomplete_or_stale_stages(spark, tmp_path):
    output_dir = tmp_path / "output"
    executed_stages = []

    def write_documents(filename, *ids):
        path = tmp_path / "documents.parquet" / filename
        write_parquet(path, SCHEMAS["documents"], [make_doc(n, "text") for n in ids])

    def make_filter_stage(name, condition):
        def stage(spark, docs, corpus_dir):
            executed_stages.append(name)
            return docs.filter(condition)

        return name, stage

    def run_and_count_rows(last_condition):
        executed_stages.clear()
        stages = [
            make_filter_stage("positive", "doc_id > 0"),
            make_filter_stage("odd", last_condition),
        ]
        return [
            result.rows
            for result in run_with_checkpoints(
                spark, stages, str(tmp_path), str(output_dir)
            )
        ]

    write_documents("a.parquet", 0, 1, 2)
    with pytest.raises(Exception, match="stopped while writing"):
        run_and_count_rows(F.raise_error("stopped while writing").isNull())
    assert (run_and_count_rows("doc_id % 2 = 1"), executed_stages) == ([2, 1], ["odd"])

    checkpoint_mtimes = get_file_mtimes(output_dir)
    assert (run_and_count_rows("doc_id % 2 = 1"), executed_stages) == ([2, 1], [])
    assert get_file_mtimes(output_dir) == checkpoint_mtimes

    write_documents("b.parquet", 3)
    assert (run_and_count_rows("doc_id % 2 = 1"), executed_stages) == (
        [3, 2],
        ["positive", "odd"],
    )
    assert checkpoint_mtimes.items() < get_file_mtimes(output_dir).items()
