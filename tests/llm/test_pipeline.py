import zlib
from collections import Counter

import numpy as np

import corpus_pipeline
from tastetrail.llm.tables import SCHEMAS
from tests.llm.support import make_doc, documents, generate_text, with_clashing_columns
from tests.support import write_parquet


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [make_doc(n, generate_text(n), "aa", "big") for n in range(80)]
    clean += [
        make_doc(n, generate_text(n, lang="bb"), "bb", "small") for n in range(80, 110)
    ]
    clean += [
        make_doc(110, generate_text(110), None, None),
        make_doc(None, generate_text(111)),
    ]
    clean += [make_doc(112, generate_text(112, 30_000), "aa", "big")]
    no_language = [
        make_doc(200, None),
        make_doc(201, ""),
        make_doc(202, "1 2 3 4 5 6 7 8 9 10 11"),
    ]
    low_quality = [
        make_doc(300, generate_text(300, 8)),
        make_doc(301, generate_text(301).replace(" ", "$$$ "), source="big"),
    ]
    duplicates = [clean[0], make_doc(400, clean[1][1].replace("\n", " "), source="big")]
    docs = with_clashing_columns(
        documents(spark, clean + no_language + low_quality + duplicates)
    )
    columns, id_counts_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        doc_starts_df = docs.filter("start = 0") if name == "packing" else docs
        id_counts_by_stage.append(
            Counter(row.doc_id for row in doc_starts_df.select("doc_id").collect())
        )
    for actual, expected in zip(
        id_counts_by_stage,
        [clean + low_quality + duplicates, clean + duplicates, clean],
        strict=False,
    ):
        assert actual == Counter(row[0] for row in expected)
    assert id_counts_by_stage[3].keys() <= id_counts_by_stage[2].keys()
    assert max(id_counts_by_stage[3].values()) == 3
    assert id_counts_by_stage[4] == id_counts_by_stage[3]


def test_built_sequences_match_packing_layout(spark, tmp_path):
    docs = documents(
        spark,
        [
            make_doc(0, None),
            *(make_doc(n, generate_text(n, 40 * n)) for n in range(1, 30)),
        ],
    )
    sequence_rows = corpus_pipeline.build_sequences(
        spark, docs, str(tmp_path)
    ).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequence_rows
    }
    segments = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
    assert {segment.sequence_id for segment in segments} == sequences.keys()
    assert {len(ids) for ids in sequences.values()} == {2048}
    for segment in segments:
        ids = sequences[segment.sequence_id][
            segment.offset : segment.offset + segment.length
        ]
        assert zlib.crc32(ids) == segment.ids_crc32


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", SCHEMAS["documents"], [])
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.count() == 0
    assert "sequence_id" in packed_df.columns
