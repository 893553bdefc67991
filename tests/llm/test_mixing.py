from collections import Counter

import pytest

from tastetrail.llm.mixing import cyclic_weights, mix_sources
from tastetrail.llm.queries import build_default_mix
from tastetrail.session import settings
from tests.llm.support import (
    make_doc,
    documents,
    uses_python_udf,
    with_clashing_columns,
)
from tests.support import row_multiset, rows, table

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def corpus(spark, **documents_per_source):
    sources = Counter(documents_per_source).elements()
    return documents(
        spark,
        [make_doc(n, "w " * (1 + n % 5), source=s) for n, s in enumerate(sources)],
    )


def test_cyclic_weights_use_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [make_doc(1, "", source=s) for s in ["😀", None, "a", "\uffff", "B", "a"]],
    )
    expected = [("B", 1.0), ("a", 2.0), ("\uffff", 3.0), ("😀", 1.0), (None, 2.0)]
    assert rows(cyclic_weights(docs, [1, 2, 3])) == row_multiset(*expected)


def test_redistributes_excess_budget_and_interleaves_sources_proportionally(spark):
    with settings(spark, NO_COALESCE_CONF):
        mix = build_default_mix(corpus(spark, a=420, b=70, c=10))
        report = mix.report()
        schedule = mix.schedule().orderBy("mixed_words").collect()
    assert not uses_python_udf(report)
    # Source c hits its cap immediately; b only does so after c's excess is redistributed.
    targets = {"a": 780, "b": 630, "c": 90}
    assert dict(report.select("source", "target").distinct().collect()) == targets
    word_counts = Counter()
    for row in schedule:
        word_counts[row.source] += row.size
        assert row.mixed_words == word_counts.total()
        assert row.finish == pytest.approx(
            word_counts[row.source] / targets[row.source]
        )
        assert all(
            -1e-9 <= row.finish * targets[s] - word_counts[s] <= 5 for s in targets
        )
    assert 1500 - 5 < word_counts.total() <= 1500
    assert dict(report.groupBy("source").sum("taken").collect()) == word_counts
    assert (
        report.filter("taken > 3 * size OR (source = 'a' AND times > 1)").count() == 0
    )


def test_mix_is_deterministic_across_partitionings(spark):
    docs = corpus(spark, a=100, b=40)
    assert rows(build_default_mix(docs).report()) == rows(
        build_default_mix(docs.repartition(7)).report()
    )


def test_output_counts_match_report_with_duplicates_and_nulls(spark):
    values = [make_doc(1, "same words here", source="a")] * 40 + [
        make_doc(1, "other", source=None)
    ] * 7
    values += [
        make_doc(None, "no id", source=None),
        make_doc(2, None, source="a"),
        make_doc(3, "", source="z"),
    ]
    docs = with_clashing_columns(documents(spark, values))
    mix = build_default_mix(docs)
    report = mix.report().collect()
    mixed_df = mix.documents()
    assert len(report) == len(values)
    assert {row.source: row.target for row in report} == {"a": 102, None: 27, "z": 0}
    assert mixed_df.columns == docs.columns
    expected = [(row.doc_id, row.source) for row in report for _ in range(row.times)]
    assert rows(mixed_df.select("doc_id", "source")) == row_multiset(*expected)
    assert expected.count((1, "a")) == 34


def test_oversized_budget_caps_weighted_sources_at_max_epochs(spark):
    docs = documents(
        spark,
        [make_doc(1, "w " * 200_000, source="a"), make_doc(2, "w", source="unlisted")],
    )
    weights = table(
        spark, "source string, weight double", [("a", 0.3), ("absent", 1.0)]
    )
    report = mix_sources(docs, weights, budget_share=10, max_epochs=2).report()
    assert rows(report.select("doc_id", "taken")) == row_multiset((1, 400_000), (2, 0))


def test_empty_input_returns_empty_mix(spark):
    mix = build_default_mix(documents(spark, []))
    assert mix.report().count() == mix.documents().count() == 0
