"""Tests for genre model calls: batching, concurrency limits, failures and restarts."""

import json
import os
import time

import pytest
from pyspark import TaskContext

from tastetrail.classification.call_log import CallStats, CallLog
from tastetrail.classification.calls import assign_batches, build_requests
from tastetrail.classification.models import Model, build_label_model
from tastetrail.classification.prompt import INSTRUCTION
from tastetrail.domain import GENRES
from tastetrail.errors import ConfigError
from tastetrail.plans.mapping import classify_vocabulary
from tastetrail.queries.classification import classify_keywords, keyword_batches
from tastetrail.queries.expected import build_expected_sql
from tests.support import (
    ScriptedModel,
    row_multiset,
    run_duckdb_query,
    row_traffic,
    rows,
    search,
    table,
)


def make_keyword_df(spark, keywords):
    return table(spark, "keyword string", [(keyword,) for keyword in keywords])


@pytest.fixture(scope="module")
def expected_batches(data_dir):
    ranked = run_duckdb_query(
        data_dir, build_expected_sql("top_keywords") + " ORDER BY keyword_rank"
    )
    keywords = ranked["keyword"].to_pylist()
    return {
        start // 20: keywords[start : start + 20]
        for start in range(0, len(keywords), 20)
    }


def test_prompt_contains_batch_keywords_as_only_json_array(
    spark, data_dir, expected_batches
):
    batches = keyword_batches(spark, data_dir).collect()
    assert {batch.batch_id: batch.keywords for batch in batches} == expected_batches
    for batch in batches:
        instruction, bracket, rest = batch.prompt.partition("[")
        assert bracket + rest == json.dumps(
            batch.keywords, ensure_ascii=False, separators=",:"
        )
        assert all(genre in instruction for genre in GENRES)


def test_special_characters_round_trip_through_prompt_and_response(spark, tmp_path):
    keywords = sorted(
        ["", " ", 'say "hi"', "a\\", "[x,]", "{y,}", "two\nlines", "ữ", "🎬", "null"]
    )
    ranked_df = table(
        spark, "keyword_rank int, keyword string", enumerate(keywords, start=1)
    )
    requests = (
        build_requests(assign_batches(ranked_df, batch_size=4))
        .orderBy("batch_id")
        .collect()
    )
    prompt_keywords = [
        json.loads(request.prompt.removeprefix(INSTRUCTION)) for request in requests
    ]
    assert prompt_keywords == [keywords[:4], keywords[4:8], keywords[8:]]

    labels_df = table(
        spark, "keyword_labels", [(keyword, f"is {keyword}") for keyword in keywords]
    )
    call_log = CallLog(spark, str(tmp_path))
    call_log.classify(
        ranked_df, ["keyword_rank"], build_label_model(labels_df), batch_size=4
    )
    assert rows(call_log.mapping()) == rows(labels_df)


def test_label_model_returns_stored_labels(spark, data_dir, expected_batches):
    labels = dict(
        rows(run_duckdb_query(data_dir, "FROM keyword_labels WHERE genre <> ''")).keys()
    )
    calls = classify_keywords(spark, data_dir).collect()
    assert {call.batch_id: call.keywords for call in calls} == expected_batches
    for call in calls:
        items = [
            {"keyword": k, "genre": labels[k]} for k in call.keywords if k in labels
        ]
        assert (json.loads(call.response), call.call_error) == (items, None)


def test_failed_batch_has_null_genres_until_retried_on_restart(spark, tmp_path):
    log_df = table(
        spark, "search_log", [search(None, k) for k in [*"eeeddabc", "", None]]
    )
    stub = ScriptedModel(tmp_path, {"a": "Action", "e": "Horror"})

    mapping_df = classify_vocabulary(
        log_df, stub.model(fail_on="a"), str(tmp_path), batch_size=2
    )
    assert rows(mapping_df) == row_multiset(
        ("e", 3, 0, "Horror"),
        ("d", 2, 0, None),
        ("a", 1, 1, None),
        ("b", 1, 1, None),
        ("c", 1, 2, None),
    )
    assert stub.new_calls() == [["a", "b"], ["c"], ["e", "d"]]
    failures_df = (
        CallLog(spark, str(tmp_path / "calls")).read().filter("response IS NULL")
    )
    assert rows(failures_df.select("batch_id", "call_error")) == row_multiset(
        (1, "TimeoutError: no reply")
    )

    mapping_df = classify_vocabulary(log_df, stub.model(), str(tmp_path), batch_size=2)
    classified_df = mapping_df.select("keyword", "genre").dropna()
    assert rows(classified_df) == row_multiset(("a", "Action"), ("e", "Horror"))
    assert stub.new_calls() == [["a", "b"]]


def test_job_fails_fast_without_model(spark, tmp_path):
    with pytest.raises(ConfigError, match="no genre model"):
        classify_vocabulary(table(spark, "search_log", []), None, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_interrupted_run_resumes_from_last_commit(spark, tmp_path, monkeypatch):
    stub = ScriptedModel(tmp_path, {})
    args = (
        make_keyword_df(spark, "abcde"),
        ["keyword"],
        stub.model(calls_per_commit=2),
        1,
    )
    call_log = CallLog(spark, str(tmp_path / "calls"))
    commit = call_log.table.add

    def interrupt_after_commit(calls_df, **options):
        commit(calls_df, **options)
        raise InterruptedError

    monkeypatch.setattr(call_log.table, "add", interrupt_after_commit)
    with pytest.raises(InterruptedError):
        call_log.classify(*args)
    assert stub.new_calls() == [["a"], ["b"]]

    restarted_log = CallLog(spark, str(tmp_path / "calls"))
    assert restarted_log.classify(*args) == CallStats(made=3)
    assert stub.new_calls() == [["c"], ["d"], ["e"]]
    assert restarted_log.read().count() == restarted_log.next_batch_id() == 5


def test_row_io_per_call_is_bounded_across_many_commits(spark, tmp_path):
    num_calls = 50
    call_log = CallLog(spark, str(tmp_path / "calls"))
    model = ScriptedModel(tmp_path, {}).model(
        calls_per_commit=1, max_concurrent_calls=1
    )
    with row_traffic(spark, tmp_path / "events") as io_metrics:
        call_log.classify(
            make_keyword_df(spark, map(str, range(num_calls))), ["keyword"], model, 1
        )
    assert call_log.read().count() == num_calls
    assert max(io_metrics["read"], io_metrics["written"]) <= 6 * num_calls


def test_changing_labels_changes_model_identity(spark, tmp_path):
    def classify_with_label(genre):
        model = build_label_model(table(spark, "keyword_labels", [("a", genre)]))
        stats = call_log.classify(make_keyword_df(spark, "a"), ["keyword"], model)
        return stats.made, rows(call_log.mapping(model))

    call_log = CallLog(spark, str(tmp_path))
    assert classify_with_label("Action") == (1, row_multiset(("a", "Action")))
    assert classify_with_label(None) == (1, row_multiset())
    assert classify_with_label("Action") == (0, row_multiset(("a", "Action")))


def test_task_retry_stores_each_call_exactly_once(spark, tmp_path):
    def crash_on_first_attempt(request):
        attempt = TaskContext.get().attemptNumber()
        if request.keywords == ["c"] and attempt == 0:
            os._exit(1)
        return str(attempt)

    call_log = CallLog(spark, str(tmp_path))
    model = Model(crash_on_first_attempt, max_concurrent_calls=1)
    assert call_log.classify(
        make_keyword_df(spark, "abcd"), ["keyword"], model, 1
    ) == CallStats(4)
    assert rows(call_log.read()) == row_multiset(
        *((n, [k], "1", None) for n, k in enumerate("abcd"))
    )


def test_calls_respect_concurrency_limit(spark, tmp_path):
    def respond_with_delay(request):
        start = time.time()
        time.sleep(0.05)
        return json.dumps([start, time.time()])

    call_log = CallLog(spark, str(tmp_path))
    keywords_df = make_keyword_df(spark, map(str, range(24)))
    call_log.classify(
        keywords_df, ["keyword"], Model(respond_with_delay, max_concurrent_calls=2), 1
    )
    intervals = [json.loads(call.response) for call in call_log.read().collect()]
    assert len(intervals) == 24
    assert (
        max(sum(start <= ts < end for start, end in intervals) for ts, _ in intervals)
        <= 2
    )


def test_non_string_response_counts_as_failed_call(spark, tmp_path):
    call_log = CallLog(spark, str(tmp_path))
    stats = call_log.classify(
        make_keyword_df(spark, "a"), ["keyword"], Model(lambda request: None)
    )
    assert stats == CallStats(made=1, failed=1)


def test_retry_replaces_only_unresolved_calls(spark, tmp_path):
    resolved = [
        (1, ["a", "b"], None, "timeout"),
        (2, ["a", "b"], "[]", None),
        (3, ["c"], "[]", None),
    ]
    unresolved = [
        (0, ["b", "a"], None, None),
        (4, ["c"], "[", "cut off"),
        (5, ["d"], None, "busy"),
    ]
    stub = ScriptedModel(tmp_path, {"c": "Horror"})
    call_log = CallLog(spark, str(tmp_path / "calls"))
    call_log.adopt(table(spark, "model_responses", resolved + unresolved))

    assert call_log.retry_failed(stub.model(fail_on="d")) == CallStats(made=3, failed=1)
    assert stub.new_calls() == [["b", "a"], ["c"], ["d"]]
    assert call_log.retry_failed(stub.model()) == CallStats(made=1)
    assert call_log.retry_failed(stub.model()) == CallStats()
    assert stub.new_calls() == [["d"]]
    assert rows(call_log.read().filter("batch_id BETWEEN 1 AND 3")) == row_multiset(
        *resolved
    )
    assert call_log.read().count() == 6
    assert rows(call_log.mapping()) == row_multiset(("c", "Horror"))
