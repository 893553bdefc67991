"""Tests for streaming jobs with late-arriving data, restarts and crash recovery."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tastetrail.classification.models import build_label_model
from tastetrail.session import settings
from tastetrail.sources.day_files import read_day_file_stream
from tastetrail.sources.tables import SCHEMAS
from tastetrail.streaming import search as search_jobs
from tastetrail.streaming import viewing as viewing_jobs
from tests.support import (
    ScriptedModel,
    april_date,
    row_multiset,
    make_log_line,
    row_traffic,
    rows,
    search,
    table,
    view,
    write_parquet,
    write_text,
)


class MicroBatchFeeder:
    """Feeds micro-batches to a streaming job, restarting the job for each batch."""

    def __init__(self, spark, folder, schema, job_class, *job_args):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.job_class = job_class
        self.arguments = job_args
        self.deliveries = 0

    def deliver(self, *records, crash=False):
        """Process the records as one micro-batch and return the job's result.

        With ``crash``, the first attempt fails after writing the batch but before
        committing it to the checkpoint, so the restarted job replays the batch.
        """
        self.deliveries += 1
        write_parquet(
            self.folder / "in" / f"{self.deliveries}.parquet", self.schema, records
        )
        stream = self.spark.readStream.schema(SCHEMAS[self.schema]).parquet(
            str(self.folder / "in")
        )

        class CrashingJob(self.job_class):
            def apply(self, batch_df, batch_id):
                super().apply(batch_df, batch_id)
                raise InterruptedError("power cut")

        job_args = self.spark, str(self.folder / "job"), *self.arguments
        if crash:
            with pytest.raises(StreamingQueryException, match="power cut"):
                CrashingJob(*job_args).catch_up(stream)
        return self.job_class(*job_args).catch_up(stream)


def timestamp_at_minute(minutes, seconds=0):
    return datetime(2022, 6, 1) + timedelta(minutes=minutes, seconds=seconds)


@pytest.fixture
def labels(spark):
    return table(spark, "keyword_labels", [("a", "Action"), ("h", "Horror"), ("x", "")])


def test_active_day_spanning_batches_is_counted_once(spark, tmp_path):
    feeder = MicroBatchFeeder(
        spark, tmp_path, "content_log", viewing_jobs.ContentFactStream
    )
    feeder.deliver(view("A", 2, "VOD", 5), view("B", 2, "SPORT", 1))
    fact_df = feeder.deliver(
        view("A", 2, "SPORT", 4), view("A", 1, "SPORT", 4), crash=True
    )
    assert rows(fact_df) == row_multiset(
        ("A", 0, 5, 0, 8, 0, 2, 2, "Thể Thao", "Low"),
        ("B", 0, 0, 0, 1, 0, 1, 1, "Thể Thao", "Low"),
    )
    upserted_df = viewing_jobs.ContentFactStream(
        spark, str(tmp_path / "job")
    ).fact.written_at(1)
    assert rows(upserted_df.select("contract")) == row_multiset(("A",))


def test_deduplicates_records_across_restarts(spark, tmp_path):
    first_record = view("A", 1, "VOD", 5, record_id=1)
    late_record = view(None, 1, "VOD", None, record_id=2, days_late=2)
    feeder = MicroBatchFeeder(
        spark, tmp_path, "content_log", viewing_jobs.CategoryTotalsStream
    )
    feeder.deliver(first_record, first_record, crash=True)
    feeder.deliver(late_record, first_record, crash=True)
    assert rows(feeder.deliver(first_record, late_record)) == row_multiset(
        (april_date(1), "Phim Truyện", 2, 5, 1)
    )


def test_each_day_file_is_ingested_exactly_once(spark, tmp_path):
    def run_ingest():
        job = viewing_jobs.DayFileIngest(spark, str(tmp_path / "job"))
        job.catch_up(
            read_day_file_stream(spark, str(tmp_path / "in"), files_per_batch=1)
        )
        return job

    # The truncated JSON line is synthetic test data.
    write_text(
        tmp_path / "in" / "20220405.json",
        "\n".join([make_log_line("A"), make_log_line("A"), " ", '{"_sou']),
    )
    write_text(tmp_path / "in" / "20220431.json", make_log_line("X"))
    run_ingest()
    write_text(tmp_path / "in" / "20220401.json", make_log_line(None, duration=7))
    job = run_ingest()

    assert rows(job.result()) == row_multiset(
        (april_date(5), 2, 1, 1, 2), (april_date(1), 1, 0, 0, 7)
    )
    quarantine_df = (
        job.stored_lines().filter("zone = 'quarantine'").select("file_name", "raw_line")
    )
    assert rows(quarantine_df) == row_multiset(("20220405.json", '{"_sou'))


def test_late_search_updates_next_month_trend(spark, tmp_path, labels):
    feeder = MicroBatchFeeder(
        spark, tmp_path, "search_log", search_jobs.SearchTrendStream, labels
    )
    trends_df = feeder.deliver(
        *(search("u", k, "202112") for k in "ah"), search("u", "a", "202201")
    )
    assert ("u", "202201", "a", 1, "Action", "Action", "Unchanged") in rows(trends_df)
    trends_df = feeder.deliver(
        search("u", "h", "202112"), search("u", "h", "202203"), crash=True
    )
    assert rows(trends_df) == row_multiset(
        ("u", "202112", "h", 2, "Horror", None, None),
        ("u", "202201", "a", 1, "Action", "Horror", "Changed"),
        ("u", "202203", "h", 1, "Horror", None, None),
    )


def test_genre_demand_counts_each_search_in_four_sliding_windows(
    spark, tmp_path, labels
):
    feeder = MicroBatchFeeder(
        spark, tmp_path, "search_log", search_jobs.GenreDemandStream, labels
    )
    feeder.deliver(
        search("u", "a", at=timestamp_at_minute(360)), search("u", "a", at=None)
    )
    demand_df = feeder.deliver(
        search(None, "a", at=timestamp_at_minute(360, seconds=-1)), crash=True
    )
    expected_counts = {-18: 1, -12: 2, -6: 2, 0: 2, 6: 1}
    assert rows(demand_df) == row_multiset(
        *(
            (timestamp_at_minute(60 * hour), "Action", n)
            for hour, n in expected_counts.items()
        )
    )


def test_late_search_merges_two_sessions(spark, tmp_path):
    feeder = MicroBatchFeeder(spark, tmp_path, "search_log", search_jobs.SessionStream)
    duplicate = search("u", "b", at=timestamp_at_minute(20))
    sessions_df = feeder.deliver(
        search("u", "a", at=timestamp_at_minute(-40)),
        duplicate,
        search("u", "c", at=timestamp_at_minute(50, seconds=1)),
    )
    assert sessions_df.count() == 3
    feeder.deliver(search("u", "a", at=timestamp_at_minute(-10)), duplicate, crash=True)
    assert rows(
        feeder.deliver(search("u", None, at=timestamp_at_minute(-70)))
    ) == row_multiset(
        ("u", timestamp_at_minute(-70), timestamp_at_minute(20), 4, 2, None, "b"),
        ("u", timestamp_at_minute(50, 1), timestamp_at_minute(50, 1), 1, 1, "c", "c"),
    )


def test_session_can_span_multiple_days(spark, tmp_path):
    searches = [
        search("kiosk", str(n % 7), at=timestamp_at_minute(25 * n)) for n in range(400)
    ]
    feeder = MicroBatchFeeder(spark, tmp_path, "search_log", search_jobs.SessionStream)
    feeder.deliver(*searches[:200], *searches[201:399])
    feeder.deliver(searches[399])
    assert rows(feeder.deliver(searches[200])) == row_multiset(
        (
            "kiosk",
            timestamp_at_minute(0),
            timestamp_at_minute(25 * 399),
            400,
            7,
            "0",
            "0",
        )
    )


def test_classifies_each_keyword_once_and_retries_failed_calls(spark, tmp_path):
    model_stub = ScriptedModel(tmp_path, {"a": "Action", "b": "Horror"})
    job_class = search_jobs.KeywordClassificationStream
    feeder = MicroBatchFeeder(
        spark, tmp_path, "search_log", job_class, model_stub.model(fail_on="b"), 3, 1
    )

    feeder.deliver(
        *(search(user, keyword) for user in ["1", "1", "2", None] for keyword in "abcd")
    )
    assert model_stub.new_calls() == []
    mapping_df = feeder.deliver(
        *(search("3", keyword) for keyword in "abc"), search("2", "d")
    )
    assert rows(mapping_df) == row_multiset(("a", "Action"), ("c", None))
    assert model_stub.new_calls() == [["a"], ["b"], ["c"]]

    feeder.arguments = model_stub.model(), 3, 1
    mapping_df = feeder.deliver(search("4", "a"), search("4", "c"), crash=True)
    assert rows(mapping_df) == row_multiset(
        ("a", "Action"), ("b", "Horror"), ("c", None)
    )
    assert model_stub.new_calls() == [["b"]]


def test_peak_daily_count_is_exact_over_long_history(spark, tmp_path):
    feeder = MicroBatchFeeder(
        spark, tmp_path, "content_log", viewing_jobs.ContentFactStream
    )
    feeder.deliver(*(view("A", day) for day in range(20_000)), view("A", 7))
    fact_df = feeder.deliver(view("A", 7), view("A", 8))
    assert rows(fact_df.select("totaldevices", "activedays")) == row_multiset(
        (3, 20_000)
    )


@pytest.mark.parametrize("job", ["fact", "trends", "sessions", "keywords"])
def test_small_batch_avoids_full_history_scan(spark, tmp_path, labels, job):
    history_size = 100_000
    history = [
        (
            view(f"c{n // 3}", n % 3)
            if job == "fact"
            else search(
                f"u{n % 50_000}", f"k{n // 3}", at=timestamp_at_minute(n), search_id=n
            )
        )
        for n in range(history_size)
    ]
    feeder_args_by_job = {
        "fact": ("content_log", viewing_jobs.ContentFactStream),
        "trends": ("search_log", search_jobs.SearchTrendStream, labels),
        "sessions": ("search_log", search_jobs.SessionStream),
        "keywords": (
            "search_log",
            search_jobs.KeywordClassificationStream,
            build_label_model(labels),
        ),
    }
    feeder = MicroBatchFeeder(spark, tmp_path, *feeder_args_by_job[job])
    assert feeder.deliver(*history).count() >= history_size // 3
    with row_traffic(spark, tmp_path / "events") as metrics:
        feeder.deliver(history[history_size // 2])
    assert 0 < metrics["read"] < history_size / 10
    assert metrics["shuffled"] < 100
    assert metrics["written"] < 10


def test_hot_keyword_is_reduced_before_joins_to_avoid_skew(spark, tmp_path, labels):
    job_class = search_jobs.KeywordClassificationStream
    feeder = MicroBatchFeeder(
        spark, tmp_path, "search_log", job_class, build_label_model(labels)
    )
    feeder.deliver(*(search(user, "a") for user in "123"))
    disabled_optimizations = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    skewed_batch = [
        search(str(n), "h" if n % 2 else f"k{n % 100}") for n in range(40_000)
    ]
    with settings(spark, disabled_optimizations), row_traffic(
        spark, tmp_path / "events"
    ) as metrics:
        mapping_df = feeder.deliver(*skewed_batch)
    assert mapping_df.count() == 2 + 50
    assert metrics["most_fetched"] < 0.3 * len(skewed_batch)
