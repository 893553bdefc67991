"""Helpers for building small test tables and comparing results."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastetrail.classification.models import Model
from tastetrail.sources.tables import SCHEMAS


def april_date(day: int) -> date:
    """Return the date for ``day``, where 1 is 2022-04-01. The result may fall outside April."""
    return date(2022, 3, 31) + timedelta(day)


def make_arrow_table(schema: str, values) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, v, strict=True)) for v in values], arrow_schema
    )


def table(spark, schema: str, values) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or an archive table name."""
    return spark.createDataFrame(
        make_arrow_table(schema, values), SCHEMAS.get(schema, schema)
    )


def write_parquet(path: Path, schema: str, values) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, values), path)


def write_text(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def view(
    contract, day, app="VOD", duration=1, mac="m", *, record_id=0, days_late=0
) -> tuple:
    """Build a viewing log row."""
    received_at = datetime.combine(april_date(day + days_late), datetime.min.time())
    return record_id, april_date(day), contract, mac, app, duration, received_at


def search(user_id, keyword, folder="20220601", *, at=None, search_id=0) -> tuple:
    """Build a search log row."""
    return search_id, folder, user_id, keyword, at, "web"


def make_log_line(contract, app="VOD", duration=1, mac="m") -> str:
    """Build a JSON line for a daily viewing log file."""
    fields = {
        "Contract": contract,
        "Mac": mac,
        "AppName": app,
        "TotalDuration": duration,
    }
    return json.dumps({"_source": fields})


def answer(*items: tuple) -> str:
    """Build a JSON model response from ``(keyword, genre)`` pairs."""
    return json.dumps(
        [{"keyword": keyword, "genre": genre} for keyword, genre in items]
    )


def rows(result: DataFrame | pa.Table) -> Counter:
    """Collect a result into a multiset of tuples, rounding doubles to nine decimal places."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return row_multiset(
        *zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def row_multiset(*values: tuple) -> Counter:
    """Build a multiset of expected rows in the format returned by :func:`rows`."""

    def normalize_value(value):
        if isinstance(value, float):
            return round(value, 9)
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize_value, row)) for row in values)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in an archive directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return each file's modification time so tests can check that nothing was rewritten."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@contextmanager
def row_traffic(spark, folder: Path) -> Iterator[Counter]:
    """Collect Spark task metrics for the ``with`` block. The counter is populated on exit.

    ``read``, ``shuffled`` and ``written`` are total row counts. ``most_fetched`` is the maximum
    number of shuffle records read by one task, and ``most_memory`` is the highest peak execution
    memory (bytes used for sorts, joins and aggregations) of any task. Metrics are parsed from an
    event log written to ``folder``, which must not already exist.
    """
    folder.mkdir()
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf()
    for conf_key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(conf_key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    metrics = Counter()
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_bytes().splitlines()):
        if task_metrics := event.get("Task Metrics"):
            metrics["read"] += task_metrics["Input Metrics"]["Records Read"]
            metrics["shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["written"] += task_metrics["Output Metrics"]["Records Written"]
            metrics |= Counter(
                most_fetched=task_metrics["Shuffle Read Metrics"]["Total Records Read"]
            )
            metrics |= Counter(most_memory=task_metrics["Peak Execution Memory"])


class ScriptedModel:
    """Fake model that responds from a dict, fails on given keywords and logs its calls to a file."""

    def __init__(self, folder: Path, genres: dict[str, str]) -> None:
        self.diary = folder / "model_diary"
        self.diary.touch()
        self.genres = genres
        self.calls_seen = 0

    def model(self, fail_on=(), **limits) -> Model:
        call_log_path = str(self.diary)
        genres = self.genres

        def respond(request):
            with open(call_log_path, "a") as file:
                file.write(json.dumps(request.keywords) + "\n")
            if set(fail_on) & set(request.keywords):
                raise TimeoutError("no reply")
            items = [
                {"keyword": k, "genre": genres[k]}
                for k in request.keywords
                if k in genres
            ]
            return f"Here you are:\n```json\n{json.dumps(items)}\n```"

        return Model(respond, **limits)

    def new_calls(self) -> list[list[str]]:
        """Return the keyword lists requested since this method was last called, in sorted order."""
        entries = self.diary.read_text().splitlines()
        new_entries, self.calls_seen = entries[self.calls_seen :], len(entries)
        return [json.loads(entry) for entry in sorted(new_entries)]
