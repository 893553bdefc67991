"""Streaming jobs for search events."""

from itertools import chain, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetrail.classification.call_log import CallLog
from tastetrail.classification.models import Model, require_model
from tastetrail.domain import BATCH_SIZE
from tastetrail.functions.columns import named_exprs
from tastetrail.operators import search, sessions
from tastetrail.operators.joins import Summary, lookup_join
from tastetrail.operators.ranking import get_top_n_per_group
from tastetrail.operators.responses import CALL_FAILED, get_answered_keywords, questions
from tastetrail.operators.trends import UNCLASSIFIED, compute_monthly_trends
from tastetrail.storage.scratch import materialize
from tastetrail.streaming.job import UpsertJob

_USER_DAY_KEY = ["user_id", "day"]
_SESSION_BOUND_COLUMNS = ("session_start", "session_end")
_MAX_DATE_RANGES = 8


class SearchTrendStream(UpsertJob):
    """Maintains each user's top keyword per month, with its genre and month-over-month trend.

    Counts never decrease, so the only candidates for a month's top keyword are the stored one and
    those whose counts changed in this batch. Trends are recomputed for all months of an affected
    user, so a late-arriving search can also update the following month's trend.
    """

    def __init__(self, spark: SparkSession, folder: str, mapping: DataFrame) -> None:
        super().__init__(spark, folder)
        self.mapping = mapping
        self.trends = self.table("trends", "user_id", "period")

    def changes(self, stream: DataFrame) -> DataFrame:
        return search.count_user_keywords(search.with_period(stream))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        candidates = self.staged(batch)
        if self.trends.exists(before=batch_id):
            stored_trends = self.trends.read(
                before=batch_id, of=candidates.select("user_id")
            )
            candidates = candidates.unionByName(
                stored_trends.select(*candidates.columns)
            )
        self.trends.add(
            compute_monthly_trends(
                search.get_monthly_top_keywords(candidates), self.mapping
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.trends.read()


class GenreDemandStream(UpsertJob):
    """Counts searches per genre in sliding event-time windows, using the device timestamp."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        mapping: DataFrame,
        window_duration: str = "24 hours",
        slide_duration: str = "6 hours",
    ) -> None:
        super().__init__(spark, folder)
        self.mapping = mapping
        self.window = F.window("searched_at", window_duration, slide_duration)
        self.demand = self.table("demand", "span_start", "genre")

    def changes(self, stream: DataFrame) -> DataFrame:
        searches = stream.select("search_id", "keyword", "searched_at")
        return (
            lookup_join(
                searches,
                search.filter_classified_keywords(self.mapping),
                "keyword",
                "left",
            )
            .fillna(UNCLASSIFIED, ["genre"])
            .groupBy(self.window, "genre")
            .agg(*named_exprs(searches="count(*)"))
            .selectExpr("window.start AS span_start", "genre", "searches")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.demand.add(batch, batch_id)

    def result(self) -> DataFrame:
        return self.demand.read()


class SessionStream(UpsertJob):
    """Maintains search sessions, including open ones. Late events can extend or merge sessions.

    Spark's session windows require a watermark and would drop late events. This job stores the
    events instead, and each batch rebuilds the sessions for the user-days it affects. Both tables
    are sorted by day and user, so scans skip other days. Processing by day also mitigates skew by
    spreading a very active user across many tasks.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_minutes: int = sessions.GAP_MINUTES
    ) -> None:
        super().__init__(spark, folder)
        self.gap_minutes = gap_minutes
        self.events = self.table("events", order=["day", "user_id"])
        self.sessions = self.table(
            "sessions", "user_id", "session_start", order=["first_day", "user_id"]
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return sessions.select_session_events(stream).withColumn(
            "day", F.to_date("searched_at")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.events.add(batch, batch_id)
        new_events = self.events.written_at(batch_id)
        if not self.sessions.exists(before=batch_id):
            self.sessions.add(
                _with_date_bounds(
                    sessions.sessionize_searches(new_events, self.gap_minutes)
                ),
                batch_id,
            )
            return
        affected_days = self._days_within_reach(new_events)
        # Sessions never shrink, so the latest version overlaps every day an older version did.
        overlap_predicate = _build_overlap_predicate(
            affected_days, "first_day", "last_day"
        )
        stored_sessions = self.sessions.read(
            batch_id, affected_days.rows.select("user_id"), overlap_predicate
        )
        overlapping = lookup_join(
            _explode_by_day(stored_sessions.select("user_id", *_SESSION_BOUND_COLUMNS)),
            affected_days,
            _USER_DAY_KEY,
            "semi",
        )
        stale_sessions = materialize(overlapping.drop("day").distinct())
        events = self._events_of(affected_days.rows, stale_sessions)
        rebuilt_sessions = sessions.sessionize_searches(events, self.gap_minutes)
        updates = _with_date_bounds(
            rebuilt_sessions.unionByName(stale_sessions, allowMissingColumns=True)
        )
        self.sessions.add(updates, batch_id, removed="searches IS NULL")

    def result(self) -> DataFrame:
        return self.sessions.read().drop("first_day", "last_day")

    def _days_within_reach(self, events: DataFrame) -> Summary:
        gap = f"INTERVAL {self.gap_minutes} MINUTES"
        intervals = events.selectExpr(
            "user_id", f"searched_at - {gap}", f"searched_at + {gap}"
        )
        return _summarize_user_days(
            _explode_by_day(intervals.toDF("user_id", *_SESSION_BOUND_COLUMNS))
            .select(*_USER_DAY_KEY)
            .distinct()
        )

    def _events_of(self, user_days: DataFrame, intervals: DataFrame) -> DataFrame:
        """Read the stored events for the given user-days and for sessions extending beyond them."""
        scan_bounds = _summarize_user_days(
            user_days.unionByName(_explode_by_day(intervals), allowMissingColumns=True)
            .groupBy(*_USER_DAY_KEY)
            .agg(
                *named_exprs(
                    whole_day="any(session_start IS NULL)",
                    since="min(session_start)",
                    until="max(session_end)",
                )
            )
        )
        events = self.events.read(
            where=_build_overlap_predicate(scan_bounds, "day", "day")
        )
        return lookup_join(events, scan_bounds, _USER_DAY_KEY).filter(
            "whole_day OR searched_at BETWEEN since AND until"
        )


class KeywordClassificationStream(UpsertJob):
    """Classifies each keyword once, as soon as ``min_users`` distinct users have searched for it.

    The ``witnesses`` table stores only the first few user IDs per keyword. A keyword is sent to
    the model in the batch where it reaches the threshold, and is retried in the next batch if the
    call fails. A batch never needs to scan the mapping or the call log of earlier batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        min_users: int = 3,
        batch_size: int = BATCH_SIZE,
    ) -> None:
        super().__init__(spark, folder)
        self.model = require_model(model)
        self.min_users = min_users
        self.batch_size = batch_size
        self.witnesses = self.table("witnesses", "keyword")
        self.waiting = self.table("waiting")
        self.mapping = self.table("mapping")
        self.call_log = CallLog(spark, f"{folder}/calls")

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream.filter("user_id IS NOT NULL AND keyword <> ''").select(
            "keyword", "user_id"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.witnesses.add(self._grown_witnesses(batch, batch_id), batch_id)
        eligible = self.witnesses.written_at(batch_id).filter(
            f"size(users) >= {self.min_users}"
        )
        pending = eligible.select("keyword")
        if self.waiting.exists(before=batch_id):
            pending = pending.union(self.waiting.read(before=batch_id))

        first_call_id = self.mapping.notes(before=batch_id).get("next_call", 0)
        # A previous attempt at this batch may already have logged some responses.
        is_retry = self.call_log.next_batch_id() > first_call_id
        to_classify = self._unanswered(pending, first_call_id) if is_retry else pending
        calls = self.call_log.ask_for(
            to_classify, ["keyword"], self.model, self.batch_size
        )
        to_retry = (
            self._unanswered(pending, first_call_id)
            if calls.failed
            else pending.limit(0)
        )
        self.waiting.replace(to_retry, batch_id)

        successful_calls = self.call_log.read(first_call=first_call_id).filter(
            f"NOT {CALL_FAILED}"
        )
        keyword_genres = questions(successful_calls).selectExpr(
            "keyword", "nullif(genre, '') AS genre"
        )
        self.mapping.add(
            keyword_genres, batch_id, notes={"next_call": self.call_log.next_batch_id()}
        )

    def _grown_witnesses(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return updated ``(keyword, users)`` for batch keywords that were below ``min_users``."""
        first_users = get_top_n_per_group(
            batch.distinct(), ["keyword"], ["user_id"], self.min_users, "place"
        )
        batch_users = first_users.groupBy("keyword").agg(
            *named_exprs(users="collect_list(user_id)")
        )
        if not self.witnesses.exists(before=batch_id):
            return batch_users
        batch_users = self.staged(batch_users)
        stored_users = self.witnesses.read(
            before=batch_id, of=batch_users.select("keyword")
        )
        return (
            batch_users.join(stored_users.toDF("keyword", "earlier"), "keyword", "left")
            .filter(f"earlier IS NULL OR size(earlier) < {self.min_users}")
            .selectExpr(
                "keyword", "array_union(coalesce(earlier, array()), users) AS users"
            )
        )

    def _unanswered(self, keywords: DataFrame, first_call_id: int) -> DataFrame:
        answered = get_answered_keywords(self.call_log.read(first_call=first_call_id))
        return keywords.join(answered, "keyword", "anti")

    def result(self) -> DataFrame:
        return self.mapping.read()


def _explode_by_day(intervals: DataFrame) -> DataFrame:
    """Explode each session interval into one row per day it overlaps."""
    day_expr = "explode(sequence(to_date(session_start), to_date(session_end))) AS day"
    return intervals.selectExpr("*", day_expr)


def _with_date_bounds(intervals: DataFrame) -> DataFrame:
    """Add start and end dates, as Spark can skip Parquet pages by date but not by local time."""
    date_bounds = named_exprs(
        first_day="to_date(session_start)", last_day="to_date(session_end)"
    )
    return intervals.select("*", *date_bounds)


def _summarize_user_days(user_days: DataFrame) -> Summary:
    return Summary.of(user_days, *named_exprs(days="collect_set(unix_date(day))"))


def _build_overlap_predicate(user_days: Summary, start_col: str, end_col: str) -> str:
    """Build a SQL predicate that matches every interval overlapping any of the given days.

    To keep it simple enough for scan pruning, the days are merged into at most
    ``_MAX_DATE_RANGES`` ranges, split at the largest gaps. Other intervals may therefore match too.
    """
    days = sorted(user_days.measures["days"])
    largest_gaps = sorted(pairwise(days), key=lambda gap: gap[0] - gap[1])[
        : _MAX_DATE_RANGES - 1
    ]
    bounds = sorted([*days[:1], *chain(*largest_gaps), *days[-1:]])
    predicates = [
        f"{end_col} >= date_from_unix_date({first}) AND {start_col} <= date_from_unix_date({last})"
        for first, last in zip(bounds[::2], bounds[1::2], strict=True)
    ]
    return " OR ".join(predicates) or "false"
