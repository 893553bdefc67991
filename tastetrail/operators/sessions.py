"""Group each user's searches into sessions separated by an inactivity gap."""

from pyspark.sql import DataFrame

from tastetrail.functions.columns import named_exprs
from tastetrail.operators.joins import lookup_join
from tastetrail.storage.scratch import materialize

GAP_MINUTES = 30


def select_session_events(log: DataFrame) -> DataFrame:
    """Select the deduplication columns of searches that have a user ID and a timestamp."""
    valid_events = log.filter("user_id IS NOT NULL AND searched_at IS NOT NULL")
    return valid_events.select("user_id", "searched_at", "search_id", "keyword")


def sessionize_searches(log: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Return one row per session with its start, end, counts and first and last keyword.

    Events are bucketed into time slots of ``gap_minutes``, so session boundaries fall only between
    slots. The window functions process one row per user and slot, so their input is bounded by the
    time range even for a high-volume user such as a kiosk.
    """
    epoch_minutes_sql = "timestampdiff(MINUTE, TIMESTAMP_NTZ '0001-01-01', searched_at)"
    slot_cols = named_exprs(slot=f"{epoch_minutes_sql} DIV {gap_minutes}")
    events = materialize(select_session_events(log).distinct().select("*", *slot_cols))
    window_sql = "OVER (PARTITION BY user_id ORDER BY slot)"
    same_session_sql = (
        f"opens <= lag(closes) {window_sql} + INTERVAL {gap_minutes} MINUTES"
    )
    slots = (
        events.groupBy("user_id", "slot")
        .agg(*named_exprs(opens="min(searched_at)", closes="max(searched_at)"))
        .select("*", *named_exprs(continues=same_session_sql))
        .select(
            "user_id",
            "slot",
            *named_exprs(session_start=f"max(if(continues, NULL, opens)) {window_sql}"),
        )
    )
    sort_key = "struct(searched_at, search_id, keyword IS NULL, keyword)"
    return (
        lookup_join(events, slots, ["user_id", "slot"])
        .groupBy("user_id", "session_start")
        .agg(
            *named_exprs(
                session_end="max(searched_at)",
                searches="count(*)",
                keyword_count="count(DISTINCT keyword)",
                first_keyword=f"min({sort_key}).keyword",
                last_keyword=f"max({sort_key}).keyword",
            )
        )
    )
