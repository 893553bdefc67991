"""Tests for analytics and audit queries on datasets small enough to verify by hand.

All rows, including the malformed lines and model responses, are synthetic test data.
"""

from datetime import date, datetime

import pytest

from tastetrail.queries import classification, engagement, ingest, keywords, viewing
from tastetrail.queries import search as interests
from tastetrail.sources.tables import SCHEMAS
from tests.support import (
    answer,
    april_date,
    row_multiset,
    make_log_line,
    rows,
    search,
    view,
    write_parquet,
)

RELAX = "Giải Trí"
FILMS = "Phim Truyện"
SPORT = "Thể Thao"
LABELS = [
    ("a", "Action"),
    ("a2", "Action"),
    ("h", "Horror"),
    ("k", "K-DRAMA"),
    ("x", ""),
]
JUNE, JULY = "20220601", "20220701"


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a function that runs a query on the given tables and collects its rows.

    ``keyword_labels`` defaults to ``LABELS``; all other tables default to empty.
    """

    def run_query(query, **tables):
        for table_name in SCHEMAS:
            records = tables.get(
                table_name, LABELS if table_name == "keyword_labels" else []
            )
            write_parquet(tmp_path / f"{table_name}.parquet", table_name, records)
        return rows(query(spark, str(tmp_path)))

    return run_query


def make_daily_views(contract, days, *view_args):
    return [view(contract, day, *view_args) for day in days]


def make_two_month_searches(user, june_keywords, july_keywords):
    return [search(user, k, JUNE) for k in june_keywords] + [
        search(user, k, JULY) for k in july_keywords
    ]


def test_category_totals_by_day_by_contract_and_pivoted(result_of):
    log = [
        view("A", 1, "VOD", 5),
        view("A", 1, "FIMS", -7),
        view("A", 1, "SPORT", None),
    ]
    log += [view("A", 2, "vod", 3), view("A", 2, None, 4), view(None, 1, "VOD", 9)]
    assert result_of(viewing.category_distribution, content_log=log) == row_multiset(
        (april_date(1), FILMS, 3, 2),
        (april_date(1), SPORT, 1, 1),
        (april_date(2), "Other", 2, 1),
    )
    assert result_of(viewing.category_durations, content_log=log) == row_multiset(
        ("A", FILMS, -2), ("A", SPORT, None), ("A", "Other", 7)
    )
    assert result_of(viewing.category_pivot, content_log=log) == row_multiset(
        ("A", 0, -2, 0, 0, 0, 7)
    )


def test_category_affinity_counts_only_positive_durations(result_of):
    log = [view("both", 1, "VOD"), view("both", 20, "SPORT"), view("idle", 1, "APP")]
    log += [
        view("films", 1, "VOD"),
        view("films", 1, "SPORT", 0),
        view("films", 21, "SPORT"),
    ]
    assert result_of(viewing.category_affinity, content_log=log) == row_multiset(
        (FILMS, SPORT, 1, 0.5, 1.5), (SPORT, FILMS, 1, 1.0, 1.5)
    )


def test_distinct_devices_exclude_null_but_not_empty_macs(result_of):
    day_mac_pairs = [(1, "m"), (1, "m"), (1, None), (2, "M"), (2, ""), (21, "late")]
    log = [view("A", day, mac=mac) for day, mac in day_mac_pairs] + [
        view("B", 1, mac=None)
    ]
    assert result_of(viewing.distinct_devices, content_log=log) == row_multiset(
        ("A", 3, 2, 3), ("B", 1, 0, 0)
    )


def test_concentration_ignores_negative_durations(result_of):
    log = [
        view("A", 1, "APP", 6),
        view("A", 2, "VOD", -9),
        *make_daily_views("B", [1, 2]),
    ]
    log += [view("C", 1, "VOD", 2), view("D", 1, "VOD", None)]
    assert result_of(viewing.viewing_concentration, content_log=log) == row_multiset(
        (1, 1, 6, 0.6, 0.6),
        (26, 1, 2, 0.2, 0.8),
        (51, 1, 2, 0.2, 1.0),
        (76, 1, 0, 0.0, 1.0),
    )


def test_longest_streak_breaks_ties_by_earliest_start(result_of):
    log = [*make_daily_views("A", [1, 2, 2, 6, 7, 9]), view("B", 4), view(None, 12)]
    assert result_of(engagement.viewing_streaks, content_log=log) == row_multiset(
        ("A", 5, 3, 2, april_date(1), 3, 3), ("B", 1, 1, 1, april_date(4), 0, 8)
    )


def test_cohort_weeks_begin_on_monday(result_of):
    sunday, monday = 3, 4
    log = [
        *make_daily_views("A", [sunday, monday, monday, 18]),
        view("B", sunday),
        view("C", monday),
    ]
    assert result_of(
        engagement.viewing_cohort_retention, content_log=log
    ) == row_multiset(
        (date(2022, 3, 28), 0, 2, 2, 1.0),
        (date(2022, 3, 28), 1, 2, 1, 0.5),
        (date(2022, 3, 28), 3, 2, 1, 0.5),
        (april_date(monday), 0, 1, 1, 1.0),
    )


def test_taste_transitions_require_top_category_in_both_periods(result_of):
    log = [
        view("tied", 20, "SPORT"),
        view("tied", 20, "RELAX"),
        view("tied", 21, "SPORT"),
    ]
    log += [*make_daily_views("same", [1, 40]), *make_daily_views("too late", [1, 41])]
    log += [view("zero", 1), view("zero", 21, "VOD", 0)]
    assert result_of(
        viewing.viewing_taste_transitions, content_log=log
    ) == row_multiset((RELAX, SPORT, "Changed", 1), (FILMS, FILMS, "Unchanged", 1))


def test_engagement_tiers_change_at_ten_and_twenty_active_days(result_of):
    log = make_daily_views("20 then 19", range(1, 40)) + make_daily_views(
        "10 then 9", range(11, 30), "SPORT"
    )
    log += make_daily_views("19 then 0", range(1, 20)) + make_daily_views(
        "0 then 1", [21]
    )
    assert result_of(
        engagement.engagement_tier_migration, content_log=log
    ) == row_multiset(
        ("High", "Medium", 1, 1.0),
        ("Medium", "Low", 1, 0.5),
        ("Medium", "Inactive", 1, 0.5),
        ("Inactive", "Low", 1, 1.0),
    )
    assert result_of(
        engagement.engagement_taste_summary, content_log=log
    ) == row_multiset(
        ("High", FILMS, 1, 20, 20.0),
        ("Medium", FILMS, 1, 19, 19.0),
        ("Medium", SPORT, 1, 10, 10.0),
        ("High", "ALL", 1, 20, 20.0),
        ("Medium", "ALL", 2, 29, 14.5),
        ("ALL", FILMS, 2, 39, 19.5),
        ("ALL", SPORT, 1, 10, 10.0),
        ("ALL", "ALL", 3, 49, 49 / 3),
    )


def test_quality_report_boundaries(result_of):
    valid_record = view("A", 1, "VOD", 86_400, record_id=1, days_late=1)
    log = [
        valid_record,
        valid_record,
        view("", 1, None, 86_401, "", record_id=2, days_late=2),
    ]
    log += [view(None, 1, "", None, record_id=3), view(" ", 1, "VOD", -1, record_id=4)]
    log += [view("A", 2, "VOD", 0, record_id=5)]
    assert result_of(ingest.content_quality_report, content_log=log) == row_multiset(
        (april_date(1), 5, 1, 2, 1, 2, 1, 1, 1, 1),
        (april_date(2), 1, 0, 0, 0, 0, 0, 0, 0, 0),
    )


def test_unmapped_apps_get_suggested_category_only_for_known_name_variants(result_of):
    log = [view("A", 1, app, 2) for app in ("VOD", " vod", "SPORT_HD", "VODKA")]
    log += [view(None, 1, None, None)]
    assert result_of(ingest.app_rule_gaps, content_log=log) == row_multiset(
        (" vod", 1, 1, 2, FILMS),
        ("SPORT_HD", 1, 1, 2, SPORT),
        ("VODKA", 1, 1, 2, None),
        (None, 1, 0, 0, None),
    )


def test_duplicate_record_can_change_top_category(result_of):
    log = [view("A", 1, "SPORT", 3, record_id=1)] * 2 + [
        view("A", 1, "VOD", 3, record_id=2)
    ]
    log += [view("B", 1, record_id=3), view("B", 1, record_id=4)]
    assert result_of(ingest.repeat_inflation, content_log=log) == row_multiset(
        ("A", 9, 3, SPORT, 6, 2, FILMS)
    )


def test_file_audit_lists_every_day_in_date_range(result_of):
    first_day_lines = [
        make_log_line("A"),
        make_log_line("A"),
        '{"Contract":"B"}',
        make_log_line(None),
        make_log_line("C", duration="1"),
        "",
    ]
    lines = [("20220401.json", text) for text in first_day_lines] + [
        ("20220420.json", "{")
    ]
    lines += [
        (file_name, make_log_line("X"))
        for file_name in ("20220402.json.tmp", "20220421.json")
    ]
    numbered_lines = [(line_id, *entry) for line_id, entry in enumerate(lines)]
    assert result_of(
        ingest.day_file_audit, content_lines=numbered_lines
    ) == row_multiset(
        (april_date(1), True, 6, 4, 3, 2),
        *((april_date(day), False, 0, 0, 0, 0) for day in range(2, 20)),
        (april_date(20), True, 1, 0, 0, 0),
    )


def test_folder_scan_counts_nulls_but_not_empty_strings(result_of):
    duplicate = search(
        "7", "", "202206_retry", at=datetime(2022, 6, 30, 23, 59, 59), search_id=1
    )
    log = [
        duplicate,
        duplicate,
        search(None, None, "202206_retry", at=datetime(2021, 6, 1), search_id=2),
    ]
    log += [
        search("", "a", JULY),
        search("7", "a", "_tmp_202206"),
        search("7", "a", "20220501"),
    ]
    assert result_of(ingest.search_folder_scan, search_log=log) == row_multiset(
        ("202206_retry", "202206", 3, 2, 1, 1, 1, 1), (JULY, "202207", 1, 1, 1, 0, 0, 0)
    )


def test_response_audit_distinguishes_clean_repaired_empty_and_failed(result_of):
    response = answer(
        ("a", "action"), ("a", "Action"), ("h", "Horror"), ("new", "Horror"), (1, None)
    )
    calls = [
        (1, ["a", "h", "h", "k"], response, None),
        (2, ["a"], f"Sure: {answer(('a', 'Action'))}", None),
        (3, ["a"], "[]", None),
        (4, ["a"], None, "timeout"),
    ]
    assert result_of(
        classification.model_response_audit, model_responses=calls
    ) == row_multiset(
        (1, "clean", 3, 5, 1, 2, 2, 1),
        (2, "repaired", 1, 1, 1, 0, 0, 0),
        (3, "empty", 1, 0, 0, 0, 0, 0),
        (4, "failed", 1, 0, 0, 0, 0, 0),
    )


def test_model_agreement_with_labels_and_between_calls(result_of):
    calls = [
        (
            1,
            ["a", "h", "x", "new"],
            answer(("a", "Action"), ("a", "Horror"), ("x", "Odd")),
            None,
        ),
        (2, ["a", "a2"], answer(("a", "Horror"), ("a2", "Horror")), None),
        (3, ["a", "k"], "[]", None),
    ]
    assert result_of(
        classification.model_label_agreement, model_responses=calls
    ) == row_multiset(
        ("Action", "Action", 1, 1, 1 / 3),
        ("Action", "Horror", 2, 2, 2 / 3),
        ("Horror", "none", 1, 1, 1.0),
        ("none", "unknown", 1, 1, 1.0),
    )
    assert result_of(
        classification.model_answer_conflicts, model_responses=calls
    ) == row_multiset(("a", 2, 2, "Action", 0.5, "Horror"))


def test_classification_budget_of_ten_excludes_eleventh_keyword(result_of):
    log = [
        row
        for n in range(4)
        for row in make_two_month_searches(f"u{n}", [f"b{n}"], [f"c{n}"])
    ]
    log += (
        make_two_month_searches("tenth", "a", "h")
        + make_two_month_searches("eleventh", "a", "k")
        + make_two_month_searches("same", "a", "a")
    )
    log += make_two_month_searches("null", "a", [None])
    assert result_of(
        keywords.classification_budget_coverage, search_log=log
    ) == row_multiset(
        (10, 10, 1, 2, 8, 2, 1),
        *((10**power, 11, 1, 3, 8, 3, 2) for power in range(2, 6)),
    )


def test_backlog_excludes_labeled_keywords_and_model_abstentions(result_of):
    log = make_two_month_searches(
        "1", ["new", "new"], ["new"]
    ) + make_two_month_searches("2", ["abstained"], ["x"])
    log += make_two_month_searches(None, ["new"], []) + make_two_month_searches(
        "unpaired", ["other"], []
    )
    calls = [(1, ["new", "new"], None, "timeout"), (2, ["abstained"], "[]", None)]
    tables = {"search_log": log, "model_responses": calls}
    assert result_of(keywords.unclassified_keyword_backlog, **tables) == row_multiset(
        ("new", 1, 4, 1)
    )


def test_month_over_month_queries_use_calendar_months_across_year_boundary(result_of):
    searches_by_month = {
        "202112": "1a 2a 3a 4x",
        "202201": "1h 2a 4a 5a",
        "202202": "3h",
        "202204": "3h",
    }
    log = [
        search(*user_keyword, month)
        for month, pairs in searches_by_month.items()
        for user_keyword in pairs.split()
    ]
    log += [search(None, "a", "202203"), search("1", "a", "202213")]
    assert result_of(
        interests.monthly_genre_transitions, search_log=log
    ) == row_multiset(
        ("202112", "Action", "Horror", 1, 0.5), ("202112", "Action", "Action", 1, 0.5)
    )
    assert result_of(interests.search_audience_flow, search_log=log) == row_multiset(
        ("202112", 4, 4, 0, 0, 0),
        ("202201", 4, 1, 3, 0, 1),
        ("202202", 1, 0, 0, 1, 4),
        ("202204", 1, 0, 0, 1, 0),
    )


def test_returns_top_five_keywords_per_transition(result_of):
    titles = [f"h{n}" for n in (6, 6, 5, 4, 3, 2, 1)]
    log = [
        row
        for user, title in enumerate(titles)
        for row in make_two_month_searches(str(user), "a", [title])
    ]
    labels = [("a", "Action"), *((title, "Horror") for title in set(titles))]
    tables = {
        "search_log": log + make_two_month_searches("same", "a", "a"),
        "keyword_labels": labels,
    }
    assert result_of(interests.keywords_behind_transitions, **tables) == row_multiset(
        ("Action", "Horror", 1, "h6", 2, 2 / 7),
        *(("Action", "Horror", n + 1, f"h{n}", 1, 1 / 7) for n in range(1, 5)),
    )


def test_genre_mix_shift_is_total_variation_distance(result_of):
    log = (
        make_two_month_searches("partly", "hax", "hhhk")
        + make_two_month_searches("wholly", "a", "k")
        + make_two_month_searches("no titles", "a", "x")
    )
    assert result_of(interests.genre_mix_shift, search_log=log) == row_multiset(
        ("partly", 2, 4, "Action", "Horror", 0.5),
        ("wholly", 1, 1, "Action", "K-DRAMA", 1.0),
    )


def test_only_top_keyword_ties_make_trend_ambiguous(result_of):
    log = make_two_month_searches("firm", "aah", "a") + make_two_month_searches(
        "same genre", ["a", "a2"], "a"
    )
    log += (
        make_two_month_searches("open", "ah", "a")
        + make_two_month_searches("may vanish", "ax", "h")
        + make_two_month_searches("gone", "x", "a")
    )
    assert result_of(interests.trend_tie_sensitivity, search_log=log) == row_multiset(
        (True, False, False, 2),
        (True, True, False, 1),
        (False, True, True, 1),
        (False, False, True, 1),
    )


def test_trending_keywords_count_distinct_users_and_keep_top_twenty(result_of):
    rising_keywords = [f"r{n:02d}" for n in range(21)]
    log = (
        make_two_month_searches("1", "aaah", ["h", "", *rising_keywords])
        + make_two_month_searches("2", "a", ["r20"])
        + make_two_month_searches(None, "k", "")
    )
    assert result_of(interests.trending_keywords, search_log=log) == row_multiset(
        ("Action", "falling", 1, "a", 2, 0, -2),
        ("Unclassified", "rising", 1, "r20", 0, 2, 2),
        *(
            ("Unclassified", "rising", n + 2, rising_keywords[n], 0, 1, 1)
            for n in range(19)
        ),
    )


def test_canonical_spelling_is_most_frequent_with_lexicographic_tiebreak(result_of):
    log = [
        search(None, k)
        for k in ["Đá  b", "da b", "da b", " DA B", " DA B", "dab", " ", ""]
    ]
    assert result_of(keywords.keyword_spelling_groups, search_log=log) == row_multiset(
        ("Đá  b", "da b", 1, 3, 5, " DA B"),
        ("da b", "da b", 2, 3, 5, " DA B"),
        (" DA B", "da b", 2, 3, 5, " DA B"),
        ("dab", "dab", 1, 1, 1, "dab"),
    )


def test_spelling_variants_are_aggregated_before_ranking_titles(result_of):
    log = make_two_month_searches(
        "1", ["H", "h", "ḥ", "a", "a"], ["Á"]
    ) + make_two_month_searches("disputed", "a", "k")
    tables = {"search_log": log, "keyword_labels": [*LABELS, ("K", "Action")]}
    assert result_of(keywords.search_fact_by_title, **tables) == row_multiset(
        ("1", "h", "a", "Horror", "Action", "Changed", "Horror-Action")
    )
