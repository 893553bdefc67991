"""Tests for text normalization and typo matching."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from tastetrail.functions.text import normalize_text
from tastetrail.operators.keywords import typo_matches
from tests.support import row_multiset, rows, search, table


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("  ĐƯỜNG \t\n Về ", "duong ve"),
        ("Ve\u0302\u0300", "ve"),
        ("a\u00a0b\u00a0", "a\u00a0b\u00a0"),
        ("한", "\u1112\u1161\u11ab"),
        ("a \u0301 b", "a b"),
        ("\u0301 ", ""),
    ],
)
def test_normalize_text(text, expected):
    assert normalize_text(text) == expected


def edit_distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    if a[0] == b[0]:
        return edit_distance(a[1:], b[1:])
    return 1 + min(
        edit_distance(a[1:], b), edit_distance(a, b[1:]), edit_distance(a[1:], b[1:])
    )


def test_typo_matching_equals_brute_force_on_all_short_words(spark):
    words = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product("ab🎬", repeat=length)
    ]
    titles = words[::17]
    labels_df = table(spark, "keyword_labels", [(title, "Action") for title in titles])
    log_df = table(spark, "search_log", [search(None, word) for word in words])

    nearest = {
        w: min((edit_distance(w, t), t) for t in titles)
        for w in words
        if w not in titles
    }
    expected = [
        (word, title, 1) for word, (distance, title) in nearest.items() if distance == 1
    ]
    assert rows(
        typo_matches(log_df, labels_df).drop("genre", "searches")
    ) == row_multiset(*expected)


def test_long_keywords_are_compared_without_truncation(spark):
    title = "phim " * 600 + "hay"
    variants = [title.upper(), title[:-1] + "ý!", title[:-2] + "ya"]
    matches_df = typo_matches(
        table(spark, "search_log", [search(None, keyword) for keyword in variants]),
        table(spark, "keyword_labels", [(title, "Horror")]),
    )
    suffixes_df = matches_df.select(F.right("keyword", F.lit(3)), "edits")
    assert rows(suffixes_df) == row_multiset(("HAY", 0), ("aý!", 1))
