import math
import random
from collections import Counter

import pytest

from tastetrail.llm.boosting import BoostingParams
from tastetrail.llm.queries import URL_RULES
from tastetrail.llm.urls import (
    classify_urls,
    lexical_features,
    parse_urls,
    train_url_model,
)
from tests.llm.support import uses_python_udf, with_clashing_columns
from tests.support import table

PAGE_SCHEMA = "page_id long, url string"
# All URLs in this file are synthetic test data.
MATCHED_URL_CASES = [
    ("https://Shop.COM/A?x#y", "shop.com", "/A", "com/", "allow"),
    ("https://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("://net/es/x://com/", "net", "/es/x://com/", "net/es/", "block"),
    ("http://a.net/fr/\nb", "a.net", "/fr/\nb", "net/fr/", "block"),
]
UNMATCHED_URL_CASES = [
    ("http://example.com", "example.com", ""),
    ("http://example.com?to=/en/", "example.com", ""),
    ("http://example.com:80/en/", "example.com:80", "/en/"),
    ("http://É.org#/a", "É.org", ""),
    ("http://a.net/es", "a.net", "/es"),
    ("http://a.org/" + "x.y/" * 50_000, "a.org", "/" + "x.y/" * 50_000),
    ("example.com/en/", "", ""),
    ("", "", ""),
    (None, "", ""),
]


def test_uses_longest_matching_rule_and_falls_back_to_model(spark):
    cases = [*MATCHED_URL_CASES, *UNMATCHED_URL_CASES]
    values = [(page_id, case[0]) for page_id, case in enumerate(cases)]
    pages = with_clashing_columns(
        table(spark, PAGE_SCHEMA, [*values, values[0], (None, None)])
    )
    classified_df = classify_urls(pages, URL_RULES)
    assert not uses_python_udf(classified_df)
    result = classified_df.collect()
    assert len(result) == len(cases) + 2
    for row in result:
        case = cases[-1 if row.page_id is None else row.page_id]
        model_fallback = (None, "block" if row.block_probability > 0.5 else "allow")
        assert row[1:5] == (case + model_fallback)[1:5]


def test_lexical_features_match_known_values(spark):
    url = "https://a-b.example.org/x/y2.html?p=1&q=22#top"
    urls = parse_urls(table(spark, PAGE_SCHEMA, [(1, url), (2, None)]), "page_id")
    row, null_row = sorted(lexical_features(urls).collect())
    char_probs = [count / len(url) for count in Counter(url).values()]
    assert row.entropy == pytest.approx(-sum(p * math.log2(p) for p in char_probs))
    assert (row.host_depth, row.host_hyphens, row.path_depth, row.parameters) == (
        3,
        1,
        2,
        2,
    )
    assert (row.suffix, row.extension_length, row.query_length) == ("org", 4, 8)
    assert row.digit_ratio == pytest.approx(4 / len(url))
    assert (null_row.url_length, null_row.entropy, null_row.digit_ratio) == (0, 0, 0)


def test_single_stump_leaf_values_match_newton_step(spark):
    values = [(float(x), x > 2) for x in (1, 2, 3, 4) for _ in range(10)] + [
        (9.0, None)
    ]
    train_df = table(spark, "x double, y boolean", values)
    (tree,) = BoostingParams(trees=1, depth=1).fit(train_df, ["x"], "y").trees
    assert tree.splits == {1: ("x", 2.0)}
    step = 0.5 * (20 * 0.5) / (20 * 0.25 + 1)
    assert (tree.values[2], tree.values[3]) == pytest.approx((-step, step))


def test_model_learns_feature_interaction_and_generalizes(spark):
    rng = random.Random(3)

    def generate_labeled_url():
        depth = rng.randint(1, 6)
        n_params = rng.randint(0, 5)
        suffix = rng.choice(["test", "example", "invalid"])
        path = "/".join("abcdefg"[: rng.randint(1, 7)] for _ in range(depth))
        url = f"https://site.{suffix}/{path}?" + "&".join(["k=v"] * n_params)
        return url, suffix == "invalid" or (depth > 2) != (n_params > 3)

    labeled_urls = [generate_labeled_url() for _ in range(1500)]
    model = train_url_model(
        table(spark, "url string, blocked boolean", labeled_urls[:1000])
    )
    held_out = [(page_id, labeled_urls[page_id][0]) for page_id in range(1000, 1500)]
    predictions = classify_urls(
        table(spark, PAGE_SCHEMA, held_out), [], model
    ).collect()
    assert (
        sum(
            (row.verdict == "block") == labeled_urls[row.page_id][1]
            for row in predictions
        )
        >= 490
    )


def test_allows_unmatched_urls_without_labels_and_handles_empty_input(spark):
    unmatched_df = table(spark, PAGE_SCHEMA, [(1, "http://a.org/")])
    assert classify_urls(unmatched_df, URL_RULES).first().verdict == "allow"
    assert classify_urls(table(spark, PAGE_SCHEMA, []), URL_RULES).count() == 0
