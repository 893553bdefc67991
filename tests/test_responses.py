"""Tests for model response parsing. All responses, including malformed ones, are synthetic."""

import json

from tastetrail.operators import responses
from tastetrail.plans.mapping import MappingStore
from tastetrail.sources.tables import read_table
from tests.support import answer, row_multiset, rows, table

X = '{"keyword":"x","genre":"Action"}'
Y = '{"keyword":"y","genre":"Horror"}'
DUPLICATE_KEY_ITEM = '{"keyword":"b","genre":{"x":1,"x":2}}'
OVERSIZED_ITEM = (
    f'{{"keyword":"h","long":{"9" * 1200},"deep":{"[" * 30_000}{"]" * 30_000}}}'
)

# Each case is (response text, successful parsing step, parsed keywords, extracted array elements).
CASES = [
    (f"\u00a0[{X},{Y}]\n", 1, ["x", "y"], [X, Y]),
    (f"note\n[{X}]\nend", 2, ["x"], [X]),
    (f'{{"items":[{X}]}}', 2, ["x"], [X]),
    (f'[{X},{{"keyword":"y', 2, ["x"], []),
    (f'[{X},{{"keyword":"y]', None, [], []),
    (f"[{X},\n]", 3, ["x"], []),
    ('[{"keyword":"a,]","genre":"",}]', 3, ["a]"], []),
    (f"[{X},,]", None, [], []),
    (X, 4, ["x"], []),
    (f' {X},\r\n{{"keyword":"lone"}}\n{X},,\n{Y}', 4, ["x", "y"], []),
    ('{"keyword":null,"genre":null}', 4, [None], []),
    (f"[{X}] see [1]", None, [], [X]),
    (f"see [note]\n[{X}]", None, [], []),
    (f"open [\n[{X}] and\n [{Y}] ", None, [], [Y]),
    (f'open ["]\\"]"\n[{X}]', None, [], [X]),
    (f"[]\n{X}", None, [], []),
    (f"] {X} [", None, [], []),
    (f"[1,\n{X}\n]", None, [], ["1", X]),
    (f"[{X},null]", None, [], [X, "null"]),
    (f'[{X},""]', None, [], [X, '""']),
    (f"[[{X}]]", None, [], [f"[{X}]"]),
    ('[{"keyword":1},{}]', 1, [None, None], ['{"keyword":1}', "{}"]),
    ('[{"keyword":"a","keyword":"b"}]', 1, ["b"], ['{"keyword":"a","keyword":"b"}']),
    ("[{'keyword':'x','genre':'Action'}]", None, [], []),
    ('[{"keyword":"x","genre":NaN}]', None, [], []),
    (f"[{X},{DUPLICATE_KEY_ITEM}]", 1, ["x", "b"], [X, DUPLICATE_KEY_ITEM]),
    (f"so [{OVERSIZED_ITEM},{X}]", 2, ["h", "x"], [OVERSIZED_ITEM, X]),
    (DUPLICATE_KEY_ITEM, 4, ["b"], []),
    ("[" * 50_000, None, [], []),
    (" \n", None, [], []),
    (None, None, [], []),
]


def make_calls_df(spark, *texts):
    return table(
        spark,
        "model_responses",
        [(batch_id, [], text, None) for batch_id, text in enumerate(texts)],
    )


def test_parsing_uses_first_step_that_yields_an_array(spark):
    items_df = responses.explode_response_items(
        make_calls_df(spark, *(case[0] for case in CASES))
    )
    assert rows(items_df.select("batch_id", "step", "pos", "keyword")) == row_multiset(
        *(
            (batch_id, step, pos, keyword)
            for batch_id, (_, step, keywords, _) in enumerate(CASES)
            for pos, keyword in enumerate(keywords)
        )
    )


def test_extraction_does_not_repair_malformed_json(spark):
    elements_df = responses.explode_first_json_array(
        make_calls_df(spark, *(case[0] for case in CASES))
    )
    assert rows(elements_df.select("batch_id", "pos", "element_json")) == row_multiset(
        *(
            (batch_id, pos, element)
            for batch_id, case in enumerate(CASES)
            for pos, element in enumerate(case[3])
        )
    )


def test_extraction_preserves_json_type_and_exact_value(spark):
    expected_rows = [
        ("object", "đ\ufffd", '{"keyword": "\\u0111\\ud83c"}'),
        ("object", None, '{"keyword": ["a"]}'),
        ("array", None, "[ ]"),
        ("string", None, '"a], \\"b"'),
        ("number", None, "-0.1234567890123456789012345e400"),
        ("number", None, "9" * 5000),
        ("boolean", None, "false"),
        ("null", None, "null"),
    ]
    text = "so: [ " + " ,\n".join(element for *_, element in expected_rows) + " ]."
    result_df = responses.explode_first_json_array(make_calls_df(spark, text)).drop(
        "batch_id", "pos"
    )
    assert rows(result_df) == row_multiset(*expected_rows)


def test_extraction_round_trips_archived_array_responses(spark, data_dir):
    calls_df = read_table(spark, data_dir, "model_responses")
    elements_by_batch = {}
    for row in responses.explode_first_json_array(calls_df).orderBy("pos").collect():
        elements_by_batch.setdefault(row.batch_id, []).append(
            json.loads(row.element_json)
        )
    valid_responses = (
        responses.with_parsed_items(calls_df)
        .filter("step = 1")
        .select("batch_id", "response")
        .collect()
    )
    assert len(valid_responses) > 50
    for batch_id, response in valid_responses:
        assert elements_by_batch.get(batch_id, []) == json.loads(response)


def test_keyword_mapping_keeps_first_item_per_call_and_prefers_latest_call(spark):
    first_response = answer(
        ("a", "Action"), ("a", "Horror"), ("b", ""), ("b", "Horror"), ("c", "Action")
    )
    second_response = answer(
        ("c", "K-DRAMA"), ("a", None), ("", "Action"), ("d", "Romance")
    )
    assert rows(
        responses.keyword_mapping(make_calls_df(spark, first_response, second_response))
    ) == row_multiset(("a", "Action", 0), ("c", "K-DRAMA", 1), ("d", "Romance", 1))


def test_mapping_store_quarantines_invalid_items_and_merges_idempotently(
    spark, tmp_path
):
    initial_labels = [
        ("same", "Action"),
        ("other", "Action"),
        ("none", None),
        ("kept", "Romance"),
    ]
    valid_items = [
        ("same", "Action"),
        ("other", "Horror"),
        ("none", "Horror"),
        ("new", "Horror"),
    ]
    invalid_items = [
        (None, "Action"),
        ("new", "Action"),
        ("unasked", "Action"),
        ("kept", ""),
        ("odd", "?"),
    ]
    requested_keywords = ["same", "other", "none", "new", "kept", "odd"]
    calls_df = table(
        spark,
        "model_responses",
        [(5, requested_keywords, answer(*valid_items, *invalid_items), None)],
    )
    store = MappingStore(spark, str(tmp_path))
    store.start_from(table(spark, "keyword_labels", initial_labels))

    merged_df = store.merge(calls_df)
    assert rows(merged_df) == row_multiset(
        ("same", "Action", "Action", 5, "confirmed"),
        ("other", "Horror", "Action", 5, "updated"),
        ("none", "Horror", None, 5, "updated"),
        ("new", "Horror", None, 5, "inserted"),
        ("kept", "Romance", "Romance", None, "untouched"),
    )
    remerged_df = store.merge(calls_df)
    assert rows(remerged_df.select("keyword", "genre")) == rows(
        merged_df.select("keyword", "genre")
    )
    assert rows(store.quarantine.read().select("keyword", "reason")) == row_multiset(
        (None, "no_keyword"),
        ("new", "repeated_keyword"),
        ("unasked", "not_asked"),
        ("kept", "no_genre"),
        ("odd", "unknown_genre"),
    )
