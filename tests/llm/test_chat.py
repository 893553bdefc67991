import random

import pytest
from pyspark.sql import functions as F

from tastetrail.errors import ConfigError
from tastetrail.llm.chat import (
    ChatTemplate,
    format_conversations,
    masked_text,
    parse_turns,
)
from tastetrail.llm.tables import SCHEMAS
from tastetrail.session import settings
from tests.llm.support import uses_python_udf, with_clashing_columns
from tests.support import row_multiset, row_traffic, rows, table

# All conversation turns in this file are synthetic test data.


def turns(spark, values):
    return table(spark, SCHEMAS["conversations"], values).repartition(3)


def test_produces_expected_text_and_loss_spans(spark):
    values = [
        (1, 2, "assistant", "b"),
        (1, 0, "user", "😀</s> a<b"),
        (1, 1, "assistant", "a"),
    ]
    formatted = format_conversations(with_clashing_columns(turns(spark, values)))
    assert not uses_python_udf(formatted)
    (row,) = formatted.collect()
    assert row.text == (
        "<|start|>user<|message|>😀<\\/s> a<b<|end|>"
        "<|start|>assistant<|message|>a<|continue|>b<|end|>"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "a",
        "b",
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<s>", "[INST]", "[/INST]", "</s>", reserved=())],
)
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(5)
    markers = [template.start, template.body, template.next, template.end]
    fragments = [
        *(part for m in markers for part in (m, m[1:], m[:-1])),
        *"<[\\\\\n$1é😀",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(6)
        ]
        for conv_id in range(300)
    }
    conversations[300] = [("assistant", "<" + "\\" * 100_000 + "long " * 100_000)]
    values = [
        (conv_id, n, *turn)
        for conv_id in conversations
        for n, turn in enumerate(conversations[conv_id])
    ]
    result = format_conversations(turns(spark, values), template).select(
        "conv_id",
        parse_turns(F.col("text"), template),
        masked_text(F.col("text"), F.col("loss_spans"), template),
    )
    assert sorted(result.collect()) == [
        (
            conv_id,
            conversations[conv_id],
            "".join(
                text for role, text in conversations[conv_id] if role == "assistant"
            ),
        )
        for conv_id in conversations
    ]


def test_splits_into_parts_with_nulls_ties_and_duplicates(spark):
    values = [
        (1, None, "user", "unnumbered"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (1, 2, "assistant", None),
        (None, 0, "user", "stray"),
    ]
    formatted = format_conversations(turns(spark, values), turns_per_part=2)
    result = formatted.select(
        "conv_id", "part", "parts", parse_turns(F.col("text"))
    ).collect()
    assert {row[:3]: row[3] for row in result} == {
        (1, 0, 3): [("user", "a"), ("user", "a")],
        (1, 1, 3): [("user", "b"), ("", "")],
        (1, 2, 3): [("assistant", ""), ("user", "unnumbered")],
        (None, 0, 1): [("user", "stray")],
    }


def test_gaps_in_turn_numbers_do_not_split_conversation(spark):
    turn_numbers = [-(2**63), 0, 1000, 2**63 - 1, None]
    values = [
        (1, number, "user", text)
        for number, text in zip(turn_numbers, "abcde", strict=True)
    ]
    (row,) = format_conversations(turns(spark, values)).collect()
    assert row.text == f"<|start|>user<|message|>{'<|continue|>'.join('abcde')}<|end|>"


@pytest.mark.parametrize(("conv_id", "number"), [(1, 0), (None, None)])
def test_distributes_duplicate_turns_across_tasks(spark, tmp_path, conv_id, number):
    skewed_turns = turns(
        spark, [(conv_id, number, "user", "again")] * 6000 + [(2, 0, "user", "once")]
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf), row_traffic(
        spark, tmp_path / "events"
    ) as metrics:
        formatted = format_conversations(skewed_turns, turns_per_part=100)
        part_sizes = rows(
            formatted.select("conv_id", "part", F.size(parse_turns(F.col("text"))))
        )
    assert part_sizes == row_multiset(
        (2, 0, 1), *((conv_id, part, 100) for part in range(60))
    )
    assert metrics["most_fetched"] < 3000
    assert not uses_python_udf(formatted)


def test_empty_input_returns_no_conversations(spark):
    assert format_conversations(turns(spark, [])).count() == 0


@pytest.mark.parametrize("end", ["|", "<\\e>", "<<end>>", "<|start|>x"])
def test_rejects_ambiguous_markers(end):
    with pytest.raises(ConfigError):
        ChatTemplate(end=end)
