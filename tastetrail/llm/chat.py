"""Chat formatting: render turns as templated training text with a loss mask, and parse them back.

Everything is a Spark SQL expression over each conversation's sorted array of turns.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.errors import ConfigError
from tastetrail.functions.columns import named_exprs
from tastetrail.operators.joins import Summary, lookup_join
from tastetrail.operators.ranking import add_global_row_number
from tastetrail.storage.scratch import materialize_as_parquet

_BLOCKS = "array<struct<role: string, texts: array<string>>>"
_SPANS = "array<struct<start: int, length: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the block ``start role body text [next text ...] end`` for adjacent same-role turns.

    ``reserved`` lists additional strings that a tokenizer would treat as control tokens. Within a
    role or text, every marker and reserved string is escaped with a backslash after its first
    character; if it already has backslashes there, one more is added. Other text is unchanged.
    """

    start: str = "<|start|>"
    body: str = "<|message|>"
    next: str = "<|continue|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        control_tokens = self._controls
        first_chars = {token[:1] for token in control_tokens}
        if (
            any(len(token) < 2 or "\\" in token for token in control_tokens)
            or any(first_chars & set(token[1:]) for token in control_tokens)
            or any(
                sum(other.startswith(c) for other in control_tokens) > 1
                for c in control_tokens
            )
        ):
            raise ConfigError(
                "control strings need two characters or more and no backslash; none may begin "
                "another, or hold an opening character beyond its first place"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.body, self.next, self.end, *self.reserved

    def escape(self, text: Column) -> Column:
        patterns = (
            rf"{re.escape(c[0])}(?=\\*+{re.escape(c[1:])})" for c in self._controls
        )
        return F.regexp_replace(text, "|".join(patterns), r"$0\\")

    def unescape(self, text: Column) -> Column:
        patterns = (
            rf"(?<={re.escape(c[0])}\\)(?=\\*+{re.escape(c[1:])})"
            for c in self._controls
        )
        return F.regexp_replace(text, rf"\\(?:{'|'.join(patterns)})", "")


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_part: int = 512,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, parts, text, loss_spans)``.

    Adjacent turns with the same role are merged into one block. Each span gives the ``start`` (a
    zero-based code point offset) and ``length`` of one escaped text that contributes to the loss.

    Each conversation produces one row per ``turns_per_part`` turns, regardless of their numbering,
    so a very long conversation is spread across tasks. Turns with a null number sort last. Ties are
    ordered by role and text, and duplicate rows are kept. A null role or text is treated as empty,
    and rows with a null ``conv_id`` form one conversation.
    """
    if turns_per_part < 1:
        raise ConfigError("turns_per_part must be at least 1")
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns_df.selectExpr(
        "struct(conv_id) AS conversation",
        """struct(turn IS NULL AS unnumbered, turn AS number,
                  coalesce(role, '') AS role, coalesce(text, '') AS text) AS turn""",
    )
    grouped = _with_parts(keyed_df, turns_per_part).groupBy(
        "conversation", "part", "parts"
    )
    sorted_turns_df = grouped.agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    segments_df = sorted_turns_df.withColumn(
        "segments", _segments(_merge_runs(F.col("turns")), template)
    )
    return segments_df.select(
        "conversation.conv_id",
        "part",
        "parts",
        F.array_join("segments.text", "").alias("text"),
        _loss_spans(F.col("segments")).alias("loss_spans"),
    )


def _with_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's zero-based ``part`` and the number of ``parts`` in its conversation.

    Only multipart conversations are ranked, using a range-partitioned sort.
    """
    part_counts_df = turns_df.groupBy("conversation").agg(
        *named_exprs(parts=f"ceil(count(*) / {turns_per_part})")
    )
    multipart = Summary.of(
        part_counts_df.filter("parts > 1"), *named_exprs(conversations="count(*)")
    )
    single_part_cols = named_exprs(part="0L", parts="1L")
    if not multipart.measures["conversations"]:
        return turns_df.select("*", *single_part_cols)
    # The row id is a tiebreaker that lets the sort spread many identical turns across partitions.
    multipart_turns_df = materialize_as_parquet(
        lookup_join(turns_df, multipart, "conversation").withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    ranked_df, _ = add_global_row_number(
        multipart_turns_df, ["conversation", "turn", "row"], "rank"
    )
    min_ranks_df = ranked_df.groupBy("conversation").agg(
        *named_exprs(first="min(rank)")
    )
    split_df = lookup_join(ranked_df, min_ranks_df, "conversation").select(
        "conversation",
        "turn",
        "parts",
        *named_exprs(part=f"(rank - first) DIV {turns_per_part}"),
    )
    single_part_turns_df = lookup_join(turns_df, multipart, "conversation", "anti")
    return single_part_turns_df.select("*", *single_part_cols).unionByName(split_df)


def _merge_runs(turns: Column) -> Column:
    """Merge adjacent same-role turns of a sorted array into ``(role, texts)`` blocks."""

    def add_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        is_same_role = last_block["role"] == turn["role"]
        prev_blocks = F.when(
            is_same_role, F.slice(blocks, 1, F.size(blocks) - 1)
        ).otherwise(blocks)
        texts = F.array_append(
            F.when(is_same_role, last_block["texts"]).otherwise(F.array()), turn["text"]
        )
        return F.array_append(
            prev_blocks, F.struct(turn["role"].alias("role"), texts.alias("texts"))
        )

    return F.aggregate(turns, F.array().cast(_BLOCKS), add_turn)


def _segments(blocks: Column, template: ChatTemplate) -> Column:
    """Return the formatted text as consecutive ``(text, learned)`` segments."""

    def make_segment(text: Column, in_loss: Column) -> Column:
        return F.struct(text.alias("text"), in_loss.alias("learned"))

    def render_block(block: Column) -> Column:
        role, no_loss = block["role"], F.lit(False)
        header = F.concat(
            F.lit(template.start), template.escape(role), F.lit(template.body)
        )

        def render_turn(text: Column, index: Column) -> Column:
            prefix = make_segment(
                F.when(index == 0, header).otherwise(template.next), no_loss
            )
            return F.array(
                prefix,
                make_segment(template.escape(text), role.isin(*template.loss_roles)),
            )

        turn_segments = F.flatten(F.transform(block["texts"], render_turn))
        return F.array_append(turn_segments, make_segment(F.lit(template.end), no_loss))

    return F.flatten(F.transform(blocks, render_block))


def _loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        start = acc["offset"]
        length = F.length(segment["text"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), length.alias("length"))
        )
        spans = F.when(segment["learned"], extended_spans).otherwise(acc["spans"])
        return F.struct((start + length).alias("offset"), spans.alias("spans"))

    initial_state = F.struct(
        F.lit(0).alias("offset"), F.array().cast(_SPANS).alias("spans")
    )
    return F.aggregate(segments, initial_state, add_segment)["spans"]


def parse_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse formatted text back into its original ``(role, text)`` turns, splitting merged ones."""

    def parse_block(header_and_body: Column) -> Column:
        role = template.unescape(
            F.substr(header_and_body[0], F.lit(len(template.start) + 1))
        )
        return F.transform(
            F.split(header_and_body[1], re.escape(template.next)),
            lambda text: F.struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    blocks = F.array_remove(F.split(formatted, re.escape(template.end)), "")
    split_blocks = F.transform(
        blocks, lambda block: F.split(block, re.escape(template.body))
    )
    return F.flatten(F.transform(split_blocks, parse_block))


def masked_text(
    formatted: Column, spans: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return template.unescape(F.substr(formatted, span["start"] + 1, span["length"]))

    return F.array_join(F.transform(spans, extract_span), "")
