"""Pluggable genre model interface and an implementation backed by manually verified labels."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tastetrail.classification.prompt import INSTRUCTION
from tastetrail.errors import ConfigError
from tastetrail.functions.text import folded
from tastetrail.operators.joins import lookup_join
from tastetrail.operators.keywords import genres_by_normalized_text
from tastetrail.operators.search import filter_classified_keywords
from tastetrail.storage.stamps import compute_fingerprint


@dataclass(frozen=True)
class Request:
    """Input to one model call. ``hints`` has one entry per keyword; see :attr:`Model.add_hints`."""

    batch_id: int
    keywords: list[str]
    hints: list[str | None]
    prompt: str
    instruction: str = ""

    @property
    def messages(self) -> list[dict[str, str]]:
        """The prompt as chat messages, keeping user input separate from the system instruction."""
        return [
            {"role": "system", "content": self.instruction},
            {"role": "user", "content": self.prompt.removeprefix(self.instruction)},
        ]


@dataclass(frozen=True)
class Model:
    """A genre model and its call limits.

    Attributes:
        answer: Returns the response text for a request. It runs on the executors, so it must be
            picklable. Any exception it raises is stored as that call's error.
        max_concurrent_calls: Maximum number of in-flight calls across the cluster.
        calls_per_commit: Number of calls between commits, which bounds the work an interrupted
            job can lose. ``None`` commits once at the end.
        add_hints: Optionally adds a ``hint`` string column to a DataFrame of keywords. This lets
            a model use a catalogue of any size through a join.
        version: Any string that changes whenever the model's responses may change. Cached
            responses are valid only for the version and instruction that produced them.
        instruction: The system prompt that precedes each list of keywords.
    """

    answer: Callable[[Request], str]
    max_concurrent_calls: int = 4
    calls_per_commit: int | None = 500
    add_hints: Callable[[DataFrame], DataFrame] | None = None
    version: str = ""
    instruction: str = INSTRUCTION

    def __post_init__(self) -> None:
        if self.max_concurrent_calls < 1:
            raise ConfigError("max_concurrent_calls must be at least 1")
        if self.calls_per_commit is not None and self.calls_per_commit < 1:
            raise ConfigError("calls_per_commit must be at least 1")

    @property
    def identity(self) -> str:
        """The version and a fingerprint of the instruction, as recorded with every call."""
        return f"{self.version} instruction:{compute_fingerprint(self.instruction)[:16]}".lstrip()


def require_model(model: Model | None) -> Model:
    """Return ``model``, or fail before any data is read if none is configured."""
    if model is None:
        raise ConfigError("no genre model is configured")
    return model


def build_label_model(labels: DataFrame, ignore_spelling: bool = False) -> Model:
    """Build a zero-cost model that looks up each keyword's label and abstains if there is none.

    With ``ignore_spelling``, keywords match titles regardless of case, diacritics and spacing,
    provided that all matching titles have the same genre.
    """

    def add_exact_hints(keywords: DataFrame) -> DataFrame:
        return keywords.join(
            filter_classified_keywords(labels).toDF("keyword", "hint"),
            "keyword",
            "left",
        )

    def add_normalized_hints(keywords: DataFrame) -> DataFrame:
        genre_lookup = genres_by_normalized_text(labels).toDF("folded", "hint")
        normalized_df = keywords.withColumn("folded", folded("keyword"))
        return lookup_join(normalized_df, genre_lookup, "folded", "left").drop("folded")

    (checksum,) = labels.selectExpr(
        "sum(CAST(xxhash64(keyword, genre) AS decimal(38)))"
    ).first()
    return Model(
        answer=answer_with_hints,
        max_concurrent_calls=labels.sparkSession.sparkContext.defaultParallelism,
        calls_per_commit=None,
        add_hints=add_normalized_hints if ignore_spelling else add_exact_hints,
        version=f"labels:{compute_fingerprint(checksum, ignore_spelling)[:16]}",
    )


def answer_with_hints(request: Request) -> str:
    """Return JSON in the LLM response format, using each keyword's hint as its genre."""
    keyword_hints = zip(request.keywords, request.hints, strict=True)
    items = [
        {"keyword": keyword, "genre": genre}
        for keyword, genre in keyword_hints
        if genre
    ]
    return json.dumps(items, ensure_ascii=False)
