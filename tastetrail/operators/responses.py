"""Extract keyword genres from stored model calls ``(batch_id, keywords, response, call_error)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.functions.columns import named_exprs, share
from tastetrail.functions.json_arrays import first_array_elements, salvaged_items
from tastetrail.functions.search import GENRE_LIST
from tastetrail.functions.strict_json import strict_json_sql
from tastetrail.operators.joins import lookup_join

CALL_FAILED = "(call_error IS NOT NULL OR response IS NULL)"

# Parse fields as variants to distinguish strings from other JSON types.
_STRICT_PARSE_EXPR = strict_json_sql(
    "response", "array<struct<keyword: variant, genre: variant>>"
)
_STRING_FIELDS_EXPR = """
    transform(if(forall(objects, item -> item IS NOT NULL), objects, array()), item -> named_struct(
        'keyword', if(schema_of_variant(item.keyword) = 'STRING', string(item.keyword), NULL),
        'genre', if(schema_of_variant(item.genre) = 'STRING', string(item.genre), NULL)
    ))
"""


def with_parsed_items(calls: DataFrame) -> DataFrame:
    """Add the ``items`` parsed from each response and the parsing ``step`` that produced them.

    A well-formed array of objects (step 1) is parsed once in the JVM. All other responses fall
    back to :func:`tastetrail.functions.json_arrays.salvaged_items`.
    """
    fallback = salvaged_items(F.expr("if(objects IS NULL, response, NULL)"))
    parsed_cols = named_exprs(
        step="if(objects IS NULL, salvaged.step, 1)",
        items=f"if(objects IS NULL, salvaged.items, {_STRING_FIELDS_EXPR})",
    )
    # The generators block predicate pushdown, so filters never cause a response to be reparsed.
    return (
        calls.select("*", *named_exprs(objects=f"explode(array({_STRICT_PARSE_EXPR}))"))
        .withColumn("salvaged", F.explode(F.array(fallback)))
        .select(*calls.columns, *parsed_cols)
    )


def explode_response_items(calls: DataFrame) -> DataFrame:
    """Return one row per parsed item; ``asked`` is true if the call requested its keyword."""
    # For an inner explode Spark adds a size filter, which would parse every response again.
    return (
        with_parsed_items(calls)
        .selectExpr(
            "batch_id", "keywords", "step", "posexplode_outer(items) AS (pos, item)"
        )
        .filter("pos IS NOT NULL")
        .selectExpr(
            "batch_id",
            "pos",
            "step",
            "item.keyword",
            "item.genre",
            "array_contains(keywords, item.keyword) IS TRUE AS asked",
        )
    )


def explode_first_json_array(
    df: DataFrame, key_col: str = "batch_id", text_col: str = "response"
) -> DataFrame:
    """Return one row per element of the first balanced JSON array in each text, without repairs."""
    elements = F.posexplode(first_array_elements(text_col)).alias("pos", "element")
    with_brackets = df.filter(F.contains(text_col, F.lit("[")))
    return with_brackets.select(key_col, elements).select(key_col, "pos", "element.*")


def get_first_answers(items: DataFrame) -> DataFrame:
    """Return the first answer per call and non-empty keyword, even if its genre is missing."""
    return (
        items.filter("keyword <> ''")
        .groupBy("batch_id", "keyword")
        .agg(*named_exprs(genre="min_by(genre, pos)"))
    )


def get_latest_genres(answers: DataFrame) -> DataFrame:
    """Return the latest ``(keyword, genre, batch_id)`` with a non-empty genre for each keyword."""
    return (
        answers.filter("genre <> ''")
        .groupBy("keyword")
        .agg(*named_exprs(genre="max_by(genre, batch_id)", batch_id="max(batch_id)"))
    )


def keyword_mapping(calls: DataFrame) -> DataFrame:
    """Map each keyword to one genre across calls, keeping unknown genres and unrequested keywords."""
    return get_latest_genres(get_first_answers(explode_response_items(calls)))


def find_genre_conflicts(calls: DataFrame) -> DataFrame:
    """Return keywords with conflicting genres across calls, with the majority and latest genre."""
    votes = (
        get_first_answers(explode_response_items(calls))
        .filter("genre <> ''")
        .groupBy("keyword", "genre")
        .agg(*named_exprs(votes="count(*)", last_call="max(batch_id)"))
    )
    aggregations = named_exprs(
        answers="sum(votes)",
        genres="count(*)",
        majority_genre="min(struct(-votes, genre)).genre",
        majority_share="max(votes) / sum(votes)",
        latest_genre="max_by(genre, last_call)",
    )
    return votes.groupBy("keyword").agg(*aggregations).filter("genres > 1")


def validate_response_items(calls: DataFrame) -> DataFrame:
    """Return parsed items with a rejection ``reason``, which is null if strict validation passes."""
    # Each window partition holds items from a single response.
    reason_sql = f"""
        CASE
            WHEN coalesce(keyword, '') = '' THEN 'no_keyword'
            WHEN pos > min(pos) OVER (PARTITION BY batch_id, keyword) THEN 'repeated_keyword'
            WHEN NOT asked THEN 'not_asked'
            WHEN coalesce(genre, '') = '' THEN 'no_genre'
            WHEN genre NOT IN ({GENRE_LIST}) THEN 'unknown_genre'
        END
    """
    return (
        explode_response_items(calls)
        .select("*", *named_exprs(reason=reason_sql))
        .drop("asked", "step")
    )


def merge_mapping(stored_mapping: DataFrame, accepted_answers: DataFrame) -> DataFrame:
    """Upsert accepted answers into the stored mapping and add each keyword's merge ``outcome``."""
    existing = stored_mapping.selectExpr(
        "keyword", "genre AS old_genre", "true AS known"
    )
    outcome_sql = """
        CASE
            WHEN batch_id IS NULL THEN 'untouched'
            WHEN known IS NULL THEN 'inserted'
            WHEN genre = old_genre THEN 'confirmed'
            ELSE 'updated'
        END
    """
    return existing.join(
        get_latest_genres(accepted_answers), "keyword", "full"
    ).selectExpr(
        "keyword",
        "coalesce(genre, old_genre) AS genre",
        "old_genre",
        "batch_id",
        f"{outcome_sql} AS outcome",
    )


def get_answered_keywords(calls: DataFrame) -> DataFrame:
    """Return the keywords of all successful calls, including those the model left unclassified."""
    return calls.filter(f"NOT {CALL_FAILED}").selectExpr("explode(keywords) AS keyword")


def get_unresolved_failed_calls(calls: DataFrame) -> DataFrame:
    """Return failed calls that have no later successful call for the same keyword list."""
    latest_successes = (
        calls.filter(f"NOT {CALL_FAILED}")
        .groupBy("keywords")
        .agg(*named_exprs(made_good="max(batch_id)"))
    )
    return (
        lookup_join(calls.filter(CALL_FAILED), latest_successes, "keywords", "left")
        .filter("made_good IS NULL OR made_good < batch_id")
        .select(*calls.columns)
    )


def audit_responses(calls: DataFrame) -> DataFrame:
    """Report each call's status, keyword coverage and validation failure counts."""
    status_sql = f"""
        CASE
            WHEN {CALL_FAILED} THEN 'failed'
            WHEN size(items) = 0 THEN 'empty'
            WHEN step = 1 THEN 'clean'
            ELSE 'repaired'
        END
    """
    return _with_requested_keywords(calls).select(
        "batch_id",
        *named_exprs(
            status=status_sql,
            asked="size(questions)",
            item_count="size(items)",
            answered=f"size(filter(questions, q -> q.genre IN ({GENRE_LIST})))",
            unasked_items=(
                "size(items) - size(filter(items, i -> array_contains(keywords, i.keyword)))"
            ),
            bad_genre_items=f"size(items) - size(filter(items, i -> i.genre IN ({GENRE_LIST})))",
            repeated_items=(
                "size(array_compact(items.keyword)) "
                "- size(array_distinct(array_compact(items.keyword)))"
            ),
        ),
    )


def questions(calls: DataFrame) -> DataFrame:
    """Return one row per call and requested keyword, with the first matching item's ``genre``."""
    requested = _with_requested_keywords(calls).selectExpr(
        "batch_id", "inline_outer(questions)"
    )
    return requested.filter("keyword IS NOT NULL")


def build_label_confusion_matrix(calls: DataFrame, labels: DataFrame) -> DataFrame:
    """Build a confusion matrix of manual labels and model genres, excluding calls with no items."""

    def normalize_genre_sql(genre_col: str) -> str:
        return f"""
            CASE
                WHEN {genre_col} IN ({GENRE_LIST}) THEN {genre_col}
                WHEN {genre_col} <> '' THEN 'unknown'
                ELSE 'none'
            END
        """

    predictions = questions(calls).filter("item_count > 0")
    return (
        lookup_join(
            predictions, labels.selectExpr("keyword", "genre AS label"), "keyword"
        )
        .groupBy(
            *named_exprs(
                label_genre=normalize_genre_sql("label"),
                model_genre=normalize_genre_sql("genre"),
            )
        )
        .agg(
            *named_exprs(questions="count(*)", keyword_count="count(DISTINCT keyword)")
        )
        .withColumn("share", share("questions", "label_genre"))
    )


def _with_requested_keywords(calls: DataFrame) -> DataFrame:
    """Add ``questions``: each distinct requested keyword with its first matching item's genre."""
    questions_sql = """
        transform(array_distinct(array_compact(keywords)), asked -> named_struct(
            'keyword', asked,
            'genre', get(items.genre, int(array_position(items.keyword, asked)) - 1),
            'item_count', size(items)
        ))
    """
    return with_parsed_items(calls).select("*", *named_exprs(questions=questions_sql))
