"""Search keyword analysis: spelling variants, typo matching and unclassified keywords."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.domain import SEARCH_MONTHS, MonthPair
from tastetrail.functions.columns import named_exprs
from tastetrail.functions.search import top_keyword_sql
from tastetrail.functions.text import folded
from tastetrail.operators.joins import Summary, lookup_join
from tastetrail.operators.responses import CALL_FAILED
from tastetrail.operators.search import (
    get_top_keyword_pairs_from_counts,
    search_fact,
    titles,
    count_keywords_for_month_pair,
)
from tastetrail.storage.scratch import materialize


def vocabulary(log: DataFrame) -> DataFrame:
    """Count searches for each distinct non-empty keyword."""
    return (
        log.filter("keyword <> ''")
        .groupBy("keyword")
        .agg(*named_exprs(searches="count(*)"))
    )


def spelling_groups(log: DataFrame) -> DataFrame:
    """Group keywords that differ only in case, diacritics or spacing under the most frequent one."""
    spellings = _with_normalized_text(vocabulary(log))
    groups = spellings.groupBy("folded").agg(
        *named_exprs(
            spellings="count(*)",
            group_searches="sum(searches)",
            main_keyword=top_keyword_sql("searches"),
        )
    )
    return lookup_join(spellings, groups, "folded").select(
        "keyword", "folded", "searches", "spellings", "group_searches", "main_keyword"
    )


def genres_by_normalized_text(labels: DataFrame) -> DataFrame:
    """Return ``(folded, genre)`` for titles whose labelled spellings all have the same genre."""
    return (
        titles(labels)
        .withColumn("folded", folded("keyword"))
        .groupBy("folded")
        .agg(*named_exprs(genre="if(min(genre) = max(genre), min(genre), NULL)"))
        .filter("genre IS NOT NULL")
    )


def search_fact_by_title(
    searches: DataFrame, labels: DataFrame, months: MonthPair = SEARCH_MONTHS
) -> DataFrame:
    """Build the search fact table with spelling variants aggregated by normalized text.

    All of a user's spellings of a title count together towards their top keyword, and unlabelled
    spellings inherit the genre of the labelled ones.
    """
    keyword_counts = materialize(count_keywords_for_month_pair(searches, months))
    spellings = (
        keyword_counts.select("keyword")
        .distinct()
        .withColumn("folded", folded("keyword"))
    )
    title_counts = (
        lookup_join(keyword_counts, spellings, "keyword", "left")
        .groupBy("user_id", *named_exprs(keyword="folded"))
        .agg(
            *named_exprs(
                searches_before="sum(searches_before)",
                searches_after="sum(searches_after)",
            )
        )
    )
    genres = Summary.of(genres_by_normalized_text(labels).toDF("keyword", "genre"))
    return search_fact(get_top_keyword_pairs_from_counts(title_counts), genres)


def typo_matches(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Match each unlabelled keyword to the nearest title within one edit of its normalized text.

    Each keyword generates ``(gap, rest)`` join keys: the full text with gap 0, and one key per
    position with that character deleted. Titles are indexed under exactly the keys that imply an
    edit distance of at most 1, and each key keeps only its best title. As a result, no match is
    missed, no verification pass is needed, and similar titles cause no join fan-out.
    """
    normalized_titles = _with_normalized_text(titles(labels))
    title_lengths = normalized_titles.selectExpr("collect_set(length(folded))").scalar()
    candidates = (
        _with_normalized_text(vocabulary(log).join(labels, "keyword", "anti"))
        .selectExpr("*", "length(folded) AS size")
        .filter(
            F.arrays_overlap(title_lengths, F.expr("array(size - 1, size, size + 1)"))
        )
    )
    probes = candidates.selectExpr("*", "explode(sequence(0, size)) AS gap").selectExpr(
        "keyword",
        "searches",
        "gap",
        "if(gap = 0, folded, overlay(folded, '', gap, 1)) AS rest",
    )
    return (
        lookup_join(probes, _build_one_edit_index(normalized_titles), ["gap", "rest"])
        .groupBy("keyword", "searches")
        .agg(*named_exprs(best="min(best)"))
        .select(
            "keyword", "best.matched_keyword", "best.edits", "best.genre", "searches"
        )
    )


def unclassified_backlog(
    keyword_pairs: DataFrame, searches: DataFrame, labels: DataFrame, calls: DataFrame
) -> DataFrame:
    """Return top keywords with no label or successful model call, with affected user counts."""
    top_keywords = keyword_pairs.selectExpr(
        "explode(array_distinct(array(most_search_before, most_search_after))) AS keyword",
        "'top' AS mention",
    )
    mentions = (
        top_keywords.union(searches.selectExpr("keyword", "'search'"))
        .union(labels.selectExpr("keyword", "'seen'"))
        .union(
            calls.selectExpr(
                "explode(array_distinct(keywords))",
                f"if({CALL_FAILED}, 'failed', 'seen')",
            )
        )
    )
    return (
        mentions.filter("keyword IS NOT NULL")
        .groupBy("keyword")
        .agg(
            *named_exprs(
                users="count_if(mention = 'top')",
                searches="count_if(mention = 'search')",
                failed_calls="count_if(mention = 'failed')",
                seen="any(mention = 'seen')",
            )
        )
        .filter("users > 0 AND NOT seen")
        .drop("seen")
    )


def _with_normalized_text(keywords: DataFrame) -> DataFrame:
    """Normalize each keyword once and drop those that normalize to an empty string."""
    return materialize(keywords.withColumn("folded", folded("keyword"))).filter(
        "folded <> ''"
    )


def _build_one_edit_index(normalized_titles: DataFrame) -> DataFrame:
    """Map each ``(gap, rest)`` key within edit distance 1 of a title to its best matching title."""
    positions = normalized_titles.selectExpr(
        "*", "explode(sequence(1, length(folded) + 1)) AS position"
    )
    deletion_sql = (
        "if(position <= length(folded), overlay(folded, '', position, 1), NULL)"
    )
    index_entries = positions.selectExpr(
        "*", f"{deletion_sql} AS shortened"
    ).selectExpr(
        "keyword AS matched_keyword",
        "genre",
        """stack(4,
            0,        folded,    0,  -- the same text
            0,        shortened, 1,  -- a character is missing
            position, shortened, 1,  -- a character is wrong
            position, folded,    1   -- a character is extra
        ) AS (gap, rest, edits)""",
    )
    best_match = F.min(F.struct("edits", "matched_keyword", "genre"))
    return (
        index_entries.filter("rest IS NOT NULL")
        .groupBy("gap", "rest")
        .agg(best_match.alias("best"))
    )
