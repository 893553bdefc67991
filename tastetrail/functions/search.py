"""Column expressions for search months, top keywords, trend labels and pseudonymisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastetrail.domain import GENRES, MONTH_PATTERN, Month
from tastetrail.functions.columns import largest, literal, named_exprs

GENRE_LIST = ", ".join(map(literal, GENRES))

PERIOD = "substring(folder, 1, 6)"
HAS_PERIOD = f"folder RLIKE '^{MONTH_PATTERN}'"
# Consecutive calendar months differ by one, including across year boundaries.
MONTH_INDEX = "int(period) DIV 100 * 12 + int(period) % 100"


def in_month_sql(month: Month) -> str:
    """Build a SQL filter on ``folder`` for one month that supports Parquet predicate pushdown."""
    return f"startswith(folder, '{month.code}')"


def top_keyword_sql(search_count: str) -> str:
    """Build a SQL aggregate for the most searched keyword; ties break by code point, nulls last.

    Unlike a ranking window, this allows partial aggregation before the shuffle, so a user with
    millions of keywords does not cause skew.
    """
    return (
        f"(min(struct(-{search_count}, keyword IS NULL, keyword)) "
        f"FILTER (WHERE {search_count} > 0)).keyword"
    )


def trend_type(before: str, after: str) -> Column:
    """Return ``Unchanged`` if the values are equal and non-null, otherwise ``Changed``."""
    return F.expr(f"if({before} = {after}, 'Unchanged', 'Changed')")


def trend_path(before: str, after: str) -> Column:
    """Return ``Unchanged`` for equal values, otherwise the non-null values joined by a hyphen."""
    return F.expr(
        f"if({before} = {after}, 'Unchanged', concat_ws('-', {before}, {after}))"
    )


def genre_columns(prefix: str) -> dict[str, str]:
    """Map each genre to a column name, such as ``p_k_drama`` for the prefix ``p``."""
    return {genre: f"{prefix}_{genre.lower().replace('-', '_')}" for genre in GENRES}


def genre_counts(prefix: str, condition: str = "true") -> list[Column]:
    """Build one aggregate per ``genre`` that counts the rows matching a SQL condition."""
    count_exprs = {
        name: f"count_if(genre = {literal(genre)} AND {condition})"
        for genre, name in genre_columns(prefix).items()
    }
    return named_exprs(**count_exprs)


def genre_total_sql(prefix: str) -> str:
    """Build SQL that sums the columns produced by :func:`genre_counts`."""
    return f"({' + '.join(genre_columns(prefix).values())})"


def top_genre(prefix: str) -> Column:
    """Return the most frequent genre, breaking ties by code point, or null if all counts are 0."""
    most_frequent = largest(dict(sorted(genre_columns(prefix).items())))
    return F.when(F.expr(f"{genre_total_sql(prefix)} > 0"), most_frequent)


def pseudonym(id_column: str = "user_id", salt: str = "") -> Column:
    """Return the first 16 hex digits of the ID's salted SHA-256 hash, or null for a null ID."""
    return F.substring(
        F.sha2(F.concat(F.lit(salt), F.col(id_column).cast("string")), 256), 1, 16
    )
