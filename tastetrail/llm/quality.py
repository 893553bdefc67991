"""Quality filtering: reject texts that are statistical outliers for their language and source.

Fixed thresholds do not generalise across kinds of text, so each group of documents gets its own
baseline from an estimator that is robust to outliers. All logic uses Spark SQL expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.functions.columns import literal, named_exprs, quoted
from tastetrail.llm.covariance import RobustCovariance
from tastetrail.llm.selection import row_hash, apply_row_decisions
from tastetrail.llm.text import WORD
from tastetrail.operators.joins import lookup_join
from tastetrail.storage.scratch import materialize_as_parquet

GROUP_COLUMNS = ("lang", "source")
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

_SYMBOL = literal("[#*$%&|<>]")
_CAPITAL = literal(r"\p{Lu}")
_NON_LETTER = literal(r"[^\p{L}\p{M}\x20\x09-\x0D]")

# Feature expressions, each with a minimum spread that allows for variation in ordinary prose.
FEATURES = {
    "ln(word_chars / n_words)": 0.12,
    "ln(1 + n_symbols / n_words)": 0.04,
    "n_dup_lines / n_lines": 0.10,
    "n_repeat_words / n_words": 0.08,
    "asin(sqrt(n_capitals / word_chars))": 0.10,
    "asin(sqrt(n_non_letters / word_chars))": 0.10,
}


def text_statistics(docs: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return ``keep_cols`` and the following counts per text, all 0 for a null or blank text.

    - ``n_words``, and ``word_chars``: the code points in words.
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals``, and ``n_non_letters`` inside words.
    - ``n_lines``: non-blank lines, and ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once.
    """
    df = docs.select(
        F.struct(*keep_cols).alias("kept"), F.expr("coalesce(text, '') AS text")
    )
    df = df.select(
        "*",
        *named_exprs(
            words=f"regexp_extract_all(text, {WORD}, 0)",
            lines=f"filter(split(text, '\\n'), line -> line RLIKE {WORD})",
        ),
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count(text, {_SYMBOL})",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        # Repeated n-grams can overlap, so count only the words the previous one does not cover.
        "n_repeat_words": f"""aggregate(
            transform(repeats, (start, k) -> least({WINDOW_WORDS}, start - get(repeats, k - 1))),
            0, (total, added) -> total + added)""",
        "n_lines": "size(lines)",
        "n_capitals": f"regexp_count(text, {_CAPITAL})",
        "n_non_letters": f"regexp_count(text, {_NON_LETTER})",
    }
    bigint_exprs = {name: f"bigint({sql})" for name, sql in count_exprs.items()}
    return _with_repeats(df).select("kept.*", *named_exprs(**bigint_exprs))


def _with_repeats(df: DataFrame) -> DataFrame:
    """Add ``repeats``: the sorted start indices of repeated n-grams in ``words``.

    Sorting the n-grams makes duplicates adjacent. Most texts skip the sort, because n-grams whose
    hashes are all distinct cannot contain duplicates.
    """
    last_start = f"size(words) - {WINDOW_WORDS}"
    ngram = ", ".join(f"words[i + {k}]" for k in range(WINDOW_WORDS))
    column_exprs = {
        "hashes": f"""transform(
            if({last_start} > 0, sequence(0, {last_start}), array()),
            i -> xxhash64({ngram}))""",
        "windows": f"""sort_array(transform(
            if(size(array_distinct(hashes)) < size(hashes), hashes, array()),
            (hash, i) -> struct(hash AS hash, concat_ws(' ', {ngram}) AS text, i AS start)))""",
        "repeats": """sort_array(filter(
            windows,
            (w, k) -> w.text IN (get(windows, k - 1).text, get(windows, k + 1).text)).start)""",
    }
    for name, sql in column_exprs.items():
        df = df.withColumn(name, F.expr(sql))
    return df


def judge_quality(
    docs: DataFrame,
    groups: Sequence[str] = GROUP_COLUMNS,
    level: float = 0.999,
    min_group_rows: int = 20,
) -> DataFrame:
    """Return ``doc_id``, :func:`text_statistics` and the filter decision for each input row.

    ``base_failed`` flags texts with fewer than ten words (including null and empty texts) or more
    than 20% of their words in repeated n-grams. They are never ``kept`` and are excluded from the
    fit. Any other text is kept if its Mahalanobis ``distance`` from its group's robust estimate is
    within the ``level`` quantile for normally distributed features.

    Null is treated as a regular group value. Groups with fewer than ``min_group_rows`` valid rows
    fall back to the global estimate. Duplicate rows are each counted and get the same decision.
    """
    values = ", ".join(f"string({quoted(name)})" for name in groups)
    group_key = F.expr(
        f"array('own', {values}) AS group" if groups else "array('own') AS group"
    )
    global_key = F.array(F.lit("all"))
    failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    stats = text_statistics(docs, "doc_id", group_key, row_hash(["text", *groups]))
    stat_cols = stats.columns[3:]
    features = materialize_as_parquet(
        stats.withColumn("base_failed", F.expr(failed)).withColumn(
            "x", F.expr(f"if(base_failed, NULL, array({', '.join(FEATURES)}))")
        )
    )
    valid = features.filter("NOT base_failed").select("group", "x")
    estimator = RobustCovariance(list(FEATURES.values()))
    estimates = estimator.fit(
        valid.withColumn("group", F.explode(F.array("group", global_key)))
    )
    with_counts = lookup_join(features, valid.groupBy("group").count(), "group", "left")
    baseline_key = F.when(F.col("count") >= min_group_rows, F.col("group")).otherwise(
        global_key
    )
    is_inlier = F.col("squared_distance") <= estimator.cutoff(level)
    return estimator.distances(
        with_counts.withColumn("group", baseline_key), estimates
    ).select(
        "doc_id",
        *stat_cols,
        "base_failed",
        F.coalesce(is_inlier, F.lit(False)).alias("kept"),
        F.sqrt("squared_distance").alias("distance"),
        "row_hash",
    )


def filter_by_quality(
    docs: DataFrame, groups: Sequence[str] = GROUP_COLUMNS, **options
) -> DataFrame:
    """Return the rows that pass :func:`judge_quality`, preserving duplicates."""
    decisions = judge_quality(docs, groups, **options)
    return apply_row_decisions(
        docs, ["text", *groups], decisions, wanted="count_if(kept)"
    )
