"""Month-over-month search trend analysis that complements the two-month search fact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastetrail.domain import BATCH_SIZE, SEARCH_MONTHS, MonthPair
from tastetrail.functions.columns import named_exprs, share
from tastetrail.functions.search import (
    MONTH_INDEX,
    genre_columns,
    genre_counts,
    genre_total_sql,
    top_genre,
    trend_type,
)
from tastetrail.operators import search
from tastetrail.operators.ranking import get_top_n_per_group
from tastetrail.storage.scratch import materialize

UNCLASSIFIED = "Unclassified"
BUDGETS = (10, 100, 1_000, 10_000, 100_000)

# Inputs have one row per user and month, so the number of months bounds each window partition.
_USER_MONTH_WINDOW = "OVER (PARTITION BY user_id ORDER BY period)"
_MONTHS_SINCE_LAST = f"{MONTH_INDEX} - lag({MONTH_INDEX}) {_USER_MONTH_WINDOW}"


def get_previous_month_value(column: str) -> Column:
    """Return the user's value for the previous calendar month, or null if they had no searches."""
    return F.expr(
        f"if({_MONTHS_SINCE_LAST} = 1, lag({column}) {_USER_MONTH_WINDOW}, NULL)"
    )


def compute_monthly_trends(top_keywords: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add each monthly top keyword's genre, and its trend if the previous month also has one."""
    has_both_genres = F.expr("genre IS NOT NULL AND previous_genre IS NOT NULL")
    return (
        top_keywords.join(search.filter_classified_keywords(mapping), "keyword", "left")
        .select("user_id", "period", "keyword", "searches", "genre")
        .withColumn("previous_genre", get_previous_month_value("genre"))
        .withColumn(
            "trending_type",
            F.when(has_both_genres, trend_type("previous_genre", "genre")),
        )
    )


def count_monthly_genre_transitions(
    top_keywords: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Count users per month-over-month genre transition; ``period`` is the earlier month."""
    previous_period_sql = (
        "if(endswith(period, '01'), int(period) - 100 + 11, int(period) - 1)"
    )
    return (
        compute_monthly_trends(top_keywords, mapping)
        .filter("trending_type IS NOT NULL")
        .groupBy(
            "period",
            *named_exprs(category_before="previous_genre", category_after="genre"),
        )
        .agg(*named_exprs(users="count(*)"))
        .withColumn("period", F.expr(f"format_string('%06d', {previous_period_sql})"))
        .withColumn("share", share("users", "period", "category_before"))
    )


def build_keyword_transition_edges(top_keywords: DataFrame) -> DataFrame:
    """Build ``(source, target, weight)`` edges counting month-over-month top keyword changes."""
    return (
        top_keywords.select(
            get_previous_month_value("keyword").alias("source"),
            *named_exprs(target="keyword"),
        )
        .filter("source <> target")
        .groupBy("source", "target")
        .agg(*named_exprs(weight="count(*)"))
    )


def compute_monthly_retention(searches: DataFrame) -> DataFrame:
    """Count active, new, retained, returning and churned users per month."""
    monthly_counts = (
        searches.filter("user_id IS NOT NULL")
        .select("user_id", "period")
        .distinct()
        .select("period", *named_exprs(absence=_MONTHS_SINCE_LAST))
        .groupBy("period")
        .agg(
            *named_exprs(
                active_users="count(*)",
                new_users="count_if(absence IS NULL)",
                retained_users="count_if(absence = 1)",
                returning_users="count_if(absence > 1)",
            )
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    previous_month_window = (
        f"OVER (ORDER BY {MONTH_INDEX} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    lost_users_sql = (
        f"coalesce(sum(active_users) {previous_month_window}, 0) - retained_users"
    )
    return monthly_counts.select("*", *named_exprs(lost_users=lost_users_sql))


def get_top_keywords_per_transition(fact: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the later month's top keywords by user count for each genre change."""
    transition_columns = ["category_before", "category_after"]
    # The fact only contains keywords within the budget, which bounds the rows per transition.
    keyword_counts = (
        fact.filter("trending_type = 'Changed'")
        .groupBy(*transition_columns, *named_exprs(keyword="most_search_after"))
        .agg(*named_exprs(users="count(*)"))
        .withColumn("share", share("users", *transition_columns))
    )
    order_by = [F.desc("users"), "keyword"]
    return get_top_n_per_group(
        keyword_counts, transition_columns, order_by, top_n, "keyword_rank"
    ).select(*transition_columns, "keyword_rank", "keyword", "users", "share")


def diff_search_facts(old_fact: DataFrame, new_fact: DataFrame) -> DataFrame:
    """Compare two search facts, returning each user's genres and trend in both and ``outcome``."""
    keyword_columns = ("most_search_before", "most_search_after")

    def select_with_prefix(fact: DataFrame, prefix: str) -> DataFrame:
        return fact.selectExpr(
            "user_id",
            f"struct({', '.join(keyword_columns)}) AS {prefix}_keywords",
            f"category_before AS {prefix}_before",
            f"category_after AS {prefix}_after",
            f"trending_type AS {prefix}_trend",
        )

    outcome_sql = """
        CASE
            WHEN old_trend IS NULL THEN 'added'
            WHEN new_trend IS NULL THEN 'dropped'
            WHEN old_before = new_before AND old_after = new_after THEN 'same'
            ELSE 'relabelled'
        END
    """
    joined = select_with_prefix(old_fact, "old").join(
        select_with_prefix(new_fact, "new"), "user_id", "full"
    )
    return joined.selectExpr(
        "user_id",
        *(
            f"coalesce(new_keywords, old_keywords).{name} AS {name}"
            for name in keyword_columns
        ),
        *(
            f"{prefix}_{suffix}"
            for prefix in ("old", "new")
            for suffix in ("before", "after", "trend")
        ),
        f"{outcome_sql} AS outcome",
    )


def compute_genre_mix_shift(
    searches: DataFrame, labels: DataFrame, months: MonthPair = SEARCH_MONTHS
) -> DataFrame:
    """Compute the total variation distance between each user's genre shares in the two months.

    The distance ranges from 0 (identical shares) to 1 (no overlap).
    """
    counts = (
        searches.filter("user_id IS NOT NULL")
        .join(search.titles(labels), "keyword")
        .groupBy("user_id")
        .agg(
            *genre_counts("before", f"period = '{months.before.code}'"),
            *genre_counts("after", f"period = '{months.after.code}'"),
        )
    )
    before_columns = genre_columns("before")
    after_columns = genre_columns("after")
    l1_distance_sql = " + ".join(
        f"abs({before_columns[genre]} / searches_before - {after_columns[genre]} / searches_after)"
        for genre in before_columns
    )
    totals = named_exprs(
        searches_before=genre_total_sql("before"),
        searches_after=genre_total_sql("after"),
    )
    return (
        counts.select("*", *totals)
        .filter("searches_before > 0 AND searches_after > 0")
        .select(
            "user_id",
            "searches_before",
            "searches_after",
            top_genre("before").alias("main_before"),
            top_genre("after").alias("main_after"),
            *named_exprs(mix_shift=f"({l1_distance_sql}) / 2"),
        )
    )


def compute_tie_sensitivity(
    searches: DataFrame, mapping: DataFrame, months: MonthPair = SEARCH_MONTHS
) -> DataFrame:
    """Count users active in both months by the outcomes their tied top keywords could produce.

    A user with one possible outcome has a stable result; the rest depend on the tie-breaker.
    """
    # Each window partition holds one row per genre for a single user.
    per_genre = (
        search.count_keywords_for_month_pair(searches, months)
        .join(search.filter_classified_keywords(mapping), "keyword", "left")
        .groupBy("user_id", "genre")
        .agg(*named_exprs(before="max(searches_before)", after="max(searches_after)"))
        .select(
            "*",
            *named_exprs(
                top_before="max(before) OVER (PARTITION BY user_id)",
                top_after="max(after) OVER (PARTITION BY user_id)",
            ),
        )
        .filter("top_before > 0 AND top_after > 0")
    )
    candidate_genres = per_genre.groupBy("user_id").agg(
        *named_exprs(
            old="collect_set(genre) FILTER (WHERE before = top_before)",
            new="collect_set(genre) FILTER (WHERE after = top_after)",
            can_drop_out="any(genre IS NULL AND (before = top_before OR after = top_after))",
        )
    )
    outcomes = named_exprs(
        can_stay="arrays_overlap(old, new)",
        can_change="size(old) > 0 AND size(new) > 0 AND size(array_union(old, new)) > 1",
    )
    return candidate_genres.groupBy(*outcomes, "can_drop_out").agg(
        *named_exprs(users="count(*)")
    )


def trending_keywords(
    searches: DataFrame,
    mapping: DataFrame,
    months: MonthPair = SEARCH_MONTHS,
    top_n: int = 20,
) -> DataFrame:
    """Return the keywords with the largest increases and decreases in user count per genre."""
    user_counts = (
        search.count_keywords_for_month_pair(searches.filter("keyword <> ''"), months)
        .groupBy("keyword")
        .agg(
            *named_exprs(
                users_before="count_if(searches_before > 0)",
                users_after="count_if(searches_after > 0)",
            )
        )
        .select("*", *named_exprs(user_change="users_after - users_before"))
        .filter("user_change <> 0")
    )
    keyword_changes = (
        user_counts.join(search.filter_classified_keywords(mapping), "keyword", "left")
        .fillna(UNCLASSIFIED, ["genre"])
        .select("*", *named_exprs(direction="if(user_change > 0, 'rising', 'falling')"))
    )
    order_by = [F.abs("user_change").desc(), "keyword"]
    return get_top_n_per_group(
        keyword_changes, ["genre", "direction"], order_by, top_n, "keyword_rank"
    ).select("genre", "direction", "keyword_rank", *user_counts.columns)


def compute_budget_coverage(
    keyword_pairs: DataFrame,
    mapping: DataFrame,
    budgets: Sequence[int] = BUDGETS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Compute the model call count and the fact's user coverage for each keyword budget.

    Each keyword and user is mapped to the smallest budget that covers it, so all budgets can be
    evaluated in a single aggregation.
    """
    keyword_pairs = materialize(keyword_pairs)
    selected_keywords = search.select_keywords_within_budget(
        keyword_pairs, max(budgets)
    ).drop("freq")
    ranked_keywords = selected_keywords.join(
        search.filter_classified_keywords(mapping), "keyword", "left"
    )
    # A separate shuffle lets AQE measure this side of the join, or else split skewed keywords.
    classified_keywords = ranked_keywords.filter("genre IS NOT NULL").hint("rebalance")
    users = keyword_pairs
    for suffix in ("before", "after"):
        join_key = f"most_search_{suffix}"
        users = users.join(
            classified_keywords.toDF(join_key, f"rank_{suffix}", suffix),
            join_key,
            "left",
        )
    required_budgets = users.select(
        *named_exprs(
            is_user="true",
            needed="greatest(rank_before, rank_after)",
            labelled="before IS NOT NULL AND after IS NOT NULL",
            changed="before <> after",
        )
    ).union(
        ranked_keywords.selectExpr(
            "false", "keyword_rank", "genre IS NOT NULL", "false"
        )
    )

    def build_budget_metrics(budget: int) -> Column:
        keyword_filter = f"needed <= {budget} AND NOT is_user"
        user_filter = f"needed <= {budget} AND is_user"
        return F.struct(
            *named_exprs(
                budget=str(budget),
                keywords_sent=f"count_if({keyword_filter})",
                model_calls=f"ceil(count_if({keyword_filter}) / {batch_size})",
                keywords_labelled=f"count_if({keyword_filter} AND labelled)",
                paired_users="count_if(is_user)",
                covered_users=f"count_if({user_filter} AND labelled)",
                changed_users=f"count_if({user_filter} AND changed)",
            )
        )

    return required_budgets.agg(
        F.array(*map(build_budget_metrics, budgets)).alias("budgets")
    ).select(F.inline("budgets"))
