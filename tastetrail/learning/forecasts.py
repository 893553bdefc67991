"""Prediction of contract inactivity and each user's next main genre."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from tastetrail.domain import GENRES, SEARCH_MONTHS, MonthPair
from tastetrail.functions.columns import literal, named_exprs
from tastetrail.functions.search import (
    GENRE_LIST,
    genre_columns,
    genre_counts,
    genre_total_sql,
    top_genre,
)
from tastetrail.learning.common import predict_class_probabilities, held_out
from tastetrail.operators.engagement import contract_days
from tastetrail.operators.search import titles
from tastetrail.storage.scratch import materialize

_LOOKBACK_DAYS = (3, 7, 14, 28)
_ACTIVITY_RATE = "active_days / (days_known - days_silent + 7)"
_ACTIVITY_FEATURES = (
    "log1p(days_silent)",
    _ACTIVITY_RATE,
    # Expected number of active days missed, given the contract's historical activity rate.
    f"log1p(days_silent * {_ACTIVITY_RATE})",
    *(f"log1p(active_in_{days})" for days in _LOOKBACK_DAYS),
)


def predict_inactivity_risk(
    log: DataFrame, as_of: date, horizon_days: int = 10
) -> DataFrame:
    """Predict each contract's probability of no viewing in the ``horizon_days`` after ``as_of``.

    The model is trained on a cutoff one horizon earlier, whose labels are known by ``as_of``.
    Later records determine ``went_inactive`` but never leak into ``risk``.
    """
    train_cutoff = as_of - timedelta(horizon_days)
    activity = materialize(
        contract_days(log)
        .selectExpr(
            "*", f"explode(array(DATE '{train_cutoff}', DATE '{as_of}')) AS cutoff"
        )
        .selectExpr("contract", "cutoff", "datediff(cutoff, log_date) AS age")
        .groupBy("contract", "cutoff")
        .agg(
            *named_exprs(
                days_silent="min(age) FILTER (WHERE age >= 0)",
                days_known="max(age)",
                active_days="count_if(age >= 0)",
                went_inactive=f"count_if(age BETWEEN -{horizon_days} AND -1) = 0",
                **{
                    f"active_in_{n}": f"count_if(age >= 0 AND age < {n})"
                    for n in _LOOKBACK_DAYS
                },
            )
        )
        .filter("active_days > 0")
    )
    examples = activity.filter(f"cutoff = DATE '{train_cutoff}'").selectExpr(
        "*", "int(went_inactive) AS label"
    )
    scoring_data = activity.filter(f"cutoff = DATE '{as_of}'")
    # Round off floating-point noise that depends on the order in which partitions are summed.
    return predict_class_probabilities(
        examples, scoring_data, _ACTIVITY_FEATURES, classes=2
    ).selectExpr(
        "contract", "days_silent", "went_inactive", "round(probabilities[1], 6) AS risk"
    )


def predict_next_genre(
    searches: DataFrame, labels: DataFrame, months: MonthPair = SEARCH_MONTHS
) -> DataFrame:
    """Predict the probability of each genre being a user's main genre in the later month.

    Features are the user's genre distribution up to and including the earlier month. The later
    month supplies only labels, and holdout users are excluded from training.
    """
    before = months.before.code
    after = months.after.code
    users = materialize(
        searches.filter(f"user_id IS NOT NULL AND period <= '{after}'")
        .join(titles(labels), "keyword")
        .groupBy("user_id")
        .agg(
            *genre_counts("past", f"period < '{before}'"),
            *genre_counts("last", f"period = '{before}'"),
            *genre_counts("next", f"period = '{after}'"),
        )
        .withColumns(
            {
                "main_before": top_genre("last"),
                "main_after": top_genre("next"),
                "held_out": held_out("user_id"),
            }
        )
        .filter("main_before IS NOT NULL")
    )
    # Add 1 to the denominator to shrink shares that are based on few searches.
    features = [
        f"{count_column} / ({genre_total_sql(prefix)} + 1)"
        for prefix in ("past", "last")
        for count_column in genre_columns(prefix).values()
    ] + [f"main_before = {literal(genre)}" for genre in GENRES]
    examples = users.filter("NOT held_out AND main_after IS NOT NULL").selectExpr(
        "*", f"array_position(array({GENRE_LIST}), main_after) - 1 AS label"
    )
    probability_exprs = {
        name: f"probabilities[{i}]"
        for i, name in enumerate(genre_columns("p").values())
    }
    return predict_class_probabilities(examples, users, features, len(GENRES)).select(
        "user_id",
        "main_before",
        "main_after",
        "held_out",
        *named_exprs(**probability_exprs),
    )
