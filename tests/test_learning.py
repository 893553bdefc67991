"""Tests for the ML jobs: holdout performance against simple baselines and data leakage checks."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tastetrail.domain import CATEGORIES, GENRES
from tastetrail.learning import forecasts, keyword_genres
from tastetrail.learning.common import held_out
from tastetrail.learning.recommendations import recommend_titles
from tastetrail.learning.segments import taste_segments
from tastetrail.operators.search import with_period
from tastetrail.queries import inputs, learning
from tastetrail.queries.expected import build_expected_sql
from tests.support import (
    april_date,
    row_multiset,
    run_duckdb_query,
    rows,
    search,
    table,
    view,
)

TITLES_SUBQUERY = f"({build_expected_sql('titles')})"


def test_genre_classifier_beats_majority_class_baseline_on_holdout(spark, data_dir):
    true_genres = dict(rows(run_duckdb_query(data_dir, TITLES_SUBQUERY)).keys())
    result_pdf = learning.learned_keyword_genres(spark, data_dir).toPandas()
    keywords_sql = (
        "SELECT keyword FROM search_log UNION SELECT keyword FROM keyword_labels"
    )
    keywords = (
        run_duckdb_query(data_dir, keywords_sql)["keyword"].drop_null().to_pylist()
    )
    assert sorted(result_pdf.keyword) == sorted(keywords)
    assert result_pdf.confidence.between(0.25, 1).all()
    assert result_pdf.genre.equals(
        result_pdf.best_genre.where(result_pdf.confidence >= 0.7, None)
    )

    result_pdf["truth"] = result_pdf.keyword.map(true_genres)
    assert (result_pdf.truth.isna() == (result_pdf.data_split == "unlabelled")).all()
    train_pdf, test_pdf = (
        result_pdf[result_pdf.data_split == split] for split in ("train", "test")
    )
    baseline_accuracy = (test_pdf.truth == train_pdf.truth.mode()[0]).mean()
    assert (test_pdf.truth == test_pdf.best_genre).mean() >= baseline_accuracy + 0.25


def test_saved_classifier_normalizes_text_and_abstains_on_unknown_keywords(
    spark, tmp_path
):
    labels = [(f"ma {n}", "Horror") for n in range(20)]
    labels += [(f"đua {n}", "Action") for n in range(20)]
    examples_df = keyword_genres.labelled_examples(
        table(spark, "keyword_labels", labels)
    )
    keyword_genres.train_genre_classifier(examples_df, str(tmp_path / "model"))

    keywords_df = table(spark, "keyword string", [(" MÀ ",), ("dua",), ("new",), ("",)])
    predictions_df = keyword_genres.predict_genres(
        keywords_df, PipelineModel.load(str(tmp_path / "model"))
    )
    assert rows(predictions_df.select("keyword", "genre")) == row_multiset(
        (" MÀ ", "Horror"), ("dua", "Action"), ("new", None), ("", None)
    )


def test_segments_converge_and_are_tighter_than_top_category_baseline(spark, data_dir):
    sql = f"FROM ({build_expected_sql('range_records')}) WHERE total_duration > 0 AND category <> 'Other'"
    records_pdf = run_duckdb_query(data_dir, sql).to_pandas()
    durations = records_pdf.pivot_table(
        "total_duration", "contract", "category", "sum", fill_value=0
    )
    shares = durations.div(durations.sum(axis=1), axis=0)
    result_pdf = (
        learning.learned_taste_segments(spark, data_dir)
        .toPandas()
        .set_index("contract")
    )
    assert sorted(result_pdf.index) == sorted(shares.index)
    result_pdf = result_pdf.loc[shares.index]

    def compute_centroid_distances(clusters):
        return np.linalg.norm(
            shares - shares.groupby(clusters).transform("mean"), axis=1
        )

    assert set(result_pdf.segment) <= set(range(6))
    assert result_pdf.distance.to_numpy() == pytest.approx(
        compute_centroid_distances(result_pdf.segment), abs=1e-6
    )
    centroids = shares.groupby(result_pdf.segment).mean().to_numpy()
    min_distances = np.linalg.norm(shares.to_numpy()[:, None] - centroids, axis=2).min(
        axis=1
    )
    assert (result_pdf.distance <= min_distances + 1e-6).mean() >= 0.95
    assert (result_pdf.distance**2).sum() <= (
        compute_centroid_distances(shares.idxmax(axis=1)) ** 2
    ).sum()


def test_equal_category_shares_map_to_same_segment(spark):
    records = [
        view("a", 1, "VOD", 1),
        view("b", 1, "VOD", 9),
        view("b", 1, "SPORT", -9),
    ]
    records += [
        view("", 1, "SPORT", 2),
        view("idle", 1, "APP", 5),
        view(None, 1, "VOD", 5),
    ]
    result = taste_segments(
        table(spark, "content_log", records), categories=CATEGORIES[1:4]
    )
    assert rows(result.members) == row_multiset(("a", 0, 0), ("b", 0, 0), ("", 2, 0))
    assert rows(result.segments) == row_multiset((0, 2, 1, 0, 0), (2, 1, 0, 0, 1))


def area_under_curve(scores, labels):
    num_positives = labels.sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_inactivity_risk_is_predictive_without_temporal_leakage(spark, data_dir):
    result_df = learning.learned_inactivity_risk(spark, data_dir)
    sql = """
        SELECT contract,
            DATE '2022-05-04' - max(log_date) FILTER (log_date <= '2022-05-04') AS days,
            NOT bool_or(log_date BETWEEN '2022-05-05' AND '2022-05-14')
        FROM content_log WHERE contract IS NOT NULL GROUP BY contract HAVING days IS NOT NULL
    """
    assert rows(result_df.drop("risk")) == rows(run_duckdb_query(data_dir, sql))
    result_pdf = result_df.toPandas()
    days_inactive = result_pdf.days_silent
    risk = result_pdf.risk
    labels = result_pdf.went_inactive
    assert (
        area_under_curve(risk, labels) >= area_under_curve(days_inactive, labels) - 0.03
    )
    assert ((risk - labels) ** 2).mean() < labels.var(ddof=0)

    history_df = inputs.content_log(spark, data_dir).where(
        "log_date <= DATE '2022-05-04'"
    )
    leak_free_result_df = forecasts.predict_inactivity_risk(
        history_df, learning.FORECAST_DATE
    )
    assert rows(leak_free_result_df.select("contract", "risk")) == rows(
        result_df.select("contract", "risk")
    )


def test_inactive_contracts_have_higher_risk_than_active_contracts(spark):
    records = [view(f"regular{n}", day) for n in range(1, 5) for day in range(1, 41, n)]
    records += [view(f"gone{n}", day) for n in range(1, 15) for day in range(1, n + 1)]
    records += [
        view("", 2, None, None),
        view("", 2, None, None),
        view(None, 30),
        view("new", 35),
    ]
    predictions = forecasts.predict_inactivity_risk(
        table(spark, "content_log", records), april_date(30)
    ).collect()
    assert len(predictions) == 4 + 14 + 1
    for contract, _, went_inactive, risk in predictions:
        assert went_inactive == (risk > 0.5) == (not contract.startswith("regular"))


def test_next_genre_learns_transitions_and_generalizes_to_holdout_users(spark):
    transitions = {"Action": "Horror", "Horror": "Horror", "K-DRAMA": "Action"}
    records = [
        search(f"{prev_genre}{n}", keyword, folder)
        for prev_genre, next_genre in transitions.items()
        for n in range(30)
        for keyword, folder in (
            (prev_genre, "202206"),
            (next_genre, "202207"),
            (None, "202206"),
        )
    ]
    records += [
        search("", "Action"),
        search(None, "Action"),
        search("x", "Action", "unsorted"),
    ]
    labels_df = table(spark, "keyword_labels", [(genre, genre) for genre in GENRES])
    predictions = forecasts.predict_next_genre(
        with_period(table(spark, "search_log", records)), labels_df
    ).collect()
    assert len(predictions) == 91 and any(row.held_out for row in predictions)
    for row in predictions:
        assert GENRES[np.argmax(row[-4:])] == transitions[row.main_before]


def test_next_genre_beats_class_prior_baseline_without_leakage(spark, data_dir):
    result_pdf = (
        learning.learned_next_genre(spark, data_dir).toPandas().set_index("user_id")
    )
    probabilities = result_pdf.filter(regex="^p_")
    assert probabilities.sum(axis=1).to_numpy() == pytest.approx(1)
    y_true = np.array([result_pdf.main_july == genre for genre in GENRES]).T
    test_mask, train_mask = (
        result_pdf.main_july.notna() & (result_pdf.held_out == is_holdout)
        for is_holdout in (True, False)
    )
    baseline_error = ((y_true[test_mask] - y_true[train_mask].mean(axis=0)) ** 2).sum()
    assert (
        (y_true[test_mask] - probabilities[test_mask].to_numpy()) ** 2
    ).sum() <= 0.9 * baseline_error

    leak_free_searches_df = (
        inputs.read_all_month_searches(spark, data_dir)
        .withColumn("kept_back", held_out("user_id"))
        .where("period <= '202206' OR (period = '202207' AND NOT kept_back)")
    )
    leak_free_result_pdf = forecasts.predict_next_genre(
        leak_free_searches_df, inputs.labels(spark, data_dir)
    ).toPandas()
    leak_free_result_pdf = leak_free_result_pdf.set_index("user_id").loc[
        probabilities.index, probabilities.columns
    ]
    assert leak_free_result_pdf.to_numpy() == pytest.approx(
        probabilities.to_numpy(), abs=1e-6
    )


def test_recommendations_exclude_seen_titles_and_beat_popularity_baseline(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    sql = f"""
        SELECT DISTINCT user_id, keyword, folder[:6] = '202207' FROM search_log JOIN {TITLES_SUBQUERY}
        USING (keyword) WHERE user_id IS NOT NULL AND folder[:6] IN ('202205', '202206', '202207')
    """
    history = defaultdict(set)
    holdout = defaultdict(set)
    for user, title, is_holdout in rows(run_duckdb_query(data_dir, sql)):
        (holdout if is_holdout else history)[user].add(title)
    popularity = Counter(title for titles in history.values() for title in titles)
    ranked_titles = sorted(popularity, key=lambda title: (-popularity[title], title))
    recommendations = defaultdict(list)
    for user, *entry in sorted(
        rows(learning.learned_keyword_recommendations(spark, data_dir))
    ):
        recommendations[user].append(entry)

    assert recommendations.keys() == history.keys()
    hits = baseline_hits = 0
    for user, seen in history.items():
        ranks, titles, scores = zip(*recommendations[user], strict=True)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len({title for title in titles if title in popularity} - seen) == 10
        hits += not holdout[user].isdisjoint(titles)
        baseline_titles = islice(
            (title for title in ranked_titles if title not in seen), 10
        )
        baseline_hits += not holdout[user].isdisjoint(baseline_titles)
    assert hits > baseline_hits


def test_co_occurring_title_outranks_more_popular_title(spark):
    history = [
        search(f"fan{n}", title) for n in range(20) for title in ("part 1", "part 2")
    ]
    history += [search(f"other{n}", "hit") for n in range(25)] + [
        search("", "part 1")
    ] * 2
    labels_df = table(
        spark, "keyword_labels", [(t, "Action") for t in ("part 1", "part 2", "hit")]
    )
    result_df = recommend_titles(table(spark, "search_log", history), labels_df).where(
        "user_id = ''"
    )
    assert rows(result_df.select("suggestion_rank", "keyword")) == row_multiset(
        (1, "part 2"), (2, "hit")
    )


def test_recommends_all_remaining_candidates_when_few_titles_are_unseen(spark):
    labels = [(f"t{n}", GENRES[n % 2]) for n in range(30)] + [("channel", None)]
    history = [search("kiosk", f"t{n}") for n in range(29)] + [search(None, "t29")]
    history += [search("fan", f"t{n}") for n in range(27)] + [
        search("zapper", "channel")
    ]
    result_df = recommend_titles(
        table(spark, "search_log", history), table(spark, "keyword_labels", labels)
    )
    assert rows(result_df.select("user_id", "keyword")) == row_multiset(
        ("fan", "t27"), ("fan", "t28")
    )
