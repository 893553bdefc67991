import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tastetrail.llm import bigram_grid
from tastetrail.llm.pitman_yor import PitmanYor, Prior
from tastetrail.llm.queries import document_perplexities
from tastetrail.llm.seating import sample_table_counts, log_stirling
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_doc,
    documents,
    tokenize_lowercase,
    generate_text,
    texts,
    with_clashing_columns,
)
from tests.support import rows

END = ""


def bigrams(text: str | None) -> list[tuple[str, str]]:
    return list(pairwise([END, *tokenize_lowercase(text), END]))


def compute_exact_scores(
    train_texts, eval_texts, context: Prior, parent: Prior
) -> list[float]:
    """Return log10 probabilities under the posterior mean by enumerating all seating arrangements."""
    counts = Counter(pair for text in train_texts for pair in bigrams(text))
    uniform_prob = 1 / (len({token for _, token in counts}) + 1)
    stirling = {
        prior: np.exp(log_stirling(prior.discount, 20)) for prior in (context, parent)
    }

    def compute_seating_weight(prior, restaurant):
        customers, tables = map(sum, zip(*restaurant.values(), strict=True))
        new_table_weight = math.prod(
            prior.strength + prior.discount * k for k in range(tables)
        )
        stirling_product = math.prod(
            stirling[prior][seating] for seating in restaurant.values()
        )
        return (
            new_table_weight
            * stirling_product
            / math.prod(prior.strength + k for k in range(customers))
        )

    def compute_predictive_prob(prior, restaurant, token, base_prob):
        customers, tables = (
            sum(seating[k] for seating in restaurant.values()) for k in (0, 1)
        )
        discounted_count = np.dot(restaurant.get(token, (0, 0)), [1, -prior.discount])
        return (discounted_count + prior.backoff(tables) * base_prob) / (
            prior.strength + customers
        )

    total_weight, weighted_sums = 0.0, dict.fromkeys(
        (pair for text in eval_texts for pair in bigrams(text)), 0.0
    )
    for seating in product(*(range(1, count + 1) for count in counts.values())):
        context_restaurants, parent_customers = {u: {} for u, _ in counts}, Counter()
        for ((u, w), count), tables in zip(counts.items(), seating, strict=True):
            context_restaurants[u][w] = count, tables
            parent_customers[w] += tables
        for parent_tables in product(
            *(range(1, count + 1) for count in parent_customers.values())
        ):
            parent_restaurant = {
                w: (parent_customers[w], tables)
                for w, tables in zip(parent_customers, parent_tables, strict=True)
            }
            joint_prob = compute_seating_weight(
                parent, parent_restaurant
            ) * uniform_prob ** sum(parent_tables)
            joint_prob *= math.prod(
                compute_seating_weight(context, restaurant)
                for restaurant in context_restaurants.values()
            )
            total_weight += joint_prob
            for u, w in weighted_sums:
                base_prob = compute_predictive_prob(
                    parent, parent_restaurant, w, uniform_prob
                )
                weighted_sums[u, w] += joint_prob * compute_predictive_prob(
                    context, context_restaurants.get(u, {}), w, base_prob
                )
    return [
        sum(math.log10(weighted_sums[pair] / total_weight) for pair in bigrams(text))
        for text in eval_texts
    ]


def test_stirling_numbers_match_known_values():
    assert np.exp(log_stirling(0.5, 3)[3]) == pytest.approx([0, 0.5 * 1.5, 3 * 0.5, 1])


@pytest.mark.parametrize("customers", [1, 2, 7, 512, 513, 2000])
@pytest.mark.parametrize("opening", [1e-9, 0.5, 40.0, 3000.0])
def test_sampled_table_counts_match_exact_distribution(customers, opening):
    tables = np.arange(customers + 1)
    log_weights = log_stirling(0.8, customers)[customers] + tables * math.log(opening)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ tables
    std = math.sqrt(probs @ (tables - mean) ** 2)
    rng = np.random.default_rng(0)
    samples = sample_table_counts(
        np.full(4000, customers), np.full(4000, opening), 0.8, rng
    )
    assert 1 <= samples.min() <= samples.max() <= customers
    assert samples.mean() == pytest.approx(mean, rel=0.03)
    assert samples.std() == pytest.approx(std, rel=0.1, abs=0.03)


def test_sampled_scores_approximate_exact_posterior(spark):
    train_texts = ["a b a b a b", "a b c", "a"]
    eval_texts = ["a b", "b a", "c c new", "", "a b a b c"]
    priors = Prior(0.5, 1.0), Prior(0.4, 2.0)
    model = PitmanYor(*priors, burn_in=2, samples=12).fit(texts(spark, train_texts))
    result = [
        row.score for row in sorted(model.score(texts(spark, eval_texts)).collect())
    ]
    assert result == pytest.approx(
        compute_exact_scores(train_texts, eval_texts, *priors), rel=0.06
    )


def test_scores_are_exact_when_only_one_seating_is_possible(spark):
    train_texts = ["a b c d"]
    eval_texts = ["a b c d", "d c", "new", None]
    estimator = PitmanYor(burn_in=1, samples=2)
    result = sorted(
        estimator.fit(texts(spark, train_texts))
        .score(texts(spark, eval_texts))
        .collect()
    )
    expected = compute_exact_scores(
        train_texts, eval_texts, estimator.context, estimator.parent
    )
    assert [row.score for row in result] == pytest.approx(expected, abs=1e-8)
    assert result[0].perplexity == pytest.approx(10 ** (-expected[0] / 5))


def test_counts_are_preserved_when_skewed_bigram_is_salted(spark, monkeypatch):
    # Lower the limit so most tokens are identified by hash, as in a large corpus.
    monkeypatch.setattr(bigram_grid, "_SHORT_IDS", 500)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *["go " * 400] * 12,
        *(generate_text(n) for n in range(40)),
    ]
    eval_rows = [
        *enumerate([*train_texts, generate_text(99, 3000)]),
        (3, "one"),
        (3, "other"),
        (None, "go"),
    ]
    estimator = PitmanYor(burn_in=1, samples=1, cell_tokens=1000)
    model = estimator.fit(with_clashing_columns(texts(spark, train_texts)))
    salt_count_df = (
        spark.range(1).toDF("cell").select(model.grid.lanes(model.grid.n_tokens))
    )
    assert salt_count_df.first()[0] > 1
    counts = Counter(token for text in train_texts for _, token in bigrams(text))
    assert model.grid.n_tokens == counts.total()
    docs = with_clashing_columns(
        documents(spark, [make_doc(*row) for row in eval_rows])
    )
    result = sorted(model.score(docs).collect(), key=lambda row: repr(row[:3]))
    expected = []
    for doc_id, text in eval_rows:
        token_counts = np.array([counts[token] for _, token in bigrams(text)])
        base_score = np.log10(
            (token_counts + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
        ).sum()
        expected.append(
            (
                doc_id,
                len(token_counts),
                int((token_counts > 0).sum()),
                pytest.approx(base_score),
            )
        )
    assert [row[:4] for row in result] == sorted(
        expected, key=lambda row: repr(row[:3])
    )
    assert all(-math.inf < row.score < 0 for row in result)
    assert rows(model.score(docs.repartition(5))) == rows(model.score(docs))


def test_empty_model_scores_multi_block_text_without_truncation(spark):
    model = PitmanYor(burn_in=1, samples=1).fit(documents(spark, []))
    assert model.score(documents(spark, [])).count() == 0
    (row,) = model.score(texts(spark, ["lengthy " * 1_000_000])).collect()
    assert row == (0, 1_000_001, 0, 0.0, 0.0, 1.0)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    held_out_df = document_perplexities(spark, data_dir).filter("held_out")
    model_score, base_score = held_out_df.selectExpr(
        "sum(score)", "sum(base_score)"
    ).first()
    assert base_score < model_score < 0
