import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tastetrail.llm.language import (
    Ftrl,
    LanguageModel,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tastetrail.llm.ngrams import FEATURES, ngram_counts
from tastetrail.llm.queries import document_languages, train_default_language_model
from tests.llm.support import (
    SYLLABLES,
    make_doc,
    documents,
    generate_text,
    texts,
    with_clashing_columns,
)
from tests.support import row_multiset, rows


@pytest.fixture(scope="module")
def model(spark):
    values = [
        make_doc(n, generate_text(n, 60, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 60)
    ]
    edge_cases = [
        make_doc(900, None),
        make_doc(901, "123", "digits"),
        make_doc(902, generate_text(1), None),
        values[0],
    ]
    return train_language_model(
        with_clashing_columns(documents(spark, values + edge_cases))
    )


def test_ngrams_do_not_cross_document_boundaries():
    (counts,) = ngram_counts(pa.array(["Abab, 12 É", None, "b"]))
    for (_, values), padded in zip(
        counts.rows(), [" abab é ", " ", " b "], strict=True
    ):
        ngrams = Counter(
            padded[k : k + n] for n in (1, 2, 3) for k in range(len(padded) - n + 1)
        )
        assert sorted(values) == sorted(ngrams.values())
    for _, values in counts.tf_idf(np.full(FEATURES, 2.0)).rows():
        assert np.linalg.norm(values) == pytest.approx(1)


def test_single_ftrl_update_produces_expected_weights():
    ftrl = Ftrl(alpha=1, beta=1, l1=0.1, l2=0.5)
    state = np.zeros((2, 3, 2))
    ftrl.learn(state, np.array([0, 2]), np.array([1.0, 0.1]), label=0)
    weight = (0.5 - 0.1) / (1 + 0.5 + 0.5)
    assert ftrl.weights(*state) == pytest.approx(
        np.array([[weight, -weight], [0, 0], [0, 0]])
    )


def test_identifies_language_of_unseen_short_and_long_texts(spark, model):
    assert model.languages == list(SYLLABLES)
    cases = [(lang, length) for lang in SYLLABLES for length in (4, 50, 40_000)]
    result = identify_languages(
        texts(spark, [generate_text(999, n, lang) for lang, n in cases]), model
    )
    assert [row.lang_pred for row in sorted(result.collect())] == [
        lang for lang, _ in cases
    ]


def test_l1_regularization_zeroes_some_observed_ngram_weights(model):
    observed_weights = model.weights[model.idf < model.idf.max()]
    assert 0 < np.count_nonzero(observed_weights) < 0.9 * observed_weights.size


def test_prediction_does_not_truncate_long_text(model):
    text = "kalo " * 5000 + generate_text(1, 60_000, "cc")
    assert model.predict(pa.array([text]))[0]["lang_pred"].as_py() == "cc"


def test_texts_without_letters_are_undetermined(spark, model):
    result = identify_languages(texts(spark, [None, "", " \n", "12 + 3 😀"]), model)
    assert rows(result) == row_multiset(*((doc_id, "und", 0.0) for doc_id in range(4)))


def test_tied_scores_resolve_to_first_language():
    zero_weight_model = LanguageModel(
        ["aa", "bb"], np.ones(FEATURES), np.zeros((FEATURES, 2))
    )
    assert zero_weight_model.predict(pa.array(["x"])).to_pylist() == [
        {"lang_pred": "aa", "score": 0.5}
    ]


def test_filter_preserves_columns_and_drops_unknown_scripts(spark, model):
    valid_docs = [
        make_doc(1, generate_text(7)),
        make_doc(1, generate_text(7)),
        make_doc(None, generate_text(8, lang="bb"), None, None),
    ]
    invalid_docs = [
        make_doc(2, None),
        make_doc(3, "42"),
        make_doc(4, "完全不同的文字没有见过"),
    ]
    docs = with_clashing_columns(documents(spark, valid_docs + invalid_docs))
    assert rows(filter_by_language(docs, model)) == rows(
        with_clashing_columns(documents(spark, valid_docs))
    )
    assert filter_by_language(docs, model, languages=["bb"]).count() == 1


def test_training_excludes_held_out_rows_and_handles_empty_input(spark):
    held_out_ids = [n for n in range(40) if zlib.crc32(str(n).encode()) % 5 == 0]
    docs = documents(spark, [make_doc(n, generate_text(n)) for n in held_out_ids])
    untrained_model = train_default_language_model(docs)
    assert rows(identify_languages(docs, untrained_model)) == row_multiset(
        *((n, "und", 0.0) for n in held_out_ids)
    )
    assert filter_by_language(docs, untrained_model).count() == 0
    assert identify_languages(documents(spark, []), untrained_model).count() == 0


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/documents.parquet")
    predictions = (
        document_languages(spark, data_dir).filter("held_out").join(labels, "doc_id")
    )
    accuracy, confidence = predictions.selectExpr(
        "avg(int(lang = lang_pred))", "avg(score)"
    ).first()
    assert accuracy > 0.97
    assert confidence == pytest.approx(accuracy, abs=0.03)
