"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

Weights are trained with follow-the-regularised-leader (FTRL; McMahan et al., 2013), whose L1 and L2
penalties yield a sparse model. Shards of the examples are trained in parallel, and their states
are averaged after each round. Temperature scaling, fitted on held-out examples, then calibrates
the scores as probabilities.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastetrail.errors import InputError
from tastetrail.functions.columns import named_exprs
from tastetrail.llm.ngrams import FEATURES, ngram_counts
from tastetrail.llm.selection import row_hash, apply_row_decisions
from tastetrail.llm.text import compute_in_small_batches
from tastetrail.operators.joins import Summary, lookup_join
from tastetrail.storage.scratch import materialize_as_parquet

UNDETERMINED = "und"
# The broadcast model takes 1 MB per language, and twice that during training.
MAX_LANGUAGES = 512

_LETTER = r"\p{L}"
_MIN_SHARDS = 8
_CALIBRATION_MODULUS = 5
_TEMPERATURES = np.geomspace(0.02, 20, 121)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with L1 and L2 regularisation.

    The learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. In each of the
    ``rounds``, a shard iterates over its examples ``passes`` times.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    rounds: int = 2
    passes: int = 2

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus the penalties."""
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, x: np.ndarray, label: int
    ) -> None:
        """Update ``state`` (``z`` and ``n`` per feature and language) in place with one example."""
        z, n = state[:, features]
        weights = self.weights(z, n)
        error = np.exp(_log_softmax(x @ weights))
        error[label] -= 1
        gradient = np.outer(x, error)
        updated_n = n + gradient**2
        sigma = (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha
        state[:, features] = z + gradient - sigma * weights, updated_n


@dataclass(frozen=True)
class LanguageModel:
    """Trained language classifier.

    ``weights`` has a row per hashed n-gram and a column for each of the sorted ``languages``.
    """

    languages: Sequence[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        blocks = [
            counts.tf_idf(self.idf).times(self.weights)
            for counts in ngram_counts(texts)
        ]
        return (
            np.concatenate([self.weights[:0], *blocks], dtype=np.float64)
            / self.temperature
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language (``lang_pred``) and probability (``score``)."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
            log_probs = _log_softmax(self.logits(texts.filter(has_letter)))
            scored_mask = has_letter.to_numpy(zero_copy_only=False)
            labels[scored_mask] = np.array(self.languages, object)[
                log_probs.argmax(axis=1)
            ]
            scores[scored_mask] = np.exp(log_probs.max(axis=1))
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row, predicted from its text alone.

    Null texts and texts without letters get ``und`` with score 0, as does every text if the model
    had no training data. Ties resolve to the first language in code point order.
    """
    predictions = docs.select(
        "doc_id", _prediction_column(docs.sparkSession, model).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages.
    """
    prediction = _prediction_column(docs.sparkSession, model)
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    is_kept = prediction["lang_pred"].isin(*allowed_languages) & (
        prediction["score"] >= min_score
    )
    decisions = docs.select("doc_id", row_hash(["text"]), is_kept.alias("kept"))
    return apply_row_decisions(
        docs, ["text"], compute_in_small_batches(decisions), wanted="count_if(kept)"
    )


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    # Broadcast plain fields so that executors can unpickle them without this package installed.
    model_broadcast = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        return LanguageModel(**model_broadcast.value).predict(texts)

    return predict("text")


def train_language_model(
    docs: DataFrame, examples_per_language: int = 2500, ftrl: Ftrl | None = None
) -> LanguageModel:
    """Train a model on the ``(text, lang)`` rows that have a label and at least one letter.

    Document frequencies are computed over all such rows. Weights and temperature are fitted on up
    to roughly ``examples_per_language`` texts per language, sampled by text hash and then
    deduplicated.
    """
    labelled = docs.select("text", "lang").filter("lang IS NOT NULL")
    labelled = labelled.filter(F.col("text").rlike(_LETTER))
    language_counts = Summary.of(
        labelled.groupBy("lang").count(),
        *named_exprs(languages="count(*)", texts="sum(count)"),
    )
    if language_counts.measures["languages"] > MAX_LANGUAGES:
        raise InputError(
            f"lang has more than {MAX_LANGUAGES} values, so they are not languages"
        )
    languages = sorted(row.lang for row in language_counts.rows.collect())
    idf = _compute_idf(labelled, language_counts.measures["texts"] or 0)
    sampled = lookup_join(labelled, language_counts, "lang").filter(
        f"pmod(xxhash64(text), count) < {examples_per_language}"
    )
    label = F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    examples = materialize_as_parquet(
        sampled.select("text", label.alias("label"), "count").distinct()
    )
    # Hold nothing out for languages with very few texts: they need all of them for training.
    is_holdout = F.expr(
        f"count >= {4 * _CALIBRATION_MODULUS} AND pmod(hash(text), {_CALIBRATION_MODULUS}) = 0"
    )
    weights = _fit_weights(
        examples.filter(~is_holdout), idf, len(languages), ftrl or Ftrl()
    )
    model = LanguageModel(languages, idf, weights)
    return replace(
        model, temperature=_fit_temperature(examples.filter(is_holdout), model)
    )


def _compute_idf(docs: DataFrame, n_texts: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for counts in ngram_counts(batch["text"]):
                np.add.at(doc_counts, counts.features, 1)
        seen_features = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"feature": seen_features, "texts": doc_counts[seen_features]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "feature long, texts long"
    )
    feature_counts = partial_counts.groupBy("feature").agg(
        *named_exprs(texts="sum(texts)")
    )
    totals = compute_in_small_batches(feature_counts).toArrow()
    doc_freqs = np.zeros(FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + n_texts) / (1 + doc_freqs))).astype(np.float32)


def _fit_weights(
    examples: DataFrame, idf: np.ndarray, n_languages: int, ftrl: Ftrl
) -> np.ndarray:
    state = np.zeros((2, FEATURES, n_languages), np.float32)
    # Use enough shards that none holds more than one language's worth of examples.
    n_shards = max(_MIN_SHARDS, n_languages)
    for round_idx in range(ftrl.rounds):
        hashed = examples.selectExpr(
            "text", "label", f"xxhash64({round_idx}, text, label) AS draw"
        )
        sharded = hashed.withColumn("shard", F.pmod("draw", F.lit(n_shards)))
        updates = _compute_shard_updates(sharded, idf, state, ftrl)
        mean_updates = (
            updates.groupBy("cell")
            .agg(*named_exprs(change=f"sum(change) / {n_shards}"))
            .toArrow()
        )
        state.ravel()[mean_updates["cell"].to_numpy()] += mean_updates[
            "change"
        ].to_numpy()
    return ftrl.weights(*state)


def _compute_shard_updates(
    examples: DataFrame, idf: np.ndarray, state: np.ndarray, ftrl: Ftrl
) -> DataFrame:
    """Train each shard and return its ``(cell, change)`` updates to the flattened state."""
    params_broadcast = examples.sparkSession.sparkContext.broadcast((idf, state))

    def train_shard(shard: pa.Table) -> pa.Table:
        idf, initial_state = params_broadcast.value
        shuffled = shard.sort_by("draw")
        blocks = ngram_counts(shuffled["text"].combine_chunks())
        rows = [row for counts in blocks for row in counts.tf_idf(idf).rows()]
        shard_state = initial_state.copy()
        for _ in range(ftrl.passes):
            for row, label in zip(rows, shuffled["label"].to_pylist(), strict=True):
                ftrl.learn(shard_state, *row, label)
        delta = (shard_state - initial_state).ravel()
        changed_indices = np.flatnonzero(delta)
        return pa.table({"cell": changed_indices, "change": delta[changed_indices]})

    return examples.groupBy("shard").applyInArrow(
        train_shard, "cell long, change float"
    )


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no examples.

    Labels are smoothed as if one extra example had been misclassified, so that a perfectly
    classified holdout set does not make the model overconfident.
    """
    model_broadcast = examples.sparkSession.sparkContext.broadcast(vars(model))
    smoothing = 1 / (examples.count() + 2)

    def compute_log_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = LanguageModel(**model_broadcast.value).logits(batch["text"])
            targets = np.full_like(logits, smoothing / logits.shape[1])
            targets[np.arange(len(logits)), batch["label"].to_numpy()] += 1 - smoothing
            losses = [
                -(targets * _log_softmax(logits / t)).sum() for t in _TEMPERATURES
            ]
            yield pa.record_batch({"temperature": _TEMPERATURES, "loss": losses})

    losses = examples.mapInArrow(compute_log_losses, "temperature double, loss double")
    totals = losses.groupBy("temperature").agg(*named_exprs(loss="round(sum(loss), 6)"))
    best = totals.orderBy("loss", "temperature").first()
    return best.temperature if best else 1.0


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))
