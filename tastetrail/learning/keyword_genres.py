"""A genre classifier trained on the syllable tokens of labelled titles."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.domain import GENRES
from tastetrail.functions.columns import named_exprs
from tastetrail.functions.search import GENRE_LIST
from tastetrail.functions.text import folded
from tastetrail.learning.common import held_out
from tastetrail.operators.search import titles
from tastetrail.storage.scratch import materialize

MIN_CONFIDENCE = 0.7


def labelled_examples(labels: DataFrame) -> DataFrame:
    """Assign each title a ``data_split`` by normalised text, so spelling variants share a split."""
    examples = _with_syllables(titles(labels))
    split = F.when(held_out("folded"), "test").otherwise("train")
    return materialize(examples.withColumn("data_split", split))


def train_genre_classifier(examples: DataFrame, model_path: str) -> PipelineModel:
    """Fit naive Bayes on the training split and save it for reuse; the path must not exist."""
    training_data = examples.filter("data_split = 'train'").selectExpr(
        "syllables", f"array_position(array({GENRE_LIST}), genre) - 1 AS label"
    )
    # Add one dummy example per genre so all four have a nonzero prior. No keyword has its token.
    prior = examples.sparkSession.range(len(GENRES), numPartitions=1).selectExpr(
        "array(' ')", "id"
    )
    training_data = training_data.union(prior)
    vocab_size = training_data.select(F.explode("syllables")).distinct().count()
    vectorizer = CountVectorizer(
        inputCol="syllables", outputCol="features", vocabSize=vocab_size
    )
    model = Pipeline(stages=[vectorizer, NaiveBayes()]).fit(training_data)
    model.save(model_path)
    return model


def predict_genres(
    keywords: DataFrame, model: PipelineModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add ``best_genre``, ``confidence`` and ``genre``, which is null below ``min_confidence``."""
    return (
        model.transform(_with_syllables(keywords))
        .withColumn("confidence", F.array_max(vector_to_array("probability")))
        .select("*", *named_exprs(best_genre=f"elt(int(prediction) + 1, {GENRE_LIST})"))
        .select(
            *keywords.columns,
            "best_genre",
            "confidence",
            *named_exprs(
                genre=f"if(confidence >= {min_confidence}D, best_genre, NULL)"
            ),
        )
    )


def _with_syllables(keywords: DataFrame) -> DataFrame:
    normalized = keywords.withColumn("folded", folded("keyword"))
    return normalized.withColumn("syllables", F.split("folded", " "))
