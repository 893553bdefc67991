"""Queries for keyword genre classification and response parsing, using a label-backed stub model."""

from pyspark.sql import DataFrame, SparkSession

from tastetrail.classification.call_log import CallLog
from tastetrail.classification.calls import assign_batches, build_requests
from tastetrail.classification.models import build_label_model
from tastetrail.operators import responses
from tastetrail.operators.search import select_keywords_within_budget
from tastetrail.plans.mapping import MappingStore, classify_vocabulary
from tastetrail.queries import inputs
from tastetrail.storage.scratch import create_scratch_folder


def keyword_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch the keywords within budget into requests of 20, each with its prompt."""
    keywords_df = select_keywords_within_budget(
        inputs.load_top_keyword_pairs(spark, data_dir)
    )
    return build_requests(assign_batches(keywords_df)).drop("hints")


def classify_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the keywords within budget and return the model call log."""
    keywords_df = select_keywords_within_budget(
        inputs.load_top_keyword_pairs(spark, data_dir)
    )
    call_log = CallLog(spark, create_scratch_folder(spark))
    call_log.classify(
        keywords_df, ["keyword_rank"], build_label_model(inputs.labels(spark, data_dir))
    )
    return call_log.read()


def keyword_classification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the full search vocabulary in batches and write the keyword mapping."""
    model = build_label_model(inputs.labels(spark, data_dir), ignore_spelling=True)
    return classify_vocabulary(
        inputs.search_log(spark, data_dir), model, create_scratch_folder(spark)
    )


def classification_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry unresolved failed model calls and return the new classifications."""
    calls = inputs.read_model_calls(spark, data_dir)
    call_log = CallLog(spark, create_scratch_folder(spark))
    call_log.adopt(calls)
    call_log.retry_failed(build_label_model(inputs.labels(spark, data_dir)))
    retried_calls = call_log.read().join(
        responses.get_unresolved_failed_calls(calls), "batch_id", "semi"
    )
    return responses.questions(retried_calls).select("batch_id", "keyword", "genre")


def salvage_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recoverable items from wrapped, truncated or otherwise malformed responses."""
    return responses.explode_response_items(
        inputs.read_model_calls(spark, data_dir)
    ).drop("asked")


def extract_json_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the first balanced JSON array in each model response without repairing it."""
    return responses.explode_first_json_array(inputs.read_model_calls(spark, data_dir))


def keyword_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all logged model responses to one genre per keyword."""
    return responses.keyword_mapping(inputs.read_model_calls(spark, data_dir))


def keyword_mapping_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert strictly valid model responses into a stored mapping seeded from the labels."""
    store = MappingStore(spark, create_scratch_folder(spark))
    store.start_from(inputs.labels(spark, data_dir))
    return store.merge(inputs.read_model_calls(spark, data_dir))


def model_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the request, response and validation failures of each model call."""
    return responses.audit_responses(inputs.read_model_calls(spark, data_dir))


def model_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre confusion matrix, including cases where the model should have abstained."""
    calls = inputs.read_model_calls(spark, data_dir)
    return responses.build_label_confusion_matrix(calls, inputs.labels(spark, data_dir))


def model_answer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords with conflicting classifications, with their majority and latest genres."""
    return responses.find_genre_conflicts(inputs.read_model_calls(spark, data_dir))
