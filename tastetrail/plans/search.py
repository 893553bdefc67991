"""Jobs that build the search fact."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tastetrail.classification.call_log import CallStats, CallLog
from tastetrail.classification.models import Model, require_model
from tastetrail.config import SearchConfig
from tastetrail.domain import SEARCH_MONTHS, MonthPair
from tastetrail.functions.columns import named_exprs
from tastetrail.operators.joins import Summary
from tastetrail.operators.search import (
    select_keywords_within_budget,
    get_top_keyword_pairs,
    search_fact,
)
from tastetrail.operators.trends import diff_search_facts
from tastetrail.sources.erased_users import exclude_erased_users
from tastetrail.sources.search_files import read_months
from tastetrail.storage.parquet import overwrite, read_if_present, validate_output_path
from tastetrail.storage.scratch import materialize
from tastetrail.warehouse.facts import (
    from_stored_columns,
    get_search_column_mapping,
    to_stored_columns,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchJobResult:
    """The search fact from a job run, with its write status and model call statistics."""

    fact: DataFrame
    written: bool
    calls: CallStats = CallStats()


def read_searches(spark: SparkSession, config: SearchConfig) -> DataFrame:
    """Read searches for the two configured months, excluding users with erasure requests."""
    searches = read_months(
        spark, config.base_path, config.months.before, config.months.after
    )
    return exclude_erased_users(searches, config.erasure_requests_path)


def run_search_job(
    spark: SparkSession, config: SearchConfig, model: Model
) -> SearchJobResult:
    """Build the search fact from two months of data, classifying keywords within the budget.

    The searches are read once. Model responses are cached even when ``write_output`` is disabled,
    so calls made in a dry run are not billed again. Changing the model or prompt triggers new
    calls.
    """
    require_model(model)
    input_paths = config.base_path, config.call_log_path, config.erasure_requests_path
    validate_output_path(spark, config.output_path, *input_paths)
    keyword_pairs = materialize(
        get_top_keyword_pairs(read_searches(spark, config), config.months)
    )
    selected_keywords = materialize(
        select_keywords_within_budget(keyword_pairs, config.max_keywords)
    )

    call_log = CallLog(spark, config.call_log_path)
    call_stats = call_log.classify_ranked(selected_keywords, model, config.batch_size)

    mapping = call_log.mapping(model).join(selected_keywords, "keyword", "semi")
    output_path = config.output_path if config.write_output else None
    result = build_search_fact(keyword_pairs, mapping, output_path, config.months)
    return SearchJobResult(result.fact, result.written, call_stats)


def reclassify(spark: SparkSession, config: SearchConfig, model: Model) -> DataFrame:
    """Run the search job with a new model and diff the result against the previously stored fact.

    A missing fact is treated as empty, as is the result of a run that classifies no keywords.
    """
    stored_fact = read_if_present(spark, [config.output_path])
    # Materialize the previous fact before the job overwrites it.
    column_mapping = get_search_column_mapping(config.months)
    old_fact = (
        None
        if stored_fact is None
        else materialize(from_stored_columns(stored_fact, column_mapping))
    )
    new_fact = run_search_job(spark, config, model).fact
    return diff_search_facts(
        new_fact.limit(0) if old_fact is None else old_fact, new_fact
    )


def build_search_fact(
    keyword_pairs: DataFrame,
    mapping: DataFrame,
    output_path: str | None,
    months: MonthPair = SEARCH_MONTHS,
) -> SearchJobResult:
    """Add genres to users' keyword pairs and overwrite the fact, unless the mapping is empty."""
    mapping_summary = Summary.of(mapping, *named_exprs(keywords="count(*)"))
    fact = search_fact(keyword_pairs, mapping_summary)
    classified_count = mapping_summary.measures["keywords"]
    if not classified_count:
        logger.warning(
            "no keyword has a genre; the stored search fact is left as it is"
        )
    if not classified_count or output_path is None:
        return SearchJobResult(fact, written=False)
    logger.info("writing the search fact from %d classified keywords", classified_count)
    return SearchJobResult(store_search_fact(fact, output_path, months), written=True)


def store_search_fact(
    fact: DataFrame, path: str, months: MonthPair = SEARCH_MONTHS
) -> DataFrame:
    """Overwrite the stored search fact and return it with internal column names."""
    column_mapping = get_search_column_mapping(months)
    return from_stored_columns(
        overwrite(to_stored_columns(fact, column_mapping), path), column_mapping
    )
