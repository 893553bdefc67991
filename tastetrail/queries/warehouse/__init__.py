"""Queries for warehouse facts, dimensions, views, marts and reports.

Queries that load or publish use a scratch database so they never overwrite production tables.
The remaining queries evaluate views directly without modifying the catalog.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tastetrail.classification.models import build_label_model
from tastetrail.config import Config, ContentConfig, SearchConfig, WarehouseConfig
from tastetrail.operators.viewing import build_viewing_fact
from tastetrail.plans.content import write_content_fact
from tastetrail.plans.refresh import run_full_refresh
from tastetrail.plans.search import store_search_fact
from tastetrail.queries import inputs
from tastetrail.session import run_in_parallel
from tastetrail.storage.scratch import materialize, create_scratch_folder
from tastetrail.warehouse import facts, reports, views
from tastetrail.warehouse.catalog import Warehouse

SCRATCH_DATABASE = "tastetrail_scratch"


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw files to the three dashboard reports."""
    content_input_path, search_input_path = run_in_parallel(
        spark,
        partial(inputs.day_files, spark, data_dir),
        partial(inputs.search_folders, spark, data_dir),
    )
    folder = create_scratch_folder(spark)
    config = Config(
        content_interactions=ContentConfig(
            content_input_path, f"{folder}/content_fact"
        ),
        search=SearchConfig(search_input_path, f"{folder}/search_fact"),
        warehouse=WarehouseConfig(f"{folder}/warehouse", SCRATCH_DATABASE),
    )
    return run_full_refresh(
        spark, config, build_label_model(inputs.labels(spark, data_dir))
    )


def warehouse_load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both fact tables from their Parquet outputs and return the row counts."""
    return _create_scratch_warehouse(spark).load_facts(
        *_write_fact_outputs(spark, data_dir)
    )


def warehouse_publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the analytics views and marts and return their row counts."""
    warehouse = _create_scratch_warehouse(spark)
    warehouse.load_facts(*_write_fact_outputs(spark, data_dir))
    return facts.count_table_rows(warehouse.publish_views()).withColumnRenamed(
        "table_name", "view_name"
    )


def content_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five viewing dimensions and list their members."""
    fact = materialize(build_viewing_fact(inputs.content_log(spark, data_dir)))
    return _union_dimension_members(
        _create_scratch_warehouse(spark).build_content_dimensions(fact)
    )


def search_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five search dimensions and list their members."""
    fact = materialize(inputs.build_labelled_search_fact(spark, data_dir))
    members = _union_dimension_members(
        _create_scratch_warehouse(spark).build_search_dimensions(fact)
    )
    return members.withColumnsRenamed({"year": "period_year", "month": "period_month"})


def fact_content_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the viewing fact with its warehouse column names."""
    fact = build_viewing_fact(inputs.content_log(spark, data_dir))
    return facts.to_stored_columns(fact, facts.get_content_column_mapping())


def fact_search_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search fact with its warehouse column names."""
    return facts.to_stored_columns(
        inputs.build_labelled_search_fact(spark, data_dir),
        facts.get_search_column_mapping(),
    )


def analytics_content_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the analytics view over the viewing fact."""
    return views.evaluate_view(
        views.CONTENT_BEHAVIOR, fact_content_interactions(spark, data_dir)
    )


def analytics_search_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the analytics view over the search fact."""
    return views.evaluate_view(
        views.SEARCH_BEHAVIOR, fact_search_behavior(spark, data_dir)
    )


def mart_contract_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's engagement level, top category and taste."""
    return views.evaluate_view(
        views.CONTRACT_ENGAGEMENT, fact_content_interactions(spark, data_dir)
    )


def mart_interest_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per month-over-month genre transition, including unchanged genres."""
    return views.evaluate_view(
        views.INTEREST_CHANGES, fact_search_behavior(spark, data_dir)
    )


def mart_search_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of users who kept or changed their top search genre."""
    mart = views.evaluate_view(
        views.SEARCH_STABILITY, fact_search_behavior(spark, data_dir)
    )
    return reports.build_stability_report(mart)


def top_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent search genre changes."""
    return reports.build_transitions_report(
        mart_interest_change_summary(spark, data_dir)
    )


def engagement_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contracts per engagement level."""
    return reports.build_engagement_report(mart_contract_engagement(spark, data_dir))


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark), SCRATCH_DATABASE)


def _write_fact_outputs(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Write both facts in the ETL jobs' output format and return their paths."""
    folder = create_scratch_folder(spark)
    content_path = f"{folder}/content_fact"
    search_path = f"{folder}/search_fact"
    run_in_parallel(
        spark,
        lambda: write_content_fact(
            build_viewing_fact(inputs.content_log(spark, data_dir)), content_path
        ),
        lambda: store_search_fact(
            inputs.build_labelled_search_fact(spark, data_dir), search_path
        ),
    )
    return content_path, search_path


def _union_dimension_members(dimensions: dict[str, DataFrame]) -> DataFrame:
    """Union the dimension tables, casting each table's first column to a string ``member``."""
    member_dfs = (
        df.selectExpr(
            f"'{name}' AS dimension",
            f"string({df.columns[0]}) AS member",
            *df.columns[1:],
        )
        for name, df in dimensions.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), member_dfs)
