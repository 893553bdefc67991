"""Graph queries over contracts, devices, users and keywords."""

from pyspark.sql import DataFrame, SparkSession

from tastetrail.graphs import audiences
from tastetrail.graphs.components import device_groups
from tastetrail.graphs.pagerank import pagerank
from tastetrail.graphs.spreading import propagate_genres
from tastetrail.operators.trends import build_keyword_transition_edges
from tastetrail.queries import inputs


def shared_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contracts by shared devices to detect households and account sharing."""
    return device_groups(inputs.content_log(spark, data_dir))


def genre_label_spreading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate genres from labelled to unlabelled keywords through users who search for both."""
    return propagate_genres(
        inputs.search_log(spark, data_dir), inputs.labels(spark, data_dir)
    )


def keyword_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score keywords by PageRank over the transitions between users' monthly top keywords."""
    edges = build_keyword_transition_edges(
        inputs.load_monthly_top_keywords(spark, data_dir)
    )
    return pagerank(edges).withColumnRenamed("node", "keyword")


def related_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's top 10 related titles by audience overlap."""
    searches = inputs.search_log(spark, data_dir)
    return audiences.related_keywords(searches, inputs.labels(spark, data_dir))
