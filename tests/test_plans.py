"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tastetrail.operators import search
from tastetrail.operators.joins import lookup_join
from tastetrail.operators.ranking import (
    TOP_K_SORT_THRESHOLD,
    add_global_row_number,
    add_running_total,
    get_top_n,
)
from tastetrail.queries.listing import all_queries
from tastetrail.session import settings
from tastetrail.sources.replay import replay_stream
from tests.support import row_multiset, row_traffic, rows, table

QUERIES = all_queries()
# Simulate large inputs: disable auto-broadcast and lower the skew threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def final_plan(capsys):
    """Return a helper that executes a DataFrame and returns its final AQE plan."""

    def get_final_plan(df):
        df.collect()
        capsys.readouterr()
        with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out.rsplit("\n+- == Initial Plan ==", 1)[0]

    return get_final_plan


def test_content_fact_plan_has_one_pruned_scan_two_shuffles_and_no_join(
    spark, data_dir, final_plan
):
    plan = final_plan(QUERIES["fact_content_interactions"](spark, data_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        2,
        0,
    )
    assert "GreaterThanOrEqual(log_date,2022-04-01)" in plan
    assert (
        "struct<log_date:date,contract:string,app_name:string,total_duration:bigint>"
        in plan
    )


def test_engagement_report_prunes_scan_to_two_columns(spark, data_dir, final_plan):
    plan = final_plan(QUERIES["engagement_distribution"](spark, data_dir))
    assert "ReadSchema: struct<log_date:date,contract:string>" in plan


@pytest.mark.parametrize(
    "name", ["mart_search_stability", "classification_budget_coverage"]
)
def test_search_log_is_scanned_once_when_pairs_are_reused(
    spark, data_dir, tmp_path, name
):
    search_count = spark.read.parquet(f"{data_dir}/search_log.parquet").count()
    label_count = spark.read.parquet(f"{data_dir}/keyword_labels.parquet").count()
    with row_traffic(spark, tmp_path / "events") as metrics:
        QUERIES[name](spark, data_dir).collect()
    assert (
        search_count + label_count <= metrics["read"] < 2 * search_count + label_count
    )


def test_search_mart_pushes_down_month_filter_and_stays_in_jvm(
    spark, data_dir, final_plan
):
    plan = final_plan(QUERIES["mart_search_stability"](spark, data_dir))
    (scan,) = re.findall(r"FileScan parquet \[folder.*", plan)
    assert "StringStartsWith(folder,202206)" in scan
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["day_file_audit", "flatten_source", "keyword_mapping"]
)
def test_json_is_parsed_once_and_only_failures_fall_back_to_python(
    spark, data_dir, final_plan, name
):
    plan = final_plan(QUERIES[name](spark, data_dir))
    assert plan.count("from_json") == 1
    (python_node,) = re.findall(r".*(?:Python|Arrow).*", plan)
    assert re.search(r"\(if \(+isnull\((regular|objects)#.* else null\)", python_node)


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, final_plan):
    plan = final_plan(QUERIES["trending_keywords"](spark, data_dir))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share one keyword."""
    keyword_expr = "if(id % 3 = 0, 'hot', string(id % 5000)) AS keyword"
    return spark.range(30_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS user_id", keyword_expr
    )


def test_lookup_join_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    spark, skewed, final_plan
):
    lookup_df = skewed.groupBy("keyword").count()
    with settings(spark, LARGE_SCALE_CONF):
        plan = final_plan(
            lookup_join(skewed, lookup_df, "keyword", max_broadcast_bytes=1000)
        )
    assert "skew=true" in plan and "Broadcast" not in plan


def test_lookup_join_does_not_broadcast_underestimated_left_side(spark, final_plan):
    exploded_df = spark.range(1).selectExpr("explode(sequence(1L, 5000L + id)) AS key")
    lookup_df = spark.range(100).toDF("key")
    assert "BuildRight" in final_plan(lookup_join(exploded_df, lookup_df, "key"))
    assert "Broadcast" not in final_plan(
        lookup_join(exploded_df, lookup_df, "key", max_broadcast_bytes=10)
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_is_salted_when_aqe_is_disabled(spark, skewed, how):
    lookup_df = skewed.groupBy("keyword").count().filter("keyword >= '3'")
    with settings(spark, {**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(
            skewed, lookup_df, "keyword", how, max_broadcast_bytes=1000
        )
        partition_sizes = rows(joined_df.select(F.spark_partition_id())).values()
        assert max(partition_sizes) < sum(partition_sizes) / 4
        assert rows(joined_df) == rows(skewed.join(lookup_df, "keyword", how))


def test_label_trends_uses_skew_join_when_mapping_is_too_large_to_broadcast(
    spark, skewed, final_plan
):
    pairs_df = skewed.selectExpr(
        "user_id", "keyword most_search_before", "keyword most_search_after"
    )
    mapping_df = spark.range(5000).selectExpr(
        "string(id) AS keyword", "'Action' AS genre"
    )
    with settings(spark, LARGE_SCALE_CONF):
        plan = final_plan(search.label_trends(pairs_df, mapping_df))
    assert plan.count("skew=true") == 2 and "Broadcast" not in plan


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (10, "_salt")]
)
def test_streaming_lookup_join_broadcasts_only_within_size_limit(
    spark, skewed, tmp_path, capsys, limit, join
):
    labels_df = table(spark, "keyword_labels", [("hot", "Action"), ("1", "Horror")])
    stream_df = replay_stream(skewed, str(tmp_path / "in"), "user_id", batches=1)
    writer = lookup_join(
        stream_df, labels_df, "keyword", "left", limit
    ).writeStream.trigger(availableNow=True)
    query = writer.start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()
    query.explain()
    assert join in capsys.readouterr().out
    joined_df = spark.read.parquet(str(tmp_path / "out"))
    assert rows(joined_df) == rows(skewed.join(labels_df, "keyword", "left"))


def test_global_row_numbers_are_consecutive_across_partitions(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df, row_count = add_global_row_number(
            skewed, [F.desc("keyword"), "user_id"], "place"
        )
        assert ranked_df.rdd.getNumPartitions() == 4
    sorted_rows = sorted(sorted(rows(skewed)), key=lambda row: row[1], reverse=True)
    assert row_count == 30_000
    assert rows(ranked_df) == row_multiset(
        *((*row, n) for n, row in enumerate(sorted_rows, start=1))
    )


@pytest.mark.parametrize("limit", [3, TOP_K_SORT_THRESHOLD + 1])
def test_top_n_ranks_are_consistent_below_and_above_sort_threshold(spark, limit):
    top_n_df = get_top_n(
        spark.range(1, 2 * TOP_K_SORT_THRESHOLD), ["id"], limit, "place"
    )
    assert top_n_df.dtypes == [("id", "bigint"), ("place", "int")]
    assert rows(top_n_df.selectExpr("count(*)", "every(id = place)")) == row_multiset(
        (limit, True)
    )


def test_running_total_accumulates_across_range_partitions(spark):
    numbers_df = spark.range(1, 1001).repartition(5)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = add_running_total(numbers_df, ["id"], "id", "total")
    assert sorted(totals_df.collect()) == [
        (n, n * (n + 1) // 2) for n in range(1, 1001)
    ]
    assert add_running_total(numbers_df.limit(0), ["id"], "id", "total").count() == 0
