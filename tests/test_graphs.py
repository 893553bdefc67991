"""Tests comparing the graph jobs with brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tastetrail.domain import GENRES
from tastetrail.graphs.audiences import similar_titles
from tastetrail.graphs.components import device_groups
from tastetrail.graphs.pagerank import pagerank
from tastetrail.graphs.spreading import propagate_genres
from tastetrail.operators.search import (
    with_period,
    get_monthly_top_keywords,
    count_user_keywords,
)
from tastetrail.operators.trends import build_keyword_transition_edges
from tastetrail.queries import graphs as queries
from tastetrail.queries.expected import build_expected_sql
from tastetrail.session import settings
from tests.support import row_multiset, run_duckdb_query, rows, search, table, view


def brute_force_device_groups(edges):
    groups = []
    for contract, mac in edges:
        if contract is not None:
            contracts, macs = {contract}, {mac} - {None, ""}
            connected = [
                group for group in groups if contract in group[0] or mac in group[1]
            ]
            for group in connected:
                groups.remove(group)
                contracts, macs = contracts | group[0], macs | group[1]
            groups.append((contracts, macs))
    return row_multiset(
        *(
            (c, min(members), len(members), len(macs))
            for members, macs in groups
            for c in members
        )
    )


def test_device_groups_match_brute_force_on_sample_data(spark, data_dir):
    edges = rows(run_duckdb_query(data_dir, "SELECT contract, mac FROM content_log"))
    assert rows(
        queries.shared_device_groups(spark, data_dir)
    ) == brute_force_device_groups(edges)


def test_device_groups_merge_components_across_partitions(spark):
    chain = random.Random(1).sample([f"c{n}" for n in range(500)], 500)
    edges = [
        (contract, f"m{n + offset}")
        for n, contract in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(f"h{n}", "hub") for n in range(200)]
    edges += [
        ("", "hub"),
        ("x", ""),
        ("y", ""),
        ("x", None),
        (None, "hub"),
        (None, "m1"),
    ]
    log_df = table(
        spark,
        "content_log",
        [view(contract, 1, mac=mac) for contract, mac in edges * 2],
    )
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with settings(spark, spark_conf):
        assert rows(device_groups(log_df)) == brute_force_device_groups(edges)


def brute_force_label_propagation(searches, labels):
    def get_most_common_genres(votes):
        counts_by_node = defaultdict(Counter)
        for node, genre in votes:
            counts_by_node[node][genre] += 1
        return {
            node: max(sorted(counts), key=counts.get)
            for node, counts in counts_by_node.items()
        }

    edges = {
        (user, keyword)
        for user, keyword in searches
        if user is not None and keyword and labels.get(keyword, "Action") in GENRES
    }
    assigned = {
        keyword: (labels[keyword], 0) for _, keyword in edges if keyword in labels
    }
    for iteration in range(1, len(edges)):
        user_genres = get_most_common_genres(
            (user, assigned[k][0]) for user, k in edges if k in assigned
        )
        new_labels = get_most_common_genres(
            (k, user_genres[u])
            for u, k in edges
            if u in user_genres and k not in assigned
        )
        if not new_labels:
            break
        assigned |= {
            keyword: (genre, iteration) for keyword, genre in new_labels.items()
        }
    return row_multiset(
        *(
            (k, *assigned.get(k, (None, None)))
            for k in {keyword for _, keyword in edges}
        )
    )


def test_label_propagation_matches_brute_force_on_sample_data(spark, data_dir):
    searches = rows(
        run_duckdb_query(data_dir, "SELECT user_id, keyword FROM search_log")
    )
    labels = dict(rows(run_duckdb_query(data_dir, "FROM keyword_labels")).keys())
    result_df = queries.genre_label_spreading(spark, data_dir)
    assert rows(result_df) == brute_force_label_propagation(searches, labels)


def test_label_propagation_traverses_long_chains_and_skips_excluded_keywords(spark):
    searches = [(f"u{n}", f"k{n + offset}") for n in range(30) for offset in (0, 1)]
    searches += [
        ("u0", "channel"),
        ("v", "channel"),
        ("v", "cut off"),
        (None, "k0"),
        ("u1", ""),
    ]
    labels = {"k0": "Horror", "k30": "Action", "channel": None, "unsearched": "Action"}
    result_df = propagate_genres(
        table(spark, "search_log", [search(*edge) for edge in searches]),
        table(spark, "keyword_labels", labels.items()),
    )
    assert rows(result_df) == brute_force_label_propagation(searches, labels)


def assert_matches_pagerank(result_df, weights):
    nodes = {
        node: n for n, node in enumerate({node for edge in weights for node in edge})
    }
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        adjacency[nodes[target], nodes[source]] = weight
    in_weights = adjacency.sum(axis=1)
    out_weights = adjacency.sum(axis=0)
    transition_matrix = np.where(
        out_weights > 0, adjacency / np.maximum(out_weights, 1), 1 / len(nodes)
    )
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    exact_scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix, teleport
    )

    actual = {node: metrics for node, *metrics in result_df.collect()}
    assert actual == {
        node: [in_weights[n], out_weights[n], pytest.approx(exact_scores[n], rel=0.001)]
        for node, n in nodes.items()
    }
    assert sum(score for *_, score in actual.values()) == pytest.approx(1)


def test_keyword_flow_rank_matches_exact_pagerank_on_sample_data(spark, data_dir):
    top_keywords = {
        (row["user_id"], row["month_number"]): row["keyword"]
        for row in run_duckdb_query(
            data_dir, build_expected_sql("user_months")
        ).to_pylist()
    }
    transitions = [
        (keyword, top_keywords.get((user, month + 1)))
        for (user, month), keyword in top_keywords.items()
    ]
    weights = Counter(
        edge for edge in transitions if None not in edge and edge[0] != edge[1]
    )
    assert_matches_pagerank(queries.keyword_flow_rank(spark, data_dir), weights)


def test_transition_edges_connect_only_different_keywords_in_consecutive_months(spark):
    months = ["202111", "202112", "202201", "202202", "202203", "202205", "202213"]
    top_keywords = ["a", "", "b", "b", None, "c", "d"]
    records = [
        search(user, *pair)
        for user in ("", "u", None)
        for pair in zip(top_keywords, months, strict=True)
    ]
    counts_df = count_user_keywords(with_period(table(spark, "search_log", records)))
    assert rows(
        build_keyword_transition_edges(get_monthly_top_keywords(counts_df))
    ) == row_multiset(("a", "", 2), ("", "b", 2))


def test_pagerank_handles_sharded_hub_long_cycle_and_dangling_nodes(spark):
    weights = {(f"r{n}", f"r{(n + 1) % 23}"): 1 for n in range(23)}
    weights |= {("hub", f"leaf{n}"): n + 1 for n in range(30)} | {("hub", "r0"): 900}
    weights |= {(f"fan{n}", "hub"): 1 for n in range(50)}
    edges = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = table(spark, "source string, target string, weight long", edges)
    assert_matches_pagerank(pagerank(edges_df, shard_links=4), weights)


@pytest.mark.parametrize(("few_titles", "tile_side"), [(0, 7), (4, 16), (1000, 512)])
def test_similar_titles_are_exact_regardless_of_tiling(spark, few_titles, tile_side):
    rng = random.Random(2)
    titles_by_user = {f"kiosk{n}": range(1, 41 - 9 * n) for n in range(3)}
    titles_by_user |= {
        f"u{n}": rng.sample(range(1, 41), rng.randint(1, 7)) for n in range(60)
    }
    edges = [
        (user, title) for user, titles in titles_by_user.items() for title in titles
    ]
    users_by_title = {
        t: {user for user, title in edges if title == t} for t in range(1, 41)
    }

    expected = []
    for title, users in users_by_title.items():
        candidates = [
            (
                -len(users & other_users) / len(users | other_users),
                other_title,
                len(users & other_users),
            )
            for other_title, other_users in users_by_title.items()
            if other_title != title and len(users & other_users) >= 2
        ]
        for rank, (neg_jaccard, other_title, overlap) in enumerate(
            sorted(candidates)[:5], start=1
        ):
            expected.append((title, other_title, overlap, -neg_jaccard, rank))

    edges = table(spark, "user_id string, title long", edges)
    assert rows(similar_titles(edges, 5, 2, few_titles, tile_side)) == row_multiset(
        *expected
    )
