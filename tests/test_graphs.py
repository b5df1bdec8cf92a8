"""Tests for graph algorithms and set similarity against brute-force implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from footfall.operators.communities import detect_communities
from footfall.operators.graphs import connected_components, pagerank, shortest_paths
from footfall.operators.similarity import find_candidate_pairs, find_similar_sets
from footfall.plans import sql
from footfall.plans.content import thread_communities
from footfall.plans.security import similar_scrapers
from tests.support import (
    assert_rows_equal,
    run_duckdb_query,
    create_dataframe,
    collect_rows,
)

EDGE_SCHEMA = "src bigint, dst bigint"


def compute_expected_components(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def modularity(edges, labels):
    internal_edge_fraction = sum(labels[a] == labels[b] for a, b in edges) / len(edges)
    community_degrees = Counter(labels[node] for edge in edges for node in edge)
    return internal_edge_fraction - sum(
        (degree / (2 * len(edges))) ** 2 for degree in community_degrees.values()
    )


def assert_communities(assignments, edges, at_least):
    labels = {node: community for node, community, _ in assignments}
    internal_edges = [(a, b) for a, b in edges if labels[a] == labels[b]]
    assert_rows_equal(
        assignments,
        compute_expected_components(
            internal_edges + [(node, node) for edge in edges for node in edge]
        ),
    )
    assert modularity(edges, labels) >= at_least


def compute_expected_jaccard_pairs(sets):
    return [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            sorted(owner for owner in sets if len(sets[owner]) >= 10), 2
        )
        if 10 * len(sets[a] & sets[b]) >= 7 * len(sets[a] | sets[b])
    ]


def test_pagerank_weights_duplicate_edges_and_redistributes_dangling_mass(
    spark, join_mode
):
    edges = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 1), (3, 4), (5, 1), (5, 5)]
    out_degree = Counter(src for src, _ in edges)
    scores = dict.fromkeys(range(1, 6), 1 / 5)
    for _ in range(7):
        dangling_share = (
            sum(score for node, score in scores.items() if not out_degree[node]) / 5
        )
        scores = {
            node: 0.03
            + 0.85
            * (
                dangling_share
                + sum(scores[a] / out_degree[a] for a, b in edges if b == node)
            )
            for node in scores
        }
    assert_rows_equal(
        pagerank(create_dataframe(spark, EDGE_SCHEMA, edges), iterations=7),
        list(scores.items()),
    )


def test_shortest_paths_break_ties_by_smallest_parent(spark, join_mode):
    edges = ["/b", "/a", "ac", "bc", "c/", "cc", "cd", "db", "de", "xy", "ya"]
    paths_df = shortest_paths(
        create_dataframe(spark, "src string, dst string", edges), "/"
    )
    expected = [
        ("/", 0, None),
        ("a", 1, "/"),
        ("b", 1, "/"),
        ("c", 2, "a"),
        ("d", 3, "c"),
        ("e", 4, "d"),
    ]
    assert_rows_equal(paths_df, expected)


def test_shortest_paths_avoid_broadcast_joins(spark, monkeypatch):
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_record_plan(df):
        checkpointed_df = original_checkpoint(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_record_plan)
    paths_df = shortest_paths(
        create_dataframe(
            spark, "src string, dst string", ["/a", "/b", "ac", "bc", "c/"]
        ),
        "/",
    )
    assert_rows_equal(
        paths_df, [("/", 0, None), ("a", 1, "/"), ("b", 1, "/"), ("c", 2, "a")]
    )
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


def test_connected_components_handle_long_chain_hub_and_isolated_nodes(
    spark, many_tasks
):
    rng = random.Random(5)
    edges = list(pairwise(rng.sample(range(200), 200)))
    edges += [(300, leaf) for leaf in range(250, 350)]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)] + [
        (999, 999)
    ]
    assert_rows_equal(
        connected_components(create_dataframe(spark, EDGE_SCHEMA, edges)),
        compute_expected_components(edges),
    )


def test_thread_communities_are_connected_and_meet_modularity_threshold(
    spark, medium_data
):
    _, transitions = run_duckdb_query(medium_data, f"FROM {sql.THREAD_TRANSITIONS}")
    assert_communities(
        collect_rows(thread_communities(spark, medium_data)), transitions, at_least=0.4
    )


def test_detects_communities_in_dense_noisy_graph(spark):
    rng, edges = random.Random(6), []
    for a in rng.choices(range(400), k=6000):
        b = rng.randrange(50) * 8 + a % 8 if rng.random() < 0.53 else rng.randrange(400)
        edges += [(a, b)] * (a != b)
    assert 0.45 <= modularity(edges, {node: node % 8 for node in range(400)}) <= 0.48
    assert_communities(
        collect_rows(detect_communities(create_dataframe(spark, EDGE_SCHEMA, edges))),
        edges,
        at_least=0.4,
    )


@pytest.mark.parametrize("edges", [[(1, 2)], [(0, leaf) for leaf in range(1, 30)]])
def test_star_graph_forms_single_community(spark, edges):
    assert_rows_equal(
        detect_communities(create_dataframe(spark, EDGE_SCHEMA, edges)),
        compute_expected_components(edges),
    )


def test_similar_sets_handle_duplicates_and_threshold_boundaries(spark, many_tasks):
    rng = random.Random(7)
    sets = {f"clone {n}": set(range(20)) for n in range(12)}
    sets |= {f"near clone {n}": set(range(1, 21)) for n in range(3)}
    sets |= {"at the threshold": set(range(14)), "below it": set(range(7, 20))}
    sets |= {
        "small": set(range(9)),
        "small twin": set(range(9)),
        "reads all": set(range(3000)),
    }
    sets |= {f"reader {n}": set(rng.sample(range(100), 15)) for n in range(30)}
    items_df = create_dataframe(
        spark,
        "owner string, item bigint",
        [(owner, item) for owner in sets for item in sets[owner]] * 2,
    )
    assert_rows_equal(
        find_similar_sets(items_df, 10, Fraction(7, 10)),
        compute_expected_jaccard_pairs(sets),
    )


def test_common_items_do_not_cause_candidate_pair_explosion(spark):
    # 3,000 sets each have 7 shared items and 3 unique items, so every pair has a Jaccard similarity of 7/13.
    base_df = spark.range(30_000).selectExpr(
        "id div 10 AS owner", "IF(id % 10 < 7, id % 10, id) AS item"
    )
    near_duplicate_df = spark.range(10).selectExpr(
        "-1L AS owner", "IF(id < 9, id, -1) AS item"
    )
    items_df = base_df.union(near_duplicate_df).selectExpr("*", "10L AS size")
    candidates = collect_rows(find_candidate_pairs(items_df, Fraction(7, 10)))
    assert (-1, 0) in candidates and len(candidates) < 3000


def test_similar_scrapers_match_brute_force(spark, large_data):
    threads_by_client = defaultdict(set)
    for client, thread_id in run_duckdb_query(
        large_data, f"SELECT client, thread_id FROM {sql.THREAD_READS}"
    )[1]:
        threads_by_client[client].add(thread_id)
    assert_rows_equal(
        similar_scrapers(spark, large_data),
        compute_expected_jaccard_pairs(threads_by_client),
    )
