"""Tests for k-means tree nearest-neighbour search against a brute-force reference."""

import math
from collections import defaultdict

import numpy as np
import pytest

from footfall.llm.kmeans_tree import KMeansTree
from footfall.llm.neighbours import TreeIndex, TreeSearch, nearest_neighbours
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_rows_equal

SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize(
    ("spread", "most_visited"), [(0.2, 0.3), (100, 0.9)], ids=["clustered", "shapeless"]
)
def test_calibrated_recall_generalises_to_unseen_queries(spark, spread, most_visited):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 16))[
        rng.integers(40, size=6000)
    ] + spread * rng.normal(size=(6000, 16))
    points = (points * rng.uniform(0.5, 2, (6000, 1))).astype(np.float32).astype(float)
    vectors_df = table(spark, SCHEMA, enumerate(points.tolist()))
    index = TreeIndex(vectors_df, TreeSearch(sample_rows=3000, calibration_queries=100))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    leaves_to_visit = index.calibrate(queries_df)
    assert leaves_to_visit <= most_visited * index.leaves

    actual = defaultdict(list)
    for row in sorted(index.search(queries_df, leaves_to_visit).collect()):
        assert row.score == pytest.approx(
            points[row.query_id] @ points[row.vec_id], rel=1e-12
        )
        actual[row.query_id].append(row.vec_id)
    expected = {
        query: [n for n in np.argsort(-points @ points[query])[:21] if n != query][:20]
        for query in actual
    }
    assert len(actual) == 300 and {len(ids) for ids in actual.values()} == {20}
    assert (
        np.mean(
            [len({*expected[query]} & {*ids}) / 20 for query, ids in actual.items()]
        )
        >= 0.93
    )


def test_traversal_visits_every_leaf_once():
    points = np.random.default_rng(1).normal(size=(2000, 8))
    tree = KMeansTree.fit(points, branching=4, leaf_size=10)
    assert sorted(tree.best_bins(points[0])) == [
        node for node, children in enumerate(tree.children) if not children
    ]


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    vectors_df = table(spark, SCHEMA, [(n, [0.5, 0.25]) for n in range(1500)])
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (1, 700)"), TreeSearch(k=3)
    )
    expected = {1: (0, 2, 3), 700: (0, 1, 2)}
    assert_rows_equal(
        neighbours_df,
        [
            (q, rank, n, 0.3125)
            for q, ids in expected.items()
            for rank, n in enumerate(ids, 1)
        ],
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 1.0]),
        (1, [-2.0, 1.0]),
        (2, [3.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, SCHEMA, [*rows, *enumerate(invalid_embeddings, 10)])
    )
    assert_rows_equal(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id NOT IN (1, 2)")),
        [(0, 1, 2, 3.0), (0, 2, 1, -2.0)],
    )


def test_double_precision_vectors_are_not_rounded(spark):
    vectors_df = table(
        spark,
        "vec_id long, embedding array<double>",
        [(0, [1.0]), (1, [0.1]), (2, [0.1 + 1e-12])],
    )
    assert [
        row.vec_id
        for row in sorted(
            nearest_neighbours(vectors_df, vectors_df.filter("vec_id = 0")).collect()
        )
    ] == [2, 1]


def test_empty_input_returns_no_neighbours(spark):
    assert_rows_equal(
        nearest_neighbours(table(spark, SCHEMA, []), table(spark, SCHEMA, [])), []
    )
