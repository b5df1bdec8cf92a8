"""Tests that joins prefiltered by an ID bitmap match regular joins."""

import pytest

from footfall.llm.frames import join_sparse, prefilter_by_ids
from tests.llm.support import table
from tests.support import assert_rows_equal, collect_rows

IDS = [None, 0, 1, 1, 63, 64, -1, 2**27, 2**27 + 1, 2**33, 2**63 - 1, -(2**63)]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_sparse_join_matches_regular_join(spark, join_mode, how):
    left_df = table(
        spark,
        "id long, part int, text string",
        [(key, n % 2, f"row {n}") for n, key in enumerate(IDS)],
    )
    right_df = table(
        spark,
        "id long, part int, note string",
        [(key, 1, "note") for key in [None, 1, 5, *IDS[1::2]]],
    )
    assert_rows_equal(
        join_sparse(left_df, right_df, ["id", "part"], how),
        collect_rows(left_df.join(right_df, ["id", "part"], how)),
    )


def test_sparse_join_handles_string_ids_and_empty_right_side(spark, join_mode):
    df = table(spark, "id string", [("a",), ("7",), ("007",), ("",), (None,)])
    assert_rows_equal(
        join_sparse(df, df.filter("id IN ('a', '7')"), ["id"], "left_anti"),
        [("007",), ("",), (None,)],
    )
    assert_rows_equal(
        join_sparse(df, table(spark, "id string", []), ["id"], "left_anti"),
        collect_rows(df),
    )


@pytest.mark.parametrize(("stride", "most_others"), [(1, 0), (2**33, 50)])
def test_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, stride, most_others
):
    df = spark.range(50_000).selectExpr(f"id * {stride} AS id", "id % 10 = 3 AS wanted")
    passed_counts = dict(
        prefilter_by_ids(df, df.filter("wanted"), "id")
        .groupBy("wanted")
        .count()
        .collect()
    )
    assert passed_counts[True] == 5000 and passed_counts.get(False, 0) <= most_others
