"""Tests for operators that split skewed groups across tasks, checked against brute-force results."""

import random
from collections import Counter
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from footfall.operators.lookup import LookupTable, with_group_aggregates
from footfall.operators.ordering import with_previous_row, with_exclusive_prefix_sum
from footfall.operators.pairs import generate_all_pairs, generate_group_pairs
from footfall.operators.percentiles import exact_percentiles
from footfall.operators.ranking import top_k
from footfall.reports.traffic import urls_by_ip
from tests.support import assert_rows_equal, create_dataframe, get_physical_plan

SCHEMA = "key string, place bigint, value bigint"


def make_skewed_rows():
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None] * 4 + ["a", "m", "z"]
    return [(rng.choice(keys), position, rng.randrange(9)) for position in range(600)]


def group_rows_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def test_exclusive_prefix_sum_spans_partitions(spark, many_tasks):
    rows = make_skewed_rows()
    expected = [
        (*row, sum(r[2] for r in group[:n]))
        for group in group_rows_by_key(rows)
        for n, row in enumerate(group)
    ]
    result_df = with_exclusive_prefix_sum(
        create_dataframe(spark, SCHEMA, rows),
        ["key"],
        ["place"],
        F.col("value"),
        "before",
    )
    assert_rows_equal(result_df, expected)


def test_previous_row_is_found_across_partitions(spark, many_tasks):
    rows = make_skewed_rows()
    expected = [
        (row[1], group[n - 1][1] if n else None)
        for group in group_rows_by_key(rows)
        for n, row in enumerate(group)
    ]
    lagged_df = with_previous_row(
        create_dataframe(spark, SCHEMA, rows), ["key"], ["place"], ["place"]
    )
    assert_rows_equal(lagged_df.select("place", "previous.place"), expected)


def test_long_url_list_is_split_into_chunks(spark, many_tasks):
    url_counts = [("hot", f"u{n:03}", 1 + n % 4) for n in range(90)] + [
        ("hot", None, 25),
        (None, "u", 7),
    ]
    url_lists = {
        "hot": [None] * 25
        + [url for _, url, count in url_counts[:90] for _ in range(count)],
        None: ["u"] * 7,
    }
    expected = [
        (ip, n // 7, urls[n : n + 7])
        for ip, urls in url_lists.items()
        for n in range(0, len(urls), 7)
    ]
    assert_rows_equal(
        urls_by_ip(
            create_dataframe(spark, "ip string, url string, num bigint", url_counts),
            size=7,
        ),
        expected,
    )


def test_exact_percentiles_use_nearest_rank(spark, many_tasks):
    rng = random.Random(4)
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    groups = {
        "wide": [rng.randrange(10 ** rng.randrange(1, 13)) for _ in range(700)],
        "tied": [3] * 19 + [4],
        "one": [0],
    }
    histogram = [
        (key, *pair)
        for key, values in groups.items()
        for pair in Counter([*values, None]).items()
    ]
    expected = [
        (
            key,
            *(
                sorted(values)[-(-len(values) * percentile // 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    histogram = create_dataframe(
        spark, "key string, value bigint, num bigint", histogram
    )
    assert_rows_equal(
        exact_percentiles(histogram, ["key"], "value", percentiles), expected
    )


def test_tiled_pair_generation_emits_each_pair_once(spark, many_tasks):
    members_df = create_dataframe(
        spark,
        "key string, member bigint",
        [("big", n) for n in range(40)] + [("lone", 40)],
    )
    assert_rows_equal(
        generate_group_pairs(members_df, "key", "member", 7),
        [("big", *p) for p in combinations(range(40), 2)],
    )
    assert_rows_equal(
        generate_all_pairs(members_df, "member", 41, 7),
        list(combinations(range(41), 2)),
    )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_df = top_k(
        create_dataframe(spark, SCHEMA, make_skewed_rows()),
        2,
        [F.desc("place")],
        ["key"],
    )
    expected = [
        (*group[-rank], rank)
        for group in group_rows_by_key(make_skewed_rows())
        for rank in (1, 2)
    ]
    assert_rows_equal(top_df, expected)
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_group_aggregates_use_skew_join_for_hot_key(spark, set_conf, many_tasks):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    skewed_df = spark.range(20_000, numPartitions=8).selectExpr(
        "IF(id % 50 = 0, id, 0) AS key", "id"
    )
    result_df = with_group_aggregates(skewed_df, "key", F.count("*").alias("size"))
    assert Counter(row.size for row in result_df.collect()) == {19_601: 19_601, 1: 399}
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize(("salted_bytes", "spread"), [(10**9, True), (1, False)])
def test_large_lookup_table_is_salted_within_size_limit(
    spark, set_conf, many_tasks, monkeypatch, salted_bytes, spread
):
    set_conf("spark.footfall.broadcastLimitBytes", "10")
    monkeypatch.setattr("footfall.operators.lookup.MAX_SALTED_BYTES", salted_bytes)
    lookup = LookupTable(spark.range(3).selectExpr("id AS known"))
    joined_df = lookup.join(
        spark.range(300).selectExpr("id", "id div 300 AS key"), F.expr("key = known")
    )
    rows = joined_df.select("id", F.spark_partition_id()).collect()
    assert sorted(row_id for row_id, _ in rows) == list(range(300))
    assert (len({partition_id for _, partition_id in rows}) > 1) == spread
