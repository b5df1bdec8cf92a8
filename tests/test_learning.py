"""Tests for the machine learning models, evaluated on held-out data."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.learning import scoring
from footfall.learning.abuse import compute_abuse_scores, compute_anomaly_scores
from footfall.learning.forecast import backtest_last_week
from footfall.learning.recommendations import recommend_threads
from footfall.learning.segments import segment_visitors
from footfall.plans import learning as queries
from footfall.plans import sql
from footfall.plans.data_set import DataSet
from tests.support import (
    assert_rows_equal,
    at,
    run_duckdb_query,
    create_dataframe,
    make_request_line,
    requests,
    collect_rows,
    thread,
)

LATEST_LABELS_SQL = "SELECT ip, arg_max(abusive, (reviewed_at, verdict_id)) FROM ip_verdicts GROUP BY ip"


def compute_pairwise_auc(labeled_scores):
    """Return ROC AUC: the fraction of (abusive, benign) pairs ranked correctly, counting ties as half."""
    abusive, benign = (
        [score for label, score in labeled_scores if label is target]
        for target in (True, False)
    )
    return (np.sign(np.subtract.outer(abusive, benign)).mean() + 1) / 2


def test_abuse_classifier_meets_auc_threshold_on_held_out_clients(spark, medium_data):
    predictions = collect_rows(queries.abusive_ip_classifier(spark, medium_data))
    labels = dict(run_duckdb_query(medium_data, LATEST_LABELS_SQL)[1])
    _, clients = run_duckdb_query(
        medium_data, f"SELECT DISTINCT client FROM {sql.CLIENT_REQUESTS}"
    )
    assert_rows_equal(
        [row[:3] for row in predictions],
        [(c, labels.get(c), c[-1] in "012") for (c,) in clients],
    )
    assert all(0 <= score <= 1 for *_, score in predictions)
    assert (
        compute_pairwise_auc(
            [(label, score) for _, label, held_out, score in predictions if held_out]
        )
        >= 0.9
    )


def test_held_out_labels_do_not_leak_into_scores(spark, awkward_data):
    dataset = DataSet(spark, awkward_data)
    verdicts_df = dataset.table("ip_verdicts")
    flipped_df = verdicts_df.withColumn(
        "abusive", F.col("abusive") != (F.col("ip") == "10.0.0.1")
    )
    original_rows, flipped_rows = (
        collect_rows(
            compute_abuse_scores(
                dataset.requests(), labels_df, F.col("client") == "10.0.0.1"
            )
        )
        for labels_df in (verdicts_df, flipped_df)
    )
    labels = {client: label for client, label, *_ in original_rows if label is not None}
    assert labels == {"10.0.0.1": True, "10.0.0.4": True, "10.0.0.5": False}
    assert_rows_equal(
        [(row[0], row[3]) for row in original_rows],
        [(row[0], row[3]) for row in flipped_rows],
    )


def test_single_class_labels_produce_constant_score(spark, awkward_data):
    dataset = DataSet(spark, awkward_data)
    scores_df = compute_abuse_scores(
        dataset.requests(), dataset.table("ip_verdicts").filter("abusive"), F.lit(False)
    )
    assert collect_rows(scores_df.select("score").distinct()) == [(0.75,)]


def test_anomaly_scores_detect_abuse_without_labels(spark, medium_data):
    labels = dict(run_duckdb_query(medium_data, LATEST_LABELS_SQL)[1])
    predictions = queries.ip_anomaly_scores(spark, medium_data).collect()
    assert (
        compute_pairwise_auc(
            [(labels.get(row.client), row.score) for row in predictions]
        )
        >= 0.8
    )


def test_anomaly_scores_identify_outlier_and_top_feature(spark):
    lines = [make_request_line(n, f"10.0.0.{n}") for n in range(30)] + [
        make_request_line(0, "10.0.1.1", method="POST")
    ]
    outlier = (
        compute_anomaly_scores(requests(spark, lines)).orderBy(F.desc("score")).first()
    )
    assert (outlier.client, outlier.trait) == ("10.0.1.1", "post_share")


@pytest.mark.parametrize("data", ["medium_data", "large_data"])
def test_segments_converge_with_low_within_cluster_variance(request, spark, data):
    data_dir = request.getfixturevalue(data)
    rows = collect_rows(queries.visitor_segments(spark, data_dir))
    features_sql = f"""SELECT client, avg((thread_id NOT NULL)::INT), avg((path = '/forum.php')::INT),
                        avg((path = '/search.php')::INT), avg((path = '/home.php')::INT)
                 FROM {sql.CLIENT_REQUESTS} WHERE is_page GROUP BY client"""
    assert_rows_equal(
        [row[:5] for row in rows], run_duckdb_query(data_dir, features_sql)[1]
    )

    points = np.array([row[1:5] for row in rows])
    segments = np.array([row[5] for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.99
    assert ((points - centroids[segments]) ** 2).sum() <= 0.25 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    lines = [
        make_request_line(0, f"10.0.0.{n}", ["/", "/home.php", "/a.png"][n % 3])
        for n in range(9)
    ]
    segment_counts = collect_rows(
        segment_visitors(requests(spark, lines))
        .groupBy("home_share", "segment")
        .count()
    )
    assert sorted(segment_counts) in (
        [(0.0, 0, 3), (1.0, 1, 3)],
        [(0.0, 1, 3), (1.0, 0, 3)],
    )


def test_recommendations_outperform_popularity_baseline(spark, large_data):
    history_sql = f"""SELECT client, list(thread_id ORDER BY opened, thread_id)
                    FROM (SELECT client, thread_id, min(second) AS opened
                          FROM {sql.THREAD_READS} GROUP BY ALL)
                    GROUP BY client"""
    seen_threads = dict(run_duckdb_query(large_data, history_sql)[1])
    held_out = {
        client: threads.pop()
        for client, threads in seen_threads.items()
        if len(threads) >= 3
    }
    reader_counts = Counter(
        thread_id for threads in seen_threads.values() for thread_id in threads
    )
    popularity_ranking = sorted(
        reader_counts, key=lambda thread_id: (-reader_counts[thread_id], thread_id)
    )

    recommendations = defaultdict(dict)
    for client, rank, thread_id in collect_rows(
        queries.thread_recommendations(spark, large_data)
    ):
        recommendations[client][thread_id] = rank
    assert recommendations.keys() == held_out.keys()
    for client, ranks in recommendations.items():
        assert sorted(ranks.values()) == list(range(1, 11))
        assert all(
            thread_id in reader_counts and thread_id not in seen_threads[client]
            for thread_id in ranks
        )

    def recommend_popular(client):
        return [
            t
            for t in popularity_ranking[: len(seen_threads[client]) + 10]
            if t not in seen_threads[client]
        ][:10]

    hits = sum(latest in recommendations[client] for client, latest in held_out.items())
    assert hits > 2 * sum(
        latest in recommend_popular(client) for client, latest in held_out.items()
    )


@pytest.mark.parametrize(
    ("hold_out", "expected"),
    [(False, {"a": {5, 9}, "b": {1, 2, 3}}), (True, {"a": {4, 5}, "b": {1, 2, 3}})],
)
def test_recommends_all_unseen_threads_when_fewer_than_k(spark, hold_out, expected):
    history = {"a": [1, 2, 3, 4, 1], "b": [4, 5, 9], "c": [1, 5]}
    lines = [
        make_request_line(n, client, thread(t))
        for client in history
        for n, t in enumerate(history[client])
    ]
    recommendations = defaultdict(set)
    for row in recommend_threads(
        requests(spark, lines), hold_out_latest=hold_out
    ).collect():
        recommendations[row.client].add(row.thread_id)
    assert recommendations == expected


def test_recommendations_capture_long_range_cooccurrence(spark):
    # Readers in each group share their first and last threads, with eight threads unique to each reader in between.
    unique_ids = iter(range(1000, 9000))
    history = {
        f"reader_{group}_{n}": [group, *islice(unique_ids, 8), 200 + group]
        for group in range(3)
        for n in range(30)
    }
    history |= {
        f"newcomer_{group}": [group, *islice(unique_ids, 2)] for group in range(3)
    }
    lines = [
        make_request_line(n, client, thread(t))
        for client in history
        for n, t in enumerate(history[client])
    ]
    recommendations_df = recommend_threads(requests(spark, lines), k=1).filter(
        "client LIKE 'newcomer%'"
    )
    assert_rows_equal(
        recommendations_df,
        [(f"newcomer_{group}", 1, 200 + group) for group in range(3)],
    )


def test_top_k_unseen_items_matches_brute_force_and_prunes_low_norm_items(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    item_factors = (
        (rng.normal(size=(100, 4)) / np.arange(1, 101)[:, None] ** 2)
        .astype(np.float32)
        .repeat(2, axis=0)[::-1]
    )
    user_factors = np.vstack([np.zeros(4), rng.normal(size=(39, 4))]).astype(np.float32)
    seen_pairs = {(1, item) for item in range(2, 200)} | {
        (user, 199 - user % 7) for user in range(40)
    }
    original_score_fn = scoring._scored
    pair_counts = []

    def score_and_count_pairs(users_df, user_count, band_df, item_count, *args):
        pair_counts.append(user_count * item_count)
        return original_score_fn(users_df, user_count, band_df, item_count, *args)

    for name, value in {
        "_scored": score_and_count_pairs,
        "_FIRST_BAND": 32,
        "_TILE_USERS": 16,
        "_TILE_ITEMS": 40,
    }.items():
        monkeypatch.setattr(scoring, name, value)
    result_df = scoring.top_k_unseen_items(
        spark.createDataFrame(
            list(enumerate(user_factors.tolist())), "user int, features array<float>"
        ),
        spark.createDataFrame(
            list(enumerate(item_factors.tolist())), "item int, features array<float>"
        ),
        create_dataframe(spark, "user int, item int", sorted(seen_pairs)),
        k=3,
    )
    rankings = np.argsort(
        -(user_factors.astype(float) @ item_factors.T.astype(float)).astype(np.float32),
        kind="stable",
    ).tolist()
    top_unseen = [
        [item for item in ranking if (user, item) not in seen_pairs][:3]
        for user, ranking in enumerate(rankings)
    ]
    assert_rows_equal(
        result_df,
        [
            (user, item, rank)
            for user, items in enumerate(top_unseen)
            for rank, item in enumerate(items, 1)
        ],
    )
    assert sum(pair_counts) < len(user_factors) * len(item_factors) / 3


def test_forecast_trains_on_full_history(spark):
    hours = [-(10**6), 5, 120 * 168]
    forecast_rows = collect_rows(
        backtest_last_week(
            requests(spark, [make_request_line(hour * 3600) for hour in hours])
        )
    )
    peak_row = max(forecast_rows, key=lambda row: row[2])
    assert peak_row[0] == at((119 * 168 + 5) * 3600) and peak_row[2] > 0


def test_forecast_outperforms_mean_baseline(spark, large_data):
    hourly_sql = f"SELECT date_trunc('hour', requested_at), count(DISTINCT client) FROM {sql.REQUESTS} GROUP BY 1"
    series = sorted(run_duckdb_query(large_data, hourly_sql)[1])
    forecast_rows = collect_rows(queries.hourly_visitor_forecast(spark, large_data))
    assert_rows_equal([row[:2] for row in forecast_rows], series[-168:])
    mean = np.mean([visitors for _, visitors in series[:-168]])
    error = sum(abs(visitors - forecast) for _, visitors, forecast in forecast_rows)
    assert error <= 0.45 * sum(abs(visitors - mean) for _, visitors, _ in forecast_rows)


def test_forecast_zero_fills_missing_hours_and_has_no_lookahead(spark):
    def backtest(hours):
        lines = [
            make_request_line(hour * 3600, f"10.0.0.{n}")
            for n, hour in enumerate(hours)
        ]
        return sorted(collect_rows(backtest_last_week(requests(spark, lines))))

    assert backtest([0, 167]) == []
    low_traffic = backtest([0, 168])
    high_traffic = backtest([0, 1, 1, 1, 50, 168])
    assert [row[:2] for row in low_traffic] == [
        (at(hour * 3600), int(hour == 168)) for hour in range(1, 169)
    ]
    assert [row[2] for row in low_traffic] == [row[2] for row in high_traffic]
