"""Machine learning scores, segments, recommendations and forecasts, evaluated on held-out data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.learning import abuse, forecast, recommendations, segments
from footfall.plans.data_set import DataSet


def abusive_ip_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each client's abuse probability with a classifier trained on moderator verdicts.

    IPs ending in 0, 1 or 2 are held out from training so their labels can be used for evaluation.
    """
    dataset = DataSet(spark, sf_dir)
    return abuse.compute_abuse_scores(
        dataset.requests(),
        dataset.table("ip_verdicts"),
        F.col("client").rlike(r"[012]\z"),
    )


def ip_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an anomaly score per client, to detect attacks that moderators have not seen yet."""
    return abuse.compute_anomaly_scores(DataSet(spark, sf_dir).requests())


def visitor_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster visitors into five segments by their distribution of views across page types."""
    return segments.segment_visitors(DataSet(spark, sf_dir).requests())


def thread_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten threads per regular reader, holding out each reader's latest thread from training."""
    return recommendations.recommend_threads(
        DataSet(spark, sf_dir).requests(), hold_out_latest=True
    )


def hourly_visitor_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the last week's actual hourly visitors with a forecast based on the preceding weeks."""
    return forecast.backtest_last_week(DataSet(spark, sf_dir).requests())
