"""Approximate reports, tested against error bounds instead of exact results."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.visitor_sketches import VisitorSketches
from footfall.plans.data_set import DataSet
from footfall.reports import estimates
from footfall.storage.scratch import create_scratch_dir


def approx_unique_visitors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily, weekly and overall unique visitors from compact, persisted daily sketches."""
    sketches = VisitorSketches(spark, create_scratch_dir(spark))
    sketches.summarize(DataSet(spark, sf_dir).requests())
    return sketches.unique_visitors()


def approx_heavy_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy-hitter URLs (about 0.5% of traffic or more) without counting every distinct URL."""
    return estimates.heavy_urls(DataSet(spark, sf_dir).lines())


def approx_latency_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate median and tail latency per hour."""
    return estimates.latency_quantiles(DataSet(spark, sf_dir).requests())


def approx_board_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the size of the visitor union and intersection for each pair of boards."""
    dataset = DataSet(spark, sf_dir)
    return estimates.board_overlap(dataset.lines(), dataset.board_index())
