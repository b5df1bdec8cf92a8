"""Mergeable daily sketches for estimating unique visitors over longer periods without rescanning the logs."""

from pyspark.sql import DataFrame, SparkSession

from footfall.reports.estimates import daily_visitor_sketches, unique_visitors
from footfall.storage.tables import ParquetTable


class VisitorSketches:
    """A table with one bounded-size visitor sketch per day."""

    def __init__(self, spark: SparkSession, folder: str):
        self._days = ParquetTable(
            spark,
            f"{folder}/visitor_sketches",
            "day date, num bigint, sketch binary",
            ["day"],
        )

    def summarize(self, requests_df: DataFrame) -> None:
        """Overwrite the sketch for each day in ``requests_df``, which must contain all requests for those days."""
        self._days.replace(daily_visitor_sketches(requests_df))

    def unique_visitors(self) -> DataFrame:
        """Return request counts and estimated unique visitors per day, per week and overall."""
        return unique_visitors(self._days.read())
