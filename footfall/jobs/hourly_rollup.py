"""Roll up stored interval reports into a typed table of hourly totals."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.clock import HOUR, period_start
from footfall.operators.ranking import sum_counts_by
from footfall.reports.catalog import resolve_reports
from footfall.storage.stores import Store
from footfall.storage.tables import ParquetTable
from footfall.streaming.interval_reports import read_items


class HourlyRollup:
    """Total count, number of non-empty intervals and peak interval count per hour, collection and item."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._table = ParquetTable(
            spark,
            f"{folder}/hourly_totals",
            "hour_start timestamp, collection string, item string, num bigint, batches bigint, "
            "peak_num bigint, hour bigint",
            ["hour"],
        )

    def run(
        self, store: Store, report_names: Sequence[str], since: datetime | None = None
    ) -> None:
        """Roll up the named count reports, stored as strings, starting at the hour containing ``since``.

        Earlier hours are not read. Each processed hour overwrites its partition, so reruns are
        idempotent. Counts are summed across streaming jobs that share the store; batch runs are excluded.
        """
        reports = resolve_reports(report_names)
        if reports_without_counts := [
            report.name for report in reports if "num" not in report.strings
        ]:
            raise ValueError(
                f"no counts are stored for {', '.join(reports_without_counts)}"
            )
        from_hour = None if since is None else int(since.timestamp() // HOUR * HOUR)
        items_df = read_items(self._spark, store, reports, from_hour).filter(
            "batch_start IS NOT NULL"
        )
        counts_df = sum_counts_by(items_df, "batch_start", "collection", "item")
        hour_start = period_start("batch_start", HOUR).alias("hour_start")
        hourly_df = counts_df.groupBy(hour_start, "collection", "item").agg(
            F.sum("num").alias("num"),
            F.count("*").alias("batches"),
            F.max("num").alias("peak_num"),
        )
        self._table.replace(hourly_df.withColumn("hour", F.unix_seconds("hour_start")))

    def read(self) -> DataFrame:
        """Return the hourly totals."""
        return self._table.read().drop("hour")
