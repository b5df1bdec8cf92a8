"""Compute the standard reports over tumbling windows of a streaming feed."""

from collections.abc import Sequence
from functools import partial, reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from footfall.concurrency import run_concurrently
from footfall.functions.clock import period_start
from footfall.reports.catalog import (
    StorageLayout,
    Report,
    ReportContext,
    resolve_reports,
    count_by_grouping_sets,
)
from footfall.storage.stores import Store
from footfall.storage.timeline import TIME_PARTITION_COLUMNS
from footfall.streaming.job import FeedJob

INTERVAL_SECONDS = 10


class IntervalReports(FeedJob):
    """Computes reports per ``arrived_at`` interval and writes each report to its own collection.

    The feed only needs ``arrived_at`` and ``line``. Null lines are skipped, and redelivered rows
    are not deduplicated. Each micro-batch is scanned once for all reports. Its counts are
    journaled, so an interval that spans several micro-batches still produces a single correct
    set of rows.

    ``writer`` distinguishes this job's rows from other jobs' rows in the same collections. By
    default it is derived from ``folder``, which is unique per job.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        names: Sequence[str],
        context: ReportContext,
        store: Store,
        layout: StorageLayout = StorageLayout.STRINGS,
        interval_seconds: int = INTERVAL_SECONDS,
        writer: str | None = None,
    ):
        self.grain_seconds = interval_seconds
        writer = (
            writer or f"stream-{sha256(folder.rstrip('/').encode()).hexdigest()[:12]}"
        )
        super().__init__(
            spark,
            folder,
            interval_seconds=interval_seconds,
            layout=layout.value,
            reports=sorted(set(names)),
            site=context.site,
            writer=writer,
        )
        self._reports = resolve_reports(names, context)
        self._context = context
        self._store = store.as_writer(writer)
        self._layout = layout

    def process(self, batch_df: DataFrame, epoch: int) -> None:
        lines = batch_df.filter("line IS NOT NULL")
        lines = lines.withColumn(
            "batch_start", period_start("arrived_at", self.grain_seconds)
        )
        counts = count_by_grouping_sets(
            lines, self._reports, self._context.site, ["batch_start"]
        )
        journal, time_ranges = self.record("counts", counts, epoch, "batch_start")
        if time_ranges:
            publish = partial(self._publish, journal.read_around(time_ranges))
            run_concurrently(
                self.spark, *(partial(publish, report) for report in self._reports)
            )

    def result(self) -> DataFrame:
        """Return the union of all collections; see :func:`read_items`. The typed layout is not supported."""
        return read_items(self.spark, self._store, self._reports)

    def _publish(self, counts: DataFrame, report: Report) -> None:
        group_keys = [*TIME_PARTITION_COLUMNS, "batch_start"]
        report_df = report.finish(counts, self._context, group_keys)
        columns = [*group_keys, *report.stored_columns(self._layout)]
        self._store.put(
            report.collection, report_df, columns, ["batch_start", *report.identity]
        )


def read_intervals(
    spark: SparkSession,
    store: Store,
    report: Report,
    layout: StorageLayout,
    from_hour: int | None = None,
) -> DataFrame:
    """Read the stored rows of ``report``, with ``writer`` and ``batch_start`` (null for batch runs)."""
    schema = f"writer string, batch_start timestamp, {report.schema(layout)}"
    return store.read(spark, report.collection, schema, from_hour)


def read_items(
    spark: SparkSession,
    store: Store,
    reports: Sequence[Report],
    from_hour: int | None = None,
) -> DataFrame:
    """Read string-layout ``reports`` as ``(writer, batch_start, collection, item, num, rate)`` rows."""
    item_dfs = [
        report.as_items(
            read_intervals(spark, store, report, StorageLayout.STRINGS, from_hour),
            ["writer", "batch_start"],
        )
        for report in reports
    ]
    return reduce(DataFrame.union, item_dfs)
