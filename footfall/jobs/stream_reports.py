"""Streaming job that computes and stores interval reports from a log stream plus IP range and board files."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.report_setup import ReportConfig
from footfall.streaming.interval_reports import INTERVAL_SECONDS, IntervalReports


def run_stream_reports(
    spark: SparkSession,
    stream_df: DataFrame,
    config: ReportConfig,
    folder: str,
    interval_seconds: int = INTERVAL_SECONDS,
    once: bool = False,
) -> None:
    """Store the configured reports for each interval of ``stream_df``, resuming from the checkpoint in ``folder``.

    Lookup tables are loaded once, before the first micro-batch. The job runs until it is stopped
    or, if ``once`` is set, until it has processed all available data.
    """
    context = config.load_context(spark)
    job = IntervalReports(
        spark,
        folder,
        config.names,
        context,
        config.store,
        config.layout,
        interval_seconds,
        config.writer,
    )
    job.start(stream_df, None if once else interval_seconds).awaitTermination()
