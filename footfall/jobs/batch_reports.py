"""Batch job that computes and stores reports from log, IP range and board files."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.concurrency import run_concurrently
from footfall.jobs.report_setup import ReportConfig
from footfall.reports.catalog import (
    REPORTS,
    StorageLayout,
    ReportContext,
    resolve_reports,
    compute_reports,
    validate_archive_reports,
    count_by_grouping_sets,
)
from footfall.sources.files import read_log_files
from footfall.storage.scratch import checkpoint
from footfall.storage.stores import BATCH_WRITER, Store


def store_reports(
    lines_df: DataFrame,
    report_names: Sequence[str],
    context: ReportContext,
    store: Store,
    layout: StorageLayout = StorageLayout.STRINGS,
) -> None:
    """Compute the named reports in one scan of ``lines_df`` and append each to its own collection."""
    _append_reports(
        lines_df.sparkSession,
        compute_reports(lines_df, report_names, context),
        store,
        layout,
    )


def run_batch_reports(
    spark: SparkSession, log_paths: Sequence[str], config: ReportConfig
) -> None:
    """Run the configured reports on the text files under ``log_paths`` and store the results.

    The logs are aggregated while the lookup tables load, since lookups apply only to the aggregated counts.
    """
    selected_reports = validate_archive_reports(resolve_reports(config.names))
    aggregated_df = count_by_grouping_sets(
        read_log_files(spark, *log_paths), selected_reports, config.site
    )
    should_checkpoint = len(selected_reports) > 1 or selected_reports[0].side_table
    counts_df, context = run_concurrently(
        spark,
        lambda: checkpoint(aggregated_df) if should_checkpoint else aggregated_df,
        lambda: config.load_context(spark),
    )
    reports = {
        report.name: report.finish(counts_df, context)
        for report in resolve_reports(config.names, context)
    }
    _append_reports(
        spark,
        reports,
        config.store.as_writer(config.writer or BATCH_WRITER),
        config.layout,
    )


def _append_reports(
    spark: SparkSession,
    reports: Mapping[str, DataFrame],
    store: Store,
    layout: StorageLayout,
) -> None:
    def append_report(name: str, df: DataFrame) -> None:
        store.append(
            REPORTS[name].collection, df.select(REPORTS[name].stored_columns(layout))
        )

    run_concurrently(
        spark, *(partial(append_report, *report) for report in reports.items())
    )
