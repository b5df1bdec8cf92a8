"""Load raw log files into a typed request table."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.concurrency import run_concurrently
from footfall.operators.lookup import LookupTable
from footfall.operators.ordering import with_exclusive_prefix_sum
from footfall.operators.requests import (
    REQUEST_FIELDS_SCHEMA,
    rejection_reason,
    with_derived_columns,
    with_request_columns,
)
from footfall.sources.files import LogFiles
from footfall.storage.tables import ParquetTable

# The low bits of line_id hold the line number within the file; the high bits hold the file number.
_LINE_BITS = 36


class RequestTable:
    """Parsed requests partitioned by event date, with a quarantine table for all other lines.

    Each log file is assigned a number on first load and gets its own subpartition within each day.
    Reloading a file replaces all its rows in both tables. Late-arriving lines are written to their day's
    partition without affecting rows from other files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.requests = ParquetTable(
            spark,
            f"{folder}/requests",
            f"line_id bigint, requested_at timestamp, day date, {REQUEST_FIELDS_SCHEMA}, "
            "file_name string, file_no bigint",
            ["day", "file_no"],
            depth=2,
        )
        self.quarantine = ParquetTable(
            spark,
            f"{folder}/quarantine",
            "line_id bigint, file_name string, reason string, line string, file_no bigint",
            ["file_no"],
        )
        self._files = ParquetTable(
            spark,
            f"{folder}/request_files",
            "name string, file_no bigint, first_no bigint",
            ["first_no"],
        )

    def load_files(self, files: LogFiles) -> None:
        """Load text files. ``line_id`` is derived from the file and line numbers, so it is unique across loads."""
        lines_df, reloaded_ids = self._with_file_numbers(
            files.numbered_lines(), files.listing()
        )
        self._store(
            lines_df.withColumn(
                "line_id", F.shiftleft("file_no", _LINE_BITS) + F.col("line_no")
            ),
            reloaded_ids,
        )

    def load(self, lines_df: DataFrame) -> None:
        """Load complete files from ``(line_id, file_name, line)`` rows, keeping their existing line IDs."""
        self._store(*self._with_file_numbers(lines_df, lines_df))

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read requests for ``days`` (default: all), for reports that do not need the raw ``line``.

        This avoids reparsing the logs and allows partition and column pruning.
        """
        return with_derived_columns(self.requests.read(days))

    def _with_file_numbers(
        self, lines_df: DataFrame, input_files_df: DataFrame
    ) -> tuple[DataFrame, list[int]]:
        """Return ``lines_df`` with a ``file_no`` column, and the ``file_no`` of each file being reloaded."""
        names_df = input_files_df.selectExpr("file_name AS name").distinct()
        manifest_df = self._files.read()
        next_id = manifest_df.selectExpr("coalesce(max(file_no) + 1, 0)").first()[0]
        file_lookup = with_exclusive_prefix_sum(
            names_df.join(manifest_df, "name", "left"),
            [],
            ["name"],
            F.isnull("file_no").cast("int"),
            "new_before",
        )
        file_lookup = LookupTable(
            file_lookup.selectExpr(
                "name", f"coalesce(file_no, {next_id} + new_before) AS file_no"
            )
        )
        is_new = F.col("file_no") >= next_id
        self._files.replace(
            file_lookup.rows.filter(is_new).withColumn("first_no", F.lit(next_id))
        )
        reloaded_ids = [
            row.file_no for row in file_lookup.rows.filter(~is_new).collect()
        ]
        return file_lookup.join(lines_df, F.expr("file_name = name")), reloaded_ids

    def _store(self, lines_df: DataFrame, reloaded_ids: list[int]) -> None:
        """Write both tables. Scanning the input once per table is cheaper than shuffling or caching it."""
        parsed_df = with_request_columns(lines_df)
        rejected_df = parsed_df.filter("NOT is_request").withColumn(
            "reason", rejection_reason()
        )
        reloaded_keys = set(map(str, reloaded_ids))
        days = self.requests.partitions() if reloaded_ids else []
        stale_partitions = [
            f"{day}/{file_no}"
            for day in days
            for file_no in reloaded_keys.intersection(self.requests.partitions(day))
        ]
        run_concurrently(
            lines_df.sparkSession,
            lambda: self.requests.replace(
                parsed_df.filter("is_request"), covering=stale_partitions
            ),
            lambda: self.quarantine.replace(rejected_df, covering=reloaded_keys),
        )
