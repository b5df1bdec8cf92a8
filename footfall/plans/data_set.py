"""Load the example forum's tables as inputs for reports and jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.concurrency import run_concurrently
from footfall.jobs.report_setup import ReportConfig
from footfall.operators.boards import BoardLookup, build_board_lookup
from footfall.operators.ranges import (
    RangeIndex,
    filter_valid_ranges,
    validate_range_lines,
)
from footfall.operators.requests import parse_requests
from footfall.reports.catalog import StorageLayout, resolve_reports
from footfall.sources.feeds import RECORDED_PREFIX, Subscription
from footfall.sources.files import write_log_files, write_numbered_lines
from footfall.sources.tables import read_table
from footfall.storage.scratch import create_scratch_dir
from footfall.storage.stores import FileStore

HOST = "forum.example.com"
SITE = f"http://{HOST}/"


class DataSet:
    """Reader for the tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._folder, name)

    def lines(self) -> DataFrame:
        """Return the raw lines of the archived access log."""
        return self.table("access_log")

    def requests(self) -> DataFrame:
        """Return the valid requests parsed from the archived access log."""
        return parse_requests(self.lines())

    def feed(self, topics: str | None = None, group: str | None = None) -> DataFrame:
        """Replay the recorded feed as a stream, using a fixed consumer ``group`` if one is given."""
        group_name = group or Subscription.group
        return Subscription(
            RECORDED_PREFIX + self._folder, topics, group_name, fixed_group=bool(group)
        ).read(self._spark)

    def ranges(self) -> DataFrame:
        """Return the valid IP ranges."""
        return filter_valid_ranges(validate_range_lines(self.table("ip_range_lines")))

    def range_index(self) -> RangeIndex:
        return RangeIndex(self.ranges())

    def board_index(self) -> BoardLookup:
        return build_board_lookup(self.table("board_lines"))

    def as_text_files(self, name: str) -> str:
        """Export a table of lines as its original text files and return the output directory."""
        output_dir = f"{create_scratch_dir(self._spark)}/{name}"
        write = write_log_files if name == "access_log" else write_numbered_lines
        write(self.table(name), output_dir)
        return output_dir

    def report_setup(
        self, report_names: Sequence[str], layout: StorageLayout
    ) -> ReportConfig:
        """Build a config for the named reports, with their required lookup files and an empty store."""
        required_tables = {
            report.side_table for report in resolve_reports(report_names)
        }
        ranges_dir, boards_dir = run_concurrently(
            self._spark,
            lambda: (
                self.as_text_files("ip_range_lines")
                if "ranges" in required_tables
                else None
            ),
            lambda: (
                self.as_text_files("board_lines")
                if "boards" in required_tables
                else None
            ),
        )
        return ReportConfig(
            SITE,
            report_names,
            FileStore(create_scratch_dir(self._spark)),
            ranges_dir,
            boards_dir,
            layout,
        )
