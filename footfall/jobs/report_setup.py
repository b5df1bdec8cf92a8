"""Configuration shared by the batch and streaming report jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from footfall.concurrency import run_concurrently
from footfall.jobs.side_tables import load_boards, load_ranges
from footfall.reports.catalog import StorageLayout, ReportContext
from footfall.reports.traffic import TOP_ADDRESSES, TOP_ARTICLES
from footfall.storage.stores import Store


@dataclass(frozen=True)
class ReportConfig:
    """Report job settings: the ``site``, report ``names``, lookup file paths and output store.

    ``writer`` identifies this job when multiple jobs share the store.
    """

    site: str
    names: Sequence[str]
    store: Store
    ranges_path: str | None = None
    boards_path: str | None = None
    layout: StorageLayout = StorageLayout.STRINGS
    top_articles: int = TOP_ARTICLES
    top_addresses: int = TOP_ADDRESSES
    writer: str | None = None

    def load_context(self, spark: SparkSession) -> ReportContext:
        """Load and validate the configured lookup files. Rejected range lines are quarantined in the store."""
        range_index, board_lookup = run_concurrently(
            spark,
            lambda: (
                load_ranges(spark, self.ranges_path, self.store)
                if self.ranges_path
                else None
            ),
            lambda: load_boards(spark, self.boards_path) if self.boards_path else None,
        )
        return ReportContext(
            self.site, range_index, board_lookup, self.top_articles, self.top_addresses
        )
