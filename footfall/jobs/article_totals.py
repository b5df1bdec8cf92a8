"""Cumulative view counts per article, updated incrementally from new log files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.fields import extract_article_url
from footfall.operators.lines import compute_and_drop_nulls
from footfall.sources.files import LogFiles
from footfall.storage.tables import ParquetTable, hash_bucket


class ArticleTotals:
    """A table of totals per article URL, with a manifest of loaded files.

    Each load first writes its files to the manifest under the next load number, then merges its counts
    using that number as the change number. Files count as loaded only once their load has been merged,
    so a load that is interrupted at any point is safe to retry.
    """

    def __init__(
        self, spark: SparkSession, folder: str, site: str, num_buckets: int = 8
    ):
        self._site = site
        self._buckets = num_buckets
        self._totals = ParquetTable(
            spark,
            f"{folder}/article_totals",
            "url string, num bigint, files bigint, first_file string, last_file string, bucket int",
            ["bucket"],
        )
        self._files = ParquetTable(
            spark,
            f"{folder}/loaded_files",
            "file_name string, load_no bigint",
            ["load_no"],
        )

    def load(self, lines_df: DataFrame) -> list[str]:
        """Load complete files from ``(file_name, line)`` rows and return the new file names.

        The file name filter is pushed down to the scan, so lines from previously loaded files are not read.
        """
        input_files_df = lines_df.select(
            "file_name", F.col("file_name").alias("path")
        ).distinct()
        return self._load(
            input_files_df,
            lambda names: lines_df.filter(F.col("file_name").isin(names)),
        )

    def load_files(self, files: LogFiles) -> list[str]:
        """Load any new ``files`` and return their names. Previously loaded files are not opened."""
        return self._load(files.listing(), lambda paths: files.only(paths).lines())

    def read(self) -> DataFrame:
        """Return the view count, source file count, and first and last source file for each URL."""
        return self._totals.read().drop("bucket")

    def _load(
        self, input_files_df: DataFrame, read_lines: Callable[[list[str]], DataFrame]
    ) -> list[str]:
        """Load new files. Only the list of new files is collected to the driver, not the full manifest."""
        last_load_no = self._totals.last_change()
        loaded_files_df = self._files.read().filter(F.col("load_no") <= last_load_no)
        new_files = dict(
            input_files_df.join(loaded_files_df, "file_name", "left_anti").collect()
        )
        if new_files:
            load_no_df = input_files_df.sparkSession.range(
                last_load_no + 1, last_load_no + 2, numPartitions=1
            )
            self._files.replace(
                load_no_df.toDF("load_no").withColumn(
                    "file_name", F.explode(F.lit(list(new_files)))
                )
            )
            self._totals.fold(
                last_load_no + 1,
                self._count(read_lines(list(new_files.values()))),
                _aggregate_totals,
            )
        return sorted(new_files)

    def _count(self, lines_df: DataFrame) -> DataFrame:
        articles_df = compute_and_drop_nulls(
            lines_df, url=extract_article_url("line", self._site)
        )
        counts_by_file_df = (
            articles_df.groupBy("url", "file_name")
            .count()
            .selectExpr(
                "url",
                "count AS num",
                "1L AS files",
                "file_name AS first_file",
                "file_name AS last_file",
            )
        )
        return _aggregate_totals(
            counts_by_file_df.withColumn("bucket", hash_bucket("url", self._buckets))
        )


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("bucket", "url").agg(
        F.sum("num").alias("num"),
        F.sum("files").alias("files"),
        F.min("first_file").alias("first_file"),
        F.max("last_file").alias("last_file"),
    )
