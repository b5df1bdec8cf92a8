"""Streaming ingestion of the log feed into tables, and delivery health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.concurrency import run_concurrently
from footfall.functions.clock import MINUTE, period_start
from footfall.operators.requests import (
    REQUEST_FIELDS_SCHEMA,
    rejection_reason,
    with_request_columns,
)
from footfall.sources.feeds import MESSAGE_ID_COLUMNS, MESSAGE_ID_SCHEMA
from footfall.storage.tables import ParquetTable
from footfall.streaming.job import FeedJob, checkpointed_writer


def ingest_raw_lines(
    feed: DataFrame, folder: str, every_seconds: int | None = None
) -> StreamingQuery:
    """Write the feed's non-null lines to Parquet unchanged. Restarts do not duplicate rows.

    Without ``every_seconds``, the query stops after processing all available data.
    """
    lines = feed.filter("line IS NOT NULL").select(*MESSAGE_ID_COLUMNS, "line")
    return checkpointed_writer(lines, folder, every_seconds).start(
        f"{folder}/lines", "parquet"
    )


def read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines committed by :func:`ingest_raw_lines`."""
    return spark.read.schema(f"{MESSAGE_ID_SCHEMA}, line string").parquet(
        f"{folder}/lines"
    )


class RequestIngest(FeedJob):
    """Writes each message exactly once, as a typed request partitioned by day or to the quarantine table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._requests = ParquetTable(
            spark,
            f"{folder}/requests",
            f"{MESSAGE_ID_SCHEMA}, requested_at timestamp, {REQUEST_FIELDS_SCHEMA}, "
            "day date, epoch bigint",
            ["day", "epoch"],
        )
        self._quarantine = ParquetTable(
            spark,
            f"{folder}/quarantine",
            f"{MESSAGE_ID_SCHEMA}, arrived_at timestamp, reason string, line string, epoch bigint",
            ["epoch"],
        )

    def process(self, batch_df: DataFrame, epoch: int) -> None:
        line = F.expr(
            r"IF(endswith(line, '\r'), left(line, length(line) - 1), line) AS line"
        )
        messages = self.first_deliveries(batch_df, epoch, line)
        parsed = with_request_columns(messages).withColumn("epoch", F.lit(epoch))
        rejected = parsed.filter("NOT is_request").withColumn(
            "reason", rejection_reason()
        )
        run_concurrently(
            self.spark,
            lambda: self._requests.replace(parsed.filter("is_request")),
            lambda: self._quarantine.replace(rejected),
        )

    def result(self) -> DataFrame:
        """Return the stored requests with their message IDs."""
        return self._requests.read().drop("day", "epoch")

    def quarantined(self) -> DataFrame:
        """Return the quarantined messages, each with its rejection ``reason``."""
        return self._quarantine.read().drop("epoch")


class FeedHealth(FeedJob):
    """Tracks duplicate deliveries, skipped offsets, invalid messages and lag per broker partition and minute."""

    grain_seconds = MINUTE

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._health = self.timeline(
            "feed_health",
            "topic string, partition_no bigint, minute_start timestamp, messages bigint, "
            "repeats bigint, skipped_offsets bigint, non_requests bigint, max_lag_seconds bigint",
            "minute_start",
        )

    def process(self, batch_df: DataFrame, epoch: int) -> None:
        # Journal offsets as 64-bit masks, so a duplicate sets the same bit regardless of its micro-batch.
        group_keys = ["topic", "partition_no", "minute_start"]
        messages = with_request_columns(batch_df).withColumns(
            {
                "minute_start": period_start("arrived_at", MINUTE),
                "word": F.shiftright("msg_offset", 6),
                "bit": F.expr("shiftleft(1L, int(msg_offset & 63))"),
            }
        )
        word_stats = messages.groupBy(*group_keys, "word").agg(
            F.count("*").alias("deliveries"),
            F.bit_or("bit").alias("seen"),
            F.expr("bit_or(IF(is_request, 0, bit)) AS bad"),
            F.min("msg_offset").alias("low"),
            F.max("msg_offset").alias("high"),
            F.expr("max(unix_seconds(arrived_at) - second) AS delay"),
        )
        journal, time_ranges = self.record("offsets", word_stats, epoch, "minute_start")
        partitions = journal.stored_slots(time_ranges)
        word_stats = (
            journal.read(partitions)
            .groupBy(*group_keys, "word")
            .agg(
                F.sum("deliveries").alias("deliveries"),
                F.bit_count(F.bit_or("seen")).alias("seen"),
                F.bit_count(F.bit_or("bad")).alias("bad"),
                F.min("low").alias("low"),
                F.max("high").alias("high"),
                F.max("delay").alias("delay"),
            )
        )
        minute_stats = word_stats.groupBy(*group_keys).agg(
            F.expr("sum(seen) AS messages"),
            F.expr("sum(deliveries) - sum(seen) AS repeats"),
            F.expr("max(high) - min(low) + 1 - sum(seen) AS skipped_offsets"),
            F.expr("sum(bad) AS non_requests"),
            F.expr("max(delay) AS max_lag_seconds"),
        )
        self._health.put(minute_stats, partitions)

    def result(self) -> DataFrame:
        """Return the stored metrics, including the current minute."""
        return self._health.rows()
