"""Shared streaming job logic: query startup, checkpoint recovery and micro-batch journaling."""

import json
from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.functions.clock import HOUR, floor_to_multiple
from footfall.operators.lookup import LookupTable
from footfall.sources.feeds import MESSAGE_ID_COLUMNS
from footfall.storage.paths import SharedPath
from footfall.storage.scratch import checkpoint_with_metrics
from footfall.storage.timeline import TimePartitionedTable

TRIGGER_SECONDS = 10


def checkpointed_writer(
    feed: DataFrame, folder: str, every_seconds: int | None
) -> DataStreamWriter:
    """Build a writer that checkpoints under ``folder``, using the ``availableNow`` trigger if no interval is set."""
    writer = feed.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    if every_seconds is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{every_seconds} seconds")


class FeedJob(ABC):
    """Base class for streaming jobs that store their checkpoint, journals and tables under ``folder``.

    Time-based rows are stored in a :class:`TimePartitionedTable`. A micro-batch reads and rewrites
    only the time partitions it affects, regardless of how long the job has been running.

    ``settings`` are the job parameters that the stored state depends on. They must not change
    across restarts.
    """

    #: Time partition boundaries align to multiples of this, so no result group spans two partitions.
    grain_seconds = 10

    def __init__(self, spark: SparkSession, folder: str, **settings: Any):
        if self.grain_seconds <= 0 or HOUR % self.grain_seconds:
            raise ValueError(
                f"an interval must divide an hour, and {self.grain_seconds} seconds do not"
            )
        self.spark = spark
        self.folder = folder
        self._settings = {"job": type(self).__name__, **settings}

    @abstractmethod
    def process(self, batch_df: DataFrame, epoch: int) -> None:
        """Apply micro-batch ``epoch`` to the output. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output stored so far."""

    def start(
        self, feed: DataFrame, every_seconds: int | None = TRIGGER_SECONDS
    ) -> StreamingQuery:
        """Start consuming ``feed`` from the last checkpoint; see :func:`checkpointed_writer`."""
        self.keep_settings()
        return (
            checkpointed_writer(feed, self.folder, every_seconds)
            .foreachBatch(self.process)
            .start()
        )

    def catch_up(self, feed: DataFrame) -> None:
        """Process all data added to ``feed`` since the last run, then return."""
        self.start(feed, None).awaitTermination()

    def keep_settings(self) -> None:
        """Save the settings on the first start, and raise ``ValueError`` if they differ on a restart."""
        settings_path = SharedPath(self.spark, f"{self.folder}/settings.json")
        current_json = json.dumps(self._settings, sort_keys=True)
        saved_json = settings_path.read_text() if settings_path.exists() else ""
        if not saved_json:
            settings_path.write_text(current_json)
        elif saved_json != current_json:
            raise ValueError(
                f"{self.folder} was started with {saved_json}, not {current_json}"
            )

    def timeline(self, name: str, schema: str, time_col: str) -> TimePartitionedTable:
        """Return a table under this job's folder, partitioned by the timestamp column ``time_col``."""
        return TimePartitionedTable(
            self.spark, f"{self.folder}/{name}", schema, time_col
        )

    def with_spans(self, df: DataFrame, time_col: str) -> tuple[DataFrame, list[range]]:
        """Materialize ``df`` and return it with the ``time_col`` ranges it covers, aligned to ``grain_seconds``."""
        bucket_starts = F.collect_set(
            floor_to_multiple(F.unix_seconds(time_col), self.grain_seconds)
        )
        df, metrics = checkpoint_with_metrics(
            df,
            grains=F.array_join(F.sort_array(bucket_starts).cast("array<string>"), " "),
        )
        time_ranges: list[range] = []
        for bucket_start in map(int, metrics["grains"].split()):
            start = (
                time_ranges.pop().start
                if time_ranges and time_ranges[-1].stop == bucket_start
                else bucket_start
            )
            time_ranges.append(range(start, bucket_start + self.grain_seconds))
        return df, time_ranges

    def record(
        self, name: str, df: DataFrame, epoch: int, time_col: str
    ) -> tuple[TimePartitionedTable, list[range]]:
        """Write ``df`` to a journal and return the journal with the ``time_col`` ranges that ``df`` covers.

        A journal has one directory per time partition and micro-batch. A retry overwrites only its
        own directories, so aggregations over the journal count each row once.
        """
        df, time_ranges = self.with_spans(df, time_col)
        return self._journal(name, df, time_ranges, epoch, time_col), time_ranges

    def first_deliveries(
        self, df: DataFrame, epoch: int, *columns: Column | str
    ) -> DataFrame:
        """Deduplicate messages within and across micro-batches, returning their ID, ``arrived_at`` and ``columns``.

        Duplicates of a message share its ``arrived_at``, so only that time partition has to be
        scanned, however late the duplicate is delivered. The journal stores only IDs and timestamps.
        """
        current, time_ranges = self.with_spans(
            df.select(*MESSAGE_ID_COLUMNS, "arrived_at", *columns).distinct(),
            "arrived_at",
        )
        journal = self._journal(
            "deliveries",
            current.select(*MESSAGE_ID_COLUMNS, "arrived_at"),
            time_ranges,
            epoch,
            "arrived_at",
        )
        previous = journal.read_around(time_ranges).filter(F.col("epoch") < epoch)
        if previous.isEmpty():
            return current
        # Only IDs are shuffled to find the duplicates, which are usually few enough to broadcast.
        duplicates = previous.join(current, MESSAGE_ID_COLUMNS, "left_semi")
        duplicates = LookupTable(
            duplicates.selectExpr(
                *(f"{name} AS copied_{name}" for name in MESSAGE_ID_COLUMNS)
            )
        )
        is_duplicate = " AND ".join(
            f"{name} = copied_{name}" for name in MESSAGE_ID_COLUMNS
        )
        return duplicates.join(current, F.expr(is_duplicate), "left_anti")

    def _journal(
        self,
        name: str,
        df: DataFrame,
        time_ranges: list[range],
        epoch: int,
        time_col: str,
    ) -> TimePartitionedTable:
        entries = df.withColumn("epoch", F.lit(epoch).cast("long"))
        journal = TimePartitionedTable(
            self.spark, f"{self.folder}/{name}", entries.schema, time_col, ["epoch"]
        )
        journal.put(entries, journal.slots_for(time_ranges))
        return journal
