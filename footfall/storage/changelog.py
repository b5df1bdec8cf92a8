"""A keyed table that implements upserts by appending to a changelog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.storage.paths import SharedPath
from footfall.storage.tables import ParquetTable


class ChangeLog:
    """A merge-on-read table of the rows changed by each micro-batch. Reads return the latest row per key.

    Write cost depends only on the rows written. :meth:`compact` keeps reads fast and can run
    concurrently with the writer.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self._changes = ParquetTable(
            spark, f"{path}/changes", f"{schema}, epoch bigint", ["epoch"]
        )
        self._snapshots = ParquetTable(
            spark, f"{path}/snapshots", f"{schema}, epoch bigint", ["epoch"]
        )
        self._complete = SharedPath(spark, f"{path}/snapshots/_complete")
        self._key = list(key)

    def put(self, updates: DataFrame, epoch: int) -> None:
        """Upsert ``updates``, which must have one row per key. A retry overwrites the same epoch partition."""
        self._changes.replace(updates.withColumn("epoch", F.lit(epoch)))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._as_of(max(self._epochs(), default=self._last_snapshot()))

    def compact(self) -> None:
        """Write a snapshot of all micro-batches except the latest, which may still be retried.

        Reads start from this snapshot, so older snapshots and the compacted changes can then be expired.
        """
        stable_epoch = max(self._epochs()[:-1], default=-1)
        if stable_epoch > self._last_snapshot():
            self._snapshots.replace(
                self._as_of(stable_epoch).withColumn("epoch", F.lit(stable_epoch))
            )
            (self._complete / str(stable_epoch)).write_text("")

    def _as_of(self, epoch: int) -> DataFrame:
        snapshot_epoch = self._last_snapshot()
        changes = self._changes.read(
            n for n in self._epochs() if snapshot_epoch < n <= epoch
        )
        value_columns = [
            name for name in changes.columns if name not in [*self._key, "epoch"]
        ]
        latest_values = [F.max_by(name, "epoch").alias(name) for name in value_columns]
        return (
            changes.union(self._snapshots.read([snapshot_epoch]))
            .groupBy(self._key)
            .agg(*latest_values)
        )

    def _epochs(self) -> list[int]:
        return sorted(map(int, self._changes.partitions()))

    def _last_snapshot(self) -> int:
        return max(map(int, self._complete.child_names()), default=-1)
