"""Partitioned Parquet tables with idempotent updates, so reruns do not duplicate rows."""

import json
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.storage.paths import SharedPath
from footfall.storage.scratch import observe, checkpoint_with_metrics

_STAGED, _APPLIED = "staged", "applied"


def hash_bucket(key_column: str, num_buckets: int) -> Column:
    """Hash ``key_column`` to a bucket number that distributes rows evenly across partitions."""
    return F.pmod(F.xxhash64(key_column), F.lit(num_buckets)).cast("int")


class ParquetTable:
    """A directory of plain Parquet files with an explicit schema, partitioned by ``partition_by``.

    Methods identify a *partition* by its value in the first partition column: a number, a date or its
    string form. If ``depth`` is above 1, the values of that many leading columns are joined with
    slashes. Only one job may write to a table at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str],
        depth: int = 1,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self._depth = depth

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        paths = (
            [self.path] if partitions is None else map(self._folder_of, set(partitions))
        )
        existing_paths = [
            path for path in paths if SharedPath(self.spark, path).exists()
        ]
        reader = self.spark.read.schema(self.schema)
        if not existing_paths:
            return reader.parquet().limit(0)
        return (
            reader.option("basePath", self.path)
            .parquet(*existing_paths)
            .select(self.schema.names)
        )

    def partitions(self, parent: Any = None) -> list[str]:
        """List the values of the first partition column, or of the second within the ``parent`` partition."""
        prefix = f"{self.partition_by[parent is not None]}="
        names = SharedPath(
            self.spark, self.path if parent is None else self._folder_of(parent)
        ).child_names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def create(self, partition: Any) -> None:
        """Create the partition directory if it does not exist."""
        SharedPath(self.spark, self._folder_of(partition)).create()

    def replace(self, df: DataFrame, covering: Iterable[Any] = ()) -> list[str]:
        """Overwrite the leaf partition directories that ``df`` has rows for, and return the partitions written.

        Partitions in ``covering`` that receive no rows are truncated. The operation is idempotent.
        ``df`` must not be derived from this table; use :meth:`change` for that.
        """
        observed_df, observation = observe(
            df.select(self.schema.names), partitions=self._partitions_of_rows()
        )
        writer = observed_df.write.partitionBy(*self.partition_by).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
        written_partitions = observation.get["partitions"]
        for path in map(
            self._folder_of, set(map(str, covering)).difference(written_partitions)
        ):
            if SharedPath(self.spark, path).child_names():
                self.read([]).drop(*self.partition_by).write.mode("overwrite").parquet(
                    path
                )
        return written_partitions

    def change(
        self,
        version: int,
        compute_rows: Callable[[], DataFrame],
        covering: Iterable[Any] = (),
    ) -> None:
        """Overwrite partitions, exactly once, with rows that ``compute_rows`` derives from this table.

        The new rows are staged before being copied into the table, so an interrupted run is
        recovered from the staged copy and never recomputed from partially written data.
        Versions must increase; a ``version`` at or below the latest one is skipped.
        """
        if version <= self.last_change():
            return
        compute_rows().select(self.schema.names).write.mode("overwrite").parquet(
            f"{self.path}/_staged/rows"
        )
        covering_json = json.dumps([str(partition) for partition in covering])
        SharedPath(self.spark, f"{self.path}/_staged/covering.json").write_text(
            covering_json
        )
        self._mark(version, _STAGED)
        self._apply_staged(version)

    def fold(
        self,
        version: int,
        updates_df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
    ) -> list[str]:
        """Upsert ``updates_df``, using ``merge`` to combine it with the rows in the affected partitions."""
        updates_df, metrics = checkpoint_with_metrics(
            updates_df, touched=self._partitions_of_rows()
        )
        self.change(
            version,
            lambda: merge(self.read(metrics["touched"]).unionByName(updates_df)),
        )
        return metrics["touched"]

    def last_change(self) -> int:
        """Return the latest version, or -1 if there is none. Any interrupted change is completed first."""
        version, state = self._marker()
        if state == _STAGED:
            self._apply_staged(version)
        return version

    def _apply_staged(self, version: int) -> None:
        staged_df = self.spark.read.schema(self.schema).parquet(
            f"{self.path}/_staged/rows"
        )
        covering_json = SharedPath(
            self.spark, f"{self.path}/_staged/covering.json"
        ).read_text()
        self.replace(staged_df, json.loads(covering_json))
        self._mark(version, _APPLIED)

    def _marker(self) -> tuple[int, str | None]:
        """Return the latest version and its state, encoded in a marker file name because renames are atomic."""
        names = SharedPath(self.spark, f"{self.path}/_change").child_names()
        markers = [
            (int(version), state)
            for version, state in (name.split(".") for name in names)
        ]
        return max(
            markers,
            key=lambda marker: (marker[0], marker[1] == _APPLIED),
            default=(-1, None),
        )

    def _mark(self, version: int, state: str) -> None:
        marker_dir = SharedPath(self.spark, f"{self.path}/_change")
        last_version, last_state = self._marker()
        if last_state is None:
            (marker_dir / f"{version}.{state}").write_text("")
        else:
            (marker_dir / f"{last_version}.{last_state}").rename(
                marker_dir / f"{version}.{state}"
            )

    def _partitions_of_rows(self) -> Column:
        values = (
            F.col(name).cast("string") for name in self.partition_by[: self._depth]
        )
        return F.collect_set(F.concat_ws("/", *values))

    def _folder_of(self, partition: Any) -> str:
        return "/".join(
            [
                self.path,
                *map("{}={}".format, self.partition_by, str(partition).split("/")),
            ]
        )
