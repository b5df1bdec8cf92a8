"""Report stores: named collections backed by files or MongoDB.

Any number of batch and streaming jobs may share a collection. Each stored row is tagged with its
``writer``, and no writer modifies another's rows.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.storage.paths import SharedPath
from footfall.storage.timeline import TIME_PARTITION_COLUMNS

Columns = Sequence[Column | str]

BATCH_WRITER = "batch"
# Sentinel hour and slot for rows without a time partition. It cannot collide with a real hour boundary.
_NO_TIME_PARTITION = -1


class Store(Protocol):
    """A storage backend for collections. Each collection is created on first write."""

    def as_writer(self, writer: str) -> Self:
        """Return a copy of this store that writes under the name ``writer``."""

    def append(self, collection: str, df: DataFrame) -> None:
        """Append ``df`` without modifying existing rows."""

    def put(
        self,
        collection: str,
        df: DataFrame,
        columns: Columns,
        key_columns: Sequence[str],
    ) -> None:
        """Upsert ``columns`` of ``df``, which must hold all of this writer's rows for the slots it covers.

        New slots are appended. Rewriting a slot, after a retry or because more of its log lines
        arrived, replaces the writer's earlier rows in it. Rows without an ``hour`` and a ``slot`` form
        one slot. ``key_columns`` uniquely identify a row; once written, a key must be included in
        every later call for that slot.
        """

    def read(
        self,
        spark: SparkSession,
        collection: str,
        schema: str,
        from_hour: int | None = None,
    ) -> DataFrame:
        """Read all writers' rows, if any, with the columns of ``schema``, which may include ``writer``.

        If ``from_hour`` (epoch seconds) is given, only slots from that hour onward are scanned.
        """


@dataclass(frozen=True)
class FileStore:
    """A store backed by files such as Parquet, ORC or JSON under ``root/<collection>/writer=/hour=/slot=``."""

    root: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    writer: str = BATCH_WRITER

    def as_writer(self, writer: str) -> Self:
        return replace(self, writer=_validate_writer(writer))

    def append(self, collection: str, df: DataFrame) -> None:
        self._save(collection, df, "append")

    def put(
        self,
        collection: str,
        df: DataFrame,
        columns: Columns,
        key_columns: Sequence[str],
    ) -> None:
        self._save(collection, df.select(*columns), "overwrite")

    def read(
        self,
        spark: SparkSession,
        collection: str,
        schema: str,
        from_hour: int | None = None,
    ) -> DataFrame:
        base_path = SharedPath(spark, f"{self.root}/{collection}")
        paths = [
            base_path / name
            for name in base_path.child_names()
            if name.startswith("writer=")
        ]
        if from_hour is not None:
            hour_dirs = (
                (path, name)
                for path in paths
                for name in path.child_names()
                if name.startswith("hour=")
            )
            paths = [
                path / name
                for path, name in hour_dirs
                if int(name.removeprefix("hour=")) >= from_hour
            ]
        options = (
            {**self.options, "basePath": str(base_path)} if paths else self.options
        )
        stored_df = spark.read.load(
            list(map(str, paths)), self.format, schema, **options
        )
        return stored_df.select(StructType.fromDDL(schema).names)

    def _save(self, collection: str, df: DataFrame, mode: str) -> None:
        # Each writer commits to its own directory so that jobs can write concurrently.
        defaults = {
            name: F.lit(_NO_TIME_PARTITION)
            for name in TIME_PARTITION_COLUMNS
            if name not in df.columns
        }
        df_writer = (
            df.withColumns(defaults)
            .write.partitionBy(TIME_PARTITION_COLUMNS)
            .option("partitionOverwriteMode", "dynamic")
        )
        df_writer.save(
            f"{self.root}/{collection}/writer={self.writer}",
            self.format,
            mode,
            **self.options,
        )


@dataclass(frozen=True)
class MongoStore:
    """A store backed by one MongoDB database. Requires MongoDB Spark connector 10 or later."""

    uri: str = field(repr=False)
    database: str
    options: Mapping[str, str] = field(default_factory=dict)
    writer: str = BATCH_WRITER

    def as_writer(self, writer: str) -> Self:
        return replace(self, writer=_validate_writer(writer))

    def append(self, collection: str, df: DataFrame) -> None:
        tagged_df = df.withColumn("writer", F.lit(self.writer))
        tagged_df.write.format("mongodb").options(**self._options(collection)).mode(
            "append"
        ).save()

    def put(
        self,
        collection: str,
        df: DataFrame,
        columns: Columns,
        key_columns: Sequence[str],
    ) -> None:
        # The connector upserts on _id, replacing any existing document.
        document_id = F.to_json(
            F.struct(F.lit(self.writer).alias("writer"), *key_columns),
            {"timeZone": "UTC"},
        )
        self.append(collection, df.select(document_id.alias("_id"), *columns))

    def read(
        self,
        spark: SparkSession,
        collection: str,
        schema: str,
        from_hour: int | None = None,
    ) -> DataFrame:
        if from_hour is None:
            return spark.read.load(
                format="mongodb", schema=schema, **self._options(collection)
            )
        return (
            self.read(spark, collection, f"{schema}, hour bigint")
            .filter(F.col("hour") >= from_hour)
            .drop("hour")
        )

    def _options(self, collection: str) -> dict[str, str]:
        connection_options = {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": collection,
        }
        return {**self.options, **connection_options}


def _validate_writer(writer: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", writer):
        raise ValueError(
            f"a writer's name may hold only letters, digits, '_', '.' and '-', unlike {writer!r}"
        )
    return writer
