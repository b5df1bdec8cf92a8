"""Intermediate results, stored in the shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from footfall.storage.paths import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="footfall-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted on application exit."""
    scratch_dir = SharedPath(
        spark, f"{get_checkpoint_dir(spark)}/footfall-{uuid.uuid4().hex}"
    )
    scratch_dir.create_until_exit()
    return str(scratch_dir)


def temporary_dir(spark: SparkSession) -> AbstractContextManager[SharedPath]:
    """Like :func:`create_scratch_dir`, but delete the directory when the ``with`` block exits."""
    return SharedPath(spark, get_checkpoint_dir(spark)).temporary_child()


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so that repeated reads do not recompute it."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but remove the query's shuffle files without waiting for garbage collection."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return checkpoint(df.select("*"))


def materialize_and_cleanup(df: DataFrame, path: str) -> DataFrame:
    """Like :func:`materialize`, but remove the query's shuffle files immediately."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df.select("*"), path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup for DataFrames created in the block. Spark reads the setting at DataFrame creation."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`checkpoint`, but also return the named metrics, computed in the same pass."""
    observed_df, observation = observe(df, **metrics)
    return checkpoint(observed_df), observation.get


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet table at ``path`` and read it back, truncating its lineage.

    A :func:`checkpoint` inherits its plan's size estimate, which iterative self-joins square on every
    iteration. Reading from a written table resets the estimate to the actual size.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the named metrics, computed in the same pass."""
    observed_df, observation = observe(df, **metrics)
    return materialize(observed_df, path), observation.get


def observe(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation to ``df`` that computes the named metrics during the next action."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, *metric_columns), observation
