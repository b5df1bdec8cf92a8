"""Skew-safe window functions for groups too large for one task.

A regular window sorts each group in a single task. These operators range-partition the rows
evenly, splitting groups where needed, apply the window within each partition, and propagate one
summary row from each partition to the next. The summaries are broadcast, as their count is bounded
by the number of shuffle partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.storage.scratch import checkpoint


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and checkpoint, so all consumers see the same sampled partition boundaries."""
    return checkpoint(
        df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the group's preceding rows (0 for the first row).

    ``order`` must uniquely order the rows within each group.
    """
    partitioned = _range_partition(df, [*by, *order])
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_slice", *by)
        .agg(F.sum(value).alias("_sum"))
        .select(
            F.struct("_slice", *by).alias("_part"),
            F.sum("_sum").over(offset_window).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    local_window = (
        Window.partitionBy("_slice", *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned.withColumn(
        "_inside", F.sum(value).over(local_window) - value
    )
    joined = local_sums.join(
        F.broadcast(offsets), F.struct("_slice", *by) == F.col("_part"), "left"
    )
    return joined.select(
        *df.columns, F.expr("_inside + coalesce(_carried, 0)").alias(output_col)
    )


def with_previous_row(
    df: DataFrame, by: Sequence[str], order: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the ``carry`` columns of the group's preceding row, or null.

    ``order`` is ascending and must uniquely order the rows within each group.
    """
    partitioned = _range_partition(checkpoint(df), [*by, *order])
    # The literal keeps the struct non-empty when there are no grouping columns.
    group_key = F.struct(F.lit(0), *by)
    values = F.struct(*carry)
    last_row = F.struct(group_key.alias("key"), *order, values.alias("values"))
    boundary_rows = (
        partitioned.groupBy("_slice")
        .agg(F.max(last_row).alias("_last"))
        .select(
            "_slice", F.lag("_last").over(Window.orderBy("_slice")).alias("_before")
        )
    )
    local_lag = F.lag(values).over(Window.partitionBy("_slice", *by).orderBy(*order))
    joined = partitioned.withColumn("_inside", local_lag).join(
        F.broadcast(boundary_rows), "_slice"
    )
    boundary_lag = F.when(F.col("_before.key") == group_key, F.col("_before.values"))
    return joined.select(
        *df.columns, F.coalesce("_inside", boundary_lag).alias("previous")
    )
