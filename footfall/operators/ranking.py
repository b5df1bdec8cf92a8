"""Grouped counts, shares of the total and top-k rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the row count, as ``num``, for each combination of ``keys``."""
    return df.groupBy(*keys).agg(F.count("*").alias("num"))


def sum_counts_by(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``num`` for each combination of ``keys``."""
    return counts.groupBy(*keys).agg(F.sum("num").alias("num"))


def top_k(
    df: DataFrame, k: int, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, with a 1-based ``rank_no``.

    Spark limits each task to ``k`` rows per group before the shuffle, so a large group is never
    sorted in a single task.
    """
    if not by:
        df = df.orderBy(*order).limit(k)
    ranked = df.withColumn(
        "rank_no", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(F.col("rank_no") <= k).withColumn(
        "rank_no", F.col("rank_no").cast("long")
    )


def with_rate(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rate``, each row's share of its group's total ``num``.

    Intended for aggregated counts with one row per lookup table entry, such as ranges or regions,
    so that group size does not grow with log volume.
    """
    if by:
        total = F.sum("num").over(Window.partitionBy(*by))
    else:
        total = counts.select(F.sum("num")).scalar()
    return counts.withColumn("rate", F.col("num") / total)
