"""Exact percentiles without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    histogram: DataFrame,
    by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return one row per group with a column for each of the named ``percentiles``.

    ``histogram`` has one row per group and non-negative integer in ``value_col``, with its count in
    ``num``, and is read twice. Percentile p of n values is the value at rank ceil(n * p / 100)
    (nearest-rank method). Null values are ignored, and the keys in ``by`` must not be null.

    Values are bucketed into bands by their square root. The first pass finds the band containing
    each target rank and the second searches only those bands, so neither window processes more
    than about 2 * sqrt(max value) rows per group.
    """
    banded = histogram.filter(F.isnotnull(value_col)).select(
        *by, value_col, "num", F.floor(F.sqrt(value_col)).alias("band")
    )
    group_window = Window.partitionBy(*by)
    bands = banded.groupBy(*by, "band").agg(F.sum("num").alias("size"))
    bands = bands.withColumns(
        {
            "before": F.sum("size").over(group_window.orderBy("band")) - F.col("size"),
            "total": F.sum("size").over(group_window),
        }
    )
    ranks_in_band = {
        name: F.expr(f"(total * {percentile} + 99) div 100 - before")
        for name, percentile in percentiles.items()
    }
    in_band = {
        name: rank.between(1, F.col("size")) for name, rank in ranks_in_band.items()
    }
    target_bands = bands.filter(F.array_contains(F.array(*in_band.values()), True))

    cumulative_count = F.sum("num").over(
        Window.partitionBy(*by, "band").orderBy(value_col)
    )
    candidates = banded.join(target_bands, [*by, "band"]).withColumn(
        "reached", cumulative_count
    )
    aggregates = [
        F.min(
            F.when(in_band[name] & (F.col("reached") >= rank), F.col(value_col))
        ).alias(name)
        for name, rank in ranks_in_band.items()
    ]
    return candidates.groupBy(*by).agg(*aggregates)
