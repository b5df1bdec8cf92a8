"""Lookup joins that choose a join strategy from the lookup table's measured size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from footfall.storage.scratch import checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.footfall.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Salting replicates the lookup table once per salt; these cap the replica count and total size.
MAX_SALTS = 16
MAX_SALTED_BYTES = 16 * 1024**3


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's size in a join's hash table. Assumes a flat schema."""
    size = F.lit(16 + 8 * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
    return size


def fits_broadcast(spark: SparkSession, size_bytes: int | None) -> bool:
    """Return whether ``size_bytes`` is within the configured broadcast limit."""
    limit = spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    return (size_bytes or 0) <= int(limit)


def with_join_hint(df: DataFrame, size_bytes: int | None) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is within the limit, otherwise a sort-merge join hint."""
    return (
        F.broadcast(df)
        if fits_broadcast(df.sparkSession, size_bytes)
        else df.hint("merge")
    )


class LookupTable:
    """A lookup table that is checkpointed and measured once, then joined to any number of fact tables.

    Within the broadcast limit, it is broadcast to avoid shuffling the fact table. Otherwise the join is
    salted, with as many salts as the lookup table's size allows, and adaptive query execution (AQE)
    splits any remaining skewed partitions.
    """

    def __init__(self, df: DataFrame):
        self.rows, metrics = checkpoint_with_metrics(
            df, size=F.sum(estimate_row_bytes(df))
        )
        self.size_bytes = metrics["size"] or 0

    def join(self, facts: DataFrame, on: Column, how: str = "inner") -> DataFrame:
        """Join ``facts`` to this table. The two must not share a column name."""
        if fits_broadcast(facts.sparkSession, self.size_bytes):
            return facts.join(F.broadcast(self.rows), on, how)
        num_salts = max(1, min(MAX_SALTS, MAX_SALTED_BYTES // max(self.size_bytes, 1)))
        salted_facts = facts.withColumn(
            "_salt", F.pmod(F.xxhash64(*facts.columns), F.lit(num_salts))
        )
        replicated_lookup = self.rows.withColumn(
            "_copy", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        joined = salted_facts.join(
            replicated_lookup.hint("merge"),
            on & (F.col("_salt") == F.col("_copy")),
            how,
        )
        return joined.drop("_salt", "_copy")


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` per ``key`` so that the result can be safely joined to skewed data.

    AQE splits a skewed join only if both sides come directly from a shuffle. Returning the key as an
    expression hides the aggregation's output partitioning, which forces the join to reshuffle it.
    """
    grouped = df.groupBy(F.col(key).alias("_key"))
    return grouped.agg(F.greatest(key, key).alias(key), *aggregates).drop("_key")


def with_group_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add ``aggregates`` per non-null ``key`` with a join, since a window would process each key in one task."""
    aggregated = aggregate_for_skew_join(df, key, *aggregates)
    return df.join(aggregated, key).select(*df.columns, *aggregated.columns[1:])
