"""Set similarity join using MinHash LSH and prefix filtering to avoid comparing all pairs."""

from fractions import Fraction
from math import ceil, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.lookup import with_group_aggregates
from footfall.operators.ordering import with_exclusive_prefix_sum
from footfall.operators.pairs import TILE_SIZE, generate_group_pairs
from footfall.storage.scratch import checkpoint

HASHES_PER_BAND = 4
FALSE_NEGATIVE_RATE = 0.002


def band_count(
    similarity: float, false_negative_rate: float = FALSE_NEGATIVE_RATE
) -> int:
    """Return the number of MinHash bands needed to stay within ``false_negative_rate`` at ``similarity``."""
    collision_prob = similarity**HASHES_PER_BAND
    return (
        1
        if collision_prob >= 1
        else ceil(log(false_negative_rate) / log(1 - collision_prob))
    )


def find_similar_sets(
    df: DataFrame, min_size: int, min_similarity: Fraction
) -> DataFrame:
    """Return ``(owner_a, owner_b, shared, similarity)`` for sets given as ``(owner, item)`` rows.

    Both sets have at least ``min_size`` items and a Jaccard similarity of at least
    ``min_similarity``. Returned values are exact. Identical sets are always found, and are
    deduplicated before the search, so a botnet with identical activity is compared only once.
    Other candidates come from banded MinHash, which misses a pair at the threshold with probability
    :data:`FALSE_NEGATIVE_RATE` and more similar pairs far less often. Sets are never collected into
    arrays, so an owner may have any number of items.
    """
    items = checkpoint(df.select("owner", "item").distinct())
    owners = checkpoint(_with_representative(items, min_size))
    distinct_sets = owners.filter("owner = representative").select("owner", "size")
    set_items = checkpoint(items.join(distinct_sets, "owner"))

    candidates = find_candidate_pairs(set_items, min_similarity)
    overlaps = (
        candidates.join(set_items.toDF("a", "item", "size_a"), "a")
        .join(set_items.toDF("b", "item", "size_b"), ["b", "item"])
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("shared"),
            F.expr("max(size_a + size_b) - count(*) AS combined"),
        )
    )
    similar_pairs = overlaps.filter(
        f"shared * {min_similarity.denominator} >= combined * {min_similarity.numerator}"
    )
    owner_mapping = owners.select("representative", "owner")
    near_matches = similar_pairs.join(owner_mapping.toDF("a", "one"), "a").join(
        owner_mapping.toDF("b", "other"), "b"
    )
    near_matches = near_matches.selectExpr(
        "least(one, other) AS owner_a",
        "greatest(one, other) AS owner_b",
        "shared",
        "shared / combined AS similarity",
    )
    exact_matches = generate_group_pairs(owners, "fingerprint", "owner")
    return near_matches.union(
        exact_matches.selectExpr("a", "b", "fingerprint.size", "1D")
    )


def _with_representative(items: DataFrame, min_size: int) -> DataFrame:
    """Return the size, 128-bit fingerprint and representative of each set of at least ``min_size``.

    The representative is the minimum owner among identical sets.
    """
    fingerprint = F.struct(
        F.count("*").alias("size"),
        F.expr("bit_xor(xxhash64(-1, item)) AS high"),
        F.expr("bit_xor(xxhash64(-2, item)) AS low"),
    )
    owners = items.groupBy("owner").agg(fingerprint.alias("fingerprint"))
    owners = owners.selectExpr("*", "fingerprint.size").filter(
        F.col("size") >= min_size
    )
    return with_group_aggregates(
        owners, "fingerprint", F.min("owner").alias("representative")
    )


def _buckets(set_items: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return ``(owner, bucket)`` for sets that match another set on all MinHash values of a band."""
    bands_sql = f"explode(sequence(1, {band_count(float(min_similarity))})) AS band"
    minhash_sql = ", ".join(
        f"min(xxhash64(band, {n}, item))" for n in range(HASHES_PER_BAND)
    )
    buckets = set_items.selectExpr("owner", "item", bands_sql).groupBy("owner", "band")
    buckets = buckets.agg(F.expr(f"xxhash64({minhash_sql}) AS bucket")).drop("band")
    shared_buckets = with_group_aggregates(
        buckets, "bucket", F.count("*").alias("members")
    ).filter("members > 1")
    return shared_buckets.drop("members")


def find_candidate_pairs(set_items: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return owner pairs ``(a, b)`` from ``(owner, item, size)`` rows sharing a bucket and a prefix item.

    Frequent items put many dissimilar sets in the same bucket. Prefix filtering prunes them without
    losing similar pairs: with items sorted by ascending frequency, the first shared item of two
    similar sets must fall in a prefix of both, with a tighter bound for the smaller set
    (Xiao et al., 2008).
    """

    def prefix_filter_sql(threshold: Fraction) -> str:
        return (
            f"(size - place) * {threshold.denominator} >= size * {threshold.numerator}"
        )

    buckets = checkpoint(_buckets(set_items, min_similarity))
    items = checkpoint(set_items.join(buckets, "owner", "left_semi"))
    with_frequency = with_group_aggregates(items, "item", F.count("*").alias("holders"))
    ranked = with_exclusive_prefix_sum(
        with_frequency, ["owner"], ["holders", "item"], F.lit(1), "place"
    )
    prefix_items = (
        ranked.filter(prefix_filter_sql(min_similarity))
        .join(buckets, "owner")
        .selectExpr(
            "xxhash64(bucket, item) AS cell",
            "struct(size, owner) AS one",
            f"{prefix_filter_sql(2 * min_similarity / (1 + min_similarity))} AS very_rare",
        )
    )
    # Salt skewed join keys with a tile number to spread their pairs across tasks.
    cells = with_group_aggregates(
        checkpoint(prefix_items),
        "cell",
        F.expr(f"ceil(count(*) / {TILE_SIZE}) AS tiles"),
    )
    smaller_sets = cells.filter("very_rare").selectExpr(
        "cell", "explode(sequence(0L, tiles - 1)) AS tile", "one"
    )
    larger_sets = cells.selectExpr(
        "cell", "pmod(xxhash64(one), tiles) AS tile", "one AS other"
    )
    pairs = smaller_sets.join(larger_sets, ["cell", "tile"]).filter("one < other")
    return pairs.selectExpr("one.owner AS a", "other.owner AS b").distinct()
