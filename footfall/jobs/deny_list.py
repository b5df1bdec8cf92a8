"""Build a firewall deny list from moderator verdicts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.fields import IP_PATTERN, ip_to_long
from footfall.operators.lines import count_lines_by_ip
from footfall.operators.ranges import MAX_IPV4_ADDRESS
from footfall.storage.scratch import checkpoint

# The largest allowed CIDR block is a /24.
_HOST_BITS = 8


def compute_deny_cidrs(verdicts_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Compute the minimal set of CIDR blocks that covers every abusive IP and no other known IP.

    An IP is abusive if its latest non-null verdict marks it as such, and known if it has a non-null
    verdict or appears in the logs. Returns ``(start_num, cidr, denied, num)`` rows. Each block is the
    smallest that covers its ``denied`` IPs, and ``num`` counts the log lines it would have blocked.
    """
    is_well_formed = F.col("ip").rlike(rf"^{IP_PATTERN}\z")
    labeled_df = verdicts_df.filter("abusive IS NOT NULL").select(
        F.when(is_well_formed, ip_to_long("ip")).alias("number"),
        F.struct("reviewed_at", "verdict_id", "abusive").alias("verdict"),
    )
    ip_counts_df = count_lines_by_ip(lines_df).select(
        ip_to_long("ip").alias("number"), "num"
    )
    known_ips_df = (
        labeled_df.unionByName(ip_counts_df, allowMissingColumns=True)
        .filter(F.col("number") <= MAX_IPV4_ADDRESS)
        .groupBy("number")
        .agg(
            F.expr("max(verdict).abusive IS TRUE AS is_denied"),
            F.expr("coalesce(sum(num), 0) AS num"),
        )
    )
    # A denied IP's prefix must include the highest bit that differs from the nearest allowed IP (by XOR distance).
    subnet_window = Window.partitionBy(F.shiftright("number", _HOST_BITS))
    allowed_ips = F.collect_list(F.expr("IF(is_denied, NULL, number)")).over(
        subnet_window
    )
    min_xor_sql = f"coalesce(array_min(transform(spared, other -> other ^ number)), {2**_HOST_BITS})"
    blocks_df = (
        known_ips_df.withColumn("spared", allowed_ips)
        .filter("is_denied")
        .withColumn(
            "widest", F.expr(f"number & shiftleft(-1L, length(bin({min_xor_sql})) - 1)")
        )
        .groupBy("widest")
        .agg(
            F.min("number").alias("low"),
            F.expr("length(ltrim('0', bin(min(number) ^ max(number)))) AS bits"),
            F.count("*").alias("denied"),
            F.sum("num").alias("num"),
        )
        .withColumn("start_num", F.expr("low & shiftleft(-1L, bits)"))
    )
    octets = [
        F.shiftright("start_num", shift).bitwiseAND(255) for shift in (24, 16, 8, 0)
    ]
    cidr = F.format_string("%d.%d.%d.%d/%d", *octets, 32 - F.col("bits"))
    return blocks_df.select("start_num", cidr.alias("cidr"), "denied", "num")


def publish_deny_list(
    verdicts_df: DataFrame, lines_df: DataFrame, folder: str
) -> DataFrame:
    """Overwrite ``folder/deny_list`` with the CIDR blocks as text, one per line."""
    blocks_df = checkpoint(compute_deny_cidrs(verdicts_df, lines_df))
    blocks_df.orderBy("start_num").select("cidr").write.mode("overwrite").text(
        f"{folder}/deny_list"
    )
    return blocks_df.drop("start_num")
