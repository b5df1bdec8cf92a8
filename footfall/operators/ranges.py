"""IP range file validation and IP-to-range lookups."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.fields import IP_PATTERN, ip_to_long
from footfall.operators.lines import with_computed_columns
from footfall.operators.lookup import LookupTable
from footfall.operators.ordering import with_previous_row
from footfall.storage.scratch import checkpoint_with_metrics

MAX_IPV4_ADDRESS = 2**32 - 1
RANGE_COLUMNS = ["start_num", "end_num", "location"]

# A block contains 2^bits addresses. These set the two block sizes of the index and the step
# between block sizes in the overlap check.
_NARROW_BITS, _WIDE_BITS = 8, 16
_STEP_BITS = 2


def validate_range_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(line_no, line)`` rows of ``first<TAB>last<TAB>location`` and add a ``status``.

    The status is ``malformed``, ``inverted``, ``overlap`` or ``ok``. A range overlaps if it shares
    an address with any earlier line that is neither malformed nor inverted, so the ``ok`` ranges
    are disjoint regardless of file order.
    """
    parsed, metrics = checkpoint_with_metrics(
        _parse_range_lines(lines), widest=F.expr("max(end_num - start_num + 1)")
    )
    overlapping = _find_overlapping_ranges(
        parsed.filter("start_num <= end_num"), max(metrics["widest"] or 1, 1)
    )
    flagged = parsed.selectExpr("*", "false AS flag").union(
        overlapping.selectExpr("*", "true")
    )
    validated = flagged.groupBy(*parsed.columns).agg(
        F.expr("bool_or(flag) AS `overlaps`")
    )
    status = F.expr("""CASE WHEN start_num IS NULL THEN 'malformed'
                WHEN start_num > end_num THEN 'inverted'
                WHEN `overlaps` THEN 'overlap'
                ELSE 'ok' END""")
    return validated.select("line_no", "line", status.alias("status"), *RANGE_COLUMNS)


def filter_valid_ranges(validated: DataFrame) -> DataFrame:
    """Return the disjoint ``(start_num, end_num, location)`` rows that passed validation."""
    return validated.filter("status = 'ok'").select(RANGE_COLUMNS)


def _parse_range_lines(lines: DataFrame) -> DataFrame:
    def trim_sql(expr: str) -> str:
        return rf"regexp_replace({expr}, r'^[\x00- ]+|[\x00- ]+\z', '')"

    tokenized = with_computed_columns(
        lines, fields=F.expr(rf"split({trim_sql('line')}, '\t')")
    )
    start_ip, end_ip, location = (
        F.expr(trim_sql(f"get(fields, {n})")) for n in range(3)
    )
    ip_regex = rf"r'^{IP_PATTERN}\z'"
    validated = with_computed_columns(
        tokenized, low=start_ip, high=end_ip, place=location
    ).selectExpr(
        "*",
        f"low RLIKE {ip_regex} AND high RLIKE {ip_regex} AND place IS NOT NULL AS sound",
    )
    values = {
        "start_num": ip_to_long("low"),
        "end_num": ip_to_long("high"),
        "location": F.col("place"),
    }
    return validated.select(
        "line_no",
        "line",
        *(F.when(F.col("sound"), value).alias(name) for name, value in values.items()),
    )


def _find_overlapping_ranges(ranges: DataFrame, max_range_size: int) -> DataFrame:
    """Find ranges that overlap an earlier one without a pairwise join. May return duplicates.

    Two ranges overlap if and only if one contains the other's start. Each range emits cover markers
    for the aligned blocks it decomposes into, as in CIDR notation, and start markers for the blocks
    of every size that contain its start. Overlapping ranges have opposite markers on some block, so
    the earliest line per block and marker type is enough to detect them. This is a plain
    aggregation, regardless of how many ranges overlap.
    """
    block_bounds = ranges.selectExpr(
        "*",
        f"explode(sequence(0, {max_range_size.bit_length() - 1}, {_STEP_BITS})) AS bits",
    ).selectExpr(
        "*",
        "shiftright(start_num, bits) AS home",
        "shiftright(start_num - 1, bits) + 1 AS first_inside",
        "shiftright(end_num + 1, bits) - 1 AS last_inside",
    )
    # Only the blocks at either end are marked; larger blocks cover those in between.
    sibling_mask = 2**_STEP_BITS - 1
    block_runs = block_bounds.selectExpr(
        "*",
        f"""stack(3,
            false, home, home,
            true, first_inside, least(last_inside, (first_inside - 1) | {sibling_mask}),
            true, greatest(first_inside, (last_inside + 1) & ~{sibling_mask}), last_inside
        ) AS (covers, low, high)""",
    )
    markers = block_runs.filter("low <= high").selectExpr(
        *ranges.columns,
        "covers",
        "explode(sequence(low * 64 + bits, high * 64 + bits, 64)) AS block",
    )
    block_stats = markers.groupBy(F.col("block").alias("contested")).agg(
        F.expr("min(IF(covers, line_no, NULL)) AS first_cover"),
        F.expr("min(IF(covers, NULL, line_no)) AS first_start"),
        F.expr("max(line_no) AS last_line"),
    )
    overlap_blocks = LookupTable(
        block_stats.dropna().filter("least(first_cover, first_start) < last_line")
    )
    overlaps_earlier = F.expr(
        "block = contested AND IF(covers, first_start, first_cover) < line_no"
    )
    return overlap_blocks.join(markers, overlaps_earlier, "left_semi").select(
        ranges.columns
    )


def find_range_gaps(ranges: DataFrame) -> DataFrame:
    """Return ``(start_num, end_num)`` for each maximal IPv4 interval outside the disjoint ``ranges``."""
    sentinel = ranges.sparkSession.range(
        MAX_IPV4_ADDRESS + 1, MAX_IPV4_ADDRESS + 2, numPartitions=1
    )
    bounds = ranges.filter(F.col("start_num") <= MAX_IPV4_ADDRESS).select(
        "start_num", "end_num"
    )
    bounds = bounds.union(sentinel.select("id", "id"))
    lagged = with_previous_row(bounds, by=[], order=["start_num"], carry=["end_num"])
    gaps = lagged.selectExpr(
        "coalesce(previous.end_num + 1, 0) AS gap_start", "start_num - 1 AS gap_end"
    )
    return gaps.filter("gap_start <= gap_end").toDF("start_num", "end_num")


class RangeIndex:
    """Disjoint ranges indexed by address block, so lookups use a hash join instead of a nested loop.

    Narrow ranges are indexed by the 256-address blocks they intersect, and all others by
    65,536-address blocks. No block contains more than 258 ranges, regardless of their distribution,
    and the index has at most two rows per range plus one per wide block.
    """

    def __init__(self, ranges: DataFrame):
        self._columns = ranges.columns
        tier_sql = f"IF(end_num - start_num < {2**_NARROW_BITS}, {_NARROW_BITS}, {_WIDE_BITS}) AS _bits"
        indexed = ranges.selectExpr("*", tier_sql).selectExpr(
            "*",
            "explode(sequence(shiftright(start_num, _bits), shiftright(end_num, _bits))) AS _place",
        )
        self._index = LookupTable(
            indexed.selectExpr("_place * 64 + _bits AS _block", *self._columns)
        )

    def attach(self, df: DataFrame, ip_number: Column) -> DataFrame:
        """Left-join the range containing ``ip_number``. Unmatched rows get null range columns."""
        tiers = _NARROW_BITS, _WIDE_BITS
        joined = reduce(self._probe, tiers, df.withColumn("_number", ip_number))
        range_cols = [
            F.coalesce(*(f"_{name}{bits}" for bits in tiers)).alias(name)
            for name in self._columns
        ]
        return joined.select(*df.columns, *range_cols)

    def locate(self, df: DataFrame) -> DataFrame:
        """Call :meth:`attach` on the ``ip`` column and add ``ip_status``: matched, unmatched or no_ip."""
        status = F.expr("""CASE WHEN ip IS NULL THEN 'no_ip'
                    WHEN start_num IS NULL THEN 'unmatched'
                    ELSE 'matched' END""")
        return self.attach(df, ip_to_long("ip")).withColumn("ip_status", status)

    def _probe(self, df: DataFrame, bits: int) -> DataFrame:
        join_condition = F.expr(f"""shiftright(_number, {bits}) * 64 + {bits} = _block
                AND _number >= start_num AND _number <= end_num""")
        joined = self._index.join(df, join_condition, "left").drop("_block")
        return joined.withColumnsRenamed(
            {name: f"_{name}{bits}" for name in self._columns}
        )
