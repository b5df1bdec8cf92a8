"""User agent classification using ordered substring rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import ascii_lower
from footfall.operators.lookup import LookupTable
from footfall.storage.scratch import checkpoint


def with_agent_family(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``agent_family`` and ``robot`` from the first rule whose marker is a substring of ``agent``.

    ``rules`` has columns ``(rule_no, marker, agent_family, robot)``. Matching is ASCII case-insensitive.
    Each distinct agent is matched once: its character n-grams, sized to the shortest marker, are joined
    to the marker prefixes, which avoids comparing every agent with every rule.
    """
    df = checkpoint(df)
    prefix_length = rules.select(F.min(F.length("marker"))).first()[0] or 0
    markers = rules.withColumn("marker", ascii_lower("marker"))
    markers = LookupTable(
        markers.withColumn("marker_start", F.substring("marker", 1, prefix_length))
    )
    agents = df.select(F.col("agent").alias("known_agent")).dropna().distinct()
    ngrams = agents.withColumn("text", ascii_lower("known_agent")).selectExpr(
        "*",
        f"""explode(array_distinct(
                transform(sequence(1, length(text)), place -> substr(text, place, {prefix_length}))
            )) AS piece""",
    )
    matches = markers.join(
        ngrams, F.expr("piece = marker_start AND contains(text, marker)")
    )
    classified = matches.groupBy("known_agent").agg(
        *(F.min_by(name, "rule_no").alias(name) for name in ("agent_family", "robot"))
    )
    return (
        LookupTable(classified)
        .join(df, F.col("agent") == F.col("known_agent"), "left")
        .drop("known_agent")
    )
