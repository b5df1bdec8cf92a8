"""Link graph reports based on the navigation recorded in request referrers."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.fields import extract_first_match
from footfall.functions.pages import FRONT_PATH
from footfall.operators.communities import detect_communities
from footfall.operators.graphs import pagerank, shortest_paths
from footfall.operators.lines import compute_and_drop_nulls
from footfall.operators.requests import prefilter_by_substring


def thread_transitions(requests: DataFrame, site: str) -> DataFrame:
    """Return a ``(src, dst)`` edge for each read of thread ``dst`` referred by a different thread ``src``."""
    referrer_thread_id = extract_first_match(
        "referrer", rf"^{re.escape(site)}thread-([0-9]{{1,18}})-", 1
    )
    reads = prefilter_by_substring(requests, " /thread-").filter(
        "thread_id IS NOT NULL"
    )
    transitions = compute_and_drop_nulls(reads, src=referrer_thread_id.cast("long"))
    return transitions.select("src", F.col("thread_id").alias("dst")).filter(
        "src != dst"
    )


def thread_pagerank(requests: DataFrame, site: str, iterations: int = 20) -> DataFrame:
    """Compute the PageRank ``score`` of every thread in the transition graph."""
    return pagerank(thread_transitions(requests, site), iterations).withColumnRenamed(
        "node", "thread_id"
    )


def thread_communities(requests: DataFrame, site: str) -> DataFrame:
    """Detect topic communities: connected groups of threads with more internal transitions than expected by chance."""
    members = detect_communities(thread_transitions(requests, site))
    return members.selectExpr(
        "node AS thread_id", "community", "size AS community_size"
    )


def click_depth(requests: DataFrame, site: str) -> DataFrame:
    """Return each page's minimum click count from the front page and its predecessor on the shortest path."""
    referrer_path = extract_first_match(
        "referrer", rf"^{re.escape(site.removesuffix('/'))}(/[^?#]*)", 1
    )
    edges = compute_and_drop_nulls(
        requests.filter("is_page"), src=referrer_path
    ).withColumnRenamed("path", "dst")
    return shortest_paths(edges, FRONT_PATH).withColumnRenamed("node", "path")
