"""Classify log lines with ordered regex rules."""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.fields import preceded_by_whitespace

# The forum's search and navigation pages, keyed by report label, in order of precedence.
SEARCH_PAGES = {
    "blog": "search.php?mod=blog",
    "forum": "search.php?mod=forum",
}
NAVIGATION_PAGES = {
    "guide": "forum.php?mod=guide",
    "blog": "home.php?mod=space&do=blog",
    "collection": "forum.php?mod=collection",
    "home": "home.php",
    "space": "home.php?mod=space&do=share",
}


class Rule(NamedTuple):
    """A label to assign when the Java regex ``pattern`` matches anywhere in a line."""

    label: str
    pattern: str


class RuleList(NamedTuple):
    """Rules in order of precedence.

    ``screen`` is an optional prefilter regex that must match every line that any rule matches. Rule
    evaluation is skipped for all other lines.
    """

    rules: Sequence[Rule]
    screen: str | None = None


def build_page_rules(site: str, pages: Mapping[str, str]) -> RuleList:
    """Build one rule per page, matching its exact whitespace-delimited URL."""
    rules = [
        Rule(label, preceded_by_whitespace(site + path) + r"\s")
        for label, path in pages.items()
    ]
    paths_pattern = "|".join(map(re.escape, pages.values()))
    return RuleList(rules, screen=rf"{re.escape(site)}(?:{paths_pattern})\s")


def first_matching_label(line: Column | str, rule_list: RuleList) -> Column:
    """Return the first matching rule's label, or null. Precedence follows rule order, not match position."""
    labels = [
        F.when(F.regexp_like(line, F.lit(pattern)), label)
        for label, pattern in rule_list.rules
    ]
    label = F.coalesce(*labels, F.lit(None).cast("string"))
    return (
        F.when(F.regexp_like(line, F.lit(rule_list.screen)), label)
        if rule_list.screen
        else label
    )
