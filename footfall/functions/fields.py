"""Extract fields from raw log lines.

The extractors also work on malformed lines: each returns the first match anywhere in the line, or null
if there is none. ``site`` is the site's base URL with a trailing slash, e.g. ``http://example.com/``.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for an IPv4 address (no boundary or octet check), an absolute URL followed by whitespace, and
# the board ID in a query string. The possessive quantifiers only prevent unnecessary backtracking.
IP_PATTERN = r"[0-9]{1,3}+\.[0-9]{1,3}+\.[0-9]{1,3}+\.[0-9]{1,3}"
URL_PATTERN = r"https?://\S*+(?=\s)"
BOARD_ID_PATTERN = r"fid=([0-9]+)"


def extract_first_match(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract ``group`` from the first match of ``pattern``, or null if it is missing or empty."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def preceded_by_whitespace(literal: str) -> str:
    """Build a regex that matches ``literal`` immediately after whitespace.

    The literal comes first and the whitespace is checked with a lookbehind. This lets Java use a
    Boyer-Moore search instead of trying the pattern at every character.
    """
    escaped = re.escape(literal)
    return rf"{escaped}(?<=\s{escaped})"


def extract_ip(line: Column | str) -> Column:
    """Extract the first IPv4 address as a string. Also matches a four-part version number if it comes first."""
    return extract_first_match(line, IP_PATTERN)


def ip_to_long(ip_col: str) -> Column:
    """Convert the IP address ``a.b.c.d`` to ``a<<24 | b<<16 | c<<8 | d``. Octets may exceed 255."""
    octets = [
        f"substring_index(substring_index({ip_col}, '.', {n}), '.', -1)"
        for n in (1, 2, 3, 4)
    ]
    shifted = [
        f"shiftleft(bigint({octet}), {24 - 8 * index})"
        for index, octet in enumerate(octets)
    ]
    return F.expr(" | ".join(shifted))


def extract_url(line: Column | str) -> Column:
    """Extract the first absolute URL. Whitespace must follow it, so a URL that ends the line is not matched."""
    return extract_first_match(line, URL_PATTERN)


def extract_article_url(line: Column | str, site: str) -> Column:
    """Extract the first thread URL for ``site``, through the first ``.html``. The match may contain spaces."""
    return extract_first_match(
        line, preceded_by_whitespace(f"{site}thread") + r"[^\r\n]*?\.html"
    )


def extract_board_id(line: Column | str) -> Column:
    """Extract the first numeric ``fid=`` value as a string."""
    return extract_first_match(line, BOARD_ID_PATTERN, 1)


def visit_type(line: Column | str) -> Column:
    """Return ``inDirect`` if the line contains an absolute URL, otherwise ``direct``."""
    return F.when(F.regexp_like(line, F.lit(URL_PATTERN)), "inDirect").otherwise(
        "direct"
    )
