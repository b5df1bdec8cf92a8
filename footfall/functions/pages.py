"""Forum page paths, endpoint normalization and referrer classification."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.fields import extract_first_match
from footfall.functions.text import ascii_lower

FRONT_PATH = "/"
FORUM_PATH = "/forum.php"
HOME_PATH = "/home.php"
LOGIN_PATH = "/member.php"
SEARCH_PATH = "/search.php"


def normalize_endpoint(path: Column | str) -> Column:
    """Replace each digit sequence in ``path`` with ``N``, so all threads map to one endpoint."""
    return F.regexp_replace(path, "[0-9]+", "N")


def extract_referrer_host(referrer: Column | str) -> Column:
    """Extract the ASCII-lowercased host of an HTTP(S) referrer, or null for any other referrer."""
    return ascii_lower(extract_first_match(referrer, "(?i)^https?://([^/:?#]+)", 1))


def classify_traffic_source(referrer_col: str, host_col: str, site_host: str) -> Column:
    """Classify traffic as ``direct`` (no referrer), ``other`` (no host), ``internal`` or ``external``."""
    return (
        F.when(F.isnull(referrer_col), "direct")
        .when(F.isnull(host_col), "other")
        .when(F.col(host_col) == site_host, "internal")
        .otherwise("external")
    )
