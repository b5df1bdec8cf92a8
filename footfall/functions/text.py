"""String tokenization, normalization, hashing and decoding."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def words(line: Column | str) -> Column:
    """Split ``line`` into tokens on single spaces.

    Leading and inner empty tokens are kept and trailing ones are dropped. An empty line yields one
    empty token, and a line of only spaces yields none.
    """
    trimmed = F.rtrim(line)
    has_only_spaces = (trimmed == "") & (F.octet_length(line) > 0)
    return F.when(has_only_spaces, F.array()).otherwise(F.split(trimmed, " "))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def sha256_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``, used to avoid shuffling full lines."""
    return F.unhex(F.sha2(text, 256))


def decode_form_value(encoded: Column | str) -> Column:
    """Decode ``+`` and ``%XX`` escapes in a query value. Return null for malformed escapes or invalid UTF-8.

    Spark's decoder replaces invalid bytes with U+FFFD. To distinguish these from U+FFFD in the input,
    existing occurrences are masked in a copy. Any U+FFFD in the decoded copy then indicates invalid bytes.
    """
    has_malformed_escape = F.regexp_like(encoded, F.lit("%(?![0-9A-Fa-f]{2})"))
    masked = F.regexp_replace(encoded, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    has_invalid_utf8 = F.try_url_decode(masked).contains(_REPLACEMENT_CHARACTER)
    return F.when(~has_malformed_escape & ~has_invalid_utf8, F.try_url_decode(encoded))
