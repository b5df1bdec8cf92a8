"""Parsing and lookup of forum board metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.lines import with_computed_columns
from footfall.operators.lookup import LookupTable

BOARD_SCHEMA = "struct<id: string, name: string, rank: string>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Captures the text before the next unquoted number (group 1) and the number itself (group 2).
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'


def parse_boards(lines: DataFrame) -> DataFrame:
    """Parse ``(line_no, line)`` rows of JSON Lines into one ``(id, name, rank)`` row per id.

    All fields are strings, so ``007`` differs from ``7``, and numbers keep their original formatting. Lines
    that are not exactly one JSON object or have no id are skipped. For duplicate ids, the last line is kept.
    """
    # Spark ignores trailing content after the first JSON value. To detect it, wrap the line in an array
    # ending with a sentinel that the line cannot contain: its own hash.
    sentinel = F.sha2("line", 256)

    def parse_line(line: Column) -> Column:
        json_array = F.concat(
            F.lit("["), line, F.lit(',{"id":"'), sentinel, F.lit('"}]')
        )
        return F.from_json(json_array, f"array<{BOARD_SCHEMA}>", _STRICT_JSON)

    # Spark also reformats numbers, so read them from a copy in which they are quoted as strings.
    quoted = F.regexp_replace("line", _NEXT_NUMBER, '$1"$2"')
    parsed = with_computed_columns(
        lines, plain=parse_line(F.col("line")), quoted=parse_line(quoted)
    )
    records = parsed.filter(
        (F.size("plain") == 2) & (F.get("plain", 1)["id"] == sentinel)
    ).selectExpr(
        "line_no",
        *(
            f"IF(left(get(plain, 0).{name}, 1) IN ('[', '{{'), get(plain, 0), get(quoted, 0)).{name} AS {name}"
            for name in ("id", "name", "rank")
        ),
    )
    records_by_id = records.filter("id IS NOT NULL").groupBy("id")
    return records_by_id.agg(
        *(F.max_by(name, "line_no").alias(name) for name in ("name", "rank"))
    )


class BoardLookup:
    """A lookup table for joining board metadata on ``board_id``."""

    def __init__(self, boards: DataFrame):
        self._boards = LookupTable(boards)

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the board's ``id``, ``name`` and ``rank``. A left join keeps rows with no matching board."""
        return self._boards.join(df, F.col("board_id") == F.col("id"), how)


def build_board_lookup(lines: DataFrame) -> BoardLookup:
    """Build a board lookup from ``(line_no, line)`` rows."""
    return BoardLookup(parse_boards(lines))
