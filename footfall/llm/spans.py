"""Finding and replacing spans of a text with built-in functions, inside its row."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.llm.frames import let


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The inclusive prefix scan of an array under an associative ``combine``, in O(n log n)."""

    def widen(so_far: Column, power: Column) -> Column:
        step = F.pow(F.lit(2), power).cast("int")
        return F.transform(
            so_far,
            lambda value, i: F.when(i < step, value).otherwise(
                combine(so_far[i - step], value)
            ),
        )

    def scan(given: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(given) + 1).cast("int")), given, widen
        )

    return let(values, scan)


def match_spans(text: Column, pattern: str, context: int) -> Column:
    """The leftmost non-overlapping matches of a pattern that never matches the empty string.

    Each is a struct of its ``value``, its ``start`` and ``end`` in code points, its ``byte_start`` and
    ``byte_end`` in UTF-8, and up to ``context`` characters ``before`` and ``after`` it, as far as the
    neighbouring matches.
    """

    def located(values: Column, gaps: Column) -> Column:
        def ends(measure: Callable[[Column], Column]) -> Column:
            return prefix_scan(
                F.transform(values, lambda value, i: measure(gaps[i]) + measure(value)),
                operator.add,
            )

        def spans(chars: Column, octets: Column) -> Column:
            return F.transform(
                values,
                lambda value, i: F.struct(
                    value.alias("value"),
                    (chars[i] - F.length(value)).alias("start"),
                    chars[i].alias("end"),
                    (octets[i] - F.octet_length(value)).alias("byte_start"),
                    octets[i].alias("byte_end"),
                    F.substring(gaps[i], -context, context).alias("before"),
                    F.substring(gaps[i + 1], 1, context).alias("after"),
                ),
            )

        return let(
            ends(F.length),
            lambda chars: let(
                ends(F.octet_length), lambda octets: spans(chars, octets)
            ),
        )

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(
        matches,
        lambda values: F.when(F.size(values) == 0, F.array()).otherwise(
            let(F.split(text, pattern), lambda gaps: located(values, gaps))
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """``text`` with ``replacement(span)`` in place of each span, or null if ``spans`` is null.

    ``spans`` is an ordered array of disjoint structs with a ``byte_start`` and ``byte_end`` in UTF-8.
    Bytes can be sliced directly, so the time stays linear however many spans a text has.
    """

    def replaced(data: Column, cuts: Column) -> Column:
        def after(index: Column, end: Column) -> Column:
            start = F.coalesce(F.get(cuts, index)["byte_end"], F.lit(0))
            return data.substr(start + 1, end - start).cast("string")

        parts = F.transform(
            cuts,
            lambda span, i: F.concat(
                after(i - 1, span["byte_start"]), replacement(span)
            ),
        )
        return F.concat(
            F.array_join(parts, ""), after(F.array_size(cuts) - 1, F.length(data))
        )

    encoded = text.cast("binary")
    return let(
        spans,
        lambda cuts: F.when(
            cuts.isNotNull(), let(encoded, lambda data: replaced(data, cuts))
        ),
    )
