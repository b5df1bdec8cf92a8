"""Detect and redact PII using only built-in functions, in a single pass with no shuffle.

Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are always
flagged. Gradient-boosted trees detect PII that needs both format and context: obfuscated addresses, national
phone numbers, mistyped card numbers, account and identity numbers, dates of birth, passwords and keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import let, nest_row, unnest_with_text
from footfall.llm.pii_candidates import KINDS, candidates
from footfall.llm.pii_model import SpanModel, default_span_model
from footfall.llm.spans import replace_spans, prefix_scan
from footfall.operators.lines import with_computed_columns


def find_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return ``(doc_id, spans)`` for each input row. A span has a ``kind``, ``start``, ``end`` and ``certain`` flag.

    Positions are code point offsets with exclusive ends. Spans are sorted by start, kind and end. ``certain``
    spans may overlap; a model-predicted span is dropped if another span contains it. Null and empty texts
    have no spans. Duplicate rows and null ids are processed normally, and other columns are ignored.
    """
    annotated_docs = _with_spans(docs.select("doc_id", "text"), model)
    sorted_spans = F.sort_array(
        F.transform(
            "spans",
            lambda span: _select_fields(span, "start", "kind", "end", "certain"),
        )
    )
    named_spans = F.transform(
        sorted_spans,
        lambda span: _select_fields(
            span.withField("kind", _kind_name(span)), "kind", "start", "end", "certain"
        ),
    )
    return annotated_docs.select("row.doc_id", named_spans.alias("spans"))


def redact_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return ``docs`` with each span from :func:`find_pii` replaced by a tag such as ``[EMAIL]``.

    ``n_chars`` is updated to match the text. Rows without spans, including those with null text, are unchanged.
    """
    annotated_docs = _with_spans(docs, model)

    def trim_overlaps(running_max_end: Column) -> Column:
        trimmed = F.transform(
            "spans",
            lambda span, i: span.withField(
                "byte_start",
                F.greatest(span["byte_start"], F.get(running_max_end, i - 1)),
            ),
        )
        return F.filter(trimmed, lambda span: span["byte_start"] < span["byte_end"])

    disjoint_spans = F.when(
        F.size("spans") > 0,
        let(prefix_scan(F.col("spans.byte_end"), F.greatest), trim_overlaps),
    )
    redacted_text = replace_spans(
        F.col("row.text"),
        disjoint_spans,
        lambda span: F.format_string("[%s]", F.upper(_kind_name(span))),
    )
    return unnest_with_text(annotated_docs, redacted_text)


def _with_spans(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """Return each ``row`` with its ``spans``, sorted so that a span follows every span that contains it."""
    model = model or default_span_model(docs.sparkSession)

    def to_sortable_span(candidate: Column) -> Column:
        span = candidate["span"]
        return F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("longest_first"),
            (~candidate["certain"]).alias("certain_first"),
            *(candidate[name].alias(name) for name in ("kind", "certain")),
            *(span[name].alias(name) for name in ("end", "byte_start", "byte_end")),
        )

    def drop_nested_predictions(spans: Column) -> Column:
        def filter_spans(running_max_end: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: span["certain"]
                | (i == 0)
                | (span["end"] > F.get(running_max_end, i - 1)),
            )

        return let(prefix_scan(spans["end"], F.greatest), filter_spans)

    rows = with_computed_columns(
        nest_row(docs), proposed=candidates(F.coalesce("row.text", F.lit("")))
    )
    rows = rows.withColumn(
        "accepted",
        F.sort_array(
            F.transform(F.filter("proposed", model.accepts), to_sortable_span)
        ),
    )
    return with_computed_columns(
        rows, spans=let(F.col("accepted"), drop_nested_predictions)
    ).select("row", "spans")


def _kind_name(span: Column) -> Column:
    return F.lit(list(KINDS))[span["kind"]]


def _select_fields(struct: Column, *names: str) -> Column:
    return F.struct(*(struct[name].alias(name) for name in names))
