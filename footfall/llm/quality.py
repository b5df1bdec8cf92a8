"""Quality rules for documents and for the hosts that they come from, with built-in functions only.

Each document is held against a few rules. A host whose documents fail far more often than those of
a typical host is blocked as a whole, since its other pages are rarely better. Failure rates are first
shrunk towards a beta prior fitted to all hosts, so that a small host is not blocked by bad luck.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import join_sparse, let, nest_row
from footfall.operators.lookup import LookupTable
from footfall.storage.scratch import checkpoint

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW = 3
_URL_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Limits for one document, and the share of the typical pass rate that a host must reach."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.25
    max_dup_line_share: float = 0.5
    min_relative_pass_rate: float = 0.5

    def base_failed(self) -> Column:
        """Too short, or mostly made of repeated phrases."""
        repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return (F.col("n_words") < self.min_words) | repetitive

    def any_failed(self) -> Column:
        symbols = F.col("n_symbols") > self.max_symbols_per_word * F.col("n_words")
        lines = F.col("n_dup_lines") > self.max_dup_line_share * F.col("n_lines")
        return self.base_failed() | symbols | lines


@dataclass(frozen=True)
class BetaPrior:
    """Host failure rates around ``mean``; the prior weighs as much as ``strength`` documents."""

    mean: float
    strength: float

    def shrink(self, failures: Column, documents: Column) -> Column:
        return (failures + self.mean * self.strength) / (documents + self.strength)


def evaluate_document_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """``doc_id``, the ``MEASURES``, ``base_failed``, ``kept`` and the host's verdict, row for row.

    The column ``host`` holds host names or URLs. A document is kept if it passes every rule and its
    host is not blocked. A null or empty text has no words and fails. A document without a host is
    judged alone. Every row counts, repeated or without an id. Other columns are ignored.
    """
    return _with_quality_verdicts(docs, rules, host).select(
        "doc_id",
        *QUALITY_METRICS,
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_blocked"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """The rows that :func:`judge_documents` keeps, with all their columns."""

    def name(doc_id: Column) -> Column:
        return F.coalesce(doc_id.cast("string"), F.lit("")).alias("name")

    row = F.col("row")
    rejected = (
        _with_quality_verdicts(docs, rules, host)
        .filter("NOT kept")
        .select(name(F.col("doc_id")), "content")
        .distinct()
    )
    rows = nest_row(docs).select(
        "row",
        name(row["doc_id"]),
        _content_fingerprint(row["text"], row[host]).alias("content"),
    )
    return join_sparse(rows, rejected, ["name", "content"], "left_anti").select("row.*")


def evaluate_hosts(
    outcomes: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """``(host, documents, failures, failure_rate, blocked)`` from one ``(host, failed)`` per document."""
    hosts = checkpoint(
        outcomes.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(F.count("*").alias("documents"), F.count_if("failed").alias("failures"))
    )
    prior = fit_beta_prior(hosts)
    rate = prior.shrink(F.col("failures"), F.col("documents"))
    blocked = 1 - rate < rules.min_relative_pass_rate * (1 - prior.mean)
    return hosts.withColumns({"failure_rate": rate, "blocked": blocked})


def fit_beta_prior(
    hosts: DataFrame, weakest: float = 2.0, strongest: float = 1000.0
) -> BetaPrior:
    """Match the moments of ``failures / documents`` over all hosts, less the sampling noise in them.

    Every host counts once, so a giant one does not set the norm for all others.
    """
    rate = F.col("failures") / F.col("documents")
    moments = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    # Rounding hides the order in which the sums were taken.
    mean, variance, noise = (round(moment or 0.0, 12) for moment in moments)
    if mean in (0, 1) or noise == 1:
        return BetaPrior(mean, strongest)
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    strength = 1 / correlation - 1 if correlation > 0 else strongest
    return BetaPrior(mean, min(max(strength, weakest), strongest))


def normalize_host(host_or_url: Column) -> Column:
    """The host in lower case, without scheme, user, ``www.``, port or path; null if there is none."""
    return F.nullif(
        F.regexp_extract(F.lower(F.trim(host_or_url)), _URL_HOST_PATTERN, 1), F.lit("")
    )


def compute_text_metrics(text: Column) -> Column:
    """A struct of the ``MEASURES`` and ``n_lines`` for a non-null text, in O(n log n).

    Lines count only if they hold a word, and ``n_dup_lines`` are those equal to an earlier one.
    ``n_repeat_words`` are the words in any three-word window that the text holds more than once.
    """

    def measures(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > _WINDOW, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    all_words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    return let(
        all_words, lambda words: let(all_lines, lambda lines: measures(words, lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorts plain numbers to find windows with equal hashes, then compares the words of just those."""

    def window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW)]

    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW)
    hashed = F.transform(
        starts,
        lambda start: F.shiftleft(F.hash(*window(start)).cast("long"), 32) + start,
    )
    suspects = F.transform(
        _filter_to_duplicate_keys(hashed, lambda entry: F.shiftright(entry, 32)),
        lambda entry: entry.bitwiseAND(0xFFFFFFFF).cast("int"),
    )
    spelled = F.transform(
        suspects,
        lambda start: F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        ),
    )
    covered = F.transform(
        _filter_to_duplicate_keys(spelled, lambda entry: entry["words"]),
        lambda entry: F.sequence(entry["start"], entry["start"] + _WINDOW - 1),
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _filter_to_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """The entries whose ``key``, by which they sort, is also the key of another entry."""

    def among(ordered: Column) -> Column:
        def has_equal(entry: Column, i: Column) -> Column:
            return (key(entry) == key(F.get(ordered, i - 1))) | (
                key(entry) == key(F.get(ordered, i + 1))
            )

        return F.filter(ordered, has_equal)

    return let(F.sort_array(entries), among)


def _content_fingerprint(text: Column, host: Column) -> Column:
    """Tells apart rows that share an id or have none."""
    return F.xxhash64(F.coalesce(text, F.lit("")), host)


def _with_quality_verdicts(
    docs: DataFrame, rules: QualityRules, host: str
) -> DataFrame:
    measured = docs.select(
        "doc_id",
        normalize_host(F.col(host)).alias("host"),
        _content_fingerprint(F.col("text"), F.col(host)).alias("content"),
        F.inline(F.array(compute_text_metrics(F.coalesce("text", F.lit(""))))),
    )
    measured = checkpoint(measured).withColumns(
        {"base_failed": rules.base_failed(), "failed": rules.any_failed()}
    )
    verdicts = evaluate_hosts(measured, rules).selectExpr(
        "host AS judged", "failure_rate", "blocked"
    )
    return (
        LookupTable(verdicts)
        .join(measured, F.col("host") == F.col("judged"), "left")
        .withColumnRenamed("failure_rate", "host_failure_rate")
        .withColumn("host_blocked", F.coalesce("blocked", F.lit(False)))
        .withColumn("kept", ~F.col("failed") & ~F.col("host_blocked"))
    )
