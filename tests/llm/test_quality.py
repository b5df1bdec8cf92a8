"""Tests for text quality metrics against a pure-Python reference, and for host-level filtering."""

import random
from collections import Counter

import numpy as np
import pytest

from footfall.llm.quality import (
    QUALITY_METRICS,
    drop_low_quality,
    fit_beta_prior,
    evaluate_document_quality,
)
from footfall.llm.queries import quality_verdicts, read_corpus_table
from tests.llm.support import (
    assert_no_python_udfs,
    make_unique_words,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal

SCHEMA = "doc_id long, text string, source string"
CLEAN_TEXT = " ".join(make_unique_words(0, 50))


def expected_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * n_repeated_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    repeated_words = make_unique_words(1, 15)
    texts = [
        None,
        "",
        " \n\n",
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x\r\nx\nx\r\n \n ",
        "😀\xa0#|",
        CLEAN_TEXT,
    ]
    texts += [
        " ".join(repeated_words + make_unique_words(2, n_unique) + repeated_words)
        for n_unique in (29, 30)
    ]
    texts += [
        "".join(rng.choices("ab#é \n\t", k=size))
        for size in (*range(0, 400, 10), 400_000)
    ]
    quality_df = evaluate_document_quality(
        table(spark, SCHEMA, [(n, text, None) for n, text in enumerate(texts)])
    )
    assert_no_python_udfs(quality_df)
    assert_rows_equal(
        quality_df.select("doc_id", *QUALITY_METRICS, "base_failed"),
        [(n, *expected_quality_metrics(t)) for n, t in enumerate(texts)],
    )


def test_blocks_low_quality_host_but_not_host_with_small_sample(spark):
    def make_host_rows(source, n_passing, n_failing):
        return [(CLEAN_TEXT, source)] * n_passing + [("junk", source)] * n_failing

    rows = [row for n in range(40) for row in make_host_rows(f"good{n}.example", 18, 2)]
    rows += make_host_rows("https://WWW.spam.example:80/a", 5, 20) + make_host_rows(
        "spam.example", 0, 25
    )
    rows += make_host_rows("tiny.example", 1, 2) + make_host_rows(None, 1, 30)
    quality_df = evaluate_document_quality(
        table(spark, SCHEMA, [(n, *row) for n, row in enumerate(rows)])
    )
    clean_df = quality_df.filter(
        "NOT base_failed AND NOT (host LIKE 'good%' AND kept) IS TRUE"
    )
    expected = [("spam.example", False), ("tiny.example", True), (None, True)]
    assert_rows_equal(clean_df.select("host", "kept").distinct(), expected)


def test_quality_filter_agrees_with_sample_corpus_labels(spark, large_data):
    labelled_df = quality_verdicts(spark, large_data).join(
        read_corpus_table(spark, large_data, "labels"), "doc_id"
    )
    long_docs_df = labelled_df.filter("n_words >= 50").selectExpr(
        "quality", "int(kept)"
    )
    retention_by_label = dict(long_docs_df.groupBy("quality").avg("kept").collect())
    assert (
        retention_by_label[1] >= 0.98 and retention_by_label[0] <= 0.1
    ), retention_by_label


def test_recovers_beta_prior_from_noisy_rates(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 5000)
    counts = zip(sizes.tolist(), rng.binomial(sizes, rng.beta(4, 16, 5000)).tolist())
    prior = fit_beta_prior(table(spark, "documents long, failures long", counts))
    assert (prior.mean, prior.strength) == (
        pytest.approx(0.2, abs=0.01),
        pytest.approx(20, rel=0.2),
    )


def test_drop_low_quality_evaluates_every_row_and_preserves_schema(spark, join_mode):
    symbol_heavy_text, duplicate_lines = CLEAN_TEXT.replace(" ", "# "), "\n".join(
        f"{word}\nmenu\nhome\nmenu" for word in make_unique_words(3, 20)
    )
    valid_rows = [(1, CLEAN_TEXT, "a"), (1, CLEAN_TEXT, "a"), (None, CLEAN_TEXT, None)]
    rejected_rows = [
        (1, "junk", "a"),
        (None, None, None),
        (2, "", "b"),
        (3, symbol_heavy_text, "c"),
        (4, f"{CLEAN_TEXT} {duplicate_lines}", "d"),
    ]
    docs_df = with_conflicting_columns(table(spark, SCHEMA, valid_rows + rejected_rows))
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows_equal(filtered_df.select("doc_id", "text", "source"), valid_rows)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(evaluate_document_quality(table(spark, SCHEMA, [])), [])
