"""Tests for chaining against quadratic dynamic programming, and passage deduplication against brute-force window scans."""

import random
from collections import Counter
from difflib import SequenceMatcher
from itertools import accumulate, combinations, pairwise, product

import numpy as np
import pytest

from footfall.llm import passages
from footfall.llm.chaining import align, find_collinear_chains
from footfall.llm.holders import SourceBigramIndex
from footfall.llm.passages import (
    cut_repeated_passages,
    drop_repeated_passages,
    find_repeated_passages,
)
from footfall.llm.screening import may_match
from footfall.llm.words import Words
from tests.llm.support import (
    make_documents,
    replace_words,
    make_unique_words,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal


def test_first_chain_has_highest_score():
    rng, reward = random.Random(0), 40
    for _ in range(50):
        anchors = sorted({(rng.randrange(150), rng.randrange(150)) for _ in range(60)})
        best_scores = []
        for x, y in anchors:
            gains = [
                score - (x - a) - (y - b)
                for score, (a, b) in zip(best_scores, anchors)
                if a < x and b < y
            ]
            best_scores.append(reward + max([0, *gains]))
        chains = list(find_collinear_chains(anchors, reward))
        assert sorted(anchor for chain in chains for anchor in chain) == anchors
        assert all(
            a < x and b < y for chain in chains for (a, b), (x, y) in pairwise(chain)
        )
        assert reward * len(chains[0]) - sum(chains[0][-1]) + sum(chains[0][0]) == max(
            best_scores
        )


def test_locates_near_duplicate_passage_in_both_documents(spark):
    passage = make_unique_words(0, 120)
    near_duplicate = [
        *passage[:30],
        "changed",
        *passage[31:60],
        "two",
        "more",
        *passage[60:90],
        *passage[93:],
    ]
    texts = [
        make_unique_words(1, 70) + passage + make_unique_words(2, 10),
        make_unique_words(3, 5) + near_duplicate + make_unique_words(4, 200),
    ]
    assert_rows_equal(
        find_repeated_passages(make_documents(spark, map(" ".join, texts))),
        [(1, 0, 5, 124, 70, 190, 116)],
    )


def best_alignment(words, source):
    """Return ``(start, end, matched)`` for the highest-scoring span. Assumes all edits are substitutions."""
    cumulative_matches = [0, *accumulate(a == b for a, b in zip(words, source))]
    spans = (
        (start, end, cumulative_matches[end] - cumulative_matches[start])
        for start, end in combinations(range(len(cumulative_matches)), 2)
    )
    return max(
        spans,
        key=lambda span: (3 * span[2] - 2 * (span[1] - span[0]), span[0] - span[1]),
    )


def make_near_duplicates(trials):
    """Yield passages of 50 to 100 words, each with a synthetic near-duplicate (80 to 95% identity) and its aligned range."""
    for size, edit_percent, trial in product(
        (50, 60, 80, 100), (5, 10, 15, 20), range(trials)
    ):
        seed = f"{size} {edit_percent} {trial}"
        passage = make_unique_words(seed, size)
        near_duplicate = replace_words(passage, seed, size * edit_percent // 100)
        start, end, matched = best_alignment(near_duplicate, passage)
        if end - start >= 50 and matched >= 0.8 * (end - start):
            yield passage, near_duplicate, range(start, end)


def find_false_negatives(spark, texts, expected):
    """Return the IDs of documents with ``expected`` word positions that no detected passage covers."""
    uncovered = {doc_id: set(positions) for doc_id, positions in expected.items()}
    for match in find_repeated_passages(
        make_documents(spark, map(" ".join, texts))
    ).collect():
        assert match.end - match.start >= 50 and match.matched >= 0.8 * (
            match.end - match.start
        )
        uncovered[match.doc_id] -= set(range(match.start, match.end))
    return [doc_id for doc_id, positions in uncovered.items() if positions]


def test_finds_every_near_duplicate_aligned_by_brute_force(spark):
    texts, expected = [], {}
    for n, (passage, near_duplicate, positions) in enumerate(make_near_duplicates(25)):
        texts += [
            make_unique_words(f"before {n}", n % 70) + passage,
            near_duplicate + make_unique_words(f"after {n}", 30),
        ]
        expected[len(texts) - 1] = positions
    false_negatives = find_false_negatives(spark, texts, expected)
    assert not false_negatives, f"{len(false_negatives)} of {len(expected)}"


def test_finds_near_duplicate_with_evenly_spaced_edits(spark):
    passage = make_unique_words(0, 54)
    near_duplicate = [
        "changed" if n % 5 == 4 else word for n, word in enumerate(passage)
    ]
    assert_rows_equal(
        find_repeated_passages(
            make_documents(spark, map(" ".join, [passage, near_duplicate]))
        ),
        [(1, 0, 0, 54, 0, 54, 44)],
    )


def test_finds_near_duplicate_despite_earlier_partial_match(spark):
    passage = make_unique_words(0, 60)
    texts = [passage[:45], passage, [*passage[:30], "changed", *passage[31:]]]
    assert_rows_equal(
        find_repeated_passages(make_documents(spark, map(" ".join, texts))),
        [(2, 1, 0, 60, 0, 60, 59)],
    )


@pytest.mark.parametrize("tile_words", [1_000_000, 300])
def test_finds_near_duplicates_when_every_seed_occurs_in_many_earlier_documents(
    spark, monkeypatch, tile_words
):
    monkeypatch.setattr("footfall.llm.passages._TILE_WORDS", tile_words, raising=False)
    texts, expected = [], {}
    for n, (passage, near_duplicate, positions) in enumerate(make_near_duplicates(4)):
        for copy_index, start in product(range(12), range(0, len(passage) - 10, 20)):
            texts.append(
                passage[start : start + 30]
                + make_unique_words(f"holder {n} {copy_index} {start}", 40)
            )
        texts += [
            make_unique_words(f"before {n}", n) + passage,
            near_duplicate + make_unique_words(f"after {n}", 30),
        ]
        expected[len(texts) - 1] = positions
    false_negatives = find_false_negatives(spark, texts, expected)
    assert not false_negatives, f"{len(false_negatives)} of {len(expected)}"


def test_shuffle_size_per_pass_stays_below_input_size(spark, monkeypatch):
    rng = random.Random(2)
    phrases = [make_unique_words(f"phrase {n}", 4) for n in range(1500)]
    passage = make_unique_words(0, 60)
    texts = [
        [word for phrase in rng.sample(phrases, 25) for word in phrase]
        for _ in range(150)
    ]
    texts = list(
        map(
            " ".join,
            [*texts, passage[:45], passage, [*passage[:30], "changed", *passage[31:]]],
        )
    )
    texts += [" ".join(make_unique_words(f"alone {n}", 300)) for n in range(85)]
    make_tiles, shuffle_bytes = passages._tiles, []

    def record_shuffle_bytes(*args):
        tiles_df = make_tiles(*args)
        shuffle_bytes.append(tiles_df.selectExpr("sum(length(coded))").first()[0])
        return tiles_df

    monkeypatch.setattr(passages, "_tiles", record_shuffle_bytes)
    monkeypatch.setattr(passages, "_LEAST_PASS_BYTES", 1, raising=False)
    monkeypatch.setattr("footfall.llm.anchors._BUCKET_BYTES", 100_000)
    assert_rows_equal(
        find_repeated_passages(make_documents(spark, texts)),
        [(152, 151, 0, 60, 0, 60, 59)],
    )
    assert max(shuffle_bytes) < sum(map(len, texts)) < sum(shuffle_bytes) / 2


def test_screening_drops_spurious_seed_matches_and_keeps_near_duplicates():
    texts, tile_ids, word_to_id = [], [], {}
    for n, (passage, near_duplicate, _) in enumerate(make_near_duplicates(10)):
        texts += [
            passage,
            make_unique_words(f"left {n}", 50)
            + passage[10 : 14 + n % 25]
            + make_unique_words(f"right {n}", 50),
            near_duplicate,
        ]
        tile_ids += [n // 5] * 3
    word_ids = np.array(
        [
            word_to_id.setdefault(word, len(word_to_id))
            for text in texts
            for word in text
        ],
        np.uint32,
    )
    words = Words(word_ids, np.cumsum([0, *map(len, texts)]))
    all_docs_mask = np.ones(len(texts), bool)
    assert may_match(
        words, np.array(tile_ids), all_docs_mask, all_docs_mask, 4, 50
    ).tolist() == [False, False, True] * (len(texts) // 3)


def test_repeated_word_runs_with_large_gap_have_no_candidates():
    index = SourceBigramIndex([np.full(90, 1, np.uint32).tobytes()], 4, 50, 0.8)
    small_gap_words, large_gap_words = (
        np.array([1, 2, 1], np.uint32).repeat([31, gap, 31]) for gap in (5, 31)
    )
    assert [
        len(list(index.candidates(words, 0, 28, 1)))
        for words in (small_gap_words, large_gap_words)
    ] == [1, 0]


def test_alignment_matches_difflib():
    rng = random.Random(3)
    for n in range(500):
        words, source = (
            [sentinel, *rng.choices(range(2 + n % 20), k=rng.randrange(40))]
            for sentinel in (-1, -2)
        )
        expected = SequenceMatcher(
            None, words, source, autojunk=False
        ).get_matching_blocks()[:-1]
        assert [
            (run.start, run.source_start, run.matched)
            for run in align(words, source, [(0, 0)])
        ] == expected


def test_finds_near_duplicate_repeated_word_run_despite_earlier_shorter_runs(spark):
    texts = [make_unique_words(n, 20) + ["same"] * n for n in range(4, 40)]
    texts += [["same"] * 70, (["same"] * 19 + ["changed"]) * 12 + ["same"] * 19]
    assert not find_false_negatives(spark, texts, {len(texts) - 1: range(259)})


def test_removes_only_long_duplicates_and_leaves_no_shared_windows(spark):
    frequent, short, fragmented, first, second = (
        make_unique_words(n, size) for n, size in enumerate((50, 49, 60, 80, 80))
    )
    long = make_unique_words("long", 50_000)
    period = make_unique_words("period", 7)
    unchanged_docs = [
        frequent + make_unique_words(10, 20) + short,
        short + make_unique_words(11, 30),
        *(
            fragmented[start : start + 12] + make_unique_words(f"tile {start}", 30)
            for start in range(0, 56, 4)
        ),
        first + make_unique_words(12, 30) + second + make_unique_words(13, 30) + first,
        long,
        period * 30,
        ["same"] * 500,
        fragmented,
    ]
    unique_docs = [make_unique_words(f"own {n}", 40) for n in range(64)]
    duplicates = [
        fragmented,
        second + first,
        long[1000:40_000],
        period * 20,
        *[frequent] * 60,
    ]
    docs_with_duplicates = [
        words[: n % 40] + duplicate + words[n % 40 :]
        for n, (words, duplicate) in enumerate(zip(unique_docs, duplicates))
    ]
    texts = list(map(" ".join, unchanged_docs + docs_with_duplicates))

    result = sorted(cut_repeated_passages(make_documents(spark, texts)).collect())
    assert [split_words(row.text) for row in result] == unchanged_docs + unique_docs
    assert [row.text for row in result[: len(unchanged_docs)]] == texts[
        : len(unchanged_docs)
    ]
    assert [row.removed_words for row in result] == [0] * len(unchanged_docs) + list(
        map(len, duplicates)
    )
    assert (result[-1].n_passages, result[-1].source_ids) == (1, [0])
    deduplicated_docs = (split_words(row.text) for row in result)
    window_counts = Counter(
        w
        for words in deduplicated_docs
        for w in {hash(tuple(words[i : i + 50])) for i in range(len(words) - 49)}
    )
    assert max(window_counts.values()) == 1


def test_leaves_no_shared_windows_in_highly_repetitive_corpus(spark):
    rng = random.Random(1)
    phrases = [
        make_unique_words(n, size) for n, size in enumerate((1, 3, 9, 14, 20, 25, 31))
    ]
    doc_words = [
        [word for phrase in rng.choices(phrases, k=12) for word in phrase]
        for _ in range(60)
    ]
    for match in find_repeated_passages(
        make_documents(spark, map(" ".join, doc_words))
    ).collect():
        assert match.end - match.start >= 50 and match.matched >= 0.8 * (
            match.end - match.start
        )
        doc_words[match.doc_id][match.start : match.end] = [None] * (
            match.end - match.start
        )
    window_counts = Counter(
        w
        for words in doc_words
        for w in {tuple(words[i : i + 50]) for i in range(len(words) - 49)}
    )
    assert (
        max(count for window, count in window_counts.items() if None not in window) == 1
    )


def test_drop_repeated_passages_preserves_schema_and_null_or_empty_rows(
    spark, join_mode
):
    passage = " ".join(make_unique_words(0, 60))
    uppercase_passage = passage.encode().upper().decode().replace(" ", "\n")
    rows = [
        (1, passage),
        (1, passage),
        (2, f"ü\n{uppercase_passage} end "),
        (3, passage),
        (None, passage),
        (4, None),
        (5, ""),
    ]
    docs_df = with_conflicting_columns(
        table(
            spark,
            "doc_id long, text string, n_chars long",
            [(*row, None) for row in rows],
        )
    )
    deduplicated_df = drop_repeated_passages(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "n_chars"),
        [
            (1, passage, None),
            (2, "ü\nend ", 6),
            (None, passage, None),
            (4, None, None),
            (5, "", None),
        ],
    )


def test_preserves_whitespace_outside_removed_passages(spark):
    first, second, unique_text = (" ".join(make_unique_words(n, 60)) for n in range(3))
    texts = [
        first,
        second,
        f" \t{first}\r\n\U0001f600\xa0a  {unique_text}\x0b\n{second}\x0c",
    ]
    result_df = cut_repeated_passages(make_documents(spark, texts)).filter("doc_id = 2")
    assert list(map(tuple, result_df.collect())) == [
        (2, f" \t\U0001f600\xa0a  {unique_text}\x0b\n", 2, 120, [0, 1])
    ]


def test_empty_input_returns_no_passages(spark):
    assert_rows_equal(cut_repeated_passages(make_documents(spark, [])), [])
