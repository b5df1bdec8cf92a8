"""Tests for packing plans against known optima, and for lossless round trips of packed sequences."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from footfall.llm.cutting_stock import plan_patterns, price_patterns
from footfall.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_documents,
    make_unique_words,
    table,
    vocabulary_path,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

VOCABULARY = "byte_bpe_50k.json"


def count_packed_lengths(plan):
    return Counter(
        length for pattern, count in plan.items() for length in pattern * count
    )


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def test_column_generation_finds_optimum_missed_by_greedy_packing():
    # Worst case for first-fit decreasing: it uses 11 sequences for every 9 in the optimal plan.
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert plan_patterns(histogram, 100, max_pricings=0).total() == 1100
    assert plan_patterns(histogram, 100) == {(51, 26, 23): 600, (27, 27, 23, 23): 300}


def test_pricing_matches_brute_force_optimum():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 5, 8, 13])
    patterns = np.array(
        [
            counts
            for counts in product(range(10), repeat=4)
            if 0 < lengths @ counts <= 29
        ]
    )
    for prices in rng.normal(size=(50, 4)):
        assert price_patterns(lengths, prices, 29)[0] @ prices == pytest.approx(
            (patterns @ prices).max()
        )


@pytest.mark.parametrize("seed", range(20))
def test_plan_assigns_each_piece_exactly_once(seed):
    rng = random.Random(seed)
    histogram = Counter(
        {rng.randint(1, 64): rng.choice([1, 2, 7, 1000]) for _ in range(2 * seed)}
    )
    plan = plan_patterns(histogram, 64)
    assert count_packed_lengths(plan) == histogram and all(
        sum(pattern) <= 64 for pattern in plan
    )


@pytest.mark.parametrize("lengths", ["varied", "just over half"])
def test_packs_every_token_exactly_once(spark, lengths):
    texts = (
        [" ".join(make_unique_words(n, n % 40)) for n in range(200)]
        if lengths == "varied"
        else [" a" * 35] * 200
    )
    texts += [None, "", " a" * 63, " a" * 64, " ".join(make_unique_words("long", 3000))]
    packed_df = pack_documents(
        make_documents(spark, texts).coalesce(2), VOCABULARY, capacity=64
    )
    pieces = packed_df.collect()
    tokenizer = Tokenizer.from_file(vocabulary_path(VOCABULARY))

    tokens_by_document = defaultdict(list)
    tokens_by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(tokens_by_document[piece.doc_id])
            and piece.length == len(unpack_token_ids(piece.ids)) > 0
        )
        tokens_by_document[piece.doc_id] += unpack_token_ids(piece.ids)
    assert tokens_by_document == {
        n: [*tokenizer.encode(text or "").ids, 0] for n, text in enumerate(texts)
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(tokens_by_sequence[piece.sequence_id])
        assert piece.doc_tokens == len(tokens_by_document[piece.doc_id])
        tokens_by_sequence[piece.sequence_id] += unpack_token_ids(piece.ids)
    assert max(map(len, tokens_by_sequence.values())) == 64
    assert sum(piece.length for piece in pieces) >= 0.98 * 64 * len(tokens_by_sequence)
    for sequence in assemble_sequences(packed_df, 64, pad_id=7).collect():
        ids = tokens_by_sequence[sequence.sequence_id]
        assert unpack_token_ids(sequence.ids) == ids + [7] * (
            0 if len(ids).bit_count() == 1 else 64 - len(ids)
        )


def test_packs_duplicate_rows_and_null_ids(spark):
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [(2, "a"), (1, "a"), (1, "a"), (None, "a")])
    )
    packed_df = pack_documents(docs_df.coalesce(1), VOCABULARY)
    assert_rows_equal(
        packed_df.select("doc_id", "sequence_id", "offset"),
        [(None, 0, 0), (1, 0, 2), (1, 0, 4), (2, 0, 6)],
    )


def test_empty_input_returns_no_pieces(spark):
    assert_rows_equal(pack_documents(make_documents(spark, []), VOCABULARY), [])
