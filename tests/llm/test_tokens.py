"""Tests for encoding, decoding and token counting against the tokenizers library."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from footfall.llm.bpe import StreamingDecoder, StreamingEncoder, decode, encode
from footfall.llm.token_counts import count_tokens
from footfall.llm.vocabulary import RunCache, Vocabulary, load_vocabulary
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_documents,
    make_unique_words,
    table,
    vocabulary_path,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

TEXT_FRAGMENTS = [
    *"aabeinst'  \n\t.,!12éÉİßΣς́\xa0　中文😀\x1c\x00\x85",
    "<|endoftext|>",
    "<|startoftext|>",
    "'re",
]


def make_edge_case_texts():
    rng = random.Random(1)
    latin_texts = [
        f"a{chr(code_point)}b {chr(code_point)}" for code_point in range(0x260)
    ]
    mixed_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(300)
    ]
    long_texts = [
        "a" * 1001,
        "".join(rng.choices("abcdeinst", k=2000)),
        "=" * 199,
        " ".join(make_unique_words(0, 8000)),
    ]
    return [None, "", " ", "\n\n", "x", *latin_texts, *mixed_texts, *long_texts]


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"], scope="module")
def path(request):
    return vocabulary_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_ids_and_decoded_text_match_reference(spark, path, library):
    rows = [*enumerate(make_edge_case_texts()), (None, "no id"), (4, "x")]
    encoded_df = encode(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows)).coalesce(2),
        path,
        with_decoded=True,
    )
    expected = [
        (
            n,
            ids := reference_token_ids(library, text),
            library.decode(ids, skip_special_tokens=False),
        )
        for n, text in rows
    ]
    assert_rows_equal(encoded_df, expected)


def test_token_counts_match_reference_across_chunk_boundaries(spark, path, library):
    rows = [
        *enumerate(make_edge_case_texts()),
        (None, "no id"),
        (None, "nor here"),
        (4, "another text"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows + rows[-5:])
    ).coalesce(2)
    count_rows = count_tokens(docs_df, path, chunk_bytes=37, block_chunks=5).collect()
    expected = [
        (n, len((text or "").encode()), len(reference_token_ids(library, text)))
        for n, text in rows
    ]
    assert_rows_equal([row[:3] for row in count_rows], expected)
    assert all(
        [0, *sorted(row.chunk_offsets[1:])] == row.chunk_offsets for row in count_rows
    )


def test_streaming_encoder_emits_incrementally_with_bounded_buffer(path, library):
    vocabulary = load_vocabulary(Path(path).read_text())
    rng = random.Random(2)
    for word in ("".join(rng.choices("aeinrst", k=3000)), "ha" * 700 + "h"):
        encoder, ids = StreamingEncoder(vocabulary), []
        for char in word:
            ids += encoder.feed(char.encode())
            assert len(encoder.pending) <= 2 * vocabulary.lookahead
        assert ids + vocabulary.merge(
            encoder.end_word(), ends_word=True
        ) == reference_token_ids(library, word)


def test_streaming_decoder_handles_arbitrary_ids_incrementally(path, library):
    decoder = StreamingDecoder(load_vocabulary(Path(path).read_text()))
    rng = np.random.default_rng(3)
    for ids in [
        *rng.integers(0, 300, (200, 12)),
        np.array(reference_token_ids(library, "😀中 é")),
        np.array([10**6, 5]),
    ]:
        text = (
            "".join(decoder.feed(token) for token in ids[:, None]) + decoder.end_text()
        )
        assert text == library.decode(ids.tolist(), skip_special_tokens=False)


def test_byte_level_encoding_round_trips(spark):
    path = vocabulary_path("byte_bpe_50k.json")
    texts = ["", " 😀 naïve\r\n<|endoftext|> "]
    encoded_df = encode(make_documents(spark, texts), path).union(
        table(spark, "doc_id long, ids array<int>", [(2, None)])
    )
    assert_rows_equal(
        decode(encoded_df.coalesce(1), path), [*enumerate(texts), (2, "")]
    )


def test_empty_input_returns_no_rows(spark):
    for operator in (encode, count_tokens):
        assert_rows_equal(operator(make_documents(spark, []), "word_bpe_49k.json"), [])


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(Path(vocabulary_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="not supported"):
        Vocabulary(json.dumps(config))


@pytest.mark.parametrize("limit", [0, 25, 1000])
def test_run_caching_and_eviction_do_not_change_results(limit):
    cache_misses = []
    rng = random.Random(2)
    words = [*make_unique_words(0, 60), "x" * 40]

    def uppercase_runs(runs):
        cache_misses.extend(runs)
        return [run.upper().encode() for run in runs]

    cache = RunCache(
        load_vocabulary(Path(vocabulary_path("byte_bpe_50k.json")).read_text()),
        uppercase_runs,
        limit,
    )
    for _ in range(40):
        texts = [
            " ".join(rng.choices(words, k=rng.randrange(12)))
            for _ in range(rng.randrange(3))
        ]
        output, offsets = cache.apply(pa.array(texts, pa.string()))
        assert [
            part.tobytes().decode() for part in np.split(output, offsets)[1:-1]
        ] == list(map(str.upper, texts))
    short_runs = [run for run in cache_misses if len(run) < 40]
    assert (len(short_runs) == len(set(short_runs))) == (limit == 1000)
