"""Tests for MinHash near-duplicate clustering against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from footfall.llm.minhash import MinHash, drop_near_duplicates, cluster_near_duplicates
from footfall.llm.queries import near_duplicates
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_documents,
    replace_words,
    make_unique_words,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal


def shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_clusters(texts, width):
    shingle_sets, labels = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


@pytest.mark.parametrize(("width", "block_members"), [(2, 8), (5, 1024)])
def test_clusters_match_brute_force(spark, width, block_members):
    base_words = make_unique_words(1, 120)
    chain_words = make_unique_words(2, 400)
    boundary_words = make_unique_words(3, 99 + width)
    long_doc_words = make_unique_words(4, 60_000)
    outlier_words = replace_words(base_words, "outlier", 16)
    word_lists = [
        *(replace_words(base_words, n, n % 14) for n in range(90)),
        *(replace_words(outlier_words, n, 1) for n in range(6)),
        *(chain_words[start : start + 100] for start in range(0, 300, 8)),
        *(boundary_words, boundary_words[:-20], boundary_words[21:]),
        *(long_doc_words, replace_words(long_doc_words, 0, 50)),
    ]
    edge_cases = [
        None,
        "",
        " \n",
        "One",
        "ONE\t",
        "É",
        "é",
        "a b a b a",
        "b a b",
        "a\xa0b",
        *["so many copies"] * 80,
    ]
    texts = [*edge_cases, *map(" ".join, word_lists)]
    clusters = cluster_near_duplicates(
        make_documents(spark, texts), MinHash(width, block_members=block_members)
    )
    assert_rows_equal(clusters, brute_force_clusters(texts, width))


def test_sample_corpus_clusters_match_brute_force(spark, medium_data):
    texts = (
        pq.read_table(f"{medium_data}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert_rows_equal(
        near_duplicates(spark, medium_data), brute_force_clusters(texts, 2)
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimates_are_corrected_for_collisions(bits):
    minhash = MinHash(shingle_words=1, permutations=4096, bits=bits)
    words = make_unique_words(5, 600)
    texts = [" ".join(words[shift : shift + 300]) for shift in (0, 33, 100, 300)]
    signatures = minhash.sketch(
        pa.record_batch({"doc_id": [0, 1, 2, 3], "text": texts})
    )[-1]
    assert len(signatures[0]) == 4096 * bits // 8
    bit_planes = minhash.unpack(signatures)
    assert np.allclose(
        minhash.estimate(bit_planes[0], bit_planes), [1, 0.8, 0.5, 0], atol=0.05
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark, join_mode):
    text = " ".join(make_unique_words(6, 200))
    rows = [
        (3, text),
        (3, text),
        (5, f"{text} more"),
        (None, text),
        (7, None),
        (7, "b"),
        (7, "a"),
        (8, None),
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        [(3, text), (None, text), (7, "b"), (8, None)],
    )


def test_empty_input_returns_no_clusters(spark):
    assert_rows_equal(cluster_near_duplicates(make_documents(spark, [])), [])
