"""Near-duplicate document detection with b-bit MinHash (Li and König, 2010).

1. A single pass computes each text's LSH band keys and a packed signature of the low bits of its MinHash
   values. Documents with identical shingle sets are collapsed to one representative.
2. Documents that share a band key become candidates. Their Jaccard similarity is estimated from the
   signatures, corrected for chance collisions, and used to group them into candidate clusters.
3. Only texts in candidate clusters are shuffled. Their matches are verified on the full shingle sets.

There are no false positives. The false negative rate at exactly the threshold is a few per million.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from footfall.llm.frames import (
    select_id_and_text,
    prepare_join_side,
    join_sparse,
    nest_row,
    deduplicate_by_key,
)
from footfall.llm.linking import BLOCK_MEMBERS, find_spanning_edges
from footfall.llm.tasks import map_texts
from footfall.llm.words import hash_words, dictionary_encode_words, hash_ngrams, mix64
from footfall.operators.graphs import component_labels
from footfall.operators.lookup import aggregate_for_skew_join
from footfall.storage.scratch import checkpoint

_SKETCH_SCHEMA = "id long, bytes long, n_shingles long, digest binary, bands array<long>, signature binary"


@dataclass(frozen=True)
class MinHash:
    """Settings, sketching and similarity checks for b-bit MinHash.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. A shorter text is treated as a single shingle. Signatures store ``bits`` bits per
    permutation, and ``permutations`` must be a multiple of 64. Bands use as many rows as possible while
    the probability that a pair at the threshold shares no band stays at or below ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    permutations: int = 256
    bits: int = 2
    miss_rate: float = 1e-5
    block_members: int = BLOCK_MEMBERS

    @property
    def band_rows(self) -> int:
        def false_negative_rate(rows: int) -> float:
            return (1 - (self.percent / 100) ** rows) ** (self.permutations // rows)

        return max(
            (
                rows
                for rows in range(1, 33)
                if false_negative_rate(rows) <= self.miss_rate
            ),
            default=1,
        )

    @property
    def least_estimate(self) -> float:
        """Minimum estimated similarity for a candidate pair: five standard errors below the threshold."""
        collision_prob = 0.5**self.bits
        threshold = self.percent / 100
        match_prob = collision_prob + (1 - collision_prob) * threshold
        return threshold - 5 * math.sqrt(
            match_prob * (1 - match_prob) / self.permutations
        ) / (1 - collision_prob)

    def sketch(self, batch: pa.RecordBatch) -> list:
        """Compute the sketch columns for a batch of ``(doc_id, text)``."""
        shingle_sets = [
            _unique_sorted(
                hash_ngrams(words, max(1, min(self.shingle_words, len(words))))
            )
            for words in hash_words(batch["text"]).by_text()
        ]
        salts = mix64(np.arange(1, self.permutations + 1, dtype=np.uint64))
        multipliers = salts.astype(np.uint32)[:, None] | 1
        # The low bits of a product depend on few bits of the shingle, so mix the MinHash values first.
        min_hashes = mix64(
            np.array(
                [_compute_signature(shingles, multipliers) for shingles in shingle_sets]
            )
            + salts
        )
        rows = self.band_rows
        bands = (
            min_hashes[:, : self.permutations // rows * rows]
            .reshape(len(shingle_sets), -1, rows)
            .sum(axis=2)
        )
        bit_planes = [
            np.packbits((min_hashes >> bit & 1).astype(bool), axis=1)
            for bit in range(self.bits)
        ]
        return [
            batch["doc_id"],
            pc.binary_length(batch["text"]),
            [len(shingles) for shingles in shingle_sets],
            [xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
            list(bands.view(np.int64)),
            [signature.tobytes() for signature in np.hstack(bit_planes)],
        ]

    def unpack(self, signatures: list[bytes]) -> np.ndarray:
        """Unpack signatures into 64-bit words, indexed by document and bit plane."""
        return np.frombuffer(b"".join(signatures), np.uint64).reshape(
            len(signatures), self.bits, -1
        )

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from unpacked signatures, correcting for the 1 / 2^b collision rate."""
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(candidates ^ signature, axis=1)
        ).sum(axis=1)
        return 1 - mismatches / (self.permutations * (1 - 0.5**self.bits))

    def compare_signatures(
        self, signatures: list[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        bit_planes = self.unpack(signatures)
        min_similarity = self.least_estimate
        return (
            lambda index, candidates: self.estimate(
                bit_planes[index], bit_planes[candidates]
            )
            >= min_similarity
        )

    def compare_texts(
        self, texts: list[str]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        shingle_sets = _encode_shingles(texts, self.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingle_mask = np.zeros(
            max(shingles[-1] for shingles in shingle_sets) + 1, bool
        )

        def is_similar(index: int, candidates: np.ndarray) -> np.ndarray:
            shingle_mask[shingle_sets[index]] = True
            hits = shingle_mask[
                np.concatenate(
                    [shingle_sets[candidate] for candidate in candidates.tolist()]
                )
            ]
            shingle_mask[shingle_sets[index]] = False
            intersection = np.add.reduceat(
                hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
            )
            return 100 * intersection >= self.percent * (
                sizes[index] + sizes[candidates] - intersection
            )

        return is_similar


def cluster_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for each document.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that document. Text
    that is null or has no words has no shingles and no matches. Rows are deduplicated by id, keeping the
    text that sorts last. Rows with a null id never match and are always kept. Other columns are ignored.
    """
    return _build_clusters(
        deduplicate_by_key(select_id_and_text(docs), "doc_id", "text"), minhash
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that :func:`cluster_near_duplicates` flags as kept, with all their columns."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    duplicate_ids = (
        _build_clusters(select_id_and_text(docs), minhash)
        .filter("NOT kept")
        .select("doc_id")
    )
    rows = nest_row(docs).withColumn("doc_id", F.col("row.doc_id").cast("long"))
    return join_sparse(rows, duplicate_ids, ["doc_id"], "left_anti").select("row.*")


def _build_clusters(docs: DataFrame, minhash: MinHash) -> DataFrame:
    sketches = checkpoint(map_texts(docs, minhash.sketch, _SKETCH_SCHEMA))
    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    exact_duplicates = prepare_join_side(_find_identical_shingle_sets(valid_sketches))
    distinct_sketches = valid_sketches.join(exact_duplicates, "id", "left_anti")

    members, doc_stats = _band_buckets(distinct_sketches)
    candidate_edges = find_spanning_edges(
        members.join(doc_stats, "id").withColumn(
            "bytes", F.lit(minhash.permutations * minhash.bits // 8)
        ),
        sketches.selectExpr("id", "signature AS payload"),
        minhash.compare_signatures,
        minhash.block_members,
    )
    verified_edges = find_spanning_edges(
        component_labels(candidate_edges)
        .selectExpr("component AS group", "node AS id")
        .join(doc_stats, "id"),
        docs.toDF("id", "payload"),
        minhash.compare_texts,
        minhash.block_members,
    )
    components = prepare_join_side(component_labels(verified_edges))
    return (
        sketches.join(exact_duplicates, "id", "left")
        .selectExpr("id", "n_shingles", "coalesce(original, id) AS node")
        .join(components, "node", "left")
        .selectExpr(
            "id AS doc_id", "n_shingles", "coalesce(component, node) AS component_id"
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return ``(id, original)``, mapping each duplicate to the smallest id with the same shingle set."""
    groups = aggregate_for_skew_join(
        sketches, "digest", F.min("id").alias("original"), F.count("*").alias("size")
    )
    return (
        sketches.join(groups.filter("size > 1"), "digest")
        .filter("id > original")
        .select("id", "original")
    )


def _band_buckets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(group, id)`` for multi-document LSH buckets and ``(id, bytes, centrality)`` for their members.

    Near-duplicates collide in most bands, so buckets with identical members are deduplicated. Centrality
    counts a document's band collisions: the higher it is, the closer the document is to its cluster's centre.
    """
    banded = sketches.select("id", "bytes", F.explode("bands").alias("group"))
    buckets = (
        banded.groupBy("group")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("content"))
        .filter("size > 1")
        .groupBy("size", "content")
        .agg(
            F.min("group").alias("group"), F.sum(F.col("size") - 1).alias("collisions")
        )
    )
    members = checkpoint(
        banded.join(prepare_join_side(buckets.select("group", "collisions")), "group")
    )
    doc_stats = members.groupBy("id", "bytes").agg(
        F.sum("collisions").alias("centrality")
    )
    return members.select("group", "id"), prepare_join_side(doc_stats)


def _unique_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _compute_signature(
    shingles: np.ndarray, multipliers: np.ndarray, chunk_size: int = 1024
) -> np.ndarray:
    """Compute the minimum shingle hash under each permutation, in chunks that fit the CPU cache."""
    min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    values = shingles.astype(np.uint32)
    for start in range(0, len(values), chunk_size):
        np.minimum(
            min_hashes,
            (multipliers * values[start : start + chunk_size]).min(axis=1),
            out=min_hashes,
        )
    return min_hashes


def _encode_shingles(texts: list[str], width: int) -> list[np.ndarray]:
    """Dictionary-encode each text's shingle set as small, collision-free integer codes."""
    words, vocabulary = dictionary_encode_words(pa.array(texts))
    lengths, pad_id = np.diff(words.bounds), len(vocabulary)
    # Pad short texts to one full shingle.
    padded = np.insert(
        words.values,
        np.repeat(words.bounds[1:], np.maximum(width - lengths, 0)),
        pad_id,
    )
    codes = padded
    for offset in range(1, width):
        ngram_keys = codes[:-1].astype(np.int64) * (pad_id + 1) + padded[offset:]
        codes = pa.array(ngram_keys).dictionary_encode().indices.to_numpy()
    lengths = np.maximum(lengths, width)
    return [
        _unique_sorted(codes[end - length : end - width + 1])
        for length, end in zip(lengths, lengths.cumsum())
    ]
