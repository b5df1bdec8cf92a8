"""Vectorized encoding and hashing of words and n-grams for batches of texts.

Words are split on ASCII whitespace, and only A-Z is lowercased.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class Words(NamedTuple):
    """One integer per word for a batch of texts. Text ``i`` spans ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def by_text(self) -> list[np.ndarray]:
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]


def dictionary_encode_words(texts: pa.Array) -> tuple[Words, pa.Array]:
    """Return each word's dictionary index and the dictionary of distinct words."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    bounds = word_lists.offsets.to_numpy()
    # Leading or trailing whitespace produces empty strings when splitting.
    empty_pos = np.flatnonzero(indices == pc.index(encoded.dictionary, "").as_py())
    return (
        Words(
            np.delete(indices, empty_pos), bounds - np.searchsorted(empty_pos, bounds)
        ),
        encoded.dictionary,
    )


def hash_words(texts: pa.Array) -> Words:
    """Return a 64-bit hash of each word that is deterministic across tasks."""
    words, dictionary = dictionary_encode_words(texts)
    word_bytes = dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes))
    return Words(hashes[words.values], words.bounds)


def hash_ngrams(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``ngram_size`` values."""
    count = max(len(values) - ngram_size + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(ngram_size):
        hashes *= _GOLDEN
        hashes += values[offset : offset + count]
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
