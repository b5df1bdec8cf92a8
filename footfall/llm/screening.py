"""Prefilter, vectorised across tiles, that prunes segments sharing a seed with other texts only by chance.

Most segments are such false positives, and their share grows with the corpus. The filter uses the seed
extension test from :mod:`footfall.llm.holders`, so it has no false negatives. In an extension, a third of the
word bigrams are shared both before and after any block of bigrams. Each query segment can therefore skip its
longest block of indexed bigrams and its most frequent other ones, and check only the holders (earlier indexed
segments) that contain enough of the remaining rare bigrams.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from footfall.llm.holders import find_extendable_seeds, ranges
from footfall.llm.words import Words, run_start_mask, hash_ngrams, mix64

# A holder is a candidate if it contains this many of a segment's rare bigrams. Affects performance only.
_RARE_PAIRS = 4
# Segments that need more lookups per word bypass the filter, since the full search is faster for them.
_LOOKUPS_PER_WORD = 16
_LOOKUP_BATCH_SIZE = 250_000


def may_match(
    words: Words,
    tiles: np.ndarray,
    is_query: np.ndarray,
    holds: np.ndarray,
    seed_words: int,
    min_words: int,
) -> np.ndarray:
    """Return a mask of the query segments that may match an earlier segment in their tile flagged in ``holds``."""
    sizes = np.diff(words.bounds)
    index = _PairIndex(words, tiles, holds)
    positions = np.flatnonzero((index.counts > 0) & is_query.repeat(sizes))
    outside_block, longest_block = _outside_longest_block(
        positions, index.owners[positions], len(sizes)
    )
    min_shared = (min_words - 1 - longest_block + 2) // 3
    positions = index.rarest(positions[outside_block], min_shared)
    lookups = np.bincount(index.owners[positions], index.counts[positions], len(sizes))
    is_candidate = is_query & (
        (min_shared <= 0) | (lookups > _LOOKUPS_PER_WORD * sizes)
    )
    positions = positions[~is_candidate[index.owners[positions]]]
    for lookup_batch in _batch_slices(
        np.where(is_candidate, 0, lookups).cumsum()[index.owners[positions]]
    ):
        queries, holders = index.holders_of(
            positions[lookup_batch], np.minimum(min_shared, _RARE_PAIRS)
        )
        is_candidate |= np.bincount(queries, minlength=len(sizes)) > _LOOKUPS_PER_WORD
        queries, holders = (
            queries[~is_candidate[queries]],
            holders[~is_candidate[queries]],
        )
        for batch in _batch_slices(sizes[queries].cumsum()):
            lengths = sizes[queries[batch]]
            is_shared = index.has(
                holders[batch].repeat(lengths),
                ranges(words.bounds[queries[batch]], lengths),
            )
            comparison_ids = np.arange(len(lengths)).repeat(lengths)
            is_candidate[
                queries[batch][
                    comparison_ids[
                        find_extendable_seeds(
                            is_shared[:-1],
                            comparison_ids,
                            seed_words - 1,
                            min_words - 1,
                        )
                    ]
                ]
            ] = True
    return is_candidate


class _PairIndex:
    """Inverted index from each position's bigram to its earlier holders in the tile; ``counts`` gives their number."""

    def __init__(self, words: Words, tiles: np.ndarray, holds: np.ndarray):
        sizes = np.diff(words.bounds)
        n_words = len(words.values)
        self.owners = np.arange(len(sizes), dtype=np.int32).repeat(sizes)
        # A key's low bits store a position or segment id, and its high bits store the hash of a bigram and its tile.
        self._low = low_mask = np.uint64(2 ** max(n_words, len(sizes)).bit_length() - 1)
        self._pairs = mix64(tiles.astype(np.uint64)).repeat(sizes)
        self._pairs[:-1] ^= hash_ngrams(words.values, 2)
        self._pairs &= ~low_mask
        keys = np.sort(self._pairs | np.arange(n_words, dtype=np.uint64))
        is_run_start = run_start_mask(keys & ~low_mask)
        keys = keys[~(is_run_start & np.roll(is_run_start, -1))]
        bigrams = keys & ~low_mask
        positions = (keys & low_mask).view(np.int64)
        segment_ids = self.owners[positions]
        keys = bigrams | segment_ids.astype(np.uint64)
        is_new_key = run_start_mask(keys)
        is_indexed = is_new_key & holds[segment_ids]
        self._entries = keys[is_indexed]
        entry_offsets = is_indexed.cumsum() - is_indexed
        starts = np.maximum.accumulate(entry_offsets * run_start_mask(bigrams))
        self._starts, self.counts = np.zeros((2, n_words), np.int32)
        self._starts[positions], self.counts[positions] = (
            starts,
            np.maximum.accumulate(entry_offsets * is_new_key) - starts,
        )

    def rarest(self, positions: np.ndarray, min_shared: np.ndarray) -> np.ndarray:
        """Select the ``positions`` of each segment's rarest bigrams (prefix filtering).

        Enough are kept that a holder matching ``min_shared`` of all positions matches ``_RARE_PAIRS`` of these.
        """
        counts = np.bincount(self.owners[positions], minlength=len(min_shared))
        counts[counts < min_shared] = 0
        positions = positions[counts[self.owners[positions]] > 0]
        positions = positions[
            np.argsort(
                (self.owners[positions].astype(np.int64) << 32) - self.counts[positions]
            )
        ]
        return positions[
            np.arange(len(positions))
            >= (counts.cumsum() - counts + min_shared - _RARE_PAIRS).repeat(counts)
        ]

    def holders_of(
        self, positions: np.ndarray, min_shared: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of segments and holders sharing at least ``min_shared`` bigrams at ``positions``."""
        counts = self.counts[positions]
        holders = (
            self._entries[ranges(self._starts[positions], counts)] & self._low
        ).view(np.int64)
        match_keys = np.sort(
            (self.owners[positions].astype(np.int64) << 32).repeat(counts) | holders
        )
        run_starts = np.flatnonzero(run_start_mask(match_keys))
        match_keys = match_keys[
            run_starts[
                np.diff(run_starts, append=len(match_keys))
                >= min_shared[match_keys[run_starts] >> 32]
            ]
        ]
        return match_keys >> 32, match_keys & (2**32 - 1)

    def has(self, holders: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return whether each of the earlier ``holders`` contains the bigram at the corresponding position."""
        found = self.counts[positions] > 0
        lookup_keys = self._pairs[positions[found]] | holders[found].view(np.uint64)
        found[found] = (
            self._entries.take(self._entries.searchsorted(lookup_keys), mode="clip")
            == lookup_keys
        )
        return found


def _outside_longest_block(
    positions: np.ndarray, segment_ids: np.ndarray, n_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of ``positions`` outside their segment's longest consecutive block, and those blocks' lengths."""
    block_starts = np.flatnonzero(
        run_start_mask(positions - np.arange(len(positions)))
        | run_start_mask(segment_ids)
    )
    lengths = np.diff(block_starts, append=len(positions))
    ranks = lengths << 32 | np.arange(len(block_starts))
    max_ranks = np.zeros(n_segments, np.int64)
    np.maximum.at(max_ranks, segment_ids[block_starts], ranks)
    return (ranks != max_ranks[segment_ids[block_starts]]).repeat(
        lengths
    ), max_ranks >> 32


def _batch_slices(cumulative_lookups: np.ndarray) -> Iterator[slice]:
    starts = np.flatnonzero(
        run_start_mask(cumulative_lookups // _LOOKUP_BATCH_SIZE)
    ).tolist()
    return (
        slice(start, end) for start, end in pairwise([*starts, len(cumulative_lookups)])
    )
