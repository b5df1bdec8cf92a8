"""Prefilter the source texts containing a seed to those that could match a full passage, without aligning them.

Compute a cumulative score over a text's word bigrams: +2 for a bigram that also occurs in the source, -1
otherwise. An alignment has a mismatch penalty of two, never scores below zero and ends at its peak, so over a
match the cumulative score is lowest at the first word and highest at the last. Coincidentally shared bigrams
cannot change that. A source with no such passage-length *rising span* through the seed has no match there.
The same test applies along the source, which prunes most sources that share only a repeated word.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from footfall.llm.words import Words, run_start_mask, hash_ngrams

# An index entry stores the source id in its low bits and the bigram hash in the remaining bits.
_SOURCE_MASK = np.uint64(2**24 - 1)
# A bigram found in more than 1/N of the sources is initially assumed to be in all of them. This affects only speed.
_COMMON_THRESHOLD = 8
_SOURCE_BATCH_SIZE = 128
# An alignment has a positive score, so it matches more than two thirds of the source words it covers.
_MIN_SOURCE_IDENTITY = 2 / 3 + 1e-6
_EPSILON = 1e-7


class SourceBigramIndex:
    """Inverted index of the word bigrams in ``sources``, each a text encoded as 32-bit word codes."""

    def __init__(
        self, sources: list[bytes], seed_words: int, min_words: int, min_identity: float
    ):
        self._seed_pairs = seed_words - 1
        self._span = min_words - 1
        self._identity = min_identity
        self._holder_span = int(min_identity * min_words) - 1
        self._sizes = np.array([len(encoded) // 4 for encoded in sources], np.int64)
        self._starts = self._sizes.cumsum() - self._sizes
        self._words = Words(
            np.frombuffer(b"".join(sources), np.uint32),
            np.append(self._starts, self._sizes.sum()),
        )
        self._pairs = _pairs(self._words.values)
        entries = np.sort(
            self._pairs
            | np.arange(len(sources), dtype=np.uint64).repeat(self._sizes)[:-1]
        )
        self._entries = np.delete(entries, np.flatnonzero(entries[1:] == entries[:-1]))

    def candidates(
        self, words: np.ndarray, first: int, end: int, num_sources: int
    ) -> Iterator[tuple]:
        """Yield, in order, the source ids below ``num_sources`` that may match ``words`` at seeds ``first:end``.

        Each id comes with the seed positions in the text and in the source that such a match could include.
        """
        bigrams = _pairs(words)
        starts = self._entries.searchsorted(bigrams)
        counts = self._entries.searchsorted(bigrams | np.uint64(num_sources)) - starts
        if 3 * np.count_nonzero(counts) < self._span or len(bigrams) < self._span:
            return
        sources = self._with_enough_pairs(starts, counts, first, end)
        for offset in range(0, len(sources), _SOURCE_BATCH_SIZE):
            batch = self._with_enough_words(
                sources[offset : offset + _SOURCE_BATCH_SIZE], words
            )
            if not len(batch):
                continue
            source_ids, source_seeds = self._holder_seeds(batch, np.sort(bigrams))
            if not len(source_ids):
                continue
            batch = np.unique(source_ids)
            lookup_keys = bigrams[:, None] | batch.astype(np.uint64)
            shared = (
                self._entries.take(self._entries.searchsorted(lookup_keys), mode="clip")
                == lookup_keys
            )
            extendable = _extendable_seed_mask(
                _cumulative_scores(shared), self._seed_pairs, self._span
            )[first:end]
            for col in np.flatnonzero(extendable.any(axis=0)):
                yield batch[col], first + np.flatnonzero(
                    extendable[:, col]
                ), source_seeds[source_ids == batch[col]]

    def _with_enough_words(self, sources: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Keep the ``sources`` that contain enough of the words in a passage-length range of the text, and vice versa.

        Highly repetitive texts with few distinct words usually share long rising spans, so only this check prunes them.
        """
        vocab, word_ids = np.unique(words, return_inverse=True)
        text_ids, _, shared_word_ids = _find_shared_words(
            self._without_repeats, sources, vocab
        )
        has_word = np.zeros((len(sources), len(vocab)), bool)
        has_word[text_ids, shared_word_ids] = True
        _, first, inverse = np.unique(
            has_word.view(f"V{len(vocab)}").ravel(),
            return_index=True,
            return_inverse=True,
        )
        dense = np.zeros(len(first), bool)
        dense[
            _find_texts_with_dense_range(
                *np.nonzero(has_word[first][:, word_ids]), self._span, self._identity
            )
        ] = True
        sources = sources[dense[inverse]]
        if not len(sources):
            return sources
        text_ids, positions, _ = _find_shared_words(self._words, sources, vocab)
        return sources[
            _find_texts_with_dense_range(
                text_ids, positions, self._holder_span, _MIN_SOURCE_IDENTITY
            )
        ]

    @cached_property
    def _without_repeats(self) -> Words:
        """The source words with consecutive duplicates removed."""
        is_run_start = run_start_mask(self._words.values)
        is_run_start[self._starts] = True
        run_starts = np.flatnonzero(is_run_start)
        return Words(
            self._words.values[run_starts], run_starts.searchsorted(self._words.bounds)
        )

    def _holder_seeds(
        self, sources: np.ndarray, sorted_bigrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the source id and position of each seed that lies in a long enough rising span of its source."""
        sizes = self._sizes[sources]
        starts = self._starts[sources]
        source_ids = sources.repeat(sizes)
        positions = ranges(starts, sizes)
        source_bigrams = self._pairs[positions[:-1]]
        shared = (
            sorted_bigrams.take(
                sorted_bigrams.searchsorted(source_bigrams), mode="clip"
            )
            == source_bigrams
        )
        seeds = find_extendable_seeds(
            shared, source_ids, self._seed_pairs, self._holder_span
        )
        return source_ids[seeds], positions[seeds] - self._starts[source_ids[seeds]]

    def _with_enough_pairs(
        self, starts: np.ndarray, counts: np.ndarray, first: int, end: int
    ) -> np.ndarray:
        """Return the sources whose rare bigrams (+3 each) cover the score deficit left by the common bigrams."""
        last = end - 1 + self._seed_pairs
        common = _COMMON_THRESHOLD * counts > counts[first:last].max(initial=0)
        scores = _cumulative_scores(common)
        # The score deficit of a rising span that starts (left) or ends (right) at each word.
        left = np.zeros_like(scores)
        right = np.zeros_like(scores)
        left[first::-1] = scores[first::-1] - np.minimum.accumulate(scores[first::-1])
        right[last:] = np.maximum.accumulate(scores[last:]) - scores[last:]
        left = np.minimum.accumulate(left)
        right = np.minimum.accumulate(right[::-1])[::-1]
        deficit = (left[: len(scores) - self._span] + right[self._span :])[
            max(first - self._span, 0) : end
        ].min()
        if not deficit:
            _, unique, repeats = np.unique(
                starts << 32 | counts, return_index=True, return_counts=True
            )
            gains = 3 * np.bincount(
                self._holders(starts[unique], counts[unique]),
                repeats.repeat(counts[unique]),
            )
            return np.flatnonzero(gains >= self._span)
        counts = np.where(common, 0, counts)
        if 3 * np.count_nonzero(counts) < deficit:
            return counts[:0]
        sources = self._holders(starts, counts)
        gains = 3 * np.bincount(sources)
        if gains.max() >= deficit:
            reachable = (left[:-1] + right[1:]).repeat(counts) <= gains[sources]
            gains = 3 * np.bincount(sources[reachable])
        return np.flatnonzero(gains >= deficit)

    def _holders(self, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return (self._entries[ranges(starts, counts)] & _SOURCE_MASK).view(np.int64)


def find_extendable_seeds(
    shared: np.ndarray, text_ids: np.ndarray, seed_bigrams: int, span: int
) -> np.ndarray:
    """Find seeds in a rising span of ``span`` bigrams in concatenated texts. ``text_ids`` maps words to texts."""
    scores = _cumulative_scores(shared)
    # Lower the score at each text boundary by enough that no rising span can cross it.
    return np.flatnonzero(
        _extendable_seed_mask(
            (scores - 4 * len(scores) * text_ids)[:, None], seed_bigrams, span
        )
    )


def _extendable_seed_mask(
    scores: np.ndarray, seed_bigrams: int, span: int
) -> np.ndarray:
    """For each score column, flag the seeds that are fully shared and lie in a rising span of ``span`` bigrams."""
    num_seeds = len(scores) - seed_bigrams
    starts = _running_argmin(scores)
    ends = len(scores) - 1 - _running_argmin(-scores[::-1])[::-1]
    fully_shared = scores[seed_bigrams:] - scores[:num_seeds] == 2 * seed_bigrams
    return fully_shared & (ends[seed_bigrams:] - starts[:num_seeds] >= span)


def _find_shared_words(
    words: Words, texts: np.ndarray, vocab: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the text index, position and vocabulary index of each word of ``texts`` found in the sorted ``vocab``."""
    sizes = words.bounds[texts + 1] - words.bounds[texts]
    text_words = words.values[ranges(words.bounds[texts], sizes)]
    word_ids = vocab.searchsorted(text_words)
    positions = np.flatnonzero(vocab.take(word_ids, mode="clip") == text_words)
    return (
        np.arange(len(texts)).repeat(sizes)[positions],
        positions,
        word_ids[positions],
    )


def _find_texts_with_dense_range(
    text_ids: np.ndarray, positions: np.ndarray, span: int, density: float
) -> np.ndarray:
    """Return the texts whose sorted ``positions`` reach ``density`` between two that are at least ``span`` apart."""
    keys = text_ids << 32 | positions
    starts = keys.searchsorted(keys - span, side="right") - 1
    # Lower the surplus at each text boundary to reset the running minimum.
    surplus = (
        np.arange(len(positions))
        - density * positions
        - 2.0 * (positions.max(initial=0) + 1) * text_ids
    )
    dense = surplus - np.minimum.accumulate(surplus)[starts] + 1 - density >= -_EPSILON
    matched_ids = text_ids[dense & (starts >= 0) & (text_ids[starts] == text_ids)]
    return matched_ids[run_start_mask(matched_ids)]


def _pairs(words: np.ndarray) -> np.ndarray:
    return hash_ngrams(words, 2) & ~_SOURCE_MASK


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = sizes.cumsum()
    return np.arange(ends[-1]) + (starts + sizes - ends).repeat(sizes)


def _cumulative_scores(shared: np.ndarray) -> np.ndarray:
    """Return the cumulative score at each word, along the first axis."""
    scores = np.zeros((len(shared) + 1, *shared.shape[1:]), np.int64)
    (3 * shared - 1).cumsum(axis=0, out=scores[1:])
    return scores


def _running_argmin(scores: np.ndarray) -> np.ndarray:
    """Return the index of the running minimum at each word, taking the earliest on ties."""
    is_new_min = np.diff(np.minimum.accumulate(scores), axis=0, prepend=scores[:1]) < 0
    return np.maximum.accumulate(is_new_min * np.arange(len(scores))[:, None])
