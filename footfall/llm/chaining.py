"""Collinear chaining of seed matches between two texts, and word alignment along a chain.

An *anchor* ``(x, y)`` is a seed match starting at word ``x`` of a text and word ``y`` of its source.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np

Anchor = tuple[int, int]

# Alignment penalty per unmatched word. Each matched word scores one.
_MISMATCH_COST = 2
# Stop extending an alignment once its score drops more than this far below the best so far.
_X_DROP = 24


class Match(NamedTuple):
    """An aligned word range ``start:end``, of which ``matched`` words occur in order in the source range."""

    start: int
    end: int
    source_start: int
    source_end: int
    matched: int


class _PrefixMaxTree:
    """A Fenwick tree for prefix maximum queries over ``(score, index)`` entries."""

    def __init__(self, size: int):
        self._tree = [(0, -1)] * (size + 1)

    def offer(self, position: int, entry: tuple[int, int]) -> None:
        tree, node = self._tree, position + 1
        while node < len(tree) and entry > tree[node]:
            tree[node] = entry
            node += node & -node

    def best_below(self, position: int) -> tuple[int, int]:
        tree, best = self._tree, (0, -1)
        while position:
            if tree[position] > best:
                best = tree[position]
            position &= position - 1
        return best


def find_collinear_chains(
    anchors: Sequence[Anchor], reward: int
) -> Iterator[list[Anchor]]:
    """Split ``anchors`` into chains with increasing positions in both texts, best first, in O(n log n).

    A chain scores ``reward`` per anchor, minus one for each word it advances in either text. This
    gap cost separates into one term per anchor, so an anchor's best predecessor can be found with
    a prefix maximum query over source positions.
    """
    anchors = sorted(anchors, key=lambda anchor: (anchor[0], -anchor[1]))
    rank = {y: position for position, y in enumerate(sorted({y for _, y in anchors}))}
    tree = _PrefixMaxTree(len(rank))
    scores = []
    predecessors = []
    for index, (x, y) in enumerate(anchors):
        prefix_max, previous = tree.best_below(rank[y])
        gain = prefix_max - x - y
        scores.append(reward + max(gain, 0))
        predecessors.append(previous if gain > 0 else -1)
        tree.offer(rank[y], (scores[index] + x + y, index))
    visited = {-1}
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def split_at_gaps(chain: list[Anchor], max_gap: int) -> Iterator[list[Anchor]]:
    """Split a chain wherever consecutive anchors are more than ``max_gap`` words apart in either text."""
    steps = enumerate(pairwise(chain), 1)
    split_points = [
        index
        for index, (left, right) in steps
        if max(right[0] - left[0], right[1] - left[1]) > max_gap
    ]
    for start, end in pairwise([0, *split_points, len(chain)]):
        yield chain[start:end]


def align(
    words: list[int], source: list[int], chain: Sequence[Anchor]
) -> Iterator[Match]:
    """Yield the exact-match runs before, between and after the anchors of ``chain``, in order."""
    x, y = chain[0]
    for i, j, size in reversed(_find_common_runs(words[:x][::-1], source[:y][::-1])):
        yield Match(x - i - size, x - i, y - j - size, y - j, size)
    for (x, y), (next_x, next_y) in pairwise([*chain, (len(words), len(source))]):
        for i, j, size in _find_common_runs(words[x:next_x], source[y:next_y]):
            yield Match(x + i, x + i + size, y + j, y + j + size, size)


def find_local_matches(runs: Sequence[Match], min_identity: float) -> Iterator[Match]:
    """Merge ordered runs by X-drop extension, ending each match at its best score that meets ``min_identity``."""
    first = 0
    while first < len(runs):
        first_run, last = runs[first], first
        score = best_score = matched = best_matched = first_run.matched
        for index in range(first + 1, len(runs)):
            run, previous = runs[index], runs[index - 1]
            score -= _MISMATCH_COST * max(
                run.start - previous.end, run.source_start - previous.source_end
            )
            if score < max(best_score - _X_DROP, 0):
                break
            score = score + run.matched
            matched = matched + run.matched
            if score > best_score and matched >= min_identity * (
                run.end - first_run.start
            ):
                best_score = score
                best_matched = matched
                last = index
        yield Match(
            first_run.start,
            runs[last].end,
            first_run.source_start,
            runs[last].source_end,
            best_matched,
        )
        first = last + 1


def lcs_length(words: list[int], source: list[int]) -> int:
    """Return the longest common subsequence length, an upper bound on the matched words in any alignment.

    Uses a bit-parallel algorithm with one bit per word.
    """
    word_masks = {}
    for position, word in enumerate(words):
        word_masks[word] = word_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(words)) - 1
    for match_mask in filter(None, map(word_masks.get, source)):
        unmatched = (
            unmatched + (unmatched & match_mask) | unmatched & ~match_mask
        ) & full_mask
    return len(words) - unmatched.bit_count()


def extend_anchors(
    words: np.ndarray, source: np.ndarray, xs: np.ndarray, ys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return arrays of the score, start and end in ``words`` of the best local alignment through each anchor."""
    is_match = words[:, None] == source
    # Trim both texts, since no alignment extends beyond their first and last shared words.
    (x0, x1), (y0, y1) = (
        np.flatnonzero(is_match.any(axis=axis))[[0, -1]] + (0, 1) for axis in (1, 0)
    )
    words, source, is_match, xs, ys = (
        words[x0:x1],
        source[y0:y1],
        is_match[x0:x1, y0:y1],
        xs - x0,
        ys - y0,
    )
    # Each DP cell packs score * scale + words spanned. The linear bias cancels the gap cost of skipping source words.
    scale = len(words) + 1
    cost = _MISMATCH_COST * scale
    dtype = np.int32 if cost * (len(source) + scale) < 2**31 else np.int64
    gap_bias = cost * np.arange(len(source) + 1, dtype=dtype)
    gains = np.stack([is_match, is_match[::-1, ::-1]], axis=1) * dtype(scale + cost) + 1
    dp = np.tile(gap_bias, (scale, 2, 1))
    for previous_row, row, gain in zip(
        dp, dp[1:, :, 1:], gains[: max(xs.max(), len(words) - xs.min())]
    ):
        np.maximum(row, previous_row[:, :-1] + gain, out=row)
        np.maximum(row, previous_row[:, 1:] + (1 - cost), out=row)
        np.maximum.accumulate(row, axis=1, out=row)
    left = dp[xs, 0, ys] - gap_bias[ys]
    right = dp[len(words) - xs, 1, len(source) - ys] - gap_bias[len(source) - ys]
    return (
        left // scale + right // scale,
        x0 + xs - left % scale,
        x0 + xs + right % scale,
    )


def _find_common_runs(
    words: list[int], source: list[int]
) -> list[tuple[int, int, int]]:
    """Return sorted ``(start, source start, size)`` runs, matching the common prefix and then greedily by length."""
    if words == source:
        return [(0, 0, len(words))] if words else []
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(words, source)) if a != b),
        min(len(words), len(source)),
    )
    char_map = {
        word: chr(code)
        for code, word in enumerate(
            set(words[prefix_len:]).intersection(source[prefix_len:]), 2
        )
    }
    text = "".join(map(char_map.get, words, repeat("\0")))
    source_text = "".join(map(char_map.get, source, repeat("\1")))
    runs = [(0, 0, prefix_len)] if prefix_len else []
    gaps = [(prefix_len, len(words), prefix_len, len(source))]
    while gaps:
        x0, x1, y0, y1 = gaps.pop()
        x, y, size = _find_longest_common_run(text, source_text, x0, x1, y0, y1)
        if size:
            runs.append((x, y, size))
            gaps += [(x0, x, y0, y), (x + size, x1, y + size, y1)]
    return sorted(runs)


def _find_longest_common_run(
    text: str, source: str, x: int, x_end: int, y: int, y_end: int
) -> tuple[int, int, int]:
    """Find the first longest common substring of the two ranges. Each word is one character, for fast searching."""
    best, size = (x, y, 0), 0
    while x + size < x_end and y + size < y_end:
        if text[x + size] == "\0":
            x += size
        elif (source_start := source.find(text[x : x + size + 1], y, y_end)) >= 0:
            max_size = min(x_end - x, y_end - source_start)
            while size < max_size and text[x + size] == source[source_start + size]:
                size += 1
            best = x, source_start, size
            continue
        x += 1
    return best
