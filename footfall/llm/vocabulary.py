"""A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library.

The vocabulary is read once, before a job starts, and sent to tasks as a JSON string. This module
implements BPE merging. Normalisation and pre-tokenization of text outside the Latin blocks are delegated
to the library, so that its version of the Unicode tables applies.
"""

import json
import os
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from footfall.llm.tasks import to_binary_array, bytes_and_offsets
from footfall.storage.paths import SharedPath

# Byte-level vocabularies map these bytes to the same code points, and all others to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)).difference(_PRINTABLE))
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(_UNPRINTABLE, 0x100)
)

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_NO_MERGE = 2**30
_MAX_CACHED_LENGTH = 32

# The byte-level pre-tokenizer's split pattern.
_BYTE_LEVEL_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Characters that are stable across Unicode versions and unchanged by NFC.
_LATIN = r"\t\n\r\x20-\x7E\xA1-\u024F"


def read_definition(spark: SparkSession, path: str) -> str:
    """Read a vocabulary file from a URI or local path. A bare file name is resolved against ``TOKENIZER_DIR``."""
    if os.path.basename(path) == path:
        path = os.path.join(os.environ.get("TOKENIZER_DIR", "."), path)
    if "://" in path:
        return SharedPath(spark, path).read_text()
    with open(path, encoding="utf-8") as file:
        return file.read()


class RunCache:
    """Splits texts into runs, applies a function to them and keeps the results in a bounded cache.

    A run starts at the last whitespace character before a word, which is a pre-tokenization boundary.
    Most runs in a corpus are duplicates, so Arrow's hash table does nearly all of the work.
    """

    def __init__(
        self,
        vocabulary: "Vocabulary",
        function: Callable[[list[str]], list[bytes]],
        limit: int = 600_000,
    ):
        self._function, self._limit = function, limit
        self._known_runs = self._known_results = pa.array([], pa.large_binary())
        self._opens_word = np.arange(256) > 0x20
        self._opens_word[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(special.encode()[0] for special in vocabulary.specials),
            ]
        ] = False

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated result bytes of all runs, and each text's offsets into them."""
        data, bounds = bytes_and_offsets(texts)
        spaces = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] - 0x09 < 5))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[self._opens_word[data[spaces + 1]]]] = True
        # Trailing whitespace in one text must not start a run for the first word of the next.
        is_boundary[bounds - 1] = False
        is_boundary[bounds] = True
        run_bounds = np.flatnonzero(is_boundary)
        runs = to_binary_array(data, run_bounds).dictionary_encode()
        output, offsets = bytes_and_offsets(
            self._results(runs.dictionary).take(runs.indices)
        )
        return output, offsets[np.searchsorted(run_bounds, bounds)]

    def _results(self, runs: pa.Array) -> pa.Array:
        """Return the results for distinct ``runs``, caching them in Arrow arrays rather than Python objects."""
        matches = pc.index_in(self._known_runs, runs)
        result_indices = np.full(len(runs), -1)
        result_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        is_short = pc.binary_length(runs).to_numpy() <= _MAX_CACHED_LENGTH
        short_misses, long_misses = (
            np.flatnonzero((result_indices < 0) & mask)
            for mask in (is_short, ~is_short)
        )
        misses = np.append(short_misses, long_misses)
        result_indices[misses] = len(matches) + np.arange(len(misses))
        computed = self._function(runs.take(misses).cast(pa.large_string()).to_pylist())
        results = pa.concat_arrays(
            [self._known_results, pa.array(computed, pa.large_binary())]
        )

        cache_size = len(matches) + len(short_misses)
        if cache_size > self._limit:
            # Keep the oldest entries, since the runs seen first tend to be the most frequent.
            cache_size = self._limit // 2
        self._known_runs = pa.concat_arrays(
            [self._known_runs, runs.take(short_misses)]
        )[:cache_size]
        self._known_results = results[:cache_size]
        return results.take(result_indices)


class Vocabulary:
    """The tokens and merge rules parsed from a tokenizer definition."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported)):
            raise ValueError("only plain BPE models are supported")
        if any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        ):
            raise ValueError(
                "special tokens that depend on their neighbours are not supported"
            )
        ids: dict[str, int] = model["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        self.specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.spellings = {
            token_id: token for token, token_id in (ids | self.specials).items()
        }
        self.decoder = (spec["decoder"] or {}).get("type")
        self._library = Tokenizer.from_str(
            json.dumps(spec | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._latin_steps = _latin_steps(spec["normalizer"])
        self._find_words = regex.compile(_word_pattern(spec)).findall

        alphabet = [
            chr(code)
            for code in sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get)
        ]
        self._inner = [ids[char] for char in alphabet]
        self._final = [ids[char + self.word_end] for char in alphabet]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._rank = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(pairs)
        }
        self._merged = [ids[left + right] for left, right in pairs]
        specials_pattern = (
            "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True)))
            or "(?!)"
        )
        self._split_at_specials = regex.compile(f"({specials_pattern})").split
        self._needs_library = regex.compile(f"[^{_LATIN}]|{specials_pattern}").search

    def bytes_of(self, token_id: int) -> bytes:
        """Decode a non-special token to its raw bytes."""
        token = self.spellings[token_id]
        return (
            (token.removesuffix(self.word_end) or token)
            .translate(_CODE_POINT_TO_BYTE)
            .encode("latin-1")
        )

    def ordinary_tokens(self) -> set[int]:
        return self.spellings.keys() - self.specials.values()

    def words(self, text: str) -> list[bytes | int]:
        """Split ``text`` into normalised words, replacing each special token with its id."""
        if self._needs_library(text):
            return [
                word
                for part in self._split_at_specials(text)
                for word in self._library_words(part)
            ]
        for step in self._latin_steps:
            text = step(text)
        return list(map(str.encode, self._find_words(text)))

    def _library_words(self, text: str) -> list[bytes | int]:
        if text in self.specials:
            return [self.specials[text]]
        if normalizer := self._library.normalizer:
            text = normalizer.normalize_str(text)
        words = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [
            word.translate(_CODE_POINT_TO_BYTE).encode("latin-1") for word, _ in words
        ]

    def merge(self, data: bytes, ends_word: bool) -> list[int]:
        """Tokenize a word or word prefix, applying merges in rank order, leftmost first on ties."""
        tokens = [self._inner[byte] for byte in data]
        if ends_word and data:
            tokens[-1] = self._final[data[-1]]
        get_rank = self._rank.get
        ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(tokens)]
        while ranks and (rank := min(ranks)) != _NO_MERGE:
            pos = ranks.index(rank)
            tokens[pos] = self._merged[rank]
            del tokens[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank((tokens[pos - 1], tokens[pos]), _NO_MERGE)
            if pos < len(ranks):
                ranks[pos] = get_rank((tokens[pos], tokens[pos + 1]), _NO_MERGE)
        return tokens

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized :meth:`merge` on complete words, returning the tokens and each token's word index."""
        data, bounds = bytes_and_offsets(pa.array(words, pa.large_binary()))
        tokens = np.array(self._inner)[data]
        word_ids = np.repeat(np.arange(len(words)), np.diff(bounds))
        is_word_end = np.diff(word_ids, append=-1) != 0
        tokens[is_word_end] = np.array(self._final)[data[is_word_end]]
        pairs, pair_ranks, merged_ids = self._merge_arrays
        ranks = np.full(len(tokens), _NO_MERGE)
        stale = np.flatnonzero(~is_word_end)
        finished = [(tokens[:0], word_ids[:0])]
        while len(tokens):
            lookup_keys = tokens[stale] << 32 | tokens[stale + 1]
            pair_indices = np.searchsorted(pairs[:-1], lookup_keys)
            ranks[stale] = np.where(
                pairs[pair_indices] == lookup_keys, pair_ranks[pair_indices], _NO_MERGE
            )
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), starts)
            can_merge = best >> 32 != _NO_MERGE
            positions = best[can_merge] & 0xFFFFFFFF
            active = np.repeat(can_merge, np.diff(starts, append=len(tokens)))
            finished.append((tokens[~active], word_ids[~active]))
            tokens[positions], ranks[positions], active[positions + 1] = (
                merged_ids[ranks[positions]],
                _NO_MERGE,
                False,
            )
            changed = np.zeros(len(tokens), bool)
            changed[positions] = True
            tokens = tokens[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
            changed = changed[active]
            stale = np.flatnonzero(
                (changed[:-1] | changed[1:]) & (word_ids[:-1] == word_ids[1:])
            )
        tokens, word_ids = map(np.concatenate, zip(*finished))
        return tokens, word_ids

    @cached_property
    def _merge_arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pairs = np.array([left << 32 | right for left, right in self._rank], np.int64)
        return np.sort(pairs), np.argsort(pairs), np.array(self._merged)

    @cached_property
    def lengths(self) -> dict[int, int]:
        return {token: len(self.bytes_of(token)) for token in self.ordinary_tokens()}

    @cached_property
    def lookahead(self) -> int:
        """The number of following bytes after which no continuation of the word can change a token.

        Apply the merge rules in order to two continuations of the same prefix. Their tokens match up to a
        boundary, which moves left only when a rule merges the last stable token with the first unstable
        one. So it is enough to track how far from the end each token can be the first unstable one.
        Based on Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
        """
        depth = dict.fromkeys(self._inner + self._final, 1)
        for (left, right), merged in zip(self._rank, self._merged, strict=True):
            if left not in depth or right not in depth or merged in depth:
                raise ValueError(
                    "each merge must make a new token out of tokens that earlier ones made"
                )
            depth[left] = depth[merged] = max(
                depth[left], depth[right] + self.lengths[left]
            )
        return max(depth.values())


@lru_cache(maxsize=1)
def load_vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def _latin_steps(normalizer: dict | None) -> list[Callable[[str], str]]:
    """Return the string functions that reproduce the normalizer on Latin text."""
    match normalizer:
        # Only vocabularies that drop whitespace may have a normalizer, so collapsing whitespace is a no-op.
        case (
            None
            | {"type": "NFC"}
            | {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        ):
            return []
        case {"type": "Lowercase"}:
            return [str.lower]
        case {"type": "Sequence", "normalizers": parts}:
            return [step for part in parts for step in _latin_steps(part)]
    raise ValueError(f"this normalizer is not supported: {normalizer}")


def _word_pattern(spec: dict) -> str:
    """Return the regex that matches words, for tokenizers that process each word independently."""
    match spec["normalizer"], spec["pre_tokenizer"]:
        case None, {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return _BYTE_LEVEL_WORDS
        case _, {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        } if not regex.search(pattern, " \n"):
            return pattern
    raise ValueError(f"this pre-tokenizer is not supported: {spec['pre_tokenizer']}")
