"""Exact token counts from a finite-state form of a BPE tokenizer, without materializing token ids.

Each text is normalised into a *tape*, the transducer's input of word bytes and end-of-word markers. The
tape is split into fixed-size chunks, even inside a word. Each chunk is processed independently from every
possible entry state, giving a small map from entry state to exit state and token count. Map composition
is associative, so a prefix scan yields the actual state and token offset at every chunk boundary. This
lets many tasks count the chunks of a very large text in parallel.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.frames import select_id_and_text
from footfall.llm.tasks import map_rows, map_texts
from footfall.llm.vocabulary import (
    RunCache,
    Vocabulary,
    load_vocabulary,
    read_definition,
)

# This byte never occurs in valid UTF-8.
WORD_END = b"\xff"
_REMEMBERED, _LONGEST_REMEMBERED = 340_000, 300

_STEP_SCHEMA = "struct<state: int, tokens: long>"
_BLOCK_SCHEMA = f"doc_id long, content long, n_bytes long, block int, maps array<array<{_STEP_SCHEMA}>>"

StateMap = list[tuple[int, int]]


class _BoundedCache(dict):
    """A cache that computes missing values and evicts the newest half of its entries when full."""

    def __init__(self, function: Callable[[bytes], object]):
        super().__init__()
        self._function = function

    def __missing__(self, key: bytes) -> object:
        for _ in range(_REMEMBERED // 2 if len(self) >= _REMEMBERED else 0):
            self.popitem()
        value = self._function(key)
        return self.setdefault(key, value) if len(key) <= _LONGEST_REMEMBERED else value


class CountingTransducer:
    """A deterministic transducer over tapes whose transitions output token counts.

    A state is the pending bytes: those read but not yet emitted. They are always a suffix of the input
    read so far, so on a given tape their length identifies the state, and the merge list's lookahead
    bounds it. The full automaton is too large to enumerate, so transitions are compiled lazily from the
    merge list.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self.longest_state = vocabulary.lookahead + max(vocabulary.lengths.values())
        tokens = map(vocabulary.bytes_of, vocabulary.ordinary_tokens())
        self._token_starts = {
            token[:end] for token in tokens for end in range(1, len(token) + 1)
        }
        self._transitions = _BoundedCache(self._compile)
        # A complete word begins and ends in the start state, so it can be cached as a single transition.
        self._word_tokens = _BoundedCache(lambda word: self.run(word + WORD_END, 0)[1])
        self.tapes = RunCache(
            vocabulary, lambda runs: list(map(self._tape_of, runs)), limit=_REMEMBERED
        )

    def run(self, tape: bytes, state: int) -> tuple[int, int]:
        """Return the exit state and token count, treating the first ``state`` bytes as the entry state."""
        transitions = self._transitions
        start = 0
        token_count = 0
        for end in range(state + 1, len(tape) + 1):
            consumed, emitted = transitions[tape[start:end]]
            start += consumed
            token_count += emitted
        return len(tape) - start, token_count

    def state_map(self, tape: bytes, start: int, end: int) -> StateMap:
        """Return ``(exit state, token count)`` for the chunk ``tape[start:end]``, indexed by entry state."""
        context = tape[max(start - self.longest_state, 0) : start].rpartition(WORD_END)[
            2
        ]
        max_state = next(
            size
            for size in range(len(context), -1, -1)
            if self._is_state(context[len(context) - size :])
        )
        # An end-of-word marker resets the state, so only the head depends on the entry state.
        head, marker, rest = tape[start:end].partition(WORD_END)
        head_map = [
            self.run(context[len(context) - state :] + head + marker, state)
            for state in range(max_state + 1)
        ]
        if not marker:
            return head_map
        *words, tail = rest.split(WORD_END)
        exit_state, token_count = self.run(tail, 0)
        token_count += sum(map(self._word_tokens.__getitem__, words))
        return [(exit_state, emitted + token_count) for _, emitted in head_map]

    def state_maps(self, tape: bytes, start: int, chunk_bytes: int) -> list[StateMap]:
        """Return the state map of each chunk from ``start`` onwards. An empty tape has one empty chunk."""
        return [
            self.state_map(tape, pos, pos + chunk_bytes)
            for pos in range(start, len(tape) or 1, chunk_bytes)
        ]

    def _is_state(self, data: bytes) -> bool:
        return not any(
            self._transitions[data[:end]][1] for end in range(1, len(data) + 1)
        )

    def _compile(self, pending: bytes) -> tuple[int, int]:
        """Return ``(bytes consumed, tokens emitted)`` for ``pending``, a state followed by the next symbol.

        For any continuation of the word, some token covers the last byte, and the bytes before that token
        are merged independently. The tokens common to all such cases are final.
        """
        if pending.endswith(WORD_END):
            return len(pending), len(
                self._vocabulary.merge(pending[:-1], ends_word=True)
            )
        if pending in self._token_starts:
            return 0, 0
        splits = (
            pos for pos in range(1, len(pending)) if pending[pos:] in self._token_starts
        )
        final_tokens = commonprefix(
            [self._vocabulary.merge(pending[:pos], ends_word=False) for pos in splits]
        )
        return sum(map(self._vocabulary.lengths.get, final_tokens)), len(final_tokens)

    def _tape_of(self, text: str) -> bytes:
        """Encode ``text`` as a tape. A special token becomes a one-byte word so that it counts as one token."""
        words = [
            b"*" if isinstance(word, int) else word
            for word in self._vocabulary.words(text)
        ]
        return WORD_END.join([*words, b""])


@lru_cache(maxsize=1)
def _get_transducer(definition: str) -> CountingTransducer:
    return CountingTransducer(load_vocabulary(definition))


def count_tokens(
    docs: DataFrame,
    vocabulary_path: str,
    chunk_bytes: int = 4096,
    block_chunks: int = 64,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, chunk_offsets)`` per document, with counts matching ``tokenizers``.

    ``chunk_offsets`` holds the number of tokens emitted before each chunk of the tape. No BOS or EOS tokens
    are added. Null text is treated as empty and has no tokens. Rows are deduplicated by id and text; a
    null id is treated like any other id. Other columns are ignored.
    """
    definition = read_definition(docs.sparkSession, vocabulary_path)
    blocks = _compute_block_state_maps(
        select_id_and_text(docs), definition, chunk_bytes, chunk_bytes * block_chunks
    )
    doc_keys = ["doc_id", "content", "n_bytes"]
    preceding_blocks = (
        Window.partitionBy(doc_keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Two-level prefix scan: reduce each block to one map, scan across blocks, then scan within each block.
    block_map = F.aggregate(
        F.slice("maps", 2, block_chunks), F.col("maps")[0], _compose_state_maps
    )
    initial_step = F.struct(F.lit(0), F.lit(0)).cast(_STEP_SCHEMA)
    entry = F.aggregate(
        F.collect_list("whole_block").over(preceding_blocks), initial_step, _advance
    )
    steps = F.aggregate(
        "maps",
        F.array("entry"),
        lambda acc, chunk_map: F.array_append(
            acc, _advance(F.element_at(acc, -1), chunk_map)
        ),
    )
    scanned = (
        blocks.withColumn("whole_block", block_map)
        .withColumn("entry", entry)
        .withColumn("totals", steps["tokens"])
    )
    offsets = F.struct("block", F.slice("totals", 1, F.size("maps")).alias("offsets"))
    return (
        scanned.groupBy(doc_keys)
        .agg(
            F.max(F.element_at("totals", -1)).alias("n_tokens"),
            F.flatten(F.sort_array(F.collect_list(offsets))["offsets"]).alias(
                "chunk_offsets"
            ),
        )
        .drop("content")
    )


def _advance(step: Column, state_map: Column) -> Column:
    """Apply a chunk's state map to ``step``, returning the next state and cumulative token count."""
    transition = state_map[step["state"]]
    return F.struct(transition["state"], step["tokens"] + transition["tokens"]).cast(
        _STEP_SCHEMA
    )


def _compose_state_maps(first: Column, second: Column) -> Column:
    return F.transform(first, lambda step: _advance(step, second))


def _compute_block_state_maps(
    docs: DataFrame, definition: str, chunk_bytes: int, block_bytes: int
) -> DataFrame:
    """Compute each block's chunk maps: a text's first block in the reading task, the rest after a shuffle."""

    def split_into_blocks(batch: pa.RecordBatch) -> list:
        transducer, rows = _get_transducer(definition), []
        tapes, bounds = transducer.tapes.apply(batch["text"])
        doc_keys = zip(
            *(batch[name].to_pylist() for name in ("doc_id", "content", "n_bytes"))
        )
        for doc_key, (start, end) in zip(doc_keys, pairwise(bounds)):
            tape = tapes[start:end].tobytes()
            rows.append(
                (
                    *doc_key,
                    0,
                    transducer.state_maps(tape[:block_bytes], 0, chunk_bytes),
                    None,
                    None,
                )
            )
            for block_index, offset in enumerate(
                range(block_bytes, len(tape), block_bytes), 1
            ):
                overlap = min(offset, transducer.longest_state)
                rows.append(
                    (
                        *doc_key,
                        block_index,
                        None,
                        tape[offset - overlap : offset + block_bytes],
                        overlap,
                    )
                )
        return [list(column) for column in zip(*rows)]

    def map_block(*row) -> Iterator[tuple]:
        *block_key, maps, tape, overlap = row
        if tape is None:
            yield *block_key, [
                [(step["state"], step["tokens"]) for step in state_map]
                for state_map in maps
            ]
        else:
            yield *block_key, _get_transducer(definition).state_maps(
                tape, overlap, chunk_bytes
            )

    keyed_docs = docs.withColumns(
        {"content": F.xxhash64("text"), "n_bytes": F.octet_length("text")}
    )
    blocks = map_texts(
        keyed_docs, split_into_blocks, f"{_BLOCK_SCHEMA}, tape binary, lead int"
    )
    return map_rows(blocks.distinct(), map_block, _BLOCK_SCHEMA)
