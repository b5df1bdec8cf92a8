"""Streaming BPE encoding and decoding that matches the output of the ``tokenizers`` library."""

import codecs
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.frames import select_id_and_text
from footfall.llm.tasks import to_binary_array, map_partitions, map_texts
from footfall.llm.vocabulary import (
    RunCache,
    Vocabulary,
    load_vocabulary,
    read_definition,
)

_TOKENS_PER_STEP = 4096


class StreamingEncoder:
    """Incrementally encodes a word's bytes into tokens, buffering at most two lookahead windows."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self.capacity = vocabulary.lookahead + max(
            vocabulary.lookahead, *vocabulary.lengths.values()
        )
        self.pending = b""

    def feed(self, data: bytes) -> list[int]:
        """Consume more bytes of the current word and return the tokens that further input cannot change."""
        tokens, consumed = [], 0
        while len(self.pending) + len(data) - consumed > self.capacity:
            free_bytes = self.capacity - len(self.pending)
            self.pending += data[consumed : consumed + free_bytes]
            consumed += free_bytes
            tokens += self._stable_tokens()
        self.pending += data[consumed:]
        return tokens

    def end_word(self) -> bytes:
        """Flush and return the buffered bytes. They merge as a standalone word, so remainders can be batched."""
        remainder, self.pending = self.pending, b""
        return remainder

    def _stable_tokens(self) -> Iterator[int]:
        for token in self._vocabulary.merge(self.pending, ends_word=False):
            length = self._vocabulary.lengths[token]
            if len(self.pending) - length < self._vocabulary.lookahead:
                return
            self.pending = self.pending[length:]
            yield token


class StreamingDecoder:
    """Incrementally decodes tokens into text.

    Tracks whether a token has been seen and buffers up to three bytes of an incomplete UTF-8 character.
    Invalid byte sequences become U+FFFD, and unknown ids are skipped. If the vocabulary specifies no
    decoder, the token strings are joined with spaces.
    """

    def __init__(self, vocabulary: Vocabulary):
        if vocabulary.decoder not in (None, "ByteLevel"):
            raise ValueError(f"the decoder {vocabulary.decoder} is not supported")
        self._separator = b"" if vocabulary.decoder else b" "
        # The last entry is a sentinel for unknown ids.
        self._bytes = np.full(max(vocabulary.spellings) + 2, b"", object)
        for token, token_text in vocabulary.spellings.items():
            self._bytes[token] = self._separator + token_text.encode()
        for token in vocabulary.ordinary_tokens() if vocabulary.decoder else ():
            self._bytes[token] = vocabulary.bytes_of(token)
        self._started, self.held = False, b""

    def feed(self, ids: np.ndarray) -> str:
        """Consume more tokens and return any newly completed characters."""
        data = b"".join(self._bytes[ids.clip(-1, len(self._bytes) - 1)].tolist())
        if data and not self._started:
            data, self._started = data[len(self._separator) :], True
        data = self.held + data
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self.held = data[consumed:]
        return text

    def end_text(self) -> str:
        """Flush any buffered bytes as text and reset the decoder for the next document."""
        remainder, self._started, self.held = self.held, False, b""
        return remainder.decode(errors="replace")


class Codec:
    """Applies a vocabulary's streaming encoder and decoder to Arrow columns."""

    def __init__(self, definition: str):
        self._vocabulary = load_vocabulary(definition)
        self._encoder, self._decoder = StreamingEncoder(
            self._vocabulary
        ), StreamingDecoder(self._vocabulary)
        self._runs = RunCache(self._vocabulary, self._encode_runs)

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, byte_offsets = self._runs.apply(texts)
        return pa.ListArray.from_arrays(
            (byte_offsets // 4).astype(np.int32), ids.view(np.int32)
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        ids = id_lists.values.fill_null(-1).to_numpy()
        return [
            "".join(self._decode_text(ids[start:end]))
            for start, end in pairwise(id_lists.offsets.to_pylist())
        ]

    def _encode_runs(self, runs: list[str]) -> list[bytes]:
        emitted_ids = []
        emitted_word_indices = []
        remainders = []
        run_offsets = [0]
        for run in runs:
            for word in self._vocabulary.words(run):
                if stable_ids := (
                    [word] if isinstance(word, int) else self._encoder.feed(word)
                ):
                    emitted_ids += stable_ids
                    emitted_word_indices += [len(remainders)] * len(stable_ids)
                remainders.append(self._encoder.end_word())
            run_offsets.append(len(remainders))
        remainder_ids, remainder_word_indices = self._vocabulary.merge_words(remainders)
        word_indices = np.append(
            np.array(emitted_word_indices, int), remainder_word_indices
        )
        order = np.argsort(word_indices, kind="stable")
        ids = np.append(np.array(emitted_ids, int), remainder_ids)[order].astype(
            np.int32
        )
        return to_binary_array(
            ids, np.searchsorted(word_indices[order], run_offsets)
        ).to_pylist()

    def _decode_text(self, ids: np.ndarray) -> Iterator[str]:
        for start in range(0, len(ids), _TOKENS_PER_STEP):
            yield self._decoder.feed(ids[start : start + _TOKENS_PER_STEP])
        yield self._decoder.end_text()


@lru_cache(maxsize=1)
def load_codec(definition: str) -> Codec:
    return Codec(definition)


def encode(
    docs: DataFrame, vocabulary_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row into ``(doc_id, ids)`` without a shuffle. No BOS or EOS tokens are added.

    ``with_decoded`` adds a ``decoded`` column in the same pass, equivalent to calling :func:`decode` on the
    ids. Null text is treated as empty and produces no tokens. Duplicate rows and null document ids are
    preserved, and other columns are ignored.
    """
    definition = read_definition(docs.sparkSession, vocabulary_path)

    def encode_batch(batch: pa.RecordBatch) -> list:
        codec = load_codec(definition)
        ids = codec.encode(batch["text"])
        return (
            [batch["doc_id"], ids, codec.decode(ids)]
            if with_decoded
            else [batch["doc_id"], ids]
        )

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_texts(select_id_and_text(docs), encode_batch, schema)


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows into ``(doc_id, text)``, keeping special tokens. Null ids produce empty text."""
    definition = read_definition(encoded.sparkSession, vocabulary_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [batch["doc_id"], load_codec(definition).decode(batch["ids"])]

    rows = encoded.selectExpr(
        "bigint(doc_id)", "cast(coalesce(ids, array()) AS array<int>) AS ids"
    )
    return map_partitions(rows, decode_batches, "doc_id long, text string")
