"""Pack tokenized documents into fixed-capacity training sequences.

Documents are chunked only when they exceed the capacity. Only the histogram of chunk lengths, at most
``capacity`` rows, is collected to the driver. The cutting-stock patterns solved from it define a slot
for the n-th chunk of each length, and Spark ranks the chunks to assign them to those slots.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.bpe import load_codec
from footfall.llm.cutting_stock import Pattern, plan_patterns
from footfall.llm.frames import select_id_and_text, prepare_join_side
from footfall.llm.tasks import to_binary_array, map_texts
from footfall.llm.vocabulary import read_definition
from footfall.operators.ordering import with_exclusive_prefix_sum
from footfall.storage.scratch import create_scratch_dir

_ID_BYTES = 4
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_SCHEMA = "length long, first_rank long, places long, per_pattern long, first_position long, stride long"


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int = 1024,
    eos_id: int = 0,
    max_padding: float = 0.01,
) -> DataFrame:
    """Pack documents and return ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)`` per chunk.

    ``eos_id`` is appended to every document, so a null or empty text yields just that token. ``ids`` are
    little-endian unsigned 32-bit integers, and offsets are contiguous from 0. If padding would exceed
    ``max_padding`` as a fraction of all tokens, the least-filled patterns are concatenated without padding
    instead, which splits some of their chunks across two sequences.

    Chunks of equal length are assigned in order of id and start. Duplicate rows and rows with a null id
    are packed like any others, and other columns are ignored.
    """
    spark = docs.sparkSession
    chunks_path = f"{create_scratch_dir(spark)}/pieces"
    chunks = _chunk_documents(
        docs, read_definition(spark, vocabulary_path), capacity, eos_id
    )
    chunks = chunks.withColumn("piece", F.monotonically_increasing_id())
    chunks.write.option("parquet.block.size", 32 << 20).parquet(
        chunks_path, compression="zstd"
    )
    chunks = spark.read.schema(chunks.schema).parquet(chunks_path)

    plan = plan_patterns(dict(chunks.groupBy("length").count().collect()), capacity)
    # Safe to broadcast: at most a few patterns per length, each with fewer than sqrt(2 * capacity) distinct lengths.
    slots = F.broadcast(
        spark.createDataFrame(
            list(_generate_slots(plan, capacity, max_padding)), _SLOT_SCHEMA
        )
    )
    ranked = with_exclusive_prefix_sum(
        chunks.select("length", "doc_id", "start", "piece"),
        ["length"],
        ["doc_id", "start", "piece"],
        F.lit(1),
        "rank",
    )
    positions = (
        ranked.join(slots, "length")
        .withColumn("nth", F.col("rank") - F.col("first_rank"))
        .filter("nth >= 0 AND nth < places")
        .selectExpr(
            "piece",
            "first_position + nth DIV per_pattern * stride + nth % per_pattern * length AS position",
        )
    )
    return _assign_sequences(
        chunks.join(prepare_join_side(positions), "piece"), capacity
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Build ``(sequence_id, n_tokens, doc_ids, offsets, ids)`` rows from the output of :func:`pack_documents`.

    ``ids`` is padded to the capacity, unless ``n_tokens`` is a power of two.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    n_tokens = F.col("n_tokens")
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded = F.rpad(
        ids, padded_length * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts)
        .withColumns(
            {
                "doc_ids": F.col("parts.doc_id"),
                "offsets": F.col("parts.offset"),
                "ids": padded,
            }
        )
        .drop("parts")
    )


def _chunk_documents(
    docs: DataFrame, tokenizer_definition: str, capacity: int, eos_id: int
) -> DataFrame:
    def tokenize_and_chunk(batch: pa.RecordBatch) -> list:
        encoded = load_codec(tokenizer_definition).encode(batch["text"])
        offsets = encoded.offsets.to_numpy().astype(np.int64)
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype("<u4")
        doc_tokens = np.diff(offsets) + 1
        chunk_counts = -(-doc_tokens // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
        starts = (
            np.arange(len(doc_idx)) - (chunk_counts.cumsum() - chunk_counts)[doc_idx]
        ) * capacity
        lengths = np.minimum(doc_tokens[doc_idx] - starts, capacity)
        chunks = to_binary_array(ids, np.append(0, lengths.cumsum()))
        return [
            batch["doc_id"].take(doc_idx),
            starts,
            lengths,
            doc_tokens[doc_idx],
            chunks,
        ]

    return map_texts(select_id_and_text(docs), tokenize_and_chunk, _PIECE_SCHEMA)


def _generate_slots(
    plan: Counter[Pattern], capacity: int, max_padding: float
) -> Iterator[tuple]:
    """Yield the chunk rank range and global token stream positions for each distinct length in each pattern."""
    padding_budget = max_padding * sum(
        sum(pattern) * repeats for pattern, repeats in plan.items()
    )
    position, next_rank = 0, Counter()
    for pattern in sorted(plan, key=lambda pattern: (-sum(pattern), pattern)):
        repeats, offset = plan[pattern], 0
        padding_budget -= (capacity - sum(pattern)) * repeats
        stride = capacity if padding_budget >= 0 else sum(pattern)
        for length, count in Counter(pattern).items():
            yield length, next_rank[
                length
            ], count * repeats, count, position + offset, stride
            next_rank[length] += count * repeats
            offset += count * length
        position += stride * repeats


def _assign_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Split the global token stream into sequences. Only chunks in unpadded patterns can cross a boundary."""
    head_length = F.least(F.col("length"), capacity - F.col("position") % capacity)
    parts = F.array(
        F.struct(F.lit(0).cast("long").alias("skip"), head_length.alias("size")),
        F.struct(
            head_length.alias("skip"), (F.col("length") - head_length).alias("size")
        ),
    )
    return chunks.select(
        "*", F.inline(F.filter(parts, lambda part: part["size"] > 0))
    ).selectExpr(
        "doc_id",
        "start + skip AS start",
        "size AS length",
        "doc_tokens",
        f"(position + skip) DIV {capacity} AS sequence_id",
        f"(position + skip) % {capacity} AS offset",
        f"substring(ids, {_ID_BYTES} * skip + 1, {_ID_BYTES} * size) AS ids",
    )
