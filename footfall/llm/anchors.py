"""Find seeds (word n-grams) shared between documents and anchor each occurrence to the seed's first occurrence.

There is one seed per word, so seeds are shuffled in packed blocks rather than as individual rows.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.tasks import map_groups, map_texts
from footfall.llm.words import run_start_mask, hash_words, hash_ngrams, mix64
from footfall.storage.scratch import temporary_dir, materialize_and_cleanup

_BLOCK_SCHEMA = "bucket long, block binary"
_REGION_SCHEMA = (
    "doc_id long, source_id long, xs array<int>, ys array<int>, sizes array<int>"
)
# Approximate input text size per bucket. Each bucket's seeds are sorted together.
_BUCKET_BYTES = 4 * 1024 * 1024
# Buckets are sorted in this many passes, so only a subset of the seeds is on disk at a time.
_PASSES = 2


def find_anchored_regions(
    docs: DataFrame, text_bytes: int, seed_words: int, widest_gap: int, path: str
) -> DataFrame:
    """Return ``(doc_id, source_id, xs, ys, sizes)`` for each text region whose seeds first occur in one source.

    Run ``i`` spans ``sizes[i]`` words, starting at ``xs[i]`` in the text and ``ys[i]`` in the source. Runs are
    ordered by text offset and at most ``widest_gap`` words apart. A first occurrence is anchored to itself. Hash
    collisions can add spurious runs, but all occurrences of a seed always have the same source. The result is
    materialized as a new table at ``path``.
    """
    buckets = text_bytes // _BUCKET_BYTES + 1
    passes, anchors = min(_PASSES, buckets), []
    with temporary_dir(docs.sparkSession) as temp_dir:
        for part in range(passes):
            seeds = map_texts(
                docs,
                partial(_extract_seeds, seed_words, buckets, part, passes),
                _BLOCK_SCHEMA,
            )
            pass_anchors = map_groups(
                seeds, ["bucket"], partial(_find_anchors, buckets), _BLOCK_SCHEMA
            )
            anchors.append(materialize_and_cleanup(pass_anchors, f"{temp_dir}/{part}"))
        to_regions = partial(_build_regions, seed_words, widest_gap)
        return materialize_and_cleanup(
            map_groups(
                reduce(DataFrame.union, anchors), ["bucket"], to_regions, _REGION_SCHEMA
            ),
            path,
        )


def _extract_seeds(
    seed_words: int, buckets: int, part: int, passes: int, batch: pa.RecordBatch
) -> list:
    words = hash_words(batch["text"])
    hashes = hash_ngrams(words.values, seed_words)
    doc_index = np.repeat(np.arange(len(batch)), np.diff(words.bounds))
    in_pass = (hashes >> 32).astype(np.uint32) % buckets % passes == part
    starts = np.flatnonzero(
        in_pass & (doc_index[: len(hashes)] == doc_index[seed_words - 1 :])
    )
    hashes = hashes[starts]
    doc_index = doc_index[starts]
    offsets = (starts - words.bounds[doc_index]).astype(np.int32)
    return _pack_blocks(
        hashes >> 32,
        buckets,
        hashes.astype(np.uint32),
        batch["doc_id"].to_numpy()[doc_index],
        offsets,
    )


def _find_anchors(buckets: int, blocks: list[tuple]) -> Iterator[list]:
    seed, doc_id, offsets = _unpack_blocks(blocks, np.uint32, np.int64, np.int32)
    order = np.argsort(seed)
    is_run_start = run_start_mask(seed[order])
    order = order[~(is_run_start & np.roll(is_run_start, -1))]
    order = order[np.lexsort((offsets[order], doc_id[order], seed[order]))]
    doc_id = doc_id[order]
    offsets = offsets[order]
    first = np.flatnonzero(run_start_mask(seed[order]))
    counts = np.diff(first, append=len(order))
    is_shared = np.repeat(doc_id[first] < doc_id[first + counts - 1], counts)
    first = np.repeat(first, counts)[is_shared]
    ids = doc_id[is_shared]
    xs = offsets[is_shared]
    yield _pack_blocks(
        mix64(ids.view(np.uint64)), buckets, ids, doc_id[first], xs, offsets[first] - xs
    )


def _build_regions(
    seed_words: int, widest_gap: int, blocks: list[tuple]
) -> Iterator[list]:
    columns = _unpack_blocks(blocks, np.int64, np.int64, np.int32, np.int32)
    order = np.lexsort(columns[2::-1])
    doc_id, source_id, x, shift = (column[order] for column in columns)
    step = np.diff(x, prepend=0)
    is_region_start = (
        run_start_mask(doc_id) | run_start_mask(source_id) | (step > widest_gap)
    )
    runs = np.flatnonzero(is_region_start | run_start_mask(shift) | (step != 1))
    sizes = (np.diff(runs, append=len(x)) + seed_words - 1).astype(np.int32)
    group_by_region = partial(
        pa.ListArray.from_arrays,
        np.flatnonzero(np.append(is_region_start[runs], True)).astype(np.int32),
    )
    yield [
        doc_id[is_region_start],
        source_id[is_region_start],
        *map(group_by_region, (x[runs], x[runs] + shift[runs], sizes)),
    ]


def _pack_blocks(hashes: np.ndarray, buckets: int, *columns: np.ndarray) -> list:
    """Hash-partition ``columns`` and return bucket ids and blocks, split into byte planes for better compression."""
    bucket = (hashes % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    starts = np.flatnonzero(run_start_mask(bucket))
    planes = np.vstack(
        [
            plane
            for c in columns
            for plane in c[order].view(np.uint8).reshape(-1, c.itemsize).T
        ]
    )
    blocks = [
        planes[:, start:end].copy().tobytes()
        for start, end in pairwise([*starts.tolist(), len(order)])
    ]
    return [bucket[starts].tolist(), blocks]


def _unpack_blocks(blocks: list[tuple], *dtypes: type) -> list[np.ndarray]:
    ends = np.cumsum([np.dtype(dtype).itemsize for dtype in dtypes])
    planes = np.hstack(
        [np.frombuffer(block, np.uint8).reshape(ends[-1], -1) for (block,) in blocks]
    )
    return [
        np.stack(list(part), axis=1).view(dtype).ravel()
        for part, dtype in zip(np.split(planes, ends), dtypes)
    ]
