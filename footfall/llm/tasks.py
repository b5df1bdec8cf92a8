"""Run this package's Python functions inside Spark tasks, over Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import batched, groupby, pairwise
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.words import run_start_mask
from footfall.storage.paths import SharedPath
from footfall.storage.scratch import create_scratch_dir

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2 * 1024 * 1024
_ROW_BATCH_SIZE = 256

_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_ship_package_lock = Lock()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches; it must yield lists of columns matching ``schema``."""
    with _ship_package_lock:
        _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(columns, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], list], schema: str
) -> DataFrame:
    """Apply ``func`` to slices of whole rows with about ``SLICE_BYTES`` of ``text`` each."""
    return map_partitions(
        df, lambda batches: map(func, _slice_text_batches(batches)), schema
    )


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with the values of each row; it may yield any number of output rows."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        results = (
            result for row in _iter_python_rows(batches) for result in func(*row)
        )
        for result_batch in batched(results, _ROW_BATCH_SIZE):
            yield [list(column) for column in zip(*result_batch)]

    return map_partitions(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[list[tuple]], Iterable[list]],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and call ``func`` with the non-key values of each group's rows; it yields lists of columns."""
    n_keys = len(keys)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for _, group in groupby(_iter_python_rows(batches), lambda row: row[:n_keys]):
            yield from func([row[n_keys:] for row in group])

    keys_first = df.select(*keys, *df.drop(*keys).columns)
    return map_partitions(
        keys_first.repartition(*keys).sortWithinPartitions(*keys),
        process_partition,
        schema,
    )


def map_group_batches(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[list]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but ``func`` receives a batch of complete groups and each row's group id."""

    def compute_group_ids(batch: pa.RecordBatch) -> np.ndarray:
        return np.any(
            [run_start_mask(batch[key].to_numpy()) for key in keys], axis=0
        ).cumsum()

    def process_groups(slices: list[pa.RecordBatch]) -> Iterable[list]:
        batch = pa.concat_batches(slices)
        return func(batch, compute_group_ids(batch))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        pending = []
        for batch in filter(len, batches):
            rows_per_slice = max(len(batch) * SLICE_BYTES // (2 * batch.nbytes), 1)
            group_starts = np.flatnonzero(run_start_mask(compute_group_ids(batch)))[1:]
            split_points = [
                0,
                *group_starts[run_start_mask(group_starts // rows_per_slice)].tolist(),
            ]
            for start, end in pairwise(split_points):
                yield from process_groups([*pending, batch[start:end]])
                pending = []
            pending.append(batch[split_points[-1] :])
        if pending:
            yield from process_groups(pending)

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``values`` as a zero-copy Arrow binary array, split at the given element ``offsets``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values)],
    )


def _slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        split_points = np.flatnonzero(np.diff(cumulative_bytes // SLICE_BYTES)) + 1
        for start, end in pairwise([0, *split_points.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def _iter_python_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROW_BATCH_SIZE).columns
                )
            )


def _ship_package(spark: SparkSession) -> None:
    """Ship the library's source to the executors once per SparkContext, so that it need not be installed there."""
    if spark.sparkContext in _contexts_with_package:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        _add_sources(archive, files("footfall"), "footfall")
    zip_path = SharedPath(spark, f"{create_scratch_dir(spark)}/footfall-tasks.zip")
    zip_path.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(str(zip_path))
    _contexts_with_package.add(spark.sparkContext)


def _add_sources(
    archive: zipfile.ZipFile, source_dir: Traversable, prefix: str
) -> None:
    for child in source_dir.iterdir():
        if child.is_dir():
            _add_sources(archive, child, f"{prefix}/{child.name}")
        elif child.name.endswith(".py"):
            archive.writestr(f"{prefix}/{child.name}", child.read_bytes())
