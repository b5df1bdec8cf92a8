"""Read and write raw text files: access logs and the order-sensitive IP range and board files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.operators.lookup import LookupTable
from footfall.storage.paths import SharedPath

_FOLDER_PREFIX = "file_name="
# The directory name Spark uses for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BYTE_ORDER_MARK = "\ufeff"


def read_log_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read all files under ``paths`` as ``(line_id, file_name, line)`` rows, including blank lines.

    ``line_id`` is unique within this read and increases within a file, but is not a line number. Jobs that
    persist tables across loads use :class:`LogFiles` instead.

    A log too large for one file may be a ``file_name=<name>`` directory of part files, as written by
    :func:`write_log_files`; its lines then use that partition value as their file name.
    """
    lines = spark.read.text(list(paths), recursiveFileLookup=True)
    parent_dir = F.expr(
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    )
    lines = lines.select("value", "_metadata.file_name", parent_dir.alias("folder"))
    is_partitioned = F.col("folder").startswith(_FOLDER_PREFIX)
    # Decode twice: paths are URI-encoded, and the name is also escaped as a partition value.
    partition_value = _percent_decode(
        _percent_decode(F.substr("folder", F.lit(len(_FOLDER_PREFIX) + 1)))
    )
    file_name = (
        F.when(F.col("folder") == _FOLDER_PREFIX + _HIVE_DEFAULT_PARTITION, "")
        .when(is_partitioned, partition_value)
        .otherwise(_percent_decode(F.col("file_name")))
    )
    unescaped_line = F.regexp_replace(
        "value", rf"\G{_BYTE_ORDER_MARK}{{1,2}}", _BYTE_ORDER_MARK
    )
    line = F.when(
        F.col("value").startswith(_BYTE_ORDER_MARK) & is_partitioned, unescaped_line
    ).otherwise(F.col("value"))
    return lines.select(F.monotonically_increasing_id(), file_name, line).toDF(
        "line_id", "file_name", "line"
    )


class LogFiles:
    """Log files under ``paths``, identified by their path relative to ``root``, or absolute path if outside it.

    Servers name their logs by date only, so the path is needed to distinguish files from different servers.
    """

    def __init__(
        self, spark: SparkSession, paths: Sequence[str], root: str | None = None
    ):
        self._spark = spark
        self._paths = list(paths)
        self._root = root

    def listing(self) -> DataFrame:
        """List ``(file_name, path)`` for every non-empty file without opening it."""
        files = self._spark.read.load(
            self._paths, "binaryFile", recursiveFileLookup=True
        )
        return files.select(self._name(F.col("_metadata.file_path")), "path")

    def only(self, paths: Sequence[str]) -> "LogFiles":
        """Return a ``LogFiles`` restricted to the given paths from :meth:`listing`."""
        escaped_paths = [
            "".join("\\" + char if char in "\\*?[]{}" else char for char in path)
            for path in paths
        ]
        return LogFiles(self._spark, escaped_paths, self._root)

    def lines(self) -> DataFrame:
        """Return ``(file_name, line)`` for every line."""
        return self._text().select(
            self._name(F.col("_metadata.file_path")), F.col("value").alias("line")
        )

    def numbered_lines(self) -> DataFrame:
        """Return ``(file_name, line_no, line)``, numbered from 1 in each file. Requires an extra scan."""
        return _with_line_numbers(self._text(), ["file"]).select(
            self._name(F.col("file")), "line_no", "line"
        )

    def _text(self) -> DataFrame:
        return self._spark.read.text(self._paths, recursiveFileLookup=True)

    def _name(self, uri: Column) -> Column:
        path = _percent_decode(F.regexp_replace(uri, "^[^/]*:(//[^/]*)?", ""))
        if self._root is None:
            return path.alias("file_name")
        prefix = SharedPath(self._spark, self._root).absolute().removesuffix("/") + "/"
        relative_path = F.substr(path, F.lit(len(prefix) + 1))
        return (
            F.when(path.startswith(prefix), relative_path)
            .otherwise(path)
            .alias("file_name")
        )


def _percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes, preserving plus signs."""
    decoded = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)


def write_log_files(lines: DataFrame, folder: str) -> None:
    """Write ``(file_name, line)`` rows as plain text to a new directory, without a shuffle.

    The text reader strips one byte order mark (BOM) from the start of each part file. Leading BOMs on a line
    are therefore escaped by doubling, and :func:`read_log_files` halves their count again, rounding up.
    """
    escaped_line = F.regexp_replace(
        "line", rf"\G{_BYTE_ORDER_MARK}", _BYTE_ORDER_MARK * 2
    )
    line = F.when(F.col("line").startswith(_BYTE_ORDER_MARK), escaped_line).otherwise(
        F.col("line")
    )
    lines.select("file_name", line.alias("line")).write.partitionBy("file_name").text(
        folder
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup file, or a directory's files in name order, as ``(line_no, line)`` rows numbered from 1."""
    return _with_line_numbers(spark.read.text(path, lineSep="\n"), []).select(
        "line_no", "line"
    )


def _with_line_numbers(raw_lines: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Add ``line_no`` by numbering lines within each input split and adding offsets from per-split counts.

    Only the counts are combined across tasks. A lookup file has few splits, but an archive, which is
    numbered per file, may have arbitrarily many.
    """
    lines = raw_lines.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
    )
    splits = lines.groupBy("file", "split").agg(
        F.count("*").alias("size"), F.max("place").alias("last_place")
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*partition_by).orderBy("file", "split")
    )
    splits = splits if partition_by else splits.coalesce(1)
    offsets = splits.select(
        "file", "split", cumulative_count - F.col("last_place")
    ).toDF("of_file", "of_split", "offset")
    join_condition = F.expr("file = of_file AND split = of_split")
    joined = (
        LookupTable(offsets).join(lines, join_condition)
        if partition_by
        else lines.join(F.broadcast(offsets), join_condition)
    )
    return joined.withColumn("line_no", F.col("place") + F.col("offset"))


def write_numbered_lines(lines: DataFrame, folder: str) -> None:
    """Write ``(line_no, line)`` rows as plain text to a new directory, preserving line order."""
    lines.orderBy("line_no").select("line").write.text(folder)
