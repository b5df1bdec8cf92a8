"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._location = location
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(location)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    def absolute(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path).toUri().getPath()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def child_names(self) -> list[str]:
        """Return the names of this directory's direct children, or an empty list if it does not exist."""
        children = self._fs.listStatus(self._path) if self.exists() else []
        if not len(children):
            return []
        # Fetch the listing from the JVM as one string, "{a,b}". Per-entry calls take seconds on large directories.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(children)
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        return f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._fs.create(self._path)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def rename(self, target: SharedPath) -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def create(self) -> None:
        """Create this directory if it does not exist."""
        self._fs.mkdirs(self._path)

    def create_until_exit(self) -> None:
        """Create this directory, which must not exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self._location)
        self.create()
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def temporary_child(self) -> Iterator[SharedPath]:
        """Create a uniquely named subdirectory and delete only that subdirectory when the block exits."""
        child = self / f"footfall-{uuid.uuid4().hex}"
        child.create_until_exit()
        try:
            yield child
        finally:
            self._fs.delete(child._path, True)
