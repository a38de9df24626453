"""List files and read or write small metadata files using the session's Hadoop configuration."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from asknown.session import unless_configured

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SIZED_FILES = 32


class Folder:
    """A folder on a local disk, HDFS or an object store. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._java_class = partial(getattr, spark.sparkContext._jvm)
        self._to_path = self._java_class("org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}" if name else self.path

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._to_path(self / name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        listing = self._fs.listStatus(self._to_path(self / name))
        # Fetching the listing as one string, "{path,path}", saves three JVM calls per entry.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(listing)
        text = self._java_class("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return (
            sorted(f",{text[1:-1]}".split(f",{paths[0].getParent()}/")[1:])
            if paths
            else []
        )

    def size(self, name: str = "") -> int:
        """Return the size of a file in bytes."""
        return self._fs.getFileStatus(self._to_path(self / name)).getLen()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._to_path(self / name))
        try:
            return self._java_class("org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a staging file. The target must not exist yet."""
        staging_name = f"{name}.{uuid4().hex}.staged"
        stream = self._fs.create(self._to_path(self / staging_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._rename(staging_name, name)

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        path = self / f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._to_path(path))
        self._fs.deleteOnExit(self._to_path(path))
        return path

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        path = self.make_temporary(prefix)
        try:
            yield path
        finally:
            self._fs.delete(self._to_path(path), True)

    def _rename(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(self / target)
        if not self._fs.rename(
            self._to_path(self / source), self._to_path(self / target)
        ):
            raise OSError(f"could not move {self / source} to {self / target}")


def load_paths(
    spark: SparkSession, reader: DataFrameReader, paths: Sequence[str]
) -> DataFrame:
    """Load the given paths literally, escaping glob characters.

    Listing uses one task per core unless the session configures otherwise. With Spark's default of
    one task per path, listing a table with daily partitions takes longer than reading it.
    """
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    with unless_configured(
        spark, _LISTING_PARALLELISM_CONF, spark.sparkContext.defaultParallelism
    ):
        return reader.load(escaped_paths)


def source_bytes(rows: DataFrame) -> int:
    """Estimate the total size in bytes of a DataFrame's input files by sampling their sizes."""
    files = sorted(rows.inputFiles())
    sampled_files = files[:: len(files) // _SIZED_FILES + 1]
    sampled_bytes = sum(
        Folder(rows.sparkSession, unquote(uri)).size() for uri in sampled_files
    )
    return sampled_bytes * len(files) // max(len(sampled_files), 1)
