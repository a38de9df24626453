"""List and read downloaded files on executors, to scale to large numbers of files.

Spark's built-in readers skip names starting with an underscore, cannot open certain other names,
cannot identify a file's first line, and fail an entire scan on one bad file. All of these affect
downloads, so tasks open them with PyArrow, which supports local disks, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, split
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from asknown.frames import constant_frame
from asknown.shipping import ship_package
from asknown.storage.files import Folder

TASK_BYTES = 128 << 20

_OPEN_COST_BYTES = 1 << 20
_BLOCK_BYTES = 256 << 10
_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size": pa.int64(),
        "modified": pa.timestamp("us", "UTC"),
        "first_line": pa.string(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class SerializableFolder:
    """A folder handle that can be serialized to executors. Paths are relative to its root."""

    system: fs.FileSystem
    root: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> SerializableFolder:
        ship_package(spark)
        scheme, _, location = Folder(spark, path).path.partition(":")
        if scheme == "file":
            return cls(fs.LocalFileSystem(), location)
        scheme = "s3" if scheme in ("s3a", "s3n") else scheme
        return cls(*fs.FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}"))

    def __truediv__(self, path: str) -> str:
        return f"{self.root}/{path}"

    def open(self, path: str) -> io.BufferedReader:
        return io.BufferedReader(self.system.open_input_file(self / path))

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Yield a stream to a staging file, moved to ``path`` on success so retries are safe."""
        parent = (self / path).rpartition("/")[0]
        staging_path = f"{parent}/{uuid4().hex}.staged"
        self.system.create_dir(parent)
        with self.system.open_output_stream(
            staging_path, buffer_size=_BLOCK_BYTES
        ) as stream:
            yield stream
        self.system.move(staging_path, self / path)

    def walk(self, path: str) -> list[fs.FileInfo]:
        """List the file at ``path``, or all files under it recursively if it is a folder."""
        entries = [self.system.get_file_info(self / path)]
        if entries[0].type == fs.FileType.Directory:
            entries = self.system.get_file_info(
                fs.FileSelector(self / path, recursive=True)
            )
        return [entry for entry in entries if entry.is_file]


def list_files(
    spark: SparkSession, root: str, header_path_pattern: str | None = None
) -> DataFrame:
    """List the relative ``path``, ``size`` and ``modified`` time of every file under ``root``.

    Files whose path matches ``header_path_pattern`` also include their ``first_line``, or the
    ``error`` raised while reading it. The listing is empty if the folder does not exist.
    """
    folder = SerializableFolder.at(spark, root)

    def build_listing_row(file: fs.FileInfo) -> dict:
        path = file.path.removeprefix(folder / "")
        row = {"path": path, "size": file.size, "modified": file.mtime}
        if header_path_pattern and re.search(header_path_pattern, path):
            try:
                with folder.open(path) as stream:
                    line = stream.readline().removesuffix(b"\n")
                row["first_line"] = line.decode("utf-8-sig", "replace")
            except OSError as error:
                row["error"] = str(error)
        return row

    def list_partition_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = (
                file for name in batch["name"].to_pylist() for file in folder.walk(name)
            )
            yield pa.RecordBatch.from_pylist(
                list(map(build_listing_row, files)), _LISTING_SCHEMA
            )

    entries = constant_frame(spark, zip(Folder(spark, root).names()), "name string")
    return entries.mapInArrow(list_partition_files, from_arrow_schema(_LISTING_SCHEMA))


def repartition_files_by_size(
    files: DataFrame,
    task_bytes: int = TASK_BYTES,
    opening_bytes: int = _OPEN_COST_BYTES,
) -> DataFrame:
    """Repartition a listing of files or byte ranges based on their total ``size``.

    ``opening_bytes`` is the estimated cost of opening a file, expressed in bytes read.
    """
    total_cost = files.agg(F.sum(col("size") + opening_bytes)).first()[0] or 0
    min_partitions = min(
        files.sparkSession.sparkContext.defaultParallelism, total_cost // opening_bytes
    )
    return files.repartition(
        max(total_cost // (task_bytes + opening_bytes), min_partitions, 1)
    )


def read_lines_after_header(
    files: DataFrame, root: str, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Return one row per non-header line: the file's columns except ``size``, then ``line``.

    Large files are split into byte ranges across tasks. Each task skips past the first line feed
    in its range and finishes the line that crosses the end, so only the header is left out.
    """
    folder = SerializableFolder.at(files.sparkSession, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
        ):
            path, start, size = (
                row[name][0].as_py() for name in ("path", "start", "size")
            )
            with folder.open(path) as stream:
                for block in _iter_line_blocks(stream, start, size):
                    yield row.append_column("block", pa.array([block]))

    byte_ranges = (
        files.where("size > 0")
        .withColumn("start", expr(f"explode(sequence(0, size - 1, {task_bytes}))"))
        .withColumn("size", expr(f"least(size - start, {task_bytes})"))
    )
    schema = StructType([*byte_ranges.schema]).add("block", "binary")
    blocks = repartition_files_by_size(byte_ranges, task_bytes).mapInArrow(
        read_partition, schema
    )
    line = explode(split(col("block").cast("string"), "\n"))
    return blocks.withColumn("line", line).drop("start", "size", "block")


def _iter_line_blocks(
    stream: io.BufferedReader, start: int, size: int
) -> Iterator[bytes]:
    stream.seek(start)
    remaining = size - len(stream.readline())
    while remaining >= 0 and (
        block := stream.read(min(remaining, _BLOCK_BYTES)) + stream.readline()
    ):
        remaining -= len(block)
        yield block.removesuffix(b"\n")
