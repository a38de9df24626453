"""Reconstruct text files from a table of numbered lines."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from asknown.sources.task_files import SerializableFolder
from asknown.storage.scratch import create_scratch_folder

LINES_PER_CHUNK = 500_000


def land_lines(
    lines: DataFrame,
    lines_per_piece: int = LINES_PER_CHUNK,
    output_path: str | None = None,
) -> str:
    """Write ``(path, line_no, line)`` rows as files in a new folder and return its path.

    Each output file is written by one task, so large files are split into chunks that each repeat
    the header. A file with no line 1 gets an empty first line, so that a data line is never
    mistaken for the header.
    """
    if (
        invalid_row := lines.where(col("path").rlike(r"(^|/)\.{0,2}(/|\z)"))
        .select("path")
        .first()
    ):
        raise ValueError(f"not a plain relative path: {invalid_row.path!r}")
    output_path = output_path or create_scratch_folder(lines.sparkSession)
    folder = SerializableFolder.at(lines.sparkSession, output_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for file_name, file_rows in groupby(rows, lambda row: row[0]):
            with folder.create(file_name) as stream:
                stream.writelines(f"{line}\n".encode() for _, line in file_rows)
        return iter(())

    chunked_lines = lines.withColumn(
        "piece", expr(f"greatest(line_no - 1, 0) DIV {lines_per_piece}")
    )
    headers = (
        chunked_lines.select("path", "piece")
        .distinct()
        .join(lines.where("line_no = 1").select("path", "line"), "path", "left")
        .withColumn("line_no", lit(None))
    )
    (
        headers.unionByName(chunked_lines.where("line_no != 1"))
        .repartition("path", "piece")
        .sortWithinPartitions("path", "piece", "line_no")
        .selectExpr(
            "path || if(piece = 0, '', '.piece-' || piece) AS name",
            "nvl(line, '') line",
        )
        .mapInArrow(write_partition, "name string")
        .write.format("noop")
        .mode("append")
        .save()
    )
    return output_path
