"""Read the tab-separated files of the quarterly financial statement data sets.

Each quarter's folder contains ``sub.txt`` (filings) and ``num.txt`` (numbers). Column order varies
between quarters, and Spark's CSV reader matches columns across files by position. The files are
therefore read as text in one scan, and each line is parsed using the header of its own file.
File listing and header reads run on executors, and large files are split across tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    regexp_replace,
    size,
    split,
    substring_index,
    when,
)

from asknown.functions.numbers import parse_decimal, parse_integer
from asknown.reporting import log_findings
from asknown.sources.task_files import TASK_BYTES, list_files, read_lines_after_header
from asknown.storage.scratch import spill

log = logging.getLogger(__name__)

# A file may continue in chunks named ``<file>.piece-1`` and so on, each repeating the header.
CHUNK_SUFFIX_PATTERN = r"\.piece-[0-9]+$"

_STRIP_CR_SQL = (
    "if(endswith(line, chr(13)), left(line, length(line) - 1), line) AS line"
)


@dataclass(frozen=True)
class FileSpec:
    """A file name and its required columns with their data types."""

    name: str
    columns: Mapping[str, str]


SUBMISSIONS = FileSpec(
    "sub.txt",
    {
        "adsh": "string",
        "cik": "bigint",
        "name": "string",
        "form": "string",
        "period": "bigint",
        "filed": "bigint",
        "prevrpt": "tinyint",
    },
)
NUMBERS = FileSpec(
    "num.txt",
    {
        "adsh": "string",
        "tag": "string",
        "ddate": "bigint",
        "qtrs": "tinyint",
        "uom": "string",
        "value": "double",
    },
)


class LandedFilings:
    """Reader for the files in all subfolders of ``root``, listed once at construction."""

    def __init__(self, spark: SparkSession, root: str, task_bytes: int = TASK_BYTES):
        self._root, self._task_bytes = root, task_bytes
        filing_path_pattern = (
            rf"/({SUBMISSIONS.name}|{NUMBERS.name})($|{CHUNK_SUFFIX_PATTERN})"
        )
        files = list_files(spark, root, filing_path_pattern).where(
            "contains(path, '/')"
        )
        self._files = spill(
            strip_carriage_returns(
                files.withColumnRenamed("first_line", "line")
            ).select(
                "path",
                "size",
                "error",
                split_fields("line").alias("header"),
                regexp_replace("path", r"/[^/]*\z", "").alias("folder"),
                regexp_replace("path", f"(?s)^.*/|{CHUNK_SUFFIX_PATTERN}", "").alias(
                    "file"
                ),
            )
        )

    @property
    def folders(self) -> DataFrame:
        """Each ``folder`` containing files, with its base name as ``quarter`` and any ``defect``.

        A valid folder has both files with all required columns. ``is_hidden`` flags names starting
        with an underscore, which by convention means the folder is still being written.
        """
        error_exprs = []
        for spec in (NUMBERS, SUBMISSIONS):
            matches_spec = col("file") == spec.name
            error_expr = when(
                bool_or(matches_spec),
                F.max(when(matches_spec, _validation_error_expr(spec))),
            )
            error_exprs.append(
                concat(lit(f"{spec.name} "), error_expr.otherwise("is absent"))
            )
        validated_folders = self._files.groupBy("folder").agg(
            coalesce(*error_exprs).alias("defect")
        )
        return validated_folders.selectExpr(
            "folder",
            "substring_index(folder, '/', -1) AS quarter",
            "startswith(quarter, '_') AS is_hidden",
            "defect",
        )

    def unusable_files(self, spec: FileSpec) -> DataFrame:
        """Return the ``path`` and ``problem`` of each file for ``spec`` that fails validation."""
        files = self._files.where(col("file") == spec.name)
        return files.select(
            "path", _validation_error_expr(spec).alias("problem")
        ).dropna()

    def rows(self, spec: FileSpec, folders: DataFrame | None = None) -> DataFrame:
        """Return ``folder`` and the typed columns for every non-empty data line.

        Extra fields are ignored. Missing, empty and unparsable fields become null. Quotes are
        treated as literal characters.
        """
        files = self._files.where(
            (col("file") == spec.name) & _validation_error_expr(spec).isNull()
        )
        if folders is not None:
            files = files.join(folders.select("folder"), "folder", "left_semi")
        column_indexes = (
            array_position("header", name).cast("int") - 1 for name in spec.columns
        )
        files = files.select(
            "path", "size", "folder", array(*column_indexes).alias("places")
        )
        lines = strip_carriage_returns(
            read_lines_after_header(files, self._root, self._task_bytes)
        )
        typed_columns = [
            _parse_numeric_field(f"get(cells, places[{index}])", data_type).alias(name)
            for index, (name, data_type) in enumerate(spec.columns.items())
        ]
        non_empty_lines = lines.where("line != ''").withColumn(
            "cells", split_fields("line")
        )
        return non_empty_lines.select("folder", *typed_columns)

    def tables(self, folders: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Read the submissions and numbers in the given folders, adding a ``quarter`` column."""
        quarter = substring_index("folder", "/", -1)
        submissions, numbers = (
            self.rows(spec, folders) for spec in (SUBMISSIONS, NUMBERS)
        )
        return submissions.withColumn("quarter", quarter), numbers.withColumn(
            "quarter", quarter
        )


def scan_files(
    spark: SparkSession, root: str, spec: FileSpec, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Read all files for ``spec`` under ``root``, adding a ``path`` column.

    Invalid files are logged and skipped.
    """
    filings = LandedFilings(spark, root, task_bytes)
    skipped_files = filings.unusable_files(spec).selectExpr(
        "path", "'which ' || problem"
    )
    log_findings(log, "file(s) skipped", skipped_files)
    return filings.rows(spec).selectExpr(
        f"folder || '/{spec.name}' AS path", *spec.columns
    )


def split_fields(line: Column | str) -> Column:
    """Split a line on tabs, preserving trailing empty fields."""
    return split(line, "\t")


def strip_carriage_returns(lines: DataFrame) -> DataFrame:
    """Strip the trailing carriage return that Windows line endings leave on each ``line``."""
    return lines.selectExpr("* EXCEPT (line)", _STRIP_CR_SQL)


def _validation_error_expr(spec: FileSpec) -> Column:
    missing_columns = array_except(lit(list(spec.columns)), "header")
    return (
        when(isnotnull("error"), concat(lit("cannot be read: "), "error"))
        .when(col("size") == 0, "is empty")
        .when(
            size(missing_columns) > 0,
            concat(lit("lacks "), array_join(missing_columns, ", ")),
        )
    )


def _parse_numeric_field(field_sql: str, data_type: str) -> Column:
    if data_type == "string":
        return expr(f"nullif({field_sql}, '')")
    return (
        parse_decimal(field_sql)
        if data_type == "double"
        else parse_integer(field_sql, data_type)
    )
