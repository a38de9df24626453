"""A store of Parquet tables with atomic multi-table commits.

Overwriting Parquet in place exposes readers to missing or duplicate rows, and a crash loses the old
data. Instead, every write goes to a new ``<table>/load=<id>`` folder, and a numbered JSON manifest
in ``_releases`` lists the folders that make up each table. Creating the manifest publishes the
update. Published data is immutable, so readers get snapshot isolation and never see orphan files
from failed jobs. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit
from pyspark.sql.types import StructType

from asknown.frames import empty_frame
from asknown.operators.joins import apply_bloom_filter, split_by_bloom_filter
from asknown.session import unless_configured
from asknown.storage.files import Folder, load_paths
from asknown.storage.scratch import materialize

# Internal partition column used only for bucketing, and hidden from readers.
KEY_BUCKET = "key_bucket"

# A merge shuffles up to this many retained rows with the new rows to produce fewer files.
MAX_REARRANGED_ROWS = 500_000

_RELEASES_FOLDER = "_releases"
_MIN_PARTITION_SIZE_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableLayout:
    """Write settings for a table. Sorting enables row group skipping via Parquet statistics.

    With ``rebalance=False``, each task writes its rows without another shuffle. Use this when an
    upstream shuffle has already clustered the rows by partition and sized the tasks.
    """

    name: str
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    compression: str = "zstd"
    rebalance: bool = True

    @property
    def partition_value(self) -> Column:
        """An expression for a row's partition value, as listed in ``Release.partitions``."""
        if self.partition_by is None:
            return lit("")
        return expr(
            f"nvl(nullif(string({self.partition_by}), ''), '{_NULL_PARTITION}')"
        )


class Store:
    """A versioned collection of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def open(self, number: int | None = None) -> Release:
        """Open a release by number, defaulting to the latest. An empty store is release 0."""
        if number is None:
            manifests = (
                name
                for name in self.root.names(_RELEASES_FOLDER)
                if name.endswith(".json")
            )
            number = max(
                (int(name.removesuffix(".json")) for name in manifests), default=0
            )
        if number == 0:
            return Release(self, 0, {}, {})
        return Release(
            self, number, **json.loads(self.root.read_text(_release_file(number)))
        )

    @contextmanager
    def update(self) -> Iterator[DraftRelease]:
        """Yield a draft and publish it atomically, unless the block raises or changes nothing."""
        base = self.open()
        draft = DraftRelease(self, base.number + 1, **json.loads(base.to_json()))
        yield draft
        if draft.to_json() != base.to_json():
            self.publish(draft)

    def publish(self, draft: DraftRelease) -> None:
        """Commit a draft. Raises ``FileExistsError`` if another writer committed first."""
        self.root.create_text(_release_file(draft.number), draft.to_json())

    def obsolete_folders(self, keep_releases: int) -> list[str]:
        """List data folders not referenced by the latest releases, for a retention job to delete.

        Folders belonging to an in-progress update are excluded.
        """
        latest = self.open().number
        retained = [
            self.open(number)
            for number in range(latest, 0, -1)[: max(keep_releases, 1)]
        ]
        obsolete = []
        for table in self.root.names():
            used = {folder for release in retained for folder in release.folders(table)}
            used_loads = {folder.partition("/")[0] for folder in used}
            for load in self.root.names(table):
                if (
                    not load.startswith("load=")
                    or load >= _load_prefix(latest + 1)
                    or load in used
                ):
                    continue
                subfolders = (
                    f"{load}/{n}"
                    for n in self.root.names(f"{table}/{load}")
                    if "=" in n
                )
                unused = (
                    sorted(set(subfolders) - used) if load in used_loads else [load]
                )
                obsolete += [self.root / f"{table}/{folder}" for folder in unused]
        return obsolete


class Release:
    """A point-in-time snapshot of a store's tables, with job progress metadata in ``marks``."""

    def __init__(self, store: Store, number: int, tables: dict, marks: dict):
        self.store = store
        self.spark = store.spark
        self.number = number
        self.marks = marks
        self._tables = tables

    def to_json(self) -> str:
        return json.dumps({"tables": self._tables, "marks": self.marks}, sort_keys=True)

    def has(self, table: str) -> bool:
        return table in self._tables

    def partition_column(self, table: str) -> str | None:
        return self._tables[table]["partition_by"] if self.has(table) else None

    def partitions(self, table: str) -> dict[str, list[str]]:
        """Map each partition value to its data folders. Unpartitioned tables use the value ''."""
        return self._tables[table]["partitions"] if self.has(table) else {}

    def read(
        self,
        table: str,
        partitions: Iterable[str] | None = None,
        or_empty: str | StructType | None = None,
    ) -> DataFrame:
        """Read all or selected partitions. ``or_empty`` is the schema for a missing table."""
        if not self.has(table):
            if or_empty is None:
                raise KeyError(f"no table {table!r} in {self.store.root.path}")
            return empty_frame(self.spark, or_empty)
        return self._scan(table, self.folders(table, partitions)).drop(
            "load", KEY_BUCKET
        )

    def read_days(
        self,
        table: str,
        date_column: str,
        start: date | None = None,
        end: date | None = None,
        or_empty: str | StructType | None = None,
    ) -> DataFrame:
        """Read an inclusive date range from a table partitioned by ``date_column`` or its month."""
        if start is None and end is None:
            return self.read(table, or_empty=or_empty)
        start, end = start or date.min, end or date.max
        overlapping_partitions = (
            value
            for value in self.partitions(table)
            if str(start)[: len(value)] <= value <= str(end)
        )
        in_range = f"{date_column} BETWEEN DATE '{start}' AND DATE '{end}'"
        return self.read(table, overlapping_partitions, or_empty).where(in_range)

    def folders(self, table: str, partitions: Iterable[str] | None = None) -> list[str]:
        """List the data folders of all or selected partitions, relative to the table's folder."""
        folders_by_partition = self.partitions(table)
        selected = (
            folders_by_partition if partitions is None else sorted(set(partitions))
        )
        return [
            folder
            for value in selected
            for folder in folders_by_partition.get(value, ())
        ]

    def _scan(self, table: str, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromDDL(self._tables[table]["schema"]).add("load", "string")
        if not folders:
            return empty_frame(self.spark, schema)
        base_path = self.store.root / table
        reader = (
            self.spark.read.format("parquet")
            .schema(schema)
            .option("basePath", base_path)
        )
        paths = [f"{base_path}/{folder}" for folder in folders]
        return load_paths(self.spark, reader, paths).select(*schema.names)


class DraftRelease(Release):
    """An uncommitted release. Its writes are visible only to itself until it is published."""

    def replace(self, layout: TableLayout, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._tables[layout.name] = _build_table_entry(
            layout, rows, self._write(layout, rows)
        )

    def drop(self, table: str) -> None:
        """Drop a table from this and subsequent releases."""
        self._tables.pop(table, None)

    def append(self, layout: TableLayout, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        partitions = self._partitions_for(layout, rows)
        for value, folders in self._write(layout, rows).items():
            partitions.setdefault(value, []).extend(folders)

    def replace_partitions(
        self, layout: TableLayout, rows: DataFrame, also: Iterable[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any others in ``also``."""
        partitions = self._partitions_for(layout, rows)
        partitions.update({value: [] for value in also} | self._write(layout, rows))

    def merge(
        self,
        layout: TableLayout,
        rows: DataFrame,
        keys: Sequence[str],
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, replacing existing rows with the same keys.

        The keys must determine the partition. In a partitioned table, only folders containing a
        matched row are rewritten, so inserting new keys costs no more than an append. Retained rows
        in those folders are copied without a shuffle if they exceed ``MAX_REARRANGED_ROWS``.

        If ``rows`` is already materialized, pass the subset that may match existing rows as
        ``replacing``. This avoids a second materialization and skips key lookups for the rest.
        """
        if replacing is None:
            rows = replacing = materialize(rows)
        partitions = self._partitions_for(layout, rows)
        affected_partitions = replacing.agg(
            collect_set(layout.partition_value)
        ).first()[0]
        if not affected_partitions and rows.isEmpty():
            return

        new_keys = replacing.select(*(col(key).alias(f"_new_{key}") for key in keys))
        join_condition = [col(key).eqNullSafe(col(f"_new_{key}")) for key in keys]

        def scan_folders(folders: Iterable[str]) -> DataFrame:
            return self._scan(layout.name, sorted(folders))

        def join_new_keys(df: DataFrame, how: str) -> DataFrame:
            return df.join(new_keys, join_condition, how)

        match_counts, passthrough_df = Counter(), None
        if stale_folders := self.folders(layout.name, affected_partitions):
            candidates = apply_bloom_filter(
                scan_folders(stale_folders), replacing, keys
            )
            match_counts = self._count_by_folder(
                layout, join_new_keys(candidates, "left_semi")
            )
        stale_folders = set(match_counts if layout.partition_by else stale_folders)
        if stale_folders and (
            retained_counts := self._count_by_folder(
                layout, scan_folders(stale_folders)
            )
            - match_counts
        ):
            candidates = scan_folders(retained_counts)
            if retained_counts.total() > MAX_REARRANGED_ROWS:
                candidates, unmatched_df = split_by_bloom_filter(
                    candidates, replacing, keys
                )
                passthrough_df = unmatched_df.select(*rows.columns)
            rows = (
                join_new_keys(candidates, "left_anti")
                .select(*rows.columns)
                .unionByName(rows)
            )

        # Keep scan partitions small: tasks sort the copied rows, which take 10x their size on disk.
        scan_size_limit = unless_configured(
            self.spark, _MAX_PARTITION_BYTES_CONF, "32m"
        )
        with nullcontext() if passthrough_df is None else scan_size_limit:
            written_partitions = self._write(layout, rows, passthrough_df)
        for value, folders in written_partitions.items():
            retained_folders = [
                folder
                for folder in partitions.get(value, ())
                if folder not in stale_folders
            ]
            partitions[value] = retained_folders + folders

    def _count_by_folder(self, layout: TableLayout, df: DataFrame) -> Counter[str]:
        counts = df.groupBy(layout.partition_value, "load").count().collect()
        return Counter(
            {
                folder: n_rows
                for value, load, n_rows in counts
                for folder in self.partitions(layout.name)[value]
                if folder.partition("/")[0] == f"load={load}"
            }
        )

    def _partitions_for(
        self, layout: TableLayout, rows: DataFrame
    ) -> dict[str, list[str]]:
        incoming = _build_table_entry(layout, rows, {})
        existing = self._tables.setdefault(layout.name, incoming)
        for key in ("schema", "partition_by"):
            if existing[key] != incoming[key]:
                raise ValueError(
                    f"{layout.name} has {key} {existing[key]}, not {incoming[key]}"
                )
        return existing["partitions"]

    def _write(
        self,
        layout: TableLayout,
        rows: DataFrame,
        passthrough_df: DataFrame | None = None,
    ) -> dict[str, list[str]]:
        """Write a new load. ``passthrough_df`` holds existing rows to copy without a shuffle."""
        load = f"{_load_prefix(self.number)}-{uuid4().hex[:12]}"
        load_path = f"{layout.name}/{load}"
        partition_columns = [layout.partition_by] if layout.partition_by else []
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        output_df = (
            rows.hint("rebalance", *partition_columns) if layout.rebalance else rows
        )
        if passthrough_df is not None:
            output_df = output_df.unionByName(passthrough_df)
        if partition_columns or layout.sort_by:
            output_df = output_df.sortWithinPartitions(
                *partition_columns, *layout.sort_by
            )
        writer = output_df.write.partitionBy(*partition_columns).option(
            "compression", layout.compression
        )
        if not partition_columns:
            writer.parquet(self.store.root / load_path)
            return {"": [load]}
        # Per-file overhead dominates with many small partitions, so even small writes need all cores.
        with unless_configured(self.spark, _MIN_PARTITION_SIZE_CONF, "16k"):
            writer.parquet(self.store.root / load_path)
        prefix = f"{layout.partition_by}="
        return {
            unquote(name.removeprefix(prefix)): [f"{load}/{name}"]
            for name in self.store.root.names(load_path)
            if name.startswith(prefix)
        }


def _build_table_entry(
    layout: TableLayout, rows: DataFrame, partitions: dict[str, list[str]]
) -> dict:
    schema = ", ".join(f"`{name}` {data_type}" for name, data_type in rows.dtypes)
    return {
        "schema": schema,
        "partition_by": layout.partition_by,
        "partitions": partitions,
    }


def _release_file(number: int) -> str:
    return f"{_RELEASES_FOLDER}/{number:08d}.json"


def _load_prefix(number: int) -> str:
    return f"load={number:08d}"
