"""Exact deduplication using Grace hash partitioning.

Each pass hashes the records into buckets and spills them to the shared folder. Buckets that fit in
memory are loaded into an open-addressing hash table, which compares full texts so that a hash
collision cannot merge distinct ones. Oversized buckets are repartitioned in another pass with a
different hash function.

Repartitioning cannot fix skew caused by many copies of one text. Duplicates are therefore
pre-aggregated into a leader record before each shuffle, and the remaining copies (followers) get
their group afterwards through a join with that leader.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    nvl,
    regexp_replace,
    sha2,
    struct,
)

from asknown.llm.arrays import binary_array, byte_view
from asknown.llm.batches import Columns, map_groups, map_slices
from asknown.llm.corpus import select_texts, exclude_documents
from asknown.llm.words import WHITESPACE
from asknown.operators.joins import broadcast_if_small
from asknown.storage.scratch import materialize, spill, temporary_folder

BUCKET_BYTES = 32 << 20

_BUCKETS_PER_PARTITION = 16
_RECORD_BYTES = 64
_MIN_RECORDS = 8
_TO_SPACES = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))

# A record represents ``copies`` rows. Records merged into their ``leader`` have null content.
_PARTIAL_DEDUP_SCHEMA = (
    "row long, doc_id long, leader long, copies long, content binary"
)


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are compared after collapsing each run of ASCII whitespace to one space, with null treated
    as empty. Exactly one row per group is ``kept``, even if that row is repeated: the one with the
    smallest id, nulls last. Each hash table holds up to ``bucket_bytes`` of text, or eight texts if
    they exceed that limit. Empty input produces empty output.
    """
    spark = docs.sparkSession
    rows = select_texts(docs).withColumn("row", monotonically_increasing_id())
    n_tasks = max(
        rows.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    records = map_slices(
        rows, _partial_dedup_texts, _PARTIAL_DEDUP_SCHEMA, bucket_bytes // 4
    )
    with temporary_folder(spark) as folder:
        deduplicator = _MultiPassDeduplicator(folder, bucket_bytes)
        groups = deduplicator.groups(records, n_tasks * _BUCKETS_PER_PARTITION, depth=0)
        kept_expr = "row = keep_row AS kept"
        return spill(
            groups.selectExpr(
                "doc_id", "keep_id", "group_size", kept_expr, "text_sha256"
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all columns and the original text."""
    groups = find_exact_duplicates(docs)
    duplicates = groups.where("NOT kept")
    deduplicated = exclude_documents(docs, duplicates)

    # A kept row that shares its id with a dropped row can only be identified by its text.
    same_id = expr("stays.doc_id <=> goes.doc_id")
    ambiguous = (
        groups.where("kept")
        .alias("stays")
        .join(duplicates.alias("goes"), same_id, "left_semi")
    )
    ambiguous = materialize(ambiguous)
    if ambiguous.isEmpty():
        return deduplicated
    digest = sha2(regexp_replace(nvl("text", lit("")), r"[\x20\x09-\x0D]+", " "), 256)
    rows = docs.select(struct("*").alias("doc"), digest.alias("digest"))
    condition = rows["doc.doc_id"].eqNullSafe(ambiguous.doc_id) & (
        rows.digest == ambiguous.text_sha256
    )
    restored = rows.join(ambiguous, condition, "left_semi").dropDuplicates(["digest"])
    return deduplicated.union(restored.select("doc.*"))


def match_equal_records(contents: pa.Array, hashes: np.ndarray) -> np.ndarray:
    """Map each record to the index of a representative record with the same content.

    Uses an open-addressing hash table with vectorized linear probing. Equal records probe in
    lockstep and reach the same slot. A record resolves to a slot only if its full content equals
    the occupant's.
    """
    table = np.full(2 * len(hashes) + 1, -1)
    representatives = np.empty(len(hashes), np.int64)
    pending = np.arange(len(hashes))
    slots = (hashes % len(table)).astype(np.int64)
    while len(pending):
        is_empty = table[slots] < 0
        table[slots[is_empty]] = pending[is_empty]
        occupants = table[slots]
        resolved = occupants == pending
        same_hash = np.flatnonzero(~resolved & (hashes[occupants] == hashes[pending]))
        resolved[same_hash] = pc.equal(
            contents.take(pending[same_hash]), contents.take(occupants[same_hash])
        )
        representatives[pending[resolved]] = occupants[resolved]
        pending = pending[~resolved]
        slots = (slots[~resolved] + 1) % len(table)
    return representatives


@dataclass(frozen=True)
class _MultiPassDeduplicator:
    folder: str
    bucket_bytes: int

    def groups(self, records: DataFrame, n_buckets: int, depth: int) -> DataFrame:
        """Bucket and spill the records, then assign each one to its duplicate group."""
        max_record_bytes = self.bucket_bytes // _MIN_RECORDS
        bucketed = records.selectExpr(
            "*",
            f"nvl2(content, pmod(xxhash64({depth}, content), {n_buckets}), NULL) AS bucket",
            f"least(length(content) + {_RECORD_BYTES}, {max_record_bytes}) AS bytes",
        )
        spilled = spill(bucketed, self.folder)
        leaders = spilled.where("bucket IS NOT NULL")
        bucket_sizes = leaders.groupBy("bucket").agg(F.sum("bytes").alias("bytes"))
        oversized = materialize(
            bucket_sizes.where(f"bytes > {self.bucket_bytes}").selectExpr(
                "bucket", f"ceil(2 * bytes / {self.bucket_bytes}) AS n_slices"
            )
        )
        n_slices = oversized.agg(F.sum("n_slices")).first()[0]
        if not n_slices:
            return self._with_followers(self._load(leaders), spilled)

        oversized = broadcast_if_small(oversized)
        salted = leaders.join(oversized, "bucket").withColumn(
            "slice", expr(f"pmod(xxhash64({depth}, row), n_slices)")
        )
        combined = map_groups(
            salted, ["bucket", "slice"], _partial_dedup_records, _PARTIAL_DEDUP_SCHEMA
        )
        in_memory_groups = self._load(leaders.join(oversized, "bucket", "left_anti"))
        overflow_groups = self.groups(combined, n_slices, depth + 1)
        return self._with_followers(
            in_memory_groups.unionByName(overflow_groups), spilled
        )

    def _load(self, records: DataFrame) -> DataFrame:
        """Compute duplicate groups for records whose buckets fit in memory."""
        schema = "row long, doc_id long, keep_row long, keep_id long, group_size long, "
        projected = records.select("bucket", "row", "doc_id", "copies", "content")
        return map_groups(
            projected, ["bucket"], _deduplicate_bucket, schema + "text_sha256 string"
        )

    def _with_followers(self, groups: DataFrame, spilled: DataFrame) -> DataFrame:
        """Add followers to their leader's group. Join fan-out is bounded by hash table capacity."""
        groups = spill(groups, self.folder)
        leader_groups = groups.drop("doc_id").withColumnRenamed("row", "leader")
        followers = spilled.where("bucket IS NULL").select("row", "doc_id", "leader")
        return groups.unionByName(
            followers.join(leader_groups, "leader").drop("leader")
        )


def _partial_dedup_texts(batch: pa.RecordBatch) -> Columns:
    records = batch.append_column("content", _collapse_whitespace(batch["text"]))
    return _partial_dedup_records(
        records.append_column("copies", pa.repeat(1, batch.num_rows))
    )


def _partial_dedup_records(records: pa.RecordBatch) -> Columns:
    leaders, group_sizes = _select_canonical_records(records)
    leaders_only = pa.array(leaders, mask=leaders != np.arange(len(leaders)))
    rows = records["row"]
    return (
        rows,
        records["doc_id"],
        rows.take(leaders),
        group_sizes,
        records["content"].take(leaders_only),
    )


def _deduplicate_bucket(bucket: pa.RecordBatch) -> Columns:
    leaders, group_sizes = _select_canonical_records(bucket)
    distinct, inverse = np.unique(leaders, return_inverse=True)
    rows = bucket["row"]
    ids = bucket["doc_id"]
    contents = bucket["content"]
    digests = pa.array(
        [sha256(contents[leader].as_buffer()).hexdigest() for leader in distinct]
    )
    return (
        rows,
        ids,
        rows.take(leaders),
        ids.take(leaders),
        group_sizes,
        digests.take(inverse),
    )


def _select_canonical_records(records: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each record's leader index (smallest id in its group) and its group's row count."""
    contents = records["content"]
    hashes = np.uint64(
        [xxhash.xxh3_64_intdigest(content.as_buffer()) for content in contents]
    )
    group_ids = match_equal_records(contents, hashes)
    order = pc.sort_indices(
        records, [("doc_id", "ascending"), ("row", "ascending")]
    ).to_numpy()
    distinct, first_indices = np.unique(group_ids[order], return_index=True)
    leaders = order[first_indices].astype(np.int64)[
        np.searchsorted(distinct, group_ids)
    ]
    return (
        leaders,
        np.bincount(group_ids, records["copies"]).astype(np.int64)[group_ids],
    )


def _collapse_whitespace(texts: pa.Array) -> pa.Array:
    data, offsets = byte_view(texts)
    data = np.frombuffer(data.tobytes().translate(_TO_SPACES), np.uint8)
    is_space = data == ord(" ")
    is_extra_space = np.zeros(len(data) + 1, bool)
    np.logical_and(is_space[1:], is_space[:-1], out=is_extra_space[1:-1])
    is_extra_space[offsets] = False
    removed_before = np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    return binary_array(data[~is_extra_space[:-1]], offsets - removed_before)
