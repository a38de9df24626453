"""Equi-joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

HOT_KEY_ROWS = 10_000
MAX_SALTED_KEYS = 100
SALT_BUCKETS = 512

MAX_BROADCAST_BYTES = 64 << 20
_HASH_ENTRY_BYTES = 64

# Bloom filter size in 64-bit words. The false positive rate is about 1% at four million keys.
BLOOM_FILTER_WORDS = 1 << 20

# Approximate maximum number of rows per task in a clustered join.
CLUSTER_ROWS = 1_000_000


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` that has few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. A lookup that was just
    aggregated by the same keys is not reshuffled, which would leave the hot key in one task.
    Adding the keys' hash as a join key gives the join its own partitioning, so it can always be
    split. The key columns must have the same types on both sides.
    """
    key_hash = xxhash64(*keys)
    hashed_df = rows.withColumn("_route", key_hash)
    return hashed_df.join(
        lookup.withColumn("_route", key_hash), ["_route", *keys], how
    ).drop("_route")


def clustered_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], by: str
) -> DataFrame:
    """Inner join so that the result can be written partitioned on ``by`` without another shuffle.

    ``by`` must be a low-cardinality join key. Rows are counted per key first, and each value of
    ``by`` gets dedicated tasks in proportion to its row count. If any single key exceeds
    ``CLUSTER_ROWS``, this falls back to ``skew_join`` and rebalances the result.
    """
    key_counts = (
        rows.select(*keys).union(lookup.select(*keys)).dropna().groupBy(*keys).count()
    )
    cluster_sizes = sorted(
        key_counts.groupBy(by).agg(F.sum("count"), F.max("count")).collect()
    )
    if not cluster_sizes or any(
        max_key_rows > CLUSTER_ROWS for *_, max_key_rows in cluster_sizes
    ):
        return skew_join(rows, lookup, keys, "inner").hint("rebalance", by)

    map_entries, n_tasks = [], 0
    for value, n_rows, _ in cluster_sizes:
        n_cluster_tasks = ceil(n_rows / CLUSTER_ROWS)
        map_entries += [lit(value), lit([n_tasks, n_cluster_tasks])]
        n_tasks += n_cluster_tasks
    task_range = create_map(*map_entries)[col(by)]
    task_id = task_range[0] + pmod(F.hash(*keys), task_range[1])
    left, right = (
        df.select(task_id.alias("_task"), "*").repartitionById(n_tasks, "_task")
        for df in (rows, lookup)
    )
    return left.join(right, ["_task", *keys]).drop("_task")


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a salted ``skew_join`` for ``rows`` that are cheap to read twice and may have duplicates.

    AQE detects skew by compressed size, and duplicate rows compress to almost nothing. Hot keys
    are therefore found by row count. Their rows are salted by input partition ID, and their lookup
    rows are replicated once per salt. All other keys are joined unsalted.
    """
    key_hash = xxhash64(*keys).alias("_hash")
    hot_keys = broadcast(
        rows.groupBy(key_hash)
        .count()
        .where(f"count > {HOT_KEY_ROWS}")
        .orderBy(desc("count"), "_hash")
        .limit(MAX_SALTED_KEYS)
        .selectExpr("_hash", f"{SALT_BUCKETS} AS _salts")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = df.select("*", key_hash).join(hot_keys, "_hash", "left")
        return with_salt_counts.selectExpr(
            "* EXCEPT (_hash, _salts)", f"{salt_expr} AS _salt"
        )

    salted_rows = add_salt(rows, "spark_partition_id() % nvl(_salts, 1)")
    replicated_lookup = add_salt(lookup, "explode(sequence(0, nvl(_salts, 1) - 1))")
    return skew_join(salted_rows, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def split_by_bloom_filter(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    n_words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches, without shuffling them.

    The keys of ``lookup`` are broadcast as a Bloom filter of bounded size. It has no false
    negatives, but its false positive rate grows with the number of keys. The key columns must have
    the same types on both sides.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod({key_hash}, {n_words}) AS _word")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (40, 48, 56)
    )
    bloom = lookup.groupBy(word_index).agg(expr(f"bit_or({bitmask}) AS _bits"))
    probed = rows.select("*", word_index).join(broadcast(bloom), "_word", "left")
    may_match = expr(f"(({bitmask}) & ~nvl(_bits, 0L)) = 0")
    return probed.where(may_match).drop(*bloom.columns), probed.where(~may_match).drop(
        *bloom.columns
    )


def apply_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pre-filter rows to the keys in ``lookup`` ahead of an exact step, allowing false positives."""
    return split_by_bloom_filter(rows, lookup, keys)[0]


def fits_in_broadcast(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether a DataFrame is small enough to broadcast.

    This triggers a Spark action, so the DataFrame should be cheap to compute.
    """
    row_bytes = octet_length(to_json(struct("*"))) + _HASH_ENTRY_BYTES
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the DataFrame's measured size fits; otherwise its joins shuffle."""
    return broadcast(rows) if fits_in_broadcast(rows, max_bytes) else rows
