"""Fold assignment, bounded sampling and filtering for document DataFrames."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    create_map,
    desc,
    expr,
    lit,
    pmod,
    xxhash64,
)

from asknown.operators.joins import broadcast_if_small
from asknown.storage.scratch import spill

MAX_LABELS = 1000


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs_df.selectExpr(
        "bigint(doc_id) AS doc_id", "nvl(string(text), '') AS text"
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``crc32(string(doc_id)) % n_folds == fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs_df`` against ``excluded_df`` on ``doc_id``, preserving all columns.

    The join is null-safe: rows that share an id, including null, are kept or dropped together. The
    text is shuffled only if the excluded ids are measured to be too large to broadcast.
    """
    ids_df = broadcast_if_small(spill(excluded_df.select("doc_id")))
    return docs_df.join(
        ids_df, docs_df["doc_id"].eqNullSafe(ids_df["doc_id"]), "left_anti"
    )


def sample_excerpts(
    docs_df: DataFrame, max_rows: int, max_chars: int, label: Column | None = None
) -> DataFrame:
    """Sample up to ``max_rows`` excerpts as ``label`` and ``text``, roughly balanced across labels.

    Rows and excerpt offsets are chosen by hashing ``doc_id``, so the sample is independent of
    partitioning. Rows with a null label, or with null or empty text, are excluded.
    """
    labeled_df = docs_df.select(
        (lit("") if label is None else label).cast("string").alias("label"),
        col("text").cast("string"),
        xxhash64("doc_id").alias("draw"),
    ).where("label IS NOT NULL")
    label_counts = labeled_df.groupBy("label").count().take(MAX_LABELS + 1)
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"cannot sample by more than {MAX_LABELS} distinct labels")
    if not label_counts:
        return labeled_df.drop("draw").limit(0)

    quota = max_rows / len(label_counts)
    fractions = create_map(
        *(lit(item) for name, n in label_counts for item in (name, quota / n))
    )
    sampled_df = labeled_df.where(
        pmod("draw", lit(1 << 48)) / (1 << 48) < fractions[col("label")]
    )
    start_expr = (
        f"int(1 + pmod(xxhash64(draw), greatest(length(text) - {max_chars} + 1, 1)))"
    )
    excerpts_df = sampled_df.withColumn(
        "text", expr(f"substring(text, {start_expr}, {max_chars})")
    )
    hash_ordered_df = excerpts_df.where("text != ''").orderBy(
        xxhash64("draw"), "label", "text"
    )
    return hash_ordered_df.limit(max_rows).drop("draw")


def most_frequent(counts_df: DataFrame, max_rows: int) -> pa.Table:
    """Return up to ``max_rows`` top rows by ``count``, dropping ties that straddle the limit.

    The cutoff is derived from a histogram with fewer than ``sqrt(2 * sum(count))`` rows, which
    avoids sorting the full table.
    """
    histogram_df = counts_df.groupBy(col("count").alias("value")).count()
    cutoff = cumulative_rows = 0
    for frequency, n_rows in histogram_df.orderBy(desc("value")).take(max_rows + 1):
        cumulative_rows += n_rows
        if cumulative_rows > max_rows:
            cutoff = frequency
            break
    return counts_df.where(col("count") > cutoff).toArrow()
