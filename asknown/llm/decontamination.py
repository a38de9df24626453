"""Benchmark decontamination: detect and remove benchmark passages in training text.

The benchmark's word n-grams are broadcast as a hash index. Each task hashes every n-gram in its
documents and verifies the few candidate matches word by word, so hash collisions cannot cause false
positives. The corpus is read once and is not shuffled.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, octet_length, sort_array, xxhash64

from asknown.llm.arrays import (
    binary_array,
    byte_view,
    list_array,
    list_view,
    concat_ranges,
    offsets_to_row_indices,
)
from asknown.llm.batches import Columns, map_slices
from asknown.llm.corpus import select_texts, exclude_documents
from asknown.llm.words import NON_ALPHANUMERIC, Words, split_words
from asknown.operators.joins import broadcast_if_small
from asknown.storage.scratch import spill

WINDOW_WORDS = 10

# Maximum bytes of benchmark text per index. The index uses about ten times as much memory.
MAX_INDEX_BYTES = 8 << 20

_HITS_SCHEMA = "doc_id long, text_hash long, n_words long, hit_words array<int>, item_ids array<string>"


@dataclass(frozen=True)
class WindowSet:
    """Hash index of the distinct benchmark n-grams of a single width.

    N-grams with hash ``hashes[i]`` have indices from ``bounds[i]`` up to ``bounds[i + 1]``.
    N-gram ``j`` starts at word ``first_words[j]`` of the benchmark and occurs in ``items[j]``.
    """

    width: int
    hashes: pd.Index
    bounds: np.ndarray
    first_words: np.ndarray
    items: pa.ListArray

    @classmethod
    def of(cls, words: Words, width: int, item_mask: np.ndarray) -> WindowSet:
        """Index the n-grams of the items selected by ``item_mask``."""
        starts, hashes = words.windows(width)
        items = offsets_to_row_indices(words.offsets)[starts]
        starts, hashes, items = (
            column[item_mask[items]] for column in (starts, hashes, items)
        )
        word_ids = words.strings.dictionary_encode().indices.to_numpy()
        word_columns = {f"word_{i}": word_ids[starts + i] for i in range(width)}
        windows = (
            pa.table({"hash": hashes, "first": starts, "item": items, **word_columns})
            .group_by(["hash", *word_columns])
            .aggregate([("first", "min"), ("item", "distinct")])
            .sort_by("hash")
        )
        hashes, hash_offsets = np.unique(windows["hash"].to_numpy(), return_index=True)
        starts, items = (
            windows["first_min"].to_numpy(),
            windows["item_distinct"].combine_chunks(),
        )
        return cls(
            width,
            pd.Index(hashes),
            np.append(hash_offsets, len(windows)),
            starts,
            items,
        )

    def occurrences(
        self, words: Words, benchmark_words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and benchmark n-gram index of each verified match."""
        starts, hashes = words.windows(self.width)
        slots = self.hashes.get_indexer(hashes)
        starts = starts[slots >= 0]
        slots = slots[slots >= 0]
        n_candidates = self.bounds[slots + 1] - self.bounds[slots]
        starts = np.repeat(starts, n_candidates)
        windows = concat_ranges(self.bounds[slots], n_candidates)
        for i in range(self.width):
            expected = benchmark_words.take(self.first_words[windows] + i)
            is_match = np.asarray(pc.equal(words.strings.take(starts + i), expected))
            starts = starts[is_match]
            windows = windows[is_match]
        return starts, windows


class BenchmarkIndex:
    """N-gram index of benchmark items. An item shorter than ``width`` is indexed as one n-gram."""

    def __init__(self, items: pa.Table, width: int):
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        words = split_words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
        widths = np.minimum(words.counts, width)
        self._item_ids = encoded_ids.dictionary
        self._id_numbers = encoded_ids.indices.to_numpy()
        self._words = words.strings
        self._sets = [
            WindowSet.of(words, n, widths == n) for n in np.unique(widths) if n
        ]

    def scan(self, texts: pa.Array) -> Columns:
        """Return the word count, matched word positions and matched item ids for each text."""
        words = split_words(texts, NON_ALPHANUMERIC)
        is_hit = np.zeros(len(words.starts), bool)
        matches = [np.zeros((2, 0), np.int64)]
        for window_set in self._sets:
            starts, windows = window_set.occurrences(words, self._words)
            is_hit[starts[:, None] + np.arange(window_set.width)] = True
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            rows, windows = _distinct_pairs(rows, windows)
            items, offsets = list_view(window_set.items.take(windows))
            matches.append(
                np.stack(
                    [rows[offsets_to_row_indices(offsets)], self._id_numbers[items]]
                )
            )

        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, words.offsets)
        rows, id_codes = _distinct_pairs(*np.hstack(matches))
        return (
            words.counts,
            list_array(
                hits - words.offsets[offsets_to_row_indices(hit_offsets)], hit_offsets
            ),
            list_array(
                self._item_ids.take(id_codes),
                np.searchsorted(rows, range(len(texts) + 1)),
            ),
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_words``, ``hit_words`` and ``item_ids`` for every row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An n-gram is ``width`` consecutive
    words of an item, or the whole item if it is shorter. ``hit_words`` holds the zero-based
    positions of all matched words, and ``item_ids`` the sorted string ids of the matched items.

    A null text has no words, and an item without words matches nothing. A null item id becomes the
    empty string, and items that share an id count once. Duplicate documents each get an output row.
    A benchmark larger than ``max_index_bytes`` is partitioned, with one corpus scan per partition.
    """
    rows = select_texts(docs).withColumn("text_hash", xxhash64("text"))
    items = benchmark.selectExpr(
        "nvl(string(item_id), '') AS item_id", "nvl(string(text), '') AS text"
    ).distinct()
    partitions = list(_partition_benchmark(items, max_index_bytes))
    if len(partitions) == 1:
        return _scan(rows, partitions[0], width)

    first_hits, *remaining_hits = (
        spill(_scan(rows, partition, width)) for partition in partitions
    )
    return reduce(_merge_hits, remaining_hits, first_hits)


def drop_contaminated(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, preserving all columns."""
    return exclude_documents(docs, hits.where("size(hit_words) > 0"))


def remove_contaminated_spans(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for every row, with contaminated spans removed.

    A span is a run of matched words and the separators between them. The rest of the text is
    unchanged. A null text becomes the empty string.
    """
    rows = select_texts(docs).withColumn("text_hash", xxhash64("text"))
    rows_with_hits = _join_hits(rows, hits).select(
        "rows.doc_id", "text", "hits.hit_words"
    )
    return map_slices(rows_with_hits, _remove_hit_spans, "doc_id long, text string")


def _partition_benchmark(
    items: DataFrame, max_index_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively hash-partition items until each partition fits the size limit or has one item."""
    total_bytes = F.sum(octet_length("item_id") + octet_length("text") + 1)
    n_items, n_bytes = items.agg(count("*"), total_bytes).first()
    if n_items <= 1 or n_bytes <= max_index_bytes:
        yield items
        return
    n_partitions = n_bytes // max_index_bytes + 1
    for partition_id in range(n_partitions):
        predicate = (
            f"pmod(xxhash64({depth}, item_id, text), {n_partitions}) = {partition_id}"
        )
        yield from _partition_benchmark(
            items.where(predicate), max_index_bytes, depth + 1
        )


def _scan(rows: DataFrame, items: DataFrame, width: int) -> DataFrame:
    index_bc = rows.sparkSession.sparkContext.broadcast(
        BenchmarkIndex(items.toArrow(), width)
    )

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], batch["text_hash"], *index_bc.value.scan(batch["text"])

    return map_slices(rows, scan_batch, _HITS_SCHEMA).withColumn(
        "item_ids", sort_array("item_ids")
    )


def _join_hits(rows: DataFrame, hits: DataFrame) -> DataFrame:
    """Left-join on ``doc_id`` and ``text_hash``, aliasing the sides as ``rows`` and ``hits``."""
    unique_hits = spill(
        hits.where("size(hit_words) > 0").dropDuplicates(["doc_id", "text_hash"])
    )
    condition = expr("rows.doc_id <=> hits.doc_id AND rows.text_hash = hits.text_hash")
    return rows.alias("rows").join(
        broadcast_if_small(unique_hits).alias("hits"), condition, "left"
    )


def _merge_hits(rows: DataFrame, hits: DataFrame) -> DataFrame:
    union_exprs = (
        f"sort_array(array_union(rows.{name}, nvl(hits.{name}, array()))) AS {name}"
        for name in ("hit_words", "item_ids")
    )
    passthrough_columns = ("rows.doc_id", "rows.text_hash", "rows.n_words")
    return _join_hits(rows, hits).selectExpr(*passthrough_columns, *union_exprs)


def _remove_hit_spans(batch: pa.RecordBatch) -> Columns:
    (data, offsets), words = byte_view(batch["text"]), split_words(
        batch["text"], NON_ALPHANUMERIC
    )
    positions, position_offsets = list_view(batch["hit_words"])
    hits = positions + words.offsets[offsets_to_row_indices(position_offsets)]
    starts = words.starts[hits]
    lengths = np.diff(words.bounds)[hits]
    adjacent = np.flatnonzero((np.diff(hits) == 1) & (positions[1:] > 0))
    lengths[adjacent] = starts[adjacent + 1] - starts[adjacent]
    removed = concat_ranges(starts, lengths)
    cleaned = binary_array(
        np.delete(data, removed), offsets - np.searchsorted(removed, offsets)
    )
    return batch["doc_id"], cleaned


def _distinct_pairs(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(rows * (1 << 32) + values), 1 << 32)
