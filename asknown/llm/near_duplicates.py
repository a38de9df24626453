"""Near-duplicate detection using an exact Jaccard self-join and connected components.

Documents are compared as sets of word shingles, indexed with the token-group matrix from Li, Yu and
Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021). Similar documents are partitioned
into groups of bounded size. A query's overlap with the union of a group's tokens is an upper bound
on its overlap with any member, so most groups can be pruned.

The full matrix would be larger than the corpus, so the bound is applied in two steps:

1. Prefix filtering. Tokens are ordered by ascending frequency. Sufficiently similar sets share a
   token in their prefixes (Xiao et al., 2008), so only those matrix cells are joined across the
   cluster. All tokens after a shared token are assumed to match.
2. Verification. Each candidate is shuffled to the group and checked against the group's full token
   union. Only candidates that pass are intersected with the individual members.

A document whose prefix has more unique tokens than the threshold allows is filtered out before any
set is shuffled. A large cluster of near-duplicates is first linked through one representative, and
documents already known to be connected are never compared, so such a cluster takes linear time.

Token order and group assignment affect only performance, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from asknown.llm.arrays import list_array, list_view, lengths_to_offsets, concat_ranges
from asknown.llm.batches import Columns, map_groups, map_partitions, map_slices
from asknown.llm.corpus import most_frequent, select_texts, exclude_documents
from asknown.llm.words import Words, split_words
from asknown.operators.components import find_component_roots
from asknown.operators.joins import broadcast_if_small, skew_join
from asknown.storage.scratch import spill, temporary_folder

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
GROUP_SIZE = 512

# A document counts toward the group size once per this many tokens, and at least once.
_TOKENS_PER_POSITION = 1024

# Extend each prefix by one token per this many tokens in the set, so that a few chance matches are
# not enough to pass the prefix filter (Wang, Li and Feng, 2012).
_TOKENS_PER_SPARE = 25

# Token bit layout, from high to low: shingle frequency, word frequency, shingle hash.
_REPEATS_SHIFT, _MAX_REPEATS = 60, 7
_WORDS_SHIFT, _MAX_WORDS = 53, 127

# Words and shingles are counted only when they repeat within a chunk of this many slices.
_STRETCH_SLICES = 16
_MIN_REPEATS = 3
_MAX_COUNT_ENTRIES = 1 << 19
_COUNT_SLOTS = 1 << 23


def find_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum connected id) per row.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's shingles are its n-grams
    of ``width`` words, or a single shingle of all its words if it is shorter. Two documents are
    linked if their Jaccard similarity is at least ``percent`` percent. Shingles are compared by a
    53-bit hash.

    Null or blank texts have no shingles and match nothing. Rows with a null id also match nothing
    and get a null component. Rows that share an id are in the same component.
    """
    if not (width > 0 and 0 < percent <= 100):
        raise ValueError("width must be positive, and percent from 1 to 100")
    spark = docs.sparkSession
    texts = select_texts(docs)
    shingler = spark.sparkContext.broadcast(
        Shingler(width, _build_frequency_sketch(texts, width))
    )
    with temporary_folder(spark) as temp_dir:
        similarity_join = _SimilarityJoin(shingler, percent, group_size, temp_dir)
        prefixes = similarity_join.fronts(texts)
        roots = similarity_join.roots(texts, prefixes).toDF("doc_id", "root")
        with_roots = prefixes.drop("front").join(roots, "doc_id", "left")
        columns = ("doc_id", "size AS n_shingles", "nvl(root, doc_id) AS component_id")
        return spill(with_roots.selectExpr(*columns))


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the document with the minimum id in each component, preserving all columns."""
    components = find_near_duplicates(docs, width, percent)
    return exclude_documents(docs, components.where("doc_id != component_id"))


@dataclass(frozen=True)
class Shingler:
    """Converts texts to sets of integer tokens that sort by ascending frequency.

    Shingles of rare words sort first, and shingles known to repeat sort last. ``log_counts`` maps
    a word or shingle hash to the approximate log2 of its count, or 0 if it was not counted.
    """

    width: int
    log_counts: np.ndarray

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct tokens as a flat array with per-text offsets."""
        words = split_words(texts)
        widths = np.minimum(words.counts, self.width)
        sizes = np.where(widths > 0, words.counts - widths + 1, 0)
        offsets = lengths_to_offsets(sizes)
        tokens = np.empty(offsets[-1], np.int64)
        tokens[np.repeat(widths == self.width, sizes)] = self._tokens(words, self.width)
        for width in np.setdiff1d(widths, [0, self.width]):
            short_rows = np.flatnonzero(widths == width)
            tokens[offsets[short_rows]] = self._tokens(
                split_words(texts.take(short_rows)), width
            )

        for start, end in pairwise(offsets.tolist()):
            tokens[start:end].sort()
        is_dup = np.zeros(len(tokens) + 1, bool)
        np.equal(tokens[1:], tokens[:-1], out=is_dup[1:-1])
        is_dup[offsets] = False
        return tokens[~is_dup[:-1]], offsets - np.searchsorted(
            np.flatnonzero(is_dup), offsets
        )

    def _tokens(self, words: Words, width: int) -> np.ndarray:
        starts, hashes = words.windows(width)
        prefix_sums = lengths_to_offsets(self._log_count(words.hashes))
        word_freq = np.minimum(
            prefix_sums[starts + width] - prefix_sums[starts], _MAX_WORDS
        )
        shingle_freq = np.minimum(
            (self._log_count(hashes) + 2) // 3, _MAX_REPEATS, dtype=np.int64
        )
        low_bits = hashes.view(np.int64) & (1 << _WORDS_SHIFT) - 1
        return shingle_freq << _REPEATS_SHIFT | word_freq << _WORDS_SHIFT | low_bits

    def _log_count(self, hashes: np.ndarray) -> np.ndarray:
        return self.log_counts.take(hashes.view(np.int64) & _COUNT_SLOTS - 1)


class TokenGroup:
    """A group of token sets, dictionary-encoded as indices into the union of their tokens."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        self.union, self._positions = np.unique(tokens, return_inverse=True)
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets)

    def similar(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Return the indices of members similar to ``query``, whose tokens must be distinct."""
        positions = np.minimum(np.searchsorted(self.union, query), len(self.union) - 1)
        shared = positions[self.union[positions] == query]
        if 100 * len(shared) < percent * len(query):
            return np.zeros(0, np.intp)
        in_query = np.zeros(len(self.union), np.int32)
        in_query[shared] = 1
        overlaps = np.add.reduceat(
            in_query.take(self._positions), self._starts, dtype=np.int64
        )
        return np.flatnonzero(
            100 * overlaps >= percent * (self._sizes + len(query) - overlaps)
        )


@dataclass(frozen=True)
class _SimilarityJoin:
    shingler: Broadcast[Shingler]
    percent: int
    group_size: int
    folder: str

    def fronts(self, texts: DataFrame) -> DataFrame:
        """Return each set's ``size`` and prefix (``front``).

        The prefix length is the maximum number of unmatched tokens plus one, plus an extension.
        """

        def extract_prefixes(batch: pa.RecordBatch) -> Columns:
            tokens, offsets = self.shingler.value.sets(batch["text"])
            sizes = np.diff(offsets)
            max_unmatched = sizes * (100 - self.percent) // 100
            lengths = np.minimum(max_unmatched + 1 + sizes // _TOKENS_PER_SPARE, sizes)
            prefixes = list_array(
                tokens[concat_ranges(offsets[:-1], lengths)],
                lengths_to_offsets(lengths),
            )
            return batch["doc_id"], sizes, prefixes

        return self._keep(
            map_slices(
                texts, extract_prefixes, "doc_id long, size long, front array<long>"
            )
        )

    def roots(self, texts: DataFrame, prefixes: DataFrame) -> DataFrame:
        """Return ``node`` and ``root`` for all documents except each component's minimum id."""
        postings = self._shared_postings(prefixes)
        members = self._form_groups(postings)
        token_sets = self._member_sets(texts, members)
        probes = self._keep(self._central_visits(postings, members))
        roots = find_component_roots(self._open_groups(members, token_sets, probes))
        probes = self._keep(
            self._qualifying_visits(
                postings, _assign_equivalence_classes(members, roots)
            )
        )
        if probes.isEmpty():
            return roots
        return find_component_roots(
            self._open_groups(members, token_sets, probes).union(roots)
        )

    def _shared_postings(self, prefixes: DataFrame) -> DataFrame:
        """Return the postings that could be a document's first shared token with a similar one.

        Similar sets share more prefix tokens than the smaller set has extension tokens. Tokens not
        known to repeat occur in few documents, so a window function can count them. The others may
        be hot keys and are aggregated first.
        """
        postings = prefixes.where("doc_id IS NOT NULL").selectExpr(
            "doc_id", "size", "posexplode(front) AS (place, token)"
        )
        is_common = col("token") >= 1 << _REPEATS_SHIFT
        rare = postings.where(~is_common).selectExpr(
            "*", "count(*) OVER (PARTITION BY token) count"
        )
        common = postings.where(is_common)
        common = skew_join(common, common.groupBy("token").count(), ["token"], "inner")
        shared = rare.unionByName(common).where("count > 1")
        with_counts = shared.selectExpr(
            "*", "count(*) OVER (PARTITION BY doc_id) AS n_shared"
        )
        count_filter = f"n_shared > size * {self.percent} DIV {100 * _TOKENS_PER_SPARE}"
        prefix_filter = f"place <= size * {100 - self.percent} DIV 100"
        return self._keep(
            with_counts.where(f"{count_filter} AND {prefix_filter}").drop("n_shared")
        )

    def _form_groups(self, postings: DataFrame) -> DataFrame:
        """Group documents by ``key``, their most widely shared prefix token."""
        keyed = postings.groupBy("doc_id").agg(
            expr("max(struct(count, token)).token AS key"), F.max("size").alias("size")
        )
        salted = self._deal(self._keep(keyed), "key")
        return self._keep(
            salted.selectExpr("doc_id", "key", "xxhash64(key, lot) AS group")
        )

    def _member_sets(self, texts: DataFrame, members: DataFrame) -> DataFrame:
        def shingle(batch: pa.RecordBatch) -> Columns:
            tokens = list_array(*self.shingler.value.sets(batch["text"]))
            return batch["doc_id"], batch["group"], tokens

        member_texts = texts.join(broadcast_if_small(members.drop("key")), "doc_id")
        return self._keep(
            map_slices(
                member_texts, shingle, "doc_id long, home long, tokens array<long>"
            )
        )

    def _central_visits(self, postings: DataFrame, members: DataFrame) -> DataFrame:
        """Probe each group with the document that has the group's key earliest in its prefix."""
        keys = broadcast_if_small(members.select("key"))
        key_postings = postings.withColumnRenamed("token", "key").join(
            keys, "key", "left_semi"
        )
        centres = key_postings.groupBy("key").agg(
            expr("min(struct(place, doc_id)) AS centre")
        )
        groups = members.select("key", "group").distinct()
        probes = skew_join(groups, centres, ["key"], "inner")
        return probes.selectExpr("centre.doc_id", "group", "0L AS lot")

    def _qualifying_visits(self, postings: DataFrame, classes: DataFrame) -> DataFrame:
        """Return the candidate (document, group) pairs that may produce new edges.

        Two sets have no overlap before their first shared token, so the shorter suffix (``rest``)
        bounds their overlap. Each pair is generated from the side whose class sorts first. Joining
        on the other classes first avoids generating all pairs of groups within one class.

        The smaller of two similar sets has a suffix long enough to match a set of its own size.
        Postings with a shorter suffix, such as those of heavily templated pages, are therefore
        never joined with each other.
        """
        cells = postings.join(
            broadcast_if_small(self._keep(classes)), "doc_id"
        ).selectExpr(
            "token",
            "doc_id",
            "size",
            "size - place AS rest",
            "group AS home",
            "class AS own",
        )
        spans_classes = expr("min(own.name) != max(own.name) AS is_contested")
        cross_class_tokens = (
            cells.groupBy("token")
            .agg(spans_classes)
            .where("is_contested")
            .select("token")
        )
        cells = self._keep(
            cells.join(broadcast_if_small(self._keep(cross_class_tokens)), "token")
        )
        matrix = (
            cells.groupBy("token", "own", "home")
            .agg(F.max("rest"), F.min("size"))
            .toDF("token", "class", "group", "most_rest", "least_size")
        )
        in_index_prefix = expr(
            f"rest * {100 + self.percent} >= size * {2 * self.percent}"
        )
        join_flag = explode(array(lit(True), ~in_index_prefix)).alias("is_early")
        token_classes = cells.select(
            "token", col("own").alias("class"), join_flag
        ).distinct()
        joined = (
            cells.withColumn("is_early", in_index_prefix)
            .join(token_classes, ["token", "is_early"])
            .where("own < class")
            .join(matrix, ["token", "class"])
        )
        bound = f"least(rest, most_rest) * {100 + self.percent}"
        candidates = joined.where(
            f"home != group AND {bound} >= {self.percent} * (size + least_size)"
        )
        probes = self._keep(candidates.select("doc_id", "size", "group").distinct())
        return self._deal(probes, "group").drop("size")

    def _open_groups(
        self, members: DataFrame, token_sets: DataFrame, probes: DataFrame
    ) -> DataFrame:
        """Return edges ``(a, b)`` connecting similar members and probes in each probed group."""
        probed_members = members.drop("key").join(
            probes.select("group", "lot").distinct(), "group"
        )
        assignments = self._keep(probed_members.unionByName(probes).distinct())
        percent = self.percent
        joined = token_sets.join(broadcast_if_small(assignments), "doc_id")
        edges = map_groups(
            joined,
            ["group", "lot"],
            lambda batch: _build_component_edges(batch, percent),
            "a long, b long",
        )
        return self._keep(edges)

    def _deal(self, df: DataFrame, key: str) -> DataFrame:
        """Add a salt column, ``lot``, that splits each key into buckets of about ``group_size``."""
        weight = f"sum(greatest(size / {_TOKENS_PER_POSITION}, 1))"
        salt_counts = df.groupBy(key).agg(
            expr(f"ceil({weight} / {self.group_size}) AS n_lots")
        )
        hot_keys = broadcast_if_small(self._keep(salt_counts.where("n_lots > 1")))
        salt = expr("pmod(xxhash64(doc_id), nvl(n_lots, 1))")
        return df.join(hot_keys, key, "left").withColumn("lot", salt).drop("n_lots")

    def _keep(self, df: DataFrame) -> DataFrame:
        return spill(df, self.folder)


def _build_frequency_sketch(texts: DataFrame, width: int) -> np.ndarray:
    """Build ``Shingler.log_counts``, a sketch of the corpus's most frequent words and shingles."""

    def count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenized = (split_words(batch["text"]) for batch in batches)
        hashed = ((words.hashes, words.windows(width)[1]) for words in tokenized)
        while chunk := list(islice(hashed, _STRETCH_SLICES)):
            yield from map(_count_frequent_hashes, zip(*chunk))
            chunk.clear()

    partial_counts = map_partitions(
        texts.select("text"), count_hashes, "hash long, count long"
    )
    with temporary_folder(texts.sparkSession) as temp_dir:
        counts = spill(
            partial_counts.groupBy("hash").agg(F.sum("count").alias("count")), temp_dir
        )
        hashes, counts = (
            column.to_numpy() for column in most_frequent(counts, _MAX_COUNT_ENTRIES)
        )
    sketch = np.zeros(_COUNT_SLOTS, np.uint8)
    np.maximum.at(sketch, hashes % _COUNT_SLOTS, np.log2(counts).astype(np.uint8))
    return sketch


def _count_frequent_hashes(parts: tuple[np.ndarray, ...]) -> Columns:
    """Return the hashes that occur at least ``_MIN_REPEATS`` times, and their counts."""
    hashes = np.concatenate(parts).view(np.int64)
    hashes.sort()
    shifted = hashes[_MIN_REPEATS - 1 :]
    frequent, n_matches = np.unique(
        shifted[shifted == hashes[: len(shifted)]], return_counts=True
    )
    return frequent, n_matches + _MIN_REPEATS - 1


def _assign_equivalence_classes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Assign each member a ``class`` within which no further comparisons are needed.

    The class is the member's component if that spans multiple groups. Otherwise it is the member's
    group, which has already been searched exhaustively. Large components sort last.
    """
    labeled = members.join(roots.toDF("doc_id", "root"), "doc_id", "left").selectExpr(
        "doc_id", "group", "nvl(root, doc_id) AS component"
    )
    sizes = labeled.groupBy("component").agg(
        expr("if(min(group) = max(group), 0, count(*)) AS reach")
    )
    label = "struct(reach, if(reach > 0, component, group) AS name) AS class"
    return skew_join(labeled, sizes, ["component"], "inner").selectExpr(
        "doc_id", "group", label
    )


def _build_component_edges(batch: pa.RecordBatch, percent: int) -> Columns:
    """Link group members to their local component root, and probes to the roots they match."""
    is_member = batch["home"].to_numpy() == batch["group"].to_numpy()
    ids, (tokens, offsets) = batch["doc_id"].to_numpy(), list_view(batch["tokens"])
    members = np.flatnonzero(is_member)
    sizes = np.diff(offsets)
    group = TokenGroup(
        tokens[np.repeat(is_member, sizes)], lengths_to_offsets(sizes[members])
    )
    roots = members.copy()

    def find_matching_roots(row: int) -> np.ndarray:
        return np.unique(
            roots[group.similar(tokens[offsets[row] : offsets[row + 1]], percent)]
        )

    for row in members:
        if (roots == members[0]).all():
            break
        if len(matched_roots := find_matching_roots(row)) > 1:
            roots[np.isin(roots, matched_roots)] = matched_roots[0]
    probe_edges = [
        (row, root)
        for row in np.flatnonzero(~is_member)
        for root in find_matching_roots(row)
    ]
    src, dst = np.array([*zip(members, roots), *probe_edges]).T
    return ids[src[src != dst]], ids[dst[src != dst]]
