"""Compact storage for token ids, sorted by ``doc_id``.

Ids are replaced by their corpus-wide frequency rank, so that the most frequent take one byte, and
are encoded with ``varbyte``. A folder of token files holds three Parquet tables:

``ranks``   ``rank`` and ``token_id``
``blocks``  one file per ``shard`` of ids. Each row has the ``doc_ids`` and ``lengths`` of a block
            of documents, their ``control`` and ``data`` bytes, and the ``offset`` of their first
            token in the shard
``shards``  the ``start`` offset of each shard in the corpus; written last as a completion marker

Files are committed by Spark's writers, so executor loss leaves no partial or duplicate blocks.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length, spark_partition_id
from tokenizers import Tokenizer

from asknown.frames import constant_frame
from asknown.llm import varbyte
from asknown.llm.arrays import binary_array, byte_view, list_array, lengths_to_offsets
from asknown.llm.batches import Columns, iterate_rows, map_partitions, map_slices
from asknown.llm.corpus import select_texts
from asknown.llm.pieces import ID_TYPE, PieceCache, join_pieces, pack_ids, unpack_ids
from asknown.llm.words import split_words
from asknown.operators.joins import broadcast_if_small
from asknown.storage.scratch import temporary_folder

# Spark reads thousands of rows per batch, so keep blocks small. A document never spans blocks.
BLOCK_TOKENS = 1 << 13

_SLICE_BYTES = 2 << 20
_PROBE_TEXT = " One two,\n\nthree's (4.5%) Évaporé... 67!? internationalization\t"
_RANK_SCHEMA = "rank int, token_id long"
_SHARD_SCHEMA = "shard int, start long"
_BLOCK_SCHEMA = (
    "offset long, doc_ids array<long>, lengths array<int>, control binary, data binary"
)


class DocumentTokenizer:
    """Wraps a Hugging Face ``tokenizers`` file and appends ``end_id`` to each document.

    If a tokenizer drops whitespace and splits words from punctuation, a text's ids are the
    concatenated ids of its pieces. ``by_word`` uses this to encode each distinct piece only once,
    which is many times faster. The constructor checks compatibility on a probe text.
    """

    def __init__(self, path: str | Path, end_id: int, by_word: bool = False):
        self._tokenizer = Tokenizer.from_file(str(path))
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(end_id, *self._tokenizer.get_vocab().values()) + 1
        self._cache = PieceCache() if by_word else None
        added_tokens = (
            tok.content for tok in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE_TEXT, *added_tokens]).encode()
        if self.encode(pa.array([probe]))[0][:-1].tolist() != self._encode(probe):
            raise ValueError("this tokenizer joins words to white space or punctuation")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, with the end id appended to each text."""
        if self._cache is None:
            encoded = list(
                map(self._encode, texts.cast(pa.binary()).fill_null(b"").to_pylist())
            )
            ids = np.concatenate(encoded)
            offsets = lengths_to_offsets(list(map(len, encoded)))
        else:
            words = split_words(texts, lower=False)
            dict_encoded = words.strings.dictionary_encode()
            packed = self._encode_words(dict_encoded.dictionary).take(
                dict_encoded.indices
            )
            ids, offsets = unpack_ids(join_pieces(packed, words.offsets))
        terminated_ids = np.insert(
            ids.astype(ID_TYPE, copy=False), offsets[1:], self._end_id
        )
        return terminated_ids, offsets + np.arange(len(offsets))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's packed ids, encoding trailing punctuation separately where safe."""
        data, offsets = byte_view(words)
        stems = pc.ascii_rtrim(words.cast(pa.large_string()), string.punctuation)
        stem_ends = offsets[:-1] + pc.binary_length(stems).to_numpy()
        bounds = np.repeat(offsets, 2)[:-1]
        bounds[1::2] = np.where(self._are_plain(stems), stem_ends, offsets[1:])
        pieces = binary_array(data, bounds).dictionary_encode()
        packed = self._cache.encode(pieces.dictionary, self._encode_piece).take(
            pieces.indices
        )
        return join_pieces(packed, np.arange(0, len(bounds), 2))

    def _are_plain(self, stems: pa.Array) -> np.ndarray:
        """Check whether each stem is alphanumeric and is tokenized apart from trailing punctuation.

        Normalization decomposes some letters, such as İ, into a base letter and a combining mark
        that merges with the following punctuation.
        """
        endings = pc.utf8_slice_codeunits(stems, -1).dictionary_encode()
        dot_ids = self._encode(b".")
        last_chars = endings.dictionary.cast(pa.binary()).to_pylist()
        is_split = [
            self._encode(ch + b".") == self._encode(ch) + dot_ids for ch in last_chars
        ]
        return np.array(is_split, bool)[endings.indices] & np.asarray(
            pc.utf8_is_alnum(stems)
        )

    def _encode_piece(self, piece: bytes) -> list[int]:
        """Encode one piece, with a fast path for pieces that contain only a-z.

        These need no normalization or pre-tokenization, which take most of the library's time.
        """
        if piece.isalpha() and piece.islower():
            return [
                token.id for token in self._tokenizer.model.tokenize(piece.decode())
            ]
        return self._encode(piece)

    def _encode(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(text.decode(), add_special_tokens=False).ids


def write_token_files(
    docs: DataFrame, tokenizer: DocumentTokenizer, folder: str
) -> None:
    """Tokenize each row's ``text`` into a new ``folder``. Existing files are never overwritten.

    Null or empty text encodes to just the end id. Null ``doc_id`` values sort first, and rows with
    the same ``doc_id`` are all written, shortest first. Frequency ties are broken by token id.

    Tokenization dominates the cost, so it runs only once. The ids are staged in scratch storage,
    using the smallest integer type that fits, until their frequencies have been counted.
    """
    spark = docs.sparkSession
    id_type = np.min_scalar_type(tokenizer.n_ids - 1).newbyteorder("<")
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def tokenize(batch: pa.RecordBatch) -> Columns:
        ids, offsets = broadcast_tokenizer.value.encode(batch["text"])
        id_bytes = ids.astype(id_type).view(np.uint8)
        return batch["doc_id"], binary_array(id_bytes, offsets * id_type.itemsize)

    with temporary_folder(spark) as staging_dir:
        encoded = map_slices(
            select_texts(docs), tokenize, "doc_id long, ids binary", _SLICE_BYTES
        )
        encoded.write.parquet(f"{staging_dir}/ids", compression="zstd")
        encoded = spark.read.schema(encoded.schema).parquet(f"{staging_dir}/ids")
        rank_to_id = np.argsort(
            -_count_ids(encoded, id_type, tokenizer.n_ids), kind="stable"
        )
        _write_single_file(
            constant_frame(spark, enumerate(rank_to_id.tolist()), _RANK_SCHEMA),
            f"{folder}/ranks",
        )
        blocks = _build_ordered_blocks(
            encoded, id_type, np.argsort(rank_to_id).astype(ID_TYPE)
        )
        blocks.write.parquet(f"{folder}/blocks", compression="zstd")

    n_tokens = F.sum(expr("aggregate(lengths, 0L, (total, length) -> total + length)"))
    shard_sizes = dict(
        sorted(_read_blocks(spark, folder).groupBy("shard").agg(n_tokens).collect())
    )
    shard_starts = zip(shard_sizes, accumulate(shard_sizes.values(), initial=0))
    _write_single_file(
        constant_frame(spark, shard_starts, _SHARD_SCHEMA), f"{folder}/shards"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` from token files.

    ``start`` is the document's token offset in the corpus. ``ids`` holds the original token ids,
    packed as little-endian uint32 values. A corrupt block raises an error.
    """
    table = (
        spark.read.schema(_RANK_SCHEMA)
        .parquet(f"{folder}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    rank_to_id = spark.sparkContext.broadcast(
        table["token_id"].to_numpy().astype(ID_TYPE)
    )
    shards = broadcast_if_small(
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    )
    blocks = _read_blocks(spark, folder).join(shards, "shard")

    def decode(batch: pa.RecordBatch) -> Columns:
        starts, ranks = [], []
        for start, lengths, control, data in iterate_rows(
            [batch.drop_columns("doc_ids")]
        ):
            starts.append(start + lengths_to_offsets(lengths)[:-1])
            ranks.append(varbyte.decode(control, data, sum(lengths)))
        lengths = batch["lengths"].flatten().to_numpy()
        ids = pack_ids(
            rank_to_id.value.take(np.concatenate(ranks)), lengths_to_offsets(lengths)
        )
        return batch["doc_ids"].flatten(), np.concatenate(starts), lengths, ids

    encoded = blocks.selectExpr(
        "doc_ids", "start + offset AS start", "lengths", "control", "data"
    )
    return map_slices(
        encoded, decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _count_ids(encoded: DataFrame, id_type: np.dtype, n_ids: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_counts = np.zeros(n_ids, np.int64)
        for batch in batches:
            local_counts += np.bincount(
                byte_view(batch["ids"])[0].view(id_type), minlength=n_ids
            )
        yield np.flatnonzero(local_counts), local_counts[local_counts > 0]

    partial_counts = map_partitions(
        encoded.select("ids"), count_partition, "id long, count long"
    )
    token_ids, totals = partial_counts.groupBy("id").sum("count").toArrow().columns
    counts = np.zeros(n_ids, np.int64)
    counts[token_ids.to_numpy()] = totals.to_numpy()
    return counts


def _build_ordered_blocks(
    encoded: DataFrame, id_type: np.dtype, ranks: np.ndarray
) -> DataFrame:
    broadcast_ranks = encoded.sparkSession.sparkContext.broadcast(ranks)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        base_offset = 0
        for batch in batches:
            data, offsets = byte_view(batch["ids"])
            token_ranks = broadcast_ranks.value.take(data.view(id_type))
            yield _blocks(
                batch["doc_id"], token_ranks, offsets // id_type.itemsize, base_offset
            )
            base_offset += len(token_ranks)

    shards = encoded.repartitionByRange("doc_id")
    ordered = shards.sortWithinPartitions("doc_id", length("ids"), "ids")
    return map_partitions(ordered, encode_shard, _BLOCK_SCHEMA).withColumn(
        "shard", spark_partition_id()
    )


def _blocks(
    doc_ids: pa.Array, ranks: np.ndarray, offsets: np.ndarray, base_offset: int
) -> Columns:
    first_docs = np.unique(offsets[:-1] // BLOCK_TOKENS, return_index=True)[1]
    bounds = np.append(first_docs, len(doc_ids))
    control, data = zip(*map(varbyte.encode, np.split(ranks, offsets[first_docs[1:]])))
    lengths = list_array(np.diff(offsets), bounds)
    return (
        base_offset + offsets[first_docs],
        list_array(doc_ids, bounds),
        lengths,
        control,
        data,
    )


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"shard int, {_BLOCK_SCHEMA}").parquet(f"{folder}/blocks")


def _write_single_file(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.parquet(path)
