"""Document scoring with a recurrent language model trained on the full corpus.

Texts are tokenized on ASCII whitespace with A-Z lowercased. Each text ends with one end-of-sequence
(EOS) token, represented by the empty string.

The network predicts symbols (word classes). The most frequent words each have a dedicated symbol.
The rest are bucketed by prefix and split their bucket's probability in proportion to their add-one
smoothed counts, with one extra pseudocount for unseen words. This gives the model an open
vocabulary of any size, with the counts stored in a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, log10

from asknown.llm.arrays import binary_array, byte_view, list_array
from asknown.llm.batches import Columns, map_partitions, map_slices
from asknown.llm.corpus import most_frequent, sample_excerpts, select_texts
from asknown.llm.recurrent import Adam
from asknown.llm.word_network import WordNetwork
from asknown.llm.words import split_words
from asknown.storage.scratch import spill

_N_OOV_BUCKETS = 256
_MAX_LEXICON_TOKEN_BYTES = 100
_SLICE_BYTES = 8 << 20
_WARMUP_LEARNING_RATES = (0.03, 0.01)
_CORPUS_LEARNING_RATE = 0.003
_EXCERPT_CHARS = 1500

# Weight deltas are summed as fixed-point integers so the result does not depend on their order.
_FIXED_POINT_SCALE = 2.0**44


@dataclass(frozen=True)
class Lexicon:
    """Broadcast vocabulary of the most frequent training tokens, with the EOS token first.

    The first ``n_own`` tokens have dedicated symbols. For each symbol, ``shares`` holds the sum of
    the add-one smoothed counts of the tokens mapped to it.
    """

    words: pa.Array
    counts: np.ndarray
    n_own: int
    shares: np.ndarray

    def read(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. Tokens not in the lexicon have a count of 0."""
        indices = pc.index_in(tokens, self.words).fill_null(len(self.words)).to_numpy()
        symbols = np.where(
            indices < self.n_own, indices, self.n_own + _prefix_buckets(tokens)
        )
        return symbols, np.append(self.counts, 0)[indices]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``token_counts`` has ``word`` and ``count`` for all ``n_distinct`` tokens."""

    token_counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Broadcast[Lexicon]
    network: WordNetwork


def train_language_model(
    docs: DataFrame,
    *,
    own_symbols: int = 3840,
    listed_words: int = 1 << 18,
    units: int = 16,
    warm_up_rows: int = 2000,
    seed: int = 0,
) -> LanguageModel:
    """Count every token in ``docs`` and train the network on the full corpus.

    Each task trains a replica of the network on its partition, and the replicas are averaged,
    weighted by token count. Parameter averaging requires a common starting point, so the network is
    first warmed up on excerpts from ``warm_up_rows`` documents. The weights depend slightly on the
    input partitioning; the counts do not.

    Counts are broadcast for at most ``listed_words`` short words. This limit does not affect the
    results as long as it exceeds ``own_symbols``. If ``docs`` is empty, all tokens are unseen.
    """
    texts = select_texts(docs)
    schema = "word binary, beginning int, count long"
    partial_counts = map_slices(
        texts.select("text"), _count_tokens, schema, _SLICE_BYTES
    )
    counts = spill(
        partial_counts.groupBy("word", "beginning").agg(F.sum("count").alias("count"))
    )
    bucket_totals = np.zeros((_N_OOV_BUCKETS, 2), np.int64)
    for bucket, *sums in (
        counts.groupBy("beginning").agg(F.sum("count"), count("*")).collect()
    ):
        bucket_totals[bucket] = sums
    n_tokens, n_distinct = bucket_totals.sum(axis=0).tolist()

    lexicon = _build_lexicon(
        counts, bucket_totals.sum(axis=1), own_symbols, listed_words
    )
    network = WordNetwork.from_counts(lexicon.shares, units, seed)
    excerpts = sample_excerpts(texts, warm_up_rows, _EXCERPT_CHARS).toArrow()["text"]
    symbols, _ = lexicon.read(_tokens(excerpts.combine_chunks())[0])
    optimizer = Adam(network.weights)
    for learning_rate in _WARMUP_LEARNING_RATES:
        network.train(symbols, optimizer, learning_rate)

    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)
    network = _train_distributed(texts, lexicon_bc, network, n_tokens)
    return LanguageModel(
        counts.drop("beginning"), n_tokens, n_distinct, lexicon_bc, network
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

    Both scores are the log10 probability of the full text: ``score`` under the model, and
    ``base_score`` under an add-one smoothed unigram baseline. ``n_known`` counts the tokens seen in
    training. A null or blank text contains only the EOS token. Duplicate rows and null ids are
    scored like any other row.

    Tokens missing from the broadcast lexicon are first scored as unseen. Only those are shuffled to
    join with the full token counts, and each match adds ``log10(count + 1)`` to both scores.
    """
    lexicon_bc = model.lexicon
    network_bc = docs.sparkSession.sparkContext.broadcast(model.network)
    base_log_norm = np.log10(model.n_tokens + model.n_distinct + 1)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        tokens, offsets = _tokens(batch["text"])
        symbols, counts = lexicon_bc.value.read(tokens)
        log_counts = np.add.reduceat(np.log10(counts + 1), offsets[:-1])
        symbol_log_norms = np.add.reduceat(
            np.log10(lexicon_bc.value.shares)[symbols], offsets[:-1]
        )
        symbol_log_probs = network_bc.value.log_likelihoods(symbols, offsets) / np.log(
            10
        )
        oov_indices = np.flatnonzero(counts == 0)
        return (
            batch["doc_id"],
            np.diff(offsets),
            log_counts - np.diff(offsets) * base_log_norm,
            log_counts - symbol_log_norms + symbol_log_probs,
            list_array(tokens.take(oov_indices), np.searchsorted(oov_indices, offsets)),
        )

    schema = "doc_id long, n_tokens long, base_score double, score double, unlisted array<binary>"
    scored = map_slices(select_texts(docs), score_batch, schema, _SLICE_BYTES)
    scored = spill(
        scored.selectExpr(
            "*", "size(unlisted) AS n_unlisted", "monotonically_increasing_id() row"
        )
    )
    corrections = (
        scored.selectExpr("row", "explode(unlisted) AS word")
        .join(model.token_counts, "word")
        .groupBy("row")
        .agg(count("*").alias("n_found"), F.sum(log10(col("count") + 1)).alias("gain"))
    )
    return scored.join(corrections, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_tokens - n_unlisted + nvl(n_found, 0) AS n_known",
        "base_score + nvl(gain, 0) AS base_score",
        "score + nvl(gain, 0) AS score",
    )


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning a flat token array and each text's offset into it."""
    words = split_words(texts)
    bounds = np.insert(words.bounds, words.offsets[1:], words.bounds[words.offsets[1:]])
    return binary_array(words.data, bounds), words.offsets + np.arange(
        len(words.offsets)
    )


def _prefix_buckets(tokens: pa.Array) -> np.ndarray:
    """Hash the first two bytes of each token to a bucket index."""
    data, offsets = byte_view(tokens)
    padded = np.append(data, np.zeros(2, np.uint8))
    lengths = np.diff(offsets)
    first, second = (padded[offsets[:-1] + i] * (lengths > i) for i in (0, 1))
    return (first.astype(np.int32) * 31 + second) % _N_OOV_BUCKETS


def _count_tokens(batch: pa.RecordBatch) -> Columns:
    words, counts = pc.value_counts(_tokens(batch["text"])[0]).flatten()
    return words, _prefix_buckets(words), counts


def _build_lexicon(
    counts: DataFrame, bucket_totals: np.ndarray, own_symbols: int, listed_words: int
) -> Lexicon:
    """Build the lexicon. ``bucket_totals`` sums the add-one smoothed counts per prefix bucket."""
    eos_count = counts.where("word = X''").agg(F.sum("count")).first()[0] or 0
    short_words = counts.where(length("word").between(1, _MAX_LEXICON_TOKEN_BYTES))
    top_words = most_frequent(short_words, listed_words)
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    words = pa.array([b"", *top_words["word"].to_pylist()], pa.large_binary())
    frequencies = np.append(eos_count, top_words["count"].to_numpy())

    # Exclude ties at the cutoff, consistent with ``most_frequent``.
    cutoff = frequencies[own_symbols + 1] if len(top_words) > own_symbols else 0
    head_counts = frequencies[: 1 + np.count_nonzero(frequencies[1:] > cutoff)]
    tail_counts = bucket_totals + 1
    np.subtract.at(
        tail_counts,
        _prefix_buckets(words[: len(head_counts)]),
        head_counts + (head_counts > 0),
    )
    return Lexicon(
        words,
        frequencies,
        len(head_counts),
        np.concatenate([head_counts + 1, tail_counts]),
    )


def _train_distributed(
    texts: DataFrame,
    lexicon_bc: Broadcast[Lexicon],
    network: WordNetwork,
    n_tokens: int,
) -> WordNetwork:
    network_bc = texts.sparkSession.sparkContext.broadcast(network)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        initial_weights = network_bc.value.as_vector()
        replica = network_bc.value.with_vector(initial_weights)
        n_processed = 0
        optimizer = Adam(replica.weights)
        for batch in batches:
            symbols, _ = lexicon_bc.value.read(_tokens(batch["text"])[0])
            replica.train(symbols, optimizer, _CORPUS_LEARNING_RATE)
            n_processed += len(symbols)
        if n_processed:
            delta = (replica.as_vector() - initial_weights) * (
                n_processed / n_tokens * _FIXED_POINT_SCALE
            )
            yield np.arange(len(delta)), delta.astype(np.int64)

    deltas = map_partitions(
        texts.select("text"), train_partition, "weight int, change long", _SLICE_BYTES
    )
    indices, delta_sums = deltas.groupBy("weight").sum("change").toArrow().columns
    averaged = network.as_vector()
    averaged[indices.to_numpy()] += delta_sums.to_numpy() / _FIXED_POINT_SCALE
    return network.with_vector(averaged)
