from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from asknown.llm import queries, word_network
from asknown.llm.language_model import score_documents, train_language_model
from asknown.llm.word_network import END, WordNetwork
from tests.llm.brute_force import EDGE_CASE_ROWS, assert_gradients, words_of


def count_tokens(texts) -> Counter:
    return Counter(token for text in texts for token in [*words_of(text), b""])


def assert_matches_token_counts(rows, texts, counts: Counter) -> None:
    smoothed_total = counts.total() + len(counts) + 1
    for row in rows:
        frequencies = [counts[token] for token in [*words_of(texts[row.doc_id]), b""]]
        assert (row.n_tokens, row.n_known) == (
            len(frequencies),
            sum(map(bool, frequencies)),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 1) / smoothed_total) for n in frequencies)
        )
        assert -math.inf < row.score < 0


@pytest.fixture
def network() -> WordNetwork:
    base_network = WordNetwork.from_counts(np.arange(40, 0, -1), 5, seed=0)
    rng = np.random.default_rng(3)
    weights = {
        name: rng.normal(0, 0.5, matrix.shape)
        for name, matrix in base_network.weights.items()
    }
    return WordNetwork(base_network.class_bounds, weights)


def test_gradients_match_finite_differences(network):
    symbols = np.array([3, 39, END, 7, 7, 20, 1, END])
    offsets = np.array([0, 3, 8])
    gradients, _ = network.gradients(np.roll(symbols, 1)[:, None], symbols[:, None])
    assert len(network.class_bounds) > 3
    assert_gradients(
        network.weights,
        gradients,
        lambda: -network.log_likelihoods(symbols, offsets).sum(),
    )


def test_scores_are_independent_of_window_size_and_batching(network, monkeypatch):
    rng = np.random.default_rng(4)
    sequences = [np.append(rng.integers(1, 40, n), END) for n in (5, 300, 0, 17)]
    individual_scores = [
        network.log_likelihoods(seq, np.array([0, len(seq)]))[0] for seq in sequences
    ]
    monkeypatch.setattr(word_network, "_SCORED_AT_ONCE", 7)
    batched_scores = network.log_likelihoods(
        np.concatenate(sequences), np.array([0, 6, 307, 308, 326])
    )
    np.testing.assert_allclose(batched_scores, individual_scores)


def test_first_symbol_probabilities_sum_to_one(network):
    sequences = (np.array([symbol, END]) for symbol in range(40))
    scores = [
        network.log_likelihoods(symbols, np.array([0, 1]))[0] for symbols in sequences
    ]
    assert np.exp(scores).sum() == pytest.approx(1)


def test_model_learns_word_order(documents):
    rng = random.Random(5)
    days = "mon tue wed thu fri sat sun".split() * 9
    corpus = [(n, " ".join(days[rng.randrange(7) :][:40])) for n in range(200)]
    model = train_language_model(documents(corpus))
    eval_df = documents([(1, " ".join(days[:21])), (2, " ".join(days[:21][::-1]))])
    forward_row, reversed_row = (
        score_documents(eval_df, model).orderBy("doc_id").collect()
    )
    assert forward_row.base_score == pytest.approx(reversed_row.base_score)
    assert (
        forward_row.score > forward_row.base_score / 2
        and reversed_row.score < reversed_row.base_score
    )


def test_handles_edge_case_rows_with_small_broadcast_vocabulary(documents):
    train_rows = [*EDGE_CASE_ROWS[1::2], (30, "lorem lorem ipsum at all all all")]
    model = train_language_model(documents(train_rows), own_symbols=2, listed_words=4)
    counts = count_tokens(text for _, text in train_rows)
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert model.lexicon.value.shares.sum() == counts.total() + len(counts) + 256
    rows = score_documents(documents(EDGE_CASE_ROWS), model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_matches_token_counts(rows, dict(EDGE_CASE_ROWS), counts)


def test_handles_empty_tables(documents):
    model = train_language_model(documents([]))
    assert score_documents(documents([]), model).collect() == []
    [row] = score_documents(documents([(1, "a b")]), model).collect()
    assert_matches_token_counts([row], {1: "a b"}, Counter())


def test_scores_query_has_exact_counts_and_beats_unigram_baseline_on_holdout(
    spark, sample_dir, sample_texts
):
    held_out_ids = {
        doc_id for doc_id in sample_texts if zlib.crc32(b"%d" % doc_id) % 7 == 2
    }
    counts = count_tokens(
        text for doc_id, text in sample_texts.items() if doc_id not in held_out_ids
    )
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    assert {row.train_tokens for row in rows} == {counts.total()}
    assert_matches_token_counts(rows, sample_texts, counts)
    held_out_rows = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert sum(row.score for row in held_out_rows) > 0.95 * sum(
        row.base_score for row in held_out_rows
    )
