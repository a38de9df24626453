from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from asknown.frames import constant_frame
from asknown.llm import queries
from asknown.llm.language import (
    LanguageNetwork,
    identify_languages,
    find_language_spans,
    train_language_network,
)
from tests.llm.brute_force import EDGE_CASE_ROWS, assert_gradients, to_multiset

# Two synthetic languages that share an alphabet and differ only in character order.
SYLLABLES = {"up": ["abc", "bcd", "cde", "ace"], "down": ["cba", "dcb", "edc", "eca"]}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_text(language: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def network(spark) -> LanguageNetwork:
    rows = [
        (n, generate_text(lang, 30, n), lang)
        for n, lang in enumerate(["up", "down"] * 10)
    ]
    rows += [
        (None, generate_text("up", 9), "up"),
        (50, None, "up"),
        (51, "123", "digits"),
        (52, "a", None),
    ]
    return train_language_network(
        constant_frame(spark, rows, LABELLED_SCHEMA), steps=60
    )


def test_gradients_match_finite_differences(network):
    weights = {
        name: matrix.astype(float) / 2 for name, matrix in network.weights.items()
    }
    float64_network = LanguageNetwork(network.languages, weights)
    labels = np.array([0, 1, 1])
    codes = np.random.default_rng(1).integers(97, 102, (9, 3))
    valid_mask = np.arange(9)[:, None] < [9, 4, 1]

    def compute_loss() -> float:
        label_probs = float64_network.window_probabilities(codes, valid_mask)[
            :, labels, range(3)
        ]
        return -np.log(label_probs[valid_mask]).mean()

    assert_gradients(
        weights, float64_network.gradients(codes, valid_mask, labels), compute_loss
    )


def test_start_and_end_of_long_text_are_weighted_equally(documents, network):
    text = f"{generate_text('up', 5_000)} {generate_text('down', 15_000)}"
    [row] = identify_languages(documents([(1, text)]), network).collect()
    assert row.lang_pred == "down" and row.score == pytest.approx(0.75, abs=0.03)


def test_language_spans_cover_every_byte(documents, network):
    text = f"{generate_text('up', 64)} {generate_text('down', 128)}"
    spans = (
        find_language_spans(documents([(1, text), (2, None)]), network)
        .orderBy("start")
        .collect()
    )
    labels = [span.lang for span in spans for _ in range(span.start, span.end)]
    assert len(labels) == len(text)
    assert labels[:448].count("up") > 440 and labels[448:].count("down") > 880


def test_unseen_scripts_are_detected_as_foreign(documents, network):
    foreign_texts = [
        "Сегодня хорошая погода",
        "今天天气很好",
        "Ο καιρός είναι καλός",
        "الطقس جميل اليوم",
    ]
    mixed_text = (
        f"{generate_text('up', 20)} {foreign_texts[0]} {generate_text('up', 20)}"
    )
    docs_df = documents(
        enumerate([generate_text("down", 20), mixed_text, *foreign_texts])
    )
    monolingual, mixed, *foreign_rows = (
        identify_languages(docs_df, network).orderBy("doc_id").collect()
    )
    assert (
        monolingual.foreign_share < 0.05 < mixed.foreign_share < 0.25
        and mixed.lang_pred == "up"
    )
    assert all(
        row.foreign_share > 0.8 and row.lang_pred in network.languages
        for row in foreign_rows
    )
    foreign_spans = (
        find_language_spans(documents([(1, mixed_text)]), network)
        .where("lang = 'und'")
        .collect()
    )
    assert foreign_spans and all(
        130 < span.start and span.end < 195 for span in foreign_spans
    )


def test_script_seen_in_training_is_not_foreign(cluttered):
    cyrillic = generate_text("up", 30).translate(str.maketrans("abcde", "абвгд"))
    docs_df = cluttered(
        [(1, generate_text("up", 30), "latin"), (2, cyrillic, "cyrillic")],
        LABELLED_SCHEMA,
    )
    predictions_df = identify_languages(
        docs_df, train_language_network(docs_df, steps=60)
    )
    assert to_multiset(
        predictions_df.selectExpr("doc_id", "lang_pred", "foreign_share < 0.1")
    ) == to_multiset([(1, "latin", True), (2, "cyrillic", True)])


def test_handles_edge_case_rows(documents, network):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "12 + 3 = 15 🙂"),
        (21, generate_text("up", 5).upper()),
    ]
    predictions = identify_languages(documents(rows), network).collect()
    assert network.languages == ("down", "up") and len(predictions) == len(rows)
    assert {row.doc_id for row in predictions if row[1:] == ("und", 0, 0)} == {
        0,
        1,
        2,
        4,
        20,
    }
    assert all(0.5 <= row.score <= 1 for row in predictions if row.lang_pred != "und")
    assert (21, "up") in {row[:2] for row in predictions}
    assert identify_languages(documents([]), network).collect() == []


def test_handles_zero_or_one_training_language(cluttered):
    for rows, expected in (
        ([], []),
        ([(1, "abc", None)], [(1, "und", 0)]),
        ([(1, "abc", "up"), (2, "", "up")], [(1, "up", 1), (2, "und", 0)]),
    ):
        docs_df = cluttered(rows, LABELLED_SCHEMA)
        predictions = identify_languages(
            docs_df, train_language_network(docs_df)
        ).collect()
        assert to_multiset(row[:3] for row in predictions) == to_multiset(expected)
        assert all(row.foreign_share < 0.1 for row in predictions)


def test_language_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        queries.document_languages(spark, sample_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(rows) == labels_df.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
