from __future__ import annotations

import re

import pytest

import corpus_pipeline
from asknown.llm.tables import SCHEMAS
from tests.llm.brute_force import (
    to_multiset,
    brute_force_components,
    brute_force_contamination,
)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

STORY = " ".join(f"word{n}" for n in range(100))
QUESTION = "which of these ten or more words was made up for the test"


@pytest.fixture
def folder(frame, tmp_path) -> str:
    frame([(1, QUESTION)], SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_the_rest(
    spark, cluttered, folder
):
    texts = [
        (1, STORY),
        (1, STORY),
        (2, STORY.replace(" ", "\n")),
        (3, STORY.replace("word50", "other")),
        (4, f"So: {QUESTION.upper()}?"),
        (5, "long " * 50_000),
        (6, "12 34"),
        (7, None),
        (8, ""),
        (None, "no id"),
    ]
    docs = cluttered([(*row, "en", None, None) for row in texts], SCHEMAS["documents"])
    dropped_ids = {
        "language_id": [6, 7, 8],
        "exact_dedup": [1, 2, 8],
        "near_dedup": [2, 3],
        "decontamination": [4],
    }
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        filtered_df = stage(spark, docs, folder)
        assert filtered_df.dtypes == docs.dtypes and to_multiset(
            filtered_df
        ) <= to_multiset(docs)
        assert (
            sorted(
                row[0]
                for row in (to_multiset(docs) - to_multiset(filtered_df)).elements()
            )
            == dropped_ids[name]
        )
    assert corpus_pipeline.encode_documents(spark, docs, folder).count() == len(texts)


def test_language_filter_drops_foreign_script_but_allows_quotations(
    spark, cluttered, folder
):
    foreign = "Сегодня хорошая погода"
    rows = [(1, STORY, "en"), (2, foreign, None), (3, f"{STORY} {foreign}", None)]
    docs = cluttered([(*row, None, None) for row in rows], SCHEMAS["documents"])
    filtered_df = corpus_pipeline.keep_identified_languages(spark, docs, folder)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 3]


def test_language_filter_on_unlabeled_corpus_only_drops_texts_without_letters(
    spark, cluttered, folder
):
    docs = cluttered(
        [(1, "a", None, None, 1), (2, "1", None, None, 1)], SCHEMAS["documents"]
    )
    filtered_df = corpus_pipeline.keep_identified_languages(spark, docs, folder)
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_pipeline_handles_empty_corpus(spark, frame, folder):
    frame([], SCHEMAS["documents"]).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_pipeline_deduplicates_and_decontaminates_sample_corpus(
    spark, sample_dir, sample_texts
):
    min_id_by_text = {
        re.sub(r"[ \t-\r]+", " ", text): doc_id
        for doc_id, text in sorted(sample_texts.items())[::-1]
    }
    exact_deduped = {
        doc_id: text
        for text, doc_id in min_id_by_text.items()
        if any(map(str.isalpha, text))
    }
    near_deduped = [
        (doc_id, exact_deduped[doc_id])
        for doc_id, _, root in brute_force_components(exact_deduped, 5, 80)
        if doc_id == root
    ]
    benchmark_rows = spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    decontaminated = [
        (doc_id,)
        for doc_id, _, hits, _ in brute_force_contamination(
            near_deduped, benchmark_rows
        )
        if not hits
    ]
    assert (
        len(decontaminated) < len(near_deduped) < len(exact_deduped) < len(sample_texts)
    )
    assert to_multiset(
        corpus_pipeline.run(spark, sample_dir).select("doc_id")
    ) == to_multiset(decontaminated)
