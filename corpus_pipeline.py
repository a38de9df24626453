"""Corpus pipeline: language identification, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder containing the text
tables. Every stage except the last filters rows and leaves all columns unchanged. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from asknown.llm.byte_bpe import BytePairCodec, encode_texts
from asknown.llm.corpus import exclude_documents
from asknown.llm.decontamination import drop_contaminated, find_contamination
from asknown.llm.exact_duplicates import drop_exact_duplicates
from asknown.llm.language import has_letter, identify_languages, train_language_network
from asknown.llm.near_duplicates import drop_near_duplicates
from asknown.llm.tables import BYTE_RANKS, read_table, tokenizer_file
from asknown.storage.scratch import spill

# Set well below 0.5 to retain documents that are evenly split between two known languages.
MIN_LANGUAGE_SCORE = 1 / 3
MAX_FOREIGN_SHARE = 1 / 2


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    A text is unidentified if it is mostly in a foreign script or no language scores high enough.
    A row's own label may be null and need not match the prediction. If no rows are labeled, there
    is no training data, so all documents containing a letter are kept.
    """
    model = train_language_network(docs)
    if not model.languages:
        return docs.where(has_letter())
    is_unidentified = (col("score") < MIN_LANGUAGE_SCORE) | (
        col("foreign_share") > MAX_FOREIGN_SHARE
    )
    return exclude_documents(
        docs, identify_languages(docs, model).where(is_unidentified)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the lowest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and packed byte-level BPE token ``ids`` for each document."""
    return encode_texts(docs, BytePairCodec.from_file(tokenizer_file(BYTE_RANKS)))


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = spill(stage(spark, docs, sf_dir))
    return docs
