"""Predefined queries, each a function of ``(spark, data_dir)`` over a folder of text tables.

Each query applies one operator to a whole table and returns a result for every row. Large outputs,
such as token ids, are returned as digests so that two runs can be compared cheaply.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit, sha2

from asknown.llm.batches import Columns, map_slices
from asknown.llm.byte_bpe import BytePairCodec, encode_texts
from asknown.llm.corpus import in_fold
from asknown.llm.decontamination import find_contamination
from asknown.llm.exact_duplicates import find_exact_duplicates
from asknown.llm.language import identify_languages, train_language_network
from asknown.llm.language_model import score_documents, train_language_model
from asknown.llm.main_text import extract_main_text
from asknown.llm.near_duplicates import find_near_duplicates
from asknown.llm.secret_scan import (
    find_secrets,
    build_bootstrap_samples,
    train_secret_model,
)
from asknown.llm.tables import BYTE_RANKS, WORD_TOKENIZER, read_table, tokenizer_file
from asknown.llm.token_files import (
    DocumentTokenizer,
    read_token_files,
    write_token_files,
)
from asknown.storage.scratch import create_scratch_folder


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(0, 5)
    predictions = identify_languages(
        docs, train_language_network(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ at most in whitespace, and pick one per group to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at 90% Jaccard similarity of three-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), width=3, percent=90
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items they match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE ids and of the decoded bytes."""
    codec = BytePairCodec.from_file(tokenizer_file(BYTE_RANKS))
    return encode_texts(
        read_table(spark, data_dir, "documents"), codec, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 7)
    model = train_language_model(docs.where(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back token files, returning each document's offset, length and checksum."""
    tokenizer = DocumentTokenizer(
        tokenizer_file(WORD_TOKENIZER), end_id=2, by_word=True
    )
    folder = create_scratch_folder(spark)
    write_token_files(read_table(spark, data_dir, "documents"), tokenizer, folder)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_slices(read_token_files(spark, folder), _add_checksums, schema)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, along with its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts for the regex-based kinds."""
    docs = read_table(spark, data_dir, "documents")
    findings = find_secrets(docs, train_secret_model(build_bootstrap_samples(docs)))
    counts = (
        f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in ("assign", "access", "hex")
    )
    format_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    regex_spans = format_spans("filter(spans, span -> span.kind != 'random')")
    return findings.selectExpr(
        "doc_id",
        *counts,
        f"sha2({regex_spans}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def _add_checksums(batch: pa.RecordBatch) -> Columns:
    checksums = [zlib.crc32(ids.as_buffer()) for ids in batch["ids"]]
    return *batch.drop_columns("ids").columns, checksums
