"""Queries that run each operator on the full tables in a data directory. Each takes ``(spark, data_dir)``."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    try_element_at,
)

from argumark.llm import inputs
from argumark.llm.byte_bpe import encode_texts
from argumark.llm.decontamination import find_contamination
from argumark.llm.languages import fit_language_model, identify_languages
from argumark.llm.lexical_search import search_documents
from argumark.llm.licenses import scan_licenses
from argumark.llm.line_templates import drop_recurring_lines
from argumark.llm.main_text import extract_main_text, fit_token_weights
from argumark.llm.quality_classifier import fit_and_score
from argumark.llm.quality_rules import fit_log_ratios, apply_quality_rules, mark_trusted
from argumark.llm.simhash import group_near_duplicates
from argumark.llm.substrings import remove_repeated_passages
from argumark.llm.url_filters import ALLOW, BLOCK, apply_url_rules

URL_RULES = (
    {"host": "org", "path": "/", "verdict": ALLOW},
    {"host": "example.org", "path": "/es/", "verdict": BLOCK},
    {"host": "example.org", "path": "/en/1", "verdict": BLOCK},
    {"host": "com", "path": "/fr/", "verdict": ALLOW},
    {"host": "com", "path": "/de/", "verdict": BLOCK},
)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary licence with its terms and Dice coefficient, plus all detected licences."""
    return scan_licenses(_read_texts(spark, data_dir)).drop("text")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and flags, using documents labelled as good as the trusted target."""
    docs = _read_texts(spark, data_dir)
    log_ratios = fit_log_ratios(
        mark_trusted(docs, inputs.trusted_ids(spark, data_dir)), col("trusted")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return apply_quality_rules(docs, log_ratios).select(
        "doc_id", *count_cols, "base_failed", "kept", "log_ratio"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matching item ids."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), inputs.read_input(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, calibrated score and low-confidence rejection flag."""
    docs = inputs.read_input(spark, data_dir, "documents")
    held_out = inputs.is_language_holdout()
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("best_lang").alias("lang_pred"),
        "score",
        "rejected",
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest match in ``URL_RULES`` and verdict. Unmatched pages are allowed."""
    rules = spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    return apply_url_rules(inputs.read_input(spark, data_dir, "pages"), rules).drop(
        "url"
    )


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded bytes, and character coverage."""
    return encode_texts(
        _read_texts(spark, data_dir), inputs.load_default_vocabulary(), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
        coalesce(try_element_at("token_ends", lit(-1)), lit(0))
        .cast("long")
        .alias("chars_covered"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label: 1 if the score is at least 0.7, otherwise 0."""
    scored = fit_and_score(
        inputs.sample_quality_examples(spark, data_dir), _read_texts(spark, data_dir)
    )
    held_out = inputs.is_quality_holdout().alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", col("accepted").cast("int").alias("predicted")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate 35-word windows, and a digest of the remaining text."""
    cleaned = remove_repeated_passages(_read_texts(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its connected component at Hamming radius 2."""
    groups = group_near_duplicates(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with boilerplate lines removed, plus those lines' numbers and templates."""
    return drop_recurring_lines(_read_texts(spark, data_dir))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using token weights learned from pages with article markup."""
    pages = inputs.read_input(spark, data_dir, "pages")
    return extract_main_text(pages, fit_token_weights(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-scoring documents for each benchmark item."""
    return search_documents(
        _read_texts(spark, data_dir), inputs.read_input(spark, data_dir, "benchmark")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_input(spark, data_dir, "documents").select("doc_id", "text")
