"""Corpus pipeline: quality filtering, boilerplate removal, near-deduplication, decontamination and tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` tables. All stages but the last return the columns of ``documents`` and drop any others.
Every stage handles nulls in any column, duplicate rows and texts of any length, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from argumark.llm.byte_bpe import encode_texts
from argumark.llm.decontamination import find_contamination
from argumark.llm.inputs import (
    DOCUMENT_COLUMNS,
    load_default_vocabulary,
    train_quality_model,
    read_input,
)
from argumark.llm.line_templates import drop_recurring_lines
from argumark.llm.quality_classifier import score_quality
from argumark.llm.rows import whole_text
from argumark.llm.simhash import drop_near_duplicates
from argumark.session import materialize_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on ``sf_dir``, including null and blank texts."""
    return (
        score_quality(docs, train_quality_model(spark, sf_dir))
        .filter("accepted")
        .select(*DOCUMENT_COLUMNS)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines, drop documents left blank as a result, and recompute ``n_chars`` for changed texts.

    Each line is kept in the first document that contains it, so one copy of an article duplicated with small edits
    remains. Null and blank input texts pass through.
    """
    cleaned = drop_recurring_lines(docs.select(*DOCUMENT_COLUMNS), max_loss=0)
    changed = col("n_dropped") > 0
    return (
        cleaned.filter(~changed | col("text").rlike(r"\S"))
        .withColumn("n_chars", when(changed, length("text")).otherwise(col("n_chars")))
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Texts without words form a single group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item. Null and blank texts are kept."""
    flagged = find_contamination(docs, read_input(spark, sf_dir, "benchmark"))
    return flagged.filter(~col("contaminated")).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` and ``round_trip`` (whether the ids decode to the text). Nulls have no tokens."""
    encoded = encode_texts(
        docs, load_default_vocabulary(), offsets=False, round_trip=True
    )
    round_trip = col("decoded_bytes") == whole_text().cast("binary")
    return encoded.select(
        *DOCUMENT_COLUMNS, "n_tokens", "token_ids", round_trip.alias("round_trip")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result in the shared folder for the next stage to read."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), name)
    return docs
