"""Readers for the corpus tables, plus the models and vocabulary shared by the queries and the pipeline."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from argumark.llm.byte_bpe import Vocabulary, load_ranks
from argumark.llm.quality_classifier import (
    MAX_TRUSTED_ROWS,
    QualityModel,
    fit_quality_model,
)
from argumark.llm.sampling import sample_by_id
from argumark.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the input tables: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, table))


def is_language_holdout() -> Column:
    """Return a predicate for the language identification holdout set: a fifth of the documents, plus null ids."""
    return _is_in_fold(0, 5)


def is_quality_holdout() -> Column:
    """Return a predicate for documents whose quality label is held out: a quarter of them, plus null ids."""
    return _is_in_fold(2, 4)


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of the documents labelled as high quality."""
    return (
        read_input(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )


def sample_quality_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a bounded training sample of high-quality documents, excluding the holdout set."""
    ids = trusted_ids(spark, data_dir).filter(~is_quality_holdout())
    return sample_by_id(read_input(spark, data_dir, "documents"), ids, MAX_TRUSTED_ROWS)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a classifier on high-quality documents versus the full corpus. Negative labels are not used."""
    return fit_quality_model(
        sample_quality_examples(spark, data_dir),
        read_input(spark, data_dir, "documents"),
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}."
        )
    return load_ranks(str(Path(tokenizer_dir, VOCABULARY_FILE)))


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold, lit(True)
    )
