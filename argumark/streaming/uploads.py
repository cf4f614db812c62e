"""Streaming job for uploaded CSV files. Files in ``source`` use the ``uploads`` table schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from argumark.functions.scores import mean_scores
from argumark.models.model import Model
from argumark.operators.uploads import (
    DEFAULT_RULES,
    UploadRules,
    accepted,
    score_upload_essays,
    split_into_essays,
    validate_uploads,
)
from argumark.schemas import SCORE_FIELDS
from argumark.streaming.runner import (
    DEFAULT_SETTINGS,
    StreamChain,
    StreamSettings,
    append_rows,
    read_file_stream,
    read_commit_stream,
    write_changelog,
    read_rows,
    observe_counts,
)

_UPLOAD_SCHEMA = "upload_id bigint, received_at timestamp, verdict string"
_SCORED_SCHEMA = f"upload_id bigint, record_no bigint, out_pos bigint, essay_id string, discourse_id string, {SCORE_FIELDS}"
_LEDGER_SCHEMA = f"{_UPLOAD_SCHEMA}, n_scored bigint, mean_ineffective double, mean_adequate double, mean_effective double"


def stream_uploads(
    spark: SparkSession,
    source: str,
    model: Model,
    folder: str,
    checkpoint: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
    rules: UploadRules = DEFAULT_RULES,
) -> StreamChain:
    """Score or reject each upload exactly once; see ``read_scored_records`` and ``read_rejected_uploads``.

    Each batch's progress reports the number of accepted uploads, rejected uploads, scored records and records without
    text. A downstream query reads the committed rows and writes an entry per upload for ``read_ledger``.
    """
    upload_columns = "file_name", "verdict", "content"
    essays = split_into_essays(
        validate_uploads(read_file_stream(spark, source, "uploads", settings), rules),
        upload_columns,
    )
    outcome = (
        when(~accepted(), "quarantine")
        .when(col("essay_id").isNull(), "no_essays")
        .otherwise("scores")
    )
    rows = score_upload_essays(
        essays, model, keep=["received_at", *upload_columns]
    ).withColumn("outcome", outcome)
    rows = observe_counts(
        rows,
        uploads_accepted=(col("outcome") == "no_essays") | (col("out_pos") == 1),
        uploads_rejected=~accepted(),
        rows_scored=col("effective").isNotNull(),
        no_text=(col("outcome") == "scores") & col("effective").isNull(),
    )
    scoring_query = append_rows(
        rows, f"{folder}/records", f"{checkpoint}/records", settings
    )
    if not settings.interval:
        scoring_query.awaitTermination()
    committed_rows = read_commit_stream(
        spark, f"{folder}/records", f"{_UPLOAD_SCHEMA}, {SCORE_FIELDS}, outcome string"
    )
    ledger_query = write_changelog(
        committed_rows,
        _ledger_entries,
        f"{folder}/ledger",
        f"{checkpoint}/ledger",
        settings,
    )
    return StreamChain((scoring_query, ledger_query))


def read_scored_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_rows(spark, f"{folder}/records", _SCORED_SCHEMA, "scores")


def read_rejected_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return read_rows(
        spark,
        f"{folder}/records",
        f"{_UPLOAD_SCHEMA}, file_name string, content string",
        "quarantine",
    )


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return each upload's verdict and score summary. An upload appears only after its scores have been committed."""
    return read_rows(spark, f"{folder}/ledger", _LEDGER_SCHEMA).dropDuplicates(
        ["upload_id"]
    )


def _ledger_entries(records: DataFrame) -> DataFrame:
    by_upload = records.groupBy("upload_id", "received_at", "verdict")
    return by_upload.agg(count("effective").alias("n_scored"), *mean_scores())
