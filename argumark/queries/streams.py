"""Queries that run each streaming job until all available input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from argumark.queries.data import DataFolder
from argumark.session import new_scratch_dir
from argumark.streaming import corpus, results, sessions, submissions, uploads
from argumark.streaming.runner import StreamChain


def stream_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score submissions as they arrive, with exactly-once semantics."""
    data = DataFolder(spark, data_dir)
    output_dir = _run_stream_to_completion(
        data,
        submissions.stream_submissions,
        data.source("submissions"),
        data.first_fold(),
    )
    return submissions.read_scored_entries(spark, output_dir)


def stream_latest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores for the latest revision of each submitted essay."""
    data = DataFolder(spark, data_dir)
    output_dir = _run_stream_to_completion(
        data,
        submissions.stream_latest_submissions,
        data.source("submissions"),
        data.first_fold(),
    )
    return submissions.read_latest_submissions(spark, output_dir)


def stream_hourly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate submission volume and scores by hour and discourse type."""
    data = DataFolder(spark, data_dir)
    output_dir = _run_stream_to_completion(
        data,
        submissions.stream_hourly_scores,
        data.source("submissions"),
        data.first_fold(),
    )
    return submissions.read_hourly_scores(spark, output_dir)


def stream_revision_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each essay's submissions into revision sessions."""
    data = DataFolder(spark, data_dir)
    output_dir = _run_stream_to_completion(
        data, sessions.stream_revision_sessions, data.source("submissions")
    )
    return sessions.read_revision_sessions(spark, output_dir)


def stream_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and score uploads as they arrive, and return the upload ledger."""
    data = DataFolder(spark, data_dir)
    output_dir = _run_stream_to_completion(
        data, uploads.stream_uploads, data.source("uploads"), data.first_fold()
    )
    return uploads.read_ledger(spark, output_dir)


def stream_result_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert result files as they are written, and return the records of each essay's latest file."""
    data = DataFolder(spark, data_dir)
    output_dir = _run_stream_to_completion(
        data, results.stream_result_upserts, data.source("result_files")
    )
    return results.read_current_records(spark, output_dir)


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's hourly progress through the corpus."""
    data = DataFolder(spark, data_dir)
    output_dir = _run_stream_to_completion(
        data,
        results.stream_run_progress,
        data.source("result_files"),
        data["discourses"],
    )
    return results.read_run_progress(spark, output_dir)


def stream_corpus_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the corpus as its discourses and essay files arrive."""
    data = DataFolder(spark, data_dir)
    sources = data.source("discourses"), data.source("essay_files")
    output_dir = _run_stream_to_completion(
        data, corpus.stream_corpus_scoring, *sources, data.first_fold()
    )
    return corpus.read_corpus_scores(spark, output_dir)


def _run_stream_to_completion(
    data: DataFolder, job: Callable[..., StreamingQuery | StreamChain], *inputs: object
) -> str:
    output_dir = new_scratch_dir(data.spark, "stream")
    job(data.spark, *inputs, output_dir, f"{output_dir}/checkpoint").awaitTermination()
    return output_dir
