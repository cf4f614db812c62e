"""Queries for submissions and the essay store they share with uploads."""

from pyspark.sql import DataFrame, SparkSession

from argumark.operators.submissions import (
    hashed_ids,
    parse_submissions,
    require_distinct_ids,
    submission_entries,
    with_new_ids,
    without_redeliveries,
)
from argumark.plans import essays, submissions
from argumark.queries.data import DataFolder
from argumark.schemas import DISCOURSE_COLUMNS


def scan_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of valid submissions as the clients sent them."""
    data = DataFolder(spark, data_dir)
    return submissions.scan_submissions(data["submissions"], data.output())


def normalize_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the entries of valid submissions to a discourse table with newly assigned ids."""
    parsed = parse_submissions(
        without_redeliveries(DataFolder(spark, data_dir)["submissions"])
    )
    require_distinct_ids(hashed_ids(parsed))
    return with_new_ids(submission_entries(parsed)).select(
        "submission_id", "entry_no", *DISCOURSE_COLUMNS
    )


def score_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the entries of valid submissions and return the scores with each entry's text."""
    data = DataFolder(spark, data_dir)
    return submissions.score_submissions(
        data["submissions"], data.first_fold(), data.output()
    )


def submission_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON response for each submission."""
    data = DataFolder(spark, data_dir)
    return submissions.submission_responses(
        data["submissions"], data.first_fold(), data.output()
    )


def upsert_essay_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest text of every submitted or uploaded essay, and export the essays as text files."""
    data = DataFolder(spark, data_dir)
    return essays.upsert_essay_store(
        data["submissions"], data["uploads"], data.output()
    )
