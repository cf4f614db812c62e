"""Queries for validating and scoring uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession

from argumark.operators import uploads as checks
from argumark.plans import uploads as jobs
from argumark.queries.data import DataFolder


def scan_upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from all well-formed uploads in a single DataFrame."""
    data = DataFolder(spark, data_dir)
    return jobs.scan_upload_rows(data["uploads"], data.output())


def check_malformed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which uploads fail to parse and where each error occurs."""
    return checks.check_malformed(DataFolder(spark, data_dir)["uploads"])


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required columns missing from each upload."""
    return checks.check_required_columns(DataFolder(spark, data_dir)["uploads"])


def invalid_discourse_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each upload's invalid discourse types in order of first occurrence."""
    return checks.check_discourse_types(DataFolder(spark, data_dir)["uploads"])


def check_essay_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the essays in each upload and check the count against the limit."""
    return checks.check_essay_limit(DataFolder(spark, data_dir)["uploads"])


def admit_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each upload as a whole."""
    data = DataFolder(spark, data_dir)
    return jobs.admit_uploads(data["uploads"], data.output())


def score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the records in the accepted uploads."""
    data = DataFolder(spark, data_dir)
    return jobs.score_uploads(data["uploads"], data.first_fold(), data.output())


def upload_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON response for each upload."""
    data = DataFolder(spark, data_dir)
    return jobs.upload_responses(data["uploads"], data.first_fold(), data.output())
