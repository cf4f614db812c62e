"""Queries that evaluate the model against human labels."""

from pyspark.sql import DataFrame, SparkSession

from argumark.queries.data import DataFolder
from argumark.reports import evaluation


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss and accuracy for each checkpoint and for the ensemble."""
    data = DataFolder(spark, data_dir)
    return evaluation.evaluate_models(*data.rated_corpus(), data.ensemble())


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of human labels and predicted classes."""
    data = DataFolder(spark, data_dir)
    return evaluation.confusion_matrix(*data.rated_corpus(), data.ensemble())


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed frequencies in each calibration bin."""
    data = DataFolder(spark, data_dir)
    return evaluation.calibration_bins(*data.rated_corpus(), data.ensemble())


def class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest AUC for each model and class."""
    data = DataFolder(spark, data_dir)
    return evaluation.class_auc(*data.rated_corpus(), data.ensemble())


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ensemble's 25 most confident misclassifications for each label."""
    data = DataFolder(spark, data_dir)
    return evaluation.worst_errors(*data.rated_corpus(), data.ensemble())


def compare_max_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prediction quality and inference cost at shorter maximum sequence lengths."""
    data = DataFolder(spark, data_dir)
    return evaluation.compare_max_lengths(*data.rated_corpus(), data.first_fold())


def bootstrap_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uncertainty of each model's log loss by bootstrapping."""
    data = DataFolder(spark, data_dir)
    return evaluation.bootstrap_log_loss(*data.rated_corpus(), data.ensemble())


def cascade_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prediction quality and inference cost across cascade thresholds."""
    data = DataFolder(spark, data_dir)
    return evaluation.cascade_tradeoff(*data.rated_corpus(), data.ensemble())


def rater_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure human rater agreement on passages that were labelled more than once."""
    return evaluation.rater_agreement(DataFolder(spark, data_dir)["rated_discourses"])
