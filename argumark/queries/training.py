"""Queries for model training and calibration."""

from pyspark.sql import DataFrame, SparkSession

from argumark.queries.data import DataFolder
from argumark.training import calibration, discourse_types, heads, segmentation, topics


def fit_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each checkpoint with temperature scaling."""
    data = DataFolder(spark, data_dir)
    return calibration.fit_temperature(
        *data.rated_corpus(), data.ensemble(), data.output()
    )


def fit_fold_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the checkpoints' ensemble weights to the human ratings."""
    data = DataFolder(spark, data_dir)
    return calibration.fit_fold_weights(
        *data.rated_corpus(), data.ensemble(), data.output()
    )


def refit_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new classification head for the first encoder on the human ratings."""
    data = DataFolder(spark, data_dir)
    return heads.refit_head(
        *data.rated_corpus(), data.encoders().folds(0), data.output()
    )


def train_fold_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train cross-validated rating models and return their out-of-fold predictions."""
    data = DataFolder(spark, data_dir)
    return heads.train_fold_models(*data.rated_corpus(), data.encoders(), data.output())


def distill_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distill the ensemble into a lightweight student model and return its scores."""
    data = DataFolder(spark, data_dir)
    return heads.distill_ensemble(*data.corpus(), data.ensemble(), data.output())


def suggest_discourse_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each discourse's type with a model trained on other essays."""
    data = DataFolder(spark, data_dir)
    return discourse_types.suggest_discourse_types(data["discourses"], data.output())


def cluster_essays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the essays into eight topics."""
    data = DataFolder(spark, data_dir)
    return topics.cluster_essays(data.essays(), data.encoders().folds(0), data.output())


def segment_essays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each essay into discourses with a model trained on manually segmented essays from the other folds."""
    data = DataFolder(spark, data_dir)
    return segmentation.segment_essays(*data.corpus(), data.output())
