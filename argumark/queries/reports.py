"""Reports on the corpus and its ratings."""

from pyspark.sql import DataFrame, SparkSession

from argumark.queries.data import DataFolder
from argumark.reports import (
    audits,
    diagnostics,
    estimates,
    examples,
    explanations,
    feedback,
    profiles,
)


def audit_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, blank and unused essay files, and rows that cannot be scored."""
    data = DataFolder(spark, data_dir)
    return audits.audit_corpus(data["discourses"], *data.rated_corpus())


def repeated_discourse_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-unique discourse ids, covering both duplicate and conflicting rows."""
    return audits.repeated_discourse_ids(DataFolder(spark, data_dir)["discourses"])


def locate_discourses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the position of each discourse within its essay."""
    return audits.locate_discourses(*DataFolder(spark, data_dir).corpus())


def truncation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much text is truncated at the maximum sequence length."""
    return profiles.truncation_report(*DataFolder(spark, data_dir).corpus())


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of model input length per discourse type."""
    return profiles.length_quantiles(*DataFolder(spark, data_dir).corpus())


def approx_unknown_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent out-of-vocabulary words and symbols in the essays."""
    data = DataFolder(spark, data_dir)
    return profiles.frequent_unknown_tokens(data.essays(), data["model_tokens"])


def argument_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition frequencies between consecutive discourse types."""
    return profiles.argument_transitions(DataFolder(spark, data_dir)["discourses"])


def label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of human labels by discourse type and passage length."""
    return profiles.label_profile(DataFolder(spark, data_dir)["rated_discourses"])


def essay_report_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a teacher-facing summary of each essay."""
    data = DataFolder(spark, data_dir)
    return feedback.essay_report_cards(*data.corpus(), data.first_fold())


def rank_within_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each passage within its discourse type."""
    data = DataFolder(spark, data_dir)
    return feedback.rank_within_type(*data.corpus(), data.first_fold())


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 50 most uncertain predictions per discourse type for manual review."""
    data = DataFolder(spark, data_dir)
    return feedback.review_queue(*data.corpus(), data.ensemble())


def revision_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each submitted essay improves between consecutive revisions."""
    data = DataFolder(spark, data_dir)
    return feedback.revision_progress(data["submissions"], data.first_fold())


def nearest_effective_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three similar, highly rated passages for each low-scoring passage."""
    data = DataFolder(spark, data_dir)
    return examples.nearest_effective_examples(
        data["discourses"], *data.rated_corpus(), data.first_fold()
    )


def compare_context_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions made with the stored essay, an assembled essay and no context."""
    data = DataFolder(spark, data_dir)
    return diagnostics.compare_context_origins(*data.corpus(), data.first_fold())


def fold_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the discourses on which the checkpoints disagree."""
    data = DataFolder(spark, data_dir)
    return diagnostics.fold_disagreement(*data.corpus(), data.ensemble())


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three tokens that contribute most to each discourse's predicted class."""
    data = DataFolder(spark, data_dir)
    return explanations.explain_scores(*data.corpus(), data.first_fold())


def estimate_mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean scores per discourse type from a sample."""
    data = DataFolder(spark, data_dir)
    return estimates.estimate_mean_scores(*data.corpus(), data.first_fold())


def approx_daily_essays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct essays received per day and per trailing week."""
    data = DataFolder(spark, data_dir)
    return estimates.estimate_daily_essays(
        data["submissions"], data["uploads"], data.output()
    )
