"""Prepare human-labelled discourses for model training and evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, pmod, struct, xxhash64

from argumark.functions.scores import blend_scores, score_columns
from argumark.models.model import Model
from argumark.operators import inference
from argumark.operators.essays import build_essay_manifest, filter_with_text
from argumark.operators.ordering import number_rows
from argumark.operators.pruning import prune_by_keys
from argumark.operators.scoring import scorable
from argumark.schemas import CLASSES, LABEL

ENSEMBLE = "ensemble"


def filter_labelled(ratings: DataFrame) -> DataFrame:
    """Keep rows with text, an essay id and a rating that exactly matches a class; rename the rating to ``label``."""
    return (
        filter_with_text(ratings)
        .withColumnRenamed(LABEL, "label")
        .filter(col("label").isin(*CLASSES))
    )


def prepare_labelled_rows(
    ratings: DataFrame, essays: DataFrame, model: Model
) -> DataFrame:
    """Return the labelled rows that can be scored, with their essay contexts."""
    labelled = filter_labelled(ratings)
    return scorable(labelled, prune_by_keys(essays, labelled), model)


def model_names(model: Model) -> list[str]:
    """Return the names used in reports: one per checkpoint, followed by the ensemble."""
    return [*(f"fold_{fold}" for fold in range(len(model.checkpoints))), ENSEMBLE]


def score_per_model(df: DataFrame, model: Model) -> DataFrame:
    """Explode each row into one per entry in ``model_names``, with the ``model`` name and its scores."""
    fold_scores = [col("_folds")[fold] for fold in range(len(model.checkpoints))]
    score_structs = [
        struct(lit(name).alias("model"), *score_columns(scores))
        for name, scores in zip(
            model_names(model),
            [*fold_scores, blend_scores(col("_folds"), model.blend)],
            strict=True,
        )
    ]
    scored = df.withColumn("_folds", inference.fold_scores(model))
    return scored.select("*", inline(array(*score_structs))).drop("_folds", "context")


def assign_holdout_folds(manifest: DataFrame, n_folds: int) -> DataFrame:
    """Assign essays to folds in deterministic round-robin order and return ``essay_id, holdout_fold``.

    All rows of an essay share the same context, so whole essays are held out to prevent data leakage.
    The largest essays are assigned first, which also balances row counts across folds.
    """
    sort_keys = manifest.select(
        "essay_id", (-col("n_rows")).alias("size"), xxhash64("essay_id").alias("draw")
    )
    ranked = number_rows(sort_keys, ["size", "draw", "essay_id"], "turn")
    return ranked.select(
        "essay_id",
        pmod(col("turn") - 1, lit(n_folds)).cast("int").alias("holdout_fold"),
    )


def with_holdout_fold(
    discourses: DataFrame, essays: DataFrame, model: Model, n_folds: int
) -> DataFrame:
    """Return the scorable discourses with their essay's context and ``holdout_fold``."""
    folds = assign_holdout_folds(
        build_essay_manifest(filter_with_text(discourses)).join(
            essays, "essay_id", "left_semi"
        ),
        n_folds,
    )
    return scorable(
        discourses, essays.join(folds, "essay_id"), model, keep=["holdout_fold"]
    )
