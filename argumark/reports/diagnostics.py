"""Diagnostics for how sensitive predictions are to the essay context and the checkpoint."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    avg,
    col,
    count,
    greatest,
    inline,
    lit,
    size,
    struct,
)

from argumark.functions.scores import blend_scores, score_columns, top_class
from argumark.models.model import Model
from argumark.operators import inference
from argumark.operators.pruning import prune_by_keys
from argumark.operators.results import get_scores_by_run
from argumark.operators.scoring import build_assembled_contexts, scorable, with_scores
from argumark.schemas import SCORES
from argumark.session import materialize


def compare_context_origins(
    discourses: DataFrame, essays: DataFrame, model: Model
) -> DataFrame:
    """Score each discourse with three contexts: the essay ``file``, the ``assembled`` essay, and ``none``."""
    assembled = build_assembled_contexts(discourses, model).withColumnRenamed(
        "context", "assembled"
    )
    rows = scorable(
        discourses,
        essays.join(assembled, "essay_id", "left"),
        model,
        keep=["assembled"],
    )
    contexts = {"file": col("context"), "assembled": col("assembled"), "none": lit(b"")}
    scored = rows.select(
        "pos",
        *(
            inference.scores(model, context).alias(kind)
            for kind, context in contexts.items()
        ),
    )
    score_structs = [
        struct(
            lit(kind).alias("context_kind"),
            *score_columns(col(kind)),
            top_class(col(kind)).alias("top_class"),
        )
        for kind in contexts
    ]
    return (
        scored.select(
            "pos",
            top_class(col("file")).alias("file_class"),
            inline(array(*score_structs)),
        )
        .withColumn("class_changed", col("top_class") != col("file_class"))
        .drop("file_class")
    )


def fold_disagreement(
    discourses: DataFrame, essays: DataFrame, model: Model
) -> DataFrame:
    """Find discourses where checkpoints predict different classes; ``spread`` is the largest per-class score range."""
    folds = col("folds")
    fold_classes = {
        f"class_{fold}": top_class(folds[fold])
        for fold in range(len(model.checkpoints))
    }
    score_ranges = [array_max(folds[name]) - array_min(folds[name]) for name in SCORES]
    return (
        scorable(discourses, essays, model)
        .withColumn("folds", inference.fold_scores(model))
        .withColumns({**fold_classes, "blend": blend_scores(folds, model.blend)})
        .filter(size(array_distinct(array(*fold_classes))) > 1)
        .withColumns(
            {
                "ensemble_class": top_class(col("blend")),
                "spread": greatest(*score_ranges),
            }
        )
        .select("pos", "essay_id", *fold_classes, "ensemble_class", "spread")
    )


def rescoring_drift(
    discourses: DataFrame, essays: DataFrame, result_files: DataFrame, model: Model
) -> DataFrame:
    """Count the transitions from old to new predicted class when each stored run is rescored with ``model``."""
    stored = materialize(
        get_scores_by_run(result_files, discourses).select(
            "pos",
            "essay_id",
            "run_id",
            top_class().alias("old_class"),
            col("effective").alias("old_effective"),
        )
    )
    rows = scorable(
        discourses.join(stored.select("pos"), "pos", "left_semi"),
        prune_by_keys(essays, stored),
        model,
    )
    return (
        with_scores(rows, model)
        .select("pos", top_class().alias("new_class"), "effective")
        .join(stored, "pos")
        .groupBy("run_id", "old_class", "new_class")
        .agg(
            count("*").alias("n_rows"),
            avg("old_effective").alias("mean_old_effective"),
            avg("effective").alias("mean_new_effective"),
        )
    )
