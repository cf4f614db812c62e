"""Evaluation of individual checkpoints and their ensemble against human ratings."""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile,
    stddev,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from argumark.functions.scores import (
    blend_scores,
    quantize_score,
    log_loss,
    score_columns,
    get_class_score,
    top_class,
)
from argumark.functions.text import text_digest, type_group
from argumark.models.model import Model
from argumark.operators import inference
from argumark.operators.ordering import top_per_group, with_cumulative_weight
from argumark.operators.ratings import (
    ENSEMBLE,
    filter_labelled,
    model_names,
    score_per_model,
    prepare_labelled_rows,
)
from argumark.operators.scoring import with_scores
from argumark.schemas import CLASSES
from argumark.session import materialize

# The two serving configurations: the first checkpoint alone, or the full ensemble.
SERVED_MODELS = ("fold_0", ENSEMBLE)

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


def evaluate_models(rated: DataFrame, essays: DataFrame, model: Model) -> DataFrame:
    """Compute log loss and accuracy for each checkpoint and the ensemble, per discourse type and overall ('All')."""
    return (
        _predict_per_model(rated, essays, model)
        .withColumn("type_group", explode(array(type_group(), lit("All"))))
        .groupBy("model", "type_group")
        .agg(F.count("*").alias("n_rows"), *_quality_metrics())
    )


def confusion_matrix(rated: DataFrame, essays: DataFrame, model: Model) -> DataFrame:
    """Count rows by true and predicted class. On the diagonal, the two share columns are recall and precision."""
    keys = ["model", "label", "predicted"]
    counts = (
        _predict_per_model(rated, essays, model)
        .withColumn("predicted", top_class())
        .groupBy(*keys)
        .count()
    )
    cells = _build_report_grid(
        rated.sparkSession, model=SERVED_MODELS, label=CLASSES, predicted=CLASSES
    ).join(counts, keys, "left")
    n_rows = zeroifnull("count")
    shares = [
        try_divide(n_rows, F.sum(n_rows).over(Window.partitionBy("model", axis))).alias(
            f"share_of_{axis}"
        )
        for axis in ("label", "predicted")
    ]
    return cells.select(*keys, n_rows.alias("n_rows"), *shares)


def calibration_bins(
    rated: DataFrame, essays: DataFrame, model: Model, n_bins: int = 10
) -> DataFrame:
    """Compare the mean predicted probability with the observed label frequency for each class and score bin."""
    bin_no = least(floor(col("score") * n_bins), lit(n_bins - 1)).cast("int")
    return (
        _explode_by_class(
            _predict_per_model(rated, essays, model).filter(
                col("model").isin(*SERVED_MODELS)
            )
        )
        .groupBy("model", "class_name", bin_no.alias("bin_no"))
        .agg(
            F.count("*").alias("n_rows"),
            avg("score").alias("mean_score"),
            avg(col("positive").cast("double")).alias("observed_share"),
        )
    )


def class_auc(rated: DataFrame, essays: DataFrame, model: Model) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each class, giving ties half weight.

    A cumulative count of the negatives below each score avoids enumerating positive-negative pairs.
    """
    group_keys = ["model", "class_name"]
    histogram = materialize(
        _explode_by_class(_predict_per_model(rated, essays, model))
        .groupBy(*group_keys, quantize_score("score").alias("value"))
        .agg(
            count_if("positive").alias("positives"),
            count_if(~col("positive")).alias("negatives"),
        )
    )
    totals = (
        with_cumulative_weight(histogram, group_keys, "value", "negatives")
        .groupBy(*group_keys)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            F.sum(col("positives") * (col("total_below") + col("negatives") / 2)).alias(
                "wins"
            ),
        )
    )
    return (
        _build_report_grid(
            rated.sparkSession, model=model_names(model), class_name=CLASSES
        )
        .join(totals, group_keys, "left")
        .fillna(0, ["n_positive", "n_negative"])
        .withColumn(
            "auc",
            try_divide("wins", col("n_positive").cast("double") * col("n_negative")),
        )
        .drop("wins")
    )


def worst_errors(
    rated: DataFrame, essays: DataFrame, model: Model, per_label: int = 25
) -> DataFrame:
    """Return the misclassified rows with the lowest true-class probability for each label."""
    errors = (
        with_scores(prepare_labelled_rows(rated, essays, model), model)
        .withColumns(
            {"predicted": top_class(), "label_score": get_class_score(col("label"))}
        )
        .filter(col("predicted") != col("label"))
    )
    top_errors = top_per_group(
        errors,
        ["label"],
        [quantize_score("label_score"), "pos"],
        per_label,
        "error_rank",
    )
    return top_errors.select(
        "label",
        "error_rank",
        "pos",
        "essay_id",
        "discourse_text",
        "predicted",
        "label_score",
    )


def compare_max_lengths(
    rated: DataFrame,
    essays: DataFrame,
    model: Model,
    lengths: Sequence[int] = (64, 128, 256, 512),
) -> DataFrame:
    """Compare quality and cost across maximum sequence lengths.

    ``n_changed`` counts the predicted classes that differ from those at the longest length.
    """
    models = {length: replace(model, max_length=length) for length in lengths}
    scored = prepare_labelled_rows(rated, essays, models[max(lengths)]).select(
        "label",
        (inference.discourse_length(model) + 1 + col("essay_tokens")).alias("n_tokens"),
        *(
            inference.scores(model_variant).alias(f"at_{length}")
            for length, model_variant in models.items()
        ),
    )
    score_structs = [
        col(f"at_{length}").withField("max_length", lit(length)) for length in lengths
    ]
    n_positions = col("n_tokens") + 2
    metrics = (
        scored.withColumn("longest_class", top_class(col(f"at_{max(lengths)}")))
        .select("label", "n_tokens", "longest_class", inline(array(*score_structs)))
        .groupBy("max_length")
        .agg(
            count_if(n_positions > col("max_length")).alias("n_truncated"),
            F.sum(least(n_positions, "max_length")).alias("n_positions"),
            count_if(top_class() != col("longest_class")).alias("n_changed"),
            *_quality_metrics(),
        )
    )
    length_grid = _build_report_grid(rated.sparkSession, max_length=lengths).select(
        col("max_length").cast("int")
    )
    return length_grid.join(metrics, "max_length", "left").fillna(
        0, ["n_truncated", "n_positions", "n_changed"]
    )


def cascade_tradeoff(
    rated: DataFrame,
    essays: DataFrame,
    model: Model,
    threshold_pcts: Sequence[int] = (0, 50, 60, 70, 80, 90, 100),
) -> DataFrame:
    """Compare the quality and cost of a model cascade across confidence thresholds.

    The cascade uses the first checkpoint when its top score meets the threshold, and the ensemble otherwise.
    """
    folds = col("folds")
    confident = greatest(*score_columns(folds[0])) >= col("sure_from_pct") / 100
    return (
        prepare_labelled_rows(rated, essays, model)
        .select("label", inference.fold_scores(model).alias("folds"))
        .withColumn("sure_from_pct", explode(lit(list(threshold_pcts))))
        .withColumns(
            {
                "sure": confident,
                "scores": when(confident, folds[0]).otherwise(
                    blend_scores(folds, model.blend)
                ),
            }
        )
        .select("sure_from_pct", "label", "sure", "scores.*")
        .groupBy("sure_from_pct")
        .agg(
            avg(when(col("sure"), 1).otherwise(len(model.checkpoints))).alias(
                "models_per_row"
            ),
            *_quality_metrics(),
        )
    )


def rater_agreement(rated: DataFrame) -> DataFrame:
    """Compute pairwise inter-rater agreement per discourse type and overall ('All').

    This is an approximate upper bound on model accuracy. Pair counts are derived from the number of ratings
    per passage and class, without enumerating the pairs.
    """

    def count_pairs(count: Column) -> Column:
        return count.cast("double") * (count - 1) / 2

    pair_counts = (
        filter_labelled(rated)
        .groupBy(type_group(), "essay_id", text_digest("discourse_text"))
        .agg(
            count_pairs(F.count("*")).alias("n_pairs"),
            sum(count_pairs(count_if(col("label") == name)) for name in CLASSES).alias(
                "n_agreeing"
            ),
        )
    )
    return (
        pair_counts.filter(col("n_pairs") > 0)
        .withColumn("type_group", explode(array("type_group", lit("All"))))
        .groupBy("type_group")
        .agg(
            F.count("*").alias("n_passages"),
            count_if(col("n_agreeing") < col("n_pairs")).alias("n_disputed"),
            avg(col("n_agreeing") / col("n_pairs")).alias("agreement"),
        )
    )


def bootstrap_log_loss(
    rated: DataFrame, essays: DataFrame, model: Model, n_resamples: int = 1000
) -> DataFrame:
    """Compute each model's log loss, standard error and 95% confidence interval by resampling whole essays.

    Uses a Poisson bootstrap with weights seeded only by essay ID, so all resamples are computed
    in a single pass over the per-essay totals and are reproducible across runs.
    """
    names = model_names(model)
    loss = log_loss(get_class_score(col("label")))
    essay_totals = (
        _predict_per_model(rated, essays, model)
        .groupBy("essay_id")
        .agg(
            count_if(col("model") == ENSEMBLE).alias("n_rows"),
            *(F.sum(when(col("model") == name, loss)).alias(name) for name in names),
        )
        .select(
            xxhash64("essay_id").alias("seed"),
            lit(1).alias("n_essays"),
            "n_rows",
            *names,
        )
    )
    sum_columns = essay_totals.columns[1:]
    schema = ", ".join(["resample bigint", *(f"{name} double" for name in sum_columns)])
    resamples = (
        essay_totals.mapInArrow(
            lambda batches: _compute_bootstrap_sums(batches, sum_columns, n_resamples),
            schema,
        )
        .groupBy("resample")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .unpivot(["resample", "n_essays", "n_rows"], names, "model", "loss")
    )
    mean_loss = try_divide("loss", "n_rows")
    is_original = col("resample") == 0
    resampled_loss = when(col("resample") > 0, mean_loss)
    summary = resamples.groupBy("model").agg(
        F.max(when(is_original, col("n_essays"))).cast("long").alias("n_essays"),
        F.max(when(is_original, mean_loss)).alias("log_loss"),
        stddev(resampled_loss).alias("std_error"),
        percentile(resampled_loss, 0.025).alias("ci_low"),
        percentile(resampled_loss, 0.975).alias("ci_high"),
    )
    return (
        _build_report_grid(rated.sparkSession, model=names)
        .join(summary, "model", "left")
        .fillna(0, ["n_essays"])
    )


def _quality_metrics() -> list[Column]:
    """Return the ``log_loss`` and ``accuracy`` aggregate expressions for rows with a ``label`` and scores."""
    return [
        avg(log_loss(get_class_score(col("label")))).alias("log_loss"),
        avg((top_class() == col("label")).cast("double")).alias("accuracy"),
    ]


def _build_report_grid(spark: SparkSession, **dims: Sequence) -> DataFrame:
    """Build the Cartesian product of the given dimensions so that reports include groups with no data."""
    combinations = [
        dict(zip(dims, values, strict=True))
        for values in itertools.product(*dims.values())
    ]
    return spark.createDataFrame(pa.Table.from_pylist(combinations))


def _predict_per_model(rated: DataFrame, essays: DataFrame, model: Model) -> DataFrame:
    return score_per_model(prepare_labelled_rows(rated, essays, model), model)


def _explode_by_class(predictions: DataFrame) -> DataFrame:
    class_name = col("class_name")
    exploded = predictions.withColumn("class_name", explode(lit(list(CLASSES))))
    return exploded.withColumns(
        {"score": get_class_score(class_name), "positive": col("label") == class_name}
    )


def _compute_bootstrap_sums(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str], n_resamples: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's weighted sums of ``columns`` for each resample; resample 0 is the unweighted data."""
    sums = np.zeros((len(columns), n_resamples + 1))
    for batch in batches:
        values = np.array([batch[name].to_numpy() for name in columns], np.float64)
        seeds = batch["seed"].to_numpy().astype(np.uint64)
        sums[:, 0] += values.sum(axis=1)
        for start in range(0, len(seeds), 256):
            chunk = slice(start, start + 256)
            uniform_draws = np.array(
                [
                    np.random.default_rng(seed).random(n_resamples)
                    for seed in seeds[chunk]
                ]
            )
            sums[:, 1:] += values[:, chunk] @ np.searchsorted(
                _POISSON_CDF, uniform_draws
            ).astype(np.float64)
    yield pa.record_batch([np.arange(n_resamples + 1), *sums], ["resample", *columns])
