"""Model calibration against human ratings, without retraining the encoders or heads.

Both jobs run inference once, optimize over the materialized outputs, and save the calibrated model to ``model``.
"""

import itertools
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    get,
    greatest,
    lit,
    ln,
    posexplode,
    when,
)

from argumark.functions.scores import (
    MIN_PROBABILITY,
    log_loss,
    score_columns,
    get_class_score,
)
from argumark.models.model import Model
from argumark.models.store import save_model
from argumark.operators import inference
from argumark.operators.ratings import prepare_labelled_rows
from argumark.schemas import SCORES
from argumark.session import materialize
from argumark.sources.outputs import Output
from argumark.training.solver import LossDerivatives, minimize

TEMPERATURE_RANGE = (0.05, 20.0)

# Curvature floor for Newton steps. Where the loss is linear, it sends the step to the bound of the allowed range.
_MIN_CURVATURE = 1e-30


def fit_temperature(
    rated: DataFrame, essays: DataFrame, model: Model, output: Output
) -> DataFrame:
    """Fit the temperature that minimizes each checkpoint's log loss. Scaling never changes a checkpoint's top class."""
    unit_temperatures = np.ones(len(model.checkpoints))
    logit_diffs = materialize(
        _logit_differences(rated, essays, _with_temperatures(model, unit_temperatures))
    )
    temperatures = (
        1 / _fit_inverse_temperatures(logit_diffs, len(unit_temperatures))
    ).clip(*TEMPERATURE_RANGE)
    save_model(_with_temperatures(model, temperatures), output / "model")

    counts, losses, _, _ = _temperature_scaled_losses(
        logit_diffs, np.column_stack([unit_temperatures, 1 / temperatures])
    )
    n_rows = counts[:, 0].astype(np.int64)
    report = {
        "fold": np.arange(len(unit_temperatures)),
        "n_rows": n_rows,
        "temperature": temperatures,
        "loss_before": pa.array(losses[:, 0], mask=n_rows == 0),
        "loss_after": pa.array(losses[:, 1], mask=n_rows == 0),
    }
    return rated.sparkSession.createDataFrame(pa.table(report))


def fit_fold_weights(
    rated: DataFrame, essays: DataFrame, model: Model, output: Output
) -> DataFrame:
    """Fit the ensemble weights that minimize the log loss of the checkpoints' blended scores."""
    scored = prepare_labelled_rows(rated, essays, model).select(
        "label", inference.fold_scores(model).alias("folds")
    )
    folds = range(len(model.checkpoints))
    label_scores = materialize(
        scored.select(
            *(
                get_class_score(col("label"), col("folds")[fold]).alias(f"fold_{fold}")
                for fold in folds
            )
        )
    )
    equal_weights = np.full(len(folds), 1 / len(folds))
    weights = (
        minimize(partial(_blend_loss, label_scores), equal_weights, _solve_simplex_qp)[
            0
        ]
        .clip(0, 1)
        .tolist()
    )
    heads = (
        replace(head, blend_weight=weight)
        for head, weight in zip(model.heads, weights, strict=True)
    )
    save_model(model.with_heads(heads), output / "model")

    blends = {"loss_equal": equal_weights, "loss_fitted": weights}
    return (
        label_scores.agg(
            *(
                avg(log_loss(_blend(blend_weights))).alias(name)
                for name, blend_weights in blends.items()
            )
        )
        .select(posexplode(lit(weights)).alias("fold", "weight"), *blends)
        .withColumn("fold", col("fold").cast("long"))
    )


def _with_temperatures(model: Model, temperatures: np.ndarray) -> Model:
    pairs = zip(model.heads, temperatures.tolist(), strict=True)
    return model.with_heads(
        replace(head, temperature=temperature) for head, temperature in pairs
    )


def _logit_differences(rated: DataFrame, essays: DataFrame, model: Model) -> DataFrame:
    """Return each class's logit minus the true label's logit, per rated row and ``fold``."""
    rows = prepare_labelled_rows(rated, essays, model).select(
        "label", inference.fold_logits(model).alias("folds")
    )
    logits = col("logits")
    diff_columns = (
        (logits[name] - get_class_score(col("label"), logits)).alias(name)
        for name in SCORES
    )
    return rows.select("label", posexplode("folds").alias("fold", "logits")).select(
        "fold", *diff_columns
    )


def _fit_inverse_temperatures(logit_diffs: DataFrame, n_folds: int) -> np.ndarray:
    """Return each fold's optimal inverse temperature. The loss is convex in this parameterization."""
    bounds = 1 / TEMPERATURE_RANGE[1], 1 / TEMPERATURE_RANGE[0]

    def evaluate(inv_temperatures: np.ndarray) -> LossDerivatives:
        _, loss, gradient, curvature = _temperature_scaled_losses(
            logit_diffs, inv_temperatures[:, None]
        )[..., 0]
        return LossDerivatives(loss.sum(), gradient, np.diag(curvature))

    def take_projected_newton_step(
        inv_temperatures: np.ndarray, at: LossDerivatives
    ) -> np.ndarray:
        return (
            inv_temperatures
            - at.gradient / np.maximum(at.hessian.diagonal(), _MIN_CURVATURE)
        ).clip(*bounds)

    # Start from the largest point of a coarse grid with a non-positive gradient, or from 1 if the loss is flat.
    grid = np.tile(np.geomspace(*bounds, 7), (n_folds, 1))
    _, _, gradients, _ = _temperature_scaled_losses(logit_diffs, grid)
    initial_guess = np.where(gradients <= 0, grid, bounds[0]).max(axis=1)
    return minimize(
        evaluate,
        np.where(gradients.any(axis=1), initial_guess, 1.0),
        take_projected_newton_step,
    )[0]


def _temperature_scaled_losses(
    logit_diffs: DataFrame, inv_temperatures: np.ndarray
) -> np.ndarray:
    """Evaluate the loss with each fold's logits scaled by every value in that fold's row of ``inv_temperatures``.

    Return four matrices of the same shape: row count, mean loss, and the first and second derivatives of the loss
    with respect to the inverse temperature.
    """
    inv_temperature = col("factor")
    max_diff = greatest(*SCORES)
    shifted = [diff - max_diff for diff in score_columns()]
    sum_exp, moment1, moment2 = (
        sum(exp(diff * inv_temperature) * diff**power for diff in shifted)
        for power in range(3)
    )
    terms = (
        max_diff * inv_temperature + ln(sum_exp),
        max_diff + moment1 / sum_exp,
        moment2 / sum_exp - (moment1 / sum_exp) ** 2,
    )
    trials = logit_diffs.select(
        "*",
        posexplode(get(lit(inv_temperatures.tolist()), "fold")).alias(
            "trial", "factor"
        ),
    )
    stats = np.zeros((4, *inv_temperatures.shape))
    for fold, trial, *values in (
        trials.groupBy("fold", "trial").agg(count("*"), *map(avg, terms)).collect()
    ):
        stats[:, fold, trial] = values
    return stats


def _blend(weights: Sequence[float]) -> Column:
    return sum(
        col(f"fold_{fold}") * float(weight) for fold, weight in enumerate(weights)
    )


def _blend_loss(label_scores: DataFrame, weights: np.ndarray) -> LossDerivatives:
    blended = col("mixed")
    ratios = [
        when(blended >= MIN_PROBABILITY, col(name) / blended).otherwise(0)
        for name in label_scores.columns
    ]
    terms = [
        log_loss(blended),
        *ratios,
        *(a * b for a, b in itertools.product(ratios, ratios)),
    ]
    means = (
        label_scores.withColumn("mixed", _blend(weights)).agg(*map(avg, terms)).first()
    )
    (loss,), negative_gradient, flat_hessian = np.split(
        np.array([mean or 0.0 for mean in means]), [1, 1 + len(weights)]
    )
    return LossDerivatives(
        loss, -negative_gradient, flat_hessian.reshape(len(weights), -1)
    )


def _solve_simplex_qp(weights: np.ndarray, at: LossDerivatives) -> np.ndarray:
    """Minimize the quadratic approximation of the loss over non-negative weights that sum to 1.

    Pairwise coordinate descent moves weight from the active checkpoint with the largest gradient to the checkpoint
    with the smallest, until those gradients are equal.
    """
    solution = weights.copy()
    for _ in range(10_000):
        gradient = at.gradient + at.hessian @ (solution - weights)
        from_idx = np.where(solution > 0, gradient, -np.inf).argmax()
        to_idx = gradient.argmin()
        if gradient[from_idx] - gradient[to_idx] < 1e-14:
            break
        curvature = (
            at.hessian[from_idx, from_idx]
            + at.hessian[to_idx, to_idx]
            - 2 * at.hessian[from_idx, to_idx]
        )
        step = min(
            solution[from_idx],
            (gradient[from_idx] - gradient[to_idx]) / max(curvature, _MIN_CURVATURE),
        )
        solution[[from_idx, to_idx]] += -step, step
    return solution
