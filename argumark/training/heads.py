"""Train classifier heads on top of frozen encoders.

Each job embeds its rows once, fits on the materialized embeddings, and saves a complete model to ``model``.
Any scoring job can load it with ``load_model(spark, (output / "model").latest())``.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, greatest, lit, posexplode

from argumark.functions.arrow import to_matrix, to_struct_array, vector_array
from argumark.functions.scores import MIN_PROBABILITY
from argumark.models.model import Head, Model, softmax
from argumark.models.store import to_storage_precision, save_model
from argumark.models.tokens import TokenBatch
from argumark.operators import inference
from argumark.operators.ratings import (
    filter_labelled,
    prepare_labelled_rows,
    with_holdout_fold,
)
from argumark.operators.staging import with_struct_fields
from argumark.schemas import CLASSES, HEAD_CLASSES, SCORES
from argumark.session import materialize
from argumark.sources.outputs import Output
from argumark.training.solver import LossDerivatives, minimize, sum_batches


def fit_heads(
    examples: DataFrame, n_heads: int, width: int, penalty: float
) -> tuple[list[Head], float]:
    """Fit multinomial logistic regression heads in shared passes. Return the heads and their summed objective.

    Each row of ``examples`` holds a ``head_no``, an input ``vector`` and ``target`` probabilities in ``HEAD_CLASSES``
    order. A head's objective is its mean cross-entropy plus ``penalty`` times the squared L2 norm of its weights.
    """
    shape = (n_heads, len(HEAD_CLASSES), width + 1)
    n_terms = shape[1] * shape[2]
    penalties = np.broadcast_to([penalty] * width + [0.0], shape).ravel()

    def evaluate(point: np.ndarray) -> LossDerivatives:
        aggregate = partial(_cross_entropy_sums, point.reshape(shape))
        sums = sum_batches(
            examples, aggregate, n_heads * (2 + n_terms + n_terms**2)
        ).reshape(n_heads, -1)
        losses, gradients, hessians = np.split(
            sums[:, 1:] / np.maximum(sums[:, :1], 1), [1, 1 + n_terms], axis=1
        )
        hessian = np.diag(2 * penalties)
        for head_no, block in enumerate(hessians):
            head_slice = slice(head_no * n_terms, (head_no + 1) * n_terms)
            hessian[head_slice, head_slice] += block.reshape(n_terms, n_terms)
        return LossDerivatives(
            losses.sum() + penalties @ point**2,
            gradients.ravel() + 2 * penalties * point,
            hessian,
        )

    point, objective = minimize(evaluate, np.zeros(n_heads * n_terms))
    return [
        Head(coefs[:, :-1], coefs[:, -1])
        for coefs in to_storage_precision(point).reshape(shape)
    ], float(objective)


def refit_head(
    rated: DataFrame,
    essays: DataFrame,
    model: Model,
    output: Output,
    penalty: float = 5e-6,
) -> DataFrame:
    """Refit the first encoder's head on the human ratings. Return its coefficients; the last term is the bias."""
    encoder = model.checkpoints[0].encoder
    examples = prepare_labelled_rows(rated, essays, model).select(
        lit(0).alias("head_no"),
        inference.pooled_vector(model).alias("vector"),
        _label_target(),
    )
    (head,), objective = fit_heads(materialize(examples), 1, encoder.width, penalty)
    save_model(model.folds(0).with_heads([head]), output / "model")
    coefficients = [
        {
            "class_name": name,
            "term_no": term_no,
            "coefficient": coefficient,
            "objective": objective,
        }
        for name, weights, bias in zip(
            head.classes, head.weights, head.bias, strict=True
        )
        for term_no, coefficient in enumerate([*weights, bias])
    ]
    schema = "class_name string, term_no int, coefficient double, objective double"
    return rated.sparkSession.createDataFrame(
        pa.Table.from_pylist(coefficients), schema
    )


def train_fold_models(
    rated: DataFrame,
    essays: DataFrame,
    model: Model,
    output: Output,
    penalty: float = 5e-5,
) -> DataFrame:
    """Train one head per encoder with cross-validation, holding out a different fold of essays for each.

    Returns every rated row with its out-of-fold scores.
    """
    encoders = [checkpoint.encoder for checkpoint in model.checkpoints]
    if len(encoders) < 2:
        raise ValueError("Cross-validation needs a model with at least two encoders.")
    columns = ("pos", "essay_id", "label", "holdout_fold")
    df = with_holdout_fold(filter_labelled(rated), essays, model, len(encoders))
    df = materialize(
        df.select(*columns, inference.fold_vectors(model).alias("vectors"))
    )
    per_head = df.select(*columns, posexplode("vectors").alias("head_no", "vector"))
    train_df = per_head.filter(col("head_no") != col("holdout_fold")).select(
        "head_no", "vector", _label_target()
    )
    heads, _ = fit_heads(train_df, len(encoders), encoders[0].width, penalty)
    trained_model = model.with_heads(heads)
    save_model(trained_model, output / "model")
    holdout_scores = inference.vector_scores(
        trained_model, get("vectors", "holdout_fold"), "holdout_fold"
    )
    return with_struct_fields(df, holdout_scores).select(*columns, *_clipped_scores())


def distill_ensemble(
    discourses: DataFrame,
    essays: DataFrame,
    model: Model,
    output: Output,
    n_folds: int = 5,
) -> DataFrame:
    """Distill the ensemble into a head on the first encoder, reducing inference cost to a single checkpoint.

    Returns the student's scores for every scorable row; ``held_out`` flags the essays excluded from training.
    """

    def embed_with_soft_targets(model: Model, inputs: TokenBatch) -> pa.Array:
        pooled = [checkpoint.encoder.pool(inputs) for checkpoint in model.checkpoints]
        scores = [
            softmax(ckpt.head.logits(vectors))
            for ckpt, vectors in zip(model.checkpoints, pooled, strict=True)
        ]
        target = np.tensordot(model.blend, scores, 1)[
            :, [CLASSES.index(name) for name in HEAD_CLASSES]
        ]
        return to_struct_array(
            vector=vector_array(pooled[0]), target=vector_array(target)
        )

    example = inference.discourse_udf(
        model, embed_with_soft_targets, "vector array<double>, target array<double>"
    )
    df = with_struct_fields(
        with_holdout_fold(discourses, essays, model, n_folds), example
    )
    held_out = (col("holdout_fold") == n_folds - 1).alias("held_out")
    df = materialize(df.select("pos", "essay_id", held_out, "vector", "target"))
    encoder = model.checkpoints[0].encoder
    train_df = df.filter(~col("held_out")).select(
        lit(0).alias("head_no"), "vector", "target"
    )
    (head,), _ = fit_heads(train_df, 1, encoder.width, penalty=1e-7)
    student = model.folds(0).with_heads([head])
    save_model(student, output / "model")
    scored = with_struct_fields(df, inference.vector_scores(student, "vector", lit(0)))
    return scored.select("pos", "essay_id", "held_out", *_clipped_scores())


def _label_target() -> Column:
    return array(
        *((col("label") == name).cast("double") for name in HEAD_CLASSES)
    ).alias("target")


def _clipped_scores() -> list[Column]:
    """Clip scores to at least ``MIN_PROBABILITY`` so that underflow cannot lead to log(0)."""
    return [greatest(name, lit(MIN_PROBABILITY)).alias(name) for name in SCORES]


def _cross_entropy_sums(coefficients: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Return each head's row count and summed loss, gradient and Hessian, concatenated into one vector."""
    features = np.column_stack([to_matrix(batch["vector"]), np.ones(batch.num_rows)])
    targets = to_matrix(batch["target"])
    head_nos = batch["head_no"].to_numpy()
    sums = []
    for head_no, coefs in enumerate(coefficients):
        x, target = features[head_nos == head_no], targets[head_nos == head_no]
        logits = x @ coefs.T
        log_scores = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        scores, classes = np.exp(log_scores), range(len(coefs))
        hessian = np.block(
            [
                [
                    (x.T * (scores[:, a] * ((a == b) - scores[:, b]))) @ x
                    for b in classes
                ]
                for a in classes
            ]
        )
        sums += [
            [len(x), -(target * log_scores).sum()],
            ((scores - target).T @ x).ravel(),
            hessian.ravel(),
        ]
    return np.concatenate(sums)
