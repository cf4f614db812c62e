"""Token-level attribution for discourse predictions.

Pooling and the classification head are linear, so a logit decomposes exactly into the bias plus one term per position.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from argumark.functions.arrow import top_k_argmin, lengths_to_offsets, to_struct_array
from argumark.functions.scores import SCORE_SCALE
from argumark.models.model import Checkpoint, Model, softmax
from argumark.models.tokens import TokenBatch
from argumark.operators import inference
from argumark.operators.scoring import scorable
from argumark.schemas import CLASSES

_EXPLANATION_TYPE = (
    "array<struct<piece_rank int, top_class string, piece string, contribution double>>"
)


def explain_scores(
    discourses: DataFrame, essays: DataFrame, model: Model, n_pieces: int = 3
) -> DataFrame:
    """Return the word pieces contributing most to each discourse's predicted-class logit in the first checkpoint."""

    def explain_batch(model: Model, inputs: TokenBatch) -> pa.Array:
        checkpoint = model.checkpoints[0]
        vocabulary = model.tokenizer.vocabulary
        # Reindex the pieces in code point order to break ties deterministically.
        pieces = sorted(vocabulary)
        indices = pc.index_in(
            inputs.ids,
            pa.array(
                np.array([vocabulary[piece] for piece in pieces], inputs.ids.dtype)
            ),
        )
        classes = np.empty(len(inputs), int)
        top_pieces = np.empty((len(inputs), n_pieces), int)
        totals = np.empty((len(inputs), n_pieces))
        for rows, chunk in inputs.chunks(checkpoint.encoder.batch_size):
            classes[rows], contributions = _compute_contributions(checkpoint, chunk)
            chunk_indices = indices[
                inputs.offsets[rows.start] : inputs.offsets[rows.stop]
            ].to_numpy()
            top_pieces[rows], totals[rows] = _top_pieces_by_total(
                TokenBatch(chunk_indices, chunk.lengths), contributions, n_pieces
            )
        valid_mask = top_pieces >= 0
        row_indices, ranks = np.nonzero(valid_mask)
        attributions = to_struct_array(
            piece_rank=(ranks + 1).astype(np.int32),
            top_class=pa.array(CLASSES).take(classes[row_indices]),
            piece=pa.array(pieces).take(top_pieces[valid_mask]),
            contribution=totals[valid_mask],
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(valid_mask.sum(axis=1)), attributions
        )

    explanation = inference.discourse_udf(model, explain_batch, _EXPLANATION_TYPE)
    return (
        scorable(discourses, essays, model)
        .withColumn("pieces", explanation)
        .select("pos", inline("pieces"))
    )


def _compute_contributions(
    checkpoint: Checkpoint, inputs: TokenBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return each input's predicted class and each position's contribution to that class's logit."""
    head = checkpoint.head
    states = checkpoint.encoder.states(inputs)
    classes = np.rint(softmax(head.logits(inputs.mean(states).T)) * SCORE_SCALE).argmax(
        axis=1
    )
    token_logits = head.weights[head.result_order] / head.temperature @ states
    return classes, token_logits[
        inputs.spread(classes), np.arange(len(inputs.ids))
    ] / inputs.spread(inputs.lengths)


def _top_pieces_by_total(
    pieces: TokenBatch, values: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's top ``k`` piece IDs by summed ``values`` (padded with -1) and the corresponding sums."""
    present = np.bincount(pieces.ids) > 0
    shape = len(pieces), present.sum()
    flat_indices = (
        pieces.spread(np.arange(shape[0]) * shape[1])
        + (np.cumsum(present) - 1)[pieces.ids]
    )
    totals = np.bincount(flat_indices, values, shape[0] * shape[1])
    sort_keys = np.full(len(totals), np.inf)
    sort_keys[flat_indices] = -np.rint(totals[flat_indices] * SCORE_SCALE)
    top_k = top_k_argmin(sort_keys.reshape(shape), k)
    return np.where(top_k >= 0, np.flatnonzero(present)[top_k], -1), np.take_along_axis(
        totals.reshape(shape), top_k, 1
    )
