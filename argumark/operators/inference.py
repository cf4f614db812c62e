"""A model as Spark columns.

Each function wraps one vectorized step in an Arrow UDF. Those that rate a discourse read the columns
``discourse_text`` and ``context``, the packed token ids of its essay, and give null where either is null.
Token states never leave the UDF: only pooled vectors and scores do.
"""

import hashlib
import weakref
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession

from argumark.functions.arrow import (
    apply_arrow_udf,
    to_matrix,
    to_equal_length_lists,
    to_struct_array,
    vector_array,
)
from argumark.models.model import Model, softmax
from argumark.models.tokens import TokenBatch
from argumark.schemas import SCORE_FIELDS, SCORES

SCORE_STRUCT = f"struct<{SCORE_FIELDS}>"

_broadcast_cache = weakref.WeakKeyDictionary()


def model_udf(
    model: Model,
    step: Callable[..., pa.Array],
    return_type: str,
    *columns: Column | str,
) -> Column:
    """Apply ``step(model, *arrays)`` to the rows in which none of ``columns`` is null."""
    shared = _broadcast_model(model)
    return apply_arrow_udf(
        step.__name__,
        lambda *arrays: step(shared.value, *arrays),
        return_type,
        *columns,
    )


def discourse_udf(
    model: Model,
    step: Callable[[Model, TokenBatch], pa.Array],
    return_type: str,
    context: Column | str = "context",
) -> Column:
    """Apply ``step(model, inputs)`` to the model inputs of ``discourse_text`` and ``context``.

    An essay's rows arrive together, so copies of a row mostly share a batch. The model sees only one of them.
    """

    def on_inputs(model: Model, texts: pa.Array, contexts: pa.Array) -> pa.Array:
        distinct, places = build_model_inputs(model, texts, contexts).distinct()
        return step(model, distinct).take(places)

    on_inputs.__name__ = step.__name__
    return model_udf(model, on_inputs, return_type, "discourse_text", context)


def build_model_inputs(model: Model, texts: pa.Array, contexts: pa.Array) -> TokenBatch:
    tokenizer = model.tokenizer
    discourses = tokenizer.encode_discourses(texts).pack(tokenizer.dtype)
    return tokenizer.frame(discourses, contexts, max_length=model.max_length)


def encoded_essay(
    model: Model, essay_text: Column | str, *, whole: bool = False
) -> Column:
    """A struct of the essay's ``context`` and its counts of ``essay_tokens`` and ``essay_unknown`` tokens.

    Unless ``whole`` is set, the context keeps only the tokens that a model input has room for. Rows that carry
    it therefore have a bounded size, however long the essay is.
    """

    def encode_essay(model: Model, texts: pa.Array) -> pa.Array:
        tokenizer = model.tokenizer
        essays = tokenizer.encode_essays(texts)
        context = essays.pack(tokenizer.dtype)
        return to_struct_array(
            context=(
                context
                if whole
                else pc.binary_slice(
                    context, 0, model.max_length * tokenizer.dtype.itemsize
                )
            ),
            essay_tokens=essays.lengths.astype(np.int64),
            essay_unknown=essays.count(tokenizer.unknown_id),
        )

    return model_udf(
        model,
        encode_essay,
        "context binary, essay_tokens bigint, essay_unknown bigint",
        essay_text,
    )


def encoded_discourse(model: Model) -> Column:
    """A struct of the unpadded input ``ids``, and the counts of tokens and unknown ones up to the separator."""

    def encode_discourse(model: Model, texts: pa.Array, contexts: pa.Array) -> pa.Array:
        tokenizer = model.tokenizer
        own = tokenizer.encode_discourses(texts)
        return to_struct_array(
            ids=tokenizer.frame(
                own.pack(tokenizer.dtype), contexts, max_length=model.max_length
            ).to_lists(),
            own_tokens=own.lengths.astype(np.int64),
            own_unknown=own.count(tokenizer.unknown_id),
        )

    fields = "ids array<bigint>, own_tokens bigint, own_unknown bigint"
    return model_udf(model, encode_discourse, fields, "discourse_text", "context")


def discourse_length(model: Model) -> Column:
    """How many tokens ``discourse_text`` has for this model."""

    def count_tokens(model: Model, texts: pa.Array) -> pa.Array:
        return pa.array(
            model.tokenizer.encode_discourses(texts).lengths - 1, pa.int64()
        )

    return model_udf(model, count_tokens, "bigint", "discourse_text")


def inner_token_count(model: Model) -> Column:
    """How many tokens ``discourse_text`` is sure to add to an essay: its first and last may merge with a neighbour."""

    def count_inner_tokens(model: Model, texts: pa.Array) -> pa.Array:
        return pa.array(
            (model.tokenizer.encode(pc.utf8_trim_whitespace(texts)).lengths - 2).clip(
                0
            ),
            pa.int64(),
        )

    return model_udf(model, count_inner_tokens, "bigint", "discourse_text")


def scores(model: Model, context: Column | str = "context") -> Column:
    """A struct of the three scores, blended over the model's checkpoints."""

    def score(model: Model, inputs: TokenBatch) -> pa.Array:
        return score_array(model.scores(inputs))

    return discourse_udf(model, score, SCORE_STRUCT, context)


def keyed_input(model: Model) -> Column:
    """A struct of the model ``input`` as packed ids, and 128 bits of their SHA-256 as its ``cache_key``."""

    def key_input(model: Model, inputs: TokenBatch) -> pa.Array:
        packed = inputs.pack(model.tokenizer.dtype)
        keys = (
            hashlib.sha256(ids).hexdigest()[:32]
            for ids in packed.to_numpy(zero_copy_only=False)
        )
        return to_struct_array(cache_key=pa.array(keys, pa.string()), input=packed)

    return discourse_udf(model, key_input, "cache_key string, input binary")


def input_scores(model: Model) -> Column:
    """``scores`` for the column ``input`` of ``keyed_input``."""

    def score_inputs(model: Model, packed: pa.Array) -> pa.Array:
        return score_array(
            model.scores(TokenBatch.unpack(packed, model.tokenizer.dtype))
        )

    return model_udf(model, score_inputs, SCORE_STRUCT, "input")


def fold_scores(model: Model) -> Column:
    """An array with each checkpoint's struct of scores. The text is tokenized once for all of them."""

    def score_folds(model: Model, inputs: TokenBatch) -> pa.Array:
        return _stack_fold_outputs(
            [checkpoint.scores(inputs) for checkpoint in model.checkpoints], score_array
        )

    return discourse_udf(model, score_folds, f"array<{SCORE_STRUCT}>")


def fold_logits(model: Model) -> Column:
    """Like ``fold_scores``, with logits in place of probabilities."""

    def logits(model: Model, inputs: TokenBatch) -> pa.Array:
        return _stack_fold_outputs(
            [checkpoint.logits(inputs) for checkpoint in model.checkpoints], score_array
        )

    return discourse_udf(model, logits, f"array<{SCORE_STRUCT}>")


def fold_vectors(model: Model) -> Column:
    """An array with each checkpoint's pooled vector."""

    def embed_folds(model: Model, inputs: TokenBatch) -> pa.Array:
        return _stack_fold_outputs(
            [checkpoint.encoder.pool(inputs) for checkpoint in model.checkpoints],
            vector_array,
        )

    return discourse_udf(model, embed_folds, "array<array<double>>")


def pooled_vector(model: Model) -> Column:
    """The pooled vector of the model's first checkpoint."""

    def embed(model: Model, inputs: TokenBatch) -> pa.Array:
        return vector_array(model.checkpoints[0].encoder.pool(inputs))

    return discourse_udf(model, embed, "array<double>")


def text_vector(model: Model, text: Column | str) -> Column:
    """The first checkpoint's pooled vector of a text on its own, without separator or context."""

    def embed_text(model: Model, texts: pa.Array) -> pa.Array:
        tokenizer = model.tokenizer
        inputs = tokenizer.frame(
            tokenizer.encode(texts).pack(tokenizer.dtype), max_length=model.max_length
        )
        return vector_array(model.checkpoints[0].encoder.pool(inputs))

    return model_udf(model, embed_text, "array<double>", text)


def vector_scores(model: Model, vector: Column | str, fold: Column | str) -> Column:
    """The scores that the head of checkpoint ``fold`` gives to a pooled ``vector`` which was computed earlier."""

    def apply_heads(model: Model, vectors: pa.Array, folds: pa.Array) -> pa.Array:
        logits = np.empty((len(vectors), len(SCORES)))
        for fold in np.unique(folds):
            rows = folds.to_numpy() == fold
            logits[rows] = model.heads[fold].logits(to_matrix(vectors)[rows])
        return score_array(softmax(logits))

    return model_udf(model, apply_heads, SCORE_STRUCT, vector, fold)


def score_array(matrix: np.ndarray) -> pa.StructArray:
    return to_struct_array(**dict(zip(SCORES, matrix.T, strict=True)))


def _stack_fold_outputs(
    matrices: Sequence[np.ndarray], convert: Callable[[np.ndarray], pa.Array]
) -> pa.ListArray:
    return to_equal_length_lists(
        convert(np.stack(matrices, axis=1).reshape(-1, matrices[0].shape[1])),
        len(matrices),
    )


def _broadcast_model(model: Model) -> Broadcast:
    """Send a model to the executors once per Spark context, however many columns use it."""
    spark = SparkSession.active()
    context, shared = _broadcast_cache.get(model, (None, None))
    if context is not spark.sparkContext:
        for checkpoint in model.checkpoints:
            checkpoint.encoder.ship(spark)
        shared = spark.sparkContext.broadcast(model)
        _broadcast_cache[model] = spark.sparkContext, shared
    return shared
