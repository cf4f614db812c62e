"""The intermediate stages of a model as tables: token ids, pooled vectors and logits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, coalesce, col, concat, lit, size, when

from argumark.functions import vectors
from argumark.functions.pooling import masked_mean
from argumark.functions.scores import top_class
from argumark.models.model import Head, Model
from argumark.operators import inference
from argumark.operators.scoring import scorable
from argumark.operators.staging import with_columns_computed_once, with_struct_fields


def tokenize(discourses: DataFrame, essays: DataFrame, model: Model) -> DataFrame:
    """``pos`` and the input ``ids`` of each scorable discourse, with ``n_tokens`` and ``n_unknown`` before cutting."""
    return with_struct_fields(
        scorable(discourses, essays, model), inference.encoded_discourse(model)
    ).select(
        "pos",
        "ids",
        (col("own_tokens") + col("essay_tokens")).alias("n_tokens"),
        (col("own_unknown") + col("essay_unknown")).alias("n_unknown"),
    )


def with_padding(tokenized: DataFrame, model: Model) -> DataFrame:
    """Fill ``ids`` up to the model's length, and add the ``attention_mask`` that is 0 on the filling."""

    def repeated(value: int, count: Column) -> Column:
        return array_repeat(lit(value).cast("long"), count)

    used = size("ids")
    free = model.max_length - used
    return tokenized.withColumns(
        {
            "ids": concat("ids", repeated(model.tokenizer.pad_id, free)),
            "attention_mask": concat(repeated(1, used), repeated(0, free)),
        }
    )


def embed_discourses(
    discourses: DataFrame, essays: DataFrame, model: Model
) -> DataFrame:
    """The scorable discourses with ``vector``, the first checkpoint's pooled vector."""
    rows = scorable(discourses, essays, model)
    return rows.select(
        *discourses.columns, inference.pooled_vector(model).alias("vector")
    )


def pool_states(outputs: DataFrame, width: int) -> DataFrame:
    """Add ``vector`` and ``n_tokens`` to rows of ``hidden_states`` and ``attention_mask``.

    A row that cannot be pooled gets nulls, and ``problem`` says why.
    """
    pooled = with_struct_fields(
        outputs, masked_mean("hidden_states", "attention_mask", width)
    )
    return pooled.withColumn(
        "problem", when(col("vector").isNull(), coalesce("problem", lit("null_list")))
    )


def with_logits(rows: DataFrame, head: Head) -> DataFrame:
    """Add the ``logits`` of ``vector``, in the head's own class order."""
    logits = vectors.linear(
        col("vector"), head.weights / head.temperature, head.bias / head.temperature
    )
    return with_columns_computed_once(
        rows, logits=when(col("vector").isNotNull(), logits)
    )


def classify_vectors(rows: DataFrame, head: Head) -> DataFrame:
    """Add the ``logits``, ``probabilities``, named scores and ``top_class`` of ``vector``."""
    rows = with_columns_computed_once(
        with_logits(rows, head), probabilities=vectors.softmax(col("logits"))
    )
    named = rows.select("*", *vectors.named_scores(col("probabilities"), head.classes))
    return named.withColumn("top_class", top_class())
