"""Jobs that store one embedding per text, so downstream jobs do not need to rerun the encoder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from argumark.models.model import Model
from argumark.operators.encoding import embed_discourses, pool_states
from argumark.session import materialize
from argumark.sources.outputs import Output


def store_embeddings(
    discourses: DataFrame, essays: DataFrame, model: Model, output: Output
) -> DataFrame:
    """Embed each scorable discourse with its essay as context, and write its ``vector`` to ``embeddings``."""
    embeddings = embed_discourses(discourses, essays, model).select(
        "pos", "essay_id", "discourse_id", "vector"
    )
    return (output / "embeddings").replace(embeddings)


def pool_encoder_outputs(
    encoder_outputs: DataFrame, hidden_size: int, output: Output
) -> DataFrame:
    """Pool external encoder states into ``output_id, vector, n_tokens``, writing invalid rows to ``quarantine``."""
    is_invalid = col("problem").isNotNull()
    diagnostic_columns = {
        name: when(is_invalid, col(name))
        for name in ("hidden_states", "attention_mask")
    }
    pooled = materialize(
        pool_states(encoder_outputs, hidden_size).withColumns(diagnostic_columns)
    )
    (output / "quarantine").replace(
        pooled.filter(is_invalid).drop("vector", "n_tokens")
    )
    return pooled.filter(~is_invalid).select("output_id", "vector", "n_tokens")
