"""Nearest-neighbour search for Effective examples to show to the writers of Ineffective discourses."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from argumark.functions.arrow import to_struct_array, vector_array
from argumark.functions.scores import top_class
from argumark.models.model import Model, softmax
from argumark.models.tokens import TokenBatch
from argumark.operators import inference
from argumark.operators.neighbours import find_nearest_examples
from argumark.operators.ratings import prepare_labelled_rows
from argumark.operators.scoring import scorable
from argumark.operators.staging import with_struct_fields
from argumark.schemas import DISCOURSE_TYPES, LABEL


def nearest_effective_examples(
    discourses: DataFrame,
    rated: DataFrame,
    essays: DataFrame,
    model: Model,
    n_examples: int = 3,
) -> DataFrame:
    """Find the nearest examples labelled Effective for each discourse the first checkpoint predicts as Ineffective.

    Examples have the same discourse type, come from other essays, and are ranked by distance between pooled embeddings.
    """

    def embed_and_score(model: Model, inputs: TokenBatch) -> pa.Array:
        checkpoint = model.checkpoints[0]
        pooled = checkpoint.encoder.pool(inputs)
        scores = softmax(checkpoint.head.logits(pooled))
        return to_struct_array(
            vector=vector_array(pooled), scores=inference.score_array(scores)
        )

    has_valid_type = col("discourse_type").isin(*DISCOURSE_TYPES)
    outputs = inference.discourse_udf(
        model, embed_and_score, f"vector array<double>, scores {inference.SCORE_STRUCT}"
    )
    scored = with_struct_fields(
        scorable(discourses.filter(has_valid_type), essays, model), outputs
    )
    effective = prepare_labelled_rows(
        rated.filter(has_valid_type & (col(LABEL) == "Effective")), essays, model
    )
    return find_nearest_examples(
        scored.filter(top_class(col("scores")) == "Ineffective"),
        effective.withColumn("vector", inference.pooled_vector(model)),
        n_examples,
    )
