"""Text classification of discourse types, used to repair missing or misspelt types.

The model is naive Bayes over the presence of hashed, lower-case tokens. Training is a count and prediction is a
sum, so both are plain aggregations, and the models for all folds are trained in a single pass.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    explode_outer,
    greatest,
    lit,
    ln,
    when,
)

from argumark.functions.arrow import apply_arrow_udf
from argumark.functions.words import split_tokens
from argumark.operators.essays import (
    join_essays_to_texts,
    build_essay_manifest,
    filter_with_text,
)
from argumark.operators.ratings import assign_holdout_folds
from argumark.schemas import DISCOURSE_TYPES
from argumark.session import materialize
from argumark.sources.outputs import Output

# Feature hashing limits each fold's model to this many rows, regardless of corpus size.
N_FEATURES = 1 << 18
N_FOLDS = 3
# Bias feature added to every text. Its weights encode the class priors.
_PRIOR_FEATURE = -1
_WEIGHT_COLUMNS = tuple(name.lower().replace(" ", "_") for name in DISCOURSE_TYPES)


def suggest_discourse_types(discourses: DataFrame, output: Output) -> DataFrame:
    """Predict each passage's type out of fold, using a model not trained on its essay, and save ``type_models``."""
    given_type = when(
        col("discourse_type").isin(*DISCOURSE_TYPES), col("discourse_type")
    )
    feature_rows = materialize(
        join_essays_to_texts(
            discourses,
            assign_holdout_folds(
                build_essay_manifest(filter_with_text(discourses)), N_FOLDS
            ),
        )
        .withColumns(
            {"given_type": given_type, "features": text_features("discourse_text")}
        )
        .select("pos", "essay_id", "given_type", "holdout_fold", "features")
    )
    return predict_types(
        feature_rows, (output / "type_models").replace(_train(feature_rows))
    )


def text_features(text: Column | str) -> Column:
    """Return the distinct hashed token features of a text, plus the prior feature."""

    def hash_tokens(texts: pa.StringArray) -> pa.Array:
        tokens = split_tokens(texts)
        encoded = tokens.values.dictionary_encode()
        hashes = np.array(
            [
                zlib.crc32(token.lower().encode())
                for token in encoded.dictionary.to_pylist()
            ],
            int,
        )
        packed_keys = np.sort(
            tokens.value_parent_indices().to_numpy() * N_FEATURES
            + hashes[encoded.indices] % N_FEATURES
        )
        row_indices, features = np.divmod(
            packed_keys[np.diff(packed_keys, prepend=-1) > 0], N_FEATURES
        )
        offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
        with_prior = np.insert(features.astype(np.int32), offsets[:-1], _PRIOR_FEATURE)
        return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), with_prior)

    return apply_arrow_udf("hash_tokens", hash_tokens, "array<int>", text)


def predict_types(feature_rows: DataFrame, models: DataFrame) -> DataFrame:
    """Replace ``features`` with a ``suggested_type`` and its ``confidence``. Input rows must be distinct.

    Each row is scored by the model for its ``holdout_fold`` in the saved ``models`` table.
    """
    passthrough_columns = [name for name in feature_rows.columns if name != "features"]
    logits = (
        feature_rows.select(
            *passthrough_columns, explode_outer("features").alias("feature")
        )
        .join(broadcast(models), ["holdout_fold", "feature"], "left")
        .groupBy(*passthrough_columns)
        .agg(*(coalesce(F.sum(name), lit(0.0)).alias(name) for name in _WEIGHT_COLUMNS))
    )
    max_logit = greatest(*_WEIGHT_COLUMNS)
    top_types = (
        when(col(column) == max_logit, label)
        for column, label in zip(_WEIGHT_COLUMNS, DISCOURSE_TYPES, strict=True)
    )
    confidence = 1 / sum(exp(col(column) - max_logit) for column in _WEIGHT_COLUMNS)
    return logits.select(
        *passthrough_columns,
        coalesce(*top_types).alias("suggested_type"),
        confidence.alias("confidence")
    )


def _train(feature_rows: DataFrame) -> DataFrame:
    """Return ``holdout_fold, feature`` and a log-likelihood per type, fitted on the other folds with add-one smoothing.

    Passages are deduplicated so that a frequently repeated one does not dominate its type's counts.
    """
    column_labels = zip(_WEIGHT_COLUMNS, DISCOURSE_TYPES, strict=True)
    other_folds = array_remove(lit(list(range(N_FOLDS))), col("holdout_fold"))
    counts = (
        feature_rows.filter(col("given_type").isNotNull())
        .select("holdout_fold", "given_type", "features")
        .distinct()
        .withColumn("feature", explode_outer("features"))
        .groupBy("holdout_fold", "feature")
        .agg(
            *(
                count_if(col("given_type") == label).alias(column)
                for column, label in column_labels
            )
        )
        .withColumn("holdout_fold", explode(other_folds))
        .groupBy("holdout_fold", "feature")
        .agg(*((F.sum(column) + 1).alias(column) for column in _WEIGHT_COLUMNS))
    )
    # Each window partition holds at most N_FEATURES token rows.
    fold_window = Window.partitionBy("holdout_fold")
    is_token = col("feature") != _PRIOR_FEATURE

    def log_likelihood(count: Column) -> Column:
        return ln(
            when(
                is_token, count / F.sum(when(is_token, count)).over(fold_window)
            ).otherwise(count)
        )

    return counts.select(
        "holdout_fold",
        "feature",
        *(log_likelihood(col(name)).alias(name) for name in _WEIGHT_COLUMNS)
    )
