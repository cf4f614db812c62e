"""Pooling of token hidden states written to a table by an external encoder.

A row can hold hundreds of thousands of values, which Spark's array functions would process one at a time.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from argumark.functions.arrow import (
    apply_arrow_udf,
    lengths_to_offsets,
    sum_segments,
    to_struct_array,
    vector_array,
)

# Lower bound on the masked mean's denominator, so that an all-zero mask produces a zero vector.
_MIN_TOKEN_COUNT = 1e-9


def masked_mean(states: Column | str, mask: Column | str, hidden_size: int) -> Column:
    """Mean-pool the states where ``mask`` is 1 into a struct of ``vector`` and the token count ``n_tokens``.

    For invalid rows, both fields are null and ``problem`` holds the validation error.
    """

    def pool(states: pa.ListArray, masks: pa.ListArray) -> pa.Array:
        errors = _find_validation_errors(states, masks, hidden_size)
        is_valid = errors == ""
        vectors, counts = _mean_pool(
            states.filter(is_valid), masks.filter(is_valid), hidden_size
        )
        indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        return to_struct_array(
            vector=vector_array(vectors).take(indices),
            n_tokens=pa.array(counts).take(indices),
            problem=pa.array(errors, pa.string(), mask=is_valid),
        )

    return apply_arrow_udf(
        "masked_mean",
        pool,
        "vector array<double>, n_tokens bigint, problem string",
        states,
        mask,
    )


def _find_validation_errors(
    states: pa.ListArray, masks: pa.ListArray, hidden_size: int
) -> np.ndarray:
    """Return each row's first validation error, or an empty string. Null list elements become NaN in NumPy."""
    n_states = states.value_lengths().to_numpy()
    mask_lengths = masks.value_lengths().to_numpy()
    dims = states.flatten().value_lengths().fill_null(0).to_numpy()
    values = np.asarray(states.flatten().flatten())
    mask_values = np.asarray(masks.flatten())
    error_conditions = {
        "unequal_lengths": n_states != mask_lengths,
        "wrong_width": sum_segments(dims != hidden_size, lengths_to_offsets(n_states))
        > 0,
        "not_finite": sum_segments(
            ~np.isfinite(values), lengths_to_offsets(dims)[lengths_to_offsets(n_states)]
        )
        > 0,
        "bad_mask": sum_segments(
            (mask_values != 0) & (mask_values != 1), lengths_to_offsets(mask_lengths)
        )
        > 0,
    }
    return np.select(list(error_conditions.values()), list(error_conditions), "")


def _mean_pool(
    states: pa.ListArray, masks: pa.ListArray, hidden_size: int
) -> tuple[np.ndarray, np.ndarray]:
    is_token = masks.flatten().to_numpy() == 1
    token_states = (
        states.flatten().flatten().to_numpy().reshape(-1, hidden_size)[is_token]
    )
    counts = sum_segments(
        is_token, lengths_to_offsets(masks.value_lengths().to_numpy())
    )
    sums = np.zeros((len(counts), hidden_size))
    sums[counts > 0] = np.add.reduceat(
        token_states, lengths_to_offsets(counts)[:-1][counts > 0], dtype=np.float64
    )
    return sums / np.maximum(counts, _MIN_TOKEN_COUNT)[:, None], counts
