"""A wrapper for vectorized Arrow UDFs, plus shared array utilities."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from argumark.shipping import ship_package

# Process Arrow batches in slices of this many rows to keep temporary arrays small.
_SLICE_ROWS = 1024


def apply_arrow_udf(
    name: str, func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func(*arrays)`` as an Arrow UDF, returning null for rows where any of ``columns`` is null.

    ``name`` is the UDF name shown in query plans.
    """
    ship_package(SparkSession.active())

    def apply(*arrays: pa.Array) -> pa.Array:
        not_null = np.logical_and.reduce(
            [np.asarray(array.is_valid()) for array in arrays]
        )
        arrays = [
            downcast_large_types(array if not_null.all() else array.filter(not_null))
            for array in arrays
        ]
        starts = range(0, max(not_null.sum(), 1), _SLICE_ROWS)
        result = pa.concat_arrays(
            [
                func(*(array.slice(start, _SLICE_ROWS) for array in arrays))
                for start in starts
            ]
        )
        return (
            result
            if not_null.all()
            else result.take(pa.array(np.cumsum(not_null) - 1, mask=~not_null))
        )

    apply.__name__ = name
    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for each filter.
    return arrow_udf(apply, return_type).asNondeterministic()(*columns)


def downcast_large_types(array: pa.Array) -> pa.Array:
    """Cast large string and binary arrays to 32-bit offsets, for sessions that enable large Arrow types."""
    target_type = {pa.large_string(): pa.string(), pa.large_binary(): pa.binary()}.get(
        array.type
    )
    return array if target_type is None else array.cast(target_type)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert contiguous segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_equal_length_lists(values: pa.Array, size: int) -> pa.ListArray:
    """Split ``values`` into lists of length ``size``."""
    return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, size), values)


def vector_array(matrix: np.ndarray) -> pa.ListArray:
    return to_equal_length_lists(pa.array(matrix.ravel()), matrix.shape[1])


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length vectors to a matrix with one row per vector."""
    values = np.asarray(pc.list_flatten(vectors))
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def top_k_argmin(costs: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the ``k`` smallest finite costs in each row, padded with -1.

    Ties go to the lower index. Modifies ``costs`` in place. Much faster than sorting for small ``k``.
    """
    row_indices = np.arange(len(costs))
    column_indices = []
    for _ in range(k):
        min_indices = costs.argmin(axis=1)
        column_indices.append(
            np.where(costs[row_indices, min_indices] < np.inf, min_indices, -1)
        )
        costs[row_indices, min_indices] = np.inf
    return np.stack(column_indices, axis=1)
