"""Helpers for applying Python functions to Arrow batches, in slices of similar size regardless of text length."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type, to_arrow_type

from argumark.functions.arrow import downcast_large_types, lengths_to_offsets
from argumark.shipping import ship_package

# Target slice size in bytes or list elements. Each slice contains at least one row.
_SLICE_SIZE = 1 << 21
# Maximum number of rows materialized as Python objects at a time.
_ROWS_PER_BATCH = 1_024

Batches = Iterator[pa.RecordBatch]


def map_slices(
    name: str,
    step: Callable[[pa.Array], pa.Array],
    result: pa.DataType,
    values: Column | str,
) -> Column:
    """Apply ``step`` to slices of ``values``, a binary or list column without nulls.

    ``name`` is the UDF name shown in query plans.
    """
    ship_package(SparkSession.active())

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            yield from map(step, _iter_slices(downcast_large_types(array)))

    apply.__name__ = name
    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for each filter.
    return arrow_udf(apply, from_arrow_type(result)).asNondeterministic()(values)


def per_text(
    name: str, step: Callable[[bytes], object], result: pa.DataType, text: Column
) -> Column:
    """Apply ``step`` to the UTF-8 bytes of each value in ``text``, which must not contain nulls."""

    def apply(texts: pa.BinaryArray) -> pa.Array:
        return pa.array([step(data) for data in fast_to_pylist(texts)], result)

    return map_slices(name, apply, result, text.cast("binary"))


def map_batches(
    rows: DataFrame, step: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``step`` to the Arrow record batches of each partition."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(step, from_arrow_schema(schema))


def get_arrow_type(rows: DataFrame, name: str) -> pa.DataType:
    return to_arrow_type(rows.select(name).schema[0].dataType)


def fast_to_pylist(array: pa.Array) -> list:
    """Convert to a Python list, about 20x faster than ``array.to_pylist()`` for text, integers and lists of either."""
    dtype = array.type
    if (
        pa.types.is_binary(dtype)
        or pa.types.is_string(dtype)
        or (pa.types.is_integer(dtype) and not array.null_count)
    ):
        return array.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_list(dtype) and not array.null_count:
        items = fast_to_pylist(array.flatten())
        offsets = lengths_to_offsets(array.value_lengths().to_numpy())
        return [items[start:end] for start, end in pairwise(offsets.tolist())]
    return array.to_pylist()


def rows_of(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """Yield each row as a tuple of values from the named columns."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from zip(
                *(
                    fast_to_pylist(batch[name].slice(start, _ROWS_PER_BATCH))
                    for name in names
                ),
                strict=True,
            )


def to_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            [list(column) for column in zip(*batch_rows, strict=True)], schema=schema
        )


def _iter_slices(array: pa.Array) -> Iterator[pa.Array]:
    sizes = (
        pc.list_value_length(array)
        if pa.types.is_list(array.type)
        else pc.binary_length(array)
    )
    split_indices = (
        np.flatnonzero(
            np.diff(np.cumsum(sizes.to_numpy(), dtype=np.int64) // _SLICE_SIZE)
        )
        + 1
    )
    return (
        array[start:end] for start, end in pairwise([0, *split_indices, len(array)])
    )
