"""Distributed loss minimization: Spark aggregates the rows, and only the sums are collected to the driver."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from argumark.shipping import ship_package

_MAX_PASSES = 200
# The solver has converged when a step's predicted loss decrease falls below this tolerance.
_MIN_IMPROVEMENT = 1e-11


class LossDerivatives(NamedTuple):
    """A loss with its first and second derivatives."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


def sum_partitions(
    df: DataFrame,
    aggregate: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Reduce each partition to a vector of length ``size`` with ``aggregate``, and return the sum of the vectors."""
    ship_package(df.sparkSession)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = np.zeros(size) + aggregate(batches)
        yield pa.record_batch(
            {"place": np.flatnonzero(values), "value": values[values != 0]}
        )

    sums = (
        df.mapInArrow(aggregate_partition, "place bigint, value double")
        .groupBy("place")
        .agg(F.sum("value"))
        .toArrow()
    )
    total = np.zeros(size)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def sum_batches(
    df: DataFrame, aggregate: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``aggregate`` to each record batch and sum the results with ``sum_partitions``."""
    return sum_partitions(df, lambda batches: sum(map(aggregate, batches)), size)


def newton_target(point: np.ndarray, at_point: LossDerivatives) -> np.ndarray:
    """Return the minimizer of the loss's quadratic approximation, leaving zero-curvature directions unchanged."""
    return point - np.linalg.lstsq(at_point.hessian, at_point.gradient, rcond=1e-13)[0]


def minimize(
    evaluate: Callable[[np.ndarray], LossDerivatives],
    initial_point: np.ndarray,
    target_fn: Callable[[np.ndarray, LossDerivatives], np.ndarray] = newton_target,
) -> tuple[np.ndarray, float]:
    """Minimize a convex loss by Newton's method with backtracking line search. Return the minimizer and its loss.

    Each call to ``evaluate`` is a pass over the data, and about ten are enough. To constrain the search to a convex
    region, pass a ``target_fn`` that only returns points inside it.
    """
    point = initial_point
    current = evaluate(initial_point)
    step = target_fn(point, current) - point
    for _ in range(_MAX_PASSES):
        predicted_decrease = -current.gradient @ step
        if predicted_decrease < _MIN_IMPROVEMENT:
            return point, current.loss
        trial = evaluate(point + step)
        if trial.loss <= current.loss - 1e-4 * predicted_decrease:
            point, current = point + step, trial
            step = target_fn(point, current) - point
        else:
            step = step / 2
    raise RuntimeError(f"The fit did not settle within {_MAX_PASSES} passes.")
