"""Cluster essays into topics by k-means over their pooled embeddings.

A single k-means run often converges to a poor local optimum, and each restart costs passes over all essays. Restarts
therefore run on a small weighted sample, and only the best result is refined on the full table.
"""

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc

from argumark.functions.arrow import to_matrix, to_struct_array, vector_array
from argumark.functions.sampling import uniform
from argumark.functions.text import has_token
from argumark.models.model import Model
from argumark.operators import inference
from argumark.operators.staging import with_struct_fields
from argumark.session import materialize
from argumark.sources.outputs import Output
from argumark.training.solver import sum_batches

_SAMPLE_SIZE = 2000
_N_STARTS = 12
_N_CANDIDATES = 6
_MAX_PASSES = 100
# Refinement stops when at most this fraction of the essays would be reassigned to another cluster.
_CONVERGENCE_THRESHOLD = 0.01


def cluster_essays(
    essays: DataFrame, model: Model, output: Output, n_clusters: int = 8
) -> DataFrame:
    """Return each non-blank essay's ``cluster_no`` and ``distance`` to its centroid, and save ``centres``."""
    vector = inference.text_vector(model, "essay_text").alias("vector")
    points = materialize(
        essays.filter(has_token("essay_text")).select("essay_id", vector)
    )
    anchors, centres = _refine_centroids(
        points.select("vector"), *_weighted_sample(points), n_clusters
    )
    table = pa.table(
        {
            "cluster_no": np.arange(len(centres), dtype=np.int32),
            "centre": vector_array(centres),
        }
    )
    (output / "centres").replace(essays.sparkSession.createDataFrame(table).coalesce(1))

    @arrow_udf("cluster_no int, distance double")
    def predict_cluster(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        labels = _assign_clusters(matrix, anchors).astype(np.int32)
        return to_struct_array(
            cluster_no=labels, distance=np.linalg.norm(matrix - centres[labels], axis=1)
        )

    return with_struct_fields(points, predict_cluster("vector")).drop("vector")


def _weighted_sample(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return a priority sample of distinct vectors, with weights estimating how many essays each represents."""
    priority = (col("count") / uniform("vector")).alias("priority")
    # Single precision merges vectors that differ only in their last bits, which no centres could separate.
    counts = (
        points.groupBy(col("vector").cast("array<float>").alias("vector"))
        .count()
        .select("*", priority)
    )
    sample = counts.orderBy(desc("priority"), "vector").limit(_SAMPLE_SIZE).toArrow()
    threshold = (
        sample["priority"][-1].as_py() if sample.num_rows == _SAMPLE_SIZE else 0.0
    )
    return to_matrix(sample["vector"]).astype(np.float64), np.maximum(
        sample["count"].to_numpy(), threshold
    )


def _refine_centroids(
    points: DataFrame, sample: np.ndarray, weights: np.ndarray, n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all points. Return the centroids used for assignment (anchors) and the cluster means."""
    if not len(sample):
        return np.empty((0, 1)), np.empty((0, 1))
    rng = np.random.default_rng(0)
    candidates = [
        _fit_sample(sample, weights, min(n_clusters, len(sample)), rng)
        for _ in range(_N_STARTS)
    ]
    anchors = None
    centres = _select_best_centroids(sample, weights, candidates)
    for _ in range(_MAX_PASSES):
        totals = sum_batches(
            points,
            partial(_lloyd_step_sums, anchors, centres),
            1 + centres.size + len(centres),
        )
        n_reassigned = totals[0]
        sums = totals[1:].reshape(len(centres), -1)
        sizes = sums[:, -1]
        if n_reassigned <= _CONVERGENCE_THRESHOLD * sizes.sum():
            return anchors, centres
        anchors = centres if sizes.all() else None
        centres = _compute_centroids(sums, sample)
    raise RuntimeError(f"The clusters did not settle within {_MAX_PASSES} passes.")


def _fit_sample(
    sample: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means once on the sample, with greedy k-means++ initialization (Arthur and Vassilvitskii, 2007)."""
    centres = sample[[rng.choice(len(sample), p=weights / weights.sum())]]
    while len(centres) < n_clusters:
        costs = weights * _min_squared_distances(sample, centres)
        candidates = sample[
            rng.choice(len(sample), _N_CANDIDATES, p=costs / costs.sum())
        ]
        centres = _select_best_centroids(
            sample,
            weights,
            (np.vstack([centres, candidate]) for candidate in candidates),
        )
    for _ in range(_MAX_PASSES):
        updated = _compute_centroids(
            _cluster_sums(
                sample, weights, _assign_clusters(sample, centres), n_clusters
            ),
            sample,
        )
        if np.array_equal(updated, centres):
            break
        centres = updated
    return centres


def _select_best_centroids(
    sample: np.ndarray, weights: np.ndarray, candidates: Iterable[np.ndarray]
) -> np.ndarray:
    return min(
        candidates,
        key=lambda centres: weights @ _min_squared_distances(sample, centres),
    )


def _lloyd_step_sums(
    anchors: np.ndarray | None, centres: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Return the number of points reassigned between ``anchors`` and ``centres``, then the new per-cluster sums."""
    points = to_matrix(batch["vector"])
    labels = _assign_clusters(points, centres)
    n_reassigned = (
        len(points)
        if anchors is None
        else (labels != _assign_clusters(points, anchors)).sum()
    )
    return np.append(
        n_reassigned, _cluster_sums(points, np.ones(len(points)), labels, len(centres))
    )


def _cluster_sums(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return one row per cluster: the weighted sum of its points, followed by its total weight."""
    return ((labels == np.arange(n_clusters)[:, None]) * weights) @ np.column_stack(
        [points, np.ones(len(points))]
    )


def _compute_centroids(sums: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Compute cluster means, reseeding each empty cluster at the sample point farthest from its nearest centroid."""
    non_empty = sums[sums[:, -1] > 0]
    centres = non_empty[:, :-1] / non_empty[:, -1:]
    while len(centres) < len(sums):
        centres = np.vstack(
            [centres, sample[_min_squared_distances(sample, centres).argmax()]]
        )
    return centres


def _assign_clusters(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _min_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points - centres[_assign_clusters(points, centres)]) ** 2).sum(axis=1)
