"""Approximate nearest neighbour search between two large tables, without a cross join.

The examples of each discourse type are partitioned by hierarchical k-means until each *cell* fits in one task.
Centroids are stored in DataFrames, so there is no limit on their number. Each query runs a beam search down the tree,
keeping the ``beam`` cells with the nearest centroids at each level. The beam width is calibrated by running an exact
search for a sample of the queries and choosing the smallest width that reaches the target recall.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    forall,
    greatest,
    lit,
    row_number,
    transform,
    xxhash64,
)

from argumark.functions.arrow import (
    to_matrix,
    top_k_argmin,
    downcast_large_types,
    vector_array,
)
from argumark.functions.scores import quantize_score
from argumark.operators.ordering import top_per_group
from argumark.operators.skew import TASK_COLUMN, salt_hot_keys
from argumark.schemas import DISCOURSE_TYPES
from argumark.session import materialize
from argumark.shipping import ship_package

# Maximum number of children and k-means sample size when splitting an oversized cell.
_BRANCHING_FACTOR = 64
_SAMPLE_PER_CELL = 1_000
_KMEANS_ITERATIONS = 10
# Number of queries sampled for the exact search that calibrates the beam width.
_TRIAL_QUERIES = 200
# Maximum number of distances a task holds in memory at once.
_DISTANCE_BATCH_SIZE = 1 << 17
# Vectors equal to this many decimal places are treated as duplicates, which no split can separate.
_DECIMALS = 9

# A row assigned to a ``cell``; ``needs`` is the minimum beam width required to reach that cell.
_CELL_ASSIGNMENT_SCHEMA = "pos bigint, essay_id string, discourse_type string, vector array<double>, needs int, cell string"
_PASSTHROUGH_COLUMNS = ("pos", "essay_id", "discourse_type", "vector", "needs")


def find_nearest_examples(
    queries: DataFrame,
    examples: DataFrame,
    count: int,
    cell_rows: int = 2_048,
    recall: float = 0.97,
) -> DataFrame:
    """Find ``count`` approximate nearest examples for each query by Euclidean distance.

    Both inputs have ``pos, essay_id, discourse_type, vector``; the result has ``pos, example_rank, example_pos,
    distance``. An example must share the query's discourse type, which must be a known type, and come from a
    different essay. ``recall`` is the target fraction of results that are true nearest neighbours; the search is
    exact if no type has more than ``cell_rows`` examples. A query gets fewer than ``count`` results only if there
    are not enough eligible examples.
    """
    ship_package(queries.sparkSession)
    placed, levels = build_cells(
        _drop_excess_duplicates(_assign_root_cells(examples), count),
        max(cell_rows, 2 * count),
    )
    queries = materialize(_assign_root_cells(queries))
    beam = measure_beam(queries, placed, levels, count, recall) if levels else 1
    # The probed cells may contain only the query's own essay, so add a few same-type fallback examples to every cell.
    fallback = (
        _limit_examples_per_group(placed, ["discourse_type"], count).toArrow()
        if levels
        else None
    )
    return _search_cells(
        _find_probe_cells(queries, levels, beam), placed, count, fallback
    ).drop("needs")


def build_cells(placed: DataFrame, cell_rows: int) -> tuple[DataFrame, list[DataFrame]]:
    """Split cells until each has at most ``cell_rows`` examples.

    Return the examples with their assigned cells, and one ``cell, child, centre`` DataFrame per tree level.
    """
    placed, levels = materialize(placed), []
    while not (
        oversized := placed.groupBy("cell").count().filter(col("count") > cell_rows)
    ).isEmpty():
        hashed = placed.select("cell", "vector", xxhash64("pos").alias("draw"))
        sample = top_per_group(
            hashed, ["cell"], ["draw"], _SAMPLE_PER_CELL, "draw_no"
        ).join(oversized, "cell")
        centroids = sample.groupBy("cell").applyInArrow(
            lambda rows: _split(rows, cell_rows),
            "cell string, child string, centre array<double>",
        )
        levels.append(materialize(centroids))
        placed = materialize(_assign_child_cells(placed, levels[-1], 1).drop("gap"))
    return placed, levels


def measure_beam(
    queries: DataFrame,
    placed: DataFrame,
    levels: Sequence[DataFrame],
    count: int,
    recall: float,
) -> int:
    """Return the smallest beam width that reaches the target ``recall`` on a sample of ``queries``."""
    sample = materialize(queries.orderBy(xxhash64("pos")).limit(_TRIAL_QUERIES))
    widths = sorted(
        row.needs
        for row in _search_cells(
            _find_probe_cells(sample, levels, None), placed, count
        ).collect()
    )
    return widths[math.ceil(recall * len(widths)) - 1] if widths else 1


def _assign_root_cells(rows: DataFrame) -> DataFrame:
    """Keep rows with a known discourse type and a finite vector, and assign each to its type's root cell."""
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = rows.filter(
        col("discourse_type").isin(*DISCOURSE_TYPES) & is_finite
    ).withColumn("needs", lit(1))
    return valid_df.select(*_PASSTHROUGH_COLUMNS, col("discourse_type").alias("cell"))


def _limit_examples_per_group(
    examples: DataFrame, group_cols: Sequence[str], count: int
) -> DataFrame:
    """Cap each group's size, leaving ``count`` examples (or all available) after any one essay is excluded."""
    per_essay = top_per_group(
        examples, [*group_cols, "essay_id"], ["pos"], count, "copy_no"
    )
    return top_per_group(per_essay, group_cols, ["pos"], 2 * count, "copy_no").drop(
        "copy_no"
    )


def _drop_excess_duplicates(examples: DataFrame, count: int) -> DataFrame:
    rounded = examples.withColumn(
        "rounded", transform("vector", lambda value: floor(value * 10**_DECIMALS + 0.5))
    )
    return _limit_examples_per_group(
        rounded, ["discourse_type", "rounded"], count
    ).drop("rounded")


def _round_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    return np.floor(to_matrix(vectors) * 10**_DECIMALS + 0.5) / 10**_DECIMALS


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances, using the first centroid as the origin to keep precision in tight cells."""
    points = points - centroids[0]
    centroids = centroids - centroids[0]
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _split(sample: pa.Table, cell_rows: int) -> pa.Table:
    """Compute an oversized cell's child centroids with k-means, targeting about ``cell_rows / 2`` rows per child."""
    points = _round_vectors(sample.sort_by("draw_no")["vector"])
    unique_points = points[np.sort(np.unique(points, axis=0, return_index=True)[1])]
    centroids = unique_points[
        : min(math.ceil(2 * sample["count"][0].as_py() / cell_rows), _BRANCHING_FACTOR)
    ]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    cell = sample["cell"][0].as_py()
    children = [f"{cell}.{index}" for index in range(len(centroids))]
    return pa.table(
        {
            "cell": [cell] * len(centroids),
            "child": children,
            "centre": vector_array(centroids),
        }
    )


def _apply_per_cell(
    rows: DataFrame, cell_data: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Cogroup ``rows`` and ``cell_data`` by cell and apply ``func``, salting hot cells to spread them across tasks."""
    left, right = (
        df.groupBy("cell", TASK_COLUMN)
        for df in salt_hot_keys(rows, cell_data, ["cell"], "pos", 4_096)
    )
    return left.cogroup(right).applyInArrow(func, schema)


def _assign_child_cells(
    rows: DataFrame, level: DataFrame, beam: int | None
) -> DataFrame:
    """Assign rows to their cell's ``beam`` nearest children, if any; ``gap`` is the squared centroid distance."""

    def route_to_children(batch: pa.Table, children: pa.Table) -> pa.Table:
        cells, dists = batch["cell"], batch["gap"]
        if batch.num_rows and children.num_rows:
            children = children.sort_by("child")
            all_dists = _squared_distances(
                _round_vectors(batch["vector"]), to_matrix(children["centre"])
            )
            nearest = np.argsort(all_dists, axis=1, kind="stable")[:, :beam]
            batch = batch.take(np.arange(batch.num_rows).repeat(nearest.shape[1]))
            cells = children["child"].take(nearest.ravel())
            dists = np.take_along_axis(all_dists, nearest, 1).ravel()
        passthrough = {
            name: downcast_large_types(batch[name].combine_chunks())
            for name in _PASSTHROUGH_COLUMNS
        }
        return pa.table(
            {
                **passthrough,
                "cell": downcast_large_types(cells.combine_chunks()),
                "gap": dists,
            }
        )

    rows = rows if "gap" in rows.columns else rows.withColumn("gap", lit(0.0))
    return _apply_per_cell(
        rows, level, route_to_children, f"{_CELL_ASSIGNMENT_SCHEMA}, gap double"
    )


def _find_probe_cells(
    queries: DataFrame, levels: Sequence[DataFrame], beam: int | None
) -> DataFrame:
    """Return one row per query and cell in its beam. If ``beam`` is None, probe every cell of the query's type."""
    for level in levels:
        rank = row_number().over(Window.partitionBy("pos").orderBy("gap", "cell"))
        ranked = _assign_child_cells(queries, level, beam).withColumn("rank", rank)
        ranked = ranked if beam is None else ranked.filter(col("rank") <= beam)
        queries = materialize(
            ranked.withColumn("needs", greatest("needs", "rank")).drop("rank")
        )
    return queries


def _search_cells(
    probes: DataFrame, placed: DataFrame, count: int, fallback: pa.Table | None = None
) -> DataFrame:
    """Return each query's ``count`` nearest examples from its probed cells and any ``fallback`` examples."""

    def search_cell(batch: pa.Table, examples: pa.Table) -> pa.Table:
        if fallback is not None and batch.num_rows:
            is_missing = ~pc.field("pos").isin(examples["pos"]) & (
                pc.field("discourse_type") == batch["discourse_type"][0]
            )
            examples = pa.concat_tables(
                [examples, fallback.filter(is_missing)], promote_options="permissive"
            )
        return _compute_nearest_neighbours(batch, examples.sort_by("pos"), count)

    matches = _apply_per_cell(
        probes,
        placed,
        search_cell,
        "pos bigint, needs int, example_pos bigint, distance double",
    )
    if fallback is not None:
        matches = matches.repartition("pos").dropDuplicates(["pos", "example_pos"])
    nearest = top_per_group(
        matches,
        ["pos"],
        [quantize_score("distance"), "example_pos"],
        count,
        "example_rank",
    )
    return nearest.select("pos", "example_rank", "example_pos", "distance", "needs")


def _compute_nearest_neighbours(
    queries: pa.Table, examples: pa.Table, count: int
) -> pa.Table:
    """Find each query's ``count`` nearest ``examples`` by brute force, excluding those from the same essay."""
    nearest = np.full((queries.num_rows, count), -1)
    distances = np.zeros(nearest.shape)
    if queries.num_rows and examples.num_rows:
        points = to_matrix(queries["vector"])
        targets = to_matrix(examples["vector"])
        essays = examples["essay_id"].unique()
        query_essays, example_essays = (
            pc.index_in(t["essay_id"], essays).fill_null(-1).to_numpy()
            for t in (queries, examples)
        )
        squared_norms = (targets**2).sum(axis=1)
        batch_size = max(_DISTANCE_BATCH_SIZE // len(targets), 1)
        for start in range(0, len(points), batch_size):
            batch = slice(start, start + batch_size)
            # Squared distances without the query's squared norm, which does not affect the ranking.
            costs = -2 * points[batch] @ targets.T
            costs += squared_norms
            costs[query_essays[batch, None] == example_essays] = np.inf
            nearest[batch] = top_k_argmin(costs, count)
            distances[batch] = np.linalg.norm(
                points[batch, None, :] - targets[nearest[batch]], axis=2
            )
    found = nearest >= 0
    query_cols = {
        name: queries[name].take(found.nonzero()[0]) for name in ("pos", "needs")
    }
    return pa.table(
        {
            **query_cols,
            "example_pos": examples["pos"].to_numpy()[nearest[found]],
            "distance": distances[found],
        }
    )
