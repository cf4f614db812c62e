"""Link 64-bit fingerprints within a Hamming radius using pivot-based similarity search.

By the triangle inequality, the distances from two fingerprints within the radius to any *pivot* (a fixed reference
fingerprint) differ by at most the radius. A pair is therefore pruned if any of its pivot distances differ by more,
and the exact Hamming distance is computed only for the remaining candidates (Mico et al., 1994, the LAESA search).

Pivot distances also provide the blocking keys. In addition to random pivots, the search uses the zero fingerprint and
32 two-bit pivots. The distance to a two-bit pivot minus the distance to zero depends only on those two bits, so each
flipped bit changes one of these 32 differences. When the differences are split into ``radius + 3`` groups,
fingerprints within the radius match in at least three groups. Each combination of three groups assigns a fingerprint
to one *cell* (hash bucket), so fingerprints within the radius always share a cell.

At a radius of 2, a cell key has about 26 bits of entropy. Beyond a few hundred million fingerprints, random collisions
make the work per fingerprint grow with the dataset: at ten billion, each shares a cell with about 150 others.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from argumark.llm.batches import Batches, map_batches
from argumark.llm.expressions import nested_literal, let
from argumark.session import materialize_parquet

_MATCHING_GROUPS = 3
_LOCAL_PIVOTS = np.array([0b11 << shift for shift in range(0, 64, 2)], np.uint64)
_RANDOM_PIVOTS = np.array(
    [xxh64_intdigest(b"pivot", seed) for seed in range(24)], np.uint64
)
MAX_RADIUS = 8
_LINK_SCHEMA = pa.schema({"fingerprint": pa.int64(), "other": pa.int64()})


def link_fingerprints(
    fingerprints: DataFrame, radius: int, chunk_size: int = 2_048
) -> DataFrame:
    """Return ``fingerprint, other`` edges with the same connected components as all pairs within ``radius`` bits.

    ``fingerprints`` must contain distinct ``fingerprint`` values. Cells larger than ``chunk_size`` are split into
    chunks by hash, and each pair of chunks is compared in its own *tile*, which bounds task memory without missing
    any links. Each tile emits a spanning forest, so it never produces more edges than it has rows.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must be from 0 to {MAX_RADIUS} bits.")
    cell_members = _assign_cells(fingerprints, radius)
    shared_cells = (
        cell_members.groupBy("cell")
        .count()
        .filter(col("count") > 1)
        .select("cell", ceil(col("count") / chunk_size).alias("parts"))
    )
    chunk = pmod(xxhash64("fingerprint"), col("parts"))
    other_chunk = col("other_part")
    tiles = (
        cell_members.join(materialize_parquet(shared_cells, "shared-cells"), "cell")
        .withColumn("other_part", explode(sequence(lit(0), col("parts") - 1)))
        .select(
            xxhash64(
                "cell", least(chunk, other_chunk), greatest(chunk, other_chunk)
            ).alias("tile"),
            "fingerprint",
        )
    )
    return map_batches(
        tiles.repartition("tile").sortWithinPartitions("tile"),
        partial(_link_tiles, radius),
        _LINK_SCHEMA,
    )


def _assign_cells(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return one ``cell, fingerprint`` row for each cell that a fingerprint belongs to."""
    fingerprint = col("fingerprint")
    n_groups = radius + _MATCHING_GROUPS
    pivots = [
        _LOCAL_PIVOTS.view(np.int64)[offset::n_groups].tolist()
        for offset in range(n_groups)
    ]
    group_combos = nested_literal(
        list(combinations(range(n_groups), _MATCHING_GROUPS)), "array<array<int>>"
    )

    def compute_deltas(group: Column) -> Column:
        return transform(
            group,
            lambda pivot: bit_count(fingerprint.bitwiseXOR(pivot))
            - bit_count(fingerprint),
        )

    def build_cell_keys(hashes: Column) -> Column:
        return transform(
            group_combos,
            lambda combo: xxhash64(combo, transform(combo, lambda i: hashes[i])),
        )

    group_hashes = transform(
        nested_literal(pivots, "array<array<bigint>>"),
        lambda group: xxhash64(compute_deltas(group)),
    )
    return fingerprints.select(
        explode(let(group_hashes, build_cell_keys)).alias("cell"), fingerprint
    )


def _link_tiles(radius: int, batches: Batches) -> Batches:
    """Find links in each batch's complete tiles, buffering the last tile as it may continue in the next batch."""

    def build_link_batch(rows: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            list(_find_spanning_links(rows[0], rows[1], radius)), schema=_LINK_SCHEMA
        )

    pending = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [pending, [batch["tile"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.hsplit(rows, [rows[0].searchsorted(rows[0, -1])])
        yield build_link_batch(complete)
    yield build_link_batch(pending)


def _find_spanning_links(
    tiles: np.ndarray, fingerprints: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a spanning forest by sorting each tile on first-pivot distance and comparing rows within ``radius``."""
    values, nodes = np.unique(fingerprints, return_inverse=True)
    bits = values.view(np.uint64)
    distances = np.bitwise_count(_RANDOM_PIVOTS[:, None] ^ bits).astype(np.int8)
    order = np.lexsort((distances[0, nodes], tiles))
    tiles = tiles[order]
    nodes = nodes[order]
    roots = np.arange(len(values))
    sort_keys = distances[0, nodes]
    rows = np.arange(len(nodes))
    lag = 0
    while len(rows):
        lag += 1
        rows = rows[rows + lag < len(nodes)]
        rows = rows[
            (tiles[rows + lag] == tiles[rows])
            & (sort_keys[rows + lag] - sort_keys[rows] <= radius)
        ]
        left, right = nodes[rows], nodes[rows + lag]
        is_candidate = (
            np.abs(distances[:, left] - distances[:, right]).max(axis=0) <= radius
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= radius
        roots = _union_components(roots, left[is_match], right[is_match])
    has_parent = roots != np.arange(len(values))
    return values[has_parent], values[roots[has_parent]]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the edges into the union-find array ``roots``, mapping each node to the smallest in its component."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
