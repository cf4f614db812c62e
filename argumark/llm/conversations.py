"""A prefix trie over conversation turns, used to measure the savings from caching or packing shared prefixes.

Each conversation is encoded as a *path* of turn digests, and the paths are inserted into z-fast tries in two batches:

1. A small random sample of the distinct paths forms the *trunk*, which is bounded in size and broadcast.
2. Each path finds its exit from the trunk by fat binary search and is routed to the *branch* that starts there. A
   prefix shared by many distinct paths is in the trunk with high probability, so branches stay small regardless of
   data skew. Each branch gets its own trie.
3. The edges of each branch are expanded into one node per turn, with its subtree aggregates. Spark rolls up the
   branch aggregates by trunk node, and the trunk's edges are then expanded in the same way.

The sample only affects how the work is partitioned, never the result.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    length,
    posexplode,
    shiftright,
    shiftrightunsigned,
    sort_array,
    transform,
    unhex,
    xxhash64,
)

from argumark.llm.batches import Batches, map_batches, rows_of, to_batches
from argumark.llm.turns import short_digest, turn_digest
from argumark.llm.zfast import (
    SYMBOL_BYTES,
    ZFastTrie,
    path_depth,
    path_prefix,
    symbol_at,
)
from argumark.operators.ordering import BLOCK_BITS
from argumark.session import materialize_parquet

# The trunk is broadcast, at 20 bytes per turn.
MAX_TRUNK_TURNS = 1_000_000

_AGGREGATE_COLUMNS = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
_ROUTED_SCHEMA = pa.schema(
    {
        "branch": pa.binary(),
        "exit_depth": pa.int32(),
        "path": pa.binary(),
        "sizes": pa.list_(pa.int32()),
        "conv_id": pa.int64(),
        "n_convs": pa.int64(),
    }
)
_NODE_SCHEMA = pa.schema(
    {"node_id": pa.binary(), "parent_id": pa.binary()}
    | dict.fromkeys(("depth", "parent_conv_id", *_AGGREGATE_COLUMNS), pa.int64())
)


class PrefixTrie(NamedTuple):
    """``nodes`` has one row per distinct turn prefix; ``ends`` maps each ``conv_id`` to its terminal ``node_id``.

    A node has a ``node_id``, a ``parent_id`` and a ``depth`` (0 at the root). ``n_convs`` counts the conversations
    with that prefix, ``conv_id`` is their minimum id, and ``parent_conv_id`` is the parent's ``conv_id``.
    ``n_children`` counts direct children. Over the subtree, including the node itself, ``n_leaves`` counts the leaves
    and ``saved_tokens`` sums the length in code points of each node's last text, multiplied by its ``n_convs - 1``.
    """

    nodes: DataFrame
    ends: DataFrame


@dataclass(slots=True)
class _Totals:
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0

    def add_child(self, child: "_Totals") -> None:
        self.conv_id = (
            child.conv_id if self.conv_id is None else min(self.conv_id, child.conv_id)
        )
        self.n_convs += child.n_convs
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved_tokens += child.saved_tokens


def build_prefix_trie(conversations: DataFrame, trunk_level: int = 8) -> PrefixTrie:
    """Build the prefix trie from rows with an integer ``conv_id`` and ``turns``, an array of ``role, text`` structs.

    Other columns and rows with a null id are ignored. A null role or text is treated as empty, and a conversation
    with null ``turns`` ends at the root. Duplicate rows are counted separately. Whole turns are compared by 128 bits
    of their SHA-256 digest. Empty input produces no nodes, not even a root.

    The trunk samples one in ``2 ** trunk_level`` distinct conversations, or fewer if it would exceed its size limit.
    """
    turn_digests = conversations.select(
        "conv_id", transform("turns", turn_digest).alias("turns")
    )
    return build_trie_from_digests(turn_digests, trunk_level)


def build_trie_from_digests(
    turn_digests: DataFrame, trunk_level: int = 8
) -> PrefixTrie:
    """Like ``build_prefix_trie``, but takes ``turns.collect_turn_digests`` output to avoid shuffling the full turns."""
    paths = materialize_parquet(_build_paths(turn_digests), "conversation-paths")
    distinct_paths = paths.groupBy("path", "sizes").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
    )
    trunk = paths.sparkSession.sparkContext.broadcast(_sample_trunk(paths, trunk_level))
    routed = (
        map_batches(distinct_paths, partial(_route_paths, trunk), _ROUTED_SCHEMA)
        .repartition("branch")
        .sortWithinPartitions("branch")
    )
    branch_rows = materialize_parquet(
        map_batches(routed, _build_branch_nodes, _NODE_SCHEMA), "trie-branches"
    )

    agg_exprs = (
        F.min("conv_id"),
        F.sum("n_convs"),
        count("node_id"),
        F.sum("n_leaves"),
        F.sum("saved_tokens"),
    )
    branch_totals = (
        branch_rows.filter(col("parent_conv_id").isNull())
        .groupBy("parent_id")
        .agg(*agg_exprs)
        .toDF("parent_id", *_AGGREGATE_COLUMNS)
    )
    trunk_nodes = materialize_parquet(
        map_batches(
            branch_totals.repartition(1),
            partial(_build_trunk_nodes, trunk),
            _NODE_SCHEMA,
        ),
        "trie-trunk",
    )
    parents = trunk_nodes.select(
        col("node_id").alias("parent_id"), col("conv_id").alias("trunk_conv_id")
    )
    branch_nodes = (
        branch_rows.filter(col("node_id").isNotNull())
        .join(broadcast(parents), "parent_id", "left")
        .withColumn("parent_conv_id", coalesce("parent_conv_id", "trunk_conv_id"))
    )
    terminals = paths.select("conv_id", short_digest(col("path")).alias("node_id"))
    return PrefixTrie(
        trunk_nodes.union(branch_nodes.select(*_NODE_SCHEMA.names)), terminals
    )


def with_last_turns(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn (null for the root). Conversation ids must be unique."""
    turns = conversations.select("conv_id", posexplode("turns").alias("place", "turn"))
    turns = turns.select(
        "conv_id", (col("place") + 1).alias("depth"), "turn.role", "turn.text"
    )
    return nodes.join(turns.hint("merge"), ["conv_id", "depth"], "left")


def hash_terminal_ids(terminals: DataFrame) -> DataFrame:
    """Return ``node_id, ends_sha256``: a digest of the sorted, comma-separated conversation ids ending at each node.

    Blocks of ids are sorted and concatenated in parallel, then hashed incrementally to support any number of ids.
    """
    schema = pa.schema({"node_id": pa.binary(), "ends_sha256": pa.string()})

    def compute_digests(batches: Batches) -> Iterator[tuple[bytes, str]]:
        for node_id, blocks in groupby(
            rows_of(batches, "node_id", "ids"), itemgetter(0)
        ):
            digest = hashlib.sha256()
            for i, (_, ids) in enumerate(blocks):
                digest.update(b"," + ids if i else ids)
            yield node_id, digest.hexdigest()

    ids = (
        array_join(sort_array(collect_list("conv_id")), ",").cast("binary").alias("ids")
    )
    blocks = terminals.groupBy(
        "node_id", shiftright("conv_id", BLOCK_BITS).alias("block")
    ).agg(ids)
    sorted_blocks = blocks.repartition("node_id").sortWithinPartitions(
        "node_id", "block"
    )
    return map_batches(
        sorted_blocks,
        lambda batches: to_batches(compute_digests(batches), schema),
        schema,
    )


def _node_id(path: bytes) -> bytes:
    return hashlib.sha256(path).digest()[:SYMBOL_BYTES]


def _build_paths(turn_digests: DataFrame) -> DataFrame:
    """Return each conversation's ``path`` and the ``sizes`` of its texts."""
    turns = coalesce("turns", array())
    return turn_digests.filter(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long"),
        unhex(
            array_join(transform(turns["digest"], lambda digest: F.hex(digest)), "")
        ).alias("path"),
        turns["size"].alias("sizes"),
    )


def _sample_trunk(paths: DataFrame, min_level: int) -> dict[bytes, list[int]]:
    """Sample the trunk's paths with their sizes. A path's level is the number of leading zeros in its hash."""
    level = 63 - length(F.bin(shiftrightunsigned(xxhash64("path"), 1)))
    sampled = (
        paths.select("path", "sizes", level.alias("level"))
        .filter(col("level") >= min_level)
        .distinct()
    )
    turns_by_level = dict(
        sampled.groupBy("level").agg(F.sum(F.size("sizes"))).collect()
    )
    while (
        sum(n_turns for level, n_turns in turns_by_level.items() if level >= min_level)
        > MAX_TRUNK_TURNS
    ):
        min_level += 1
    return dict(
        rows_of(
            sampled.filter(col("level") >= min_level).toArrow().to_batches(),
            "path",
            "sizes",
        )
    )


def _route_paths(trunk: Broadcast, batches: Batches) -> Batches:
    """Add each path's trunk exit depth and ``branch`` key: the id of its first node outside the trunk, if any."""
    trie = ZFastTrie(trunk.value)

    def route_path(path: bytes, *other_fields: object) -> tuple:
        _, depth = trie.exit(path)
        return _node_id(path_prefix(path, depth + 1)), depth, path, *other_fields

    return to_batches(
        (route_path(*row) for row in rows_of(batches, *_ROUTED_SCHEMA.names[2:])),
        _ROUTED_SCHEMA,
    )


def _build_branch_nodes(batches: Batches) -> Batches:
    """Build each branch's nodes. A path ending at a trunk node yields a row with that ``parent_id`` and a null id."""

    def generate_nodes() -> Iterator[tuple]:
        for (branch, exit_depth), rows in groupby(
            rows_of(batches, *_ROUTED_SCHEMA.names), itemgetter(0, 1)
        ):
            sizes, terminal_totals = {}, {}
            for _, _, path, turn_sizes, conv_id, n_convs in rows:
                if exit_depth == path_depth(path):
                    yield None, branch, exit_depth, None, conv_id, n_convs, 0, 0, 0
                else:
                    sizes[path], terminal_totals[_node_id(path)] = turn_sizes, _Totals(
                        conv_id, n_convs
                    )
            yield from _expand_edges(sizes, terminal_totals, exit_depth + 1)

    return to_batches(generate_nodes(), _NODE_SCHEMA)


def _build_trunk_nodes(trunk: Broadcast, batches: Batches) -> Batches:
    branch_totals = {
        node_id: _Totals(*totals)
        for node_id, *totals in rows_of(batches, "parent_id", *_AGGREGATE_COLUMNS)
    }
    return to_batches(
        _expand_edges(trunk.value, branch_totals, 0) if branch_totals else iter(()),
        _NODE_SCHEMA,
    )


def _expand_edges(
    sizes: Mapping[bytes, Sequence[int]], totals: dict[bytes, _Totals], top: int
) -> Iterator[tuple]:
    """Build a trie of the paths in ``sizes`` and expand its edges into one row per turn, starting at depth ``top``.

    ``totals`` holds the aggregates of paths that end or branch off at each node, and is updated in place, bottom-up.
    """
    expanded_nodes = [(_node_id(b""), None, 0, 0)] if top == 0 else []
    for node in ZFastTrie(sizes).nodes()[1:]:
        start = max(node.parent.depth, top - 1)
        digest = hashlib.sha256(path_prefix(node.path, start))
        node_id = digest.digest()[:SYMBOL_BYTES]
        for depth in range(start, node.depth):
            digest.update(symbol_at(node.path, depth))
            parent_id = node_id
            node_id = digest.digest()[:SYMBOL_BYTES]
            expanded_nodes.append(
                (node_id, parent_id, depth + 1, sizes[node.path][depth])
            )
    for node_id, parent_id, depth, size in reversed(expanded_nodes):
        stats = totals[node_id]
        stats.n_leaves, stats.saved_tokens = (
            max(stats.n_leaves, 1),
            stats.saved_tokens + (stats.n_convs - 1) * size,
        )
        if depth > top:
            totals.setdefault(parent_id, _Totals()).add_child(stats)
    for node_id, parent_id, depth, _ in expanded_nodes:
        stats = totals[node_id]
        parent_conv_id = totals[parent_id].conv_id if depth > top else None
        yield node_id, parent_id, depth, parent_conv_id, stats.conv_id, stats.n_convs, stats.n_children, stats.n_leaves, stats.saved_tokens
