"""A compacted trie that finds exit nodes in a logarithmic number of probes.

Each node is indexed in a hash table by its *handle*: its prefix at the 2-fattest depth of its edge (the depth with the
most trailing zero bits). A binary search that always probes the 2-fattest depth of the remaining interval must hit that
handle if it probes the edge at all (Belazzougui, Boldi and Vigna, 2010, "Dynamic Z-Fast Tries").

A path is a byte string of symbols, each ``SYMBOL_BYTES`` wide. Depths are measured in symbols.
"""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

from xxhash import xxh3_128_digest

SYMBOL_BYTES = 16


@dataclass(eq=False, slots=True)
class Node:
    """Trie node for the first ``depth`` symbols of ``path``. Its incoming edge covers ``(parent.depth, depth]``."""

    path: bytes
    depth: int
    parent: "Node | None" = None
    children: dict[bytes, "Node"] = field(default_factory=dict)


def two_fattest(low: int, high: int) -> int:
    """Return the integer in ``(low, high]`` with the most trailing zero bits."""
    return high & (-1 << (low ^ high).bit_length() - 1)


def path_depth(path: bytes) -> int:
    return len(path) // SYMBOL_BYTES


def path_prefix(path: bytes, depth: int) -> bytes:
    return path[: depth * SYMBOL_BYTES]


def symbol_at(path: bytes, depth: int) -> bytes:
    """Return the symbol at zero-based index ``depth``."""
    return path[depth * SYMBOL_BYTES : (depth + 1) * SYMBOL_BYTES]


class ZFastTrie:
    def __init__(self, paths: Iterable[bytes] = ()):
        self.root, self.handles = Node(b"", 0), {}
        self.insert(paths)

    def exit(self, path: bytes) -> tuple[Node, int]:
        """Return the exit node and depth where ``path`` ends or diverges, either at the node or on its incoming edge."""
        node, high = self.root, path_depth(path)
        while node.depth < high:
            probe_depth = two_fattest(node.depth, high)
            if matched_node := self.handles.get(
                xxh3_128_digest(path_prefix(path, probe_depth))
            ):
                node = matched_node
            else:
                high = probe_depth - 1
        # If the path diverges from an edge before its handle, the search stops at the exit node's parent.
        common_depth = _common_prefix_depth(path, node)
        if common_depth == node.depth and (
            child := node.children.get(symbol_at(path, common_depth))
        ):
            return child, _common_prefix_depth(path, child)
        return node, common_depth

    def insert(self, paths: Iterable[bytes]) -> None:
        """Insert paths in batches: find all exit points, split the edges there, and add one leaf per new branch.

        When several paths share a branch, one is inserted and the rest are deferred to the next batch. Choosing that
        path by hash keeps the number of batches logarithmic.
        """
        batch = sorted(paths, key=xxh3_128_digest)
        while batch:
            branches = defaultdict(list)
            for path in batch:
                node, depth = self.exit(path)
                if depth < path_depth(path):
                    branches[node, depth, symbol_at(path, depth)].append(path)
            for (node, depth, _), (path, *_) in sorted(
                branches.items(), key=lambda item: item[0][1]
            ):
                self._attach(Node(path, path_depth(path)), self._split(node, depth))
            batch = [
                path for branch_paths in branches.values() for path in branch_paths[1:]
            ]

    def nodes(self) -> list[Node]:
        """Return all nodes in breadth-first order, so parents precede their children."""
        nodes = [self.root]
        for node in nodes:
            nodes.extend(node.children.values())
        return nodes

    def _split(self, node: Node, depth: int) -> Node:
        """Return the node at ``depth`` on the incoming edge of ``node``, splitting the edge if needed."""
        if depth == node.depth:
            return node
        if depth > node.parent.depth:
            split_node = Node(node.path, depth)
            self._attach(split_node, node.parent)
            self._attach(node, split_node)
        return node.parent

    def _attach(self, node: Node, parent: Node) -> None:
        """Link and index ``node``. One half of a split edge keeps the original handle, so no entry goes stale."""
        node.parent, parent.children[symbol_at(node.path, parent.depth)] = parent, node
        self.handles[
            xxh3_128_digest(
                path_prefix(node.path, two_fattest(parent.depth, node.depth))
            )
        ] = node


def _common_prefix_depth(path: bytes, node: Node) -> int:
    depth = min(path_depth(path), node.depth)
    diff_bits = int.from_bytes(path_prefix(path, depth)) ^ int.from_bytes(
        path_prefix(node.path, depth)
    )
    return (8 * SYMBOL_BYTES * depth - diff_bits.bit_length()) // (8 * SYMBOL_BYTES)
