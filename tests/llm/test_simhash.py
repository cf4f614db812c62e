import random
from collections.abc import Iterable
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from argumark.llm.components import find_connected_components
from argumark.llm.pivot_search import link_fingerprints
from argumark.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.execution import rows_shuffled
from tests.llm.corpus import (
    ODD_ROWS,
    assert_passed_through,
    frame,
    prose,
    records,
    with_clashing_columns,
    words,
)


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % (1 << 64)).bit_count()


def reference_fingerprint(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(tokens[i : i + 3]), 42)
        for i in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_component_roots(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    parents = {}

    def find_root(node: int) -> int:
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return {node: find_root(node) for node in parents}


@pytest.mark.parametrize(("radius", "part_size"), [(2, 2_048), (2, 3), (3, 16)])
def test_fingerprint_edges_yield_same_components_as_all_pairs_comparison(
    spark, radius, part_size
):
    rng = random.Random(radius)
    fingerprints = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(700):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 2))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = sorted(set(map(signed, fingerprints)))
    fingerprints_df = frame(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = [
        tuple(row.values())
        for row in records(link_fingerprints(fingerprints_df, radius, part_size))
    ]
    assert reference_component_roots(edges) == reference_component_roots(
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(40), 40)),
        *((5_000, node) for node in range(1_000, 1_500)),
    ]
    edges += [(rng.randrange(-150, -1), rng.randrange(-150, -1)) for _ in range(90)] + [
        (77, 77),
        edges[0],
    ]
    roots = records(
        find_connected_components(frame(spark, edges, "a bigint, b bigint"))
    )
    assert sorted((row["node"], row["root"]) for row in roots) == sorted(
        reference_component_roots(edges).items()
    )


def test_groups_match_brute_force_including_edge_case_rows(spark):
    base_words = words("base", 400)
    texts = [
        " ".join([*base_words[: 9 * i], "edit", *base_words[9 * i + 1 :]])
        for i in range(40)
    ]
    texts += ["one", "ONE\n", "one two", "É", "é", "a b c d", *[prose("copy")] * 30]
    rows = [*enumerate(texts), *ODD_ROWS]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = reference_component_roots(
        pair
        for pair in combinations({value for _, value in fingerprints}, 2)
        if distance(*pair) <= 2
    )

    def get_min_doc_id(value: int) -> int | None:
        member_ids = (
            doc_id
            for doc_id, other in fingerprints
            if roots.get(other, other) == roots.get(value, value)
        )
        return min(
            (doc_id for doc_id in member_ids if doc_id is not None), default=None
        )

    groups = records(group_near_duplicates(with_clashing_columns(frame(spark, rows))))
    expected = [
        (doc_id, value, get_min_doc_id(value)) for doc_id, value in fingerprints
    ]
    assert roots
    assert sorted((tuple(row.values()) for row in groups), key=repr) == sorted(
        expected, key=repr
    )


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    rows = [
        *ODD_ROWS[:8],
        (3, prose(1).upper().replace("Ø", "ø")),
        (2, prose(1)),
        (None, prose(1)),
    ]
    deduplicated = records(
        drop_near_duplicates(with_clashing_columns(frame(spark, rows)))
    )
    assert_passed_through(
        deduplicated,
        [(101, None), (2, prose(1)), ODD_ROWS[3], ODD_ROWS[5], ODD_ROWS[7]],
        replaced=[],
    )


def test_most_unique_documents_are_not_shuffled(spark):
    docs_df = spark.range(5_000).selectExpr(
        "id AS doc_id", "concat('text number ', least(id, 4900)) AS text"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(4_901))
    assert 100 <= rows_shuffled(deduplicated_df, "row") < 400


def test_handles_empty_input(spark):
    assert records(group_near_duplicates(frame(spark, []))) == []
