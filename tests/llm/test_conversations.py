"""All conversation turns in these tests are synthetic."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from argumark.llm import conversations
from argumark.llm.conversations import (
    build_prefix_trie,
    hash_terminal_ids,
    build_trie_from_digests,
    with_last_turns,
)
from argumark.llm.turns import digest_rows, collect_turn_digests, collect_turns
from argumark.llm.zfast import SYMBOL_BYTES, ZFastTrie, path_prefix, two_fattest
from tests.llm.corpus import LONG_TEXT, frame, records, with_clashing_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NESTED_SCHEMA = "conv_id bigint, turns array<struct<role:string,text:string>>"
FIELDS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def path_of(letters: str) -> bytes:
    return b"".join(letter.encode().rjust(SYMBOL_BYTES) for letter in letters)


def reference_trie(chats: list[tuple[int, list[tuple[str, str]]]]) -> Counter:
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in chats:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, len(turns)))
    for node in filter(None, members):
        children[node[:-1]].add(node)

    def build_row(node: tuple) -> tuple:
        subtree = [other for other in members if other[: len(node)] == node]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id, n_turns in sorted(members[node])
            if n_turns == len(node)
        )
        return (
            min(members[node])[0],
            len(node),
            min(members[node[:-1]])[0] if node else None,
            len(members[node]),
            len(children[node]),
            sum(not children[other] for other in subtree),
            sum(
                (len(members[other]) - 1) * len(other[-1][1])
                for other in subtree
                if other
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest() if terminal_ids else None,
        )

    return Counter(map(build_row, members))


def collect_trie_rows(trie) -> Counter:
    return Counter(
        map(
            tuple,
            trie.nodes.join(hash_terminal_ids(trie.ends), "node_id", "left")
            .select(*FIELDS)
            .collect(),
        )
    )


def nested(spark, chats):
    rows = [
        (conv_id, turns and [{"role": role, "text": text} for role, text in turns])
        for conv_id, turns in chats
    ]
    return frame(spark, rows, NESTED_SCHEMA)


def test_two_fattest_returns_number_with_most_trailing_zeros():
    for low in range(70):
        for high in range(low + 1, 70):
            assert two_fattest(low, high) == max(
                range(low + 1, high + 1), key=lambda number: number & -number
            )


@given(
    st.lists(st.lists(st.text("ab", max_size=20), max_size=12), max_size=3),
    st.text("abc", max_size=24),
)
def test_exit_node_matches_longest_common_prefix_after_batch_inserts(batches, query):
    trie, inserted = ZFastTrie(), [""]
    for batch in batches:
        trie.insert(map(path_of, batch))
        inserted += batch
    for letters in [query, *inserted, *(key[:-2] + query for key in inserted)]:
        node, depth = trie.exit(path_of(letters))
        assert depth == max(
            len(os.path.commonprefix([letters, key])) for key in inserted
        )
        assert path_prefix(node.path, depth) == path_of(letters[:depth])
        assert node.parent.depth < depth <= node.depth if depth else node is trie.root
    assert (
        set(trie.handles.values()) == set(trie.nodes()[1:])
        and len(trie.handles) == len(trie.nodes()) - 1
    )


def test_search_probes_logarithmic_number_of_handles():
    class ProbeCountingDict(dict):
        probes = 0

        def get(self, key):
            self.probes += 1
            return super().get(key)

    trie = ZFastTrie(path_of("a" * depth + "b") for depth in range(1_000))
    trie.handles = ProbeCountingDict(trie.handles)
    assert trie.exit(path_of("a" * 777 + "c" * 200))[1] == 777
    assert trie.handles.probes <= 10


@pytest.mark.parametrize(
    ("trunk_level", "max_trunk_turns"), [(0, 10_000), (0, 60), (64, 10_000)]
)
def test_trie_matches_reference_for_any_trunk_config(
    spark, monkeypatch, trunk_level, max_trunk_turns
):
    monkeypatch.setattr(conversations, "MAX_TRUNK_TURNS", max_trunk_turns)
    rng = random.Random(1)
    turn_pool = [
        ("user", "hi"),
        ("user", "é😀"),
        ("assistant", "hi"),
        ("us", "erhi"),
        ("", ""),
    ]
    common_prefix = [("system", "Be brief.")] * 37
    chats = [rng.choices(turn_pool, k=rng.randint(0, 5)) for _ in range(200)]
    chats += [
        common_prefix[: rng.randint(30, 37)] + rng.choices(turn_pool, k=2)
        for _ in range(60)
    ]
    chats += [turn_pool] * 130
    chats = [
        (50_000 * i - 1_000, turns)
        for i, turns in enumerate(rng.sample(chats, len(chats)))
    ]
    assert collect_trie_rows(
        build_prefix_trie(nested(spark, chats), trunk_level)
    ) == reference_trie(chats)


def test_common_prefix_goes_in_trunk_to_avoid_branch_skew(spark, monkeypatch):
    map_batches = conversations.map_batches
    input_dfs = []
    monkeypatch.setattr(
        conversations,
        "map_batches",
        lambda *args: input_dfs.append(args[0]) or map_batches(*args),
    )
    turns_df = spark.range(30_000).selectExpr(
        "id div 3 AS conv_id", "id % 3 AS turn", "'user' AS role"
    )
    build_prefix_trie(
        collect_turns(
            turns_df.withColumn("text", expr("if(turn < 2, 'hello', string(conv_id))"))
        )
    )
    branches_df = next(df for df in input_dfs if "branch" in df.columns)
    assert branches_df.groupBy("branch").count().agg(F.max("count")).first()[0] == 1


def test_text_is_shuffled_only_as_tiebreaker_for_tied_turns(spark):
    rows = [
        (conv_id, turn, "user", f"{turn} of {conv_id % 3}")
        for conv_id in range(400)
        for turn in range(3)
    ]
    rows += [
        (conv_id, 1, role, text)
        for conv_id in range(0, 400, 40)
        for role in ("user", "bot")
        for text in "z0"
    ]
    turns_df = frame(spark, rows, TURNS_SCHEMA)
    assert 50 <= digest_rows(turns_df).filter("ranked.said IS NOT NULL").count() < 120
    chats = [
        (conv_id, [row[2:] for row in sorted(row for row in rows if row[0] == conv_id)])
        for conv_id in range(400)
    ]
    assert collect_trie_rows(
        build_trie_from_digests(collect_turn_digests(turns_df))
    ) == reference_trie(chats)


def test_handles_skewed_conversation_with_third_of_all_turns(spark):
    columns = (
        "if(id < 30000, 0, id div 3) AS conv_id",
        "id AS turn",
        "'user' AS role",
        "repeat('ab', 50) AS text",
    )
    nodes = build_trie_from_digests(
        collect_turn_digests(spark.range(90_000).selectExpr(*columns))
    ).nodes
    assert nodes.agg(count("*"), F.max("depth"), F.max("saved_tokens")).first() == (
        30_001,
        30_000,
        3 * 20_000 * 100,
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, 1, "user", LONG_TEXT),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 5, "user", LONG_TEXT + "!"),
    ]
    rows += [
        (3, 0, "user", "b"),
        (3, 0, "user", "a"),
        (3, 0, "user", "a"),
        (None, 0, "user", "lost"),
    ]
    rows += [(4, 0, None, ""), (4, 1, "user", LONG_TEXT)]
    chats = [
        (conv_id, [("", ""), ("user", LONG_TEXT + "!" * (conv_id == 2))])
        for conv_id in (1, 2, 4)
    ]
    chats += [(3, [("user", "a"), ("user", "a"), ("user", "b")]), (5, []), (5, [])]
    chats_df = collect_turns(with_clashing_columns(frame(spark, rows, TURNS_SCHEMA)))
    null_turns_df = spark.range(2).select(lit(5), lit(None))
    trie = build_prefix_trie(with_clashing_columns(chats_df.union(null_turns_df)))
    assert collect_trie_rows(trie) == reference_trie(chats)
    digests_df = collect_turn_digests(
        frame(spark, rows, TURNS_SCHEMA).selectExpr(
            "*", "1 AS said", "2 AS place", "3 AS ranked"
        )
    )
    assert collect_trie_rows(
        build_trie_from_digests(digests_df.union(null_turns_df))
    ) == reference_trie(chats)
    texts = {
        (row["conv_id"], row["depth"]): row["text"]
        for row in records(with_last_turns(trie.nodes, chats_df))
    }
    assert (texts[1, 0], texts[1, 2], texts[3, 3]) == (None, LONG_TEXT, "b")


def test_empty_input_produces_no_nodes(spark):
    assert not collect_trie_rows(
        build_prefix_trie(collect_turns(frame(spark, [], TURNS_SCHEMA)))
    )
    assert not collect_trie_rows(
        build_trie_from_digests(collect_turn_digests(frame(spark, [], TURNS_SCHEMA)))
    )
