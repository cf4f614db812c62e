"""Test that operators return the same rows when some of their shuffle output is lost and recomputed."""

from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from argumark.llm.conversations import hash_terminal_ids, build_trie_from_digests
from argumark.llm.lexical_search import search_documents
from argumark.llm.line_templates import drop_recurring_lines
from argumark.llm.simhash import drop_near_duplicates
from argumark.llm.substrings import remove_repeated_passages
from argumark.llm.turns import collect_turn_digests
from argumark.llm.url_filters import apply_url_rules
from tests.llm.corpus import frame, prose


@pytest.fixture
def several_tasks(spark):
    """Disable AQE partition coalescing, or each stage of this small job would be one task and lose all its output."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def shuffle_outputs(spark: SparkSession, first_shuffle_id: int) -> dict[int, int]:
    """Return the number of available map outputs for each shuffle, starting at ``first_shuffle_id``."""
    sc = spark.sparkContext._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    return {
        shuffle_id: tracker.getNumAvailableOutputs(shuffle_id)
        for shuffle_id in range(first_shuffle_id, sc.newShuffleId())
    }


def simulate_executor_loss(spark: SparkSession, output_counts: dict[int, int]) -> None:
    """Unregister every other map output to simulate losing one of two executors."""
    spark_env = spark.sparkContext._jsc.sc().env()
    for shuffle_id, n_tasks in output_counts.items():
        for map_index in range(0, n_tasks, 2):
            spark_env.mapOutputTracker().unregisterMapOutput(
                shuffle_id, map_index, spark_env.blockManager().shuffleServerId()
            )


def judge_ids_as_urls(docs: DataFrame) -> DataFrame:
    pages_df = docs.selectExpr(
        "doc_id AS page_id", "concat('http://h', doc_id % 7, '.test/', doc_id) AS url"
    )
    rules = [("test", "/1", "block"), ("h3.test", "/", "allow")]
    return apply_url_rules(
        pages_df,
        frame(docs.sparkSession, rules, "host string, path string, verdict string"),
    )


def search_for_own_texts(docs: DataFrame) -> DataFrame:
    return search_documents(docs, docs.withColumnRenamed("doc_id", "item_id"))


def trie_of_lines(docs: DataFrame) -> DataFrame:
    turns_df = docs.selectExpr(
        "doc_id AS conv_id",
        "'user' AS role",
        "posexplode(split(text, '\\n')) AS (turn, text)",
    )
    trie = build_trie_from_digests(collect_turn_digests(turns_df))
    return trie.nodes.join(hash_terminal_ids(trie.ends).hint("merge"), "node_id")


@pytest.mark.usefixtures("several_tasks")
@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(
            partial(remove_repeated_passages, crowded_above=20), id="substrings"
        ),
        pytest.param(partial(drop_recurring_lines, max_loss=0), id="lines"),
        pytest.param(drop_near_duplicates, id="simhash"),
        pytest.param(judge_ids_as_urls, id="urls"),
        pytest.param(search_for_own_texts, id="search"),
        pytest.param(trie_of_lines, id="trie"),
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, operator):
    rows = [
        (i, f"{prose(i % 90)}\n{prose(f'shared {i % 30}')}\n{prose('everywhere')}")
        for i in range(120)
    ]
    first_shuffle_id = spark.sparkContext._jsc.sc().newShuffleId()
    result_df = operator(frame(spark, rows))
    expected = sorted(result_df.collect())

    simulate_executor_loss(spark, shuffle_outputs(spark, first_shuffle_id))
    remaining_outputs = shuffle_outputs(spark, first_shuffle_id)

    assert sorted(result_df.collect()) == expected
    restored_outputs = shuffle_outputs(spark, first_shuffle_id)
    assert any(
        restored_outputs[shuffle_id] > n_outputs > 0
        for shuffle_id, n_outputs in remaining_outputs.items()
    )
