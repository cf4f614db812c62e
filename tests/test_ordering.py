import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from argumark.functions.ids import make_entry_id
from argumark.operators import pruning
from argumark.operators.ordering import (
    number_rows,
    number_within_groups,
    top_per_group,
    with_cumulative_weight,
)
from argumark.operators.skew import salted_join
from tests.comparison import assert_same_rows
from tests.samples import frame


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key, a sixth have null keys and the rest are unique."""
    pos = col("id")
    key = when(pos % 3 == 0, "hot").when(pos % 6 != 1, pos.cast("string"))
    return spark.range(24_000).select(pos.alias("pos"), key.alias("key"))


def test_row_numbers_follow_code_point_order_with_nulls_first(spark):
    keys = [
        None,
        "",
        "10",
        "9",
        "Z",
        "a",
        "a ",
        "\N{REPLACEMENT CHARACTER}",
        "\N{SLIGHTLY SMILING FACE}",
    ]
    df = frame(spark, "key string", [(key,) for key in reversed(keys)])
    assert number_rows(df, ["key"], "number").collect() == [
        (key, i + 1) for i, key in enumerate(keys)
    ]


def test_group_numbering_across_blocks_matches_window_row_number(spark):
    group_key = when(col("id") % 10 > 1, "hot").when(
        col("id") % 10 == 1, (col("id") % 7).cast("string")
    )
    df = spark.range(170_000).select(
        group_key.alias("key"), xxhash64("id").alias("pos")
    )
    numbered_df = number_within_groups(df, "key", ["pos"], "number")
    window = Window.partitionBy("key")
    expected = struct(
        row_number().over(window.orderBy("pos")).cast("long"), count("*").over(window)
    )
    comparison_df = numbered_df.withColumn(
        "right", struct("number", "group_rows") == expected
    )
    assert comparison_df.filter("right").count() == 170_000


def test_cumulative_weights_match_brute_force_sums(spark):
    rng = random.Random(1)
    bins = {
        (rng.choice("ab"), rng.randrange(10 ** rng.randint(1, 9))): rng.randrange(5)
        for _ in range(300)
    }
    histogram = frame(
        spark,
        "key string, value bigint, weight bigint",
        [(*bin_key, n) for bin_key, n in bins.items()],
    )
    rows = with_cumulative_weight(histogram, ["key"], "value", "weight").collect()
    assert len(rows) == len(bins)
    for row in rows:
        group_weights = {
            value: weight for (key, value), weight in bins.items() if key == row.key
        }
        assert row.total_below == sum(
            weight for value, weight in group_weights.items() if value < row.value
        )
        assert row.group_total == sum(group_weights.values())


def test_top_per_group_applies_partial_limit_before_shuffle(skewed, capsys):
    top_per_group(skewed, ["key"], ["pos"], 512, "rank").explain()
    assert "512, Partial" in capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = frame(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 2), ("2", 3), ("unused", 4), (None, 5)],
    )
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], "pos", how),
        skewed.join(lookup_df, "key", how),
    )


def test_salted_join_balances_partitions(spark, skewed):
    joined_df = salted_join(
        skewed,
        frame(spark, "key string, value int", [("hot", 1)]),
        ["key"],
        "pos",
        "left",
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4
    assert max(partition_sizes) < 1.3 * sum(partition_sizes) / len(partition_sizes)


def test_prune_by_keys_filters_only_within_broadcast_limit(spark, skewed, monkeypatch):
    keys_df = frame(spark, "key string", [("2",), ("2",), ("4",), ("unused",)])
    assert sorted(pruning.prune_by_keys(skewed, keys_df, ["key"]).collect()) == [
        (2, "2"),
        (4, "4"),
    ]
    monkeypatch.setattr(pruning, "MAX_BROADCAST_KEYS", 2)
    assert pruning.prune_by_keys(skewed, keys_df, ["key"]) is skewed


def test_entry_ids_are_distinct_and_well_formed_for_any_submission_id(spark):
    ids = [0, 1, 2**41 - 1, 2**41, -1, 2**63 - 1, -(2**63)]
    entries = [1, 2**20 - 1, 2**20 + 1]
    pairs_df = frame(
        spark,
        "id bigint, entry bigint",
        [(id_, entry) for id_ in ids for entry in entries],
    )
    entry_ids_df = pairs_df.select(make_entry_id(col("id"), col("entry")).alias("id"))
    assert (
        entry_ids_df.filter(col("id").rlike("^[a-z0-9]{12}$")).distinct().count() == 21
    )
