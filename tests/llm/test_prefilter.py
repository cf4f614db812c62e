import pytest
from pyspark.sql.functions import lit, nullif

from argumark.llm.prefilter import MAX_BLOCKS, build_bloom_filter
from tests.llm.corpus import records


@pytest.mark.parametrize(
    ("max_blocks", "most_passing"), [(MAX_BLOCKS, 3_000), (2, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives_unless_saturated(
    spark, max_blocks, most_passing
):
    df = spark.range(20_000).select(nullif("id", lit(0)).alias("key"), "id")
    bloom = build_bloom_filter(df.filter("id % 10 = 0"), "key", max_blocks)
    candidate_ids, rejected_ids = (
        {row["id"] for row in records(split_df)}
        for split_df in (bloom.likely(df), bloom.others(df))
    )
    assert (
        set(range(0, 20_000, 10)) <= candidate_ids
        and len(candidate_ids) <= most_passing
    )
    assert rejected_ids == set(range(20_000)) - candidate_ids
    flags = {row["id"]: row["passes"] for row in records(bloom.flagged(df, "passes"))}
    assert flags == {i: i in candidate_ids for i in range(20_000)}
    assert bloom.blocks.count() <= max_blocks


def test_empty_bloom_filter_rejects_all_rows(spark):
    df = spark.range(100)
    empty_filter = build_bloom_filter(df.limit(0), "id")
    assert (empty_filter.likely(df).count(), empty_filter.others(df).count()) == (
        0,
        100,
    )
