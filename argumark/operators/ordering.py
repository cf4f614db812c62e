"""Distributed sorting, row numbering and ranking that never send a whole table or group through a single task."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
)

from argumark.session import materialize, tasks_for

# Spark numbers its part files with five digits; beyond that, file name order would not match row order.
_MAX_PARTITIONS = 100_000
# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_PARTITION_ROW_MASK = (1 << 33) - 1
# A block spans 2**16 consecutive values, which caps how many rows of one group a task processes at a time.
BLOCK_BITS = 16


def range_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort ``df``. Spark samples it first, so materialize it if it is expensive to compute."""
    num_partitions = min(tasks_for(df), _MAX_PARTITIONS)
    return df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Sort by ``order_by``, which must be unique, and add 1-based row numbers as ``output_col``.

    Rows are numbered within each partition, and only the partition sizes are collected to the driver. The result
    is materialized and sorted, so it can be written and returned without another sort.
    """
    row_num = monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK) + 1
    sorted_df = materialize(
        range_sort(df, order_by).withColumns(
            {"_slice": spark_partition_id(), output_col: row_num}
        )
    )
    sizes = dict(sorted_df.groupBy("_slice").count().collect())
    offsets = np.cumsum(
        [0]
        + [sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))]
    )
    return sorted_df.withColumn(
        output_col, col(output_col) + get(lit(offsets), col("_slice"))
    ).drop("_slice")


def with_group_spans(df: DataFrame, group_col: str, row_num_col: str) -> DataFrame:
    """Add ``group_start`` (the group's minimum ``row_num_col``) and ``group_rows`` (its row count).

    The join key includes the row number block, which spreads a large group across many tasks.
    """
    block_id = shiftright(row_num_col, BLOCK_BITS)
    group_window = Window.partitionBy("_group")
    spans = (
        df.groupBy(col(group_col).alias("_group"), block_id.alias("_block"))
        .agg(F.min(row_num_col).alias("start"), count("*").alias("rows"))
        .select(
            "_group",
            "_block",
            F.min("start").over(group_window).alias("group_start"),
            F.sum("rows").over(group_window).alias("group_rows"),
        )
    )
    join_condition = col(group_col).eqNullSafe(col("_group")) & (
        block_id == col("_block")
    )
    return df.join(spans, join_condition).drop("_group", "_block")


def renumber_per_group(df: DataFrame, group_col: str, row_num_col: str) -> DataFrame:
    """Restart row numbers at 1 in each group and add ``group_rows``. Each group's numbers must be contiguous."""
    with_spans = with_group_spans(df, group_col, row_num_col)
    return with_spans.withColumn(
        row_num_col, col(row_num_col) - col("group_start") + 1
    ).drop("group_start")


def number_within_groups(
    df: DataFrame, group_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a per-group ``row_number`` as ``output_col``, plus ``group_rows``. Scales to groups of any size."""
    return renumber_per_group(
        number_rows(df, [group_col, *order_by], output_col), group_col, output_col
    )


def number_by_pos(df: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Add 1-based row numbers, ordered by ``pos``, for each non-null value of ``group_col``.

    Rows are numbered within each block of positions, then offset by the row count of the group's earlier blocks.
    This spreads a large group across many tasks without a global sort.
    """
    with_blocks = df.withColumn("_block", shiftright("pos", BLOCK_BITS))
    offset = F.sum("count").over(Window.partitionBy(group_col).orderBy("_block")) - col(
        "count"
    )
    offsets = (
        with_blocks.groupBy(group_col, "_block")
        .count()
        .select(group_col, "_block", offset.alias("_before"))
    )
    row_num = row_number().over(Window.partitionBy(group_col, "_block").orderBy("pos"))
    joined = with_blocks.join(offsets.hint("merge"), [group_col, "_block"])
    return joined.withColumn(output_col, col("_before") + row_num).drop(
        "_block", "_before"
    )


def with_cumulative_weight(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add ``total_below`` (the group's sum of ``weight_col`` over smaller values) and ``group_total`` (over all).

    ``histogram`` has one row per group and ``value_col``, a quantized score. Running sums are computed within
    blocks of values and across blocks. Scores have a billion steps, so neither window exceeds 65,536 rows.
    """
    with_blocks = histogram.withColumn("_block", shiftright(value_col, BLOCK_BITS))

    def exclusive_cumsum(partition_by: Sequence[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(weight_col).over(window) - col(weight_col)

    offsets = (
        with_blocks.groupBy(*group_cols, "_block")
        .agg(F.sum(weight_col).alias(weight_col))
        .select(
            *group_cols,
            "_block",
            exclusive_cumsum(group_cols, "_block").alias("total_below"),
            F.sum(weight_col)
            .over(Window.partitionBy(*group_cols))
            .alias("group_total"),
        )
    )
    return (
        with_blocks.join(offsets, [*group_cols, "_block"])
        .withColumn(
            "total_below",
            col("total_below") + exclusive_cumsum([*group_cols, "_block"], value_col),
        )
        .drop("_block")
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``rank_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the limit within
    each task before the shuffle, so large groups cost no more than small ones.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= limit)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], *aggs: Column
) -> DataFrame:
    """Return each key's last row by ``order_by``, plus any ``aggs``, using partial aggregation before the shuffle."""
    values = struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(
        max_by(values, struct(*order_by)).alias("_last"), *aggs
    )
    return latest.select(*keys, "_last.*", *latest.columns[len(keys) + 1 :])


def collect_in_order(value: Column, order_by: str) -> Column:
    """Collect a group's values into an array sorted by the unique ``order_by``. The array must fit in one row."""
    return sort_array(collect_list(struct(order_by, value.alias("value"))))["value"]
