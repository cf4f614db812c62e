"""Mitigate data skew by balancing partitions, even when one key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from argumark.session import tasks_for
from argumark.sources.bucketed import MAX_LISTED_KEYS

TASK_COLUMN = "_task"
# Maximum hot keys tracked per task. With a limit of N, a key beyond it holds at most 1/N of an average task's rows.
_HOT_KEYS_PER_TASK = 16
_DUPLICATES_PER_GROUP = 4_096


def salt_hot_keys(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    rows_per_salt: int = 256,
    tasks: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys and co-partition both DataFrames evenly, storing the partition id in ``TASK_COLUMN``.

    Each key hashes to a base partition. Rows of ``df`` with a hot key are distributed over that partition and the
    following ones by hashing ``salt_by``, and the matching ``lookup`` rows are replicated to each of them.
    The key columns of ``df`` are scanned twice.
    """
    tasks = tasks or tasks_for(df)
    key_hash, hot_keys = _find_hot_keys(df, keys, rows_per_salt, tasks)
    base_partition = pmod("_key", lit(tasks))
    num_salts = coalesce("_salts", lit(1))

    def repartition_with_salt(join_side: DataFrame, salt: Column) -> DataFrame:
        return (
            join_side.select("*", key_hash)
            .join(hot_keys, "_key", "left")
            .withColumn("_salt", salt)
            .withColumn(
                TASK_COLUMN, ((base_partition + col("_salt")) % tasks).cast("int")
            )
            .drop("_key", "_salts", "_salt")
            .repartitionById(tasks, TASK_COLUMN)
        )

    row_salt = pmod(xxhash64(salt_by), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return repartition_with_salt(df, row_salt), repartition_with_salt(lookup, all_salts)


def with_duplicate_group(
    df: DataFrame, columns: Sequence[str], salt_by: str, output_column: str, tasks: int
) -> DataFrame:
    """Add a group id, ``output_column``, that keeps duplicates on ``columns`` together when a hot key is salted.

    Very large sets of duplicates are split into several groups by hashing ``salt_by``.
    """
    row_hash, hot_keys = _find_hot_keys(df, columns, _DUPLICATES_PER_GROUP, tasks)
    group_id = xxhash64("_key", pmod(xxhash64(salt_by), coalesce("_salts", lit(1))))
    return (
        df.select("*", row_hash)
        .join(hot_keys, "_key", "left")
        .withColumn(output_column, group_id)
        .drop("_key", "_salts")
    )


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int, tasks: int
) -> tuple[Column, DataFrame]:
    """Return the key hash expression ``_key`` and a broadcast table of hot keys with their salt counts, ``_salts``."""
    key_hash = xxhash64(*keys).alias("_key")
    return key_hash, broadcast(
        df.groupBy(key_hash)
        .count()
        .filter(col("count") > rows_per_salt)
        .orderBy(desc("count"), "_key")
        .limit(tasks * _HOT_KEYS_PER_TASK)
        .select(
            "_key",
            least(ceil(col("count") / rows_per_salt), lit(tasks)).alias("_salts"),
        )
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per key, salting hot keys; ``how`` is ``inner`` or a left join type.

    Adaptive query execution only splits partitions that are large in bytes, which is not enough when every joined
    row runs through a model. The merge hint prevents either side from being broadcast based on a size estimate.
    """
    left, right = salt_hot_keys(df, lookup, keys, salt_by, tasks=tasks)
    return left.join(right.hint("merge"), [*keys, TASK_COLUMN], how).drop(TASK_COLUMN)


def collect_frequent_keys(key_counts: DataFrame, key: str, rows_per_task: int) -> list:
    """Collect the most frequent keys whose ``count`` exceeds ``rows_per_task``, up to ``MAX_LISTED_KEYS``."""
    frequent_keys = key_counts.filter(col("count") > rows_per_task).orderBy(
        desc("count"), key
    )
    return [row[key] for row in frequent_keys.take(MAX_LISTED_KEYS)]


def bucketed_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    rows_per_task: int,
    hot_keys: list | None = None,
) -> DataFrame:
    """Like ``salted_join``, but avoid shuffling a ``lookup`` that is already bucketed by ``key``.

    ``df`` is shuffled to match the lookup's buckets. The most frequent keys with more than ``rows_per_task`` rows are
    salted instead; only their lookup rows are read a second time, from the matching buckets, and replicated.
    Pass an existing ``collect_frequent_keys`` result as ``hot_keys`` to save a scan of ``df``.
    """
    if hot_keys is None:
        hot_keys = collect_frequent_keys(df.groupBy(key).count(), key, rows_per_task)
    if not hot_keys:
        return df.join(lookup.hint("merge"), key, how)
    is_non_null_hot = col(key).isin([value for value in hot_keys if value is not None])
    is_hot = when(col(key).isNull(), None in hot_keys).otherwise(is_non_null_hot)
    hot_rows = df.filter(is_hot).withColumn("_row", xxhash64("*"))
    joined_hot_rows = salted_join(
        hot_rows, lookup.filter(is_non_null_hot), [key], "_row", how
    ).drop("_row")
    return (
        df.filter(~is_hot)
        .join(lookup.hint("merge"), key, how)
        .unionByName(joined_hot_rows)
    )


def repartition_for_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a freshly read table by its unique ``key`` if too few row groups would leave most cores idle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.rdd.getNumPartitions() > num_cores
        or 2 * df.select(spark_partition_id()).distinct().count() > num_cores
    ):
        return df
    return df.repartition(num_cores, key)
