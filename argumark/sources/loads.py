"""Append-only tables, stored as plain Parquet with one partition per load::

    records/load_id=20300101-080000-000000/part-00000-<id>.snappy.parquet

Spark handles output commits and file discovery, which runs in parallel when there are many loads. This module adds no
overhead per existing load, any Parquet reader can open the table, and filters on ``load_id`` use partition pruning.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, rank

from argumark.sources.outputs import Output, timestamp_label
from argumark.sources.storage import Storage

LOAD_ID = "load_id"


def append_load(df: DataFrame, table: Output, load_id: str | None = None) -> str:
    """Append ``df`` and return its ``load_id``, a UTC timestamp by default. Pass one to share it across tables."""
    load_id = load_id or timestamp_label()
    df.write.parquet(f"{table.path}/{LOAD_ID}={load_id}")
    return load_id


def read_loads(table: Output, schema: str | None = None) -> DataFrame:
    """Read all loads, including ``load_id``. If ``schema`` is given, a table with no loads reads as empty."""
    if schema is None:
        return table.spark.read.parquet(table.path)
    return read_or_empty(table.spark, table.path, f"{schema}, {LOAD_ID} string")


def read_latest_loads(table: Output, key_col: str) -> DataFrame:
    """Return each key's rows from its latest load. All rows for a key must fit in one task, as they do for uploads."""
    is_latest = rank().over(Window.partitionBy(key_col).orderBy(desc(LOAD_ID))) == 1
    return (
        read_loads(table)
        .withColumn("_is_last", is_latest)
        .filter("_is_last")
        .drop("_is_last", LOAD_ID)
    )


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if the path does not exist."""
    if not Storage(spark, path).exists(path):
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(path)
