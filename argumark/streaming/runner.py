"""Shared sources, sinks and settings for the streaming jobs.

Append-only rows go to Spark's file sink, whose commit log exposes each micro-batch atomically and exactly once.
Results that later input can update are stored as a changelog in plain Parquet. A batch replayed after a restart may
append its changes again, so changelog readers must tolerate duplicate rows.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from argumark.plans.accounting import sum_aggregates
from argumark.schemas import TABLES
from argumark.session import task_count
from argumark.sources.loads import read_or_empty
from argumark.sources.storage import Storage

COUNTS_METRIC = "counts"

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# By default Spark ignores files more than a week older than the newest one, which would skip backfills.
_MAX_FILE_AGE = "36500d"
_POLL_SECONDS = 1


@dataclass(frozen=True)
class StreamSettings:
    """Streaming options. Without a trigger ``interval`` (e.g. ``"1 minute"``), a job processes available files and stops.

    ``buckets`` sets the bucket count for new lookup tables and defaults to one per task.
    """

    interval: str | None = None
    max_batch_bytes: int = 64 << 30
    file_format: str = "parquet"
    buckets: int | None = None


DEFAULT_SETTINGS = StreamSettings()


@dataclass(frozen=True)
class StreamChain:
    """Streaming queries that each read the previous query's output table and are awaited and stopped together."""

    queries: tuple[StreamingQuery, ...]

    def awaitTermination(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        try:
            running = self.queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def read_file_stream(
    spark: SparkSession, source: str, table_name: str, settings: StreamSettings
) -> DataFrame:
    """Stream files from ``source`` with the schema of ``table_name``, regardless of file age."""
    reader = spark.readStream.schema(TABLES[table_name]).option(
        "maxBytesPerTrigger", settings.max_batch_bytes
    )
    return (
        reader.option("maxFileAge", _MAX_FILE_AGE)
        .format(settings.file_format)
        .load(source)
    )


def observe_counts(stream: DataFrame, **metrics: Column | bool) -> DataFrame:
    """Sum the named values or conditions per micro-batch, reported in its ``observedMetrics[COUNTS_METRIC]``."""
    return stream.observe(COUNTS_METRIC, *sum_aggregates(**metrics))


def read_commit_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream the rows that ``append_rows`` commits to ``path``. Rows from one commit arrive in the same batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFileAge", _MAX_FILE_AGE)
        .parquet(path)
    )


def append_rows(
    stream: DataFrame, path: str, checkpoint: str, settings: StreamSettings
) -> StreamingQuery:
    """Append each row to ``path`` exactly once, partitioned by ``outcome``. One commit covers all partitions.

    Using a new checkpoint with existing output raises ``ValueError``, as the sink would skip its batches as replays.
    """
    spark = stream.sparkSession
    has_commits = Storage(spark, path).holds(f"{path}/_spark_metadata", "")
    if has_commits and not Storage(spark, checkpoint).holds(
        f"{checkpoint}/offsets", ""
    ):
        raise ValueError(
            f"{path} was written under another checkpoint. Give that one, or a new output folder."
        )
    writer = (
        stream.writeStream.format("parquet").option("path", path).partitionBy("outcome")
    )
    return _start(spark, writer, checkpoint, settings)


def write_changelog(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
    checkpoint: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Apply ``transform`` to each batch's new or updated rows and append the result to ``path`` with a ``batch`` label."""

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        transform(batch_df).withColumn("batch", lit(batch_label)).write.parquet(
            path, mode="append"
        )

    return for_each_batch(stream, write_batch, checkpoint, settings)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch's new or updated rows and a batch label that is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            batch_df,
            f"{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}",
        )

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start(stream.sparkSession, writer, checkpoint, settings)


def read_rows(
    spark: SparkSession, path: str, schema: str, outcome: str | None = None
) -> DataFrame:
    """Read the ``schema`` columns of a stream's current output at ``path``, optionally filtered by ``outcome``."""
    if outcome is None:
        return read_or_empty(spark, path, schema)
    return (
        read_or_empty(spark, path, f"{schema}, outcome string")
        .filter(col("outcome") == outcome)
        .drop("outcome")
    )


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    settings: StreamSettings,
) -> StreamingQuery:
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    # These jobs accept arbitrarily late data, so their state never expires. Use RocksDB to keep it off the heap.
    with _with_default_conf(
        spark,
        {
            _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
            "spark.sql.shuffle.partitions": str(task_count(spark)),
        },
    ):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


@contextmanager
def _with_default_conf(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys. A streaming query keeps the config it starts with."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
