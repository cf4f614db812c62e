"""Streaming jobs for per-essay result files. Files in ``source`` use the ``result_files`` table schema."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    max_by,
    size,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from argumark.functions.times import utc_hour
from argumark.operators import results
from argumark.operators.csv_content import is_well_formed
from argumark.operators.essays import build_essay_manifest
from argumark.operators.ordering import last_per_key
from argumark.schemas import SCORES, TABLES
from argumark.session import materialize
from argumark.streaming.runner import (
    DEFAULT_SETTINGS,
    StreamSettings,
    append_rows,
    read_file_stream,
    write_changelog,
    read_rows,
)

_CURRENT_FILES_SCHEMA = (
    "essay_id string, run_id bigint, write_id bigint, written_at timestamp, "
    "records array<struct<record_no bigint, discourse_id string, "
    "Ineffective double, Adequate double, Effective double>>"
)
# Each row adds (+1) or retracts (-1) an essay's completion at time ``at``, in microseconds.
_CORRECTIONS_SCHEMA = "run_id bigint, n_rows bigint, at bigint, sign bigint"
_PROGRESS_SCHEMA = (
    "batch string, run_id bigint, hour_start timestamp, n_essays bigint, n_rows bigint"
)
_CORPUS_SIZES_SCHEMA = "started_at timestamp, n_essays bigint"
_MALFORMED_SCHEMA = f"{TABLES['result_files']}, problem string, bad_record_no bigint"


def stream_result_upserts(
    spark: SparkSession,
    source: str,
    folder: str,
    checkpoint: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Ingest each essay's result files exactly once; see ``read_current_records`` and ``read_malformed_files``."""
    parsed = results.parse_result_files(
        read_file_stream(spark, source, "result_files", settings)
    )
    outcome = when(~is_well_formed(), "quarantine").when(
        col("essay_id").isNotNull(), "results"
    )
    files = parsed.withColumn("outcome", outcome).dropna(subset="outcome")
    return append_rows(files, f"{folder}/files", checkpoint, settings)


def read_malformed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_rows(spark, f"{folder}/files", _MALFORMED_SCHEMA, "quarantine")


def read_current_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records from each essay's latest well-formed file."""
    files = read_rows(spark, f"{folder}/files", _CURRENT_FILES_SCHEMA, "results")
    records = results.explode_result_records(
        last_per_key(files, ["essay_id"], results.WRITE_ORDER)
    )
    return records.select(
        "essay_id", "record_no", "write_id", "run_id", "discourse_id", *SCORES
    )


def stream_run_progress(
    spark: SparkSession,
    source: str,
    discourses: DataFrame,
    folder: str,
    checkpoint: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Track completed and remaining essays per run and UTC hour; see ``read_run_progress``.

    An essay's completion time is that of its earliest file with a complete record for every row. If an earlier file
    arrives late, the essay is retracted from the hour in which it was counted. The state holds one timestamp per run
    and essay, and each batch appends only its hourly deltas.
    """
    essay_sizes = materialize(
        build_essay_manifest(discourses).select("essay_id", "n_rows")
    )
    corpus_size = essay_sizes.select(
        current_timestamp().alias("started_at"), count("*").alias("n_essays")
    )
    corpus_size.write.parquet(f"{folder}/corpus", mode="append")

    def aggregate_by_hour(corrections: DataFrame) -> DataFrame:
        by_hour = corrections.groupBy(
            "run_id", utc_hour(timestamp_micros("at")).alias("hour_start")
        )
        deltas = F.sum("sign").alias("n_essays"), F.sum(
            col("sign") * col("n_rows")
        ).alias("n_rows")
        return by_hour.agg(*deltas)

    files = results.filter_essay_results(
        results.parse_result_files(
            read_file_stream(spark, source, "result_files", settings)
        )
    )
    corrections = (
        files.where(results.all_records_have_valid_scores())
        .withColumns(
            {"at": unix_micros("written_at"), "n_rows": size("records").cast("long")}
        )
        .select("run_id", "essay_id", "n_rows", "at")
        .join(essay_sizes, ["essay_id", "n_rows"], "left_semi")
        .groupBy("run_id", "essay_id", "n_rows")
        .applyInPandasWithState(
            _update_completion_time,
            _CORRECTIONS_SCHEMA,
            "at bigint",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    return write_changelog(
        corrections, aggregate_by_hour, f"{folder}/progress", checkpoint, settings
    )


def read_run_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``run_id, hour_start, n_essays, n_rows, essays_left`` for each hour in which a run completed an essay."""
    total_essays = (
        read_rows(spark, f"{folder}/corpus", _CORPUS_SIZES_SCHEMA)
        .agg(max_by("n_essays", "started_at"))
        .scalar()
    )
    cumulative_essays = F.sum("n_essays").over(
        Window.partitionBy("run_id").orderBy("hour_start")
    )
    return (
        read_rows(spark, f"{folder}/progress", _PROGRESS_SCHEMA)
        .distinct()
        .groupBy("run_id", "hour_start")
        .agg(F.sum("n_essays").alias("n_essays"), F.sum("n_rows").alias("n_rows"))
        .where(col("n_essays") > 0)
        .withColumn("essays_left", total_essays - cumulative_essays)
    )


def _update_completion_time(
    key: tuple, files: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit each new earliest completion time for a run and essay, retracting the previous one if there is one."""
    (run_id, _, n_rows), earliest = key, min(int(pdf["at"].min()) for pdf in files)
    previous_state = list(state.getOption or ())
    if not previous_state or earliest < previous_state[0]:
        state.update((earliest,))
        signs = [1, -1][: 1 + len(previous_state)]
        yield pd.DataFrame(
            {
                "run_id": run_id,
                "n_rows": n_rows,
                "at": [earliest, *previous_state],
                "sign": signs,
            }
        )
