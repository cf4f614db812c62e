"""Streaming sessionization of each typed essay's submissions.

Spark's session windows emit a session only after the watermark closes it. Here a late submission can always extend a
session or merge two, so each batch appends sessions for its own submissions, and these are merged on read. A batch
never reads or rewrites earlier output.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from argumark.functions.times import MINUTE_MICROS, period_start
from argumark.operators.submissions import (
    parse_submissions,
    valid,
    without_redeliveries,
)
from argumark.streaming.runner import (
    DEFAULT_SETTINGS,
    StreamSettings,
    read_file_stream,
    write_changelog,
    read_rows,
)

_SESSION_COLUMNS = (
    "essay_id",
    "started_at",
    "ended_at",
    "n_submissions",
    "last_submission_id",
)
# ``open_until`` is the latest time, in microseconds, at which a submission would extend the session.
_SESSIONS_SCHEMA = (
    "essay_id string, started_at timestamp, ended_at timestamp, n_submissions bigint, last_submission_id bigint, "
    "open_until bigint"
)


def stream_revision_sessions(
    spark: SparkSession,
    source: str,
    folder: str,
    checkpoint: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
    gap_minutes: int = 30,
) -> StreamingQuery:
    """Write sessions for ``read_revision_sessions``. Inactivity longer than ``gap_minutes`` starts a new session."""

    def sessionize(submissions: DataFrame) -> DataFrame:
        return _merge_spans(_build_spans(submissions, gap_minutes * MINUTE_MICROS))

    parsed = parse_submissions(read_file_stream(spark, source, "submissions", settings))
    submissions = without_redeliveries(
        parsed.filter(valid()).select("submission_id", "essay_id", "received_at")
    )
    return write_changelog(
        submissions, sessionize, f"{folder}/sessions", checkpoint, settings
    )


def read_revision_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return _merge_spans(
        read_rows(spark, f"{folder}/sessions", _SESSIONS_SCHEMA).distinct()
    ).select(*_SESSION_COLUMNS)


def _build_spans(submissions: DataFrame, gap_micros: int) -> DataFrame:
    """Pre-aggregate submissions into one span per essay and tumbling window of length ``gap_micros``.

    Submissions in one window always share a session. This bounds an essay's row count by elapsed time, not by volume.
    """
    event_time = col("received_at")
    point_spans = submissions.withColumns(
        {
            "started_at": event_time,
            "ended_at": event_time,
            "n_submissions": lit(1),
            "last_submission_id": col("submission_id"),
        }
    )
    return _aggregate_spans(
        point_spans.withColumn("open_until", unix_micros(event_time) + gap_micros),
        period_start(event_time, gap_micros),
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge spans that overlap or are within the session gap of each other."""
    window = Window.partitionBy("essay_id").orderBy("started_at")
    previous_open_until = F.max("open_until").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "after_pause", unix_micros("started_at") > previous_open_until
    )
    return _aggregate_spans(flagged, count_if("after_pause").over(window))


def _aggregate_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    return (
        spans.withColumn("part", group_key)
        .groupBy("essay_id", "part")
        .agg(
            F.min("started_at").alias("started_at"),
            F.sum("n_submissions").alias("n_submissions"),
            F.max(struct("ended_at", "last_submission_id", "open_until")).alias("last"),
        )
        .select("essay_id", "started_at", "n_submissions", "last.*")
    )
