"""Streaming jobs for typed essay submissions. Files in ``source`` use the ``submissions`` table schema.

No job uses a watermark: late submissions are always processed, and redeliveries are always deduplicated.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from argumark.functions.ids import fits_packed_id
from argumark.functions.scores import top_class
from argumark.functions.text import known_type_or_other, join_lines
from argumark.functions.times import utc_hour
from argumark.models.model import Model
from argumark.operators.ordering import collect_in_order, last_per_key
from argumark.operators.scoring import score_nested
from argumark.operators.staging import with_columns_computed_once
from argumark.operators.submissions import (
    id_collision,
    parse_submissions,
    score_entries,
    valid,
    with_new_ids,
    without_near_redeliveries,
    without_redeliveries,
)
from argumark.schemas import SCORE_FIELDS, SCORES
from argumark.streaming.runner import (
    DEFAULT_SETTINGS,
    StreamSettings,
    append_rows,
    read_file_stream,
    write_changelog,
    read_rows,
    observe_counts,
)

_INVALID_SCHEMA = (
    "submission_id bigint, received_at timestamp, error string, body string"
)
_SCORED_ENTRIES_SCHEMA = (
    "submission_id bigint, entry_no bigint, received_at timestamp, essay_id string, "
    f"discourse_id string, discourse_text string, {SCORE_FIELDS}"
)
_LATEST_SCHEMA = (
    "essay_id string, submission_id bigint, received_at timestamp, "
    f"entries array<struct<entry_no bigint, discourse_text string, {SCORE_FIELDS}>>"
)
_HOURLY_SCHEMA = (
    "hour_start timestamp, type_group string, n_entries bigint, n_submissions bigint, "
    "n_ineffective bigint, mean_effective double"
)
_REVISION_ORDER = ("received_at", "submission_id")
_MIN_ENTRY_BYTES = len('{"discourse":0}')


def stream_submissions(
    spark: SparkSession,
    source: str,
    model: Model,
    folder: str,
    checkpoint: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Score or quarantine each submission exactly once; see ``read_scored_entries`` and ``read_invalid_submissions``.

    Deduplication state is keyed by submission id, or by discourse id when a submission's discourse ids may be hashed.
    On a hash collision the query fails before committing the second entry. Each batch's progress reports the number
    of new valid submissions, new invalid submissions and scored entries.
    """
    raw_submissions = read_file_stream(spark, source, "submissions", settings)
    max_entries = coalesce(octet_length("body"), lit(0)) / _MIN_ENTRY_BYTES
    has_packed_ids = fits_packed_id(col("submission_id"), max_entries)
    packed_rows = _entry_rows(
        without_redeliveries(raw_submissions.where(has_packed_ids)), model
    )
    hashed_rows = _entry_rows(
        without_near_redeliveries(raw_submissions.where(~has_packed_ids)), model
    )
    deduplicated_rows = hashed_rows.groupBy("discourse_id").applyInPandasWithState(
        _deduplicate_discourse_id,
        hashed_rows.schema,
        "submission_id bigint, entry_no bigint",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    # The sink cannot sort the output of a stateful Python operator without a projection in between.
    rows = packed_rows.union(deduplicated_rows).withColumn(
        "outcome", when(valid(), "scores").otherwise("quarantine")
    )
    is_first_entry = col("entry_no") == 1
    rows = observe_counts(
        rows,
        submissions_valid=is_first_entry,
        submissions_invalid=~valid(),
        rows_scored=valid(),
    )
    return append_rows(rows, f"{folder}/entries", checkpoint, settings)


def read_scored_entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_rows(spark, f"{folder}/entries", _SCORED_ENTRIES_SCHEMA, "scores")


def read_invalid_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return read_rows(spark, f"{folder}/entries", _INVALID_SCHEMA, "quarantine")


def stream_latest_submissions(
    spark: SparkSession,
    source: str,
    model: Model,
    folder: str,
    checkpoint: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Maintain the scores of each essay's latest revision; see ``read_latest_submissions``.

    Each batch scores only its latest revision per essay. The overall latest is selected on read, so no state is needed.
    """

    def score_latest_revisions(revisions: DataFrame) -> DataFrame:
        scored = score_entries(
            last_per_key(revisions, ["essay_id"], _REVISION_ORDER), model
        )
        entries = collect_in_order(
            struct("entry_no", "discourse_text", *SCORES), "entry_no"
        ).alias("entries")
        return scored.groupBy("essay_id", "submission_id", "received_at").agg(entries)

    parsed = parse_submissions(read_file_stream(spark, source, "submissions", settings))
    return write_changelog(
        parsed.where(valid()),
        score_latest_revisions,
        f"{folder}/latest",
        checkpoint,
        settings,
    )


def read_latest_submissions(spark: SparkSession, folder: str) -> DataFrame:
    latest = last_per_key(
        read_rows(spark, f"{folder}/latest", _LATEST_SCHEMA),
        ["essay_id"],
        _REVISION_ORDER,
    )
    entries = latest.select("essay_id", *_REVISION_ORDER, inline("entries"))
    return entries.select(
        "essay_id",
        "entry_no",
        "submission_id",
        "received_at",
        "discourse_text",
        *SCORES,
    )


def stream_hourly_scores(
    spark: SparkSession,
    source: str,
    model: Model,
    folder: str,
    checkpoint: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Aggregate volume and scores by UTC hour and discourse type; see ``read_hourly_scores``."""
    parsed = parse_submissions(
        without_redeliveries(read_file_stream(spark, source, "submissions", settings))
    )
    hourly = (
        score_entries(_with_type_groups(parsed), model)
        .groupBy(utc_hour("received_at").alias("hour_start"), "type_group")
        .agg(
            count("*").alias("n_entries"),
            count_if("first_of_group").alias("n_submissions"),
            count_if(top_class() == "Ineffective").alias("n_ineffective"),
            avg("effective").alias("mean_effective"),
        )
    )
    return write_changelog(
        hourly, lambda df: df.repartition(1), f"{folder}/hourly", checkpoint, settings
    )


def read_hourly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest aggregates per hour and type group. ``n_entries`` grows with every update, so it acts as a version."""
    return last_per_key(
        read_rows(spark, f"{folder}/hourly", _HOURLY_SCHEMA),
        ["hour_start", "type_group"],
        ["n_entries"],
    )


def _entry_rows(raw_submissions: DataFrame, model: Model) -> DataFrame:
    """Return one scored row per entry of each valid submission, and one row with ``entry_no`` 0 per invalid submission."""
    parsed = parse_submissions(raw_submissions).withColumn(
        "essay_text", join_lines("entries.discourse_text")
    )
    return with_new_ids(
        score_nested(parsed, ["submission_id"], model).fillna({"entry_no": 0})
    )


def _deduplicate_discourse_id(
    key: tuple, claims: Iterator[pd.DataFrame], holder: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit the first row for a discourse id and drop redeliveries. Raise if a different entry has the same id."""
    for pdf in claims:
        for entry_key in set(
            zip(pdf["submission_id"].tolist(), pdf["entry_no"].tolist(), strict=True)
        ):
            if not holder.exists:
                holder.update(entry_key)
                yield pdf.head(1)
            elif tuple(holder.get) != entry_key:
                raise id_collision(key[0], holder.get[0], entry_key[0])


def _with_type_groups(parsed: DataFrame) -> DataFrame:
    """Add each entry's type group and flag a submission's first entry per group. Counting flags avoids a distinct count."""
    groups = transform("entries.discourse_type", known_type_or_other)
    first_positions = transform(
        array_distinct("_groups"), lambda group: array_position("_groups", group)
    )

    def add_group_fields(entry: Column, group: Column) -> Column:
        is_first = array_contains("_first_entries", entry["entry_no"])
        return entry.withField("type_group", group).withField(
            "first_of_group", is_first
        )

    with_groups = with_columns_computed_once(
        with_columns_computed_once(parsed, _groups=groups),
        _first_entries=first_positions,
    )
    return with_groups.withColumn(
        "entries", zip_with("entries", "_groups", add_group_fields)
    )
