"""Streaming corpus scoring for discourses and essay files that arrive independently.

Either side can arrive first, with unbounded delay. A stream-stream join would therefore keep every discourse in state
indefinitely and send all rows of an essay to one task. Instead, only essays and early-arriving discourses are stored,
in two bucketed tables, so a small micro-batch reads only the buckets that contain its essays.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from argumark.models.model import Model
from argumark.operators.essays import (
    join_essays,
    essays_from_files,
    filter_referenced_essays,
    filter_with_text,
)
from argumark.operators.ordering import last_per_key
from argumark.operators.scoring import encode_essay_contexts, with_scores
from argumark.operators.templates import union_tables
from argumark.schemas import SCORE_FIELDS
from argumark.session import materialize
from argumark.sources.bucketed import BucketedTable, bucketed_table
from argumark.streaming.runner import (
    DEFAULT_SETTINGS,
    StreamSettings,
    read_file_stream,
    for_each_batch,
)

_ROW_COLUMNS = ("pos", "essay_id", "discourse_id", "discourse_text")
_PENDING_SCHEMA = "pos bigint, essay_id string, discourse_id string, discourse_text string, batch string"
_SCORED_SCHEMA = f"pos bigint, essay_id string, discourse_id string, {SCORE_FIELDS}"
_CONTEXTS_SCHEMA = "essay_id string, context binary, batch string"


class _Tables(NamedTuple):
    early: BucketedTable
    known: BucketedTable
    scores: BucketedTable


def stream_corpus_scoring(
    spark: SparkSession,
    discourse_source: str,
    essay_source: str,
    model: Model,
    folder: str,
    checkpoint: str,
    settings: StreamSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Score each discourse once its essay is available; see ``read_corpus_scores`` and ``read_pending_discourses``.

    Source files use the ``discourses`` and ``essay_files`` table schemas. An essay redelivered in a later batch is
    ignored. Essays are stored tokenized, so a restart must use the same tokenizer.
    """
    discourses = filter_with_text(
        read_file_stream(spark, discourse_source, "discourses", settings)
    )
    essays = essays_from_files(
        read_file_stream(spark, essay_source, "essay_files", settings)
    )
    contexts = encode_essay_contexts(essays, model, keep=["modified_at"]).select(
        "essay_id", "context", "modified_at"
    )
    tables = _open_tables(spark, folder, settings.buckets)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        incoming = materialize(batch_df)
        is_essay = col("pos").isNull()
        essay_rows = incoming.filter(is_essay).select(*contexts.columns)
        incoming_contexts = last_per_key(
            essay_rows, ["essay_id"], ["modified_at", "context"]
        ).drop("modified_at")
        _join_and_score_batch(
            incoming.filter(~is_essay).select(*_ROW_COLUMNS),
            incoming_contexts,
            batch_label,
            model,
            tables,
        )

    return for_each_batch(
        union_tables(discourses.select(*_ROW_COLUMNS), contexts),
        process_batch,
        checkpoint,
        settings,
    )


def read_corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per scored discourse. Bucketing by ``pos`` avoids a shuffle when deduplicating replayed rows."""
    return _open_tables(spark, folder).scores.read().dropDuplicates(["pos"])


def read_pending_discourses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the discourses whose essay file has not arrived yet."""
    early_table, contexts_table, _ = _open_tables(spark, folder)
    return (
        join_essays(
            early_table.read(), contexts_table.read().select("essay_id"), "left_anti"
        )
        .select(*_ROW_COLUMNS)
        .distinct()
    )


def _open_tables(
    spark: SparkSession, folder: str, n_buckets: int | None = None
) -> _Tables:
    return _Tables(
        bucketed_table(
            spark, f"{folder}/early", "essay_id", _PENDING_SCHEMA, n_buckets
        ),
        bucketed_table(
            spark, f"{folder}/contexts", "essay_id", _CONTEXTS_SCHEMA, n_buckets
        ),
        bucketed_table(spark, f"{folder}/scores", "pos", _SCORED_SCHEMA, n_buckets),
    )


def _join_and_score_batch(
    discourses: DataFrame,
    incoming_contexts: DataFrame,
    batch_label: str,
    model: Model,
    tables: _Tables,
) -> None:
    """Score the batch's discourses whose essay is available, plus pending discourses whose essay just arrived.

    Stored rows are tagged with the batch label, so a replay ignores its earlier writes and produces the same result.
    """
    is_current_batch = col("batch") == batch_label
    essay_ids = discourses.select("essay_id").union(
        incoming_contexts.select("essay_id")
    )
    stored_contexts = filter_referenced_essays(
        tables.known.read(essay_ids), essay_ids
    ).filter(~is_current_batch)
    combined_contexts = stored_contexts.unionByName(
        incoming_contexts.withColumn("batch", lit(batch_label))
    )
    contexts = materialize(
        last_per_key(combined_contexts, ["essay_id"], [~is_current_batch])
    )
    new_contexts = contexts.filter(is_current_batch)
    matched_pending = join_essays(
        tables.early.read(new_contexts).filter(~is_current_batch),
        new_contexts.select("essay_id"),
        "left_semi",
    )
    candidates = matched_pending.select(*_ROW_COLUMNS).distinct().union(discourses)
    tables.scores.append(
        with_scores(join_essays(candidates, contexts.drop("batch"), "inner"), model)
    )
    tables.known.append(new_contexts)
    tables.early.append(
        join_essays(discourses, contexts, "left_anti").withColumn(
            "batch", lit(batch_label)
        )
    )
