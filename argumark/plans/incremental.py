"""Jobs on stored results: write per-essay files, merge them, resume an interrupted run and rescore changed essays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct, when

from argumark.functions.csv import format_line
from argumark.functions.scores import score_columns
from argumark.models.model import Model
from argumark.operators import results
from argumark.operators.csv_content import is_well_formed
from argumark.operators.essays import filter_with_essay_id
from argumark.operators.ordering import (
    range_sort,
    last_per_key,
    number_by_pos,
    number_rows,
    renumber_per_group,
)
from argumark.operators.pruning import prune_by_keys
from argumark.operators.score_cache import KEY, ScoreCache
from argumark.operators.scoring import (
    scorable,
    score_discourses,
    with_contexts,
    with_scores,
)
from argumark.operators.skew import salted_join
from argumark.operators.templates import union_tables
from argumark.plans.accounting import RunMetrics, conditions_by_value, write_report
from argumark.plans.corpus import write_predictions
from argumark.schemas import RESULT_SUFFIX, SCORE_FIELDS, SCORED_COLUMNS, SCORES
from argumark.session import collect_bounded, materialize, materialize_split
from argumark.sources.csv_files import score_output_columns, write_csv_partitions
from argumark.sources.folders import write_text_files
from argumark.sources.loads import LOAD_ID, append_load, read_loads
from argumark.sources.outputs import Output

# An essay's current rows are those of its latest version, ordered by ``place``. A version may have no rows.
_VERSIONS_SCHEMA = "essay_id string, version struct<as_of timestamp, write_id bigint>"
_VERSIONED_ROWS_SCHEMA = (
    f"{_VERSIONS_SCHEMA}, place bigint, discourse_id string, {SCORE_FIELDS}"
)

_MAX_RUNS = 100_000


def score_chunks(
    chunks: DataFrame, essays: DataFrame, model: Model, result_files: Output
) -> str:
    """Score each chunk and write it as ``<essay_id>_sample.csv``, with null scores for unscorable rows.

    ``chunks`` is any subset of the rows from ``exports.select_chunks``. Files are written to a new version of
    ``result_files``, whose path is returned, and supersede earlier files for the same essays only. The ``report``
    counts this call's rows by status. Scores are materialized before being sorted into files, so losing an executor
    does not rerun inference.
    """
    metrics = RunMetrics()
    scored = score_discourses(chunks.select("pos", *SCORED_COLUMNS), essays, model)
    status_conditions = {
        "rows_scored": col("status") == "scored",
        **conditions_by_value("status", "no_essay", "no_text"),
    }
    scored = materialize(
        metrics.count(
            scored.drop("discourse_text"), rows_read=True, **status_conditions
        )
    )
    line = concat(format_line([col("discourse_id"), *score_columns()]), lit("\n"))
    header = ",".join(results.RESULT_COLUMNS) + "\n"
    output_dir = write_text_files(
        scored,
        "essay_id",
        line,
        RESULT_SUFFIX,
        result_files,
        order=["pos"],
        header=header,
        full=False,
    )
    write_report(metrics.totals(), result_files)
    return output_dir


def merge_result_files(result_files: DataFrame, output: Output) -> DataFrame:
    """Merge each run's latest file per essay into one table, ordered by essay and record.

    Writes ``quarantine`` and, per run, the CSV directory ``(output / "final").latest("run_id=<id>")``.
    Partitions for runs absent from ``result_files`` are left unchanged. The ``report`` counts input files (usable,
    malformed, or without an essay id in the name) and, across all runs, essays written, rows written and incomplete rows.
    """
    metrics = RunMetrics()
    has_essay_id = col("essay_id").isNotNull()
    parsed = metrics.count(
        results.parse_result_files(result_files),
        files_read=True,
        files_usable=is_well_formed() & has_essay_id,
        files_malformed=~is_well_formed(),
        other_name=is_well_formed() & ~has_essay_id,
    )
    parsed = materialize(parsed)
    (output / "quarantine").replace(results.filter_malformed_results(parsed))
    latest_files = results.get_latest_results(parsed, ("run_id", "essay_id")).drop(
        *results.WRITE_ORDER
    )
    ordered = number_rows(
        results.explode_result_records(latest_files),
        ["run_id", "essay_id", "record_no"],
        "out_pos",
    )
    output_conditions = {
        "essays_written": col("record_no") == 1,
        "rows_written": True,
        "rows_incomplete": ~results.has_valid_scores(),
    }
    final = metrics.count(ordered, **output_conditions).sortWithinPartitions(
        "run_id", "out_pos"
    )
    final = final.select("run_id", "discourse_id", *score_output_columns())
    runs = collect_bounded(
        result_files.select("run_id").distinct(), _MAX_RUNS, "The list of runs"
    )
    write_csv_partitions(final, output / "final", "run_id", runs["run_id"].to_pylist())
    write_report(metrics.totals(), output)
    merged = renumber_per_group(ordered, "run_id", "out_pos")
    return merged.select(
        "run_id", "out_pos", "essay_id", "record_no", "discourse_id", *SCORES
    )


def resume_corpus_scoring(
    discourses: DataFrame,
    essays: DataFrame,
    result_files: DataFrame,
    model: Model,
    output: Output,
    *,
    rows_per_commit: int | None = None,
    cache_path: str | None = None,
) -> DataFrame:
    """Resume an interrupted run, setting ``status`` to ``reused`` (from ``result_files``), ``scored`` or ``unscorable``.

    New scores are committed in batches of about ``rows_per_commit`` to the ``ScoreCache`` at ``cache_path`` (default:
    ``cache`` under the output), so this job is itself resumable. The cache is keyed by model input, so a row whose
    position or id has changed is still a cache hit. Also writes the merged ``predictions`` (CSV) and a ``report``
    with row counts by status and the number of ``new_inputs`` that required inference.
    """
    is_reused = col("reused").isNotNull()
    id_cols = ("pos", "essay_id", "discourse_id")
    reused, pending = materialize_split(
        _with_reused_scores(discourses, result_files), is_reused, "resume-rows"
    )
    cache = ScoreCache(output.spark, cache_path or (output / "cache").path, model)
    scored, n_new_inputs = cache.score(
        with_contexts(pending.drop("reused"), essays, model), rows_per_commit
    )
    status = when(col(KEY).isNull(), "unscorable").otherwise("scored").alias("status")
    reused = reused.select(*id_cols, lit("reused").alias("status"), "reused.*")
    metrics = RunMetrics()
    merged = materialize(reused.union(scored.select(*id_cols, status, *SCORES)))
    status_conditions = {
        f"rows_{name}": col("status") == name
        for name in ("reused", "scored", "unscorable")
    }
    ordered = metrics.count(
        range_sort(merged, ["essay_id", "pos"]), rows_written=True, **status_conditions
    )
    write_predictions(ordered, output / "predictions")
    write_report(metrics.totals() | {"new_inputs": n_new_inputs}, output)
    return merged


def rescore_changed_essays(
    discourses: DataFrame,
    essays: DataFrame,
    result_files: DataFrame,
    model: Model,
    output: Output,
) -> DataFrame:
    """Score essays that have no result yet (``new``) or were modified after their latest result (``changed``).

    Appends unprocessed result files and the new scores to the persistent ``results`` table; read it with
    ``read_current_results``. Rows are written first and become visible only once their version is committed, so updates
    are atomic per essay even if the run is interrupted. Returns the newly scored rows, so a rerun returns none.
    """
    table = output / "results"
    stored_versions = _get_current_versions(
        read_loads(table / "versions", _VERSIONS_SCHEMA)
    )
    new_files = materialize(_filter_newer_files(result_files, stored_versions))
    pending = materialize(
        _find_essays_to_rescore(
            essays,
            _get_current_versions(
                new_files.select("essay_id", "version").union(stored_versions)
            ),
        )
    )
    pending_texts = prune_by_keys(essays, pending).join(pending, "essay_id")
    scored = with_scores(
        scorable(
            prune_by_keys(discourses, pending),
            pending_texts,
            model,
            keep=("reason", "version"),
        ),
        model,
    )
    scored = materialize(
        scored.select("pos", "essay_id", "discourse_id", "reason", *SCORES, "version")
    )
    changed = pending.filter(col("reason") == "changed")
    new_versions = union_tables(
        *(df.select("essay_id", "version") for df in (scored, changed, new_files))
    )
    if not new_versions.isEmpty():
        new_rows = union_tables(
            scored.withColumnRenamed("pos", "place").drop("reason"),
            results.explode_result_records(new_files).withColumnRenamed(
                "record_no", "place"
            ),
        )
        load_id = append_load(new_rows, table / "rows")
        append_load(new_versions.distinct(), table / "versions", load_id)
    return scored.drop("version")


def read_current_results(output: Output) -> DataFrame:
    """The table that ``rescore_changed_essays`` keeps: ``essay_id, place, discourse_id`` and the scores."""
    table = output / "results"
    order_cols = ["version", LOAD_ID]
    current_versions = last_per_key(
        read_loads(table / "versions", _VERSIONS_SCHEMA), ["essay_id"], order_cols
    )
    return salted_join(
        read_loads(table / "rows", _VERSIONED_ROWS_SCHEMA),
        current_versions,
        ["essay_id", *order_cols],
        "place",
    ).drop(*order_cols)


def _get_current_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("essay_id").agg(F.max("version").alias("current"))


def _filter_newer_files(result_files: DataFrame, versions: DataFrame) -> DataFrame:
    """Return ``essay_id, version, records`` for each essay's latest file, if newer than any entry in ``versions``."""
    version = struct(col("written_at").alias("as_of"), "write_id")
    return (
        results.get_latest_results(results.parse_result_files(result_files))
        .join(versions, "essay_id", "left")
        .filter(col("current").isNull() | (version > col("current")))
        .select("essay_id", version.alias("version"), "records")
    )


def _find_essays_to_rescore(essays: DataFrame, versions: DataFrame) -> DataFrame:
    """Return ``essay_id, reason`` and the new ``version`` for essays whose entry in ``versions`` is missing or stale."""
    is_new = col("current").isNull()
    version = struct(
        col("modified_at").alias("as_of"), lit(None).cast("long").alias("write_id")
    )
    return (
        essays.join(versions, "essay_id", "left")
        .filter(is_new | (col("modified_at") > col("current.as_of")))
        .select(
            "essay_id",
            when(is_new, "new").otherwise("changed").alias("reason"),
            version.alias("version"),
        )
    )


def _with_reused_scores(discourses: DataFrame, result_files: DataFrame) -> DataFrame:
    """Add existing scores from ``result_files`` as ``reused``, and null out the text of rows that have them."""
    numbered = number_by_pos(
        filter_with_essay_id(discourses).select("pos", *SCORED_COLUMNS),
        "essay_id",
        "record_no",
    )
    records = results.explode_result_records(
        results.get_latest_results(results.parse_result_files(result_files))
    )
    join_keys = ["essay_id", "record_no", "discourse_id"]
    reused = records.filter(results.has_valid_scores()).select(
        *join_keys, struct(*SCORES).alias("reused")
    )
    return (
        numbered.join(reused.hint("merge"), join_keys, "left")
        .withColumn(
            "discourse_text", when(col("reused").isNull(), col("discourse_text"))
        )
        .select("pos", *SCORED_COLUMNS, "reused")
    )
