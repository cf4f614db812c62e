"""Jobs that process essays from the ``submissions`` table.

Every job writes invalid submissions to ``quarantine`` and produces a ``report``. The report counts deduplicated
submissions by error type, along with the entries read and written.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, struct, when

from argumark.models.model import Model
from argumark.operators.ordering import collect_in_order, range_sort
from argumark.operators.responses import with_response, write_responses
from argumark.operators.submissions import (
    hashed_ids,
    invalid_submissions,
    parse_submissions,
    require_distinct_ids,
    score_entries,
    submission_entries,
    submission_essays,
    valid,
    without_redeliveries,
)
from argumark.plans.accounting import RunMetrics, conditions_by_value, write_report
from argumark.schemas import DISCOURSE_COLUMNS, SCORES
from argumark.session import materialize
from argumark.sources.csv_files import score_output_columns, write_csv
from argumark.sources.outputs import Output

_ENTRY_KEY = ("submission_id", "entry_no")


def scan_submissions(submissions: DataFrame, output: Output) -> DataFrame:
    """Flatten the valid submissions into the standard discourse columns, one row per entry."""
    parsed, metrics = _ingest_submissions(submissions, output)
    write_report(metrics.totals(), output)
    return submission_entries(parsed).select(
        *_ENTRY_KEY, "received_at", *DISCOURSE_COLUMNS
    )


def score_submissions(
    submissions: DataFrame, model: Model, output: Output
) -> DataFrame:
    """Score every entry of each valid submission.

    Writes ``discourses`` (the entries with their new ids), ``essays`` (the contexts) and ``predictions`` (CSV).
    """
    parsed, metrics = _ingest_submissions(submissions, output)
    require_distinct_ids(hashed_ids(parsed))
    (output / "essays").replace(
        submission_essays(parsed).select("submission_id", "essay_id", "essay_text")
    )
    scored = materialize(score_entries(parsed, model, in_place=True))
    (output / "discourses").replace(scored.select(*_ENTRY_KEY, *DISCOURSE_COLUMNS))
    predictions = range_sort(scored, _ENTRY_KEY).select(
        "discourse_id", "discourse_text", *score_output_columns()
    )
    write_csv(metrics.count(predictions, rows_written=True), output / "predictions")
    write_report(metrics.totals(), output)
    return scored.select(
        *_ENTRY_KEY, "essay_id", "discourse_id", "discourse_text", *SCORES
    )


def submission_responses(
    submissions: DataFrame, model: Model, output: Output
) -> DataFrame:
    """Build a response for each submission with its scored entries or its error, and write ``responses``."""
    parsed, metrics = _ingest_submissions(submissions, output)
    require_distinct_ids(hashed_ids(parsed))
    entry_struct = struct("discourse_id", "discourse_text", *score_output_columns())
    scored_entries = (
        score_entries(parsed, model)
        .groupBy("submission_id")
        .agg(collect_in_order(entry_struct, "entry_no").alias("rows"))
    )
    response_rows = with_response(
        parsed.join(scored_entries, "submission_id", "left"), "essay_id"
    )
    responses = response_rows.select(
        "submission_id", "status", "essay_id", "error", "n_rows", "response"
    )
    responses = materialize(metrics.count(responses, rows_written=col("n_rows")))
    write_responses(responses, "submission_id", output / "responses")
    write_report(metrics.totals(), output)
    return responses


def _ingest_submissions(
    submissions: DataFrame, output: Output
) -> tuple[DataFrame, RunMetrics]:
    metrics = RunMetrics()
    parsed = parse_submissions(without_redeliveries(submissions))
    n_entries = when(valid(), array_size("entries"))
    parsed = materialize(
        metrics.count(
            parsed,
            submissions_read=True,
            submissions_valid=valid(),
            rows_read=n_entries,
        )
    )
    error_conditions = conditions_by_value(
        "error", "invalid_json", "no_essay_id", "no_entries", "bad_entry"
    )
    (output / "quarantine").replace(
        metrics.count(
            invalid_submissions(parsed), submissions_invalid=True, **error_conditions
        )
    )
    return parsed, metrics
