"""Jobs that process uploaded CSV files from the ``uploads`` table or ``sources.folders.read_upload_files``.

Every job writes rejected uploads to ``quarantine``. Loads append to the tables without modifying other uploads' rows;
use ``read_latest_loads(table, "upload_id")`` to deduplicate uploads that were loaded more than once.

Jobs that validate uploads also write a ``report``, which counts uploads by verdict and accounts for every record in
the accepted uploads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_size,
    coalesce,
    col,
    isnull,
    struct,
    when,
)

from argumark.functions.csv import format_line
from argumark.functions.scores import score_columns
from argumark.functions.text import join_terminated_lines
from argumark.models.model import Model
from argumark.operators.csv_content import parse_csv_content, is_well_formed
from argumark.operators.ordering import collect_in_order
from argumark.operators.responses import with_response, write_responses
from argumark.operators.uploads import (
    DEFAULT_RULES,
    UploadRules,
    accepted,
    rejected_uploads,
    rejection_message,
    score_upload_essays,
    upload_essays,
    upload_records,
    validate_uploads,
)
from argumark.plans.accounting import RunMetrics, conditions_by_value, write_report
from argumark.schemas import CLASSES, DISCOURSE_COLUMNS, SCORES
from argumark.session import materialize
from argumark.sources.csv_files import score_output_columns
from argumark.sources.folders import write_text_files
from argumark.sources.loads import append_load
from argumark.sources.outputs import Output


def scan_upload_rows(uploads: DataFrame, output: Output) -> DataFrame:
    """Return the records of all well-formed uploads as one table, without header checks or further validation."""
    parsed = parse_csv_content(uploads, DISCOURSE_COLUMNS)
    parsed = materialize(
        parsed.withColumn("content", when(~is_well_formed(), col("content")))
    )
    append_load(
        parsed.filter(~is_well_formed()).drop("header", "records"),
        output / "quarantine",
    )
    return upload_records(parsed.filter(is_well_formed()))


def admit_uploads(
    uploads: DataFrame, output: Output, rules: UploadRules = DEFAULT_RULES
) -> DataFrame:
    """Validate the uploads, append the accepted uploads' records to ``records``, and return each upload's verdict."""
    validated, metrics = _ingest_uploads(uploads, output, rules)
    append_load(
        metrics.count(upload_records(validated), rows_written=True), output / "records"
    )
    write_report(metrics.totals(), output)
    return validated.select(
        "upload_id", "file_name", "verdict", "n_records", "n_essays"
    )


def score_uploads(
    uploads: DataFrame, model: Model, output: Output, rules: UploadRules = DEFAULT_RULES
) -> DataFrame:
    """Score the accepted uploads, assembling each essay's context from its own records.

    Writes the contexts to ``essays``, and each upload's CSV to ``(output / "results").latest("<upload_id>.csv")``.
    """
    validated, metrics = _ingest_uploads(uploads, output, rules)
    essays = upload_essays(validated)
    append_load(essays.select("upload_id", "essay_id", "essay_text"), output / "essays")
    has_scores = col(SCORES[0]).isNotNull()
    scored = materialize(
        metrics.count(
            score_upload_essays(essays, model),
            rows_scored=has_scores,
            rows_written=True,
        )
    )

    line = format_line([col("discourse_id"), *score_columns()])
    lines = array_prepend(
        coalesce("rows", array()), ",".join(["discourse_id", *CLASSES])
    )
    files = _with_scored_rows(validated.filter(accepted()), scored, line).withColumn(
        "csv", join_terminated_lines(lines)
    )
    write_text_files(files, "upload_id", "csv", ".csv", output / "results", full=False)
    write_report(metrics.totals(), output)
    return scored


def upload_responses(
    uploads: DataFrame, model: Model, output: Output, rules: UploadRules = DEFAULT_RULES
) -> DataFrame:
    """Build a response for each upload with its scored rows or its rejection reason, and write ``responses``."""
    validated, metrics = _ingest_uploads(uploads, output, rules)
    scored = score_upload_essays(upload_essays(validated), model)
    validation_results = validated.select(
        "upload_id", rejection_message(rules).alias("error")
    )
    response_rows = with_response(
        _with_scored_rows(
            validation_results, scored, struct("discourse_id", *score_output_columns())
        )
    )
    responses = response_rows.select(
        "upload_id", "status", "error", "n_rows", "response"
    )
    responses = materialize(metrics.count(responses, rows_written=col("n_rows")))
    write_responses(responses, "upload_id", output / "responses")
    write_report(metrics.totals(), output)
    return responses


def _ingest_uploads(
    uploads: DataFrame, output: Output, rules: UploadRules
) -> tuple[DataFrame, RunMetrics]:
    metrics = RunMetrics()
    records_without_text = F.filter(
        "records",
        lambda record: record["essay_id"].isNotNull()
        & record["discourse_text"].isNull(),
    )
    validated = metrics.count(
        validate_uploads(uploads, rules),
        uploads_read=True,
        uploads_accepted=accepted(),
        rows_read=array_size("records"),
        no_essay_id=array_size(F.filter("records.essay_id", isnull)),
        no_text=array_size(records_without_text),
    )
    validated = materialize(validated)
    rejection_conditions = conditions_by_value(
        "verdict", "malformed", "missing_columns", "invalid_types", "too_many_essays"
    )
    append_load(
        metrics.count(
            rejected_uploads(validated), uploads_rejected=True, **rejection_conditions
        ),
        output / "quarantine",
    )
    return validated, metrics


def _with_scored_rows(
    uploads: DataFrame, scored: DataFrame, row_expr: Column
) -> DataFrame:
    """Add each upload's scored ``rows`` as an ordered array, bounded in size since they came from one column value."""
    rows_by_upload = scored.groupBy("upload_id").agg(
        collect_in_order(row_expr, "out_pos").alias("rows")
    )
    return uploads.join(rows_by_upload, "upload_id", "left")
