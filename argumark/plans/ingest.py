"""Ingest a corpus from CSV files, either loading or quarantining every record."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from argumark.plans.accounting import RunMetrics, conditions_by_value, write_report
from argumark.schemas import DISCOURSE_COLUMNS, SCORED_COLUMNS
from argumark.sources import csv_files
from argumark.sources.outputs import Output


def ingest_corpus_csv(
    source: DataFrame | str, output: Output, *, strict: bool = False
) -> DataFrame:
    """Load CSV files from a table with the ``uploads`` schema, a directory or a file path, using each file's own header.

    Returns one row per record with ``file`` (upload id or path), ``record_no``, a global ``pos``, the ``status`` from
    ``csv_files.read_csv_records``, and either the discourse columns or the source text as ``raw_record``.
    Writes valid records to ``discourses``, invalid records to ``quarantine``, and a ``report`` of counts by status.
    With ``strict``, the first invalid record raises an error and nothing is written.
    """
    if isinstance(source, str):
        files = csv_files.list_csv_files(output.spark, source)
        records = csv_files.read_csv_records(files, DISCOURSE_COLUMNS, SCORED_COLUMNS)
    else:
        records = csv_files.parse_csv_contents(
            source, "upload_id", DISCOURSE_COLUMNS, SCORED_COLUMNS
        )
    fields = (
        col("fields")[index].alias(name) for index, name in enumerate(DISCOURSE_COLUMNS)
    )
    rows = csv_files.number_records(records).select(
        "file", "record_no", "pos", "status", *fields, "raw_record"
    )
    if strict:
        csv_files.validate_records(rows)
    metrics = RunMetrics()
    error_conditions = conditions_by_value(
        "status", "open_quote", "long_record", "missing_columns", "not_utf8"
    )
    invalid_rows = (
        metrics.count(rows, rows_read=True)
        .filter(~csv_files.loaded())
        .drop(*DISCOURSE_COLUMNS)
    )
    valid_rows = rows.filter(csv_files.loaded()).select("pos", *DISCOURSE_COLUMNS)
    (output / "quarantine").replace(
        metrics.count(invalid_rows, rows_quarantined=True, **error_conditions)
    )
    (output / "discourses").replace(metrics.count(valid_rows, rows_written=True))
    write_report(metrics.totals(), output)
    return rows
