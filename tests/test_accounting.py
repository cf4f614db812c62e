import json
from collections import Counter

import pytest

from argumark.cli import main
from argumark.plans.accounting import RunMetrics, read_report
from argumark.plans.exports import select_chunks, split_corpus_by_essay
from argumark.plans.incremental import (
    merge_result_files,
    resume_corpus_scoring,
    score_chunks,
)
from argumark.plans.ingest import ingest_corpus_csv
from argumark.plans.submissions import score_submissions, submission_responses
from argumark.plans.uploads import admit_uploads, score_uploads, upload_responses
from argumark.queries.statements import load_statement
from argumark.sources.folders import read_result_files
from argumark.sources.tables import table_source_glob
from argumark.streaming.runner import COUNTS_METRIC
from argumark.streaming.submissions import stream_submissions
from argumark.streaming.uploads import stream_uploads
from tests.comparison import run_sql
from tests.execution import count_jobs
from tests.samples import UPLOAD_HEADER, at, body, frame


def expected_value_counts(dataset, query: str, column: str) -> Counter:
    """Run the reference SQL for ``query`` and count the occurrences of each value in ``column``."""
    return Counter(run_sql(dataset.path, load_statement(query))[column].to_pylist())


def test_ingest_counts_records_by_status(awkward, output):
    ingest_corpus_csv(awkward["uploads"], output)
    report = read_report(output)
    statuses = expected_value_counts(awkward, "ingest_corpus_csv", "status")
    assert (report["rows_read"], report["rows_written"]) == (
        statuses.total(),
        statuses.pop("loaded"),
    )
    assert (
        report["rows_quarantined"] == statuses.total() > 0
        and statuses.items() < report.items()
    )


def test_stages_report_zero_counts_for_empty_input(awkward, model, output):
    ingest_corpus_csv(awkward["uploads"].limit(0), output / "ingest")
    split_corpus_by_essay(
        awkward["discourses"].filter("essay_id IS NULL"), output / "split"
    )
    score_chunks(
        select_chunks(output / "split"), awkward.essays(), model, output / "score"
    )
    merge_result_files(awkward["result_files"].limit(0), output / "merge")
    reports = [
        read_report(output / stage) for stage in ("ingest", "split", "score", "merge")
    ]
    assert [list(report.values()) for report in reports] == [
        [0] * n_metrics for n_metrics in (7, 2, 4, 7)
    ]


def test_admit_uploads_counts_by_verdict_without_extra_spark_job(
    spark, awkward, output, monkeypatch
):
    n_jobs_with_metrics = count_jobs(
        spark, lambda: admit_uploads(awkward["uploads"], output)
    )
    report = read_report(output)
    verdicts = expected_value_counts(awkward, "admit_uploads", "verdict")
    assert (report["uploads_read"], report["uploads_accepted"]) == (
        verdicts.total(),
        verdicts.pop("accepted"),
    )
    assert (
        report["uploads_rejected"] == verdicts.total()
        and verdicts.items() < report.items()
    )
    assert report["rows_read"] == report["rows_written"] > 0
    monkeypatch.setattr(RunMetrics, "count", lambda self, df, **metrics: df)
    assert (
        count_jobs(spark, lambda: admit_uploads(awkward["uploads"], output))
        == n_jobs_with_metrics
    )


@pytest.mark.parametrize("job", [score_uploads, upload_responses])
def test_accepted_upload_row_counts_reconcile(awkward, model, output, job):
    job(awkward["uploads"], model, output)
    report = read_report(output)
    scores = expected_value_counts(awkward, "score_uploads", "effective")
    assert (
        report["rows_read"] - report["no_essay_id"]
        == report["rows_written"]
        == scores.total()
    )
    assert report["no_text"] == scores[None] > 0


@pytest.mark.parametrize("job", [score_submissions, submission_responses])
def test_submission_and_entry_counts_reconcile(awkward, model, output, job):
    job(awkward["submissions"], model, output)
    report = read_report(output)
    entries = expected_value_counts(awkward, "score_submissions", "submission_id")
    errors = Counter(row.error for row in (output / "quarantine").read().collect())
    assert (
        report["submissions_read"]
        == awkward["submissions"].select("submission_id").distinct().count()
    )
    assert (
        report["submissions_valid"]
        == len(entries)
        == report["submissions_read"] - report["submissions_invalid"]
    )
    assert (
        report["submissions_invalid"] == errors.total()
        and errors.items() < report.items()
    )
    assert report["rows_read"] == report["rows_written"] == entries.total()


@pytest.mark.parametrize(
    ("job", "table"), [(score_uploads, "uploads"), (score_submissions, "submissions")]
)
def test_scoring_jobs_report_zero_counts_for_empty_input(
    awkward, model, output, job, table
):
    job(awkward[table].limit(0), model, output)
    assert set(read_report(output).values()) == {0}


def test_cli_prints_report(spark, awkward, output, tmp_path, capsys):
    (tmp_path / "upload.csv").write_text(
        UPLOAD_HEADER + "a,e,people,Lead\nb,e,,Lead\nc,,study,Lead\n"
    )
    main(
        [
            "score-uploads",
            f"--uploads={tmp_path}",
            f"--model={awkward.path}",
            f"--output={output.path}",
        ]
    )
    report = {
        name: count
        for name, count in json.loads(capsys.readouterr().out).items()
        if count
    }
    row_counts = {
        "rows_read": 3,
        "no_essay_id": 1,
        "no_text": 1,
        "rows_scored": 1,
        "rows_written": 2,
    }
    assert report == {"uploads_read": 1, "uploads_accepted": 1} | row_counts


def test_submission_stream_counts_per_batch_and_excludes_duplicates(
    spark, model, output, tmp_path
):
    source, counts = str(tmp_path / "source"), []
    initial_rows = [
        (1, at(0), body("e", "a", "b")),
        (-2, at(0), body("e", "c")),
        (3, at(0), "{"),
    ]
    for batch in (initial_rows * 2, [*initial_rows, (4, at(1), body("f", "d"))]):
        frame(spark, "submissions", batch).write.parquet(source, "append")
        query = stream_submissions(
            spark, source, model, output.path, str(tmp_path / "checkpoint")
        )
        query.awaitTermination()
        counts.append(query.lastProgress.observedMetrics[COUNTS_METRIC].asDict())
    assert counts == [
        {"submissions_valid": 2, "submissions_invalid": 1, "rows_scored": 3},
        {"submissions_valid": 1, "submissions_invalid": 0, "rows_scored": 1},
    ]


def test_upload_stream_counts_match_batch_job(spark, awkward, model, output, tmp_path):
    source = table_source_glob(awkward.path, "uploads")
    pipeline = stream_uploads(
        spark, source, model, str(tmp_path / "stream"), str(tmp_path / "checkpoint")
    )
    pipeline.awaitTermination()
    score_uploads(awkward["uploads"], model, output)
    counts = pipeline.queries[0].lastProgress.observedMetrics[COUNTS_METRIC].asDict()
    assert min(counts.values()) > 0 and counts.items() < read_report(output).items()
