"""End-to-end tests that run the batch jobs through the CLI, from input files to output files."""

from pathlib import Path

import pytest

from argumark.cli import main
from argumark.plans.embeddings import pool_encoder_outputs
from argumark.plans.essays import build_model_text, rebuild_missing_essays
from argumark.plans.exports import fetch_chunk, read_manifest
from argumark.queries.preparation import write_essay_texts
from argumark.queries.statements import load_statement
from argumark.schemas import CLASSES
from argumark.sources.csv_files import CsvError
from argumark.sources.folders import file_stem
from tests.comparison import run_sql
from tests.plain import csv_rows
from tests.samples import RESULT_HEADER, UPLOAD_HEADER, body

SCORABLE_ROWS = 'd1,1234567890E2,"people, ""never""\nstudy",Lead\nd1,000123,NA,wrong\nd3,1234567890E2, reason ,Claim\n'
INVALID_ROWS = "d4,,orphan,Claim\nd5,lost,evidence,Claim\nd6,000123,,Claim\n"
ESSAY = "people should\nstudy"


@pytest.fixture
def run(spark, awkward, tmp_path, output):
    """Return a CLI runner that writes each ``option=content`` argument to a CSV file passed as ``--option``."""
    essay_dir = tmp_path / "essays"
    essay_dir.mkdir()
    (essay_dir / "1234567890E2.txt").write_bytes(ESSAY.replace("\n", "\r\n").encode())
    (essay_dir / "000123.txt").write_text("")

    def run_command(command: str, *flags: str, **files: str) -> None:
        arguments = [command, "--output", output.path, *flags]
        for option, content in files.items():
            (tmp_path / f"{option}.csv").write_text(content)
            arguments += [f"--{option}", str(tmp_path / f"{option}.csv")]
        if command.startswith(("score", "resume")):
            arguments += [
                "--model",
                awkward.path,
                *(["--essays", str(essay_dir)] if "discourses" in files else []),
            ]
        main(arguments)

    return run_command


def numbers(fields: list[str]) -> list[float]:
    return [float(field) for field in fields]


def test_score_corpus_orders_by_essay_and_overwrites_on_rerun(run, output, plain):
    run("score-corpus", discourses=UPLOAD_HEADER + SCORABLE_ROWS + INVALID_ROWS)
    header, *records = csv_rows((output / "predictions").latest())
    assert header == ["discourse_id", *CLASSES]
    assert [record[0] for record in records] == ["d1", "d6", "d1", "d3", "d5"]
    assert numbers(records[0][1:]) == pytest.approx(plain.scores("NA", ""))
    assert numbers(records[2][1:]) == pytest.approx(
        plain.scores('people, "never"\nstudy', ESSAY)
    )
    assert records[1][1:] == records[4][1:] == ["", "", ""]
    quarantined = sorted(
        (output / "quarantine")
        .read()
        .select("pos", "discourse_text", "reason")
        .collect()
    )
    assert quarantined == [
        (4, "orphan", "no_essay_id"),
        (5, "evidence", "no_essay"),
        (6, None, "no_text"),
    ]

    run("score-corpus", "--strict", discourses=UPLOAD_HEADER + SCORABLE_ROWS)
    assert len(csv_rows((output / "predictions").latest())) == 4
    assert (output / "quarantine").read().isEmpty()


def test_malformed_records_are_quarantined_or_fail_in_strict_mode(run, output):
    # Synthetic malformed records: an unquoted comma and an unterminated quote.
    malformed_csv = (
        UPLOAD_HEADER + "d1,000123,Cars, buses,Lead\r\nd2,000123,people,Claim\r"
    )
    malformed_csv += 'd3,000123,"open,Claim\nd4,e,x,Lead\n'
    with pytest.raises(CsvError, match="Record 1 .* long_record"):
        run("score-corpus", "--strict", discourses=malformed_csv)
    assert not Path(output.path).exists()
    run("score-corpus", discourses=malformed_csv)
    assert [
        record[0] for record in csv_rows((output / "predictions").latest())[1:]
    ] == ["d2"]
    assert sorted(
        (output / "quarantine")
        .read()
        .select("record_no", "reason", "raw_record")
        .collect()
    ) == [
        (1, "long_record", "d1,000123,Cars, buses,Lead"),
        (3, "open_quote", 'd3,000123,"open,Claim\nd4,e,x,Lead\n'),
    ]
    run("score-table", discourses=malformed_csv, template="discourse_id\nt1\nt2\nt3\n")
    assert [
        record[0]
        for record in csv_rows((output / "predictions").latest())[1:]
        if record[1]
    ] == ["t2"]


def test_ingested_table_is_scored_against_essay_table(run, awkward, output, plain):
    content = UPLOAD_HEADER + "d1,a.txt,a,b,c\nd2,a.txt,study,Lead\n"
    with pytest.raises(CsvError):
        run("ingest-corpus", "--strict", csv=content)
    assert not Path(output.path).exists()
    run("ingest-corpus", csv=content)
    assert (output / "quarantine").read().select("record_no", "status").collect() == [
        (1, "long_record")
    ]
    run(
        "score-corpus",
        "--discourses",
        (output / "discourses").path,
        "--essays",
        f"{awkward.path}/essay_files.parquet",
    )
    _, (discourse_id, *scores) = csv_rows((output / "predictions").latest())
    assert (discourse_id, numbers(scores)) == (
        "d2",
        pytest.approx(plain.scores("study", "people")),
    )


def test_merged_chunk_results_match_single_run(run, output, tmp_path):
    content = (
        UPLOAD_HEADER
        + SCORABLE_ROWS
        + INVALID_ROWS
        + f"d7,../up,a,Claim\n,{'x' * 300},b,Claim\n"
    )
    run("score-corpus", discourses=content)
    run("split-corpus", discourses=content)
    results = (output / "results").path
    for flags in (
        ["--share", "2", "2"],
        ["--essay-ids", "000123"],
        ["--share", "1", "2"],
    ):
        run(
            "score-chunks",
            "--chunks",
            output.path,
            "--essays",
            str(tmp_path / "essays"),
            "--output",
            results,
            *flags,
        )
    assert csv_rows((output / "results").latest("lost_sample.csv")) == [
        ["discourse_id", *CLASSES],
        ["d5", "", "", ""],
    ]
    run("merge-results", "--results", results)
    assert csv_rows((output / "final").latest("run_id=1")) == csv_rows(
        (output / "predictions").latest()
    )


def test_ensemble_fills_template_in_input_order(run, output, plain):
    run(
        "score-ensemble",
        discourses=UPLOAD_HEADER + SCORABLE_ROWS,
        template=RESULT_HEADER + "t1,0,0,0\nt2,0,0,0\n",
    )
    _, *records = csv_rows((output / "predictions").latest())
    assert [record[0] for record in records] == ["t1", "t2", "d3"]
    assert numbers(records[1][1:]) == pytest.approx(
        sum(plain.scores("NA", "", fold) for fold in range(3)) / 3
    )


def test_fetch_chunk_returns_one_essay_from_split_corpus(run, output):
    run("split-corpus", discourses=UPLOAD_HEADER + INVALID_ROWS)
    run("split-corpus", discourses=UPLOAD_HEADER + SCORABLE_ROWS + "d7,../up,a,Claim\n")
    assert dict(read_manifest(output).drop("chunk_start").collect()) == {
        "../up": 1,
        "000123": 1,
        "1234567890E2": 2,
    }
    chunk_df = fetch_chunk(output, "1234567890E2").select(
        "row_no", "chunk_rows", "discourse_id", "effective"
    )
    assert chunk_df.collect() == [(1, 2, "d1", None), (2, 2, "d3", None)]
    with pytest.raises(KeyError):
        fetch_chunk(output, "lost")


def test_build_load_corpus_replicates_rated_table_and_unions_by_name(run, output):
    rated = "discourse_id,discourse_effectiveness,a\nr1,Adequate,1\nr2,,2\n"
    unrated = "b,discourse_id\n3,u1\n"
    run("build-load-corpus", "--copies", "2", rated=rated, discourses=unrated)
    records = [["r1", "1", ""], ["r2", "2", ""]] * 2 + [["u1", "", "3"]]
    assert csv_rows((output / "corpus").latest()) == [
        ["discourse_id", "a", "b"],
        *records,
    ]
    assert csv_rows((output / "template").latest())[1:] == [
        [record[0], "0", "0", "0"] for record in records
    ]
    with pytest.raises(ValueError, match="discourse_effectiveness"):
        run("build-load-corpus", rated=unrated, discourses=unrated)


def test_merge_and_resume_read_result_files_from_directory(
    spark, run, output, tmp_path
):
    results_dir = tmp_path / "results"
    results_dir.mkdir()
    (results_dir / "000123_sample.csv").write_text(
        "Effective,discourse_id,Adequate,Ineffective\n0.5,d1,0.3,0.2\n"
    )
    run("merge-results", "--results", str(results_dir), "--run-id", "4")
    assert csv_rows((output / "final").latest("run_id=4"))[1:] == [
        ["d1", "0.2", "0.3", "0.5"]
    ]
    run(
        "resume",
        "--results",
        str(results_dir),
        discourses=UPLOAD_HEADER + SCORABLE_ROWS,
    )
    _, reused, *scored = csv_rows((output / "predictions").latest())
    cached = spark.read.parquet(
        (output / "cache").path, recursiveFileLookup=True
    ).collect()
    assert (reused, len(scored)) == (["d1", "0.2", "0.3", "0.5"], 2)
    assert sorted(row.effective for row in cached) == sorted(
        float(row[3]) for row in scored
    )


def test_uploads_and_submissions_can_be_read_from_files(run, output, tmp_path):
    run("score-uploads", uploads=UPLOAD_HEADER + "d,e,people,Lead\n")
    (result_file,) = Path((output / "results").latest()).glob("*.csv")
    (tmp_path / "typed.json").write_text(body("e", "people"))
    run("score-submissions", "--submissions", str(tmp_path))
    assert (
        csv_rows(result_file)[1][1:]
        == csv_rows((output / "predictions").latest())[1][2:]
    )


def test_query_can_be_run_by_name(run, awkward, output):
    run("query", "--name", "null_template", "--data", awkward.path)
    assert (output / "null_template").read().count() == awkward["discourses"].count()


def test_assembled_essays_round_trip_through_files(spark, awkward):
    essays = run_sql(
        awkward.path, load_statement("assemble_essay_terminated")
    ).to_pylist()
    expected = {
        f"{file_stem(essay['essay_id'])}.txt": essay["text_terminated"]
        for essay in essays
    }
    assert dict(write_essay_texts(spark, awkward.path).collect()) == expected


def test_invalid_encoder_outputs_are_quarantined_with_reason(awkward, output):
    pool_encoder_outputs(awkward["encoder_outputs"].filter("output_id < 0"), 8, output)
    quarantined = dict(
        (output / "quarantine").read().select("output_id", "problem").collect()
    )
    reasons = [
        "wrong_width",
        "not_finite",
        "not_finite",
        "wrong_width",
        "bad_mask",
        "bad_mask",
        "null_list",
    ]
    assert quarantined == dict(zip([-2, -3, -4, -5, -6, -7, -9], reasons, strict=True))
