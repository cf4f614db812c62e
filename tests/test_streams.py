"""Test each stream with out-of-order input files, a mid-batch failure, a batch replay and restarts.

The last input file is backdated by a month to simulate a backfill.
"""

import os
import random
import shutil
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from argumark.functions import ids
from argumark.operators.results import filter_malformed_results, parse_result_files
from argumark.queries.statements import load_statement
from argumark.sources.outputs import Output
from argumark.sources.storage import Storage
from argumark.streaming import corpus, results, sessions, submissions, uploads
from argumark.streaming.runner import (
    StreamSettings,
    append_rows,
    read_file_stream,
    read_rows,
)
from tests.comparison import assert_same_rows, run_sql
from tests.samples import RESULT_HEADER, UPLOAD_HEADER, at, body, frame

ONE_FILE_PER_BATCH = StreamSettings(max_batch_bytes=1)


@pytest.fixture
def folder(output, monkeypatch) -> str:
    """Return the sink path and disable ``Output.commit``, since streams must not use versioned batch outputs."""
    monkeypatch.delattr(Output, "commit")
    return output.path


@pytest.fixture
def feed(spark, awkward, tmp_path, folder):
    def write_shard(table: str, shard: int) -> Path:
        rows = pq.read_table(f"{awkward.path}/{table}.parquet")
        file = tmp_path / table / f"{shard}.parquet"
        permutation = random.Random(table).sample(range(rows.num_rows), rows.num_rows)
        file.parent.mkdir(exist_ok=True)
        pq.write_table(rows.take(permutation[shard::3]), file)
        return file

    def run(job, tables: list[str], *inputs, corrupt_input: bool = True) -> None:
        def run_to_completion(checkpoint: str) -> None:
            sources = (str(tmp_path / table) for table in tables)
            job(
                spark,
                *sources,
                *inputs,
                folder,
                str(tmp_path / checkpoint),
                ONE_FILE_PER_BATCH,
            ).awaitTermination()

        def ignore_last_commit(parent: str, names: list[str]) -> list[str]:
            last_batch_id = (
                max(filter(str.isdigit, names), default="")
                if Path(parent).name == "commits"
                else ""
            )
            return [last_batch_id, f".{last_batch_id}.crc"]

        for table in tables:
            write_shard(table, 0)
            second_file = write_shard(table, 1)
        if corrupt_input:
            second_file.write_bytes(
                b"Damaged for the test, so that the second batch fails."
            )
        with pytest.raises(
            StreamingQueryException, match="FAILED_READ_FILE|stopped for the test"
        ):
            run_to_completion("checkpoint")
        write_shard(tables[-1], 1)
        run_to_completion("checkpoint")
        # Simulate a stream that stopped after writing its last batch but before committing it, forcing a replay.
        shutil.copytree(
            tmp_path / "checkpoint", tmp_path / "stopped", ignore=ignore_last_commit
        )
        run_to_completion("stopped")
        for table in tables:
            os.utime(write_shard(table, 2), (0, time.time() - 30 * 86_400))
        run_to_completion("stopped")

    return run


@pytest.fixture
def expect(spark, awkward, folder):
    return lambda reader, name: assert_same_rows(
        reader(spark, folder), run_sql(awkward.path, load_statement(name))
    )


def test_submissions_are_scored_exactly_once(
    spark, feed, expect, awkward, model, folder
):
    feed(submissions.stream_submissions, ["submissions"], model)
    committed_file = next(Path(folder).glob("entries/outcome=scores/*.parquet"))
    shutil.copy(
        committed_file, committed_file.with_name("part-of-a-failed-attempt.parquet")
    )
    expect(submissions.read_scored_entries, "stream_submissions")
    scored_ids = (
        submissions.read_scored_entries(spark, folder)
        .select("submission_id")
        .distinct()
    )
    processed_ids = scored_ids.union(
        submissions.read_invalid_submissions(spark, folder).select("submission_id")
    )
    assert_same_rows(
        processed_ids, awkward["submissions"].select("submission_id").distinct()
    )


def test_keeps_latest_revision_regardless_of_arrival_order(feed, expect, model):
    feed(submissions.stream_latest_submissions, ["submissions"], model)
    expect(submissions.read_latest_submissions, "stream_latest_submissions")


def test_late_submissions_are_aggregated_by_event_time_hour(feed, expect, model):
    feed(submissions.stream_hourly_scores, ["submissions"], model)
    expect(submissions.read_hourly_scores, "stream_hourly_scores")


def test_sessions_are_independent_of_arrival_order(feed, expect):
    feed(sessions.stream_revision_sessions, ["submissions"])
    expect(sessions.read_revision_sessions, "stream_revision_sessions")


def test_uploads_are_recorded_in_ledger_exactly_once(
    spark, feed, expect, model, folder
):
    feed(uploads.stream_uploads, ["uploads"], model)
    expect(uploads.read_ledger, "stream_uploads")
    expect(uploads.read_scored_records, "score_uploads")
    rejected = (
        uploads.read_rejected_uploads(spark, folder)
        .dropna()
        .select("upload_id", "verdict")
    )
    assert_same_rows(
        rejected,
        uploads.read_ledger(spark, folder).filter("verdict <> 'accepted'")[
            rejected.columns
        ],
    )


def test_ledger_reflects_new_scores_while_both_streams_are_active(
    spark, model, folder, tmp_path
):
    (source := tmp_path / "source").mkdir()
    chain = uploads.stream_uploads(
        spark,
        str(source),
        model,
        folder,
        f"{folder}/progress",
        StreamSettings("0 seconds"),
    )
    try:
        upload = (
            1,
            "a.csv",
            at(0),
            UPLOAD_HEADER + "d,e,people,Lead\nd,f,study,Claim\n",
        )
        frame(spark, "uploads", [upload]).write.parquet(str(source), "append")
        for query in chain.queries:
            query.processAllAvailable()
    finally:
        chain.stop()
    assert uploads.read_ledger(spark, folder).select(
        "verdict", "n_scored"
    ).collect() == [("accepted", 2)]


def test_upsert_keeps_latest_result_file_regardless_of_arrival_order(
    spark, feed, expect, awkward, folder
):
    feed(results.stream_result_upserts, ["result_files"])
    expect(results.read_current_records, "stream_result_upserts")
    malformed = filter_malformed_results(parse_result_files(awkward["result_files"]))
    assert_same_rows(results.read_malformed_files(spark, folder), malformed)


def test_run_progress_is_independent_of_arrival_order(feed, expect, awkward):
    feed(results.stream_run_progress, ["result_files"], awkward["discourses"])
    expect(results.read_run_progress, "stream_run_progress")


def test_read_rows_makes_no_per_batch_storage_calls(
    spark, folder, tmp_path, monkeypatch
):
    (source := tmp_path / "source").mkdir()
    for doc_id in range(200):
        pq.write_table(pa.table({"doc_id": [doc_id]}), source / f"{doc_id}.parquet")
    stream = read_file_stream(
        spark, str(source), "documents", ONE_FILE_PER_BATCH
    ).withColumn("outcome", lit("kept"))
    query = append_rows(
        stream, folder, str(tmp_path / "checkpoint"), ONE_FILE_PER_BATCH
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 199
    with pytest.raises(ValueError, match="another checkpoint"):
        append_rows(
            stream, folder, str(tmp_path / "new checkpoint"), ONE_FILE_PER_BATCH
        )

    exists_calls = []
    monkeypatch.setattr(
        Storage, "exists", lambda storage, path: not exists_calls.append(path)
    )
    monkeypatch.delattr(Storage, "names")
    assert sorted(read_rows(spark, folder, "doc_id bigint", "kept").collect()) == [
        (doc_id,) for doc_id in range(200)
    ]
    assert exists_calls == [folder]


def test_deduplicates_valid_and_invalid_submissions_with_hashed_ids(
    spark, model, folder, tmp_path
):
    source = str(tmp_path / "source")
    large_id = 2**62 + 1
    rows = [(i, at(0), body("e", "a", "b")) for i in (-1, 7, large_id)] + [
        (-3, at(0), "{"),
        (large_id + 2, at(0), None),
    ]
    for _ in range(2):
        frame(spark, "submissions", rows * 2).write.parquet(source, "append")
        submissions.stream_submissions(
            spark, source, model, folder, str(tmp_path / "checkpoint")
        ).awaitTermination()
    scored = submissions.read_scored_entries(spark, folder).collect()
    assert sorted(row[:2] for row in scored) == [
        (i, entry_no) for i in (-1, 7, large_id) for entry_no in (1, 2)
    ]
    assert len({row.discourse_id for row in scored}) == 6
    assert (
        len(
            {
                (
                    row.entry_no,
                    row.received_at,
                    row.discourse_text,
                    round(row.effective, 9),
                )
                for row in scored
            }
        )
        == 2
    )
    invalid = submissions.read_invalid_submissions(spark, folder).collect()
    assert sorted((row.submission_id, row.body) for row in invalid) == [
        (-3, "{"),
        (large_id + 2, None),
    ]


def test_hashed_id_collision_across_batches_fails_stream(
    spark, model, folder, tmp_path, monkeypatch
):
    def ingest(submission_id: int) -> None:
        source = str(tmp_path / "source")
        frame(
            spark, "submissions", [(submission_id, at(0), body("e", "a"))]
        ).write.parquet(source, "append")
        submissions.stream_submissions(
            spark, source, model, folder, str(tmp_path / "checkpoint")
        ).awaitTermination()

    monkeypatch.setattr(ids, "_HASHED", 1)
    ingest(-1)
    ingest(-1)
    with pytest.raises(StreamingQueryException, match="would share the discourse id"):
        ingest(-2)
    assert [
        row.submission_id
        for row in submissions.read_scored_entries(spark, folder).collect()
    ] == [-1]


def test_late_submission_merges_two_sessions(spark, folder, tmp_path):
    def ingest(*minutes: int) -> list[tuple]:
        source = str(tmp_path / "source")
        frame(
            spark, "submissions", [(n, at(n), body("e", "a")) for n in minutes]
        ).write.parquet(source, "append")
        sessions.stream_revision_sessions(
            spark, source, folder, str(tmp_path / "checkpoint")
        ).awaitTermination()
        sessions_df = sessions.read_revision_sessions(spark, folder)
        return sorted(
            sessions_df.select("last_submission_id", "n_submissions").collect()
        )

    assert ingest(10, 70, 101) == [(10, 1), (70, 1), (101, 1)]
    assert ingest(40, 70) == [(70, 3), (101, 1)]


def test_late_file_reassigns_essay_to_earlier_hour(spark, folder, tmp_path):
    discourses = frame(spark, "discourses", [(1, "d", "a"), (2, "d", "b")])

    def ingest(minute: int) -> list[tuple]:
        source = str(tmp_path / "source")
        result_file = (minute, 1, "a_sample.csv", at(minute), RESULT_HEADER + "x,1,0,0")
        frame(spark, "result_files", [result_file]).write.parquet(source, "append")
        results.stream_run_progress(
            spark, source, discourses, folder, str(tmp_path / "checkpoint")
        ).awaitTermination()
        return [
            tuple(row.values())
            for row in results.read_run_progress(spark, folder).toArrow().to_pylist()
        ]

    assert ingest(130) == [(1, at(120), 1, 1, 1)]
    assert ingest(59) == [(1, at(0), 1, 1, 1)]
