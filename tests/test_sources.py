import gzip
import os
import random
from itertools import chain, islice, repeat, zip_longest
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from argumark import session
from argumark.functions.csv import read_records
from argumark.plans.essays import export_essays
from argumark.plans.exports import export_csv
from argumark.session import materialize, get_shared_dir, task_count, tasks_for
from argumark.sources import folders
from argumark.sources.csv_files import (
    CsvError,
    read_csv,
    write_csv,
    write_csv_partitions,
)
from argumark.sources.folders import (
    file_stem,
    read_essay_files,
    read_referenced_essays,
    read_result_files,
    read_upload_files,
)
from argumark.sources.outputs import Output
from argumark.sources.storage import Storage
from tests.plain import csv_rows, reference_parse_csv
from tests.samples import EDGE_CASE_TEXTS, at, frame


def values(output: Output) -> list[int]:
    return sorted(row.id for row in output.read().collect())


def edge_case_cells() -> list[tuple]:
    """Generate pairs of values containing characters that CSV readers and writers often mishandle."""
    rng = random.Random(2)
    alphabet = [
        '"',
        '""',
        ",",
        "\\",
        " ",
        "\t",
        "\n",
        "\r",
        "#",
        "a",
        "\0",
        "\N{BYTE ORDER MARK}",
        "\x1f",
        "'",
    ]
    cells = [
        *EDGE_CASE_TEXTS,
        None,
        *("".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(1500)),
    ]
    return [(None, None), *((cell, rng.choice(cells)) for cell in cells)]


def test_output_overwrite_and_append_retain_previous_versions(spark, output):
    with pytest.raises(FileNotFoundError):
        output.read()
    output.commit(spark.range(0, 1).write.parquet, full=False)
    output.replace(spark.range(1, 2))
    assert values(output) == [1]
    output.commit(spark.range(2, 3).write.parquet, full=False)
    assert sorted(spark.read.parquet(*output.folders()).collect()) == [(1,), (2,)]
    assert [folder.name[-4:] for folder in sorted(Path(output.path).glob("*/"))] == [
        "part",
        "full",
        "part",
    ]


def test_failed_commit_leaves_output_unchanged(spark, output, fail_commit):
    table = output / "table"
    table.replace(spark.range(1))
    fail_commit("table")
    with pytest.raises(OSError):
        table.replace(spark.range(5))
    assert values(table) == [0]
    table.replace(spark.range(2))
    assert values(table) == [0, 1]


def test_write_does_not_list_previous_versions(spark, output, monkeypatch):
    with monkeypatch.context() as patch:
        patch.delattr(Storage, "names")
        output.replace(spark.range(1))
        assert output.replace(spark.range(1, 3)).count() == 2
    assert values(output) == [1, 2]


def test_current_versions_are_resolved_with_single_listing(output, monkeypatch):
    versions = [output.commit(os.makedirs, full=i == 10) for i in range(200)]
    os.makedirs(f"{output.path}/29990101-000000-000000-full")
    exists_calls = []
    monkeypatch.setattr(
        Storage, "exists", lambda storage, path: not exists_calls.append(path)
    )
    assert output.folders() == versions[:9:-1]
    assert exists_calls == [output.path]


def test_empty_commit_creates_version_directory(output):
    assert Path(output.commit(lambda folder: None)).is_dir()


def test_partitioned_csv_commits_only_after_empty_partitions_are_written(
    spark, output, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Storage, "names")
        write_csv_partitions(
            spark.range(1).withColumn("run", lit(1)), output, "run", [1, 2]
        )
    assert output.folders() == []


def test_task_count_scales_with_input_size(spark, awkward, monkeypatch):
    discourses = awkward["discourses"].filter("pos > 0")
    assert tasks_for(discourses) == task_count(spark)
    monkeypatch.setattr(
        session,
        "BYTES_PER_TASK",
        os.path.getsize(f"{awkward.path}/discourses.parquet") / 49.5,
    )
    assert tasks_for(discourses) == 50
    assert tasks_for(materialize(spark.range(9, numPartitions=9))) == 9


def test_cluster_requires_shared_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_export_csv_preserves_text_and_order_across_readers(spark, output):
    rows = edge_case_cells()
    df = frame(
        spark,
        "pos bigint, a string, `b.c` string",
        [(3 * i - 7, *row) for i, row in enumerate(rows)][::-1],
    )
    folder = export_csv(df, output)
    expected = [
        [(cell or "").replace("\r\n", "\n").replace("\r", "\n") for cell in row]
        for row in rows
    ]
    assert csv_rows(folder) == [["a", "b.c"], *expected]
    assert read_csv(spark, folder).collect() == [
        (a or None, b or None, i + 1) for i, (a, b) in enumerate(expected)
    ]


def test_read_csv_uses_upload_dialect_and_per_file_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(
        b'\xef\xbb\xbfa,b\n1,Lead\r\n"x\r\ny",Claim\r"Stop" he said,\n\nNA'
    )
    (tmp_path / "2.csv").write_bytes(b"")
    (tmp_path / "3.csv.gz").write_bytes(gzip.compress(b"c,a,a\n3,4,5\n"))
    rows = [
        ("1", "Lead", None),
        ("x\r\ny", "Claim", None),
        ("Stop he said", None, None),
        ("NA", None, None),
    ]
    rows += [("4", None, "3")]
    assert read_csv(spark, str(tmp_path)).collect() == [
        (*row, pos) for pos, row in enumerate(rows, 1)
    ]


def test_read_csv_loads_or_reports_every_record_of_malformed_file_in_order(
    spark, tmp_path
):
    # Random content with quotes and line endings in arbitrary positions. The file ends with an unclosed quote.
    content = (
        "a,b\n"
        + "".join(random.Random(4).choices(['"', ",", "\n", "\r", "é", " "], k=60_000))
        + 'a",a"\n'
    )
    (tmp_path / "table.csv").write_bytes(content.encode() + b'\xff,b\nc,"open\nrest\n')
    *rows, undecodable_row, unclosed_row = read_csv(
        spark, str(tmp_path), strict=False
    ).collect()
    for row, fields in zip_longest(rows, reference_parse_csv(content)[0][1:]):
        if len(fields) > 2:
            assert (row.defect.status, row.defect.record_no) == ("long_record", row.pos)
            assert reference_parse_csv(row.defect.raw_record) == ([fields], False)
        else:
            assert (
                row[:2] == tuple(field or None for field in [*fields, ""][:2])
                and row.defect is None
            )
    assert undecodable_row.defect[2:] == ("not_utf8", "\\xff,b")
    assert unclosed_row.defect == (
        str(tmp_path / "table.csv"),
        len(rows) + 2,
        "open_quote",
        'c,"open\nrest\n',
    )
    with pytest.raises(
        CsvError,
        match=f"Record {next(row.pos for row in rows if row.defect)} of .*table.csv",
    ):
        read_csv(spark, str(tmp_path))


def test_unclosed_quote_does_not_consume_unbounded_memory():
    records = read_records(
        chain(["a,b\n"] * 500, ['c,"open\n'], repeat("rest\n")), max_chars=1_000
    )
    assert len(list(islice(records, 500))) == 500
    with pytest.raises(OverflowError, match="from line 501"):
        next(records)


def test_write_csv_preserves_embedded_carriage_returns(spark, output):
    rows = edge_case_cells()
    written_rows = csv_rows(write_csv(frame(spark, "a string, b string", rows), output))
    assert written_rows[1:] == [[cell or "" for cell in row] for row in rows]


@pytest.mark.parametrize(
    ("header", "message"), [("a,c", "lacks the columns b"), ("a,b,Pos", "reserved")]
)
def test_read_csv_rejects_invalid_header(spark, tmp_path, header, message):
    (tmp_path / "table.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(ValueError, match=message):
        read_csv(spark, str(tmp_path / "table.csv"), ["a", "b"])


def test_read_essay_files_loads_all_txt_files_including_special_names(spark, tmp_path):
    files = {
        "007.txt": "a\r\nb\n",
        "a b+c%20.v2.txt": "\N{BYTE ORDER MARK}x",
        "_x.txt": "y",
        "a:[b].txt": "z",
        "empty.txt": "",
    }
    for name, content in {**files, "other.TXT": "no", "old.txt.bak": "no"}.items():
        (tmp_path / name).write_bytes(content.encode())
        os.utime(tmp_path / name, (0, at(5).timestamp()))
    rows = read_essay_files(spark, str(tmp_path)).toArrow().to_pylist()
    assert {row["file_name"]: row["content"] for row in rows} == files
    assert {row["modified_at"] for row in rows} == {at(5)}


def test_essay_ids_cannot_cause_path_traversal(spark, output, tmp_path):
    ids = [
        "../up",
        "..%2Fup",
        "/tmp/absolute",
        "..",
        ".",
        "",
        "a\\b",
        "nul\0",
        "plain id+1.v2",
        "x" * 300,
        "x" * 301,
    ]
    ids += ["100%", "100%25", file_stem("../up"), file_stem("x" * 300)]
    texts = {essay_id: f"{i}\n" for i, essay_id in enumerate(ids)}
    essays = frame(spark, "essay_id string, essay_text string", list(texts.items()))
    folder = Path(export_essays(essays, output))
    assert {file.parent for file in tmp_path.rglob("*.txt")} == {folder}
    assert {
        essay_id: (folder / f"{file_stem(essay_id)}.txt").read_text()
        for essay_id in ids
    } == texts
    assert (folder / "plain id+1.v2.txt").exists()
    assert (
        dict(read_referenced_essays(essays, str(folder)).drop("modified_at").collect())
        == texts
    )


def test_reads_only_referenced_essays_and_reports_invalid_utf8(spark, output, tmp_path):
    folder = tmp_path / "essays"
    folder.mkdir()
    for name, content in {
        "a:b.txt": b"x\r\ny",
        "latin.txt": b"caf\xe9",
        "../outside.txt": b"secret",
    }.items():
        (folder / name).write_bytes(content)

    def read(*ids: str | None, report: Output | None = None) -> dict:
        ids_df = frame(spark, "essay_id string", [(essay_id,) for essay_id in ids])
        return dict(
            read_referenced_essays(ids_df, str(folder), report)
            .drop("modified_at")
            .collect()
        )

    assert (
        read("a:b", "a:b", "../outside", "lost", None)
        == read("a:b", "latin", report=output)
        == {"a:b": "x\ny"}
    )
    assert [row.path for row in output.read().collect()] == [str(folder / "latin.txt")]
    with pytest.raises(ValueError, match=r"latin\.txt is not UTF-8"):
        read_essay_files(spark, str(folder))


def test_failed_retry_leaves_completed_file_intact(tmp_path):
    def generate_batches(*, should_fail: bool):
        yield pa.record_batch({"_key": ["e"], "_text": ["first "]})
        if should_fail:
            raise OSError("stopped for the test")
        yield pa.record_batch({"_key": ["e"], "_text": ["second"]})

    list(
        folders._write_files(
            generate_batches(should_fail=False), tmp_path.as_uri(), ".txt", ""
        )
    )
    with pytest.raises(OSError):
        list(
            folders._write_files(
                generate_batches(should_fail=True), tmp_path.as_uri(), ".txt", ""
            )
        )
    assert (tmp_path / "e.txt").read_text() == "first second"


def test_file_ids_match_for_path_list_and_directory_inputs(spark, tmp_path):
    paths = [tmp_path / "a_sample.csv", tmp_path / "b_sample.csv"]
    for path in paths:
        path.write_text("discourse_id\n")
    rows_from_paths = read_result_files(
        spark, [str(path) for path in paths], run_id=4
    ).collect()
    assert {(row.run_id, row.file_name) for row in rows_from_paths} == {
        (4, path.name) for path in paths
    }
    rows_from_dir = read_upload_files(spark, str(tmp_path)).collect()
    assert {row.write_id for row in rows_from_paths} == {
        row.upload_id for row in rows_from_dir
    }
