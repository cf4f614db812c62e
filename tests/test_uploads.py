import json
import random
from itertools import zip_longest
from pathlib import Path

import pytest

from argumark.operators.csv_content import parse_csv_content
from argumark.plans.uploads import (
    admit_uploads,
    scan_upload_rows,
    score_uploads,
    upload_responses,
)
from argumark.schemas import CLASSES
from argumark.sources.loads import read_latest_loads, read_loads
from tests.plain import csv_rows, reference_parse_csv
from tests.samples import UPLOAD_HEADER, at, frame

# Synthetic CSV content keyed by upload ID. Most entries are intentionally invalid.
CONTENTS = {
    1: UPLOAD_HEADER
    + '"a,1",z,people,Lead\nb,,dropped,Claim\nc,y,study,Claim\n,z,,Claim\ne,z,never,Claim\n',
    2: UPLOAD_HEADER,
    3: UPLOAD_HEADER + 'a,z,"open,Lead\n',
    4: "essay_id\nz\n",
    5: UPLOAD_HEADER + "a,z,x,claim\na,z,x,Intro\na,z,x,\na,z,x,claim\n",
    6: UPLOAD_HEADER + "".join(f"a,{essay_id},x,Lead\n" for essay_id in range(21)),
}


@pytest.fixture(scope="module")
def uploads(spark):
    return frame(
        spark,
        "uploads",
        [
            (upload_id, "same.csv", at(0), content)
            for upload_id, content in CONTENTS.items()
        ],
    )


def test_csv_parser_matches_reference_on_random_content(spark):
    rng = random.Random(3)
    fragments = [
        '"',
        '"',
        ",",
        ",",
        "\n",
        "\r",
        "\r\n",
        "a",
        "b",
        " ",
        "\\",
        "\0",
        "\x85",
        "\N{BYTE ORDER MARK}",
    ]
    headers = ["", "a,b\n", "b,,a,b\r", '\N{BYTE ORDER MARK}"a",x,y\n']
    contents = [
        rng.choice(headers) + "".join(rng.choices(fragments, k=rng.randrange(14)))
        for _ in range(5000)
    ]
    for row in parse_csv_content(
        frame(spark, "content string", [(text,) for text in contents]), ["a", "b"]
    ).collect():
        lines, has_unclosed_quote = reference_parse_csv(row.content)
        header = lines[0] if lines else []
        errors = [
            ("long_record", record_no)
            for record_no, line in enumerate(lines)
            if len(line) > len(header)
        ]
        errors += [("open_quote", len(lines))] if has_unclosed_quote else []
        assert (row.problem, row.bad_record_no) == (
            errors[0] if errors else (None, None)
        ), row.content
        if not errors:
            parsed = [
                dict(reversed(list(zip_longest(header, line)))) for line in lines[1:]
            ]
            expected = [
                (i + 1, fields.get("a") or None, fields.get("b") or None)
                for i, fields in enumerate(parsed)
            ]
            assert (row.header, row.records) == (header, expected), row.content


def test_csv_parser_handles_multi_megabyte_field(spark):
    text = 'a "quote", a comma\n' * 200_000
    files = frame(spark, "content string", [('a\n"' + text.replace('"', '""') + '"',)])
    assert parse_csv_content(files, ["a"]).first().records == [(1, text)]


def test_admit_uploads_stores_accepted_records_and_quarantines_invalid_files(
    uploads, output
):
    admit_uploads(uploads, output)
    assert [row.upload_id for row in read_loads(output / "records").collect()] == [
        1
    ] * 5
    reasons = {
        3: "malformed",
        4: "missing_columns",
        5: "invalid_types",
        6: "too_many_essays",
    }
    quarantined = (
        read_loads(output / "quarantine")
        .select("upload_id", "verdict", "content")
        .collect()
    )
    assert sorted(quarantined) == [
        (upload_id, reason, CONTENTS[upload_id])
        for upload_id, reason in reasons.items()
    ]


def test_scanning_quarantines_only_malformed_files(uploads, output):
    scan_upload_rows(uploads, output)
    assert read_loads(output / "quarantine").select("content", "problem").collect() == [
        (CONTENTS[3], "open_quote")
    ]


def test_scoring_writes_one_file_per_upload_and_preserves_earlier_results(
    uploads, model, plain, output
):
    score_uploads(uploads.filter("upload_id <> 2"), model, output)
    score_uploads(uploads.filter("upload_id IN (2, 3)"), model, output)
    essays = read_loads(output / "essays").drop("load_id")
    assert sorted(essays.collect()) == [
        (1, "y", "study\n"),
        (1, "z", "people\nnever\n"),
    ]
    quarantined = read_latest_loads(output / "quarantine", "upload_id")
    assert sorted(row.upload_id for row in quarantined.collect()) == [3, 4, 5, 6]
    header, *records = csv_rows((output / "results").latest("1.csv"))
    assert [record[0] for record in records] == ["c", "a,1", "", "e"]
    assert list(map(float, records[1][1:])) == pytest.approx(
        plain.scores("people", "people\nnever\n")
    )
    assert records[2] == [""] * 4
    assert (
        csv_rows((output / "results").latest("2.csv"))
        == [header]
        == [["discourse_id", *CLASSES]]
    )


def test_responses_contain_scored_rows_or_error_message(uploads, model, plain, output):
    rows_by_id = {
        row.upload_id: row for row in upload_responses(uploads, model, output).collect()
    }
    responses = {
        upload_id: json.loads(row.response) for upload_id, row in rows_by_id.items()
    }
    expected_errors = {
        3: "Invalid CSV file!",
        4: "CSV file is missing required columns.",
        5: "Invalid discourse types: claim, Intro, <null>",
        6: "The number of unique essay_id values exceeds 20.",
    }
    for upload_id, error in expected_errors.items():
        assert rows_by_id[upload_id][1:4] == ("error", error, 0)
        assert responses[upload_id] == {"status": "error", "error": error}
    assert rows_by_id[1][1:4] == ("success", None, 4)
    assert responses[2] == {"status": "success", "rows": []}
    assert [row["discourse_id"] for row in responses[1]["rows"]] == [
        "c",
        "a,1",
        None,
        "e",
    ]
    assert [responses[1]["rows"][0][name] for name in CLASSES] == pytest.approx(
        plain.scores("study", "study\n")
    )
    assert responses[1]["rows"][2] == dict.fromkeys(["discourse_id", *CLASSES])
    part_files = Path((output / "responses").latest()).glob("part-*")
    written_records = [
        json.loads(line)
        for file in part_files
        for line in file.read_text().splitlines()
    ]
    assert {
        record["upload_id"]: record["response"] for record in written_records
    } == responses
