import re
from collections import defaultdict
from itertools import accumulate
from statistics import mean

import pytest
from pyspark.sql.functions import lit

from argumark.cli import main
from argumark.plans.accounting import read_report
from argumark.queries.statements import load_statement
from argumark.training.segmentation import cut_essays, load_segmenters, segment_essays
from tests.comparison import assert_same_rows, run_sql
from tests.plain import csv_rows
from tests.samples import EDGE_CASE_TEXTS, UPLOAD_HEADER, frame


def tidied(text: str) -> str:
    return re.sub(r"[ \t\r\n]+", " ", text).strip(" ")


def passage_starts(passages: list[str]) -> list[int]:
    return list(accumulate((len(passage) + 1 for passage in passages), initial=1))[:-1]


def validated_passage_starts(
    passages_df, texts: dict[str, str]
) -> dict[str, list[int]]:
    """Assert that passages are numbered in order and reconstruct each normalized essay; return their start offsets."""
    rows_by_essay = defaultdict(list)
    for row in sorted(passages_df.collect()):
        rows_by_essay[row.essay_id].append(row)
    assert {
        essay_id: " ".join(row.passage_text for row in rows)
        for essay_id, rows in rows_by_essay.items()
    } == {essay_id: tidied(text) for essay_id, text in texts.items() if tidied(text)}
    for rows in rows_by_essay.values():
        starts = passage_starts([row.passage_text for row in rows if row.passage_text])
        assert [(row.passage_no, row.start_char) for row in rows] == list(
            enumerate(starts, 1)
        )
    return {
        essay_id: [row.start_char for row in rows]
        for essay_id, rows in rows_by_essay.items()
    }


@pytest.fixture(scope="module")
def segmented(medium):
    output = medium.output()
    return segment_essays(*medium.corpus(), output), output


def test_holdout_boundary_f1_beats_line_split_baseline(medium, segmented):
    essays = run_sql(
        medium.path, "WITH @essays SELECT essay_id, essay_text FROM essays"
    )
    texts = dict(zip(*essays.to_pydict().values(), strict=True))
    gold_starts = defaultdict(set)
    for row in run_sql(medium.path, load_statement("locate_discourses")).to_pylist():
        gold_starts[row["essay_id"]] |= {row["start_char"]} - {None}

    def mean_f1(starts: dict[str, list[int]]) -> float:
        return mean(
            2 * len(gold & {*starts[key]}) / (len(gold) + len(starts[key]))
            for key, gold in gold_starts.items()
            if gold
        )

    line_starts = {
        key: passage_starts([*filter(None, map(tidied, text.split("\n")))])
        for key, text in texts.items()
    }
    model_f1 = mean_f1(validated_passage_starts(segmented[0], texts))
    baseline_f1 = mean_f1(line_starts)
    print(f"agreement {model_f1:.3f}, by lines {baseline_f1:.3f}")
    assert model_f1 >= baseline_f1 + 0.15
    assert segmented[0].select("holdout_fold").distinct().count() == 3


def test_holdout_labels_do_not_leak_into_segmentation(medium, segmented, output):
    (discourses, essays), holdout_df = medium.corpus(), segmented[0].filter(
        "holdout_fold = 1"
    )
    resegmented_df = segment_essays(
        discourses.join(holdout_df, "essay_id", "left_anti"), essays, output
    )
    assert_same_rows(resegmented_df.filter("holdout_fold = 1"), holdout_df)
    assert resegmented_df.count() != segmented[0].count()


def test_saved_segmenters_reproduce_passages_and_handle_edge_cases(
    spark, medium, segmented
):
    segmenters = load_segmenters(segmented[1])
    assert_same_rows(cut_essays(medium.essays(), segmenters), segmented[0])
    texts = {
        str(i): text
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, "", "a" + " " * 200_000, "'", "x\xa0y. Z"]
        )
    }
    essays = frame(
        spark, "essay_id string, essay_text string", [*texts.items(), ("null", None)]
    )
    validated_passage_starts(
        cut_essays(essays.withColumn("passages", lit(1)), segmenters[:1]), texts
    )


def test_cli_segments_and_scores_raw_essays_end_to_end(
    spark, awkward, tmp_path, output
):
    (tmp_path / "essays" / "shard").mkdir(parents=True)
    (tmp_path / "essays" / "shard" / "007.txt").write_text(
        'People "never" study,\n\nreason  should.'
    )
    (tmp_path / "cut.csv").write_text(UPLOAD_HEADER)
    trained = output / "learned"
    reloaded = output / "reloaded"
    essays_arg = f"--essays={tmp_path}/essays"
    main(
        [
            "segment-essays",
            f"--discourses={tmp_path}/cut.csv",
            essays_arg,
            f"--output={trained.path}",
        ]
    )
    main(
        [
            "cut-essays",
            f"--segmenters={trained.path}",
            essays_arg,
            f"--output={reloaded.path}",
        ]
    )
    header, *records = csv_rows((reloaded / "discourses").latest())
    assert header == UPLOAD_HEADER.strip().split(",")
    assert [record[1:3] for record in records] == [
        ["007", 'People "never" study,'],
        ["007", "reason should."],
    ]
    main(["import-essays", essays_arg, f"--output={output.path}"])
    inputs = (
        f"--discourses={trained.path}/discourses",
        f"--essays={output.path}/essays",
        f"--model={awkward.path}",
    )
    main(["score-corpus", *inputs, f"--output={output.path}", "--strict"])
    assert read_report(output)["rows_scored"] == 2
