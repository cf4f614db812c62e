from itertools import chain, product

import pytest

import corpus_pipeline
from argumark.llm.inputs import DOCUMENT_COLUMNS
from tests.llm.bylines import random_bylines, brute_force_templates, misleading_bylines
from tests.llm.corpus import (
    ODD_ROWS,
    by_id,
    frame,
    prose,
    records,
    with_clashing_columns,
    words,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = prose("question", 18)
FOOTER = "Gaor ulsk rnvi ekty."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    texts = {
        i: f"{prose(i, 90)}\n{FOOTER}" if i % 2 else prose(i, 90) for i in range(200)
    }
    texts |= {i: " | ".join(words(i, 60)) for i in range(200, 240)}
    # Document 301 duplicates document 3 only after the footer is removed.
    texts |= {
        300: texts[4],
        301: prose(3, 90),
        302: f"{prose(302, 72)} {QUESTION}",
        303: None,
    }
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "north", "web", len(text or ""))
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": frame(spark, rows, DOCUMENTS_SCHEMA),
        "labels": frame(
            spark,
            [(i, 1) for i in range(150)] + [(200, None)],
            "doc_id bigint, quality int",
        ),
        "benchmark": frame(spark, [(1, QUESTION)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_consumes_previous_stage_output(spark, folder):
    results = by_id(corpus_pipeline.run(spark, folder))
    expected = {i: prose(i, 90) for i in range(200)} | {1: f"{prose(1, 90)}\n{FOOTER}"}
    assert {doc_id: row["text"] for doc_id, row in results.items()} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in results.values())
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in results.values()
    )


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_classifier", [104, 104, 104, 105, None]),
        ("line_dedup", [101, 102, 103, 104, 104, 104, 105, 106, 107, None, None]),
        ("simhash_near_dedup", [101, 104, 104, 105, 106, 107, None]),
        (
            "benchmark_decontamination",
            [101, 102, 103, 104, 104, 104, 105, 106, 107, None, None],
        ),
        ("byte_bpe", [101, 102, 103, 104, 104, 104, 105, 106, 107, None, None]),
    ],
)
def test_stage_handles_edge_case_rows_column_name_collisions_and_empty_input(
    spark, folder, name, kept_ids
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = with_clashing_columns(
        frame(spark, [(*row, None, None, None) for row in ODD_ROWS], DOCUMENTS_SCHEMA)
    )
    result_df = stage(spark, docs_df, folder)
    added_columns = (
        ["n_tokens", "token_ids", "round_trip"] if name == "byte_bpe" else []
    )
    assert result_df.columns == [*DOCUMENT_COLUMNS, *added_columns]
    assert result_df.dtypes[:5] == docs_df.dtypes[:5]
    assert sorted((row["doc_id"] for row in records(result_df)), key=repr) == kept_ids
    assert records(stage(spark, frame(spark, [], DOCUMENTS_SCHEMA), folder)) == []


def test_deduplicates_rare_and_common_boilerplate_among_lines_with_shared_suffix(spark):
    # The bylines are synthetic test data. The earliest one does not match any template.
    names = ["".join(letters) for letters in product("abcdefgh", repeat=3)]
    unmatched = [
        f"Posted by {name}a {name}b {name}c {name}d the mobile app" for name in names
    ]
    common = [f"Posted by {name} in {name}ton via the mobile app" for name in names]
    rare = [
        f"Posted by {name}s near {name}ham using the mobile app" for name in names[:5]
    ]
    docs_df = frame(
        spark,
        [
            (i, text, None, None, None)
            for i, text in enumerate(unmatched + common + rare)
        ],
        DOCUMENTS_SCHEMA,
    )
    actual = [
        row["text"]
        for row in records(corpus_pipeline.strip_boilerplate(spark, docs_df, ""))
    ]
    assert sorted(actual) == sorted([*unmatched, common[0], rare[0]])


@pytest.mark.parametrize(
    "lines",
    [list(chain(*misleading_bylines())), random_bylines()],
    ids=["misleading", "chance"],
)
def test_line_in_large_bucket_is_kept_only_if_first_in_all_its_templates(spark, lines):
    duplicate_ids = {
        doc_id
        for member_ids in brute_force_templates(lines)
        for doc_id in member_ids[1:]
    }
    docs_df = frame(
        spark,
        [(doc_id, text, None, None, None) for doc_id, text in enumerate(lines)],
        DOCUMENTS_SCHEMA,
    )
    actual = {
        doc_id: row["text"]
        for doc_id, row in by_id(
            corpus_pipeline.strip_boilerplate(spark, docs_df, "")
        ).items()
    }
    assert duplicate_ids
    assert actual == {
        doc_id: text for doc_id, text in enumerate(lines) if doc_id not in duplicate_ids
    }
