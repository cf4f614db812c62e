"""Test the queries on the sample tables against reference SQL, held-out labels and expected query plans."""

import hashlib
import re
import struct
import zlib
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from argumark.llm import queries, statements
from argumark.llm.byte_bpe import encode_texts
from argumark.llm.inputs import (
    load_default_vocabulary,
    is_language_holdout,
    is_quality_holdout,
    read_input,
)
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import by_id, frame, records


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


def read_column_by_doc_id(folder: str, table: str, column: str) -> dict:
    rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    return {row["doc_id"]: row[column] for row in rows}


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.benchmark_decontamination,
            statements.BENCHMARK_HITS_SQL,
            id="decontamination",
        ),
        pytest.param(queries.url_filter, statements.URL_VERDICTS_SQL, id="urls"),
        pytest.param(
            queries.substring_dedup, statements.REPEATED_WINDOWS_SQL, id="substrings"
        ),
        pytest.param(
            queries.lexical_search, statements.BEST_DOCUMENTS_SQL, id="search"
        ),
    ],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert_same_rows(query(spark, folder), run_sql(folder, sql))


@pytest.mark.parametrize(
    "query", [queries.license_scan, queries.quality_rules, queries.line_dedup]
)
def test_query_plan_has_no_python_operators(
    spark, data_root, monkeypatch, capsys, query
):
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (writer._df.explain(), write_parquet(writer, path)),
    )
    result_df = query(spark, str(data_root / "sf0.001"))
    result_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
    assert sorted(by_id(result_df)) == sorted(
        read_column_by_doc_id(data_root / "sf0.001", "documents", "doc_id")
    )


def test_quality_rules_accuracy_on_held_out_labels(spark, folder, tmp_path):
    labels = pq.read_table(f"{folder}/labels.parquet")
    pq.write_table(labels[::2], tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    results = by_id(queries.quality_rules(spark, str(tmp_path)))
    held_out = [
        row
        for row in labels[1::2].to_pylist()
        if not results[row["doc_id"]]["base_failed"]
    ]
    assert (
        mean(results[row["doc_id"]]["kept"] == row["quality"] for row in held_out)
        > 0.95
    )


def test_document_with_null_id_is_held_out(spark):
    flags_df = frame(spark, [(None, "text")]).select(
        is_language_holdout(), is_quality_holdout()
    )
    assert tuple(flags_df.first()) == (True, True)


def test_language_id_accuracy_on_held_out_documents(spark, folder):
    predictions = records(queries.language_id(spark, folder))
    languages = read_column_by_doc_id(folder, "documents", "lang")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in predictions
    )
    held_out = [row for row in predictions if row["held_out"]]
    accuracy = mean(row["lang_pred"] == languages[row["doc_id"]] for row in held_out)
    assert accuracy > 0.98
    assert mean(row["score"] for row in held_out) == pytest.approx(accuracy, abs=0.03)


def test_quality_classifier_recall_on_held_out_documents(spark, folder):
    scored = by_id(queries.quality_classifier(spark, folder))
    labels = read_column_by_doc_id(folder, "labels", "quality")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in scored.items()
    )
    for label in (0, 1):
        held_out = [
            scored[doc_id]
            for doc_id in labels
            if labels[doc_id] == label and scored[doc_id]["held_out"]
        ]
        assert mean(row["predicted"] == label for row in held_out) > 0.9


def test_token_digests_match_encoded_texts(spark, data_root):
    folder = str(data_root / "sf0.001")
    digests = by_id(queries.byte_bpe(spark, folder))
    for row in records(
        encode_texts(read_input(spark, folder, "documents"), load_default_vocabulary())
    ):
        packed = struct.pack(f"<{row['n_tokens']}I", *row["token_ids"])
        assert digests[row["doc_id"]] == {
            "doc_id": row["doc_id"],
            "n_tokens": row["n_tokens"],
            "ids_sha256": hashlib.sha256(packed).hexdigest(),
            "decoded_sha256": hashlib.sha256(row["text"].encode()).hexdigest(),
            "chars_covered": len(row["text"]),
        }
