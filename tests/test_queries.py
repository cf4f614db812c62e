"""Compare each SQL-expressible query with its reference SQL and check its physical plan."""

import re

import pytest

from argumark.queries.catalog import QUERIES
from argumark.queries.statements import load_statement, list_statement_names
from tests.comparison import assert_same_rows, run_sql
from tests.samples import write_empty_tables


@pytest.fixture(scope="module")
def empty_folder(data_root, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_root / "sf0.001", folder)
    return str(folder)


@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_reference_sql(spark, awkward, capsys, name):
    result = QUERIES[name](spark, awkward.path)
    assert_same_rows(result, run_sql(awkward.path, load_statement(name)))
    result.explain()
    plan = capsys.readouterr().out
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    # A single-partition exchange may merge partial aggregates (e.g. Spark's runtime filters), but never raw rows.
    assert all(
        "partial_" in child
        for child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    )


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("score_uploads", 0),
        ("split_corpus_by_essay", 0),
        ("ingest_corpus_csv", 0),
        ("export_discourse_csv", 0),
        ("nearest_effective_examples", 0),
        ("cluster_essays", 0),
        ("stream_run_progress", 0),
        ("confusion_matrix", 18),
        ("class_auc", 12),
        ("bootstrap_log_loss", 4),
        ("fit_temperature", 3),
        ("refit_head", 27),
    ],
)
def test_query_handles_empty_tables(spark, empty_folder, name, n_rows):
    assert len(QUERIES[name](spark, empty_folder).collect()) == n_rows
