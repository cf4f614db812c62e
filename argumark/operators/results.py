"""Parse, validate and query the per-essay result files written by previous scoring runs."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, forall, inline, when

from argumark.functions.text import strip_suffix
from argumark.operators.csv_content import parse_csv_content, is_well_formed
from argumark.operators.essays import filter_with_essay_id
from argumark.operators.ordering import last_per_key, number_by_pos
from argumark.schemas import CLASSES, RESULT_SUFFIX, SCORES

RESULT_COLUMNS = ("discourse_id", *CLASSES)
WRITE_ORDER = ("written_at", "write_id")


def parse_result_files(files: DataFrame) -> DataFrame:
    """Parse each file and extract ``essay_id`` from its name, if present. Only malformed files keep ``content``."""
    return parse_csv_content(files, ["discourse_id"], CLASSES).withColumns(
        {
            "essay_id": strip_suffix("file_name", RESULT_SUFFIX),
            "content": when(~is_well_formed(), col("content")),
        }
    )


def filter_malformed_results(parsed_files: DataFrame) -> DataFrame:
    """Return the malformed files to quarantine, with their raw content and parse error."""
    columns = (
        "write_id",
        "run_id",
        "file_name",
        "written_at",
        "problem",
        "bad_record_no",
        "content",
    )
    return parsed_files.filter(~is_well_formed()).select(*columns)


def filter_essay_results(parsed_files: DataFrame) -> DataFrame:
    """Return the well-formed files whose name contains an essay id."""
    is_valid = is_well_formed() & col("essay_id").isNotNull()
    return parsed_files.filter(is_valid).select(
        "essay_id", "run_id", "write_id", "written_at", "records"
    )


def get_latest_results(
    parsed_files: DataFrame, keys: Sequence[str] = ("essay_id",)
) -> DataFrame:
    """Return the latest file from ``filter_essay_results`` for each key (by default, for each essay)."""
    return last_per_key(filter_essay_results(parsed_files), keys, WRITE_ORDER)


def explode_result_records(files: DataFrame) -> DataFrame:
    """One row per record: the file's columns, ``record_no``, ``discourse_id`` and the scores as numbers."""
    passthrough_cols = [name for name in files.columns if name != "records"]
    return files.select(
        *passthrough_cols, inline("records").alias("record_no", "discourse_id", *SCORES)
    )


def has_valid_scores() -> Column:
    """Check that all three scores of a record are non-null and in [0, 1]."""
    return _all_probabilities(col(name) for name in SCORES)


def all_records_have_valid_scores() -> Column:
    """Check that every score in a file's ``records`` is non-null and in [0, 1]."""
    return forall(
        "records", lambda record: _all_probabilities(record[name] for name in CLASSES)
    )


def build_expected_records(discourses: DataFrame) -> DataFrame:
    """``pos, essay_id, discourse_id`` and the ``record_no`` at which an essay's result file holds the row."""
    discourse_keys = filter_with_essay_id(discourses).select(
        "pos", "essay_id", "discourse_id"
    )
    return number_by_pos(discourse_keys, "essay_id", "record_no")


def match_stored_scores(files: DataFrame, discourses: DataFrame) -> DataFrame:
    """Join the records in ``files`` that have valid scores to their discourses, adding ``pos``.

    Discourse ids are not unique, so the join key also includes the record's position within the essay.
    """
    records = explode_result_records(files).filter(has_valid_scores())
    return records.join(
        build_expected_records(discourses), ["essay_id", "record_no", "discourse_id"]
    )


def get_current_scores(result_files: DataFrame, discourses: DataFrame) -> DataFrame:
    """Apply ``match_stored_scores`` to each essay's latest file, returning at most one row per discourse."""
    return match_stored_scores(
        get_latest_results(parse_result_files(result_files)), discourses
    )


def get_scores_by_run(result_files: DataFrame, discourses: DataFrame) -> DataFrame:
    """Apply ``match_stored_scores`` to the latest file per run and essay, so retries are not double-counted."""
    return match_stored_scores(
        get_latest_results(parse_result_files(result_files), ("run_id", "essay_id")),
        discourses,
    )


def average_stored_scores(result_files: DataFrame, discourses: DataFrame) -> DataFrame:
    """Average each discourse's stored scores across its ``n_runs`` runs to build an ensemble without rescoring."""
    return (
        get_scores_by_run(result_files, discourses)
        .groupBy("pos", "essay_id", "discourse_id")
        .agg(count("*").alias("n_runs"), *(avg(name).alias(name) for name in SCORES))
    )


def filter_unscored(discourses: DataFrame, scored: DataFrame) -> DataFrame:
    """Return the discourses whose ``pos`` is not in ``scored``."""
    return discourses.join(scored.select("pos"), "pos", "left_anti")


def _all_probabilities(scores: Iterable[Column]) -> Column:
    return reduce(operator.and_, (score.between(0, 1) for score in scores)).eqNullSafe(
        True
    )
