"""Data quality checks for a corpus and its stored results. No model is required."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    coalesce,
    col,
    contains,
    count,
    count_if,
    instr,
    length,
    lit,
    size,
    when,
    zeroifnull,
)

from argumark.functions.scores import score_columns
from argumark.functions.text import (
    has_token,
    normalize_whitespace,
    text_digest,
    type_group,
)
from argumark.operators import results
from argumark.operators.csv_content import is_well_formed
from argumark.operators.essays import (
    join_essays_to_texts,
    build_essay_manifest,
    filter_with_essay_id,
)
from argumark.operators.skew import salted_join
from argumark.session import materialize

# Maximum allowed deviation from 1 for the sum of a record's three stored scores.
SUM_TOLERANCE = 0.001


def audit_corpus(
    discourses: DataFrame, rated: DataFrame, essays: DataFrame
) -> DataFrame:
    """Report each essay's file state (``missing``, ``unused``, ``blank`` or ``ok``) and invalid row counts."""
    columns = ("essay_id", "discourse_id", "discourse_text", type_group())
    rows = discourses.select(*columns, lit(False).alias("rated")).union(
        rated.select(*columns, lit(True))
    )
    conditions = {
        "n_unrated": ~col("rated"),
        "n_rated": col("rated"),
        "n_null_text": col("discourse_text").isNull(),
        "n_null_id": col("discourse_id").isNull(),
        "n_bad_type": col("type_group") == "Other",
    }
    counts = (
        filter_with_essay_id(rows)
        .groupBy("essay_id")
        .agg(*(count_if(cond).alias(name) for name, cond in conditions.items()))
    )
    file_state = (
        when(col("has_text").isNull(), "missing")
        .when(col("n_rated").isNull(), "unused")
        .when(~col("has_text"), "blank")
        .otherwise("ok")
    )
    return counts.join(
        essays.select("essay_id", has_token("essay_text").alias("has_text")),
        "essay_id",
        "full",
    ).select(
        "essay_id",
        file_state.alias("file_state"),
        *(zeroifnull(name).alias(name) for name in conditions)
    )


def repeated_discourse_ids(discourses: DataFrame) -> DataFrame:
    """Find duplicate discourse IDs, flagging them as ``conflicting`` if their rows differ in essay or text.

    Aggregates in stages (by text variant, then essay, then ID) so that hot keys are reduced before the final shuffle.
    """
    rollup_aggs = [
        F.sum("n_rows").alias("n_rows"),
        F.min("first_pos").alias("first_pos"),
        F.max("last_pos").alias("last_pos"),
    ]
    return (
        discourses.filter(col("discourse_id").isNotNull())
        .groupBy("discourse_id", "essay_id", text_digest("discourse_text"))
        .agg(
            count("*").alias("n_rows"),
            F.min("pos").alias("first_pos"),
            F.max("pos").alias("last_pos"),
        )
        .groupBy("discourse_id", "essay_id")
        .agg(count("*").alias("n_variants"), *rollup_aggs)
        .groupBy("discourse_id")
        .agg(
            count("essay_id").alias("n_essays"),
            F.sum("n_variants").alias("n_variants"),
            *rollup_aggs
        )
        .filter(col("n_rows") > 1)
        .withColumn("conflicting", col("n_variants") > 1)
        .select(
            "discourse_id",
            "n_rows",
            "n_essays",
            "n_variants",
            "conflicting",
            "first_pos",
            "last_pos",
        )
    )


def locate_discourses(discourses: DataFrame, essays: DataFrame) -> DataFrame:
    """Find each discourse's first match in its essay, as 1-based character offsets after normalizing whitespace."""
    joined = join_essays_to_texts(
        discourses,
        essays.select("essay_id", normalize_whitespace("essay_text").alias("essay")),
    )
    joined = joined.withColumn("passage", normalize_whitespace("discourse_text"))
    # Check contains() first: it is several times faster than computing the character offset with instr().
    is_found = (col("passage") != "") & contains("essay", "passage")
    start_char = when(is_found, instr("essay", col("passage")).cast("long"))
    return joined.withColumn("start_char", start_char).select(
        "pos",
        "essay_id",
        col("start_char").isNotNull().alias("found"),
        "start_char",
        (col("start_char") + length("passage") - 1).alias("end_char"),
    )


def audit_result_files(result_files: DataFrame, discourses: DataFrame) -> DataFrame:
    """Validate each result file against its essay, setting ``verdict`` to ``ok`` or the first failed check."""
    parsed = materialize(results.parse_result_files(result_files).drop("content"))
    files = parsed.select(
        "write_id",
        "run_id",
        "file_name",
        "essay_id",
        when(
            col("essay_id").isNotNull() & is_well_formed(), size("records").cast("long")
        ).alias("n_records"),
        (size(array_except(lit(list(results.RESULT_COLUMNS)), "header")) > 0).alias(
            "missing_columns"
        ),
    )
    failure_conditions = {
        "other_name": col("essay_id").isNull(),
        "malformed": col("n_records").isNull(),
        "missing_columns": col("missing_columns"),
        "unknown_essay": col("n_rows").isNull(),
        "wrong_length": col("n_records") != col("n_rows"),
        "wrong_ids": col("wrong_ids"),
        "incomplete": col("incomplete"),
        "bad_sum": col("bad_sum"),
    }
    verdict = coalesce(
        *(when(cond, name) for name, cond in failure_conditions.items()), lit("ok")
    )
    return (
        salted_join(
            files, build_essay_manifest(discourses), ["essay_id"], "write_id", "left"
        )
        .join(_find_record_errors(parsed, discourses), "write_id", "left")
        .select(
            "write_id", "run_id", "file_name", verdict.alias("verdict"), "n_records"
        )
    )


def _find_record_errors(parsed: DataFrame, discourses: DataFrame) -> DataFrame:
    records = results.explode_result_records(results.filter_essay_results(parsed))
    expected = results.build_expected_records(discourses).withColumnRenamed(
        "discourse_id", "expected_id"
    )
    return (
        salted_join(records, expected, ["essay_id", "record_no"], "write_id")
        .groupBy("write_id")
        .agg(
            bool_or(~col("discourse_id").eqNullSafe(col("expected_id"))).alias(
                "wrong_ids"
            ),
            bool_or(~results.has_valid_scores()).alias("incomplete"),
            bool_or(F.abs(sum(score_columns()) - 1) > SUM_TOLERANCE).alias("bad_sum"),
        )
    )
