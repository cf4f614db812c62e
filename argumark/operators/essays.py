"""Extract essays from files, assemble them from discourses, and join them to discourses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, shiftright

from argumark.functions.text import join_lines, normalize_line_endings, strip_suffix
from argumark.operators.ordering import BLOCK_BITS, collect_in_order
from argumark.operators.skew import bucketed_join, salted_join
from argumark.schemas import ESSAY_SUFFIX

_LARGE_ESSAY_ROWS = 1_000


def essays_from_files(files: DataFrame) -> DataFrame:
    """Return ``essay_id, essay_text, modified_at`` for each ``<essay_id>.txt`` file, with LF line endings."""
    return files.filter(col("file_name").endswith(ESSAY_SUFFIX)).select(
        strip_suffix("file_name", ESSAY_SUFFIX).alias("essay_id"),
        normalize_line_endings("content").alias("essay_text"),
        "modified_at",
    )


def filter_with_essay_id(discourses: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``essay_id``."""
    return discourses.filter(col("essay_id").isNotNull())


def filter_with_text(discourses: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``essay_id`` and ``discourse_text``."""
    return filter_with_essay_id(discourses).filter(col("discourse_text").isNotNull())


def build_essay_manifest(discourses: DataFrame) -> DataFrame:
    """Aggregate discourses to one row per essay, with ``n_rows``, ``first_pos`` and ``last_pos``."""
    return (
        filter_with_essay_id(discourses)
        .groupBy("essay_id")
        .agg(
            count("*").alias("n_rows"),
            F.min("pos").alias("first_pos"),
            F.max("pos").alias("last_pos"),
        )
    )


def missing_essays(discourses: DataFrame, essays: DataFrame) -> DataFrame:
    """Return the manifest of essays referenced by ``discourses`` but missing from ``essays``."""
    return build_essay_manifest(discourses).join(essays, "essay_id", "left_anti")


def filter_referenced_essays(essays: DataFrame, discourses: DataFrame) -> DataFrame:
    """Keep essays referenced by a discourse. Spark broadcasts the id set if it is small, and shuffles otherwise."""
    return essays.join(
        discourses.select("essay_id").distinct(), "essay_id", "left_semi"
    )


def join_essays(
    discourses: DataFrame, essays: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each discourse to its essay, salting skewed keys to spread their rows across all tasks."""
    return salted_join(discourses, essays, ["essay_id"], "pos", how)


def join_bucketed_essays(
    discourses: DataFrame, essays: DataFrame, how: str = "left"
) -> DataFrame:
    """Like ``join_essays``, for ``essays`` bucketed by id. Only essays with skewed keys are shuffled."""
    return bucketed_join(discourses, essays, "essay_id", how, _LARGE_ESSAY_ROWS)


def join_essays_to_texts(
    discourses: DataFrame, essays: DataFrame, how: str = "inner"
) -> DataFrame:
    """Apply ``join_essays``, then ``filter_with_text``. Filtering last keeps skew detection from scanning the text."""
    return filter_with_text(join_essays(filter_with_essay_id(discourses), essays, how))


def find_orphan_discourses(discourses: DataFrame, essays: DataFrame) -> DataFrame:
    """Return rows that pass ``filter_with_text`` but have no matching essay."""
    return join_essays_to_texts(discourses, essays.select("essay_id"), "left_anti")


def assemble_essays(discourses: DataFrame) -> DataFrame:
    """Concatenate each essay's non-null discourse texts in ``pos`` order.

    Returns ``essay_id, n_texts, text_separated`` (LF between the texts) and ``text_terminated`` (LF after each).
    Row blocks are pre-aggregated in parallel, so the final step only concatenates. An essay must fit in one value.
    """
    blocks = (
        filter_with_text(discourses)
        .groupBy("essay_id", shiftright("pos", BLOCK_BITS).alias("block"))
        .agg(
            count("*").alias("n_texts"),
            _concat_in_order("discourse_text", "pos").alias("text"),
        )
    )
    return (
        blocks.groupBy("essay_id")
        .agg(
            F.sum("n_texts").alias("n_texts"),
            _concat_in_order("text", "block").alias("text_separated"),
        )
        .withColumn("text_terminated", concat("text_separated", lit("\n")))
    )


def _concat_in_order(text_column: str, order_column: str) -> Column:
    return join_lines(collect_in_order(col(text_column), order_column))
