"""Prediction templates: tables with one row per discourse and placeholders for the scores."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, struct, when

from argumark.operators.ordering import number_rows
from argumark.schemas import CLASSES, LABEL, SCORES


def null_template(
    discourses: DataFrame, keep: Sequence[str] = ("discourse_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus three null score columns."""
    return discourses.select(
        *keep, *(lit(None).cast("double").alias(name) for name in SCORES)
    )


def build_zero_template(
    discourses: DataFrame, keep: Sequence[str] = ("discourse_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus three score columns set to integer 0."""
    return discourses.select(
        *keep, *(lit(0).cast("long").alias(name) for name in SCORES)
    )


def join_template(
    scored: DataFrame, template: DataFrame, how: str = "full"
) -> DataFrame:
    """Join the template on ``pos``, adding its row as the struct column ``sheet`` (null if unmatched).

    Ids may be duplicated or wrong, so they are not used as join keys. The struct prevents column name collisions.
    """
    template_columns = (quoted(name) for name in template.columns if name != "pos")
    return scored.join(
        template.select("pos", struct(*template_columns).alias("sheet")), "pos", how
    )


def filled_template_columns(joined: DataFrame) -> list[Column]:
    """Return the template's columns in their original order, with placeholders replaced by scores.

    Score columns missing from the template are appended. Rows missing from it use the discourse's own id.
    """
    template_row = col("sheet")
    score_to_class = dict(zip(SCORES, CLASSES, strict=True))
    names = [
        score_to_class.get(name.lower(), name)
        for name in joined.schema["sheet"].dataType.names
    ]
    columns = {name: template_row[name] for name in names} | {
        class_name: col(score) for score, class_name in score_to_class.items()
    }
    if "discourse_id" in joined.columns:
        columns["discourse_id"] = template_row_id()
    return [column.alias(name) for name, column in columns.items()]


def template_row_id() -> Column:
    """Return the template's ``discourse_id``, or the discourse's own id if no template row matched."""
    return when(col("sheet").isNull(), col("discourse_id")).otherwise(
        col("sheet.discourse_id")
    )


def drop_label(labeled: DataFrame) -> DataFrame:
    """Drop the label column. Raise ``ValueError`` if it is missing, which most likely means the wrong input table."""
    if LABEL not in labeled.columns:
        raise ValueError(f"The rated table has no column {LABEL}.")
    return labeled.drop(LABEL)


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union all tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def combine_tables(
    tables: Mapping[str, DataFrame], copies: Mapping[str, int] | None = None
) -> DataFrame:
    """Concatenate the named tables, each in ``pos`` order and repeated according to ``copies`` (once by default).

    ``out_pos`` is the 1-based row number; ``origin`` and ``origin_pos`` identify the source table and position.
    """
    parts = []
    for table_index, (origin, table) in enumerate(tables.items()):
        num_copies = (copies or {}).get(origin, 1)
        if num_copies < 1:
            raise ValueError(f"The number of copies of {origin} must be at least 1.")
        parts.append(
            table.withColumnRenamed("pos", "origin_pos")
            .withColumns({"origin": lit(origin), "_table": lit(table_index)})
            .withColumn("_copy", explode(sequence(lit(1), lit(num_copies))))
        )
    return number_rows(
        union_tables(*parts), ["_table", "_copy", "origin_pos"], "out_pos"
    ).drop("_table", "_copy")


def quoted(name: str) -> Column:
    """Return a column reference with the name escaped, so it may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
