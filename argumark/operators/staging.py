"""Prevent expensive expressions from being evaluated more than once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but prevent downstream filters and lambdas from recomputing the new columns.

    The optimizer inlines projection expressions into their consumers, but does not inline generator expressions.
    """
    struct_column = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(struct_column)))


def with_struct_fields(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Expand a struct computed by ``apply_arrow_udf`` into top-level columns."""
    return (
        rows.withColumn("_fields", struct_column)
        .select("*", "_fields.*")
        .drop("_fields")
    )
