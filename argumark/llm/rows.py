"""Helpers for passing input columns through an operator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, md5, struct, unhex

from argumark.operators.staging import with_columns_computed_once


def pack(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns`` alongside it."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def unpack(packed: DataFrame, **results: Column) -> DataFrame:
    """Restore the packed input columns and add ``results``, replacing any columns with the same name."""
    row = col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return packed.select(row.alias("row")).select("row.*")


def with_struct_fields(docs: DataFrame, results: Column) -> DataFrame:
    """Add the fields of the ``results`` struct as columns, evaluating it once however often they are referenced."""
    temp_col = "_results"
    while temp_col in map(str.lower, docs.columns):
        temp_col += "_"
    staged = with_columns_computed_once(docs, **{temp_col: results})
    return staged.withColumns(
        {
            field: col(temp_col)[field]
            for field in staged.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def whole_text(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def row_key(text_col: str = "text") -> Column:
    """Return a 16-byte hash of id and text that identifies a document even when ids are null or duplicated.

    Duplicate texts with different ids get different keys, which avoids skew when joining on the key.
    """
    hash_input = concat(
        coalesce(col("doc_id").cast("string"), lit("")), lit("\n"), whole_text(text_col)
    )
    return coalesce(unhex(md5(hash_input)), lit(b""))
