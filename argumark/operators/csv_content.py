"""Parse a table of CSV files, using each file's own header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from argumark.functions.csv import parse_csv
from argumark.operators.staging import with_struct_fields


def parse_csv_content(
    files: DataFrame, text_columns: Sequence[str], numeric_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse each row's ``content`` with ``parse_csv`` and add the resulting fields as columns, without a shuffle."""
    return with_struct_fields(
        files, parse_csv("content", text_columns, numeric_columns)
    )


def is_well_formed() -> Column:
    return col("problem").isNull()
