"""Helpers for comparing a DataFrame with DuckDB results computed from the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from argumark.queries.statements import expand_fragments


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(expand_fragments(sql)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-10,
) -> None:
    """Assert that columns, types and rows match, ignoring order. Floating-point values may differ by ``tolerance``."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert {field.name: _normalize_type(field.type) for field in actual.schema} == {
        field.name: _normalize_type(field.type) for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [
        (name, "ascending")
        for name in exact_cols + float_cols
        if not pa.types.is_nested(actual[name].type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for left, right in zip(
        actual.select(exact_cols).to_pylist(),
        expected.select(exact_cols).to_pylist(),
        strict=True,
    ):
        assert left == right
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=tolerance, atol=tolerance, err_msg=name
        )


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
