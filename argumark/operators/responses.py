"""Build and write JSON responses for upload and submission requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    size,
    struct,
    to_json,
    when,
)

from argumark.sources.outputs import Output


def with_response(requests: DataFrame, *detail_cols: str) -> DataFrame:
    """Add ``status``, ``n_rows`` and the JSON ``response`` to requests that have either an ``error`` or ``rows``.

    A successful response also includes the columns in ``detail_cols``.
    """
    has_error = col("error").isNotNull()
    with_status = requests.withColumns(
        {
            "status": when(has_error, "error").otherwise("success"),
            "rows": coalesce("rows", array()),
        }
    )
    success_json = to_json(
        struct("status", *detail_cols, "rows"), {"ignoreNullFields": "false"}
    )
    response = when(has_error, to_json(struct("status", "error"))).otherwise(
        success_json
    )
    return with_status.withColumns(
        {"n_rows": size("rows").cast("long"), "response": response}
    )


def write_responses(responses: DataFrame, key: str, output: Output) -> str:
    """Append JSON lines to ``output``, one ``{"<key>": ..., "response": {...}}`` per request."""
    lines = responses.select(
        concat(lit(f'{{"{key}":'), key, lit(',"response":'), "response", lit("}"))
    )
    return output.commit(lines.write.text, full=False)
