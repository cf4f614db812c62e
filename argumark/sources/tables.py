"""Read input tables from ``<name>.parquet`` paths in a data directory or from upstream job outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from argumark.schemas import TABLES
from argumark.sources.outputs import Output
from argumark.sources.storage import Storage


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def table_source_glob(data_dir: str, name: str) -> str:
    """Return the table path as a glob, so that a streaming source can read either a directory or a single file."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def current_paths(spark: SparkSession, paths: str | Sequence[str]) -> list[str]:
    """Expand versioned outputs in ``paths`` to their current directories, newest first. Other paths are unchanged."""
    outputs = [
        Output(spark, path) for path in ([paths] if isinstance(paths, str) else paths)
    ]
    return [
        resolved
        for output in outputs
        for resolved in (output.folders() if output.exists() else [output.path])
    ]


def read_if_parquet(
    spark: SparkSession, paths: str | Sequence[str]
) -> DataFrame | None:
    """Read ``paths`` if the first ends in ``.parquet`` or is a versioned Parquet output; otherwise return None."""
    first_path = paths if isinstance(paths, str) else paths[0]
    resolved_paths = current_paths(spark, paths)
    is_parquet = first_path.rstrip("/").endswith(".parquet") or (
        Output(spark, first_path).exists()
        and Storage(spark, first_path).holds(
            Output(spark, first_path).latest(), ".parquet"
        )
    )
    return spark.read.parquet(*resolved_paths) if is_parquet else None
