"""List files on the executors and assign them persistent sequence numbers."""

import os
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from argumark.functions.arrow import apply_arrow_udf
from argumark.operators.ordering import number_rows
from argumark.session import materialize, materialize_parquet, tasks_for
from argumark.shipping import ship_package
from argumark.sources.bucketed import bucketed_table
from argumark.sources.storage import Storage, task_file_system

Paths = str | Sequence[str]

_ENTRY_TYPE = pa.struct(
    {
        "source": pa.string(),
        "path": pa.string(),
        "file_name": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_folder": pa.bool_(),
    }
)
_ENTRY_SCHEMA = "source string, path string, file_name string, modified_at timestamp, is_folder boolean"
_REGISTRY_SCHEMA = "path string, modified_at timestamp, file_no bigint"
_NAMES_PER_BATCH = 10_000
# Hidden directories and Spark's staging directories for uncommitted output.
_IGNORED_DIR_PATTERN = r"\A(\.|_temporary\z)"


def list_files(
    spark: SparkSession, paths: Paths, suffix: str = "", *, nested: bool = False
) -> DataFrame:
    """Return ``source, path, file_name, modified_at`` for the files at or in ``paths``, partitioned by path.

    With ``nested``, subdirectories are traversed breadth-first, listing each level in parallel. Directory symlinks
    are not followed. A single task lists each directory, so shard many millions of files across directories. When
    modification times need one stat call per file, as on a mounted file system, the calls are distributed across all
    tasks. Files deleted before their stat call are dropped.
    """
    ship_package(spark)
    sources = pa.array(existing_uris(spark, paths), pa.string())
    dirs_df = spark.createDataFrame(
        pa.table({"source": sources, "path": pa.nulls(len(sources), "string")})
    )
    levels = []
    while True:
        levels.append(
            level_df := materialize(dirs_df.mapInArrow(_list_entries, _ENTRY_SCHEMA))
        )
        dirs_df = level_df.filter(
            col("is_folder") & ~col("file_name").rlike(_IGNORED_DIR_PATTERN)
        ).select("source", "path")
        if not nested or dirs_df.isEmpty():
            break
        dirs_df = dirs_df.repartition(tasks_for(dirs_df), "path")
    files_df = reduce(DataFrame.unionByName, levels).filter(
        ~col("is_folder") & col("file_name").endswith(suffix)
    )
    partitioned_df = files_df.drop("is_folder").repartition(tasks_for(files_df), "path")
    path_to_stat = when(col("modified_at").isNull(), col("path"))
    fetched_mtime = apply_arrow_udf(
        "modification_times", _modification_times, "timestamp", "source", path_to_stat
    )
    with_mtime_df = partitioned_df.withColumn(
        "modified_at", coalesce("modified_at", fetched_mtime)
    )
    return materialize(with_mtime_df.dropna(subset="modified_at"))


def number_files(files_df: DataFrame, registry_path: str) -> DataFrame:
    """Add ``file_no`` to a file listing from the persistent registry at ``registry_path``.

    New or modified files get the next sequence numbers (1-based), ordered by modification time and path. Numbers are
    persisted before they are returned, so they are never reused and reruns are idempotent.
    """
    registry = bucketed_table(
        files_df.sparkSession, registry_path, "path", _REGISTRY_SCHEMA
    )
    join_keys = ["modified_at", "path"]
    new_df = materialize_parquet(
        files_df.select(*join_keys)
        .distinct()
        .join(registry.read(files_df), join_keys, "left_anti"),
        "new-files",
    )
    if not new_df.isEmpty():
        max_file_no = registry.read().agg(F.max("file_no")).first()[0] or 0
        registry.append(
            number_rows(new_df, join_keys, "file_no").withColumn(
                "file_no", col("file_no") + max_file_no
            )
        )
    return files_df.join(registry.read(files_df), join_keys)


def existing_uris(spark: SparkSession, paths: Paths) -> list[str]:
    uris = []
    for path in [paths] if isinstance(paths, str) else paths:
        storage = Storage(spark, path)
        if not storage.exists(path):
            raise FileNotFoundError(path)
        uris.append(storage.uri(path))
    return uris


def _iter_entries(source: str, path: str | None) -> Iterator[tuple]:
    """Yield the files and directories at ``path`` (default: ``source`` itself) on the file system of ``source``."""
    filesystem, root = task_file_system(source)
    target = filesystem.get_file_info(path or root)
    if isinstance(filesystem, fs.LocalFileSystem) and not target.is_file:
        # Use scandir because Arrow would stat every file and load the entire listing into memory.
        with os.scandir(target.path) as entries:
            for entry in entries:
                if entry.is_file() or entry.is_dir(follow_symlinks=False):
                    yield source, entry.path, entry.name, None, not entry.is_file()
        return
    for entry in (
        [target]
        if target.is_file
        else filesystem.get_file_info(fs.FileSelector(target.path))
    ):
        if entry.type in (fs.FileType.File, fs.FileType.Directory):
            yield source, entry.path, entry.base_name, entry.mtime, not entry.is_file


def _list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for batch in batches
        for row in batch.to_pylist()
        for entry in _iter_entries(**row)
    )
    while chunk := list(islice(entries, _NAMES_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _ENTRY_TYPE))


def _modification_times(sources: pa.Array, paths: pa.Array) -> pa.Array:
    files = zip(sources.to_pylist(), paths.to_pylist(), strict=True)
    mtimes = (
        task_file_system(source)[0].get_file_info(path).mtime for source, path in files
    )
    return pa.array(mtimes, _ENTRY_TYPE.field("modified_at").type)
