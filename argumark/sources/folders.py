"""Read and write directories of many small text files on the executors.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and its writers generate
their own file names. Here the file name is the key and empty files are valid data, so tasks access the files directly.

Invalid UTF-8 fails the job. If ``report`` is given, the readers record the file there and skip it instead.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    shiftrightunsigned,
    try_validate_utf8,
    when,
    xxhash64,
)

from argumark.functions.arrow import apply_arrow_udf
from argumark.functions.text import normalize_line_endings, strip_suffix
from argumark.operators.ordering import last_per_key
from argumark.operators.staging import with_struct_fields
from argumark.schemas import ESSAY_SUFFIX, RESULT_SUFFIX
from argumark.session import materialize_parquet, tasks_for
from argumark.shipping import ship_package
from argumark.sources.listing import Paths, existing_uris, list_files, number_files
from argumark.sources.outputs import Output
from argumark.sources.storage import Storage, task_file_system

_FETCHED_FILE_TYPE = pa.struct(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "content": pa.binary(),
    }
)

# File stem prefixes. _ESCAPED marks a percent-encoded key. _DIGESTED marks the hash of a key that is too long
# for a file name; the original key is stored in a sidecar file with the same stem and the suffix _KEY_SUFFIX.
_ESCAPED, _DIGESTED = "%%", "%%%%"
_KEY_SUFFIX = ".key"
_UNSAFE_KEY = re.compile(rf"[\x00-\x1f/:\\]|\A\.|\A{_ESCAPED}")
_TO_ESCAPE = re.compile(r"[\x00-\x1f/:\\%]")
_MAX_STEM_BYTES = 200
_MAX_NAME_BYTES = 255


def read_text_files(files_df: DataFrame, report: Output | None = None) -> DataFrame:
    """Add each file's ``content`` to a listing from ``list_files``."""
    content = apply_arrow_udf("read_files", _read_files, "binary", "source", "path")
    return _decode_files(
        files_df.repartition(tasks_for(files_df), "path").withColumn(
            "content", content
        ),
        report,
    )


def read_essay_files(
    spark: SparkSession, paths: Paths, report: Output | None = None
) -> DataFrame:
    """Recursively read ``<essay_id>.txt`` files into the ``essay_files`` schema.

    Files are deduplicated by name, keeping the most recently modified. Ties go to the path that sorts last.
    """
    files_df = last_per_key(
        list_files(spark, paths, ESSAY_SUFFIX, nested=True),
        ["file_name"],
        ["modified_at", "path"],
    )
    return read_text_files(files_df, report).drop("source", "path")


def read_referenced_essays(
    df: DataFrame, search_dirs: Paths, report: Output | None = None
) -> DataFrame:
    """Read ``essay_id, essay_text, modified_at`` for each essay in ``df`` from the first directory that contains it.

    Files are looked up directly, without listing directories or opening other files. The lookup tries the
    ``file_stem`` of the essay ID, then falls back to the raw ID unless that would allow path traversal.
    """
    spark = df.sparkSession
    uris = existing_uris(spark, search_dirs)

    def fetch(essay_ids: pa.Array) -> pa.Array:
        return pa.array(
            [
                _fetch_first_match(uris, essay_id, ESSAY_SUFFIX)
                for essay_id in essay_ids.to_pylist()
            ],
            _FETCHED_FILE_TYPE,
        )

    ids_df = (
        df.select("essay_id")
        .distinct()
        .repartition(tasks_for(df), xxhash64("essay_id"))
    )
    file_col = apply_arrow_udf(
        "fetch_essay",
        fetch,
        "path string, modified_at timestamp, content binary",
        "essay_id",
    )
    files_df = _decode_files(
        with_struct_fields(ids_df, file_col).filter(col("path").isNotNull()), report
    )
    return files_df.select(
        "essay_id", normalize_line_endings("content").alias("essay_text"), "modified_at"
    )


def read_upload_files(
    spark: SparkSession, paths: Paths, report: Output | None = None
) -> DataFrame:
    """Read CSV files into the ``uploads`` schema. IDs of unchanged files are stable across runs."""
    files_df = read_text_files(list_files(spark, paths, ".csv"), report).withColumn(
        "upload_id", _file_id()
    )
    return files_df.select(
        "upload_id", "file_name", col("modified_at").alias("received_at"), "content"
    )


def read_submission_files(
    spark: SparkSession, paths: Paths, registry_path: str, report: Output | None = None
) -> DataFrame:
    """Read JSON files, each containing one manually entered essay, into the ``submissions`` schema.

    ``submission_id`` is the file's sequence number in the persistent registry at ``registry_path``. These numbers are
    small enough to embed in the IDs of the submission's entries, making those IDs unique and stable across reruns.
    """
    files_df = read_text_files(
        number_files(list_files(spark, paths, ".json"), registry_path), report
    )
    return files_df.select("file_no", "modified_at", "content").toDF(
        "submission_id", "received_at", "body"
    )


def read_result_files(
    spark: SparkSession, paths: Paths, run_id: int, report: Output | None = None
) -> DataFrame:
    """Read the CSV files of one scoring run into the ``result_files`` schema.

    Essay IDs encoded by ``file_stem`` are restored to their original values in ``file_name``.
    """
    files_df = read_text_files(list_files(spark, paths, ".csv"), report)
    stem = strip_suffix("file_name", RESULT_SUFFIX)
    essay_id = apply_arrow_udf(
        "key_of",
        _stems_to_keys,
        "string",
        when(stem.startswith(_ESCAPED), stem),
        "source",
        "path",
    )
    return files_df.withColumn("essay_id", essay_id).select(
        _file_id().alias("write_id"),
        lit(run_id).cast("long").alias("run_id"),
        coalesce(concat("essay_id", lit(RESULT_SUFFIX)), "file_name").alias(
            "file_name"
        ),
        col("modified_at").alias("written_at"),
        "content",
    )


def write_text_files(
    df: DataFrame,
    key_col: str,
    text_col: Column | str,
    suffix: str,
    output: Output,
    *,
    order: Sequence[str] = (),
    header: str = "",
    full: bool = True,
) -> str:
    """Write one file per key to a new version of ``output``: ``header``, then ``text_col`` sorted by ``order``.

    Rows are streamed, so a file may exceed task memory. Each attempt writes to a unique temporary file
    and then renames it. The version is committed only after all tasks succeed.
    """
    spark = df.sparkSession
    ship_package(spark)
    sorted_df = (
        df.withColumns(
            {"_key": col(key_col).cast("string"), "_text": concat_ws("", text_col)}
        )
        .select("_key", "_text", *order)
        .repartition(tasks_for(df), "_key")
        .sortWithinPartitions("_key", *order)
    )

    def write(version_dir: str) -> None:
        uri = Storage(spark, version_dir).uri(version_dir)
        counts_df = sorted_df.mapInArrow(
            lambda batches: _write_files(batches, uri, suffix, header), "n_files bigint"
        )
        counts_df.write.format("noop").mode("append").save()

    return output.commit(write, full=full)


def file_stem(key: str) -> str:
    """Encode ``key`` as a unique file stem that is safe from path traversal. Short, safe keys are left unchanged."""
    stem = (
        _ESCAPED + _TO_ESCAPE.sub(lambda match: f"%{ord(match[0]):02X}", key)
        if _UNSAFE_KEY.search(key)
        else key
    )
    if len(stem.encode()) <= _MAX_STEM_BYTES:
        return stem
    return _DIGESTED + hashlib.sha256(key.encode()).hexdigest()


def _file_id() -> Column:
    return shiftrightunsigned(xxhash64("path", "modified_at"), 1)


def _decode_files(df: DataFrame, report: Output | None) -> DataFrame:
    """Decode ``content`` as UTF-8 and materialize it, so that each file is read once and Spark has size statistics."""
    df = materialize_parquet(
        df.withColumn("content", try_validate_utf8(col("content").cast("string"))),
        "files",
    )
    invalid_df = df.filter(col("content").isNull()).select("path", "modified_at")
    if report:
        report.replace(invalid_df)
    elif first_invalid := invalid_df.orderBy("path").first():
        raise ValueError(f"{first_invalid.path} is not UTF-8.")
    return df.filter(col("content").isNotNull())


def _read(source: str, path: str) -> bytes:
    with task_file_system(source)[0].open_input_stream(
        path, compression=None
    ) as stream:
        return stream.read()


def _read_files(sources: pa.Array, paths: pa.Array) -> pa.Array:
    return pa.array(map(_read, sources.to_pylist(), paths.to_pylist()), pa.binary())


def _fetch_first_match(uris: Sequence[str], key: str, suffix: str) -> tuple | None:
    raw_name = key + suffix
    is_safe_name = (
        not re.search(r"[/\\\x00]", raw_name)
        and len(raw_name.encode()) <= _MAX_NAME_BYTES
    )
    candidate_names = dict.fromkeys(
        [file_stem(key) + suffix, raw_name][: 1 + is_safe_name]
    )
    for uri in uris:
        filesystem, directory = task_file_system(uri)
        for name in candidate_names:
            if (file_info := filesystem.get_file_info(f"{directory}/{name}")).is_file:
                return file_info.path, file_info.mtime, _read(uri, file_info.path)
    return None


def _stems_to_keys(stems: pa.Array, sources: pa.Array, paths: pa.Array) -> pa.Array:
    """Decode file stems to their original keys, or null for stems that ``file_stem`` would not produce."""

    def decode_stem(stem: str, source: str, path: str) -> str | None:
        key = unquote(stem.removeprefix(_ESCAPED))
        key_file = f"{path.rpartition('/')[0]}/{stem}{_KEY_SUFFIX}"
        if (
            stem.startswith(_DIGESTED)
            and task_file_system(source)[0].get_file_info(key_file).is_file
        ):
            key = _read(source, key_file).decode()
        return key if file_stem(key) == stem else None

    return pa.array(
        map(decode_stem, stems.to_pylist(), sources.to_pylist(), paths.to_pylist()),
        pa.string(),
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, suffix: str, header: str
) -> Iterator[pa.RecordBatch]:
    filesystem, directory = task_file_system(uri)
    filesystem.create_dir(directory)

    def write_file(name: str, texts: Iterable[str]) -> None:
        temp_path = f"{directory}/.{uuid.uuid4().hex}.tmp"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            stream.writelines(text.encode() for text in texts)
        filesystem.move(temp_path, f"{directory}/{name}")

    rows = (
        row
        for batch in batches
        for row in zip(
            batch["_key"].to_pylist(), batch["_text"].to_pylist(), strict=True
        )
    )
    n_files = 0
    for key, group in groupby(rows, itemgetter(0)):
        stem = file_stem(key)
        if stem.startswith(_DIGESTED):
            write_file(stem + _KEY_SUFFIX, [key])
        write_file(stem + suffix, chain([header], map(itemgetter(1), group)))
        n_files += 1
    yield pa.record_batch({"n_files": [n_files]})
