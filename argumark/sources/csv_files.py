"""Read and write CSV files of any size, with headers, preserving row order.

Each file is parsed against its own header by the shared ``functions.csv`` parser, and no record is silently dropped.
Quoted values may span lines, so files are not splittable and one task streams each; split large corpora into many files.
A task holds only one batch of records in memory at a time, and fails on an oversized record.
"""

import io
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from typing import TextIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct, when

from argumark.functions.csv import read_records
from argumark.operators.ordering import number_rows
from argumark.schemas import CLASSES, SCORES
from argumark.session import collect_bounded, materialize_parquet
from argumark.shipping import ship_package
from argumark.sources.listing import list_files
from argumark.sources.outputs import Output
from argumark.sources.storage import Storage, task_file_system

# Standard CSV escapes quotes by doubling them and preserves surrounding whitespace; Spark's defaults do neither.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MAX_HEADERS = 1_000
# An unclosed quote turns the rest of the file into one record, which uses about ten bytes of memory per character.
MAX_RECORD_CHARS = 64 << 20
_RECORDS_PER_BATCH = 2_048
_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")

BAD_RECORD_SCHEMA = (
    "struct<file string, record_no bigint, status string, raw_record string>"
)


class CsvError(ValueError):
    """Raised when a CSV record cannot be loaded."""


def read_csv(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = (),
    *,
    only: bool = False,
    strict: bool = True,
) -> DataFrame:
    """Read a CSV file or directory as string columns: the union of all headers, or ``only`` the ``required`` ones.

    ``pos`` is the 1-based record number across files in name order. A malformed record raises ``CsvError``. If
    ``strict`` is false, it becomes a row of nulls at the same position, with details in an added ``defect`` column.
    """
    files_df = list_csv_files(spark, path)
    columns = _column_names(files_df)
    if missing := [name for name in required if name not in columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}.")
    columns = list(required) if only else columns
    if len({name.lower() for name in columns} - {"pos", "defect"}) < len(columns):
        raise ValueError(
            f"{path} has columns that differ only in case, or one of the reserved names pos and defect."
        )
    records_df = number_records(read_csv_records(files_df, columns, required))
    field_exprs = [
        col("fields")[index].alias(name) for index, name in enumerate(columns)
    ]
    if strict:
        validate_records(records_df)
        return records_df.select(*field_exprs, "pos")
    defect = when(~loaded(), struct("file", "record_no", "status", "raw_record"))
    return records_df.select(*field_exprs, "pos", defect.alias("defect"))


def list_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """List the file or directory at ``path``. In a directory, skip markers and checksums (``_`` or ``.`` prefix)."""
    files_df = list_files(spark, path)
    return files_df.filter(
        ~col("file_name").rlike(r"\A[_.]")
        | (col("file_name") == path.rpartition("/")[2])
    )


def read_csv_records(
    files_df: DataFrame, columns: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Parse the listed files into one ``file, record_no, status, fields, raw_record`` row per record.

    ``status`` is the first match among ``open_quote`` (the record consumes the rest of the file; record 0 if it is the
    header), ``long_record``, ``missing_columns`` (from ``required``), ``not_utf8`` and ``loaded``. Loaded records have
    the values of ``columns`` in ``fields``, null if missing or empty. Others keep their source text in ``raw_record``.
    """
    return _parse_records(
        files_df.select(col("path").alias("file"), "source", "path"),
        _open_file,
        columns,
        required,
    )


def parse_csv_contents(
    files_df: DataFrame, key_col: str, columns: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Like ``read_csv_records``, but parse each file from the ``content`` column and use ``key_col`` as ``file``."""
    contents_df = files_df.select(col(key_col).alias("file"), "content")
    return _parse_records(
        contents_df, lambda content: io.StringIO(content, newline=""), columns, required
    )


def number_records(records_df: DataFrame) -> DataFrame:
    """Add a 1-based ``pos``, ordered by file and record. This also repartitions large files across all tasks."""
    return number_rows(
        materialize_parquet(records_df, "records"), ["file", "record_no"], "pos"
    )


def loaded() -> Column:
    return col("status") == "loaded"


def validate_records(numbered_df: DataFrame) -> None:
    if (
        bad_record := numbered_df.filter(~loaded())
        .select("pos", "file", "record_no", "status")
        .orderBy("pos")
        .first()
    ):
        raise CsvError(
            f"Record {bad_record.record_no} of file {bad_record.file} cannot be loaded: {bad_record.status}."
        )


def write_csv(df: DataFrame, output: Output) -> str:
    """Replace ``output`` with CSV files with headers. Read in name order, they preserve the row order of ``df``."""
    return output.commit(lambda version_dir: df.write.csv(version_dir, **_CSV_OPTIONS))


def write_csv_partitions(
    df: DataFrame, output: Output, column: str, values: Sequence[int]
) -> str:
    """Write a ``<column>=<value>`` partition for each of ``values``, superseding only those partitions."""

    def write(out_dir: str) -> None:
        df.write.partitionBy(column).csv(out_dir, **_CSV_OPTIONS)
        empty_partitions = {f"{column}={value}" for value in values} - set(
            Storage(output.spark, out_dir).names(out_dir)
        )
        for partition in empty_partitions:
            df.drop(column).limit(0).write.csv(f"{out_dir}/{partition}", **_CSV_OPTIONS)

    return output.commit(write, full=False)


def score_output_columns() -> list[Column]:
    """The score columns under the names that they carry in files: Ineffective, Adequate, Effective."""
    return [
        col(score).alias(class_name)
        for score, class_name in zip(SCORES, CLASSES, strict=True)
    ]


def _open_file(source: str, path: str) -> TextIO:
    stream = task_file_system(source)[0].open_input_stream(path)
    return io.TextIOWrapper(
        stream, encoding="utf-8", errors="surrogateescape", newline=""
    )


def _escape_invalid_bytes(text: str) -> str:
    """Replace invalid UTF-8 bytes in ``text`` with hex escapes."""
    return text.encode(errors="surrogateescape").decode(errors="backslashreplace")


def _column_names(files_df: DataFrame) -> list[str]:
    """Return the distinct column names across all headers, in order of first appearance."""

    def read_header(source: str, path: str) -> list[str]:
        with _open_file(source, path) as lines:
            header = next(read_records(lines, MAX_RECORD_CHARS), None)
        return (
            []
            if header is None or header.open_quote
            else list(map(_escape_invalid_bytes, header.fields))
        )

    @arrow_udf("array<string>")
    def read_headers(sources: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            map(read_header, sources.to_pylist(), paths.to_pylist()),
            pa.list_(pa.string()),
        )

    headers_df = files_df.select("path", read_headers("source", "path").alias("names"))
    distinct_df = headers_df.groupBy("names").agg(F.min("path").alias("path"))
    sorted_headers = collect_bounded(
        distinct_df, _MAX_HEADERS, "The list of different headers"
    ).sort_by("path")
    return list(
        dict.fromkeys(
            name for names in sorted_headers["names"].to_pylist() for name in names
        )
    )


def _parse_records(
    files_df: DataFrame,
    open_text: Callable[..., TextIO],
    columns: Sequence[str],
    required: Sequence[str],
) -> DataFrame:
    """Parse files on the executors. ``files_df`` must have a ``file`` column, then the arguments of ``open_text``."""
    ship_package(files_df.sparkSession)
    types = {
        "record_no": pa.int64(),
        "status": pa.string(),
        "fields": pa.list_(pa.string()),
        "raw_record": pa.string(),
    }

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for file, *open_args in zip(*batch.to_pydict().values(), strict=True):
            with open_text(*open_args) as lines:
                try:
                    yield from (
                        (file, *row)
                        for row in _classify_records(lines, columns, required)
                    )
                except OverflowError as error:
                    raise CsvError(
                        f"In file {file}, {error}. Is a quote left open?"
                    ) from None

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = iter_rows(batch)
            row_type = pa.struct({"file": batch["file"].type, **types})
            while chunk := list(islice(rows, _RECORDS_PER_BATCH)):
                yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    key_type = files_df.schema["file"].dataType.simpleString()
    schema = f"file {key_type}, record_no bigint, status string, fields array<string>, raw_record string"
    return files_df.mapInArrow(parse_partition, schema)


def _classify_records(
    lines: Iterable[str], columns: Sequence[str], required: Sequence[str]
) -> Iterator[tuple]:
    for record_no, (fields, raw_record, open_quote) in enumerate(
        read_records(lines, MAX_RECORD_CHARS)
    ):
        if open_quote:
            status = "open_quote"
        elif record_no == 0:
            n_columns, has_required = len(fields), set(required) <= set(fields)
            field_indices = [
                fields.index(name) if name in fields else n_columns for name in columns
            ]
            continue
        elif len(fields) > n_columns:
            status = "long_record"
        elif not has_required:
            status = "missing_columns"
        elif not raw_record.isascii() and _UNDECODED_BYTE.search(raw_record):
            status = "not_utf8"
        else:
            padded = fields + [""] * (n_columns + 1 - len(fields))
            yield record_no, "loaded", [
                padded[index] or None for index in field_indices
            ], None
            continue
        yield record_no, status, None, _escape_invalid_bytes(raw_record)
