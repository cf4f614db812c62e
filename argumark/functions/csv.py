"""The shared CSV parser, plus expressions for columns where each value is a complete CSV file with its own header.

Spark's CSV reader applies one header to all files and accepts unterminated quotes, so it cannot parse or validate
these files. This module uses Python's reader instead: a quoted field extends to its closing quote, ``""`` escapes
a quote, lines end with LF, CRLF or CR, and empty lines are skipped.
"""

import csv
import io
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, replace, when

from argumark.functions.arrow import (
    apply_arrow_udf,
    lengths_to_offsets,
    to_struct_array,
)

_DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


class Record(NamedTuple):
    """A parsed CSV record.

    ``source`` is the raw text without its line terminator, or the rest of the file if ``open_quote`` is true.
    """

    fields: list[str]
    source: str
    open_quote: bool


class _ParsedFile(NamedTuple):
    header: list[str]
    records: list[list[str]]
    problem: str | None = None
    bad_record_no: int | None = None


def read_records(
    lines: Iterable[str], max_chars: int = sys.maxsize
) -> Iterator[Record]:
    """Yield a file's header followed by its records. ``lines`` must include their line terminators.

    Each record is buffered in memory, so a record longer than ``max_chars`` characters raises ``OverflowError``.
    """
    csv.field_size_limit(sys.maxsize)
    buffer, exhausted = [], False

    def iter_lines() -> Iterator[str]:
        nonlocal exhausted
        n_chars = 0
        for index, line in enumerate(lines):
            if (n_chars := len(line) + (n_chars if buffer else 0)) > max_chars:
                raise OverflowError(
                    f"the record from line {index + 1 - len(buffer)} exceeds {max_chars:,} characters"
                )
            buffer.append(line if index else line.removeprefix("\N{BYTE ORDER MARK}"))
            yield buffer[-1]
        exhausted = True

    # csv.reader only reads past the last line of a record when a quote is unterminated.
    for fields in csv.reader(iter_lines()):
        source = "".join(buffer)
        buffer.clear()
        if fields:
            yield Record(
                fields, source if exhausted else source.rstrip("\r\n"), exhausted
            )


def parse_csv(
    content: Column | str, string_cols: Sequence[str], numeric_cols: Sequence[str] = ()
) -> Column:
    """Parse each CSV file in ``content`` into a struct with these fields:

    - ``header``: the column names.
    - ``records``: structs of a 1-based ``record_no`` and the requested columns. Missing or empty values are null,
      as are values in ``numeric_cols`` unless the entire field is a finite decimal number.
    - ``problem`` and ``bad_record_no``: the first parse error (``open_quote`` or ``long_record``) and its record
      number (0 for the header). Both are null for valid files. Malformed files produce no records.
    """

    def parse(contents: pa.StringArray) -> pa.Array:
        files = [_parse_file(text) for text in contents.to_pylist()]
        return to_struct_array(
            header=pa.array([file.header for file in files], pa.list_(pa.string())),
            records=_build_records_array(files, string_cols, numeric_cols),
            problem=pa.array([file.problem for file in files], pa.string()),
            bad_record_no=pa.array([file.bad_record_no for file in files], pa.int64()),
        )

    fields = [
        "record_no bigint",
        *(f"{name} string" for name in string_cols),
        *(f"{name} double" for name in numeric_cols),
    ]
    schema = f"header array<string>, records array<struct<{', '.join(fields)}>>, problem string, bad_record_no bigint"
    return apply_arrow_udf("parse_csv", parse, schema, content)


def format_line(values: Sequence[Column]) -> Column:
    """Format ``values`` as a CSV line without a line terminator. Nulls become empty fields."""
    return concat_ws(",", *(_format_field(value.cast("string")) for value in values))


def _format_field(text: Column) -> Column:
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\r\n]'), quoted).otherwise(coalesce(text, lit("")))


def _parse_file(content: str) -> _ParsedFile:
    rows = []
    for fields, _, open_quote in read_records(io.StringIO(content, newline="")):
        if open_quote or (rows and len(fields) > len(rows[0])):
            return _ParsedFile(
                rows[0] if rows else [],
                [],
                "open_quote" if open_quote else "long_record",
                len(rows),
            )
        rows.append(fields)
    return _ParsedFile(rows[0] if rows else [], rows[1:])


def _build_records_array(
    files: Sequence[_ParsedFile],
    string_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> pa.ListArray:
    counts = np.array([len(file.records) for file in files], int)
    rows = pa.array(
        list(chain.from_iterable(file.records for file in files)), pa.list_(pa.string())
    )

    def extract_column(name: str) -> pa.Array:
        indices = np.array(
            [file.header.index(name) if name in file.header else -1 for file in files],
            int,
        ).repeat(counts)
        is_missing = (indices < 0) | (indices >= rows.value_lengths().to_numpy())
        fields = rows.values.take(
            pa.array(rows.offsets.to_numpy()[:-1] + indices, mask=is_missing)
        )
        return pc.if_else(pc.equal(fields, ""), None, fields)

    offsets = lengths_to_offsets(counts)
    records = to_struct_array(
        record_no=np.arange(1, len(rows) + 1) - offsets[:-1].repeat(counts),
        **{name: extract_column(name) for name in string_cols},
        **{name: _parse_decimals(extract_column(name)) for name in numeric_cols},
    )
    return pa.ListArray.from_arrays(offsets, records)


def _parse_decimals(fields: pa.StringArray) -> pa.Array:
    values = pc.if_else(
        pc.match_substring_regex(fields, _DECIMAL_PATTERN), fields, None
    ).cast(pa.float64())
    return pc.if_else(pc.is_finite(values), values, None)
