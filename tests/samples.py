"""Test data and helpers. All texts, IDs and malformed files here are synthetic."""

import json
import os
import pickle
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from argumark.models.encoders import Encoder
from argumark.models.model import Model
from argumark.models.tokens import TokenBatch
from argumark.schemas import DISCOURSE_TYPES, TABLES

UPLOAD_HEADER = "discourse_id,essay_id,discourse_text,discourse_type\n"
RESULT_HEADER = "discourse_id,Ineffective,Adequate,Effective\n"

EDGE_CASE_TEXTS = [
    "",
    " \t ",
    "NA",
    "null",
    ' outer, "quoted" spaces ',
    "a back\\slash at the end\\",
    "#hash first",
    "two\nlines and\r\nmore\rof them",
    "x[SEP]y [SEP [[SEP]] [CLS] [UNK] [PAD]",
    "n\N{NO-BREAK SPACE}b\x0bv\x0cf\x85n\N{LINE SEPARATOR}l",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE} cafe\N{COMBINING ACUTE ACCENT} \N{SLIGHTLY SMILING FACE}",
    "the " * 381,
    "the " * 382,
    "of " * 509,
    "and " * 600,
]
_WORDS = "the of and because evidence study people should never reason example opinion".split()


def folder_from_environment(env_var: str, description: str) -> Path:
    if env_var not in os.environ:
        pytest.fail(
            f"Set {env_var} to the folder that holds {description}.", pytrace=False
        )
    return Path(os.environ[env_var])


def at(minutes: float) -> datetime:
    return datetime(2030, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def prose(n_words: int, seed: int = 0) -> str:
    return " ".join(
        _WORDS[(i * i // 7 + seed * (i + 1) + seed // 12) % 12] for i in range(n_words)
    )


def body(essay_id: object, *texts: object, kind: str = "Claim") -> str:
    entries = [
        {"discourse_id": "client", "discourse": text, "type": kind} for text in texts
    ]
    return json.dumps({"essay_id": essay_id, "entries": entries})


def frame(spark: SparkSession, table_or_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` using a known table's schema or a DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(TABLES.get(table_or_ddl, table_or_ddl)))
    return spark.createDataFrame(_to_arrow_table(rows, schema))


class _CountingEncoder(Encoder):
    def __init__(self, inner: Encoder, n_inputs: Accumulator):
        super().__init__(inner.width, inner.batch_size)
        self.inner = inner
        self.n_inputs = pickle.dumps(n_inputs)

    def states(self, inputs: TokenBatch):
        # Workers cache the model across tasks, but an accumulator only counts for the task that unpickled it.
        pickle.loads(self.n_inputs).add(len(inputs))
        return self.inner.states(inputs)


def make_counting_model(spark: SparkSession, model: Model) -> tuple[Model, Accumulator]:
    """Return a copy of a single-checkpoint model and an accumulator counting the inputs it encodes on executors."""
    n_inputs, (checkpoint,) = spark.sparkContext.accumulator(0), model.checkpoints
    counting_checkpoint = replace(
        checkpoint, encoder=_CountingEncoder(checkpoint.encoder, n_inputs)
    )
    return replace(model, checkpoints=(counting_checkpoint,)), n_inputs


@contextmanager
def configured(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def write_edge_case_tables(base_dir: Path, output_dir: Path) -> None:
    """Copy the tables in ``base_dir`` to ``output_dir``, adding edge-case rows and one essay that skews the data."""
    extra_rows = _edge_case_rows()
    for name in TABLES:
        table = pq.read_table(base_dir / f"{name}.parquet")
        table = pa.concat_tables(
            [table, _to_arrow_table(extra_rows.get(name, []), table.schema)]
        )
        pq.write_table(table, output_dir / f"{name}.parquet")


def write_empty_tables(base_dir: Path, output_dir: Path) -> None:
    for name in TABLES:
        table = pq.read_table(base_dir / f"{name}.parquet")
        is_model = name.startswith(("model_", "pretrained_"))
        pq.write_table(
            table if is_model else table.slice(0, 0), output_dir / f"{name}.parquet"
        )


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def _edge_case_rows() -> dict[str, list[tuple]]:
    essay_ids = [
        "007",
        "7",
        "",
        "../up",
        "_x",
        "\N{SLIGHTLY SMILING FACE}",
        "\N{REPLACEMENT CHARACTER}",
        "a.txt",
        None,
    ]
    skewed_rows = [
        (
            10**12 + 70_001 * n,
            f"c{n % 250}",
            "crowd",
            prose(3, n % 40),
            DISCOURSE_TYPES[n % 3],
        )
        for n in range(560)
    ]
    text_cases = [
        (-1 - n, f"e{n}", "long", text, "Claim")
        for n, text in enumerate([*EDGE_CASE_TEXTS, None])
    ]
    essay_id_cases = [
        (-(2**63) + n, None, essay_id, prose(4, n), None)
        for n, essay_id in enumerate(essay_ids)
    ]
    labels = ["Effective", "Ineffective", "Adequate", "effective", None]
    hidden_state = [0.5] * 8
    return {
        "discourses": [
            *skewed_rows,
            *text_cases,
            *essay_id_cases,
            (2**63 - 1, "", "blank", "people", "claim"),
        ],
        "rated_discourses": [
            (*row, labels[n % 5]) for n, row in enumerate(text_cases + essay_id_cases)
        ],
        "essay_files": [
            ("crowd.txt", at(0), prose(20)),
            ("long.txt", at(5), prose(2100) + "\r\n" + " ".join(EDGE_CASE_TEXTS)),
            ("blank.txt", at(0), " \r\n"),
            ("007.txt", at(9), ""),
            (".txt", at(0), "\N{BYTE ORDER MARK}a\rb\r\r\n"),
            ("a.txt.txt", at(0), "people"),
            ("7.TXT", at(0), "people"),
        ],
        "template_rows": [
            (-1, None, None, None, None, "note"),
            (-(2**63), None, 1.0, 1.0, 1.0, None),
            (-999, "x"),
        ],
        "uploads": [
            (10**6 + n, "made-up.csv", at(n // 2), content)
            for n, content in enumerate(_edge_case_uploads())
        ],
        "submissions": _edge_case_submissions(),
        "result_files": _edge_case_results(skewed_rows),
        "encoder_outputs": [
            (-1, [], []),
            (-2, [hidden_state, None], [1, 0]),
            (-3, [[*hidden_state[1:], None]], [1]),
            (-4, [[*hidden_state[1:], float("-inf")]], [0]),
            (-5, [hidden_state[1:], [*hidden_state, 1.0]], [1, 1]),
            (-6, [hidden_state], [None]),
            (-7, [hidden_state], [2]),
            (-8, [[3e38] * 8, [3e38] * 8, hidden_state], [1, 1, 0]),
            (-9, None, [1]),
            (-10, [hidden_state], [0]),
        ],
        "documents": [
            (-1, None),
            (-2, ""),
            (-3, "\n".join(EDGE_CASE_TEXTS)),
            (-4, "\n\n".join(["people"] * 300)),
        ],
    }


def _edge_case_uploads() -> list[str]:
    def make_upload(n_essays: int) -> str:
        return UPLOAD_HEADER + "".join(
            f"d,{n},{prose(3, n)},Lead\n" for n in range(n_essays)
        )

    return [
        "",
        "\n\r\n",
        '"never closed',
        UPLOAD_HEADER,
        make_upload(20) + "d,,no essay,Lead\n",
        make_upload(21),
        make_upload(21) + "d,1,x,claim\nd,1,x,\nd,1,x,<null>\nd,1,x,claim",
        UPLOAD_HEADER + 'a,b,c,Lead,extra\na,b,"open',
        UPLOAD_HEADER + 'a,b,c,Lead,"open ""',
        UPLOAD_HEADER
        + ',tie,,Lead\r"x"y"z,tie,"",Claim\r\n\r\nq,7,"a\r\n""b""",Claim\nr,007,NA,Claim',
        '\N{BYTE ORDER MARK}"discourse_type",essay_id,essay_id,,discourse_text,discourse_id\nLead,tie,no,,people',
        UPLOAD_HEADER
        + "".join(f"d{n},e{n % 2},{prose(2, n)},Claim\n" for n in range(300)),
    ]


def _edge_case_submissions() -> list[tuple]:
    payloads = [
        (0, body("tie", "people", "people", "study")),
        (5, body("tie", "people", "never", "never", kind="Intro")),
        (5, body("tie", "never")),
        (35, body("tie", *EDGE_CASE_TEXTS)),
        (65.001, body("tie", "")),
        (0, body("", "people")),
        (0, body(12, 34, True)),
        (0, body("many", *(prose(2, n) for n in range(300)))),
        (0, body("x", "people") + " trailing"),
        (0, '{"entries": [{"discourse": "a"}, 5], "essay_id": "x"}'),
        (0, body("x", None)),
        (0, None),
    ]
    rows = [
        (10**6 + n, at(minutes), payload)
        for n, (minutes, payload) in enumerate(payloads)
    ]
    return rows + rows[:2]


def _edge_case_results(skewed_rows: list[tuple]) -> list[tuple]:
    complete_csv = RESULT_HEADER + "".join(
        f"{row[1]},0.25,.25,5e-1\n" for row in skewed_rows
    )
    numeric_edge_cases = (
        "e15,+1.,0,-0\ne14,1e999,nan,0x1\ne13, 0.5,0.5,0\ne0,1,0,0\ne11,1d,2,-1\n"
    )
    files = [
        (1, "crowd_sample.csv", 130, complete_csv),
        (1, "crowd_sample.csv", 10, complete_csv),
        (2, "crowd_sample.csv", 130, complete_csv[: len(complete_csv) // 2]),
        (2, "crowd_sample.csv", 500, complete_csv + '"'),
        (1, "long_sample.csv", 5, RESULT_HEADER + numeric_edge_cases),
        (
            1,
            "007_sample.csv",
            8,
            "Effective,Adequate,Ineffective,discourse_id\n0.2,0.2,0.2,\n",
        ),
        (3, "_sample.csv", 8, ""),
        (3, "final.csv", 8, complete_csv),
    ]
    return [
        (10**6 + n, run, name, at(minutes), content)
        for n, (run, name, minutes, content) in enumerate(files)
    ]
