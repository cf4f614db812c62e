"""Small synthetic corpora for tests."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "north": ("sk", "or", "ul", "ga", "rn", "vi", "hø", "ld", "ek", "ty"),
    "south": ("ma", "ri", "lo", "ci", "ón", "pe", "za", "ña", "do", "bu"),
    "east": ("ко", "на", "ст", "ви", "ру", "ле", "да", "мо", "чи", "пы"),
}
# Column names that the operators use internally or in their output.
CLASHING_NAMES = (
    "row results key words hashes bigrams known candidates matches lines drops tokens score fingerprint leader data "
    "range host path label draw count n_words kept language license spans anchor"
).split()


def words(seed: object, n_words: int, language: str = "north") -> list[str]:
    rng = random.Random(f"{seed} {language}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def prose(seed: object, n_words: int = 60, language: str = "north") -> str:
    """Generate synthetic text in nine-word sentences."""
    tokens = words(seed, n_words, language)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


LONG_TEXT = prose("long", 40_000)
# Edge cases: null, empty and blank texts; null and duplicate ids; a duplicate row; a very long text; a very long word.
ODD_ROWS = (
    (101, None),
    (102, ""),
    (103, " \t\r\n\x0b\x0c"),
    (None, prose("no id")),
    (None, None),
    (104, prose("twice")),
    (104, prose("twice")),
    (104, prose("same id")),
    (105, LONG_TEXT),
    (106, "x" * 200_000),
    (107, "Ünï\x00code 😀 a\xa0b\u2028c İ 中文 12"),
)


def frame(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from ``rows`` with three partitions."""
    names = [field.split()[0] for field in schema.split(", ")]
    table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(names)}
    )
    return spark.createDataFrame(table, schema).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"my {name}") for name in CLASHING_NAMES})


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def by_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in records(df)}


def assert_passed_through(
    results: Sequence[dict], input_rows: Sequence[tuple], replaced: Sequence[str]
) -> None:
    """Assert that each input row appears exactly once and that clashing columns not in ``replaced`` are unchanged."""
    assert sorted(
        ((row["doc_id"], row["text"]) for row in results), key=repr
    ) == sorted(input_rows, key=repr)
    assert all(
        row[name] == f"my {name}"
        for row in results
        for name in CLASHING_NAMES
        if name not in replaced
    )
