from pyspark.sql.functions import col

from argumark.llm.sampling import sample_texts
from tests.llm.corpus import frame

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def test_splits_row_and_byte_limits_evenly_across_labels(spark):
    rows = [(i, f"{i:04}", "many") for i in range(2_000)] + [
        (i, f"{i:040}", "long") for i in range(50)
    ]
    rows += [
        (1, "a", "few"),
        (1, "a", "few"),
        (2, "x" * 201, "few"),
        (3, "", "few"),
        (4, None, "few"),
        (5, "b", None),
    ]
    sample = sample_texts(
        frame(spark, rows, LABELLED_SCHEMA), col("lang"), max_rows=90, max_bytes=600
    )
    assert {label: len(texts) for label, texts in sample.items()} == {
        "few": 1,
        "long": 5,
        "many": 30,
    }
    assert max(sample["many"]) > b"1000" > min(sample["many"])
