"""Generate surrogate ids to replace client ids that are missing, duplicated or unsafe as file names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from argumark.functions.ids import format_discourse_id, format_essay_id
from argumark.operators.ordering import number_rows, with_group_spans


def assign_ids(discourses: DataFrame) -> DataFrame:
    """``pos`` and the old ids of each row, with ``new_discourse_id`` and ``new_essay_id``.

    Twelve characters are too few for hashes, which would collide in a large corpus. So a discourse id spells the
    row's number in one sort by essay and ``pos``, and an essay id the number of the essay's first row.
    """
    numbered = number_rows(
        discourses.select("pos", "discourse_id", "essay_id"),
        ["essay_id", "pos"],
        "number",
    )
    return with_group_spans(numbered, "essay_id", "number").select(
        "pos",
        "discourse_id",
        "essay_id",
        format_discourse_id(col("number")).alias("new_discourse_id"),
        when(col("essay_id").isNotNull(), format_essay_id(col("group_start"))).alias(
            "new_essay_id"
        ),
    )
