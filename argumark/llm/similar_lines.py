"""Exact similarity join on lines using prefix filtering (Chaudhuri et al., 2006).

Each line has a unique ``shape``, a ``leaf`` and an array of ``fields``. Its *neighbors* are the lines in the same leaf
that match it in at least ``least`` positions. With fields ranked by descending frequency, the rarest field shared by
two neighbors has rank ``least`` or later in both. Candidate pairs can therefore be found by joining on rare fields only.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from argumark.operators.skew import salted_join
from argumark.operators.staging import with_columns_computed_once
from argumark.session import materialize_parquet


def ranked_lines(lines: DataFrame, min_texts: int) -> DataFrame:
    """Add each line's ``rare`` fields and ``core``, a hash of its ``least`` most frequent fields.

    A field is ranked only if it occurs in multiple lines with at least ``min_texts`` ``texts`` in total, since no other
    field can be constant in a template. Lines with too few such fields are dropped.
    """
    fields = lines.select(
        "shape", "leaf", "least", size("texts").alias("n_texts"), posexplode("fields")
    )
    fields = fields.select(
        "shape", "least", "n_texts", xxhash64("leaf", "pos", "col").alias("field")
    )
    field_counts = fields.groupBy("field").agg(
        count("*").alias("n_lines"), F.sum("n_texts").alias("n_texts")
    )
    shared_fields = field_counts.filter(
        (col("n_lines") > 1) & (col("n_texts") >= min_texts)
    ).select("field", "n_lines")
    ranked_fields = (
        fields.join(
            materialize_parquet(shared_fields, "line-fields").hint("merge"), "field"
        )
        .groupBy("shape", "least")
        .agg(
            sort_array(collect_list(struct("n_lines", "field")), asc=False)[
                "field"
            ].alias("ranked")
        )
        .filter(size("ranked") >= col("least"))
        .select(
            "shape",
            xxhash64(F.slice("ranked", 1, "least")).alias("core"),
            F.slice("ranked", "least", size("ranked")).alias("rare"),
        )
    )
    return lines.join(ranked_fields.hint("merge"), "shape")


def find_similar_lines(query_lines: DataFrame, candidate_lines: DataFrame) -> DataFrame:
    """Return each query line's neighbors in ``candidate_lines``, including itself, and the positions that ``differ``.

    Both inputs come from ``ranked_lines``, and ``start`` identifies the query line. The join is salted to handle skew.
    """
    query_fields = query_lines.select(
        col("shape").alias("start"), explode("rare").alias("field")
    )
    candidate_fields = candidate_lines.select("shape", explode("rare").alias("field"))
    pairs = (
        salted_join(candidate_fields, query_fields, ["field"], "shape")
        .select("start", "shape")
        .distinct()
        .join(
            query_lines.select(
                col("shape").alias("start"), col("fields").alias("own")
            ).hint("merge"),
            "start",
        )
        .join(candidate_lines.drop("core", "rare").hint("merge"), "shape")
    )
    values = col("fields")
    query_values = col("own")
    mismatches = F.filter(
        sequence(lit(0), size(values) - 1), lambda i: values[i] != query_values[i]
    )
    return (
        with_columns_computed_once(pairs, differ=mismatches)
        .filter(size(values) - size("differ") >= col("least"))
        .drop("own")
    )
