"""Corpus profiling: sequence lengths, label distribution, out-of-vocabulary tokens and argument structure."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    percentile_approx,
    when,
)

from argumark.functions.arrow import downcast_large_types
from argumark.functions.text import type_group
from argumark.functions.words import split_tokens, token_count
from argumark.operators.essays import join_essays, filter_with_essay_id
from argumark.operators.ordering import number_rows
from argumark.schemas import CLASSES, LABEL, MAX_LENGTH
from argumark.session import materialize
from argumark.shipping import ship_package


def truncation_report(
    discourses: DataFrame, essays: DataFrame, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Report truncation and fixed-length padding overhead at ``max_length`` for each discourse type."""
    token_budget = max_length - 2
    discourse_tokens = col("discourse_tokens")
    total_tokens = col("n_tokens")
    return (
        _token_lengths(discourses, essays)
        .groupBy("type_group")
        .agg(
            F.count("*").alias("n_rows"),
            count_if(total_tokens > token_budget).alias("n_truncated"),
            count_if(discourse_tokens > token_budget).alias("n_discourse_cut"),
            count_if(
                (col("essay_tokens") > 0) & (discourse_tokens + 1 >= token_budget)
            ).alias("n_essay_lost"),
            F.sum(total_tokens).alias("tokens_total"),
            F.sum(greatest(total_tokens - token_budget, lit(0))).alias("tokens_lost"),
            F.sum(greatest(token_budget - total_tokens, lit(0))).alias(
                "padding_positions"
            ),
        )
    )


def length_quantiles(
    discourses: DataFrame,
    essays: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute approximate percentiles of untruncated input length per discourse type, with a rank error of 0.1%."""
    quantiles = percentile_approx(
        "n_tokens", [percentile / 100 for percentile in percentiles], 1000
    )
    return (
        _token_lengths(discourses, essays)
        .groupBy("type_group")
        .agg(
            lit(list(percentiles)).alias("pct"),
            quantiles.alias("n_tokens"),
            F.count("*").alias("n_rows"),
        )
        .select("type_group", inline(arrays_zip("pct", "n_tokens")), "n_rows")
    )


def label_profile(rated: DataFrame) -> DataFrame:
    """Compute the row count, share within the type, and mean and exact median length per discourse type and label.

    The median is computed from a histogram, which stays small because it has one row per distinct length.
    """
    label = (
        when(col(LABEL).isin(*CLASSES), col(LABEL)).otherwise("Other").alias("label")
    )
    length, count = col("n_tokens"), col("count")
    return (
        rated.withColumn("n_tokens", token_count("discourse_text"))
        .groupBy(type_group(), label, length)
        .count()
        .groupBy("type_group", "label")
        .agg(
            F.sum(count).alias("n_rows"),
            (F.sum(length * count) / F.sum(when(length.isNotNull(), count))).alias(
                "mean_tokens"
            ),
            F.percentile(length, 0.5, count).alias("median_tokens"),
        )
        .withColumn(
            "share",
            col("n_rows") / F.sum("n_rows").over(Window.partitionBy("type_group")),
        )
        .select(
            "type_group", "label", "n_rows", "share", "mean_tokens", "median_tokens"
        )
    )


def frequent_unknown_tokens(
    essays: DataFrame, model_tokens: DataFrame, inverse_min_support: int = 500
) -> DataFrame:
    """Find out-of-vocabulary (OOV) tokens that make up at least ``1 / inverse_min_support`` of all OOV occurrences.

    Each task pre-aggregates its tokens, so shuffle size scales with the distinct tokens and the counts are exact.
    """
    ship_package(essays.sparkSession)
    partial_counts = essays.select("essay_text").mapInArrow(
        _count_tokens, "token string, count bigint"
    )
    counts = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    oov_counts = materialize(
        counts.join(
            model_tokens.select(col("piece").alias("token")), "token", "left_anti"
        )
    )
    oov_total = lit(oov_counts.agg(F.sum("count")).first()[0]).cast("long")
    return oov_counts.filter(col("count") * inverse_min_support >= oov_total).select(
        "token", col("count").alias("est_count"), oov_total.alias("total_unknown")
    )


def argument_transitions(discourses: DataFrame) -> DataFrame:
    """Count transitions between consecutive discourse types within essays, with 'Start' and 'End' as boundary markers.

    Uses a self-join on consecutive row numbers instead of a per-essay window to avoid skew from large essays.
    """
    numbered = number_rows(
        filter_with_essay_id(discourses).select("essay_id", "pos", type_group()),
        ["essay_id", "pos"],
        "number",
    )
    from_rows = numbered.select(
        "essay_id", "number", col("type_group").alias("from_type")
    )
    to_rows = numbered.select(
        "essay_id",
        (col("number") - 1).alias("number"),
        col("type_group").alias("to_type"),
    )
    return (
        from_rows.join(to_rows, ["essay_id", "number"], "full")
        .fillna({"from_type": "Start", "to_type": "End"})
        .groupBy("from_type", "to_type")
        .agg(
            F.count("*").alias("n_pairs"), count_distinct("essay_id").alias("n_essays")
        )
        .withColumn(
            "share",
            col("n_pairs") / F.sum("n_pairs").over(Window.partitionBy("from_type")),
        )
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = split_tokens(
            downcast_large_types(batch["essay_text"]).drop_null()
        ).values.value_counts()
        yield pa.record_batch(counts.flatten(), ["token", "count"])


def _token_lengths(discourses: DataFrame, essays: DataFrame) -> DataFrame:
    """Return each scorable row's discourse, essay and total token counts. The total includes the separator."""
    discourse_tokens = token_count("discourse_text").alias("discourse_tokens")
    rows = join_essays(
        filter_with_essay_id(discourses).select(
            "pos", "essay_id", type_group(), discourse_tokens
        ),
        essays.select("essay_id", token_count("essay_text").alias("essay_tokens")),
        "inner",
    )
    return rows.withColumn(
        "n_tokens", col("discourse_tokens") + 1 + col("essay_tokens")
    ).dropna(subset="n_tokens")
