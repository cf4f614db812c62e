"""Approximate aggregates that avoid full model inference and exact distinct counts."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
    xxhash64,
)

from argumark.functions.sampling import uniform
from argumark.functions.scores import mean_scores
from argumark.functions.text import type_group
from argumark.functions.times import utc_day
from argumark.models.model import Model
from argumark.operators.essays import join_essays_to_texts
from argumark.operators.ordering import top_per_group
from argumark.operators.pruning import prune_by_keys
from argumark.operators.scoring import scorable, with_scores
from argumark.operators.submissions import parse_submissions
from argumark.operators.uploads import DEFAULT_RULES, UploadRules, validate_uploads
from argumark.session import materialize
from argumark.sources.loads import append_load, read_loads
from argumark.sources.outputs import Output

# 2**15 registers give a standard error of about 0.6% and use at most 32 kB per day.
_HLL_LG_CONFIG_K = 15
_SKETCHES_SCHEMA = "seen_on date, sketch binary"


def estimate_mean_scores(
    discourses: DataFrame, essays: DataFrame, model: Model, sample_size: int = 2000
) -> DataFrame:
    """Estimate mean scores per discourse type by scoring only a deterministic, uniform sample of its scorable rows."""
    population = join_essays_to_texts(
        discourses, essays.select("essay_id"), "left_semi"
    )
    population = materialize(population.select("pos", type_group()))
    group_sizes = broadcast(
        population.groupBy("type_group").agg(count("*").alias("n_rows"))
    )
    # Bottom-k sampling per type. Filter out large random keys early, with a margin of ten standard deviations.
    oversample_size = sample_size + 10 * math.sqrt(sample_size) + 100
    candidates = population.join(group_sizes, "type_group").filter(
        uniform("pos") * col("n_rows") <= oversample_size
    )
    sample = top_per_group(
        candidates, ["type_group"], [uniform("pos"), "pos"], sample_size, "draw_no"
    )
    sampled_rows = materialize(discourses.join(broadcast(sample), "pos"))
    return (
        with_scores(
            scorable(sampled_rows, prune_by_keys(essays, sampled_rows), model), model
        )
        .groupBy("type_group", "n_rows")
        .agg(count("*").alias("n_sampled"), *mean_scores())
    )


def estimate_daily_essays(
    submissions: DataFrame,
    uploads: DataFrame,
    output: Output,
    rules: UploadRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate the number of distinct essays received per UTC day and over the trailing seven days.

    Appends one HyperLogLog sketch per day to ``daily_sketches``, which ``estimate_essays_between`` queries by range.
    Merging sketches does not double-count essays, so later runs can safely process new input, replayed input, or both.
    """
    submitted = parse_submissions(submissions).select("received_at", "essay_id")
    validated = validate_uploads(uploads, rules, ("essay_id", "discourse_type"))
    uploaded = validated.select(
        "received_at", explode(array_distinct("records.essay_id"))
    )
    # Hash the IDs because HLL sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("essay_id"), _HLL_LG_CONFIG_K).alias("sketch")
    received = submitted.union(uploaded).filter(col("essay_id").isNotNull())
    sketch_output = output / "daily_sketches"
    append_load(
        received.groupBy(utc_day("received_at").alias("seen_on")).agg(sketch),
        sketch_output,
    )
    same_day_sketch = when(col("days_ago") == 0, col("sketch"))
    return (
        read_loads(sketch_output, _SKETCHES_SCHEMA)
        .withColumn("days_ago", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("seen_on", "days_ago").alias("seen_on"))
        .agg(
            _estimate_distinct(same_day_sketch).alias("essays_day"),
            _estimate_distinct("sketch").alias("essays_week"),
        )
        .filter(col("essays_day") > 0)
    )


def estimate_essays_between(output: Output, start_date: date, end_date: date) -> int:
    """Estimate the distinct essay count for an inclusive date range from the ``estimate_daily_essays`` sketches."""
    sketches = read_loads(output / "daily_sketches", _SKETCHES_SCHEMA).filter(
        col("seen_on").between(start_date, end_date)
    )
    return sketches.agg(_estimate_distinct("sketch")).first()[0]


def _estimate_distinct(sketch: Column | str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))
