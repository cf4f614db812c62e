"""Feedback reports for teachers and writers, derived from model scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    sort_array,
    struct,
    unhex,
    when,
    zeroifnull,
)

from argumark.functions.scores import quantize_score, mean_scores, top_class
from argumark.functions.text import text_digest, type_group
from argumark.models.model import Model
from argumark.operators.ordering import (
    number_within_groups,
    top_per_group,
    with_cumulative_weight,
)
from argumark.operators.scoring import scorable, with_scores
from argumark.operators.skew import salted_join
from argumark.operators.submissions import (
    parse_submissions,
    score_entries,
    submission_entries,
    without_redeliveries,
)
from argumark.schemas import DISCOURSE_TYPES, SCORES
from argumark.session import materialize


def essay_report_cards(
    discourses: DataFrame, essays: DataFrame, model: Model
) -> DataFrame:
    """Report each essay's mean scores, weakest and strongest discourse, and missing discourse types."""

    def argmax_pos(score_column: str) -> Column:
        return F.min(struct(-quantize_score(score_column), "pos"))["pos"]

    missing_types = [
        when(count_if(col("discourse_type") == name) == 0, name)
        for name in DISCOURSE_TYPES
    ]
    return (
        with_scores(scorable(discourses, essays, model), model)
        .groupBy("essay_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(top_class() == "Ineffective").alias("n_ineffective"),
            *mean_scores(),
            argmax_pos("ineffective").alias("weakest_pos"),
            argmax_pos("effective").alias("strongest_pos"),
            concat_ws(", ", *missing_types).alias("missing_types"),
        )
    )


def rank_within_type(
    discourses: DataFrame, essays: DataFrame, model: Model
) -> DataFrame:
    """Compute each discourse's exact rank by Effective score within its type, and the fraction that scores lower."""
    scored = with_scores(scorable(discourses, essays, model), model)
    scored = materialize(
        scored.select(
            "pos", type_group(), "effective", quantize_score("effective").alias("value")
        )
    )
    histogram = with_cumulative_weight(
        scored.groupBy("type_group", "value").count(), ["type_group"], "value", "count"
    )
    n_below = col("total_below")
    group_size = col("group_total")
    return salted_join(scored, histogram, ["type_group", "value"], "pos").select(
        "pos",
        "type_group",
        "effective",
        (group_size - n_below - col("count") + 1).alias("score_rank"),
        (n_below / group_size).alias("share_below"),
    )


def review_queue(
    discourses: DataFrame, essays: DataFrame, model: Model, per_type: int = 50
) -> DataFrame:
    """Select each type's predictions with the smallest margin between the top two classes, at most one per essay."""
    sorted_scores = sort_array(array(*SCORES), asc=False)
    candidate = struct(
        quantize_score(sorted_scores[0] - sorted_scores[1]).alias("margin"),
        "pos",
        top_class().alias("top_class"),
        sorted_scores[0].alias("top_score"),
        sorted_scores[1].alias("second_score"),
    )
    essay_candidates = (
        with_scores(scorable(discourses, essays, model), model)
        .groupBy(type_group(), "essay_id")
        .agg(F.min(candidate).alias("candidate"))
        .select("type_group", "essay_id", "candidate.*")
    )
    queue = top_per_group(
        essay_candidates, ["type_group"], ["margin", "pos"], per_type, "queue_rank"
    )
    return queue.select(
        "type_group",
        "queue_rank",
        "pos",
        "essay_id",
        "top_class",
        "top_score",
        "second_score",
    )


def revision_progress(submissions: DataFrame, model: Model) -> DataFrame:
    """Compare each valid submission with the essay's previous revision by mean Effective score and new entry count."""
    parsed = materialize(
        parse_submissions(without_redeliveries(submissions)).drop("body")
    )
    submission_stats = (
        score_entries(parsed, model, in_place=True)
        .groupBy("submission_id", "essay_id", "received_at")
        .agg(count("*").alias("n_entries"), avg("effective").alias("mean_effective"))
    )
    revisions = number_within_groups(
        submission_stats, "essay_id", ["received_at", "submission_id"], "revision_no"
    )
    previous = revisions.select(
        "essay_id",
        (col("revision_no") + 1).alias("revision_no"),
        col("submission_id").alias("previous_id"),
        col("mean_effective").alias("previous_mean_effective"),
    )
    revisions = materialize(
        revisions.join(previous, ["essay_id", "revision_no"], "left")
    )
    return revisions.join(
        _count_unchanged_entries(parsed, revisions), "submission_id", "left"
    ).select(
        "submission_id",
        "essay_id",
        "revision_no",
        "n_entries",
        when(col("revision_no") > 1, col("n_entries") - zeroifnull("n_kept")).alias(
            "n_new_entries"
        ),
        "mean_effective",
        "previous_mean_effective",
    )


def _count_unchanged_entries(parsed: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return ``n_kept`` per ``submission_id``: the number of entries whose text also appears in ``previous_id``."""
    text_hashes = submission_entries(parsed).select(
        col("submission_id").alias("source_id"),
        unhex(text_digest("discourse_text")).alias("text"),
    )
    revision_sources = revisions.dropna(subset="previous_id").select(
        "submission_id",
        explode(array("submission_id", "previous_id")).alias("source_id"),
    )
    is_current = col("source_id") == col("submission_id")
    return (
        text_hashes.join(revision_sources, "source_id")
        .groupBy("submission_id", "text")
        .agg(
            count_if(is_current).alias("n_own"),
            bool_or(~is_current).alias("in_previous"),
        )
        .filter("in_previous")
        .groupBy("submission_id")
        .agg(F.sum("n_own").alias("n_kept"))
    )
