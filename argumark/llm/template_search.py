"""Exact search for a frequent template matching a line, over all of its neighbors (similar lines).

A template is expanded from its ``start`` line by adding one neighbor at a time, each contributing a new text. Positions
where the lines differ become ``variable``, up to a limit of ``room``. A template is frequent once it has ``min_texts``
supporting texts (``holders``), so it takes fewer than ``min_texts`` steps to reach.

Each search first expands greedily, then falls back to a breadth-first search over all neighbors. The fallback is
complete: until a template is reached, one of its lines always adds a new text without making any position outside
that template variable. Candidates and neighbors are stored as separate rows and never collected into a single value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_union,
    col,
    count,
    least,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from argumark.llm.prefilter import build_bloom_filter
from argumark.operators.skew import salted_join
from argumark.session import materialize_parquet

_SEARCH_KEYS = ["start", "needs_earlier"]


def search_templates(
    searches: DataFrame, neighbors: DataFrame, min_texts: int
) -> DataFrame:
    """Return one frequent template per search, where one exists, with the same columns as ``searches``.

    ``searches`` has ``start, needs_earlier, room, variable, holders`` and ``earliest`` (the lowest text rank). If
    ``needs_earlier`` is set, the template must include a line from an earlier text. ``neighbors`` has ``start``,
    ``texts``, ``first`` (the lowest text rank) and ``differ`` (mismatched positions). A start line is its own neighbor.
    """
    searches = materialize_parquet(
        _filter_feasible_searches(searches, neighbors, min_texts), "line-searches"
    )
    if searches.isEmpty():
        return searches
    neighbors = materialize_parquet(
        build_bloom_filter(searches, "start").likely(neighbors), "searched-partners"
    )
    seed_condition = when(
        col("needs_earlier"), col("first") < col("earliest")
    ).otherwise(_has_new_text())
    seeds = materialize_parquet(
        _expand_templates(
            neighbors.join(searches.hint("merge"), "start"), seed_condition
        ),
        "line-seeds",
    )
    templates = _expand_greedily(seeds, neighbors, min_texts)
    candidates = materialize_parquet(
        _filter_unresolved(seeds, templates), "line-candidates"
    )
    while not candidates.isEmpty():
        new_templates = materialize_parquet(
            _select_best_candidates(
                candidates.filter(_meets_min_texts(min_texts)), min_texts
            ),
            "line-templates",
        )
        templates = templates.unionByName(new_templates)
        pairs = salted_join(
            _filter_unresolved(candidates, new_templates),
            neighbors,
            ["start"],
            "variable",
        )
        candidates = materialize_parquet(
            _expand_templates(pairs, _has_new_text()), "line-candidates"
        )
    return templates


def fitting(pairs: DataFrame) -> DataFrame:
    """Merge ``differ`` into ``variable`` for each template-neighbor pair, keeping pairs within the ``room`` limit."""
    pairs = pairs.withColumn("variable", sort_array(array_union("variable", "differ")))
    return pairs.filter(size("variable") <= col("room"))


def _filter_feasible_searches(
    searches: DataFrame, neighbors: DataFrame, min_texts: int
) -> DataFrame:
    """Keep searches whose neighbors have at least ``min_texts`` texts in total, including an earlier one if required."""
    neighbor_stats = neighbors.groupBy("start").agg(
        F.sum(size("texts")).alias("n_texts"), F.min("first").alias("first")
    )
    return (
        searches.join(
            neighbor_stats.filter(col("n_texts") >= min_texts).hint("merge"), "start"
        )
        .filter(~col("needs_earlier") | (col("first") < col("earliest")))
        .select(*searches.columns)
    )


def _meets_min_texts(min_texts: int) -> Column:
    return size("holders") >= min_texts


def _has_new_text() -> Column:
    return size(array_except("texts", "holders")) > 0


def _filter_unresolved(candidates: DataFrame, resolved: DataFrame) -> DataFrame:
    return candidates.join(
        resolved.select(*_SEARCH_KEYS).hint("merge"), _SEARCH_KEYS, "left_anti"
    )


def _expand_greedily(
    seeds: DataFrame, neighbors: DataFrame, min_texts: int
) -> DataFrame:
    """Find frequent templates greedily, avoiding an exhaustive search for lines with many close neighbors."""
    is_frequent = _meets_min_texts(min_texts)
    best = materialize_parquet(
        _select_best_candidates(seeds, min_texts), "line-templates"
    )
    templates = best.filter(is_frequent)
    while not best.filter(~is_frequent).isEmpty():
        expanded = _expand_templates(
            neighbors.join(best.filter(~is_frequent).hint("merge"), "start"),
            _has_new_text(),
        )
        best = materialize_parquet(
            _select_best_candidates(expanded, min_texts), "line-templates"
        )
        templates = templates.unionByName(best.filter(is_frequent))
    return templates


def _expand_templates(pairs: DataFrame, condition: Column) -> DataFrame:
    """Expand templates by each compatible neighbor satisfying ``condition``, counting ``n_partners`` per expansion."""
    supporting_texts = sort_array(array_union("holders", "texts"))
    return (
        fitting(pairs)
        .filter(condition)
        .withColumn("holders", supporting_texts)
        .groupBy(*_SEARCH_KEYS, "room", "variable")
        .agg(
            count("*").alias("n_partners"),
            max_by("holders", struct(size("holders"), "holders")).alias("holders"),
            F.min(least("earliest", "first")).alias("earliest"),
        )
    )


def _select_best_candidates(candidates: DataFrame, min_texts: int) -> DataFrame:
    """Select one template per search, ranking by sufficient estimated support, then by fewest variable positions."""
    support = size("holders") + col("n_partners") - 1
    sort_key = struct(support < min_texts, size("variable"), -support, "variable")
    best = min_by(struct("room", "variable", "holders", "earliest"), sort_key)
    return (
        candidates.groupBy(*_SEARCH_KEYS)
        .agg(best.alias("choice"))
        .select(*_SEARCH_KEYS, "choice.*")
    )
