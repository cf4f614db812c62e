"""Expressions over the three class probabilities of a row."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, floor, greatest, lit, ln, when

from argumark.schemas import CLASSES, SCORES

# Compare scores at nine decimal places so that floating-point noise does not affect ordering.
SCORE_SCALE = 10**9
MIN_PROBABILITY = 1e-15


def score_columns(struct: Column | None = None) -> list[Column]:
    """Return the three scores in output order, from ``struct`` if given or from top-level columns otherwise."""
    return [
        col(name) if struct is None else struct[name].alias(name) for name in SCORES
    ]


def blend_scores(fold_scores: Column, weights: Sequence[float]) -> Column:
    """Combine an array of per-fold score structs into one struct of weighted sums."""
    weighted = {
        name: [fold_scores[i][name] * float(weight) for i, weight in enumerate(weights)]
        for name in SCORES
    }
    return F.struct(*(sum(terms).alias(name) for name, terms in weighted.items()))


def quantize_score(score: Column | str) -> Column:
    """Convert a score to an integer sort key with nine decimal places of precision."""
    return floor((col(score) if isinstance(score, str) else score) * SCORE_SCALE + 0.5)


def top_class(struct: Column | None = None) -> Column:
    """Return the highest-scoring class, or null if all scores are null. Ties are broken by ``CLASSES`` order."""
    keys = [quantize_score(score) for score in score_columns(struct)]
    max_key = greatest(*keys)
    return coalesce(
        *(when(key == max_key, name) for key, name in zip(keys, CLASSES, strict=True))
    )


def get_class_score(class_name: Column, struct: Column | None = None) -> Column:
    """Return the score for ``class_name``."""
    class_scores = zip(CLASSES, score_columns(struct), strict=True)
    return coalesce(*(when(class_name == name, score) for name, score in class_scores))


def log_loss(probability: Column) -> Column:
    """Compute the per-row log loss from the predicted probability of the true class."""
    return -ln(greatest(probability, lit(MIN_PROBABILITY)))


def mean_scores() -> list[Column]:
    """Return the aggregate expressions ``mean_ineffective``, ``mean_adequate`` and ``mean_effective``."""
    return [avg(name).alias(f"mean_{name}") for name in SCORES]
