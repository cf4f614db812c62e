"""Train a text quality classifier with positive-unlabelled (PU) learning, which needs no negative examples.

Trusted texts are the positives. Unlabelled text is a mixture of both classes, so its loss when labelled negative,
minus the positives' contribution, is an unbiased estimate of the negative risk. Training clamps that estimate at zero
(Kiryo et al., 2017, "Positive-Unlabeled Learning with Non-Negative Risk Estimator"). The positive fraction, or class
prior, is estimated from the texts most similar to the trusted ones (Garg et al., 2021, "Mixture Proportion Estimation
and PU Learning").

Each text is described by measures of its character distribution, repetition, length, and surprisal relative to the
trusted texts. Measures are computed once per unlabelled text. The prior and the risk are aggregated over all of them,
and Newton's method keeps the number of passes low.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnan, xxhash64

from argumark.llm.batches import map_slices, per_text, fast_to_pylist
from argumark.llm.lexicon import NGRAM_ORDERS, Lexicon, fit_lexicon
from argumark.llm.rows import pack, unpack, whole_text
from argumark.llm.sampling import sample_rows
from argumark.session import materialize_parquet
from argumark.training.solver import sum_batches

MAX_TRUSTED_ROWS = 5_000
THRESHOLD = 0.7
WEIGHT_DECAY = 1e-4

# Character classes whose relative frequency is measured in each text.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:",
    "!?",
    "#*$%&@^~",
    "|\\/_=+",
    "<>{}[]",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in _CHARACTER_CLASSES] for byte in range(256)], float
)
# Measure vector layout: surface measures, then n-gram surprisals, then log length.
_N_SURFACE_MEASURES = len(_CHARACTER_CLASSES) + 5
_N_MEASURES = _N_SURFACE_MEASURES + len(NGRAM_ORDERS) + 1
# Each ramp feature starts at one of these distances from the trusted mean, in standard deviations.
_KNOTS = np.array([1.0, 3.0, 6.0])
# Trusted texts are often truncated to the same length, which must not make slightly shorter texts look like outliers.
_MIN_DEVIATIONS = np.append(np.full(_N_MEASURES - 1, 0.01), 0.3)
# Surface measures are noisy in short texts and get half weight at _SHORT_BYTES. Surprisals need far fewer bytes.
_SHORT_BYTES, _SHORT_WORDING_BYTES = 100, 20
_PRIOR_WEIGHT = -8.0
_MIN_EXAMPLES = 2
_SEPARATION_DECAY = 0.01
# The fit has converged when a step changes the loss by no more than this.
_TOLERANCE = 1e-7
_MAX_PASSES = 200
_ROWS_PER_BATCH = 4_096
_MEASURED_ROWS_PER_TASK = 250_000

# Maps the texts' measures and fold ids (0 or 1) to a vector that is additive across texts.
StatisticFn = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Sums a statistic over all unlabelled texts.
AggregateFn = Callable[[StatisticFn], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """A linear model over features of a text's measures, standardized by the trusted ``mean`` and ``deviation``.

    ``prior`` is the estimated fraction of positives in the unlabelled corpus. Without ``weights``, every text that
    contains words scores 1.
    """

    lexicon: Lexicon
    prior: float = 1.0
    mean: np.ndarray | None = None
    deviation: np.ndarray | None = None
    weights: np.ndarray | None = None

    def scores(self, measures: np.ndarray) -> np.ndarray:
        """Score each ``measure_text`` row. Avoids a matrix product, which could make scores depend on batching."""
        has_words = ~np.isnan(measures[:, 0])
        if self.weights is None:
            return has_words.astype(float)
        logits = (features(measures, self.mean, self.deviation) * self.weights).sum(
            axis=1
        )
        return np.where(has_words, _sigmoid(logits), 0)

    def score_texts(self, texts: list[bytes]) -> np.ndarray:
        return self.scores(
            np.reshape(
                [measure_text(self.lexicon, text) for text in texts], (-1, _N_MEASURES)
            )
        )


def fit_quality_model(
    trusted: DataFrame, unlabelled: DataFrame, max_rows: int = MAX_TRUSTED_ROWS
) -> QualityModel:
    """Fit a model on all ``unlabelled`` texts and at most ``max_rows`` ``trusted`` ones, of any length.

    ``unlabelled`` should be the unfiltered corpus and may include the trusted rows. Trusted rows are deduplicated;
    unlabelled rows are not. Texts without words are ignored. If either set has fewer than two usable texts, there is
    not enough data to train on and the model is returned without weights.
    """
    return _fit_on_corpus(trusted, unlabelled, max_rows)[0]


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a quality ``score`` from 0 (worst) to 1 (best), and an ``accepted`` flag for ``score >= threshold``.

    The score depends only on the row's full text. A text that is null or has no words scores 0.
    """

    def score_batch(texts: pa.BinaryArray) -> pa.Array:
        return pa.array(model.score_texts(fast_to_pylist(texts)))

    score = map_slices(
        "score_quality", score_batch, pa.float64(), whole_text().cast("binary")
    )
    return unpack(
        pack(docs, score=score), score=col("score"), accepted=col("score") >= threshold
    )


def fit_and_score(
    trusted: DataFrame,
    docs: DataFrame,
    max_rows: int = MAX_TRUSTED_ROWS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Fit a model on ``docs`` and return ``doc_id, score, accepted`` for each row. Each text is read once."""
    model, measures_df = _fit_on_corpus(trusted, docs, max_rows)
    score = map_slices(
        "score_measures",
        lambda rows: pa.array(model.scores(_to_matrix(rows))),
        pa.float64(),
        "measures",
    )
    return measures_df.select("doc_id", score.alias("score")).withColumn(
        "accepted", col("score") >= threshold
    )


def fit_on_measures(
    lexicon: Lexicon, trusted: np.ndarray, unlabelled: np.ndarray
) -> QualityModel:
    """Fit a model on precomputed ``measure_text`` rows for the trusted and unlabelled texts."""
    return _fit(
        lexicon,
        trusted,
        len(unlabelled),
        lambda statistic: statistic(unlabelled, np.arange(len(unlabelled)) % 2),
    )


def measure_text(lexicon: Lexicon, text: bytes) -> np.ndarray:
    """Compute a text's character class ratios, repetition ratios, log mean word length, surprisals and log length.

    All values are NaN for a text without words.
    """
    words = text.split()
    lines = [line for line in text.splitlines() if line]
    if not words:
        return np.full(_N_MEASURES, np.nan)
    counts = Counter(words)
    n_trigrams = max(len(words) - 2, 0)
    char_ratios = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _BYTE_CLASS_MATRIX
        / len(text)
    )
    repetition = (
        1 - len(counts) / len(words),
        (max(counts.values()) - 1) / len(words),
        (n_trigrams - len(set(zip(words, words[1:], words[2:], strict=False))))
        / max(n_trigrams, 1),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
    )
    log_word_length = math.log(len(text) / len(words))
    return np.array(
        [
            *char_ratios,
            *repetition,
            log_word_length,
            *lexicon.surprisals(text),
            math.log(len(text)),
        ]
    )


def features(measures: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    """Build the feature matrix: an intercept, then 0-to-1 ramps for each knot above and then below each mean."""
    z_scores = (measures - mean) / std
    n_bytes = np.exp(measures[:, -1:])
    z_scores[:, :_N_SURFACE_MEASURES] *= n_bytes / (n_bytes + _SHORT_BYTES)
    z_scores[:, _N_SURFACE_MEASURES:-1] *= np.sqrt(
        n_bytes / (n_bytes + _SHORT_WORDING_BYTES)
    )
    ramps = (np.hstack([z_scores, -z_scores])[:, :, None] / _KNOTS - 1).clip(0, 1)
    return np.hstack(
        [
            np.ones((len(measures), 1)),
            ramps.reshape(len(measures), 2 * _N_MEASURES * len(_KNOTS)),
        ]
    )


def get_prior_weights() -> np.ndarray:
    """Return the weights that L2 regularization shrinks towards.

    Unless the data shows otherwise, they penalize texts that have much higher surprisal or are much shorter than the
    trusted texts.
    """
    ramp_weights = np.zeros((2, _N_MEASURES, len(_KNOTS)))
    ramp_weights[0, _N_SURFACE_MEASURES:-1, 1:] = ramp_weights[1, -1, 1:] = (
        _PRIOR_WEIGHT
    )
    return np.append(0.0, ramp_weights)


def _fit_on_corpus(
    trusted: DataFrame, unlabelled: DataFrame, max_rows: int
) -> tuple[QualityModel, DataFrame]:
    """Fit a model and return it with the materialized measures of all unlabelled rows."""
    examples = materialize_parquet(
        sample_rows(trusted.filter(whole_text().rlike(r"\S")), max_rows),
        "trusted-texts",
    )
    lexicon = fit_lexicon(examples)
    trusted_measures = _to_matrix(
        _compute_measures(examples, lexicon)
        .toArrow()
        .sort_by("draw")["measures"]
        .combine_chunks()
    )
    measures_df = materialize_parquet(
        _compute_measures(unlabelled, lexicon), "quality-measures"
    )
    train_df = measures_df.filter(~isnan(col("measures")[0]))
    n_unlabelled = train_df.count()
    parallelism = train_df.sparkSession.sparkContext.defaultParallelism
    train_df = train_df.select("draw", "measures").coalesce(
        max(n_unlabelled // _MEASURED_ROWS_PER_TASK, parallelism)
    )
    return (
        _fit(
            lexicon, trusted_measures, n_unlabelled, partial(_sum_statistic, train_df)
        ),
        measures_df,
    )


def _compute_measures(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute each row's ``measures`` and ``draw``, a partition-independent hash for ordering and fold assignment."""
    measures = per_text(
        "measure_text",
        partial(measure_text, lexicon),
        pa.list_(pa.float64()),
        whole_text(),
    )
    return docs.select(
        "doc_id", xxhash64("doc_id", "text").alias("draw"), measures.alias("measures")
    )


def _to_matrix(measures: pa.ListArray) -> np.ndarray:
    return measures.flatten().to_numpy().reshape(-1, _N_MEASURES)


def _sum_statistic(measured: DataFrame, statistic: StatisticFn) -> np.ndarray:
    """Sum ``statistic`` over the output of ``_compute_measures`` using Spark."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        slices = (
            batch.slice(start, _ROWS_PER_BATCH)
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH)
        )
        return sum(
            statistic(_to_matrix(rows["measures"]), rows["draw"].to_numpy() % 2)
            for rows in slices
        )

    return sum_batches(
        measured,
        aggregate_batch,
        len(statistic(np.zeros((1, _N_MEASURES)), np.zeros(1, int))),
    )


def _fit(
    lexicon: Lexicon, trusted: np.ndarray, n_unlabelled: int, aggregate: AggregateFn
) -> QualityModel:
    if min(len(trusted), n_unlabelled) < _MIN_EXAMPLES:
        return QualityModel(lexicon)
    mean = trusted.mean(axis=0)
    std = np.maximum(trusted.std(axis=0), _MIN_DEVIATIONS)

    def aggregate_features(statistic: StatisticFn) -> np.ndarray:
        return aggregate(
            lambda measures, folds: statistic(features(measures, mean, std), folds)
        )

    positives = features(trusted, mean, std)
    prior = _estimate_prior(positives, aggregate_features)
    return QualityModel(
        lexicon, prior, mean, std, _minimise_risk(positives, aggregate_features, prior)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _compute_loss_sums(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Pack the row count and the summed negative-class logistic loss, gradient and Hessian into one vector."""
    logits = rows @ weights
    scores = _sigmoid(logits)
    scaled = rows * np.sqrt(scores * (1 - scores))[:, None]
    return np.concatenate(
        [
            [len(rows), np.logaddexp(0, logits).sum()],
            scores @ rows,
            (scaled.T @ scaled).ravel(),
        ]
    )


def _mean_loss(sums: np.ndarray) -> np.ndarray:
    return sums[1:] / max(sums[0], 1)


def _l2_penalty(weights: np.ndarray, decay: float) -> np.ndarray:
    """Return the L2 penalty, gradient and Hessian in the ``_mean_loss`` layout. The intercept is not penalized."""
    decays = decay * (np.arange(len(weights)) > 0)
    return np.concatenate(
        [[decays @ weights**2 / 2], decays * weights, np.diag(decays).ravel()]
    )


def _unpack_derivatives(
    loss: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    return loss[1 : n_features + 1], loss[n_features + 1 :].reshape(
        n_features, n_features
    )


def _newton_step(loss: np.ndarray, n_features: int) -> np.ndarray:
    gradient, hessian = _unpack_derivatives(loss, n_features)
    return -np.linalg.solve(hessian + _TOLERANCE * np.eye(n_features), gradient)


def _descend_with_backtracking(
    evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]], weights: np.ndarray
) -> np.ndarray:
    """Apply the steps from ``evaluate`` until the loss converges, halving any step that would increase it."""
    loss, step = evaluate(weights)
    for _ in range(_MAX_PASSES):
        next_loss, next_step = evaluate(weights + step)
        if not abs(loss - next_loss) > _TOLERANCE:
            return weights + step
        if next_loss < loss:
            weights = weights + step
            loss = next_loss
            step = next_step
        else:
            step = step / 2
    raise RuntimeError(f"The fit did not settle within {_MAX_PASSES} passes.")


def _estimate_prior(positives: np.ndarray, aggregate: AggregateFn) -> float:
    """Estimate the class prior as the ratio of the unlabelled and trusted fractions that reach a score threshold.

    The ratio equals the prior at any threshold that no negative reaches. Scores come from a trusted-vs-unlabelled
    classifier with two-fold cross-fitting, so each fold is scored by a model trained on the other. The threshold with
    the lowest upper confidence bound on the ratio is used.
    """
    n_features = positives.shape[1]
    pos_folds = np.arange(len(positives)) % 2

    def evaluate(models: np.ndarray) -> tuple[float, np.ndarray]:
        def sum_losses(rows: np.ndarray, folds: np.ndarray) -> np.ndarray:
            return np.concatenate(
                [
                    _compute_loss_sums(rows[folds != fold], models[fold])
                    for fold in range(2)
                ]
            )

        fold_stats = zip(
            sum_losses(-positives, pos_folds).reshape(2, -1),
            aggregate(sum_losses).reshape(2, -1),
            models,
            strict=True,
        )
        losses = [
            (_mean_loss(pos) + _mean_loss(unlabelled)) / 2
            + _l2_penalty(weights, _SEPARATION_DECAY)
            for pos, unlabelled, weights in fold_stats
        ]
        return sum(loss[0] for loss in losses), np.array(
            [_newton_step(loss, n_features) for loss in losses]
        )

    models = _descend_with_backtracking(evaluate, np.zeros((2, n_features)))

    def score_rows(rows: np.ndarray, folds: np.ndarray) -> np.ndarray:
        # Round so that identical texts get the same score regardless of batching.
        return np.choose(folds, models @ rows.T).round(9)

    pos_scores = np.sort(score_rows(positives, pos_folds))

    def compute_histogram(rows: np.ndarray, folds: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.searchsorted(pos_scores, score_rows(rows, folds), side="right"),
            minlength=len(pos_scores) + 1,
        )

    counts = aggregate(compute_histogram)
    pos_tail = 1 - np.searchsorted(pos_scores, pos_scores) / len(pos_scores)
    unlabelled_tail = 1 - counts.cumsum()[:-1] / counts.sum()
    margin = sum(
        np.sqrt(np.log(40) / (2 * n_texts))
        for n_texts in (len(pos_scores), counts.sum())
    )
    best_idx = np.argmin((unlabelled_tail + margin) / pos_tail)
    return float(np.clip(unlabelled_tail[best_idx] / pos_tail[best_idx], 0.01, 0.99))


def _minimise_risk(
    positives: np.ndarray, aggregate: AggregateFn, prior: float
) -> np.ndarray:
    """Minimise the non-negative PU risk, ``prior * positive loss + max(0, negative risk)``, under the logistic loss.

    A negative-class risk estimate below zero indicates overfitting. Each step therefore uses bisection to find the
    largest weight on that term for which the estimate is predicted to stay non-negative.
    """
    n_features = positives.shape[1]

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray]:
        penalty = _l2_penalty(weights - get_prior_weights(), WEIGHT_DECAY)
        pos_risk = prior * _mean_loss(_compute_loss_sums(-positives, weights)) + penalty
        unlabelled_risk = _mean_loss(
            aggregate(lambda rows, _: _compute_loss_sums(rows, weights))
        )
        neg_risk = unlabelled_risk - prior * _mean_loss(
            _compute_loss_sums(positives, weights)
        )
        gradient, hessian = _unpack_derivatives(neg_risk, n_features)
        low, high = 0.0, 1.0
        while high - low > _TOLERANCE:
            mid = (low + high) / 2
            step = _newton_step(pos_risk + mid * neg_risk, n_features)
            low, high = (
                (mid, high)
                if neg_risk[0] + step @ (gradient + hessian @ step / 2) >= 0
                else (low, mid)
            )
        return pos_risk[0] + max(neg_risk[0], 0), step

    return _descend_with_backtracking(evaluate, np.zeros(n_features))
