import math
import random
import string
from collections import Counter

import numpy as np
import pytest

from argumark.llm.lexicon import (
    count_ngrams,
    fit_lexicon,
    assign_fold,
    build_lexicon,
    hash_ngrams,
)
from argumark.llm.quality_classifier import (
    WEIGHT_DECAY,
    QualityModel,
    features,
    fit_and_score,
    fit_on_measures,
    fit_quality_model,
    measure_text,
    get_prior_weights,
    score_quality,
)
from tests.llm.corpus import (
    ODD_ROWS,
    assert_passed_through,
    by_id,
    frame,
    prose,
    records,
    with_clashing_columns,
    words,
)


def score(model: QualityModel, text: str) -> float:
    return model.score_texts([text.encode()])[0]


def fitted(
    trusted: list[str], unlabelled: list[str]
) -> tuple[QualityModel, np.ndarray, np.ndarray]:
    """Fit a model without Spark and return it with the trusted and unlabelled text statistics."""
    lexicon = build_lexicon(count_ngrams([text.encode() for text in trusted]))
    trusted_stats, unlabelled_stats = (
        np.array([measure_text(lexicon, text.encode()) for text in texts])
        for texts in (trusted, unlabelled)
    )
    return (
        fit_on_measures(lexicon, trusted_stats, unlabelled_stats),
        trusted_stats,
        unlabelled_stats,
    )


def scrambled(seed: int) -> str:
    """Generate deliberately corrupted test prose by replacing each lowercase letter at random."""
    rng = random.Random(seed)
    return "".join(
        rng.choice(string.ascii_lowercase) if char.islower() else char
        for char in prose(seed, 70)
    )


def stub(seed: int) -> str:
    return " ".join(words(seed, 1 + seed % 3))


def low_quality_text(seed: int) -> str:
    """Generate synthetic low-quality text: a navigation menu, all-caps text, or a single repeated word."""
    tokens = words(seed, 40 + seed % 50)
    return (
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:1] * len(tokens)),
    )[seed % 3]


def mixed_quality_rows(start: int, count: int, prior: float) -> list[tuple[int, str]]:
    positive_end = start + round(count * prior)
    return [
        (i, prose(i, 40 + i % 50) if i < positive_end else low_quality_text(i))
        for i in range(start, start + count)
    ]


TRAINING_SETS = [*mixed_quality_rows(0, 300, 1), *ODD_ROWS[:7]], [
    *mixed_quality_rows(1_000, 600, 0.8),
    *ODD_ROWS,
]


@pytest.fixture(scope="module")
def quality_model(spark) -> QualityModel:
    return fit_quality_model(
        *(with_clashing_columns(frame(spark, rows)) for rows in TRAINING_SETS)
    )


def test_rejects_unseen_low_quality_text_without_negative_labels(spark, quality_model):
    scored = records(
        score_quality(frame(spark, mixed_quality_rows(2_000, 200, 0.5)), quality_model)
    )
    assert {row["doc_id"] for row in scored if row["accepted"]} == set(
        range(2_000, 2_100)
    )


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9, 1.0])
def test_estimates_class_prior_and_accepts_high_quality_text(prior):
    model, _, _ = fitted(
        *(
            [text for _, text in rows]
            for rows in (
                mixed_quality_rows(0, 800, 1),
                mixed_quality_rows(1_000, 1_500, prior),
            )
        )
    )
    assert model.prior == pytest.approx(prior, abs=0.04)
    assert (
        np.mean(
            [score(model, text) >= 0.7 for _, text in mixed_quality_rows(5_000, 200, 1)]
        )
        >= 0.98
    )


@pytest.mark.parametrize("n_spoilt", [0, 60])
def test_rejects_scrambled_and_very_short_text(n_spoilt):
    trusted, unlabelled = (
        [text for _, text in rows]
        for rows in (mixed_quality_rows(0, 400, 1), mixed_quality_rows(1_000, 800, 0.8))
    )
    model, _, _ = fitted(
        trusted,
        unlabelled
        + [make_text(i) for i in range(n_spoilt) for make_text in (scrambled, stub)],
    )
    unseen = [
        make_text(i) for i in range(100, 200) for make_text in (scrambled, stub)
    ] + ["x", "asdf qwer", "404 not found"]
    assert max(score(model, text) for text in unseen) < 0.7
    assert (
        np.mean(
            [score(model, text) >= 0.7 for _, text in mixed_quality_rows(5_000, 200, 1)]
        )
        >= 0.98
    )


def test_fitted_weights_minimize_non_negative_pu_risk():
    model, *text_stats = fitted(
        *(
            [text for _, text in rows]
            for rows in (
                mixed_quality_rows(0, 200, 1),
                mixed_quality_rows(1_000, 400, 0.7),
            )
        )
    )
    x_trusted, x_unlabelled = (
        features(stats, model.mean, model.deviation) for stats in text_stats
    )

    def compute_risk(weights: np.ndarray) -> float:
        def compute_loss(x: np.ndarray, label: int) -> float:
            return sum(
                math.log1p(math.exp(-label * logit)) for logit in x @ weights
            ) / len(x)

        l2_penalty = WEIGHT_DECAY / 2 * np.sum((weights - get_prior_weights())[1:] ** 2)
        return (
            model.prior * compute_loss(x_trusted, 1)
            + max(
                compute_loss(x_unlabelled, -1)
                - model.prior * compute_loss(x_trusted, -1),
                0,
            )
            + l2_penalty
        )

    directions = np.vstack(
        [
            np.eye(len(model.weights)),
            np.random.default_rng(0).normal(size=(50, len(model.weights))),
        ]
    )
    perturbed_weights = [
        model.weights + step * direction
        for direction in directions
        for step in (-0.3, -0.02, 0.02, 0.3)
    ]
    assert (
        compute_risk(model.weights) <= min(map(compute_risk, perturbed_weights)) + 1e-5
    )


def test_surprisal_is_mean_out_of_fold_negative_log_likelihood(spark):
    texts = [prose(i).encode() for i in range(40)]
    lexicon = fit_lexicon(
        frame(spark, [(i, text.decode()) for i, text in enumerate(texts)])
    )
    for text in texts[:4]:
        for order, buckets in enumerate(hash_ngrams(text)):
            out_of_fold = (
                other for other in texts if assign_fold(other) != assign_fold(text)
            )
            counts = Counter(
                bucket
                for other in out_of_fold
                for bucket in hash_ngrams(other)[order].tolist()
            )
            total = counts.total() + 0.1 * lexicon.costs.shape[-1]
            surprisals = [
                -math.log((counts[bucket] + 0.1) / total) for bucket in buckets.tolist()
            ]
            assert lexicon.surprisals(text)[order] == pytest.approx(
                sum(surprisals) / len(surprisals)
            )


def test_fit_deduplicates_trusted_rows_but_not_unlabelled_rows(spark):
    trusted = mixed_quality_rows(0, 200, 1)
    unlabelled = mixed_quality_rows(1_000, 400, 0.8)
    with_duplicates = trusted + trusted[:1] * 200, unlabelled + unlabelled[-1:] * 400
    model = fit_quality_model(*(frame(spark, rows) for rows in with_duplicates))
    np.testing.assert_allclose(
        model.mean, fitted([text for _, text in trusted], [prose(0)] * 2)[0].mean
    )
    assert model.prior == pytest.approx(0.4, abs=0.04)


def test_scores_from_stored_statistics_match_scores_from_text(spark, quality_model):
    trusted_df, unlabelled_df = (frame(spark, rows) for rows in TRAINING_SETS)
    expected = records(
        score_quality(unlabelled_df, quality_model)
        .drop("text")
        .orderBy("doc_id", "score")
    )
    assert records(
        fit_and_score(trusted_df, unlabelled_df).orderBy("doc_id", "score")
    ) == list(map(pytest.approx, expected))


def test_fit_uses_every_unlabelled_text(spark):
    # One text in 12,000 is low quality and unlike any trusted text, so each such text must affect the fit.
    clean_rows = [(i, prose(i % 100)) for i in range(12_000)]
    trusted_df = frame(spark, clean_rows[:100])
    baseline_score = score(
        fit_quality_model(trusted_df, frame(spark, clean_rows)), low_quality_text(0)
    )
    for doc_id in (20_000, 20_001):
        model = fit_quality_model(
            trusted_df, frame(spark, [*clean_rows, (doc_id, low_quality_text(0))])
        )
        assert score(model, low_quality_text(0)) < baseline_score - 0.01


def test_low_quality_suffix_lowers_score_of_long_text(quality_model):
    assert score(quality_model, f"{prose(1, 80)} {' | '.join(words(2, 20_000))}") < 0.5


def test_handles_edge_case_rows_and_column_name_collisions(spark, quality_model):
    scored = records(
        score_quality(with_clashing_columns(frame(spark, ODD_ROWS)), quality_model)
    )
    assert_passed_through(scored, ODD_ROWS, replaced=["score"])
    assert all(
        0 <= row["score"] <= 1 and row["accepted"] == (row["score"] >= 0.7)
        for row in scored
    )
    assert {row["score"] for row in scored if not (row["text"] or "").strip()} == {0}


def test_accepts_all_non_blank_text_when_trusted_set_is_empty(spark):
    docs_df = frame(
        spark, [(1, low_quality_text(1)), (2, low_quality_text(2)), (3, None)]
    )
    model = fit_quality_model(frame(spark, []), docs_df)
    assert {
        doc_id: row["score"]
        for doc_id, row in by_id(score_quality(docs_df, model)).items()
    } == {1: 1, 2: 1, 3: 0}
    assert records(score_quality(frame(spark, []), model)) == []
