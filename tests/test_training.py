"""Test fitted models against reference losses computed row by row."""

import itertools
from collections import Counter

import numpy as np
import pytest

from argumark.models.store import load_model
from argumark.operators.scoring import score_discourses
from argumark.schemas import CLASSES, DISCOURSE_TYPES, HEAD_CLASSES, SCORES
from argumark.training import calibration, discourse_types, heads, topics
from tests.comparison import assert_same_rows, run_sql
from tests.plain import softmax
from tests.samples import frame


@pytest.fixture(scope="module")
def rated(medium):
    """Return the model texts of the rated rows and their labels as indices into ``CLASSES``."""
    columns = run_sql(
        medium.path, "WITH @rated SELECT model_text, label FROM rated"
    ).to_pydict()
    return columns["model_text"], np.array(
        [CLASSES.index(label) for label in columns["label"]]
    )


@pytest.fixture(scope="module")
def logits(rated, plain):
    return np.array(
        [[plain.logits(text, fold) for text in rated[0]] for fold in range(3)]
    )


def loss(scores: np.ndarray, labels: np.ndarray) -> float:
    return -np.log(scores[np.arange(len(labels)), labels]).mean()


def load_saved_model(output):
    return load_model(output.spark, (output / "model").latest())


def count_essays_per_group(rows, group_col: str) -> Counter:
    essay_groups = {(row.essay_id, row[group_col]) for row in rows}
    assert len(essay_groups) == len(dict(essay_groups)), "an essay lies in two groups"
    return Counter(dict(essay_groups).values())


def test_fitted_temperature_minimizes_loss(medium, ensemble, rated, logits, output):
    rows = sorted(
        calibration.fit_temperature(*medium.rated_corpus(), ensemble, output).collect()
    )
    for row, fold_logits in zip(rows, logits, strict=True):
        candidates = [
            *np.geomspace(0.05, 20, 50),
            row.temperature * 1.0001,
            row.temperature / 1.0001,
        ]
        assert row.n_rows == len(fold_logits)
        assert row.loss_before == pytest.approx(
            loss(softmax(fold_logits), rated[1]), abs=1e-12
        )
        assert row.loss_after == pytest.approx(
            loss(softmax(fold_logits / row.temperature), rated[1]), abs=1e-12
        )
        assert all(
            row.loss_after < loss(softmax(fold_logits / candidate), rated[1])
            for candidate in candidates
        )
    assert [head.temperature for head in load_saved_model(output).heads] == [
        row.temperature for row in rows
    ]


@pytest.mark.parametrize(("pick", "temperature"), [(np.argmax, 0.05), (np.argmin, 20)])
def test_fitted_temperature_is_clamped_to_bounds(
    spark, model, plain, output, pick, temperature
):
    rated = frame(
        spark,
        "rated_discourses",
        [(1, "d", "e", "people", None, CLASSES[pick(plain.scores("people", ""))])],
    )
    essays = frame(spark, "essay_id string, essay_text string", [("e", "")])
    assert calibration.fit_temperature(
        rated, essays, model, output
    ).first().temperature == pytest.approx(temperature)


def test_fitted_fold_weights_minimize_loss(medium, ensemble, rated, logits, output):
    def compute_blend_loss(weights) -> float:
        return loss(np.tensordot(weights, softmax(logits), 1), rated[1])

    rows = sorted(
        calibration.fit_fold_weights(*medium.rated_corpus(), ensemble, output).collect()
    )
    weights = np.array([row.weight for row in rows])
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert rows[0].loss_equal == pytest.approx(
        compute_blend_loss(np.full(3, 1 / 3)), abs=1e-12
    )
    assert rows[0].loss_fitted == pytest.approx(compute_blend_loss(weights), abs=1e-12)
    for vertex, step_size in itertools.product(np.eye(3), (1e-4, 0.01, 0.3, 1)):
        assert (
            rows[0].loss_fitted
            <= compute_blend_loss(weights + step_size * (vertex - weights)) + 1e-12
        )
    np.testing.assert_allclose(load_saved_model(output).blend, weights)


def test_refitted_head_minimizes_objective(medium, model, plain, rated, output):
    rows = heads.refit_head(*medium.rated_corpus(), model, output).collect()
    coefs = np.array(
        [
            [row.coefficient for row in sorted(rows) if row.class_name == name]
            for name in CLASSES
        ]
    )
    features = np.array([[*plain.pooled(text), 1] for text in rated[0]])
    scores = softmax(features @ coefs.T)
    weights = coefs * ([1] * 8 + [0])
    assert rows[0].objective == pytest.approx(
        loss(scores, rated[1]) + 5e-6 * (weights**2).sum(), abs=1e-10
    )
    gradient = (scores - np.eye(3)[rated[1]]).T @ features / len(
        features
    ) + 1e-5 * weights
    assert abs(gradient).max() < 1e-6
    (head,) = load_saved_model(output).heads
    np.testing.assert_array_equal(
        head.weights, coefs[[CLASSES.index(name) for name in HEAD_CLASSES], :8]
    )


def test_refit_head_handles_single_class(awkward, model, output):
    rated = awkward["rated_discourses"].filter("discourse_effectiveness = 'Adequate'")
    assert (
        heads.refit_head(rated, awkward.essays(), model, output).first().objective
        < 1e-9
    )


def test_fold_models_beat_class_prior_baseline_on_held_out_essays(medium, output):
    result = heads.train_fold_models(*medium.rated_corpus(), medium.encoders(), output)
    rows = result.collect()
    fold_sizes = count_essays_per_group(rows, "holdout_fold")
    assert (
        sorted(fold_sizes) == [0, 1, 2]
        and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
    )
    labels = np.array([CLASSES.index(row.label) for row in rows])
    class_priors = np.tile(np.bincount(labels) / len(labels), (len(labels), 1))
    assert loss(np.array([row[-3:] for row in rows]), labels) < 0.9 * loss(
        class_priors, labels
    )

    held_out = result.filter("holdout_fold = 1").select("pos", *SCORES)
    rescored = score_discourses(
        *medium.rated_corpus(), load_saved_model(output).folds(1)
    ).select("pos", *SCORES)
    assert_same_rows(rescored.join(held_out, "pos", "semi"), held_out, tolerance=0)


def test_student_approximates_ensemble_better_than_first_checkpoint(
    medium, ensemble, output
):
    def collect_scores(model) -> np.ndarray:
        scored = score_discourses(*medium.corpus(), model).filter("status = 'scored'")
        return np.array(sorted(scored.select("pos", *SCORES).collect()))[:, 1:]

    rows = sorted(heads.distill_ensemble(*medium.corpus(), ensemble, output).collect())
    split_sizes = count_essays_per_group(rows, "held_out")
    held_out = np.array([row.held_out for row in rows])
    assert split_sizes[True] == split_sizes.total() // 5
    teacher_scores = collect_scores(ensemble)
    student_scores = np.array([row[-3:] for row in rows])
    student_kl = (teacher_scores * np.log(teacher_scores / student_scores)).sum(axis=1)
    baseline_kl = (
        teacher_scores * np.log(teacher_scores / collect_scores(ensemble.folds(0)))
    ).sum(axis=1)
    assert student_kl[held_out].mean() < 0.5 * baseline_kl[held_out].mean()
    assert student_kl.mean() < 0.5 * baseline_kl.mean()
    np.testing.assert_array_equal(
        collect_scores(load_saved_model(output)), student_scores
    )


def test_suggested_types_beat_majority_class_baseline_on_held_out_essays(
    medium, output
):
    rows = discourse_types.suggest_discourse_types(
        medium["discourses"], output
    ).collect()
    assert (
        len(rows)
        == medium["discourses"].dropna(subset=["essay_id", "discourse_text"]).count()
    )
    assert sorted(count_essays_per_group(rows, "holdout_fold")) == [0, 1, 2]
    assert all(
        row.suggested_type in DISCOURSE_TYPES and 1 / 7 <= row.confidence <= 1
        for row in rows
    )
    counts = Counter(row.given_type for row in rows if row.given_type)
    assert (
        sum(row.suggested_type == row.given_type for row in rows)
        > max(counts.values()) + 0.2 * counts.total()
    )


def test_type_model_excludes_held_out_essay_from_training(spark, output):
    rows = [
        (1, "d", "a", "one", "Rebuttal"),
        (2, "d", "b", "", None),
        (3, "d", "c", "one", "rebuttal"),
    ]
    result = sorted(
        discourse_types.suggest_discourse_types(
            frame(spark, "discourses", rows), output
        ).collect()
    )
    assert [row.suggested_type for row in result[1:]] == ["Rebuttal", "Rebuttal"]
    assert result[0].confidence == pytest.approx(1 / 7)


def test_clustering_converges_with_low_inertia_and_is_deterministic(
    medium, model, plain, output
):
    result = topics.cluster_essays(medium.essays(), model, output)
    rows = result.join(medium.essays(), "essay_id").collect()
    embeddings = np.array([plain.pooled(row.essay_text) for row in rows])
    labels = np.array([row.cluster_no for row in rows])

    def compute_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [
                embeddings[labels == cluster_no].mean(axis=0)
                for cluster_no in np.unique(labels)
            ]
        )
        return np.linalg.norm(embeddings[:, None] - centroids, axis=2)

    assert set(labels) == set(range(8))
    assigned_distances = compute_distances(labels)[np.arange(len(rows)), labels]
    np.testing.assert_allclose(
        [row.distance for row in rows], assigned_distances, atol=1e-12
    )
    assert (compute_distances(labels).argmin(axis=1) == labels).mean() >= 0.99
    for baseline_labels in np.random.default_rng(0).integers(8, size=(30, len(rows))):
        for _ in range(30):
            baseline_labels = compute_distances(baseline_labels).argmin(axis=1)
        assert (assigned_distances**2).sum() < 1.1 * (
            compute_distances(baseline_labels).min(axis=1) ** 2
        ).sum()
    assert (output / "centres").read().count() == 8
    assert_same_rows(
        topics.cluster_essays(medium.essays().repartition(3), model, output), result
    )


def test_duplicate_essays_form_one_cluster_per_distinct_embedding(spark, model, output):
    reordered = [
        " ".join(words)
        for words in itertools.permutations(["people", "should", "reason", "because"])
    ]
    texts = ["people"] * 30 + ["study", "never", " \n", *reordered]
    essays = frame(
        spark,
        "essay_id string, essay_text string",
        [(str(i), text) for i, text in enumerate(texts)],
    )
    rows = topics.cluster_essays(essays, model, output).collect()
    assert sorted(Counter(row.cluster_no for row in rows).values()) == [1, 1, 24, 30]
