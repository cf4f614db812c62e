"""Compare estimates and approximate nearest-neighbour searches with exact, brute-force results."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from argumark.operators import neighbours
from argumark.operators.neighbours import find_nearest_examples
from argumark.reports import estimates, evaluation, examples, profiles
from argumark.schemas import DISCOURSE_TYPES
from tests.comparison import assert_same_rows, run_sql
from tests.samples import configured, frame

POINTS_SCHEMA = (
    "pos bigint, essay_id string, discourse_type string, vector array<double>"
)


def nearest_distances(
    queries: list[tuple], candidates: list[tuple], k: int = 3
) -> dict[int, list[float]]:
    distances = {}
    for pos, essay_id, discourse_type, vector in queries:
        eligible_vectors = [
            row[3]
            for row in candidates
            if row[2] == discourse_type and row[1] != essay_id
        ]
        if eligible_vectors:
            distances[pos] = sorted(
                np.linalg.norm(np.array(eligible_vectors) - vector, axis=1)
            )[:k]
    return distances


def assert_nearest(
    result, queries: list[tuple], candidates: list[tuple], recall: float = 1.0
) -> None:
    matches = defaultdict(list)
    query_by_pos = {q[0]: q for q in queries}
    candidate_by_pos = {c[0]: c for c in candidates}
    for row in sorted(result.collect()):
        matches[row.pos].append(row)
    expected = nearest_distances(queries, candidates)
    assert matches.keys() == expected.keys()
    in_top_k = []
    for pos, rows in matches.items():
        distances = [row.distance for row in rows]
        assert [row.example_rank for row in rows] == list(
            range(1, len(expected[pos]) + 1)
        )
        retrieved = [
            candidate_by_pos[example_pos]
            for example_pos in {row.example_pos for row in rows}
        ]
        assert nearest_distances([query_by_pos[pos]], retrieved)[pos] == pytest.approx(
            distances, abs=1e-9
        )
        in_top_k += [distance <= expected[pos][-1] + 1e-9 for distance in distances]
    assert np.mean(in_top_k) >= recall


def test_neighbour_search_handles_duplicate_vectors_and_essay_skew(spark):
    rng = np.random.default_rng(0)

    def make_points(count: int) -> list[tuple]:
        vectors = np.where(
            rng.random((count, 1)) < 0.3, 0.5, rng.normal(size=(count, 4))
        )
        essay_ids = np.where(
            vectors[:, 0] > 0.6, "hot", rng.integers(5, size=count).astype(str)
        )
        return [
            (pos, str(essay_ids[pos]), DISCOURSE_TYPES[pos % 2], vectors[pos].tolist())
            for pos in range(count)
        ]

    origin = [0.0] * 4
    queries = [
        *make_points(500),
        (-1, "a", "Claim", origin),
        (-2, "b", "Claim", origin),
        (-3, "a", "Rebuttal", origin),
    ]
    candidates = [
        *make_points(1500),
        (-1, "a", "Claim", origin),
        (-2, "a", "Claim", origin),
    ]
    result = find_nearest_examples(
        frame(spark, POINTS_SCHEMA, queries),
        frame(spark, POINTS_SCHEMA, candidates),
        3,
        cell_rows=24,
    )
    assert_nearest(result, queries, candidates, recall=0.9)


def test_high_dimensional_search_probes_small_fraction_of_cells(spark, monkeypatch):
    rng = np.random.default_rng(0)
    original = neighbours.measure_beam
    captured = {}
    centroids = rng.normal(size=(20, 64))

    def make_points(count: int, essay_id: str) -> list[tuple]:
        vectors = centroids[rng.integers(len(centroids), size=count)] + rng.normal(
            size=(count, 64)
        )
        return [
            (pos, essay_id, "Claim", vector.tolist())
            for pos, vector in enumerate(vectors)
        ]

    def spy_measure_beam(queries, indexed, *args) -> int:
        captured.update(
            sizes=dict(indexed.groupBy("cell").count().collect()),
            beam=original(queries, indexed, *args),
        )
        return captured["beam"]

    monkeypatch.setattr(neighbours, "measure_beam", spy_measure_beam)
    queries = make_points(400, "a")
    candidates = make_points(3_000, "b")
    result = find_nearest_examples(
        frame(spark, POINTS_SCHEMA, queries),
        frame(spark, POINTS_SCHEMA, candidates),
        3,
        cell_rows=100,
    )
    assert_nearest(result, queries, candidates, recall=0.9)
    assert max(captured["sizes"].values()) <= 100
    assert captured["beam"] <= len(captured["sizes"]) / 8


def test_ineffective_discourses_match_nearest_effective_examples(awkward, model, plain):
    def embed(sql: str, predicate=lambda text: True) -> list[tuple]:
        rows = run_sql(awkward.path, f"{sql} type_group <> 'Other'").to_pylist()
        rows = [row for row in rows if predicate(row["model_text"])]
        return [
            (
                row["pos"],
                row["essay_id"],
                row["type_group"],
                plain.pooled(row["model_text"]),
            )
            for row in rows
        ]

    ineffective = embed(
        "WITH @scorable SELECT * FROM scorable WHERE",
        lambda text: plain.logits(text).argmax() == 0,
    )
    effective = embed("WITH @rated SELECT * FROM rated WHERE label = 'Effective' AND")
    result = examples.nearest_effective_examples(
        awkward["discourses"], *awkward.rated_corpus(), model
    )
    assert ineffective and effective
    assert_nearest(result, ineffective, effective)


def test_length_quantile_rank_error_is_within_half_a_percent(medium):
    sql = "WITH @lengths SELECT type_group, list(t) FROM lengths GROUP BY type_group"
    lengths = dict(zip(*run_sql(medium.path, sql).to_pydict().values(), strict=True))
    rows = profiles.length_quantiles(*medium.corpus()).collect()
    assert len(rows) == 5 * len(lengths)
    for row in rows:
        group_lengths = np.array(lengths[row.type_group])
        assert row.n_rows == len(group_lengths) and row.n_tokens in group_lengths
        assert 100 * (group_lengths < row.n_tokens).mean() <= row.pct + 0.5
        assert 100 * (group_lengths <= row.n_tokens).mean() >= row.pct - 0.5


def test_sampled_means_are_within_tolerance_and_exact_for_small_groups(medium, model):
    sql = """WITH @corpus_scores SELECT type_group, [count(*), avg(ineffective), avg(adequate), avg(effective)]
             FROM scorable JOIN first_fold ON item = pos GROUP BY type_group"""
    exact = dict(zip(*run_sql(medium.path, sql).to_pydict().values(), strict=True))
    result = estimates.estimate_mean_scores(
        *medium.corpus(), model, sample_size=400
    ).toArrow()
    assert result.num_rows == len(exact)
    for group, n_rows, n_sampled, *means in zip(
        *result.to_pydict().values(), strict=True
    ):
        assert (n_rows, n_sampled) == (exact[group][0], min(n_rows, 400))
        assert means == pytest.approx(
            exact[group][1:], abs=0.04 if n_rows > 400 else 1e-12
        )
    shuffled_df = medium["discourses"].repartition(3)
    assert_same_rows(
        estimates.estimate_mean_scores(
            shuffled_df, medium.essays(), model, sample_size=400
        ),
        result,
    )


def test_daily_sketches_estimate_distinct_essays_by_day_week_and_date_range(
    awkward, output
):
    sql = """WITH @entries, @checked_uploads SELECT received_at::DATE, list(essay_id)
             FROM (FROM typed_essays UNION ALL BY NAME FROM upload_essays) GROUP BY 1"""
    by_day = dict(zip(*run_sql(awkward.path, sql).to_pydict().values(), strict=True))

    def n_distinct(start: date, end: date):
        return pytest.approx(
            len(
                {
                    id_
                    for day, ids in by_day.items()
                    if start <= day <= end
                    for id_ in ids
                }
            ),
            rel=0.02,
        )

    estimates.estimate_daily_essays(
        awkward["submissions"], awkward["uploads"].limit(0), output
    )
    with configured(awkward.spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        rows = estimates.estimate_daily_essays(
            awkward["submissions"], awkward["uploads"], output
        ).collect()
    assert sorted(rows) == [
        (day, n_distinct(day, day), n_distinct(day - timedelta(6), day))
        for day in sorted(by_day)
    ]
    assert estimates.estimate_essays_between(
        output, min(by_day), max(by_day)
    ) == n_distinct(min(by_day), max(by_day))


def test_bootstrap_matches_standard_error_clustered_by_essay(medium, ensemble):
    sql = """WITH @predictions SELECT model, list([n_rows, loss])
             FROM (SELECT model, count(*) AS n_rows, sum(-ln(label_score)) AS loss
                   FROM predictions GROUP BY model, essay_id)
             GROUP BY model"""
    totals = dict(zip(*run_sql(medium.path, sql).to_pydict().values(), strict=True))
    result = evaluation.bootstrap_log_loss(*medium.rated_corpus(), ensemble)
    for row in result.collect():
        n_rows, losses = np.array(totals.pop(row.model)).T
        mean = losses.sum() / n_rows.sum()
        std_err = np.linalg.norm(losses - mean * n_rows) / n_rows.sum()
        assert (row.n_essays, row.log_loss) == (
            len(n_rows),
            pytest.approx(mean, abs=1e-12),
        )
        assert row.std_error == pytest.approx(std_err, rel=0.2)
        assert [row.ci_low, row.ci_high] == pytest.approx(
            [mean - 1.96 * std_err, mean + 1.96 * std_err], abs=std_err
        )
    assert not totals
    shuffled_df = medium["rated_discourses"].repartition(3)
    assert_same_rows(
        evaluation.bootstrap_log_loss(shuffled_df, medium.essays(), ensemble), result
    )
