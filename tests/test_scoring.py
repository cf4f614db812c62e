from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col
from argumark.functions.scores import top_class
from argumark.models import store
from argumark.models.encoders import EmbeddingEncoder
from argumark.models.model import Checkpoint, Head
from argumark.models.tokenizers import WordTokenizer
from argumark.models.tokens import TokenBatch
from argumark.operators import scoring
from argumark.operators.scoring import (
    scorable,
    score_discourses,
    with_cascade_scores,
    with_scores,
)
from argumark.schemas import SCORE_FIELDS, SCORES
from tests.execution import rows_shuffled
from tests.samples import EDGE_CASE_TEXTS, configured, make_counting_model, frame, prose

ESSAYS = {"short": prose(30), "long": prose(900, 1), "empty": ""}
PAIRS = [(essay_id, text) for essay_id in ESSAYS for text in EDGE_CASE_TEXTS]


class FailOnWordEncoder(WordTokenizer):
    """Tokenizer that fails on any text containing "wasted"."""

    def encode(self, texts: pa.Array) -> TokenBatch:
        assert not any("wasted" in text for text in texts.to_pylist())
        return super().encode(texts)


@pytest.fixture(scope="module")
def corpus(spark):
    discourses = frame(
        spark, "discourses", [(pos, "same", *pair) for pos, pair in enumerate(PAIRS)]
    )
    return discourses, frame(
        spark, "essay_id string, essay_text string", list(ESSAYS.items())
    )


def collect_scores(corpus, model) -> np.ndarray:
    return np.array(
        sorted(score_discourses(*corpus, model).select("pos", *SCORES).collect())
    )[:, 1:]


@pytest.mark.parametrize("max_length", [4, 40, 512])
def test_scores_match_unbatched_reference(corpus, model, plain, max_length):
    expected = [
        plain.scores(text, ESSAYS[essay_id], max_length=max_length)
        for essay_id, text in PAIRS
    ]
    np.testing.assert_allclose(
        collect_scores(corpus, replace(model, max_length=max_length)),
        expected,
        atol=1e-12,
    )


def test_scores_are_identical_across_batch_sizes(spark, corpus, model):
    base_encoder = model.checkpoints[0].encoder
    encoder = EmbeddingEncoder(
        base_encoder.token_ids, base_encoder.embeddings, batch_size=1
    )
    unbatched_model = replace(model, checkpoints=(Checkpoint(encoder, model.heads[0]),))
    expected = collect_scores(corpus, model)
    options = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        "spark.sql.execution.arrow.useLargeVarTypes": "true",
    }
    with configured(spark, options):
        np.testing.assert_array_equal(collect_scores(corpus, unbatched_model), expected)


def test_model_supports_arbitrary_unique_token_ids(
    spark, awkward, corpus, model, tmp_path
):
    tokens = pq.read_table(f"{awkward.path}/model_tokens.parquet")
    sparse_ids = (1000 - tokens["token_id"].to_numpy()) * 10**12
    pq.write_table(
        tokens.set_column(0, "token_id", [sparse_ids]),
        tmp_path / "model_tokens.parquet",
    )
    remapped_model = (
        store.load_model(spark, str(tmp_path), with_heads=False)
        .folds(0)
        .with_heads(model.heads)
    )
    np.testing.assert_array_equal(
        collect_scores(corpus, remapped_model), collect_scores(corpus, model)
    )


def test_ensemble_averages_probabilities_not_logits(ensemble):
    heads = [
        Head(np.zeros((3, 8)), np.array(bias)) for bias in ([10.0, 0, 0], [0, 1.0, 0])
    ]
    (scores,) = (
        ensemble.folds(0, 1).with_heads(heads).scores(TokenBatch.from_lists([[1, 2]]))
    )
    assert scores[SCORES.index("adequate")] == pytest.approx(0.606, abs=1e-3)


def test_cascade_skips_remaining_checkpoints_when_first_is_confident(corpus, ensemble):
    # This encoder fails on any input because its embedding table is empty.
    failing_checkpoint = Checkpoint(
        EmbeddingEncoder(np.arange(1), np.empty((0, 8))), ensemble.heads[1]
    )
    model = replace(ensemble, checkpoints=(ensemble.checkpoints[0], failing_checkpoint))
    scorable_df = scorable(*corpus, model)
    assert {
        row.n_models
        for row in with_cascade_scores(scorable_df, model, sure_from=1 / 3).collect()
    } == {1}
    with pytest.raises(PythonException, match="IndexError"):
        with_cascade_scores(scorable_df, model, sure_from=1).collect()


def test_plan_runs_inference_once_without_shuffling_essay_text(awkward, model, capsys):
    scored_df = with_scores(scorable(*awkward.corpus(), model), model)
    scored_df.filter(col("effective") > 0.5).select("pos", *SCORES).explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")[1:]
    assert (
        sum(") ArrowEvalPython" in node and "[score(" in node for node in plan_nodes)
        == 1
    )
    assert not [
        node
        for node in plan_nodes
        if ") Exchange" in node and ("essay_text" in node or "content" in node)
    ]
    assert (
        sum(
            "ReadSchema" in node and "discourse_text:string" in node
            for node in plan_nodes
        )
        == 1
    )


def test_model_round_trip_preserves_scores_and_name(spark, corpus, ensemble, output):
    reloaded = store.load_model(spark, store.save_model(ensemble, output))
    assert reloaded.name == ensemble.name != ensemble.folds(0).name
    np.testing.assert_array_equal(
        collect_scores(corpus, reloaded), collect_scores(corpus, ensemble)
    )


def test_load_model_rejects_oversized_vocabulary(spark, awkward, monkeypatch):
    monkeypatch.setattr(store, "MAX_VOCABULARY", 100)
    with pytest.raises(ValueError, match="more than 100 rows"):
        store.load_model(spark, awkward.path)


def test_top_class_breaks_ties_at_nine_decimals_by_class_order(spark):
    df = frame(
        spark,
        SCORE_FIELDS,
        [(0.4, 0.4 + 1e-12, 0.2), (0.2, 0.4, 0.4), (0.2, 0.4, 0.4 + 1e-9), ()],
    )
    assert [row[0] for row in df.select(top_class()).collect()] == [
        "Ineffective",
        "Adequate",
        "Effective",
        None,
    ]


def make_costly_model(spark, model):
    """Return the model and input counter from ``make_counting_model``, with the encoder flagged as costly."""
    counting_model, n_inputs = make_counting_model(spark, model)
    counting_model.checkpoints[0].encoder.is_costly = True
    return counting_model, n_inputs


def test_costly_model_deduplicates_non_adjacent_inputs_in_large_essay(
    spark, corpus, model
):
    discourses = frame(
        spark,
        "discourses",
        [(pos, "d", "short", prose(1 + pos % 50)) for pos in range(1_500)],
    )
    costly_model, n_inputs = make_costly_model(spark, model)
    scores = collect_scores((discourses, corpus[1]), costly_model)
    assert n_inputs.value == 50
    np.testing.assert_array_equal(
        scores, collect_scores((discourses, corpus[1]), model)
    )


def test_costly_model_rounds_partitions_to_multiple_of_parallelism_and_limits_skew(
    spark, corpus, model, tmp_path, monkeypatch
):
    path = tmp_path / "discourses.parquet"
    pq.write_table(
        frame(
            spark,
            "discourses",
            [(pos, "d", "short", "people") for pos in range(50_000)],
        ).toArrow(),
        path,
    )
    monkeypatch.setattr(scoring, "COSTLY_BYTES_PER_TASK", path.stat().st_size / 8.5)
    scored_df = score_discourses(
        spark.read.parquet(str(path)), corpus[1], make_costly_model(spark, model)[0]
    )
    partition_sizes = scored_df.select("pos").rdd.glom().map(len).collect()
    assert len(partition_sizes) == 3 * spark.sparkContext.defaultParallelism
    assert sum(partition_sizes) == 50_000 > 2 * max(partition_sizes)


def test_score_windows_does_not_shuffle_context_per_discourse(spark, model):
    essays = frame(
        spark,
        "essay_id string, essay_text string",
        [("long", prose(5_000)), ("short", prose(30))],
    )
    discourses = frame(
        spark,
        "discourses",
        [(pos, "d", ("long", "short")[pos % 2], prose(9)) for pos in range(200)],
    )
    scored_df = scoring.score_windows(discourses, essays, model)
    assert [row.n_windows for row in sorted(scored_df.collect())] == [10, 1] * 100
    assert rows_shuffled(scored_df, "context") == 3 + 1
