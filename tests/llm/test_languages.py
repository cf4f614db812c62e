import re
from dataclasses import replace

import numpy as np
import pytest

from argumark.llm.languages import LanguageModel, fit_language_model, identify_languages
from tests.llm.corpus import (
    ODD_ROWS,
    SYLLABLES,
    assert_passed_through,
    by_id,
    frame,
    prose,
    records,
    with_clashing_columns,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
TRAINING_ROWS = [
    (i, prose(i, 50, lang), lang) for i, lang in enumerate([*SYLLABLES] * 30)
]


@pytest.fixture(scope="module")
def language_model(spark) -> LanguageModel:
    dirty_rows = [
        (900, prose(900), None),
        (901, None, "void"),
        (902, "12 + 3", "numbers"),
        TRAINING_ROWS[0],
    ]
    labelled_df = with_clashing_columns(
        frame(spark, TRAINING_ROWS + dirty_rows, LABELLED_SCHEMA)
    )
    return fit_language_model(labelled_df, steps_per_language=300)


def reference_buckets(text: str) -> list[int]:
    """Return the hash buckets of all character 2- to 4-grams, padding each word with a space on both sides."""
    buckets = []
    for word in (
        f" {word} " for word in re.findall(r"[^\x00-\x60\x7B-\x7F]+", text.lower())
    ):
        for subword in (
            word[start : start + size]
            for size in (2, 3, 4)
            for start in range(len(word) - size + 1)
        ):
            hash_value = 0
            for character in subword:
                hash_value = (hash_value ^ ord(character)) * 0x9E3779B1 % 2**32
            buckets.append(hash_value >> 15)
    return buckets


@pytest.mark.parametrize(
    ("lang", "n_words"), [("north", 1), ("south", 40), ("east", 15_000)]
)
def test_logits_match_mean_pooled_subword_embeddings(language_model, lang, n_words):
    text = f"{prose('plain', n_words, lang)} -- A1b, 😀"
    buckets = reference_buckets(text)
    logits = (
        language_model.embeddings[buckets].astype(float).mean(axis=0)
        @ language_model.head
    )
    # Disable calibration and scale the logits so that softmax saturation cannot mask an error in them.
    sharpness = 1 / np.abs(logits).max()
    weights = np.exp(sharpness * logits)
    best_lang, score, *_ = replace(
        language_model, sharpness=sharpness, growth=0.0
    ).predict(text.encode())
    assert best_lang == language_model.languages[logits.argmax()]
    assert score == pytest.approx(weights.max() / weights.sum(), rel=1e-4)


def test_breaks_language_ties_alphabetically(language_model):
    uniform_model = replace(language_model, head=np.zeros_like(language_model.head))
    assert uniform_model.predict(prose(1).encode())[:2] == (
        min(SYLLABLES),
        pytest.approx(1 / 3),
    )


def test_identifies_short_and_long_unseen_texts(spark, language_model):
    languages = [*SYLLABLES] * 40
    rows = [(i, prose(f"unseen {i}", 3 + i, lang)) for i, lang in enumerate(languages)]
    results = by_id(identify_languages(frame(spark, rows), language_model))
    assert [results[doc_id]["language"] for doc_id, _ in rows] == languages
    assert all(0.5 < row["score"] <= 1 for row in results.values())


def test_rejects_unknown_script_but_reports_top_prediction(language_model):
    best_lang, score, rejected, language = language_model.predict(
        "αυτό είναι ένα κείμενο".encode()
    )
    assert best_lang in SYLLABLES and score < 0.5
    assert (rejected, language) == (True, "und")


def test_long_text_is_not_truncated(language_model):
    north = prose(1, 15_000, "north")
    south = prose(1, 60_000, "south")
    assert language_model.predict(f"{north} {south} {north}".encode())[0] == "south"


def test_handles_edge_case_rows_and_column_name_collisions(spark, language_model):
    rows = [*ODD_ROWS, (108, "12 -- ½ 😀")]
    results = records(
        identify_languages(with_clashing_columns(frame(spark, rows)), language_model)
    )
    assert_passed_through(results, rows, replaced=["score", "language"])
    assert language_model.languages == tuple(sorted(SYLLABLES))
    for row in results:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["best_lang"] in SYLLABLES and 0 < row["score"] <= 1
        else:
            assert (row["best_lang"], row["score"], row["rejected"]) == ("und", 0, True)


def test_training_does_not_depend_on_row_order_or_partitions(spark):
    dfs = frame(spark, TRAINING_ROWS, LABELLED_SCHEMA), frame(
        spark, TRAINING_ROWS[::-1], LABELLED_SCHEMA
    ).repartition(7)
    first, second = (
        fit_language_model(df, max_rows=30, steps_per_language=20) for df in dfs
    )
    np.testing.assert_array_equal(first.embeddings, second.embeddings)


def test_handles_empty_training_set_and_empty_input(spark, language_model):
    empty_model = fit_language_model(frame(spark, [], LABELLED_SCHEMA))
    assert (
        by_id(identify_languages(frame(spark, [(1, "text")]), empty_model))[1][
            "best_lang"
        ]
        == "und"
    )
    assert records(identify_languages(frame(spark, []), language_model)) == []
