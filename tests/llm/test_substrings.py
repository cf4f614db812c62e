import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from argumark.llm.substrings import find_repeated_passages, remove_repeated_passages
from tests.llm.corpus import (
    LONG_TEXT,
    ODD_ROWS,
    frame,
    records,
    with_clashing_columns,
    words,
)


def assert_matches_brute_force(
    results: list[dict], rows: list[tuple], window: int
) -> None:
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    counts = Counter(
        tuple(tokens[i : i + window])
        for _, tokens in tokenized
        for i in range(len(tokens) - window + 1)
    )
    expected = []
    for doc_id, tokens in tokenized:
        starts = [
            i
            for i in range(len(tokens) - window + 1)
            if counts[tuple(tokens[i : i + window])] > 1
        ]
        repeated_positions = {
            start + offset for start in starts for offset in range(window)
        }
        cleaned_text = b" ".join(
            word for pos, word in enumerate(tokens) if pos not in repeated_positions
        )
        expected.append(
            (
                doc_id,
                cleaned_text.decode(),
                len(tokens),
                len(repeated_positions),
                sorted(repeated_positions),
            )
        )
    actual = []
    for row in results:
        removed_positions = [
            pos for span in row["removed"] for pos in range(span["start"], span["end"])
        ]
        actual.append(
            (
                row["doc_id"],
                row["text"],
                row["n_words"],
                row["n_removed"],
                removed_positions,
            )
        )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def count_ngrams(texts: list[str], size: int) -> Counter:
    return Counter(
        text[i : i + size] for text in texts for i in range(len(text) - size + 1)
    )


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=25), max_size=6), st.integers(1, 5))
def test_each_repeated_ngram_belongs_to_one_passage_with_same_frequency(texts, window):
    passages = list(find_repeated_passages(texts, window))
    counts = count_ngrams(texts, window)
    assert count_ngrams(passages, window) == Counter(
        ngram for ngram in counts if counts[ngram] > 1
    )
    for passage in passages:
        assert {counts[ngram] for ngram in count_ngrams([passage], window)} == {
            count_ngrams(texts, len(passage))[passage]
        }


def test_splits_passage_where_substring_also_occurs_independently():
    assert list(find_repeated_passages(["1abcdef2", "3abcdef4"], 3)) == ["abcdef"]
    assert sorted(find_repeated_passages(["1abcdef2", "3abcdef4", "5cdef"], 3)) == [
        "abcd",
        "cdef",
    ]


@pytest.mark.parametrize(
    ("window", "alphabet", "crowded_above"), [(1, 3_000, 256), (7, 4, 256), (12, 2, 3)]
)
def test_matches_brute_force_on_random_texts_with_many_repeats(
    spark, window, alphabet, crowded_above
):
    rng = random.Random(window)
    vocabulary = [f"w{i}{' ' if i % 2 else chr(10)}" for i in range(alphabet)]
    rows = [
        (i, "".join(rng.choices(vocabulary, k=rng.randint(0, 70)))) for i in range(60)
    ]
    results = records(
        remove_repeated_passages(frame(spark, rows), window, crowded_above)
    )
    assert (
        0
        < sum(row["n_removed"] for row in results)
        < sum(row["n_words"] for row in results)
    )
    assert_matches_brute_force(results, rows, window)


def test_handles_frequent_passages_periodic_texts_and_edge_case_rows(spark):
    passage = words("passage", 50)
    at_threshold = words("35", 35)
    below_threshold = words("34", 34)
    texts = [[*words(i, i % 40), *passage, *words(-i, i % 30)] for i in range(300)] + [
        words("copy", 200)
    ] * 300
    texts += [
        [f"a{i}", *shared, f"b{i}"]
        for i in range(2)
        for shared in (at_threshold, below_threshold)
    ]
    texts += [
        ["same"] * 35,
        ["again"] * 36,
        ["x", "y", "z"] * 500,
        words("self", 40) * 2,
        LONG_TEXT.split()[-40:],
    ]
    rows = [
        *((1_000 + i, " ".join(tokens)) for i, tokens in enumerate(texts)),
        *ODD_ROWS,
    ]
    results = records(
        remove_repeated_passages(with_clashing_columns(frame(spark, rows)))
    )
    assert_matches_brute_force(results, rows, 35)


def test_reuses_text_shuffle_exchange_for_both_joins(spark, tmp_path, capsys):
    frame(spark, ODD_ROWS[:8]).write.parquet(str(tmp_path / "docs"))
    cleaned_df = remove_repeated_passages(spark.read.parquet(str(tmp_path / "docs")))
    cleaned_df.collect()
    cleaned_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


def test_handles_empty_input(spark):
    assert records(remove_repeated_passages(frame(spark, []))) == []
