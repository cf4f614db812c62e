import random
import re

import pytest

from argumark.llm.decontamination import find_contamination
from tests.llm.corpus import (
    LONG_TEXT,
    ODD_ROWS,
    assert_passed_through,
    by_id,
    frame,
    records,
    with_clashing_columns,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def normalized_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_hits(
    text: str | None, items: list[tuple], window: int
) -> tuple[set[int], list[int]]:
    doc_words = normalized_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = normalized_words(item_text)
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return hit_positions, sorted(matched_ids - {None})


@pytest.mark.parametrize("bytes_per_scan", [1 << 20, 100])
def test_hits_match_brute_force_including_edge_case_rows(spark, bytes_per_scan):
    rng = random.Random(1)

    def random_text(max_words: int) -> str:
        return "".join(
            rng.choices(
                ["a ", "A, ", "b-", "ab\n", "É_", "é ", "7."],
                k=rng.randint(2, max_words),
            )
        )

    items = [
        *((i, random_text(9)) for i in range(12)),
        (3, "é É é"),
        (None, "ab ab"),
        (20, None),
        (21, "?!"),
    ]
    items += [items[0], (22, LONG_TEXT[-200:])]
    rows = [*((i, random_text(60)) for i in range(80)), *ODD_ROWS]
    docs = with_clashing_columns(frame(spark, rows))
    benchmark = with_clashing_columns(frame(spark, items, ITEMS_SCHEMA))
    results = records(
        find_contamination(docs, benchmark, window=4, bytes_per_scan=bytes_per_scan)
    )
    assert_passed_through(results, rows, replaced=["n_words", "spans"])
    for row in results:
        doc_words, (hit_positions, item_ids) = normalized_words(
            row["text"]
        ), reference_hits(row["text"], items, 4)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(doc_words),
            len(hit_positions),
            item_ids,
        )
        assert row["contaminated"] == bool(hit_positions)
        span_words = [
            word
            for span in row["spans"]
            for word in normalized_words(row["text"][span["start"] : span["end"]])
        ]
        assert span_words == [doc_words[pos] for pos in sorted(hit_positions)]


@pytest.mark.parametrize("window", [1, 5, 10])
def test_matches_full_window_at_any_offset_but_not_one_word_fewer(spark, window):
    item_words = [f"w{i}" for i in range(27)]
    items = [
        (0, " ".join(item_words)),
        *((size, " ".join([f"s{size}"] * size)) for size in range(1, 12)),
    ]
    passages = [
        item_words[start : start + size]
        for start in range(27)
        for size in (window - 1, window, window + 1)
    ]
    passages += [
        [f"s{size}"] * (size + delta) for size in range(1, 12) for delta in (-1, 0, 1)
    ]
    texts = [
        " ".join([*padding, *passage, *padding])
        for passage in passages
        for padding in ([], ["x"] * 7)
    ]
    benchmark = frame(spark, items, ITEMS_SCHEMA)
    for row in records(
        find_contamination(
            frame(spark, list(enumerate(texts))), benchmark, window=window
        )
    ):
        hit_positions, item_ids = reference_hits(row["text"], items, window)
        assert (row["n_hit"], row["item_ids"]) == (len(hit_positions), item_ids)


def test_large_benchmark_uses_single_scan_without_shuffle(spark, tmp_path, capsys):
    items = [(i, " ".join(words(i, 40))) for i in range(5_000)]
    frame(spark, [(1, items[4_321][1])]).write.parquet(str(tmp_path / "docs"))
    result_df = find_contamination(
        spark.read.parquet(str(tmp_path / "docs")), frame(spark, items, ITEMS_SCHEMA)
    )
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert [(row["n_hit"], row["item_ids"]) for row in records(result_df)] == [
        (40, [4_321])
    ]


def test_question_and_answer_spans_use_original_text_offsets(spark):
    benchmark = frame(
        spark,
        [("q1", "Which river is longest?", "the Nile")],
        "item_id string, q string, a string",
    )
    text = "😀 Über: WHICH  river,\nis longest -- The Nile! Not the Niles."
    (row,) = records(
        find_contamination(frame(spark, [(1, text)]), benchmark, fields=("q", "a"))
    )
    assert [text[span["start"] : span["end"]] for span in row["spans"]] == [
        "WHICH  river,\nis longest -- The Nile"
    ]
    assert (row["n_hit"], row["item_ids"]) == (6, ["q1"])


def test_handles_empty_inputs(spark):
    docs = frame(spark, [(1, "a b")])
    benchmark = frame(spark, [(1, "a b")], ITEMS_SCHEMA)
    assert records(find_contamination(frame(spark, []), benchmark)) == []
    assert (
        by_id(find_contamination(docs, frame(spark, [], ITEMS_SCHEMA)))[1][
            "contaminated"
        ]
        is False
    )
