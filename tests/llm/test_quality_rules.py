import math
import random
import re
import struct
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, md5
from xxhash import xxh64_intdigest

from argumark.llm.quality_rules import fit_log_ratios, apply_quality_rules, mark_trusted
from tests.execution import rows_shuffled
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

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str) -> dict:
    tokens = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 10
        or 100 * len(repeated_positions) > 20 * len(tokens),
    }


def reference_buckets(text: str, n_buckets: int) -> list[int]:
    unigram_hashes = [xxh64_intdigest(word.encode(), 42) for word in WORD.findall(text)]
    packed = [struct.pack("<Q", value) for value in unigram_hashes]
    bigram_hashes = [
        xxh64_intdigest(right, xxh64_intdigest(left, 42))
        for left, right in zip(packed, packed[1:], strict=False)
    ]
    return [value % n_buckets for value in unigram_hashes + bigram_hashes]


def test_counts_match_reference_including_edge_case_rows(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "b\n", "é|\t", "\n", "<#> ", "\r\n", "😀"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(80)]
    boundary_texts = [
        " ".join(["a b c d e", *map(str, range(count)), "a b c d e"])
        for count in (39, 40)
    ]
    rows = [*enumerate(texts + boundary_texts), *ODD_ROWS]
    results = records(
        apply_quality_rules(with_clashing_columns(frame(spark, rows)), [0.0])
    )
    assert_passed_through(results, rows, replaced=["n_words", "kept"])
    for row in results:
        expected = reference_counts(row["text"] or "")
        assert {name: row[name] for name in expected} == expected
        assert row["kept"] is not row["base_failed"]
        assert row["log_ratio"] == (0 if row["n_words"] else None)


def test_log_ratio_is_mean_log_likelihood_ratio_of_smoothed_multinomials(spark):
    rows = [(i, prose(i, 30, "north" if i % 3 else "south")) for i in range(30)]
    trusted = [row for row in rows if row[0] % 3 == 1]
    target_counts, raw_counts = (
        Counter(b for _, text in dataset for b in reference_buckets(text, 64))
        for dataset in (trusted, rows)
    )
    raw_smoothing = 2 * raw_counts.total() / target_counts.total()

    def compute_log_ratio(bucket: int) -> float:
        target_prob = (target_counts[bucket] + 2) / (target_counts.total() + 64 * 2)
        return math.log(
            target_prob
            / (
                (raw_counts[bucket] + raw_smoothing)
                / (raw_counts.total() + 64 * raw_smoothing)
            )
        )

    docs_df = frame(spark, rows)
    results = by_id(
        apply_quality_rules(
            docs_df,
            fit_log_ratios(docs_df, col("doc_id") % 3 == 1, buckets=64, smoothing=2),
        )
    )
    for doc_id, text in rows:
        buckets = reference_buckets(text, 64)
        assert results[doc_id]["log_ratio"] == pytest.approx(
            sum(map(compute_log_ratio, buckets)) / len(buckets)
        )


def test_drops_low_quality_text_that_passes_base_rules_and_keeps_untrusted_prose(spark):
    clean_rows = [(i, prose(i, 120)) for i in range(400)]
    low_quality_rows = [(i, " | ".join(words(i, 60))) for i in range(400, 450)]
    docs_df = frame(spark, clean_rows + low_quality_rows)
    results = records(
        apply_quality_rules(docs_df, fit_log_ratios(docs_df, col("doc_id") < 150))
    )
    assert not any(row["base_failed"] for row in results)
    assert {row["doc_id"] for row in results if row["kept"]} == set(range(400))


def test_log_ratios_are_zero_without_trusted_or_raw_words(spark):
    empty_df = frame(spark, [])
    edge_case_df = with_clashing_columns(frame(spark, ODD_ROWS))
    match_all = lit(True)
    match_none = lit(None).cast("boolean")
    for docs_df, is_trusted, is_raw in (
        (empty_df, match_all, match_all),
        (edge_case_df, match_none, match_all),
        (edge_case_df, match_all, match_none),
    ):
        assert fit_log_ratios(docs_df, is_trusted, is_raw, buckets=8) == [0.0] * 8
    assert records(apply_quality_rules(empty_df, [0.0])) == []


@pytest.mark.parametrize("id_type", ["bigint", "int"])
def test_marks_trusted_rows_without_duplicating_them(spark, id_type):
    docs_df = with_clashing_columns(frame(spark, ODD_ROWS)).withColumn(
        "trusted", lit("mine")
    )
    ids_df = frame(spark, [(104,), (104,), (None,), (999,)], f"doc_id {id_type}")
    results = records(mark_trusted(docs_df, ids_df))
    assert_passed_through(results, ODD_ROWS, replaced=[])
    assert all(row["trusted"] is (row["doc_id"] == 104) for row in results)
    assert [
        row["trusted"] for row in records(mark_trusted(docs_df, ids_df.limit(0)))
    ] == [False] * len(ODD_ROWS)


def test_most_untrusted_rows_are_not_shuffled(spark):
    docs_df = spark.range(20_000).select(
        col("id").alias("doc_id"), md5(col("id").cast("string")).alias("text")
    )
    marked_df = mark_trusted(docs_df, docs_df.filter(col("doc_id") < 2_000))
    assert sorted((row.doc_id, row.trusted) for row in marked_df.collect()) == [
        (i, i < 2_000) for i in range(20_000)
    ]
    assert 2_000 <= rows_shuffled(marked_df, "row") < 2_000 + 0.05 * 18_000
