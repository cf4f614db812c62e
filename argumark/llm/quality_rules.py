"""Assess document quality with heuristic rules and an n-gram likelihood ratio of trusted text to the raw corpus.

Word unigrams and bigrams are hashed into a fixed number of buckets. The bucket counts give one multinomial for the
trusted target and one for the raw corpus (Xie et al., 2023, "Data Selection for Language Models via Importance
Resampling"). Everything runs in native Spark functions. Only the bucket counts and the texts that pass the Bloom
filter on trusted ids are shuffled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode_outer,
    get,
    least,
    length,
    lit,
    pmod,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from argumark.llm.expressions import (
    nested_literal,
    hash_words,
    let,
    map_sliding_windows,
    split_words,
)
from argumark.llm.prefilter import build_bloom_filter
from argumark.llm.rows import with_struct_fields, pack, unpack, whole_text
from argumark.session import materialize_parquet

# The bucket count is capped because one value per bucket is collected to the driver and embedded in the query plan.
MAX_BUCKETS = 1 << 20
REPEAT_WINDOW = 5
_SYMBOL_PATTERN = r"[#*$%&|<>]+"


def mark_trusted(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Add a ``trusted`` flag for rows whose ``doc_id`` is in ``ids``. Null ids never match.

    The query plan is the same for any number of ids. A bounded-size Bloom filter rules out nearly all untrusted rows
    before the shuffle, and only the remaining rows are joined.
    """
    doc_id = col("doc_id").try_cast(docs.select("doc_id").schema[0].dataType)
    trusted_ids = materialize_parquet(
        ids.select(doc_id.alias("doc_id")).dropna().distinct(), "trusted-ids"
    )
    bloom_filter = build_bloom_filter(trusted_ids, "doc_id")
    packed = pack(docs, doc_id=col("doc_id"))
    joined = bloom_filter.likely(packed).join(
        trusted_ids.withColumn("trusted", lit(True)).hint("merge"), "doc_id", "left"
    )
    combined = joined.unionByName(bloom_filter.others(packed), allowMissingColumns=True)
    return unpack(combined, trusted=col("trusted").isNotNull())


def fit_log_ratios(
    docs: DataFrame,
    is_trusted: Column,
    is_raw: Column | None = None,
    buckets: int = 1 << 16,
    smoothing: float = 16.0,
) -> list[float]:
    """Return each bucket's log probability ratio of ``is_trusted`` rows to ``is_raw`` rows (all rows by default).

    Both sets are counted in full in a single scan. ``smoothing`` is added to the trusted counts and, scaled by the
    ratio of the totals, to the raw counts, so an empty bucket has a log ratio of 0. If either set has no words, all
    log ratios are 0. Null conditions are treated as false, and rows are not deduplicated.
    """
    if not 0 < buckets <= MAX_BUCKETS or smoothing <= 0:
        raise ValueError(
            f"There must be from 1 to {MAX_BUCKETS:,} buckets, and the smoothing must be positive."
        )
    ngrams = let(hash_words(split_words(whole_text())), _hash_ngrams)
    is_raw = lit(True) if is_raw is None else is_raw
    counts = (
        docs.select(
            is_trusted.alias("trusted"), is_raw.alias("raw"), ngrams.alias("ngrams")
        )
        # With a plain explode, Spark would compute each array twice because it first checks whether it is empty.
        .select("trusted", "raw", explode_outer("ngrams").alias("ngram"))
        .filter(col("ngram").isNotNull())
        .groupBy(pmod("ngram", lit(buckets)).alias("bucket"))
        .agg(count_if("trusted").alias("trusted"), count_if("raw").alias("raw"))
        .collect()
    )
    log_ratios = [0.0] * buckets
    n_trusted = sum(row.trusted for row in counts)
    n_raw = sum(row.raw for row in counts)
    for row in counts if n_trusted and n_raw else ():
        log_ratios[row.bucket] = math.log(
            (row.trusted + smoothing) / (row.raw * n_trusted / n_raw + smoothing)
        )
    return log_ratios


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: Sequence[float],
    min_log_ratio: float = -0.1,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add each document's counts, its mean ``log_ratio`` per n-gram, and the ``base_failed`` and ``kept`` flags.

    - ``n_words``, ``word_chars``: words delimited by ASCII whitespace, and their total length in code points;
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a five-word window that occurs more than once in the text.

    A document fails the base rules if it has fewer than ``min_words`` words or more than ``max_repeat_percent`` of
    them are repeated. It is kept if it passes and its log ratio is at least ``min_log_ratio``. The default is slightly
    below 0 because high-quality text outside the trusted set adds its rare n-grams only to the raw counts. A null or
    empty text has zero counts and a null ratio, and is not kept. Rows of any length are evaluated independently.
    """
    text, n_words = whole_text(), col("n_words")
    measures = let(
        split_words(text),
        lambda words: let(
            hash_words(words),
            lambda hashes: _compute_measures(text, words, hashes, log_ratios),
        ),
    )
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    is_kept = ~base_failed & coalesce(col("log_ratio") >= min_log_ratio, lit(False))
    return with_struct_fields(docs, measures).withColumns(
        {"base_failed": base_failed, "kept": is_kept}
    )


def _compute_measures(
    text: Column, words: Column, hashes: Column, log_ratios: Sequence[float]
) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": length(text) - length(regexp_replace(text, _SYMBOL_PATTERN, "")),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": _count_repeated_words(words, hashes),
    }
    log_ratio = let(
        _hash_ngrams(hashes), lambda ngrams: _mean_log_ratio(ngrams, log_ratios)
    )
    return struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        log_ratio.alias("log_ratio"),
    )


def _hash_ngrams(hashes: Column) -> Column:
    return concat(hashes, map_sliding_windows(hashes, 2, xxhash64))


def _mean_log_ratio(ngrams: Column, log_ratios: Sequence[float]) -> Column:
    lookup = nested_literal(list(log_ratios), "array<double>")
    n_buckets = lit(len(log_ratios))
    total = aggregate(
        ngrams, lit(0.0), lambda acc, ngram: acc + lookup[pmod(ngram, n_buckets)]
    )
    return try_divide(total, size(ngrams))


def _count_duplicates(items: Column) -> Column:
    """Count the elements of ``items`` that duplicate an earlier element."""
    return size(items) - size(array_distinct(items))


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by duplicate windows, found by sorting. A hash check lets most texts skip the sort."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_window = get(sorted_windows, i - 1)
            next_window = get(sorted_windows, i + 1)
            return (window["text"] == prev_window["text"]) | (
                window["text"] == next_window["text"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, count: acc + count)

    texts = map_sliding_windows(
        words, REPEAT_WINDOW, lambda *window: concat_ws(" ", *window)
    )
    windows = transform(
        texts, lambda text, start: struct(text.alias("text"), start.alias("start"))
    )
    has_duplicate_hash = (
        let(map_sliding_windows(hashes, REPEAT_WINDOW, xxhash64), _count_duplicates) > 0
    )
    return when(
        has_duplicate_hash,
        let(let(sort_array(windows), find_duplicate_starts), count_covered_words),
    ).otherwise(0)
