"""Extract a page's main text as its maximum-scoring subsequence of tokens.

Words score positive and tags negative, and one linear scan finds the contiguous region with the largest sum
(Pasternack and Roth, 2009, "Extracting Article Text from the Web with Maximum Subsequence Segmentation"). A token's
weight is derived from the fraction p of tokens of its kind that are main text in labelled pages: a word scores p, and
a tag log p. A region therefore spans paragraphs with almost no penalty, and ends at tags that are rare in main text.

Fitting shuffles a few hundred counts per task. Extraction requires no shuffle.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8

from argumark.llm import markup
from argumark.llm.batches import Batches, map_batches, per_text, rows_of, to_batches
from argumark.llm.markup import (
    ARTICLE,
    BESIDE,
    FURNITURE,
    INTERRUPTION,
    LINK_WORDS,
    LOOSE_WORDS,
    RUNS,
    UNMARKED,
    Token,
)
from argumark.llm.rows import with_struct_fields, whole_text
from argumark.training.solver import sum_batches

# A token's zone and name.
TokenKind = tuple[str, str]

_TOKEN_NAMES = (
    *RUNS,
    INTERRUPTION,
    markup.OTHER,
    *sorted(markup.BLOCKS | markup.INLINE),
)
_BREAK_TOKENS = markup.BLOCKS | {INTERRUPTION}
# Tag kinds that would be a plain ``div`` on a page without semantic markup.
_DIVS_WITHOUT_MARKS = (
    (FURNITURE, "div"),
    *product((ARTICLE, BESIDE, FURNITURE), sorted(markup.SEMANTIC_CONTAINERS)),
)
# A page has no main text if its best region scores less than half the weight of a word with p = 1.
_MIN_SCORE = 0.5
# Strength of each token kind's prior, as a pseudocount of labelled tokens.
_PRIOR_TOKEN_COUNT = 20
_TAG_FACTORS = (1, 1.5, 2, 3, 4, 6, 8)
_COUNTS_SCHEMA = pa.schema(
    {
        "zone": pa.string(),
        "name": pa.string(),
        "n_main": pa.int64(),
        "n_all": pa.int64(),
    }
)
_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "n_chars": pa.int64(), "region_score": pa.float64()}
)


def fit_token_weights(
    pages: DataFrame, label: str | None = None
) -> dict[TokenKind, float]:
    """Fit a weight for each token kind from all labelled rows of ``pages``, without deduplicating them.

    ``label`` optionally names a column of ground-truth main text. A page without ground truth is labelled from its own
    markup if it marks its article, e.g. with ``<article>`` or ``<main>``; other pages are ignored. Counts from marked
    pages are also added to the unmarked zone, with each semantic container counted as a ``div``, so the model learns
    to find an article from generic tags and words alone. Token kinds unseen in training keep their prior weight.

    The ground truth is also used to tune the weight of tags relative to words: a small grid search selects the lowest
    factor that minimizes the number of misclassified words.
    """
    ground_truth = col(label) if label else lit(None)
    labelled = pages.select(
        _html_column().alias("page"),
        make_valid_utf8(ground_truth.cast("string")).alias("known"),
    )
    totals = (
        map_batches(labelled, _count_token_kinds, _COUNTS_SCHEMA)
        .groupBy("zone", "name")
        .sum("n_main", "n_all")
        .collect()
    )
    counts = {(zone, name): (n_main, n_all) for zone, name, n_main, n_all in totals}
    if not label:
        return compute_token_weights(counts)
    candidate_weights = [
        compute_token_weights(counts, factor) for factor in _TAG_FACTORS
    ]
    return candidate_weights[
        sum_batches(
            labelled.dropna(),
            partial(_count_errors, candidate_weights),
            len(candidate_weights),
        ).argmin()
    ]


def compute_token_weights(
    counts: Mapping[TokenKind, tuple[int, int]], tag_factor: float = 1
) -> dict[TokenKind, float]:
    """Compute smoothed weights from each token kind's main-text count and total count."""
    weights = {}
    for zone, name in product((ARTICLE, BESIDE, UNMARKED, FURNITURE), _TOKEN_NAMES):
        n_main, n_all = counts.get((zone, name), (0, 0))
        main_ratio = (
            n_main + _PRIOR_TOKEN_COUNT * _prior_main_text_ratio(zone, name)
        ) / (n_all + _PRIOR_TOKEN_COUNT)
        weights[zone, name] = (
            main_ratio if name in RUNS else tag_factor * math.log(main_ratio)
        )
    return weights


def extract_main_text(
    pages: DataFrame, weights: Mapping[TokenKind, float]
) -> DataFrame:
    """Add the main ``text`` of each page's ``html``, its ``n_chars`` in code points, and its ``region_score``.

    The best region is expanded to block boundaries. Embedded boilerplate, such as an ad between two paragraphs, counts
    as one tag. Character references are decoded, whitespace is collapsed, and blocks are joined with a single space.
    Ties go to the first region. A null, empty or boilerplate-only page yields an empty text. Each row is processed
    independently and in full, in time linear in its length.
    """
    return with_struct_fields(
        pages,
        per_text(
            "extract_main_text",
            partial(_extract_page_text, dict(weights)),
            _RESULT_TYPE,
            _html_column(),
        ),
    )


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int, float]:
    """Return the start, end and sum of the first maximum subarray of ``scores``; empty if no score is positive."""
    best, start, total = (0, 0, 0.0), 0, 0.0
    for i, score in enumerate(scores):
        if total <= 0:
            start, total = i, 0.0
        total += score
        if total > best[2]:
            best = start, i + 1, total
    return best


def _html_column() -> Column:
    return make_valid_utf8(whole_text("html"))


def _prior_main_text_ratio(zone: str, name: str) -> float:
    if zone in (BESIDE, FURNITURE):
        return 0.001
    if zone == ARTICLE:
        return 0.99
    if name in RUNS:
        return 0.1 if name == LINK_WORDS else 0.99
    if name in markup.CONTAINERS or name == INTERRUPTION:
        return 0.03
    return 0.7 if name in markup.TEXT_BLOCKS else 0.9


def _label_tokens(
    tokens: Sequence[Token], ground_truth: str | None
) -> list[bool] | None:
    """Flag main-text tokens using ``ground_truth``, falling back to article markup. Return None if neither exists."""
    if ground_truth is None:
        in_article = [token.zone == ARTICLE for token in tokens]
        return in_article if any(in_article) else None
    ground_truth = _normalize_whitespace(ground_truth)
    signs = (
        bool(token.text)
        * (1 if _normalize_whitespace(token.text) in ground_truth else -1)
        for token in tokens
    )
    start, end, _ = find_max_subarray(
        sign * token.size for sign, token in zip(signs, tokens, strict=True)
    )
    return [start <= i < end for i in range(len(tokens))]


def _count_token_kinds(batches: Batches) -> Batches:
    main_counts, total_counts = Counter(), Counter()
    for page, ground_truth in rows_of(batches, "page", "known"):
        tokens = markup.tokenize(page)
        for (zone, name, size, _), is_main in zip(
            tokens, _label_tokens(tokens, ground_truth) or (), strict=False
        ):
            total_counts[zone, name] += size
            main_counts[zone, name] += size * is_main
    for counts in (main_counts, total_counts):
        for zone, name in product((ARTICLE, BESIDE), _TOKEN_NAMES):
            counts[UNMARKED, name] += counts[zone, name]
        counts[UNMARKED, "div"] += sum(counts[kind] for kind in _DIVS_WITHOUT_MARKS)
        counts[UNMARKED, LOOSE_WORDS] += counts[FURNITURE, LOOSE_WORDS]
    return to_batches(
        (
            (*kind, main_counts[kind], n_all)
            for kind, n_all in total_counts.items()
            if n_all
        ),
        _COUNTS_SCHEMA,
    )


def _count_errors(
    choices: Sequence[Mapping[TokenKind, float]], batch: pa.RecordBatch
) -> np.ndarray:
    """Count the misclassified words for each candidate set of weights in ``choices``."""
    errors = np.zeros(len(choices))
    for page, ground_truth in rows_of([batch], "page", "known"):
        tokens = markup.tokenize(page)
        labels = np.array(_label_tokens(tokens, ground_truth), bool)
        positions = np.arange(len(tokens))
        n_words = np.array([token.size * bool(token.text) for token in tokens])
        for i, weights in enumerate(choices):
            start, end, _ = _find_main_region(tokens, weights)
            errors[i] += n_words[
                labels != ((start <= positions) & (positions < end))
            ].sum()
    return errors


def _find_main_region(
    tokens: Sequence[Token], weights: Mapping[TokenKind, float]
) -> tuple[int, int, float]:
    return find_max_subarray(
        weights[zone, name] * size for zone, name, size, _ in tokens
    )


def _extract_page_text(
    weights: Mapping[TokenKind, float], page: bytes
) -> tuple[str, int, float]:
    tokens = markup.tokenize(page.decode())
    start, end, score = _find_main_region(tokens, weights)
    text = _tokens_to_text(tokens, start, end) if score >= _MIN_SCORE else ""
    return text, len(text), score


def _tokens_to_text(tokens: Sequence[Token], start: int, end: int) -> str:
    def in_same_block(boundary: Token, adjacent: Token) -> bool:
        return adjacent.name not in markup.BLOCKS and adjacent.zone == boundary.zone

    while start and in_same_block(tokens[start], tokens[start - 1]):
        start -= 1
    while end < len(tokens) and in_same_block(tokens[end - 1], tokens[end]):
        end += 1
    return _normalize_whitespace(
        "".join(
            " " if token.name in _BREAK_TOKENS else token.text
            for token in tokens[start:end]
        )
    )


def _normalize_whitespace(text: str) -> str:
    return " ".join(text.split())
