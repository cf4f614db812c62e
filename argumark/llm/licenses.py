"""Detect licenses by the Dice coefficient of word bigrams, in one scan with built-in functions and no shuffle.

The coefficient of bigram sets A and B is ``2 |A & B| / (|A| + |B|)``. It can reach a threshold t only if the size of A
is between ``t / (2 - t)`` and ``(2 - t) / t`` times that of B, and their intersection also meets the lower bound.
These size bounds prune templates twice with no false negatives: first per document, then per passage.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    ceil,
    coalesce,
    concat,
    flatten,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    map_from_entries,
    map_keys,
    replace,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from argumark.llm.expressions import (
    nested_literal,
    hash_words,
    let,
    map_sliding_windows,
    split_words,
)
from argumark.llm.license_templates import TEMPLATES, Template
from argumark.llm.rows import with_struct_fields, whole_text

# Templates are embedded in the query plan as literals, so their total length is capped.
MAX_TEMPLATE_CHARS = 2_000_000
# Maximum number of consecutive non-template bigrams within a span, e.g. from a copyright holder's name.
MAX_GAP = 8
# Number of bigrams that must agree on an offset to align a template there. Short templates need a quarter of theirs.
MIN_ALIGNED_BIGRAMS = 4
_TEMPLATES_TYPE = (
    "array<struct<license string, terms string, text string, required array<string>>>"
)
_COMPILED_TEMPLATES_TYPE = (
    "array<struct<license string, terms string, wording array<bigint>, bigrams array<bigint>, required array<bigint>, "
    "rarest bigint, least int, most int>>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Add columns describing the licenses detected in each document.

    Matching ignores case, punctuation, line breaks and the "licence"/"license" spelling. A notice is usually a small
    part of its document, so each template is compared with candidate passages: spans of the template's bigrams, and
    template-length windows aligned on those bigrams, which separate consecutive licenses. A passage matches if it
    contains all of the template's required phrases and has a Dice coefficient of at least ``threshold``. When matches
    mostly overlap, the one with the highest count of shared minus unshared bigrams is kept.

    ``licenses`` is the sorted list of all licenses found. ``license``, ``terms`` and ``dice`` describe the match with
    the most shared bigrams; ties go to the higher coefficient, then to the identifier that sorts last. If nothing
    matches, as with null or empty text, these three are null and the list is empty. Each row is processed
    independently, regardless of its length.
    """
    compiled_templates = _compile_templates(docs.sparkSession, templates, threshold)
    matches = let(
        _hash_bigrams(whole_text()),
        lambda bigrams: _resolve_overlaps(
            _find_matches(bigrams, compiled_templates, threshold)
        ),
    )
    return with_struct_fields(docs, let(matches, _summarize_matches))


def _summarize_matches(matches: Column) -> Column:
    sort_fields = "shared", "dice", "license", "terms"
    best_match = array_max(
        transform(
            matches,
            lambda match: struct(*(match[name].alias(name) for name in sort_fields)),
        )
    )
    licenses = sort_array(array_distinct(matches["license"]))
    return struct(
        *(best_match[name].alias(name) for name in ("license", "terms", "dice")),
        licenses.alias("licenses"),
    )


def _hash_bigrams(text: Column) -> Column:
    """Normalize the text and hash its word bigrams, preserving their order."""
    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    return let(
        hash_words(split_words(normalized, r"[^\p{L}\p{N}]+")),
        lambda words: map_sliding_windows(words, 2, xxhash64),
    )


def _compile_templates(
    spark: SparkSession, templates: Sequence[Template], threshold: float
) -> list[dict]:
    """Hash each template's bigrams with the same expression used for documents, and compute its match size bounds."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    if sum(len(template.text or "") for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates have more than {MAX_TEMPLATE_CHARS:,} characters."
        )
    rows = (
        spark.range(1, numPartitions=1)
        .select(
            inline(
                nested_literal(
                    [template._asdict() for template in templates], _TEMPLATES_TYPE
                )
            )
        )
        .withColumns(
            {
                "wording": _hash_bigrams(whole_text()),
                "required": flatten(transform("required", _hash_bigrams)),
            }
        )
        .select(
            "license",
            "terms",
            "wording",
            array_distinct("wording").alias("bigrams"),
            "required",
        )
        .collect()
    )
    min_size_ratio = Fraction(str(threshold)) / (2 - Fraction(str(threshold)))
    templates_per_bigram = Counter(bigram for row in rows for bigram in row.bigrams)
    return [
        {
            **row.asDict(),
            "rarest": min(
                row.required, key=templates_per_bigram.__getitem__, default=None
            ),
            "least": math.ceil(len(row.bigrams) * min_size_ratio),
            "most": math.floor(len(row.bigrams) / min_size_ratio),
        }
        for row in rows
        if row.bigrams
    ]


def _find_matches(
    bigrams: Column, compiled_templates: list[dict], threshold: float
) -> Column:
    """Find all template matches, skipping templates that share too few bigrams with the document to match a passage.

    A template with required phrases is indexed by its rarest required bigram (its anchor), so most documents skip it.
    """
    vocabulary = sorted(
        {bigram for compiled in compiled_templates for bigram in compiled["bigrams"]}
    )
    templates_by_anchor = defaultdict(list)
    for compiled in compiled_templates:
        templates_by_anchor[compiled["rarest"]].append(compiled)
    unanchored_templates = nested_literal(
        templates_by_anchor.pop(None, []), _COMPILED_TEMPLATES_TYPE
    )
    anchored_templates = nested_literal(
        templates_by_anchor, f"map<string, {_COMPILED_TEMPLATES_TYPE}>"
    )

    def select_candidate_templates(doc_bigrams: Column, anchor_index: Column) -> Column:
        return F.filter(
            concat(
                unanchored_templates,
                flatten(
                    transform(
                        map_keys(anchor_index),
                        lambda bigram: anchored_templates[bigram.cast("string")],
                    )
                ),
            ),
            lambda template: (size(doc_bigrams) >= template["least"])
            & _has_required_bigrams(doc_bigrams, template)
            & (
                size(array_intersect(template["bigrams"], doc_bigrams))
                >= template["least"]
            ),
        )

    def match_vocab_positions(places: Column, vocab_positions: Column) -> Column:
        def match_template(anchor_index: Column, template: Column) -> Column:
            passages = _find_candidate_passages(
                bigrams,
                _filter_near_required(places, vocab_positions, anchor_index, template),
                template,
            )
            scored_passages = transform(
                passages, lambda passage: _score_passage(bigrams, passage, template)
            )
            return F.filter(scored_passages, lambda match: match["dice"] >= threshold)

        def match_candidate_templates(anchor_index: Column) -> Column:
            distinct_bigrams = array_distinct(
                transform(vocab_positions, lambda pos: bigrams[pos])
            )
            candidates = let(
                distinct_bigrams,
                lambda doc_bigrams: select_candidate_templates(
                    doc_bigrams, anchor_index
                ),
            )
            return flatten(
                transform(
                    candidates, lambda template: match_template(anchor_index, template)
                )
            )

        return let(
            _index_rare_bigrams(bigrams, vocab_positions, sorted(templates_by_anchor)),
            match_candidate_templates,
        )

    def match_document(places: Column) -> Column:
        return let(
            F.filter(places, lambda pos: pos.isNotNull()),
            lambda vocab_positions: match_vocab_positions(places, vocab_positions),
        )

    return let(
        transform(bigrams, lambda bigram, pos: when(bigram.isin(vocabulary), pos)),
        match_document,
    )


def _index_rare_bigrams(
    bigrams: Column, vocab_positions: Column, anchors: list[int]
) -> Column:
    """Map each of the ``anchors`` found in the text to its positions. Many templates share the same anchor."""

    def group_by_bigram(anchor_positions: Column) -> Column:
        def build_entry(bigram: Column) -> Column:
            return struct(
                bigram, F.filter(anchor_positions, lambda pos: bigrams[pos] == bigram)
            )

        found_anchors = array_distinct(
            transform(anchor_positions, lambda pos: bigrams[pos])
        )
        return map_from_entries(transform(found_anchors, build_entry))

    return let(
        F.filter(vocab_positions, lambda pos: bigrams[pos].isin(anchors)),
        group_by_bigram,
    )


def _filter_near_required(
    places: Column, vocab_positions: Column, anchor_index: Column, template: Column
) -> Column:
    """Keep the ``vocab_positions`` that can affect a passage containing the template's anchor, or all if it has none.

    ``places[i]`` is ``i`` if bigram ``i`` is in the template vocabulary, and null otherwise.
    """
    radius = 2 * size(template["wording"]) + MAX_GAP + 1

    def get_nearby_positions(anchor_positions: Column) -> Column:
        def slice_without_overlap(anchor_pos: Column, i: Column) -> Column:
            start = greatest(
                anchor_pos - radius, get(anchor_positions, i - 1) + radius + 1, lit(0)
            )
            return F.slice(places, start + 1, anchor_pos + radius + 1 - start)

        return F.filter(
            flatten(transform(anchor_positions, slice_without_overlap)),
            lambda pos: pos.isNotNull(),
        )

    return when(template["rarest"].isNull(), vocab_positions).otherwise(
        let(anchor_index[template["rarest"]], get_nearby_positions)
    )


def _has_required_bigrams(bigrams: Column, template: Column) -> Column:
    return forall(template["required"], lambda bigram: array_contains(bigrams, bigram))


def _find_candidate_passages(
    bigrams: Column, positions: Column, template: Column
) -> Column:
    """Return the ``first`` and ``last`` position of each candidate passage. Both fall on a bigram of ``template``.

    ``positions`` lists the positions to check, in order. A bigram's alignment offset is its position in the document
    minus its first position in the template.
    """
    template_length = size(template["wording"])

    def align_bigram(pos: Column) -> Column:
        template_pos = array_position(template["wording"], bigrams[pos]).cast("int") - 1
        return struct(pos.alias("place"), (pos - template_pos).alias("offset"))

    def build_passages(hits: Column) -> Column:
        spans = F.filter(
            let(hits["place"], _positions_to_spans),
            lambda span: span["last"] - span["first"] < 2 * template_length,
        )
        offsets = let(
            sort_array(hits["offset"]),
            lambda sorted_offsets: _filter_supported_offsets(
                sorted_offsets, template_length
            ),
        )
        return array_distinct(
            concat(
                spans,
                transform(offsets, lambda offset: _window(bigrams, offset, template)),
            )
        )

    return let(
        F.filter(
            transform(positions, align_bigram),
            lambda hit: hit["offset"] <= hit["place"],
        ),
        build_passages,
    )


def _positions_to_spans(places: Column) -> Column:
    starts = F.filter(
        places,
        lambda pos, i: coalesce(pos - get(places, i - 1) > MAX_GAP + 1, lit(True)),
    )
    ends = F.filter(
        places,
        lambda pos, i: coalesce(get(places, i + 1) - pos > MAX_GAP + 1, lit(True)),
    )
    return zip_with(starts, ends, _make_passage)


def _filter_supported_offsets(offsets: Column, template_length: Column) -> Column:
    """Return the distinct offsets that enough bigrams agree on. ``offsets`` must be sorted."""
    min_support = least(ceil(template_length / 4).cast("int"), lit(MIN_ALIGNED_BIGRAMS))
    return array_distinct(
        F.filter(offsets, lambda offset, i: get(offsets, i + min_support - 1) == offset)
    )


def _window(bigrams: Column, offset: Column, template: Column) -> Column:
    """Return the template-length passage at ``offset``, with non-template bigrams trimmed from both ends."""
    start = greatest(offset, lit(0))

    def trim_window(window: Column) -> Column:
        def count_leading_unmatched(window_bigrams: Column) -> Column:
            return (
                array_position(
                    window_bigrams,
                    array_intersect(window_bigrams, template["bigrams"])[0],
                ).cast("int")
                - 1
            )

        return _make_passage(
            start + count_leading_unmatched(window),
            start + size(window) - 1 - let(reverse(window), count_leading_unmatched),
        )

    return let(
        F.slice(bigrams, start + 1, offset + size(template["wording"]) - start),
        trim_window,
    )


def _make_passage(first: Column, last: Column) -> Column:
    return struct(first.alias("first"), last.alias("last"))


def _score_passage(bigrams: Column, passage: Column, template: Column) -> Column:
    """Score a passage against a template, returning a match struct that sorts best first in descending order.

    Returns null if the passage is outside the size bounds or lacks a required bigram.
    """
    length = passage["last"] - passage["first"] + 1

    def score_bigrams(passage_bigrams: Column) -> Column:
        total_size = size(passage_bigrams) + size(template["bigrams"])
        match = let(
            size(array_intersect(passage_bigrams, template["bigrams"])),
            lambda n_shared: struct(
                (3 * n_shared - total_size).alias("margin"),
                n_shared.alias("shared"),
                (2 * n_shared / total_size).alias("dice"),
                template["license"].alias("license"),
                template["terms"].alias("terms"),
                passage.alias("passage"),
            ),
        )
        return when(
            size(passage_bigrams).between(template["least"], template["most"])
            & _has_required_bigrams(passage_bigrams, template),
            match,
        )

    distinct_bigrams = array_distinct(F.slice(bigrams, passage["first"] + 1, length))
    return when(length >= template["least"], let(distinct_bigrams, score_bigrams))


def _resolve_overlaps(matches: Column) -> Column:
    """Deduplicate overlapping matches. Clusters are resolved separately, so a long notice list takes linear time."""
    sorted_passages = sort_array(
        transform(matches, lambda match: match["passage"].withField("match", match))
    )
    return flatten(
        transform(
            let(sorted_passages, _cluster_overlapping_passages),
            lambda cluster: _suppress_non_maximal(cluster["match"]),
        )
    )


def _cluster_overlapping_passages(passages: Column) -> Column:
    """Split the sorted ``passages`` into clusters wherever a passage starts after all previous ones have ended."""

    def find_cluster_ends(passage_ends: Column) -> Column:
        def get_boundary_after(last: Column, i: Column) -> Column:
            return when(
                coalesce(get(passages, i + 1)["first"] > last, lit(True)), i + 1
            )

        return F.filter(
            transform(passage_ends, get_boundary_after), lambda end: end.isNotNull()
        )

    def split_into_clusters(cluster_ends: Column) -> Column:
        cluster_starts = F.slice(
            concat(array(lit(0)), cluster_ends), 1, size(cluster_ends)
        )
        return zip_with(
            cluster_starts,
            cluster_ends,
            lambda start, end: F.slice(passages, start + 1, end - start),
        )

    return let(
        let(sort_array(passages["last"]), find_cluster_ends), split_into_clusters
    )


def _suppress_non_maximal(matches: Column) -> Column:
    """Greedily select matches from best to worst, dropping any that are at least half covered by those selected."""

    def append_if_uncovered(selected: Column, match: Column) -> Column:
        first = match["passage"]["first"]
        last = match["passage"]["last"]

        def add_overlap(total: Column, other: Column) -> Column:
            overlap = (
                least(last, other["passage"]["last"])
                - greatest(first, other["passage"]["first"])
                + 1
            )
            return total + greatest(overlap, lit(0))

        is_mostly_uncovered = (
            2 * aggregate(selected, lit(0), add_overlap) <= last - first
        )
        return when(is_mostly_uncovered, concat(selected, array(match))).otherwise(
            selected
        )

    return let(
        sort_array(matches, asc=False),
        lambda ranked: aggregate(ranked, F.slice(ranked, 1, 0), append_if_uncovered),
    )
