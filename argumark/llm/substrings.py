"""Exact substring deduplication using sharded Aho-Corasick automata.

The set of repeated passages grows with the corpus, so it cannot fit in one task, and scanning every document against
every shard would take quadratic time. Instead, windows are partitioned by their *anchor*: a content hash that is
always the same for identical windows and usually the same for adjacent ones (see ``anchors``).

1. Scan all documents for their anchors. A window whose anchor occurs only once in the corpus cannot be a duplicate.
2. Split documents into *pieces* (runs of windows sharing a repeated anchor) and route each to its anchor's shard.
3. Within each shard, count exact window matches. This identifies the repeated passages, but not their locations.
4. Compile the passages into an automaton and scan the shard's pieces to locate every occurrence.
5. Join the occurrences back to their documents and remove the matched words.

Hashes are used only for partitioning, so a collision never causes a word to be removed.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, count, groupby, pairwise
from operator import itemgetter

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    inline,
    when,
)
from xxhash import xxh3_64_intdigest

from argumark.llm.anchors import iter_anchor_runs, count_anchors, iter_blocks
from argumark.llm.batches import (
    Batches,
    get_arrow_type,
    map_batches,
    rows_of,
    to_batches,
)
from argumark.llm.rows import row_key, whole_text
from argumark.llm.spans import Span, merge_spans
from argumark.session import materialize_parquet, tasks_for

# Flush a shard at the next routing key after this many pieces. Small automata fit in the CPU cache.
_SHARD_PIECES = 32
_PIECE_WINDOWS = 64
# Approximate per-task memory limit for the map-side combine of duplicate pieces.
_MAX_COMBINE_BYTES = 32 << 20
_BYTES_PER_PIECE, _BYTES_PER_PLACE = 250, 100

# Document key and word offset within that document.
Location = tuple[bytes, int]
# Routing key (None if the anchor is a hot key), text, and start locations.
Piece = tuple[int | None, bytes, list[Location]]

_ANCHORS_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "anchors": pa.list_(pa.int64()),
        "counts": pa.list_(pa.int64()),
    }
)
_PIECES_SCHEMA = pa.schema(
    {
        "route": pa.int64(),
        "piece": pa.binary(),
        "keys": pa.list_(pa.binary()),
        "starts": pa.list_(pa.int32()),
    }
)
_OCCURRENCES_SCHEMA = pa.schema({"key": pa.binary(), "span": pa.list_(pa.int32())})
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_FIELDS = {
    "text": pa.binary(),
    "n_words": pa.int64(),
    "n_removed": pa.int64(),
    "removed": _SPANS_TYPE,
}


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, crowded_above: int = 256
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the original input, and all
    occurrences are removed, including the first. Returns one row per input row with ``doc_id``, ``text`` (the remaining
    words joined by single spaces), ``n_words``, ``n_removed`` and ``removed`` (zero-based, end-exclusive word spans).
    Other columns are dropped. Null text is treated as empty, texts shorter than a window are kept, and duplicate rows
    count as repeats. Ids may be null or non-unique. Very long texts are searched in full, split across shards.

    To limit skew, windows whose anchor occurs more than ``crowded_above`` times are partitioned individually by their
    full text. This bounds the shard size without affecting the result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    # Both joins below read exactly these columns, so they reuse a single shuffle of the texts.
    texts = docs.select(
        row_key().alias("key"), "doc_id", whole_text().cast("binary").alias("text")
    )
    doc_anchors = materialize_parquet(
        map_batches(
            texts.drop("doc_id"), partial(_list_anchors, window), _ANCHORS_SCHEMA
        ),
        "anchors",
    )
    anchors = doc_anchors.select(
        "key", inline(arrays_zip("anchors", "counts")).alias("anchor", "count")
    )
    repeated_anchors = (
        anchors.groupBy("anchor")
        .agg(F.sum("count").alias("total"))
        .filter(col("total") > 1)
    )
    candidates = (
        anchors.join(
            materialize_parquet(repeated_anchors, "recurring-anchors"), "anchor"
        )
        .groupBy("key")
        .agg(
            collect_set("anchor").alias("recurring"),
            collect_set(when(col("total") > crowded_above, col("anchor"))).alias(
                "crowded"
            ),
        )
    )
    # Sort by key so that pieces are combined and routed deterministically across task retries.
    candidate_texts = texts.join(candidates.hint("merge"), "key").sortWithinPartitions(
        "key"
    )
    pieces = map_batches(
        candidate_texts, partial(_route_pieces, window), _PIECES_SCHEMA
    )
    shards = pieces.repartition(tasks_for(docs), "route").sortWithinPartitions("route")
    occurrences = map_batches(
        shards, partial(_find_occurrences, window), _OCCURRENCES_SCHEMA
    )
    doc_spans = occurrences.groupBy("key").agg(collect_set("span").alias("spans"))
    output_schema = pa.schema(
        {"doc_id": get_arrow_type(texts, "doc_id"), **_RESULT_FIELDS}
    )
    texts_with_spans = texts.join(doc_spans.hint("merge"), "key", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    cleaned = map_batches(
        texts_with_spans, partial(_remove_spans, output_schema), output_schema
    )
    return cleaned.withColumn("text", col("text").cast("string"))


def find_repeated_passages(texts: Sequence[str], window: int) -> Iterator[str]:
    """Merge the repeated ``window``-character n-grams in ``texts`` into passages, using each n-gram exactly once.

    Only counts are needed. Two n-grams are merged if they always occur next to each other, so the full passage
    occurs wherever any of its n-grams does, and the automaton needs only one pattern per passage.
    """
    ngram_counts, edge_counts = (
        Counter(
            [text[i : i + size] for text in texts for i in range(len(text) - size + 1)]
        )
        for size in (window, window + 1)
    )
    successors = {
        edge[:-1]: edge[1:]
        for edge, n in edge_counts.items()
        if 1 < n == ngram_counts[edge[:-1]] == ngram_counts[edge[1:]]
    }
    for ngram in {ngram for ngram, n in ngram_counts.items() if n > 1}.difference(
        successors.values()
    ):
        passage = ngram
        while ngram := successors.get(ngram):
            passage += ngram[-1]
        yield passage


def _list_anchors(window: int, batches: Batches) -> Batches:
    """Yield each document's anchors and their occurrence counts."""
    for texts, keys in iter_blocks(rows_of(batches, "text", "key"), window):
        anchors, counts, offsets = count_anchors(texts, window)
        list_arrays = (
            pa.ListArray.from_arrays(offsets, values) for values in (anchors, counts)
        )
        yield pa.record_batch([list(keys), *list_arrays], schema=_ANCHORS_SCHEMA)


def _route_pieces(window: int, batches: Batches) -> Batches:
    pieces = _combine_duplicate_pieces(
        _split_unrouted_pieces(
            _combine_duplicate_pieces(_split_into_pieces(window, batches)), window
        )
    )
    rows = (
        (route, text, [key for key, _ in locations], [start for _, start in locations])
        for route, text, locations in pieces
    )
    return to_batches(rows, _PIECES_SCHEMA)


def _split_into_pieces(window: int, batches: Batches) -> Iterator[Piece]:
    """Split documents into pieces, keeping only those with a repeated anchor."""
    for texts, *other_columns in iter_blocks(
        rows_of(batches, "text", "key", "recurring", "crowded"), window
    ):
        for words, runs, key, repeated_anchors, hot_anchors in zip(
            texts, iter_anchor_runs(texts, window), *other_columns, strict=True
        ):
            routes = {anchor: anchor for anchor in repeated_anchors} | dict.fromkeys(
                hot_anchors
            )
            for anchor, run_start, run_end in runs:
                if anchor not in routes:
                    continue
                for start in range(run_start, run_end, _PIECE_WINDOWS):
                    piece = b" ".join(
                        words[start : min(start + _PIECE_WINDOWS, run_end) + window - 1]
                    )
                    yield routes[anchor], piece, [(key, start)]


def _combine_duplicate_pieces(pieces: Iterator[Piece]) -> Iterator[Piece]:
    """Combine duplicate pieces map-side, flushing whenever the buffer exceeds the memory limit.

    A piece with multiple locations is already known to repeat, so it is routed by a hash of its first location, and
    only the text is sent to its original shard. This keeps all copies of a frequent passage from landing in one task.
    """
    while True:
        buffer, buffer_bytes = defaultdict(list), 0
        for route, text, locations in pieces:
            # A piece without locations marks duplicates elsewhere. Merging it with a single location would lose that.
            buffer_key = route, text, bool(locations)
            buffer_bytes += _BYTES_PER_PLACE * len(locations) + (
                0 if buffer_key in buffer else _BYTES_PER_PIECE + len(text)
            )
            buffer[buffer_key] += locations
            if buffer_bytes > _MAX_COMBINE_BYTES:
                break
        if not buffer:
            return
        for (route, text, _), locations in buffer.items():
            if (
                len(locations) > 1
                and (location_route := xxh3_64_intdigest(*locations[0]) >> 1) != route
            ):
                yield location_route, text, locations
                yield route, text, []
            else:
                yield route, text, locations


def _split_unrouted_pieces(pieces: Iterator[Piece], window: int) -> Iterator[Piece]:
    """Split pieces without a routing key into individual windows, each routed by a hash of its full text."""
    for route, text, locations in pieces:
        if route is not None:
            yield route, text, locations
            continue
        words = text.split()
        for offset in range(len(words) - window + 1):
            window_text = b" ".join(words[offset : offset + window])
            yield xxh3_64_intdigest(window_text) >> 1, window_text, [
                (key, start + offset) for key, start in locations
            ]


def _find_occurrences(window: int, batches: Batches) -> Batches:
    """Group pieces into shards without splitting a routing key, and search each. Input must be sorted by ``route``."""

    def iter_occurrences() -> Iterator[tuple]:
        piece_counts = Counter()
        piece_locations = defaultdict(list)
        for _, rows in groupby(rows_of(batches, *_PIECES_SCHEMA.names), itemgetter(0)):
            for _, piece, keys, starts in rows:
                piece_counts[piece] += max(len(keys), 1)
                piece_locations[piece].extend(zip(keys, starts, strict=True))
            if len(piece_counts) >= _SHARD_PIECES:
                yield from _search_shard(piece_counts, piece_locations, window)
                piece_counts = Counter()
                piece_locations = defaultdict(list)
        yield from _search_shard(piece_counts, piece_locations, window)

    return to_batches(iter_occurrences(), _OCCURRENCES_SCHEMA)


def _search_shard(
    piece_counts: Counter, piece_locations: dict[bytes, list[Location]], window: int
) -> Iterator[tuple[bytes, Span]]:
    """Yield every occurrence of the shard's repeated passages. Each distinct word is encoded as one character."""
    word_to_char = defaultdict(map(chr, count(1)).__next__)
    encoded = {
        piece: "".join(map(word_to_char.__getitem__, piece.split()))
        for piece in piece_counts
    }
    duplicates = (
        encoded[piece] for piece, n_copies in piece_counts.items() if n_copies > 1
    )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for passage in find_repeated_passages([*encoded.values(), *duplicates], window):
        automaton.add_word(passage)
    if not len(automaton):
        return
    automaton.make_automaton()
    for piece, locations in piece_locations.items():
        for start, end in merge_spans(
            (last + 1 - length, last + 1)
            for last, length in automaton.iter(encoded[piece])
        ):
            yield from (
                (key, (offset + start, offset + end)) for key, offset in locations
            )


def _remove_spans(results: pa.Schema, batches: Batches) -> Batches:
    def clean_document(doc_id: object, text: bytes, spans: list[list[int]]) -> tuple:
        words = text.split()
        if not spans:
            return doc_id, b" ".join(words), len(words), 0, []
        removed_spans = merge_spans(spans)
        gaps = pairwise([(0, 0), *removed_spans, (len(words), len(words))])
        remaining_words = list(
            chain.from_iterable(words[start:end] for (_, start), (end, _) in gaps)
        )
        return (
            doc_id,
            b" ".join(remaining_words),
            len(words),
            len(words) - len(remaining_words),
            removed_spans,
        )

    return to_batches(
        (clean_document(*row) for row in rows_of(batches, "doc_id", "text", "spans")),
        results,
    )
