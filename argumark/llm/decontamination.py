"""Benchmark contamination detection with an Aho-Corasick automaton, in a single scan with no shuffle.

Questions, answers and documents share the same normalization: A-Z are lowercased, and words are runs of ASCII
letters, digits and non-ASCII characters. The automaton stores space-padded phrases of benchmark words, so it only
matches whole words, regardless of the punctuation and whitespace between them in a document.

One pattern per window would store each word ``window`` times. Instead, phrases are half a window long and strided so
that every window fully contains one. Each match is then expanded to candidate windows, which are verified exactly.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    length,
    lit,
    pmod,
    xxhash64,
)

from argumark.llm.batches import get_arrow_type, map_slices, per_text
from argumark.llm.rows import with_struct_fields, pack, row_key, unpack, whole_text
from argumark.llm.spans import Span, merge_spans
from argumark.session import materialize_parquet

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_SPANS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("start", "end", "first_word", "end_word"), pa.int64()))
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    bytes_per_scan: int = 6 << 20,
) -> DataFrame:
    """Add columns describing each document's overlap with the items in ``benchmark``.

    An item has an ``item_id`` and texts in the ``fields`` columns, such as a question and its answer. Any ``window``
    consecutive words of a text count as a match. Shorter texts must match in full, and texts with no words are ignored.

    - ``n_words``, ``n_hit``: the document's word count, and the number of words covered by a match;
    - ``item_ids``: the sorted, distinct ids of matched items. Items with a null id still match but are not listed;
    - ``spans``: the runs of matched words, as code point offsets into the original text and as word indices, all
      zero-based and end-exclusive;
    - ``contaminated``: whether any word is matched.

    Null or empty text has no words, and an empty benchmark matches nothing. Each row is checked independently and
    without truncation. Every Python worker holds the automaton in memory, at about 60 bytes per benchmark byte, so a
    benchmark larger than ``bytes_per_scan`` is split into shards with one scan each. The result is the same.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts = benchmark.select(
        "item_id", explode(array(*map(whole_text, fields))).alias("text")
    )
    texts = (
        texts.filter(col("text") != "")
        .withColumn("text", col("text").cast("binary"))
        .distinct()
    )
    result_type = pa.struct(
        {
            "n_words": pa.int64(),
            "n_hit": pa.int64(),
            "item_ids": pa.list_(get_arrow_type(texts, "item_id")),
            "spans": _SPANS_TYPE,
            "contaminated": pa.bool_(),
        }
    )
    first_scan, *other_scans = (
        _scan_column(shard, window, result_type)
        for shard in _split_by_size(texts, bytes_per_scan)
    )
    return (
        _scan_sequentially(docs, first_scan, other_scans, result_type)
        if other_scans
        else with_struct_fields(docs, first_scan)
    )


def _scan_sequentially(
    docs: DataFrame,
    first_scan: Column,
    other_scans: Sequence[Column],
    result_type: pa.StructType,
) -> DataFrame:
    """Materialize all results of the first scan and only the matches of the others, then merge them per document."""

    def merge(scan_results: pa.ListArray) -> pa.Array:
        return pa.array(map(_merge_scan_results, scan_results.to_pylist()), result_type)

    key = row_key().alias("key")
    results = materialize_parquet(docs.select(key, first_scan.alias("found")), "scan")
    for scan in other_scans:
        results = results.union(
            materialize_parquet(
                docs.select(key, scan.alias("found")).filter("found.contaminated"),
                "hits",
            )
        )
    scans = results.groupBy("key").agg(collect_set("found").alias("scans"))
    merged = scans.select(
        "key",
        map_slices("merge_scans", merge, result_type, col("scans")).alias("found"),
    )
    joined = pack(docs, key=row_key()).join(merged, "key")
    return unpack(
        joined, **{field.name: col("found")[field.name] for field in result_type}
    )


def _split_by_size(texts: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition ``texts`` into shards of at most ``max_bytes``, not counting each shard's longest text."""
    size, n_shards = F.sum(length("text")) - F.max(length("text")), 1
    while True:
        shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
        if (
            texts.groupBy(shard_id)
            .agg(size.alias("size"))
            .filter(col("size") > max_bytes)
            .isEmpty()
        ):
            return [texts.filter(shard_id == i) for i in range(n_shards)]
        n_shards *= 2


def _scan_column(texts: DataFrame, window: int, result_type: pa.DataType) -> Column:
    items = texts.sparkSession.sparkContext.broadcast(
        [(row.item_id, bytes(row.text)) for row in texts.collect()]
    )
    return per_text(
        "find_contamination",
        lambda text: _scan_text(text, _get_matcher(items, window)),
        result_type,
        whole_text(),
    )


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_padded_words(words: Sequence[bytes]) -> str:
    """Join the words with spaces, pad both ends, and decode as one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


class _WindowMatcher:
    """Indexes the word windows of benchmark texts and finds them with an Aho-Corasick automaton."""

    def __init__(self, items: Sequence[tuple[object, bytes]], window: int):
        self._window = window
        self._phrase_words = (window + 1) // 2
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._item_ids: dict[str, list] = {}
        for item_id, text in items:
            if words := _words(text):
                self._add(item_id, words)
        self._automaton.make_automaton()

    def occurrences(self, words: list[bytes]) -> tuple[list[Span], set]:
        """Return the spans of ``words`` that match a benchmark window, and the ids of the matched items."""
        candidates = (
            (span, _join_padded_words(words[slice(*span)]))
            for span in set(self._around_phrases(words))
        )
        matches = {span: text for span, text in candidates if text in self._item_ids}
        return list(matches), {
            item_id
            for text in set(matches.values())
            for item_id in self._item_ids[text]
        } - {None}

    def _add(self, item_id: object, words: list[bytes]) -> None:
        for start in range(max(len(words) - self._window + 1, 1)):
            self._item_ids.setdefault(
                _join_padded_words(words[start : start + self._window]), []
            ).append(item_id)
        size = len(words) if len(words) < self._window else self._phrase_words
        for start in range(0, len(words) - size + 1, self._window - size + 1):
            self._automaton.add_word(
                _join_padded_words(words[start : start + size]), size
            )

    def _around_phrases(self, words: list[bytes]) -> Iterator[Span]:
        """Yield candidate spans: each phrase the automaton matches, and the windows that contain it."""
        matches = (
            list(self._automaton.iter(_join_padded_words(words)))
            if self._item_ids
            else []
        )
        # A match ends on the space after its last word.
        space_offsets = (
            list(accumulate(len(word) + 1 for word in words)) if matches else []
        )
        for end_offset, size in matches:
            end = bisect_right(space_offsets, end_offset)
            yield end - size, end
            if size == self._phrase_words:
                starts = range(
                    max(end - self._window, 0),
                    min(end - size, len(words) - self._window) + 1,
                )
                yield from ((start, start + self._window) for start in starts)


@lru_cache(maxsize=1)
def _get_matcher(items: Broadcast, window: int) -> _WindowMatcher:
    """Return the matcher for ``items``, built once per Python worker."""
    return _WindowMatcher(items.value, window)


def _scan_text(text: bytes, matcher: _WindowMatcher) -> tuple:
    words = _words(text)
    spans, item_ids = matcher.occurrences(words)
    if not spans:
        return len(words), 0, [], [], False
    merged_spans = merge_spans(spans)
    # Normalization preserves word count and order, so word indices also apply to the original text.
    word_offsets = [
        word.span() for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))
    ]
    return (
        len(words),
        sum(end - start for start, end in merged_spans),
        sorted(item_ids),
        [
            (word_offsets[start][0], word_offsets[end - 1][1], start, end)
            for start, end in merged_spans
        ],
        True,
    )


def _merge_scan_results(scans: list[dict]) -> tuple:
    """Merge several scans of the same text into the result that a single scan would produce."""
    spans = [span for scan in scans for span in scan["spans"]]
    starts = {span["first_word"]: span["start"] for span in spans}
    ends = {span["end_word"]: span["end"] for span in spans}
    merged_spans = merge_spans((span["first_word"], span["end_word"]) for span in spans)
    return (
        scans[0]["n_words"],
        sum(end - start for start, end in merged_spans),
        sorted({item_id for scan in scans for item_id in scan["item_ids"]}),
        [(starts[start], ends[end], start, end) for start, end in merged_spans],
        bool(merged_spans),
    )
