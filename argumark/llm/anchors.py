"""Anchor fingerprints for sliding word windows (Schleimer et al., 2003, "Winnowing").

A window's *anchor* is the minimum hash of its short word n-grams, so identical windows have the same anchor and
adjacent windows usually share one. Texts are concatenated and hashed together because most are too short to amortize
the overhead of separate array operations. Windows never cross text boundaries.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import chain, pairwise, repeat

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

# Sized so that a block's arrays fit in the CPU cache.
_WORDS_PER_BLOCK = 1 << 14
_NO_WINDOW = -1

Words = list[bytes]


def iter_blocks(rows: Iterable[tuple], window: int) -> Iterator[tuple[tuple, ...]]:
    """Yield ``rows`` as columnar blocks, with the first column split into words.

    Rows with fewer than ``window`` words are skipped.
    """
    block, n_words = [], 0
    for text, *other_fields in rows:
        if len(words := text.split()) >= window:
            block.append((words, *other_fields))
            n_words += len(words)
        if n_words >= _WORDS_PER_BLOCK:
            yield tuple(zip(*block, strict=True))
            block, n_words = [], 0
    if block:
        yield tuple(zip(*block, strict=True))


def count_anchors(
    texts: Sequence[Words], window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run-length encode a block's anchors, returning the anchors in order, their counts and per-text offsets.

    Every n-gram tied for a window's minimum hash is counted, so a repeated window's anchor occurs at least twice.
    """
    offsets, ngram_hashes, anchors = _compute_hashes_and_anchors(texts, window)
    padding = window - len(_hash_multipliers(window))
    # An anchor never exceeds any n-gram hash in its window, so an n-gram is an anchor
    # if its hash equals the maximum anchor of the windows that contain it.
    max_anchors = sliding_window_view(
        np.pad(anchors, (padding, 0), constant_values=_NO_WINDOW), len(anchors)
    ).max(axis=0)
    positions = np.flatnonzero(ngram_hashes == max_anchors)
    starts = np.union1d(
        _find_change_indices(ngram_hashes[positions]),
        positions.searchsorted(offsets[:-1]),
    )
    return (
        ngram_hashes[positions[starts]],
        np.diff(starts, append=len(positions)),
        positions[starts].searchsorted(offsets),
    )


def iter_anchor_runs(
    texts: Sequence[Words], window: int
) -> Iterator[list[tuple[int, int, int]]]:
    """Yield each text's runs of windows sharing an anchor as ``(anchor, start, end)``, with ``end`` exclusive."""
    offsets, _, anchors = _compute_hashes_and_anchors(texts, window)
    boundaries = np.union1d(_find_change_indices(anchors), offsets)
    has_windows = anchors[boundaries[:-1]] != _NO_WINDOW
    starts = boundaries[:-1][has_windows]
    ends = boundaries[1:][has_windows]
    text_starts = offsets[offsets.searchsorted(starts, "right") - 1]
    runs = list(
        zip(
            anchors[starts].tolist(),
            (starts - text_starts).tolist(),
            (ends - text_starts).tolist(),
            strict=True,
        )
    )
    return (
        runs[start:end]
        for start, end in pairwise(starts.searchsorted(offsets).tolist())
    )


def _compute_hashes_and_anchors(
    texts: Sequence[Words], window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text offsets, plus the hash of the n-gram and the anchor of the window starting at each word."""
    offsets = np.cumsum([0, *map(len, texts)])
    n_words = offsets[-1]
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, chain(*texts, repeat(b""))),
        np.uint64,
        n_words + window - 1,
    )
    ngram_hashes = (
        np.convolve(word_hashes, _hash_multipliers(window), "valid") >> np.uint64(1)
    ).view(np.int64)
    anchors = sliding_window_view(ngram_hashes, n_words).min(axis=0)
    anchors[np.arange(n_words) + window > np.repeat(offsets[1:], np.diff(offsets))] = (
        _NO_WINDOW
    )
    return offsets, ngram_hashes[:n_words], anchors


@cache
def _hash_multipliers(window: int) -> np.ndarray:
    """Return odd multipliers that combine word hashes into an n-gram hash, where n is about a third of ``window``."""
    return np.array(
        [xxh3_64_intdigest(str(i).encode()) | 1 for i in range(max(window // 3, 1))],
        np.uint64,
    )


def _find_change_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices where a value differs from the previous one."""
    return np.flatnonzero(values[1:] != values[:-1]) + 1
