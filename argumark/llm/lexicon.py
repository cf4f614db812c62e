"""Score a text's surprisal against a trusted corpus, using multinomial models over hashed character n-grams.

A text seen in training would look more likely than an equally good unseen one. To avoid this leakage, all texts are
hashed into two folds, models are fitted on each fold of the trusted corpus, and each text is scored out of fold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from argumark.llm.batches import fast_to_pylist
from argumark.llm.rows import whole_text
from argumark.training.solver import sum_batches

# N-gram lengths in bytes, sized to capture syllables and short words with their neighbours' first letters.
NGRAM_ORDERS = (3, 5)
_BUCKET_BITS = 17
_COUNTS_SHAPE = (2, len(NGRAM_ORDERS), 1 << _BUCKET_BITS)
_SMOOTHING = 0.1
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class Lexicon:
    """Hashed n-gram model. ``costs`` holds each bucket's negative log probability, by fold and n-gram order."""

    costs: np.ndarray

    def surprisals(self, text: bytes) -> list[float]:
        """Return the mean out-of-fold surprisal of the text's n-grams for each of ``NGRAM_ORDERS``."""
        costs_and_buckets = zip(
            self.costs[1 - assign_fold(text)], hash_ngrams(text), strict=True
        )
        return [
            float(costs.take(buckets).sum(dtype=float)) / len(buckets)
            for costs, buckets in costs_and_buckets
        ]


def fit_lexicon(trusted_docs: DataFrame) -> Lexicon:
    """Fit a lexicon on all texts in ``trusted_docs``. Only a fixed-size array of counts is collected."""

    def count_batch_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        return count_ngrams(fast_to_pylist(batch[0])).ravel()

    return build_lexicon(
        sum_batches(
            trusted_docs.select(whole_text().cast("binary")),
            count_batch_ngrams,
            int(np.prod(_COUNTS_SHAPE)),
        )
    )


def count_ngrams(texts: list[bytes]) -> np.ndarray:
    counts = np.zeros(_COUNTS_SHAPE)
    for text in texts:
        for bucket_counts, buckets in zip(
            counts[assign_fold(text)], hash_ngrams(text), strict=True
        ):
            np.add.at(bucket_counts, buckets, 1.0)
    return counts


def build_lexicon(counts: np.ndarray) -> Lexicon:
    smoothed = counts.reshape(_COUNTS_SHAPE) + _SMOOTHING
    return Lexicon(
        np.log(smoothed.sum(axis=-1, keepdims=True) / smoothed).astype(np.float32)
    )


def assign_fold(text: bytes) -> int:
    return xxh3_64_intdigest(text) & 1


def hash_ngrams(text: bytes) -> list[np.ndarray]:
    """Hash the lowercased words' n-grams into buckets for each of ``NGRAM_ORDERS``. Padding ensures at least one."""
    normalized = b" %b " % b" ".join(text.translate(_LETTER_BYTES).split())
    chars = np.frombuffer(normalized.ljust(max(NGRAM_ORDERS)), np.uint8).astype(
        np.uint32
    )
    hashes, buckets = chars * _HASH_MULTIPLIER, []
    for order in range(2, max(NGRAM_ORDERS) + 1):
        hashes = (hashes[:-1] ^ chars[order - 1 :]) * _HASH_MULTIPLIER
        if order in NGRAM_ORDERS:
            buckets.append(hashes >> np.uint32(32 - _BUCKET_BITS))
    return buckets
