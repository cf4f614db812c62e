"""A model that predicts discourse boundaries in an essay.

The log-odds that a word starts a discourse are the sum of two weights: one for its *form* (its case and the preceding
punctuation and whitespace) and one for the word itself, since a word like "however" often opens a rebuttal.
"""

import re
import string
import zlib
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from argumark.functions.arrow import lengths_to_offsets

# Codes for the previous word's trailing punctuation. The empty string marks the start of an essay.
_ENDING_CODES = {".": 1, "!": 1, "?": 1, ",": 2, ";": 3, ":": 3, "": 4}
_OTHER_ENDING_CODE = 5
# Dimensions of the form feature: previous word's ending, whitespace type and letter case.
_FORM_SHAPE = (6, 4, 3)
N_FORMS = int(np.prod(_FORM_SHAPE))
WORD_BUCKETS = 1 << 15

_SPACE_AND_WORD = re.compile(r"([ \t\r\n]*+)([^ \t\r\n]+)")
# False negatives and false positives cost the same, and F1 peaks at a threshold of about half the best F1 score.
_MIN_START_PROBABILITY = 0.38
_FORM_DECAY, _WORD_DECAY = 0.01, 0.5
_FIT_ITERATIONS = 60


class WordFeatures(NamedTuple):
    """Each word's text, 1-based offset after collapsing whitespace, form and hash bucket."""

    texts: list[str]
    start_chars: np.ndarray
    forms: np.ndarray
    buckets: np.ndarray


@dataclass(frozen=True, eq=False)
class Segmenter:
    form_weights: np.ndarray
    word_weights: np.ndarray

    def cut(self, essay: str) -> list[tuple[int, str]]:
        """Split an essay into ``(start, text)`` passages. Joined by spaces, they give its whitespace-collapsed text."""
        words = extract_word_features(essay)
        is_start = (
            _sigmoid(self.form_weights[words.forms] + self.word_weights[words.buckets])
            >= _MIN_START_PROBABILITY
        )
        is_start[:1] = True
        bounds = pairwise([*np.flatnonzero(is_start), len(is_start)])
        return [
            (words.start_chars[start], " ".join(words.texts[start:end]))
            for start, end in bounds
        ]


def extract_word_features(essay: str) -> WordFeatures:
    pairs = _SPACE_AND_WORD.findall(essay.rstrip(" \t\r\n"))
    texts = [word for _, word in pairs]
    lengths, endings, cases, buckets = (
        np.array(list(map(_featurize_word, texts)), int).reshape(-1, 4).T
    )
    spaces = np.array(
        [
            min(1 + space.count("\n"), 3) if "\n" in space else space != " "
            for space, _ in pairs
        ],
        int,
    )
    forms = np.ravel_multi_index(
        (np.append(_ENDING_CODES[""], endings)[:-1], spaces, cases), _FORM_SHAPE
    )
    return WordFeatures(texts, lengths_to_offsets(lengths + 1)[:-1] + 1, forms, buckets)


def fit_segmenter(
    forms: np.ndarray, buckets: np.ndarray, n_words: np.ndarray, n_starts: np.ndarray
) -> Segmenter:
    """Fit a logistic regression on word counts and discourse start counts per form and bucket.

    Alternates Newton steps between form and word weights. With no training data, every line becomes a passage.
    """
    _, spaces, _ = np.unravel_index(np.arange(N_FORMS), _FORM_SHAPE)
    form_prior = np.where(spaces >= 2, 2.0, -4.0)
    model = Segmenter(form_prior.copy(), np.zeros(WORD_BUCKETS))
    param_groups = (model.form_weights, forms, form_prior, _FORM_DECAY), (
        model.word_weights,
        buckets,
        0,
        _WORD_DECAY,
    )
    for weights, indices, prior, decay in param_groups * _FIT_ITERATIONS:
        probs = _sigmoid(model.form_weights[forms] + model.word_weights[buckets])
        gradient = np.bincount(
            indices, n_words * probs - n_starts, len(weights)
        ) + decay * (weights - prior)
        hessian_diag = (
            np.bincount(indices, n_words * probs * (1 - probs), len(weights)) + decay
        )
        weights -= np.clip(gradient / hessian_diag, -1, 1)
    return model


@lru_cache(maxsize=1 << 16)
def _featurize_word(word: str) -> tuple[int, int, int, int]:
    """Return the word's length, ending, case and hash bucket. The ending ignores closing quotes and brackets."""
    last_char = (word.rstrip("\"')]’”") or word)[-1]
    stripped = word.strip(string.punctuation + "‘’“”﻿")
    ending = (
        0 if last_char.isalnum() else _ENDING_CODES.get(last_char, _OTHER_ENDING_CODE)
    )
    case = 0 if stripped[:1].islower() else 1 if stripped[:1].isupper() else 2
    return len(word), ending, case, zlib.crc32(stripped.lower().encode()) % WORD_BUCKETS


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
