"""Tokenizers that convert batches of text to token ids.

The model input is the single string ``discourse [SEP] essay``. No token spans the separator, so encoding the two
sides separately gives the same result. This lets an essay be encoded once and reused for all of its discourses.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from argumark.functions.arrow import sum_segments
from argumark.functions.words import split_tokens
from argumark.models.tokens import TokenBatch
from argumark.schemas import SEPARATOR

# Prefix for a subword that continues a word.
CONTINUATION = "##"


class SpecialTokens(NamedTuple):
    pad: str = "[PAD]"
    start: str = "[CLS]"
    separator: str = SEPARATOR
    unknown: str = "[UNK]"


class Tokenizer(ABC):
    """Base class for tokenizers. Subclasses must implement ``encode`` and be picklable."""

    def __init__(self, vocabulary: Mapping[str, int], special: SpecialTokens):
        if missing := [token for token in special if token not in vocabulary]:
            raise ValueError(
                f"The vocabulary lacks the special tokens {', '.join(missing)}."
            )
        self.vocabulary = dict(vocabulary)
        self.separator = special.separator
        self.pad_id, self.start_id, self.separator_id, self.unknown_id = (
            vocabulary[token] for token in special
        )
        self.dtype = _narrowest_dtype(
            min(vocabulary.values()), max(vocabulary.values())
        )

    @abstractmethod
    def encode(self, texts: pa.StringArray) -> TokenBatch:
        """Encode each text without truncating or adding special tokens. A separator in the text is a single token."""

    def encode_discourses(self, texts: pa.StringArray) -> TokenBatch:
        """Encode the discourse side of the model input, up to and including the separator."""
        return self.encode(pc.binary_join_element_wise(texts, self.separator, " "))

    def encode_essays(self, texts: pa.StringArray) -> TokenBatch:
        """Encode the essay side of the model input, after the separator."""
        batch = self.encode(pc.binary_join_element_wise(self.separator, texts, " "))
        return TokenBatch(np.delete(batch.ids, batch.offsets[:-1]), batch.lengths - 1)

    def frame(self, *parts: pa.BinaryArray, max_length: int) -> TokenBatch:
        """Build model inputs: concatenate and right-truncate the packed parts, then add start and separator tokens."""
        start, end = (
            np.array(token, self.dtype).tobytes()
            for token in (self.start_id, self.separator_id)
        )
        content = pc.binary_slice(
            pc.binary_join_element_wise(*parts, b""),
            0,
            (max_length - 2) * self.dtype.itemsize,
        )
        return TokenBatch.unpack(
            pc.binary_join_element_wise(start, content, end, b""), self.dtype
        )


class WordTokenizer(Tokenizer):
    """Maps each word or symbol to one id, using the unknown token for anything out of vocabulary."""

    def __init__(self, vocabulary: Mapping[str, int]):
        super().__init__(vocabulary, SpecialTokens())
        self._words = pa.array(list(vocabulary))
        self._ids = np.array([*vocabulary.values(), self.unknown_id], self.dtype)

    def encode(self, texts: pa.StringArray) -> TokenBatch:
        words = split_tokens(texts)
        indices = pc.index_in(words.values, self._words).fill_null(len(self._words))
        return TokenBatch(
            self._ids[indices.to_numpy()], words.value_lengths().to_numpy()
        )


class WordPieceTokenizer(WordTokenizer):
    """Splits each word into subwords by greedy, left-to-right longest match against the vocabulary."""

    def __init__(self, vocabulary: Mapping[str, int]):
        super().__init__(vocabulary)
        self._longest_piece = max(map(len, vocabulary))

    def encode(self, texts: pa.StringArray) -> TokenBatch:
        words = split_tokens(texts)
        encoded = words.values.dictionary_encode()
        splits = pa.array(
            map(self._pieces, encoded.dictionary.to_pylist()),
            pa.list_(pa.from_numpy_dtype(self.dtype)),
        )
        pieces = splits.take(encoded.indices)
        lengths = sum_segments(
            pieces.value_lengths().to_numpy(), words.offsets.to_numpy()
        )
        return TokenBatch(pieces.flatten().to_numpy(), lengths)

    def _pieces(self, word: str) -> list[int]:
        ids, start = [], 0
        while start < len(word):
            prefix = CONTINUATION if start else ""
            ends = range(min(len(word), start + self._longest_piece), start, -1)
            end = next(
                (end for end in ends if prefix + word[start:end] in self.vocabulary),
                None,
            )
            if end is None:
                return [self.unknown_id]
            ids.append(self.vocabulary[prefix + word[start:end]])
            start = end
        return ids


def _narrowest_dtype(min_id: int, max_id: int) -> np.dtype:
    limits = map(np.iinfo, ("<u2", "<i4", "<i8"))
    return next(
        limit.dtype for limit in limits if limit.min <= min_id and max_id <= limit.max
    )
