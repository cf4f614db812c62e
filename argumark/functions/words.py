"""Vectorized batch tokenization equivalent to ``functions.text.TOKEN_PATTERN``.

Uses array operations on the batch's UTF-8 bytes. A regular expression matches one token at a time, even in the
JVM, and is about ten times slower.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from argumark.functions.arrow import apply_arrow_udf, lengths_to_offsets
from argumark.schemas import SEPARATOR

_WHITESPACE = b" \t\r\n"

# Byte classes: whitespace, ASCII alphanumeric, UTF-8 continuation byte, and everything else.
_BLANK, _WORD, _TRAILING, _SYMBOL = range(4)
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASSES[list(_WHITESPACE)] = _BLANK
_BYTE_CLASSES[list((string.ascii_letters + string.digits).encode())] = _WORD
_BYTE_CLASSES[0x80:0xC0] = _TRAILING


def token_count(text: Column | str) -> Column:
    def count_tokens(texts: pa.StringArray) -> pa.Array:
        content, text_offsets = _get_bytes_and_offsets(texts)
        is_start, _ = _find_token_boundaries(content, text_offsets)
        return pa.array(
            np.diff(np.searchsorted(np.flatnonzero(is_start), text_offsets))
        )

    return apply_arrow_udf("token_count", count_tokens, "bigint", text)


def split_tokens(texts: pa.StringArray) -> pa.ListArray:
    """Split each text into a list of tokens. The batch must not contain nulls."""
    content, text_offsets = _get_bytes_and_offsets(texts)
    starts, ends = map(np.flatnonzero, _find_token_boundaries(content, text_offsets))
    offsets = pa.py_buffer(lengths_to_offsets(ends - starts + 1).astype(np.int32))
    tokens = pa.StringArray.from_buffers(
        len(starts), offsets, pa.py_buffer(content.translate(None, _WHITESPACE))
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, text_offsets), tokens)


def _get_bytes_and_offsets(texts: pa.StringArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        data_buffer[text_offsets[0] : text_offsets[-1]].to_pybytes(),
        text_offsets - text_offsets[0],
    )


def _find_token_boundaries(
    content: bytes, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks marking the first and last byte of each token."""
    byte_classes = np.frombuffer(content.translate(_BYTE_CLASSES), np.uint8)
    in_word = byte_classes == _WORD
    non_whitespace = byte_classes != _BLANK
    continues_token = np.zeros(len(content) + 1, bool)
    continues_token[1:-1] = (in_word[:-1] & in_word[1:]) | (
        byte_classes[1:] == _TRAILING
    )
    continues_token[text_offsets] = False
    continues_token[
        _find_separators(content, text_offsets)[:, None] + np.arange(1, len(SEPARATOR))
    ] = True
    return non_whitespace & ~continues_token[:-1], non_whitespace & ~continues_token[1:]


def _find_separators(content: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of each separator, excluding matches that cross a text boundary."""
    values = np.frombuffer(content, np.uint8)
    separator = np.frombuffer(SEPARATOR.encode(), np.uint8)
    candidates = np.flatnonzero(values == separator[0])
    candidates = candidates[
        candidates + len(separator)
        <= text_offsets[np.searchsorted(text_offsets, candidates, "right")]
    ]
    return candidates[
        (values[candidates[:, None] + np.arange(len(separator))] == separator).all(
            axis=1
        )
    ]
