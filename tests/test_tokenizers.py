import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from argumark.functions.text import TOKEN_PATTERN
from argumark.functions.words import split_tokens
from argumark.models.tokenizers import WordPieceTokenizer, WordTokenizer
from argumark.models.tokens import TokenBatch

PIECES = [
    "[PAD]",
    "[CLS]",
    "[SEP]",
    "[UNK]",
    "a",
    "ab",
    "abc",
    "##c",
    "##d",
    "##cde",
    "#",
    ".",
]
VOCABULARY = {piece: token_id for token_id, piece in enumerate(PIECES)}

fragments = st.sampled_from(
    [
        "[SEP]",
        "[SE",
        "P]",
        "[",
        "]",
        "SEP",
        "a",
        "ab",
        "7",
        " ",
        "\r\n",
        "\t",
        "\x0b",
        "\0",
    ]
)
texts = st.lists(fragments | st.text(max_size=3), max_size=8).map("".join)


def decode_pieces(batch: TokenBatch) -> list[list[str]]:
    return [
        [PIECES[token_id] for token_id in ids] for ids in batch.to_lists().to_pylist()
    ]


@given(st.lists(texts, max_size=6), st.integers(0, 2))
@settings(max_examples=500, deadline=None, database=None)
def test_split_tokens_matches_token_pattern(batch, offset):
    tokens = split_tokens(pa.array(batch, pa.string())[offset:])
    assert tokens.to_pylist() == [
        re.findall(TOKEN_PATTERN, text) for text in batch[offset:]
    ]


@pytest.mark.parametrize("kind", [WordTokenizer, WordPieceTokenizer])
@given(texts, texts, st.integers(3, 12))
@settings(deadline=None, database=None)
def test_encoding_segments_separately_matches_encoding_model_text(
    kind, discourse, essay, max_length
):
    tokenizer = kind(VOCABULARY)
    segments = tokenizer.encode_discourses(
        pa.array([discourse])
    ), tokenizer.encode_essays(pa.array([essay]))
    batch = tokenizer.frame(
        *(segment.pack(tokenizer.dtype) for segment in segments), max_length=max_length
    )
    (all_tokens,) = decode_pieces(
        tokenizer.encode(pa.array([f"{discourse} [SEP] {essay}"]))
    )
    assert decode_pieces(batch) == [["[CLS]", *all_tokens[: max_length - 2], "[SEP]"]]


def test_wordpiece_matches_greedily_without_backtracking():
    batch = WordPieceTokenizer(VOCABULARY).encode(
        pa.array(["abcd", "acde.", "abcde", "Ab ##c", ""])
    )
    assert decode_pieces(batch) == [
        ["abc", "##d"],
        ["a", "##cde", "."],
        ["[UNK]"],
        ["[UNK]", "#", "#", "[UNK]"],
        [],
    ]


def test_pads_on_the_right_and_masks_padding():
    ids, mask = TokenBatch.from_lists([[5, 6], [7]]).padded(pad_id=9, width=3)
    np.testing.assert_array_equal(ids, [[5, 6, 9], [7, 9, 9]])
    np.testing.assert_array_equal(mask, [[1, 1, 0], [1, 0, 0]])


def test_rejects_vocabulary_missing_special_tokens():
    with pytest.raises(ValueError, match=r"\[UNK\]"):
        WordTokenizer({"[PAD]": 0, "[CLS]": 1, "[SEP]": 2})
