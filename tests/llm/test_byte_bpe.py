import base64
import os
import random
from itertools import accumulate
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import col, lit, make_valid_utf8, repeat, when

from argumark.llm.byte_bpe import BYTE_TO_CHAR, decode_tokens, encode_texts, load_ranks
from argumark.llm.inputs import VOCABULARY_FILE, load_default_vocabulary
from tests.llm.corpus import (
    ODD_ROWS,
    assert_passed_through,
    frame,
    records,
    with_clashing_columns,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKEN_IDS_SCHEMA = "doc_id bigint, token_ids array<int>"


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def ranked(vocabulary) -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranked", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_byte_to_char_mapping_is_one_to_one():
    assert len(set(BYTE_TO_CHAR.values())) == 256
    assert (
        BYTE_TO_CHAR[ord("a")],
        BYTE_TO_CHAR[ord(" ")],
        BYTE_TO_CHAR[ord("\n")],
    ) == ("a", "Ġ", "Ċ")


def test_token_ids_offsets_and_round_trip_including_edge_cases(
    spark, vocabulary, ranked
):
    rng = random.Random(1)
    parts = [
        *" " * 6,
        *"\n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u200b\u0301",
        *"«’あ😀中éa1!'",
    ]
    parts += ["the", "'ll", "'S", "aaa", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(1_500)]
    texts += [
        " ".join(f"a{chr(code)}1" for code in range(start, start + 256))
        for start in range(0, 0x3100, 256)
    ]
    rows = [*enumerate(texts), *ODD_ROWS]
    encoded = encode_texts(with_clashing_columns(frame(spark, rows)), vocabulary)
    results = records(decode_tokens(encoded, vocabulary))
    assert_passed_through(results, rows, replaced=[])
    for row in results:
        text = row["text"] or ""
        ids = ranked.encode_ordinary(text)
        assert (row["token_ids"], row["n_tokens"]) == (ids, len(ids))
        assert (row["decoded_text"], row["decoded_bytes"]) == (text, text.encode())
        char_index_by_byte = [
            index for index, char in enumerate(text) for _ in char.encode()
        ]
        byte_offsets = list(
            accumulate(map(len, ranked.decode_tokens_bytes(ids)), initial=0)
        )
        assert row["token_starts"] == [
            char_index_by_byte[start] for start in byte_offsets[:-1]
        ]
        assert row["token_ends"] == [
            char_index_by_byte[end - 1] + 1 for end in byte_offsets[1:]
        ]


def test_round_trip_with_texts_exceeding_slice_size_and_invalid_utf8(spark, vocabulary):
    text = when(col("id") < 3, repeat(lit("großes wort "), 200_000)).otherwise(
        lit(b"a\xffb").cast("string")
    )
    docs = spark.range(4, numPartitions=1).withColumn("text", text)
    decoded = decode_tokens(encode_texts(docs, vocabulary), vocabulary)
    assert decoded.filter(col("decoded_text") == make_valid_utf8("text")).count() == 4


def test_decode_preserves_bytes_of_split_multibyte_character(spark, vocabulary, ranked):
    ids = ranked.encode_ordinary("a\U00010348")
    id_lists = [ids[:2], ids[2:], [ids[0], 999_999, -1, None], [], None]
    decoded = records(
        decode_tokens(
            frame(spark, list(enumerate(id_lists)), TOKEN_IDS_SCHEMA), vocabulary
        ).orderBy("doc_id")
    )
    assert (
        decoded[0]["decoded_bytes"] + decoded[1]["decoded_bytes"]
        == "a\U00010348".encode()
    )
    assert [decoded[i]["decoded_text"] for i in (0, 2, 3, 4)] == ["a�", "a���", "", ""]


def test_handles_empty_input_and_rejects_incomplete_vocabulary(
    spark, vocabulary, tmp_path
):
    assert (
        records(decode_tokens(encode_texts(frame(spark, []), vocabulary), vocabulary))
        == []
    )
    (tmp_path / "ranks").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="single bytes"):
        load_ranks(str(tmp_path / "ranks"))
