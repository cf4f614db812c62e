"""Byte-level BPE over Arrow batches: encoding with the ``tokenizers`` library, token offsets, and decoding.

The library operates on characters, so a fixed table maps each byte to a printable character (Radford et al.,
2019). A byte-rank file is converted to a vocabulary and merge list in that alphabet; decoding inverts the mapping.
Encoding and decoding each take a single scan with no shuffle.
"""

import base64
import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from argumark.functions.arrow import lengths_to_offsets
from argumark.llm.batches import map_slices, fast_to_pylist
from argumark.llm.rows import with_struct_fields, pack, unpack, whole_text

_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
BYTE_TO_CHAR = {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
    byte: chr(256 + i)
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
CHAR_TO_BYTE = {char: byte for byte, char in BYTE_TO_CHAR.items()}

_IS_NON_SPACE_LEAD_BYTE = ~np.isin(
    range(256), [chr(code).encode()[0] for code in range(0x3001) if chr(code).isspace()]
)
# Limits for each Python worker's token id cache: number of chunks and bytes per chunk.
_MAX_CACHED_CHUNKS = 400_000
_MAX_CACHED_CHUNK_BYTES = 24
_CHUNKS_PER_CALL = 256
_INT_LIST_TYPE = pa.list_(pa.int32())
_TOKEN_FIELDS = {
    "n_tokens": pa.int64(),
    "token_ids": _INT_LIST_TYPE,
    "packed_ids": pa.binary(),
}
_OFFSET_FIELDS = {"token_starts": _INT_LIST_TYPE, "token_ends": _INT_LIST_TYPE}
_ROUND_TRIP_FIELDS = {"decoded_bytes": pa.binary()}


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model, serialized in the ``tokenizers`` JSON format."""

    definition: str


@lru_cache(maxsize=2)
def load_ranks(path: str) -> Vocabulary:
    """Load a vocabulary from a file with one base64 token and its rank per line. Only the driver needs the file.

    Texts are pre-tokenized with the library's byte-level regex (contractions, letters, digits, other characters and
    whitespace), and merges are applied in rank order within each match. There are no special tokens.
    """
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a rank for some single bytes.")

    def to_printable(token: bytes) -> str:
        return token.decode("latin-1").translate(BYTE_TO_CHAR)

    splits = (_find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get))
    merges = [
        (to_printable(parts[0]), to_printable(parts[1]))
        for parts in splits
        if len(parts) == 2
    ]
    tokenizer = Tokenizer(
        models.BPE(
            {to_printable(token): ranks[token] for token in ranks},
            merges,
            ignore_merges=True,
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=True
    )
    return Vocabulary(tokenizer.to_str())


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    offsets: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` and ``packed_ids`` (the same ids as little-endian 32-bit integers).

    With ``offsets``, also add ``token_starts`` and ``token_ends``: zero-based, end-exclusive code point offsets. A
    token that contains only part of a character spans the whole character. With ``round_trip``, also decode the ids
    into ``decoded_bytes`` in the same Python worker, avoiding the extra worker that ``decode_tokens`` would start.

    Null or empty text yields no tokens, and invalid UTF-8 is replaced with U+FFFD. Each row is encoded independently
    and without truncation.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    fields = (
        _TOKEN_FIELDS
        | (_OFFSET_FIELDS if offsets else {})
        | (_ROUND_TRIP_FIELDS if round_trip else {})
    )

    def encode(texts: pa.BinaryArray) -> pa.StructArray:
        ids = _get_encoder(broadcast_vocab.value).encode(texts)
        decoder = _decoder(broadcast_vocab.value)
        columns = [
            ids.value_lengths().cast(pa.int64()),
            ids,
            _split_at_offsets(ids.values.to_numpy(), ids.offsets.to_numpy()),
        ]
        columns += decoder.places(ids, texts) if offsets else []
        columns += [decoder.decode(ids)] if round_trip else []
        return pa.StructArray.from_arrays(columns, list(fields))

    text = make_valid_utf8(whole_text()).cast("binary")
    return with_struct_fields(
        docs, map_slices("encode_texts", encode, pa.struct(fields), text)
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``token_ids`` column, adding ``decoded_bytes`` and ``decoded_text``.

    Token bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. If the ids
    start or end mid-character, the bytes are exact and the text contains U+FFFD. Null or unknown ids also decode to
    U+FFFD, and a null list decodes to an empty value.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    ids = coalesce("token_ids", array().cast("array<int>"))
    data = map_slices(
        "decode_tokens",
        lambda id_lists: _decoder(broadcast_vocab.value).decode(id_lists),
        pa.binary(),
        ids,
    )
    return unpack(
        pack(df, data=data),
        decoded_bytes=col("data"),
        decoded_text=make_valid_utf8(col("data").cast("string")),
    )


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Return the context-independent pair that merges into ``token``, or more parts if no merge produces it."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        pairs = [
            (ranks[left + right], i)
            for i, (left, right) in enumerate(pairwise(parts))
            if left + right in ranks
        ]
        if not pairs:
            break
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def _is_chunk_boundary(
    byte: np.ndarray | int, next_byte: np.ndarray | int
) -> np.ndarray:
    """Check for a space followed by non-whitespace. No pre-tokenizer match crosses the boundary before that space."""
    return _IS_NON_SPACE_LEAD_BYTE[next_byte] & (byte == ord(" "))


def _get_bytes_and_offsets(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and the offsets that delimit each value."""
    data = pc.binary_join(pa.ListArray.from_arrays([0, len(values)], values), b"")[
        0
    ].as_buffer()
    return np.frombuffer(data, np.uint8), lengths_to_offsets(
        pc.binary_length(values).to_numpy()
    )


def _split_at_offsets(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary view of ``values``, split at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class _Decoder:
    """Maps token ids to bytes using the vocabulary and the inverse byte-to-character table."""

    def __init__(self, vocabulary: Vocabulary):
        token_to_id = json.loads(vocabulary.definition)["model"]["vocab"]
        tokens = {
            token_id: bytes(map(CHAR_TO_BYTE.get, token))
            for token, token_id in token_to_id.items()
        }
        self._unknown = max(tokens) + 1
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        self._tokens = pa.array(
            [tokens.get(token_id, replacement) for token_id in range(self._unknown + 1)]
        )
        self._sizes = pc.binary_length(self._tokens).to_numpy()

    def byte_offsets(self, ids: np.ndarray) -> np.ndarray:
        return lengths_to_offsets(self._sizes[ids])

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                lengths_to_offsets(id_lists.value_lengths().to_numpy()), tokens
            ),
            b"",
        )

    def places(
        self, id_lists: pa.ListArray, texts: pa.BinaryArray
    ) -> list[pa.ListArray]:
        """Return each token's start and end offsets in its source text, in code points."""
        data, text_offsets = _get_bytes_and_offsets(texts)
        is_char_start = (data & 0xC0) != 0x80
        token_offsets = self.byte_offsets(id_lists.values.to_numpy())
        cumulative_chars = np.cumsum(np.append(False, is_char_start), dtype=np.int32)
        text_starts = cumulative_chars[text_offsets[:-1]].repeat(
            id_lists.value_lengths().to_numpy()
        )
        starts = cumulative_chars[1:][token_offsets[:-1]] - 1
        ends = cumulative_chars[token_offsets[1:]]
        return [
            pa.ListArray.from_arrays(id_lists.offsets, positions - text_starts)
            for positions in (starts, ends)
        ]


class _Encoder:
    """Wraps the library's tokenizer with a per-worker cache of token ids, keyed by chunk."""

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._decoder = _decoder(vocabulary)
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Split the texts into chunks (mostly words) and encode them, tokenizing only distinct, uncached chunks."""
        data, text_offsets = _get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = _is_chunk_boundary(data[:-1], data[1:])
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        chunks = _split_at_offsets(data, bounds).dictionary_encode()
        chunk_ids = self._ids_of(fast_to_pylist(chunks.dictionary)).take(chunks.indices)
        return pa.ListArray.from_arrays(
            chunk_ids.offsets.take(bounds.searchsorted(text_offsets)),
            chunk_ids.flatten(),
        )

    def _ids_of(self, chunks: list[bytes]) -> pa.ListArray:
        packed = list(map(self._remembered.get, chunks))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            cache_misses, self._tokenize([chunks[i] for i in cache_misses]), strict=True
        ):
            packed[i] = ids
            if (
                len(self._remembered) < _MAX_CACHED_CHUNKS
                and len(chunks[i]) <= _MAX_CACHED_CHUNK_BYTES
            ):
                self._remembered[chunks[i]] = ids
        data, offsets = _get_bytes_and_offsets(pa.array(packed, pa.binary()))
        return pa.ListArray.from_arrays(offsets // 4, data.view(np.int32))

    def _tokenize(self, chunks: list[bytes]) -> list[bytes]:
        """Return each chunk's packed ids. Chunks that start at a boundary are safe to concatenate into one call."""
        batch_starts = [
            i
            for i, chunk in enumerate(chunks)
            if i % _CHUNKS_PER_CALL == 0
            or len(chunk) < 2
            or not _is_chunk_boundary(chunk[0], chunk[1])
        ]
        texts = (
            b"".join(chunks[start:end]).decode()
            for start, end in pairwise([*batch_starts, len(chunks)])
        )
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        bounds = self._decoder.byte_offsets(ids).searchsorted(
            lengths_to_offsets(np.fromiter(map(len, chunks), int))
        )
        data = ids.tobytes()
        return [
            data[start:end] for start, end in pairwise((bounds * ids.itemsize).tolist())
        ]


@lru_cache(maxsize=2)
def _decoder(vocabulary: Vocabulary) -> _Decoder:
    return _Decoder(vocabulary)


@lru_cache(maxsize=2)
def _get_encoder(vocabulary: Vocabulary) -> _Encoder:
    return _Encoder(vocabulary)
