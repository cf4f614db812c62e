"""Build a block-partitioned inverted index in a single scan, without a shuffle.

Blocks hold few enough documents that a term's posting list fits in one small row, even for very frequent terms.
"""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8, translate

from argumark.functions.arrow import downcast_large_types, lengths_to_offsets
from argumark.llm.batches import Batches, get_arrow_type, map_batches, fast_to_pylist
from argumark.llm.expressions import split_words
from argumark.llm.rows import whole_text

# Sentinel term for the row that lists all documents in a block. It never occurs in a text.
DIRECTORY_TERM = ""
MAX_BLOCK_DOCS = 8_192

_BLOCK_BYTES = 6 << 20
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def extract_terms(text: Column) -> Column:
    """Tokenize ``text`` into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return split_words(
        translate(text, string.ascii_uppercase, string.ascii_lowercase),
        _SEPARATOR_PATTERN,
    )


def index_documents(docs: DataFrame, block_docs: int = MAX_BLOCK_DOCS) -> DataFrame:
    """Return ``block, term, places, counts`` rows with each term's block-local document indices and frequencies.

    Each block has a ``DIRECTORY_TERM`` row that holds its ``doc_ids`` in ascending order, nulls last, and the
    document lengths in terms as ``counts``. Documents with no terms are omitted. Block assignment depends on how
    ``docs`` is read, so materialize the index before reusing it.
    """
    if not 0 < block_docs <= MAX_BLOCK_DOCS:
        raise ValueError(f"A block has from 1 to {MAX_BLOCK_DOCS:,} documents.")
    item_types = {
        "places": pa.int16(),
        "counts": pa.int32(),
        "doc_ids": get_arrow_type(docs, "doc_id"),
    }
    schema = pa.schema(
        {"block": pa.int64(), "term": pa.string()}
        | {name: pa.list_(dtype) for name, dtype in item_types.items()}
    )
    texts = docs.select(
        "doc_id", make_valid_utf8(whole_text()).cast("binary").alias("text")
    )
    return map_batches(texts, partial(_index_partition, schema, block_docs), schema)


def _index_partition(schema: pa.Schema, block_docs: int, batches: Batches) -> Batches:
    for block_id, docs in enumerate(
        _iter_blocks(batches, block_docs), TaskContext.get().partitionId() << 32
    ):
        yield from _invert_block(block_id, docs.sort_by("doc_id"), schema)


def _iter_blocks(batches: Batches, block_docs: int) -> Iterator[pa.Table]:
    pending, n_docs, n_bytes = [], 0, 0
    for batch in batches:
        start = 0
        for end, size in enumerate(pc.binary_length(batch["text"]).to_pylist(), 1):
            n_docs, n_bytes = n_docs + 1, n_bytes + size
            if n_docs == block_docs or n_bytes >= _BLOCK_BYTES:
                yield pa.Table.from_batches([*pending, batch[start:end]])
                pending, n_docs, n_bytes, start = [], 0, 0, end
        pending.append(batch[start:])
    if n_docs:
        yield pa.Table.from_batches(pending)


def _invert_block(block_id: int, docs: pa.Table, schema: pa.Schema) -> Batches:
    texts = [
        text.translate(_TERM_BYTES).strip()
        for text in fast_to_pylist(downcast_large_types(docs["text"].combine_chunks()))
    ]
    if not any(texts):
        return
    doc_ids = docs["doc_id"].combine_chunks().filter(list(map(bool, texts)))
    words = pc.ascii_split_whitespace(
        pa.array(filter(None, texts), pa.binary()).view(pa.string())
    )
    terms = words.flatten().dictionary_encode()
    lengths = words.value_lengths().to_numpy()
    n_docs = len(doc_ids)
    term_doc_keys = terms.indices.to_numpy().astype(np.int64) * n_docs + np.repeat(
        np.arange(n_docs), lengths
    )
    postings, counts = np.unique(term_doc_keys, return_counts=True)
    offsets = lengths_to_offsets(np.bincount(postings // n_docs))
    n_terms = len(terms.dictionary)
    posting_lists = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (postings % n_docs, counts)
    )
    yield pa.record_batch(
        [
            np.full(n_terms, block_id),
            terms.dictionary,
            *posting_lists,
            pa.nulls(n_terms),
        ],
        schema=schema,
    )
    directory = (
        pa.ListArray.from_arrays([0, n_docs], values)
        for values in (np.arange(n_docs), lengths, doc_ids)
    )
    yield pa.record_batch([[block_id], [DIRECTORY_TERM], *directory], schema=schema)
