"""Sparing most rows a join's shuffle, with a Bloom filter made of built-in functions.

The filter is a table of *blocks*, each with a few 64-bit words in which a key sets one bit apiece. It has a fixed
greatest size, so it can be broadcast whatever the number of keys, and a job has the same plan at every scale. A key
is never missed. About 3 percent of the other rows pass too, and more once there are over 30 million keys.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

MAX_BLOCKS = 1 << 20
_KEYS_PER_BLOCK = 32
_WORD_COLUMNS = [f"_filter_word_{no}" for no in range(4)]
_BLOCK_COLUMN = "_filter_block"


@dataclass(frozen=True)
class BloomFilter:
    """Tells the rows that cannot have one of some values in the column ``key`` from those that may."""

    key: str
    blocks: DataFrame
    n_blocks: int

    def likely(self, rows: DataFrame) -> DataFrame:
        """All rows that have one of the keys, and a few more."""
        return self._where(rows, self._passes())

    def others(self, rows: DataFrame) -> DataFrame:
        """The rows that ``likely`` leaves out."""
        return self._where(rows, ~self._passes())

    def flagged(self, rows: DataFrame, name: str) -> DataFrame:
        """All rows, with the column ``name`` true for those that ``likely`` keeps."""
        return (
            self._with_words(rows)
            .withColumn(name, self._passes())
            .drop(_BLOCK_COLUMN, *_WORD_COLUMNS)
        )

    def _passes(self) -> Column:
        bits = zip(_WORD_COLUMNS, _key_bitmasks(self.key), strict=True)
        return reduce(
            and_, (coalesce(word, lit(0)).bitwiseAND(bit) != 0 for word, bit in bits)
        )

    def _where(self, rows: DataFrame, condition: Column) -> DataFrame:
        return (
            self._with_words(rows).filter(condition).drop(_BLOCK_COLUMN, *_WORD_COLUMNS)
        )

    def _with_words(self, rows: DataFrame) -> DataFrame:
        return rows.join(
            broadcast(self.blocks),
            _block(self.key, self.n_blocks) == col(_BLOCK_COLUMN),
            "left",
        )


def build_bloom_filter(
    keys: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
) -> BloomFilter:
    """The filter of the column ``key``, for rows that have it with the same type. Null is a key like any other.

    ``keys`` is counted now and read again by each plan that uses the filter, so store it if it is costly.
    """
    n_blocks = min(max(math.ceil(keys.count() / _KEYS_PER_BLOCK), 1), max_blocks)
    words = (
        bit_or(bit).alias(word)
        for word, bit in zip(_WORD_COLUMNS, _key_bitmasks(key), strict=True)
    )
    return BloomFilter(
        key,
        keys.groupBy(_block(key, n_blocks).alias(_BLOCK_COLUMN)).agg(*words),
        n_blocks,
    )


def _block(key: str, n_blocks: int) -> Column:
    return shiftrightunsigned(xxhash64(key), 32) % n_blocks


def _key_bitmasks(key: str) -> list[Column]:
    places = (
        shiftright(xxhash64(key), 6 * no).bitwiseAND(63).cast("int")
        for no in range(len(_WORD_COLUMNS))
    )
    return [call_function("shiftleft", lit(1).cast("long"), place) for place in places]
