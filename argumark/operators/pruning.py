"""Sparing a large table its shuffle when only a few of its keys are wanted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

# Keys are broadcast as hashes of eight bytes, and only up to this many.
MAX_BROADCAST_KEYS = 5_000_000


def prune_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str] = ("essay_id",)
) -> DataFrame:
    """Drop, where they are read, the ``rows`` whose key is not in ``wanted``, provided that those keys are few.

    No wanted row is lost but others may stay, so a join must follow. The wanted keys are counted right away.
    """
    key_hash = xxhash64(*keys)
    hashes = wanted.select(key_hash.alias("_wanted")).distinct()
    if hashes.count() > MAX_BROADCAST_KEYS:
        return rows
    return rows.join(broadcast(hashes), key_hash == col("_wanted"), "left_semi")
