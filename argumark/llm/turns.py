"""Aggregate conversation turns into ordered arrays of texts or digests.

Turns are sorted by ``turn`` (nulls first), with ties broken by role and text. A null role or text is treated as empty,
and duplicate rows count as separate turns. Other columns are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from argumark.llm.prefilter import build_bloom_filter
from argumark.llm.rows import whole_text
from argumark.llm.zfast import SYMBOL_BYTES
from argumark.session import materialize_parquet


def collect_turns(df: DataFrame) -> DataFrame:
    """Collect one row per turn into ``conv_id`` and its ``turns`` (``role, text``). The texts must fit in one value."""
    turns = sort_array(collect_list(struct("turn", _turn_struct())))["said"]
    return df.groupBy("conv_id").agg(turns.alias("turns"))


def collect_turn_digests(df: DataFrame) -> DataFrame:
    """Like ``collect_turns``, but store each turn as its ``turn_digest``: 20 bytes regardless of text length."""
    return digest_rows(df).groupBy("conv_id").agg(ordered_digests().alias("turns"))


def digest_rows(df: DataFrame) -> DataFrame:
    """Project each turn to ``conv_id`` and the struct that ``ordered_digests`` needs, to avoid shuffling the texts.

    An initial scan of ids and turn numbers finds the ties. Only tied turns, plus about 3% of the rest (Bloom filter
    false positives), keep their role and text as tiebreakers.
    """
    turns = df.select(
        "conv_id", "turn", _turn_struct(), xxhash64("conv_id", "turn").alias("place")
    )
    ties = materialize_parquet(
        turns.groupBy("place").count().filter(col("count") > 1).select("place"),
        "tied-turns",
    )
    turns = build_bloom_filter(ties, "place").flagged(turns, "may_tie")
    message = col("said")
    sortable_turn = struct(
        "turn",
        when(col("may_tie"), message).alias("said"),
        turn_digest(message).alias("digested"),
    )
    return turns.select("conv_id", sortable_turn.alias("ranked"))


def ordered_digests() -> Column:
    """Return an aggregate over ``digest_rows`` that collects a conversation's ``turn_digest`` values in order."""
    return sort_array(collect_list("ranked"))["digested"]


def turn_digest(turn: Column) -> Column:
    """Return the ``digest`` of a ``role, text`` struct, along with the text's ``size`` in code points."""
    role, text = (coalesce(turn[name], lit("")) for name in ("role", "text"))
    digest = short_digest(concat_ws(":", length(role), role, text))
    return struct(digest.alias("digest"), length(text).alias("size"))


def short_digest(value: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash of ``value``."""
    return substring(unhex(sha2(value, 256)), 1, SYMBOL_BYTES)


def _turn_struct() -> Column:
    return struct(whole_text("role").alias("role"), whole_text().alias("text")).alias(
        "said"
    )
