"""Rank all documents for many query items with integer BM25, using a term-partitioned pipeline.

Terms are partitioned across successive stages. Items pass through the stages in batches (bundles), each item with a
sparse *accumulator* of partial document scores. Each stage cogroups the bundles with the postings of its terms and
adds their contributions (Moffat et al., 2007, "A Pipelined Architecture for Distributed Text Query Evaluation").

Rare terms are scored first to keep the shuffled accumulators small. The last stage adds the common terms and selects
the top k in the same pass. Each group is one bundle and one document block, so its size is bounded regardless of term
skew. The ranking is exact because accumulators are never pruned and integer sums are order-independent.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log,
    make_valid_utf8,
    octet_length,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from argumark.functions.arrow import lengths_to_offsets
from argumark.llm.batches import get_arrow_type
from argumark.llm.postings import DIRECTORY_TERM, index_documents, extract_terms
from argumark.llm.prefilter import build_bloom_filter
from argumark.llm.rows import whole_text
from argumark.operators.ordering import number_rows, top_per_group
from argumark.operators.skew import salted_join
from argumark.session import materialize_parquet, tasks_for
from argumark.shipping import ship_package

MAX_BROADCAST_BYTES = 32 << 20
# Each stage handles terms with up to this many times the document frequency of the previous stage's terms.
_STAGE_RATIO = 16
_ACCUMULATOR_SCHEMA = pa.schema(
    {
        "bundle": pa.int64(),
        "block": pa.int64(),
        "slot": pa.int64(),
        "places": pa.list_(pa.int16()),
        "scores": pa.list_(pa.int64()),
    }
)

# Builds a stage's output from the score matrix of a (bundle, block) group and the block's directory.
FinalizeFn = Callable[[np.ndarray, pa.Table], pa.Table]


def search_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """Run ``search_index`` on a temporary index of ``docs``, Bloom-filtered to drop most non-query terms."""
    query_terms = (
        _explode_item_terms(items)
        .select("term")
        .union(items.sparkSession.range(1).select(lit(DIRECTORY_TERM)))
    )
    index = build_bloom_filter(
        materialize_parquet(query_terms.distinct(), "asked-terms"), "term"
    ).likely(index_documents(docs))
    return search_index(materialize_parquet(index, "postings"), items, top)


def search_index(
    index: DataFrame,
    items: DataFrame,
    top: int = 20,
    stages: int = 3,
    bundle_items: int = 512,
) -> DataFrame:
    """Return ``item_id, rank, doc_id, score`` for each item's ``top`` documents in a stored ``index_documents`` index.

    Let N be the number of documents with at least one term, L their total term count and n one document's term count.
    That document's length norm m is ``75 + 25 n N div L``. A term with document frequency df has the IDF weight
    ``floor(1000 ln((2 N + 2) / (2 df + 1)))``. For each occurrence of the term in an item, a document with term
    frequency tf scores that weight times ``10**9 tf div (1000 tf + 12 m)``. Only positive scores are ranked, starting
    at 1; ties are broken by ``doc_id``, nulls last. Every document row counts, including duplicates.

    ``items`` must have ``item_id, text``; other columns are ignored. Distinct texts with the same id, even a null id,
    form one item. An item whose text is null or has no terms produces no rows. Texts are never truncated.

    A term's postings are shuffled once per bundle that queries it, and a task holds a score matrix of one bundle's
    items by one block's documents. ``bundle_items`` therefore trades shuffle for memory: 32 MB of scores by default.
    """
    if min(top, stages, bundle_items) < 1:
        raise ValueError(
            "There must be at least one result, one stage and one item per bundle."
        )
    ship_package(index.sparkSession)
    n_docs, n_terms = _get_corpus_size(index)
    numbered_items = number_rows(
        items.select("item_id").distinct(), ["item_id"], "item_no"
    )
    bundle_items = min(bundle_items, max(numbered_items.count(), 1))
    query_terms = materialize_parquet(
        _assign_term_stages(index, items, numbered_items, n_docs, stages, bundle_items),
        "term-uses",
    )
    query_postings = _join_postings(index, query_terms)
    group_keys = ("bundle", "block")
    n_partitions = tasks_for(index)
    top_k_schema = pa.schema(
        {
            "item_no": pa.int64(),
            "doc_id": get_arrow_type(index, "doc_ids").value_type,
            "score": pa.int64(),
        }
    )

    scores_df = index.sparkSession.createDataFrame(_ACCUMULATOR_SCHEMA.empty_table())
    for stage in range(stages):
        finalize, schema = (
            (_emit_accumulators, _ACCUMULATOR_SCHEMA)
            if stage < stages - 1
            else (partial(_select_top_k, top, top_k_schema), top_k_schema)
        )
        stage_inputs = scores_df, query_postings.where(col("stage") == stage).drop(
            "stage"
        )
        grouped_scores, grouped_postings = (
            df.repartition(n_partitions, *group_keys).groupBy(*group_keys)
            for df in stage_inputs
        )
        scorer = _make_stage_scorer(n_docs, n_terms, bundle_items, finalize)
        scores_df = grouped_scores.cogroup(grouped_postings).applyInArrow(
            scorer, from_arrow_schema(schema)
        )

    ranked = top_per_group(
        scores_df, ["item_no"], [desc("score"), asc_nulls_last("doc_id")], top, "rank"
    )
    return ranked.join(numbered_items.hint("merge"), "item_no").select(
        "item_id", "rank", "doc_id", "score"
    )


def _explode_item_terms(items: DataFrame) -> DataFrame:
    texts = items.select(
        "item_id", make_valid_utf8(whole_text()).alias("text")
    ).distinct()
    return texts.select("item_id", explode(extract_terms(col("text"))).alias("term"))


def _get_corpus_size(index: DataFrame) -> tuple[int, int]:
    """Return the number of documents with at least one term, and their total term count."""
    doc_lengths = index.where(col("term") == DIRECTORY_TERM).select(
        explode("counts").alias("length")
    )
    return doc_lengths.agg(count("*"), F.sum("length")).first()


def _assign_term_stages(
    index: DataFrame,
    items: DataFrame,
    numbered_items: DataFrame,
    n_docs: int,
    stages: int,
    bundle_items: int,
) -> DataFrame:
    """Return the assigned ``stage`` and the items' ``slots`` and ``weights`` for each ``term`` and ``bundle``.

    Also adds a directory term row for every bundle at every stage.
    """
    doc_freq = F.sum(size("places"))
    item_index = col("item_no") - 1
    rarity = floor(log(n_docs / doc_freq) / math.log(_STAGE_RATIO))
    term_stats = index.groupBy("term").agg(
        floor(1000 * log((2 * n_docs + 2) / (2 * doc_freq + 1))).alias("weight"),
        greatest(stages - 1 - rarity, lit(0)).alias("stage"),
    )
    slot_weight = struct(
        (item_index % bundle_items).alias("slot"),
        (col("count") * col("weight")).alias("weight"),
    )
    query_terms = (
        _explode_item_terms(items)
        .groupBy(col("item_id").alias("asker"), "term")
        .count()
        .join(numbered_items.hint("merge"), col("asker").eqNullSafe(col("item_id")))
        .join(term_stats.hint("merge"), "term")
        .groupBy("term", "stage", floor(item_index / bundle_items).alias("bundle"))
        .agg(collect_list(slot_weight).alias("uses"))
        .select(
            "term",
            "stage",
            "bundle",
            col("uses.slot").alias("slots"),
            col("uses.weight").alias("weights"),
        )
    )
    bundles = numbered_items.select(
        floor(item_index / bundle_items).alias("bundle"),
        lit(DIRECTORY_TERM).alias("term"),
    ).distinct()
    directory_terms = bundles.withColumn("stage", explode(lit(list(range(stages)))))
    return query_terms.unionByName(directory_terms, allowMissingColumns=True)


def _join_postings(index: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Join ``index`` to ``query_terms``, repeating each index row for every bundle that queries its term."""
    estimated_bytes = F.sum(
        100 + octet_length("term") + 16 * coalesce(array_size("slots"), lit(0))
    )
    if (query_terms.agg(estimated_bytes).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return index.join(broadcast(query_terms), "term")
    return materialize_parquet(
        salted_join(index, query_terms, ["term"], "block"), "asked-postings"
    )


def _make_stage_scorer(
    n_docs: int, n_terms: int, bundle_items: int, finalize: FinalizeFn
) -> Callable[..., pa.Table]:
    """Build the cogroup function that adds a stage's term scores for one bundle and block, then calls ``finalize``."""

    def score_group(accumulators: pa.Table, stage_postings: pa.Table) -> pa.Table:
        is_directory = pc.equal(stage_postings["term"], DIRECTORY_TERM)
        directory = stage_postings.filter(is_directory)
        postings = stage_postings.filter(pc.invert(is_directory))
        doc_lengths = pc.list_flatten(directory["counts"]).to_numpy().astype(np.int64)
        length_norms = 12 * (75 + 25 * doc_lengths * n_docs // n_terms)
        scores = np.zeros((bundle_items, len(doc_lengths)), np.int64)
        slots = accumulators["slot"].to_numpy()[
            pc.list_parent_indices(accumulators["places"]).to_numpy()
        ]
        scores[slots, pc.list_flatten(accumulators["places"])] = pc.list_flatten(
            accumulators["scores"]
        )
        columns = (
            _to_numpy_arrays(postings[name])
            for name in ("slots", "weights", "places", "counts")
        )
        for slots, weights, doc_indices, term_freqs in zip(*columns, strict=True):
            scores[slots[:, None], doc_indices] += weights[:, None] * (
                10**9 * term_freqs // (1000 * term_freqs + length_norms[doc_indices])
            )
        return finalize(scores, directory)

    return score_group


def _to_numpy_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    values = pc.list_flatten(column).to_numpy().astype(np.int64)
    return [
        values[start:end]
        for start, end in pairwise(
            lengths_to_offsets(pc.list_value_length(column).to_numpy()).tolist()
        )
    ]


def _emit_accumulators(scores: np.ndarray, directory: pa.Table) -> pa.Table:
    """Return a sparse accumulator for each item with at least one nonzero score."""
    rows, doc_indices = scores.nonzero()
    slots, sizes = np.unique(rows, return_counts=True)
    key_columns = (
        np.full(len(slots), directory[name][0].as_py()) for name in ("bundle", "block")
    )
    list_columns = (
        pa.ListArray.from_arrays(lengths_to_offsets(sizes), values)
        for values in (doc_indices, scores[rows, doc_indices])
    )
    return pa.table([*key_columns, slots, *list_columns], schema=_ACCUMULATOR_SCHEMA)


def _select_top_k(
    top: int, schema: pa.Schema, scores: np.ndarray, directory: pa.Table
) -> pa.Table:
    """Select each item's ``top`` documents in the block. Blocks are in id order, so a stable sort breaks ties by id."""
    kth = max(scores.shape[1] - top, 0)
    slots, doc_indices = (
        scores >= np.partition(scores, kth, axis=1)[:, [kth]].clip(1)
    ).nonzero()
    order = np.lexsort((-scores[slots, doc_indices], slots))
    top_indices = order[np.arange(len(slots)) - slots.searchsorted(slots) < top]
    slots = slots[top_indices]
    doc_indices = doc_indices[top_indices]
    item_nos = directory["bundle"][0].as_py() * len(scores) + slots + 1
    doc_ids = pc.list_flatten(directory["doc_ids"]).take(doc_indices)
    return pa.table([item_nos, doc_ids, scores[slots, doc_indices]], schema=schema)
