"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002).

Texts are scanned once, and the search runs on fingerprints only. Fingerprints are deduplicated first, so any
number of exact duplicates becomes a single node in both the search and the graph.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct, to_json
from xxhash import xxh64_intdigest

from argumark.llm.batches import per_text
from argumark.llm.components import find_connected_components
from argumark.llm.pivot_search import link_fingerprints
from argumark.llm.prefilter import build_bloom_filter
from argumark.llm.rows import pack, row_key, unpack, whole_text
from argumark.session import materialize_parquet

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each row of ``docs``, dropping all other columns.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A bit of the 64-bit ``fingerprint`` is set if it is
    set in the XXH64 of more than half of the text's shingles, counting duplicates. A text shorter than a shingle is
    treated as one shingle, and long texts are never truncated. A text that is null or has no words gets
    fingerprint 0, which is matched like any other.

    All fingerprint pairs within Hamming distance ``max_distance`` are linked. ``component_id`` is the smallest id in
    the connected component, and is null only if all of its ids are null. Duplicate rows are preserved.
    """
    return _group_by_fingerprint(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group: the one with the smallest id, with all columns.

    Null ids sort last. Ties on id are broken by a digest of the text, then by the remaining columns.
    Rows are selected by key, and documents without near-duplicates are rarely shuffled.
    """
    grouped = _group_by_fingerprint(docs, shingle_words, max_distance).filter(
        col("n_rows") > 1
    )
    should_drop = (col("key") != col("leader.key")).alias("goes")
    duplicates = materialize_parquet(
        grouped.select("doc_id", "key", should_drop), "near-duplicates"
    )
    bloom_filter = build_bloom_filter(duplicates, "doc_id")
    rows = pack(docs, doc_id=col("doc_id"))
    leaders = (
        bloom_filter.likely(rows)
        .select("row", row_key("row.text").alias("key"))
        .groupBy("key")
        .agg(min_by("row", to_json(col("row").dropFields("text"))).alias("row"))
        .join(
            duplicates.filter("goes").select("key").distinct().hint("merge"),
            "key",
            "left_anti",
        )
    )
    return unpack(bloom_filter.others(rows).select("row").union(leaders.select("row")))


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc_id, key, fingerprint`` with its group's size (``n_rows``) and first row (``leader``)."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    fingerprint = per_text(
        "simhash", partial(_compute_simhash, shingle_words), pa.int64(), whole_text()
    )
    rows = materialize_parquet(
        docs.select("doc_id", row_key().alias("key"), fingerprint.alias("fingerprint")),
        "fingerprints",
    )
    sort_key = struct(col("doc_id").isNull().alias("has_no_id"), "doc_id", "key")
    nodes = rows.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("n_copies")
    )
    nodes = materialize_parquet(nodes, "distinct-fingerprints")
    components = find_connected_components(
        link_fingerprints(nodes.select("fingerprint"), max_distance)
    )
    labeled_nodes = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labeled_nodes = labeled_nodes.withColumn("root", coalesce("root", "fingerprint"))
    leaders = labeled_nodes.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("n_copies").alias("n_rows")
    )
    groups = labeled_nodes.join(materialize_parquet(leaders, "leaders"), "root").select(
        "fingerprint", "leader", "n_rows"
    )
    return rows.join(materialize_parquet(groups, "groups"), "fingerprint")


def _compute_simhash(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[start:] for start in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])
