"""Bounded, deterministic text sampling for training the classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, length, lit, pmod, xxhash64

from argumark.llm.expressions import nested_literal
from argumark.session import collect_bounded

MAX_CLASSES = 1_000
_HASH_RANGE = 1 << 53


def sample_rows(docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample the ``max_rows`` distinct ``doc_id, text`` rows with the lowest hashes. No other text is shuffled."""
    hashed = docs.select("doc_id", "text", xxhash64("doc_id", "text").alias("draw"))
    lowest_hashes = hashed.select("draw").distinct().orderBy("draw").limit(max_rows)
    return (
        hashed.join(broadcast(lowest_hashes), "draw", "left_semi")
        .drop("draw")
        .distinct()
    )


def sample_by_id(docs: DataFrame, ids: DataFrame, max_ids: int) -> DataFrame:
    """Filter ``docs`` to at most ``max_ids`` of the ``doc_id`` values in ``ids``. Only ids are shuffled."""
    matched_ids = (
        ids.select("doc_id")
        .distinct()
        .join(docs.select("doc_id").distinct().hint("merge"), "doc_id")
    )
    return docs.join(
        broadcast(matched_ids.orderBy(xxhash64("doc_id")).limit(max_ids)),
        "doc_id",
        "left_semi",
    )


def sample_texts(
    docs: DataFrame, label: Column, max_rows: int, max_bytes: int
) -> dict[str, list[bytes]]:
    """Collect a sample of untruncated, non-empty texts, stratified by ``label``.

    The ``max_rows`` and ``max_bytes`` limits are split equally across labels. Rows are selected and ordered by a hash
    of id and text, so the sample does not depend on partitioning. Rows are downsampled map-side, so only about twice
    ``max_rows`` are shuffled. Rows with a null label and texts larger than their label's byte quota are excluded, and
    duplicate rows are sampled at most once.
    """
    labelled = docs.select(
        label.cast("string").alias("label"), "doc_id", "text"
    ).filter(col("label").isNotNull())
    class_counts = collect_bounded(
        labelled.groupBy("label").count(), MAX_CLASSES, "The list of classes"
    ).to_pylist()
    if not class_counts:
        return {}
    row_quota = max(max_rows // len(class_counts), 1)
    byte_quota = max_bytes // len(class_counts)
    rates = nested_literal(
        {row["label"]: 2 * row_quota / row["count"] for row in class_counts},
        "map<string, double>",
    )
    sample_key = pmod(xxhash64("doc_id", "text"), lit(_HASH_RANGE)) / _HASH_RANGE
    running_window = (
        Window.partitionBy("label")
        .orderBy("draw", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sampled = (
        labelled.select(
            "label",
            sample_key.alias("draw"),
            col("text").cast("string").cast("binary").alias("text"),
        )
        .filter(
            (col("draw") < rates[col("label")]) & length("text").between(1, byte_quota)
        )
        .distinct()
        .withColumns(
            {
                "n_rows": count("*").over(running_window),
                "n_bytes": F.sum(length("text")).over(running_window),
            }
        )
        .filter((col("n_rows") <= row_quota) & (col("n_bytes") <= byte_quota))
    )
    texts_by_label = {}
    for row in (
        sampled.toArrow()
        .sort_by([("label", "ascending"), ("n_rows", "ascending")])
        .to_pylist()
    ):
        texts_by_label.setdefault(row["label"], []).append(row["text"])
    return texts_by_label
