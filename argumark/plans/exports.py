"""Jobs that export a corpus for other tools: per-essay chunks, load-test corpora and plain CSV."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, pmod, shiftright, xxhash64

from argumark.functions.text import normalize_line_endings
from argumark.operators.essays import filter_with_essay_id
from argumark.operators.ordering import range_sort, number_rows
from argumark.operators.skew import salted_join
from argumark.operators.templates import (
    combine_tables,
    drop_label,
    null_template,
    quoted,
    build_zero_template,
)
from argumark.plans.accounting import RunMetrics, write_report
from argumark.plans.corpus import write_predictions
from argumark.schemas import DISCOURSE_COLUMNS, SCORE_FIELDS, SCORES, TABLES
from argumark.sources.csv_files import read_csv, write_csv
from argumark.sources.outputs import Output

# Each ``shard`` partition of an export holds 2**24 consecutive rows.
_SHARD_BITS = 24
_EXPORT_SCHEMAS = {
    "chunks": f"{TABLES['discourses']}, export_pos bigint, shard bigint",
    "templates": f"essay_id string, discourse_id string, {SCORE_FIELDS}, export_pos bigint, shard bigint",
    "manifest": "essay_id string, chunk_start bigint, chunk_rows bigint",
}


def split_corpus_by_essay(discourses: DataFrame, output: Output) -> DataFrame:
    """Export each essay's rows as an ordered chunk with an empty prediction template, and return the export.

    A chunk is a contiguous row range in the sorted ``chunks`` and ``templates`` tables, indexed by ``manifest``.
    This lets ``fetch_chunk`` read a single essay without creating billions of small files or using ids as paths.
    The ``report`` counts the essays and rows written, and matches the ``merge_result_files`` report once all
    chunks are scored.
    """
    rows = number_rows(
        filter_with_essay_id(discourses).select("pos", *DISCOURSE_COLUMNS),
        ["essay_id", "pos"],
        "export_pos",
    )
    chunks = rows.withColumn(
        "shard", _shard_id(col("export_pos"))
    ).sortWithinPartitions("shard", "export_pos")
    manifest = rows.groupBy("essay_id").agg(
        F.min("export_pos").alias("chunk_start"), count("*").alias("chunk_rows")
    )
    metrics = RunMetrics()

    def write_tables(directory: str) -> None:
        metrics.count(chunks, rows_written=True).write.partitionBy("shard").parquet(
            f"{directory}/chunks"
        )
        templates = null_template(
            chunks, keep=("shard", "export_pos", "essay_id", "discourse_id")
        )
        templates.write.partitionBy("shard").parquet(f"{directory}/templates")
        metrics.count(manifest.orderBy("essay_id"), essays_written=True).write.parquet(
            f"{directory}/manifest"
        )

    output.commit(write_tables)
    write_report(metrics.totals(), output)
    return read_chunks(output)


def read_manifest(output: Output) -> DataFrame:
    """Read ``essay_id, chunk_start, chunk_rows`` for each exported essay."""
    return _read_export_table(output, "manifest")


def read_chunks(output: Output) -> DataFrame:
    """Read all exported rows with their template scores and a 1-based ``row_no`` within each essay."""
    templates = salted_join(
        _read_export_table(output, "templates"),
        read_manifest(output),
        ["essay_id"],
        "export_pos",
    )
    return _join_chunks_with_templates(_read_export_table(output, "chunks"), templates)


def select_chunks(
    output: Output,
    essay_ids: Sequence[str] | None = None,
    split: tuple[int, int] = (1, 1),
) -> DataFrame:
    """Select exported rows to score from hash ``split`` k of n (1-based), optionally filtered to ``essay_ids``."""
    split_number, num_splits = split
    if not 1 <= split_number <= num_splits:
        raise ValueError(f"There is no share {split_number} of {num_splits}.")
    chunks = _read_export_table(output, "chunks").filter(
        pmod(xxhash64("essay_id"), lit(num_splits)) == split_number - 1
    )
    return (
        chunks
        if essay_ids is None
        else chunks.filter(col("essay_id").isin(list(essay_ids)))
    )


def fetch_chunk(output: Output, essay_id: str) -> DataFrame:
    """Return one essay's ``read_chunks`` rows in order, scanning only the shards and row groups that contain them."""
    entry = read_manifest(output).filter(col("essay_id") == essay_id).first()
    if entry is None:
        raise KeyError(essay_id)
    first_pos = lit(entry.chunk_start).cast("long")
    last_pos = lit(entry.chunk_start + entry.chunk_rows - 1).cast("long")
    in_chunk = col("shard").between(_shard_id(first_pos), _shard_id(last_pos)) & col(
        "export_pos"
    ).between(first_pos, last_pos)
    chunk, template = (
        _read_export_table(output, name).filter(in_chunk)
        for name in ("chunks", "templates")
    )
    template = template.withColumns(
        {"chunk_start": first_pos, "chunk_rows": last_pos - first_pos + 1}
    )
    return _join_chunks_with_templates(chunk, template).orderBy("row_no")


def build_load_corpus(
    labeled: DataFrame,
    unlabeled: DataFrame,
    corpus_output: Output,
    template_output: Output,
    *,
    copies: int = 1,
) -> DataFrame:
    """Write a load-test corpus and its zero-filled prediction template, both as CSV in the same row order.

    The corpus is the labeled table without its labels, repeated ``copies`` times, followed by the unlabeled table.
    """
    corpus = combine_tables(
        {"rated": drop_label(labeled), "unrated": unlabeled}, {"rated": copies}
    )
    metadata_columns = ("out_pos", "origin", "origin_pos")
    data_columns = [
        quoted(name) for name in corpus.columns if name not in metadata_columns
    ]
    write_csv(corpus.select(*data_columns), corpus_output)
    write_predictions(build_zero_template(corpus), template_output)
    return build_zero_template(corpus, keep=(*metadata_columns, *data_columns))


def build_load_corpus_files(
    spark: SparkSession,
    labeled_csv: str,
    unlabeled_csv: str,
    corpus_path: str,
    template_path: str,
    *,
    copies: int = 1,
) -> DataFrame:
    """Run ``build_load_corpus`` on CSV input files."""
    tables = read_csv(spark, labeled_csv), read_csv(spark, unlabeled_csv)
    return build_load_corpus(
        *tables, Output(spark, corpus_path), Output(spark, template_path), copies=copies
    )


def export_csv(df: DataFrame, output: Output) -> str:
    """Write a table of string columns as CSV in ``pos`` order, omitting ``pos``; ``read_csv`` restores both.

    CSV tools handle empty strings and embedded CRs inconsistently, so these are normalized to nulls and LF.
    """
    names = [name for name in df.columns if name != "pos"]
    normalized_columns = [
        nullif(normalize_line_endings(quoted(name)), lit("")).alias(name)
        for name in names
    ]
    return write_csv(range_sort(df, ["pos"]).select(*normalized_columns), output)


def _shard_id(export_pos: Column) -> Column:
    return shiftright(export_pos, _SHARD_BITS)


def _read_export_table(output: Output, table_name: str) -> DataFrame:
    return output.spark.read.schema(_EXPORT_SCHEMAS[table_name]).parquet(
        output.latest(table_name)
    )


def _join_chunks_with_templates(chunks: DataFrame, templates: DataFrame) -> DataFrame:
    row_no = (col("export_pos") - col("chunk_start") + 1).alias("row_no")
    return chunks.join(templates.drop("essay_id", "discourse_id"), "export_pos").select(
        "essay_id",
        row_no,
        "chunk_rows",
        "pos",
        "discourse_id",
        "discourse_text",
        "discourse_type",
        *SCORES,
    )
