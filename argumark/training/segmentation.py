"""Learn discourse boundaries from annotated essays, and segment raw essays into a table that is ready to score.

Training is a single count aggregation over the words of all annotated essays. The result is bounded in size and holds
the sufficient statistics for every fold's model. Segmentation reads each essay once, without a shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from argumark.functions.arrow import apply_arrow_udf
from argumark.functions.ids import format_discourse_id
from argumark.models.segmenter import (
    N_FORMS,
    WORD_BUCKETS,
    Segmenter,
    fit_segmenter,
    extract_word_features,
)
from argumark.operators.essays import essays_from_files
from argumark.operators.ordering import number_rows
from argumark.plans.corpus import quarantine_broken, read_discourses
from argumark.reports.audits import locate_discourses
from argumark.session import collect_bounded
from argumark.shipping import ship_package
from argumark.sources.csv_files import write_csv
from argumark.sources.folders import read_essay_files
from argumark.sources.listing import Paths
from argumark.sources.outputs import Output

N_FOLDS = 3
# Word counts are grouped by essay fold, word form and word bucket.
_COUNTS_SHAPE = (N_FOLDS, N_FORMS, WORD_BUCKETS)
_ESSAYS_PER_BATCH = 2_000
_PASSAGES_TYPE = pa.list_(
    pa.struct({"start_char": pa.int64(), "passage_text": pa.string()})
)


def segment_essays(
    discourses: DataFrame, essays: DataFrame, output: Output
) -> DataFrame:
    """Segment each essay with a model trained only on the ``discourses`` of the other two folds.

    An essay's ``holdout_fold`` is assigned by hashing its id. Saves the models for ``load_segmenters``, then writes
    and returns the passages via ``write_passages``.
    """
    essays_with_fold = essays.select(
        "essay_id", "essay_text", _fold(N_FOLDS).alias("holdout_fold")
    )
    segmenters = _train(discourses, essays_with_fold)
    rows = [
        {"holdout_fold": fold, **vars(segmenter)}
        for fold, segmenter in enumerate(segmenters)
    ]
    (output / "segmenters").replace(
        output.spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)
    )
    return write_passages(cut_essays(essays, segmenters), output)


def segment_essay_files(
    spark: SparkSession, discourse_path: str, essay_paths: Paths, output_path: str
) -> DataFrame:
    """Run ``segment_essays`` on a discourse CSV and all files in a flat or sharded essay folder."""
    output = Output(spark, output_path)
    discourses = read_discourses(spark, discourse_path)
    quarantine_broken(discourses, output)
    essays = essays_from_files(
        read_essay_files(spark, essay_paths, output / "undecodable_essays")
    )
    return segment_essays(discourses, essays, output)


def load_segmenters(output: Output) -> list[Segmenter]:
    """Load the models that ``segment_essays`` saved to ``output``, ordered by fold."""
    table = collect_bounded(
        (output / "segmenters").read(), N_FOLDS, "The table of models"
    ).sort_by("holdout_fold")
    return [
        Segmenter(np.array(row["form_weights"]), np.array(row["word_weights"]))
        for row in table.to_pylist()
    ]


def cut_essays(essays: DataFrame, segmenters: Sequence[Segmenter]) -> DataFrame:
    """Split each essay into passages using the model for its fold.

    Returns ``essay_id, passage_no, holdout_fold, start_char, passage_text``. Whitespace is collapsed, and passage
    numbers and character offsets are 1-based. Blank essays produce no passages.
    """

    def segment_batch(texts: pa.Array, folds: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), folds.to_pylist(), strict=True)
        return pa.array(
            (segmenters[fold].cut(text) for text, fold in pairs), _PASSAGES_TYPE
        )

    return_type = "array<struct<start_char bigint, passage_text string>>"
    return (
        essays.withColumn("holdout_fold", _fold(len(segmenters)))
        .withColumn(
            "passages",
            apply_arrow_udf(
                "cut_essay", segment_batch, return_type, "essay_text", "holdout_fold"
            ),
        )
        .select(
            "essay_id", "holdout_fold", posexplode("passages").alias("place", "passage")
        )
        .select(
            "essay_id",
            (col("place") + 1).cast("long").alias("passage_no"),
            "holdout_fold",
            "passage.*",
        )
    )


def write_passages(passages: DataFrame, output: Output) -> DataFrame:
    """Overwrite and return the ``passages`` table, and export it for scoring as a ``discourses`` CSV without types."""
    passages = (output / "passages").replace(passages)
    numbered = number_rows(
        passages.select("essay_id", "passage_no", "passage_text"),
        ["essay_id", "passage_no"],
        "pos",
    )
    discourses = numbered.select(
        format_discourse_id(col("pos")).alias("discourse_id"),
        "essay_id",
        col("passage_text").alias("discourse_text"),
        lit(None).cast("string").alias("discourse_type"),
    )
    write_csv(discourses, output / "discourses")
    return passages


def _fold(n_folds: int) -> Column:
    return pmod(xxhash64("essay_id"), lit(n_folds)).cast("int")


def _train(discourses: DataFrame, essays: DataFrame) -> list[Segmenter]:
    """Train one model per fold, using only essays in which at least one of their discourses can be located."""
    ship_package(essays.sparkSession)
    starts = (
        locate_discourses(discourses, essays)
        .groupBy("essay_id")
        .agg(collect_set("start_char").alias("marks"))
    )
    counts = (
        essays.join(starts.filter(size("marks") > 0).hint("merge"), "essay_id")
        .mapInArrow(_count_words, "cell bigint, n_words bigint, n_starts bigint")
        .groupBy("cell")
        .sum("n_words", "n_starts")
    )
    cells, n_words, n_starts = (
        column.to_numpy() for column in counts.toArrow().sort_by("cell").columns
    )
    folds, *columns = *np.unravel_index(cells, _COUNTS_SHAPE), n_words, n_starts
    return [
        fit_segmenter(*(column[folds != fold] for column in columns))
        for fold in range(N_FOLDS)
    ]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ESSAYS_PER_BATCH):
            cells, is_start = [], []
            for essay in batch.slice(start, _ESSAYS_PER_BATCH).to_pylist():
                words = extract_word_features(essay["essay_text"])
                cells.append(
                    np.ravel_multi_index(
                        (essay["holdout_fold"], words.forms, words.buckets),
                        _COUNTS_SHAPE,
                    )
                )
                is_start.append(np.isin(words.start_chars, essay["marks"]))
            unique_cells, inverse, n_words = np.unique(
                np.concatenate(cells), return_inverse=True, return_counts=True
            )
            n_starts = np.bincount(
                inverse[np.concatenate(is_start)], minlength=len(unique_cells)
            )
            yield pa.record_batch(
                {"cell": unique_cells, "n_words": n_words, "n_starts": n_starts}
            )
