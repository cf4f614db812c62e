"""Join discourses to their essays and score them.

Each essay is tokenized once, before the join. Only its ``context`` (about a kilobyte of packed token ids)
is joined or replicated, rather than the full text.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    explode_outer,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    struct,
    substring,
    transform,
    when,
)

from argumark.functions.arrow import to_struct_array
from argumark.functions.text import has_token
from argumark.models.model import Model
from argumark.models.tokens import TokenBatch
from argumark.operators import inference
from argumark.operators.essays import (
    assemble_essays,
    join_essays,
    join_essays_to_texts,
    filter_referenced_essays,
    find_orphan_discourses,
    filter_with_text,
)
from argumark.operators.ordering import BLOCK_BITS
from argumark.operators.pruning import prune_by_keys
from argumark.operators.skew import salted_join, with_duplicate_group
from argumark.operators.staging import with_struct_fields
from argumark.operators.templates import union_tables
from argumark.schemas import SCORE_FIELDS, SCORES
from argumark.session import materialize_parquet, tasks_for, round_up_to_cores

# A nested essay's entries are distributed across tasks in slices of this size.
ENTRIES_PER_RUN = 128
# Page size, in tokens, used when joining a long essay to its discourses.
PAGE_TOKENS = 2048
# Target bytes of discourse input files per task for expensive models.
COSTLY_BYTES_PER_TASK = 2 << 20
# Target input bytes per task for windowed scoring, where each discourse expands to several rows.
WINDOW_BYTES_PER_TASK = 8 << 20


def encode_essay_contexts(
    essays: DataFrame, model: Model, *, keep: Sequence[str] = (), whole: bool = False
) -> DataFrame:
    """Tokenize each essay and return ``essay_id, context, essay_tokens, essay_unknown`` plus the ``keep`` columns."""
    encoded = inference.encoded_essay(model, "essay_text", whole=whole)
    return with_struct_fields(
        essays.select("essay_id", "essay_text", *keep), encoded
    ).drop("essay_text")


def build_assembled_contexts(discourses: DataFrame, model: Model) -> DataFrame:
    """Assemble essays of any size from their discourses and return ``essay_id, context``.

    The token ids match those of the full text. Later row blocks of a large essay are skipped only if the preceding
    blocks already fill the model input, as counted by the model's own tokenizer.
    """
    texts = filter_with_text(discourses).select("essay_id", "pos", "discourse_text")
    texts = texts.withColumn("block", shiftright("pos", BLOCK_BITS))
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("essay_id").orderBy("block")
    ) - col("tokens")
    required_blocks = (
        texts.withColumn("tokens", inference.inner_token_count(model))
        .groupBy("essay_id", "block")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("before", preceding_tokens)
        .filter(col("before") < model.max_length)
    )
    essays = assemble_essays(
        texts.join(required_blocks, ["essay_id", "block"], "left_semi")
    )
    contexts = encode_essay_contexts(
        essays.withColumnRenamed("text_terminated", "essay_text"), model
    )
    return contexts.select("essay_id", "context")


def scorable(
    discourses: DataFrame, essays: DataFrame, model: Model, *, keep: Sequence[str] = ()
) -> DataFrame:
    """Return discourses that have both text and an essay, with the columns from ``encode_essay_contexts``."""
    return join_essays_to_texts(
        discourses,
        encode_essay_contexts(
            filter_referenced_essays(essays, discourses), model, keep=keep
        ),
    )


def with_contexts(discourses: DataFrame, essays: DataFrame, model: Model) -> DataFrame:
    """Add the essay ``context`` to each discourse, or null if the essay is missing."""
    return join_essays(
        discourses,
        encode_essay_contexts(
            filter_referenced_essays(essays, discourses), model
        ).select("essay_id", "context"),
    )


def with_scores(rows: DataFrame, model: Model) -> DataFrame:
    """Add the three score columns and drop ``context``."""
    return with_struct_fields(rows, inference.scores(model)).drop("context")


def score_discourses(
    discourses: DataFrame, essays: DataFrame, model: Model
) -> DataFrame:
    """Add ``status`` (no_essay, no_text or scored) and scores to each discourse. Unscored rows get null scores."""
    status = (
        when(col("context").isNull(), "no_essay")
        .when(col("discourse_text").isNull(), "no_text")
        .otherwise("scored")
    )
    add_contexts = _repartition_with_contexts if model.is_costly else with_contexts
    return with_scores(
        add_contexts(discourses, essays, model).withColumn("status", status), model
    )


def _repartition_with_contexts(
    discourses: DataFrame, essays: DataFrame, model: Model
) -> DataFrame:
    """Like ``with_contexts``, but use small partitions to avoid stragglers and sort duplicate rows together."""
    num_partitions = round_up_to_cores(
        discourses.sparkSession, tasks_for(discourses, COSTLY_BYTES_PER_TASK)
    )
    contexts = encode_essay_contexts(
        filter_referenced_essays(essays, discourses), model
    ).select("essay_id", "context")
    rows = with_duplicate_group(
        discourses, ["essay_id", "discourse_text"], "pos", "_copies", num_partitions
    )
    rows = salted_join(rows, contexts, ["essay_id"], "_copies", "left", num_partitions)
    return rows.sortWithinPartitions("essay_id", "_copies").drop("_copies")


def score_with_fallback(
    discourses: DataFrame, essays: DataFrame, model: Model
) -> DataFrame:
    """Score every discourse that has text and an essay id, even if the essay file is missing.

    ``context_kind`` records whether the context came from the ``file`` or was ``assembled`` from the discourses.
    """
    file_contexts = encode_essay_contexts(
        filter_referenced_essays(essays, discourses), model
    ).select("essay_id", "context")
    assembled_contexts = build_assembled_contexts(
        find_orphan_discourses(discourses, essays), model
    )
    tagged_contexts = file_contexts.withColumn(
        "context_kind", lit("file")
    ), assembled_contexts.withColumn("context_kind", lit("assembled"))
    return with_scores(
        join_essays_to_texts(discourses, union_tables(*tagged_contexts)), model
    )


def explode_nested_contexts(
    essays: DataFrame, key: Sequence[str], model: Model, *, in_place: bool = False
) -> DataFrame:
    """Flatten essays with ``essay_text`` and ``entries``, an array of structs with a ``discourse_text`` field.

    Returns one row per entry, with the essay's other columns, its ``context`` and the entry's fields. Null
    ``entries`` yield one row with null fields. No join is used, so this also works on streaming DataFrames.
    The entries of a long essay are distributed across all tasks.

    Use ``in_place`` for materialized essays already distributed by a shuffle. They are scanned twice, and only those
    with more than ``ENTRIES_PER_RUN`` entries are reshuffled. Expensive models need shorter tasks, so they always
    reshuffle every essay.
    """
    passthrough_columns = [
        name for name in essays.columns if name not in ("essay_text", "entries")
    ]
    output_columns = *passthrough_columns, "context", inline_outer("entries")
    if in_place and not model.is_costly:
        is_long = (array_size("entries") > ENTRIES_PER_RUN).eqNullSafe(True)
        short_essays = with_struct_fields(
            essays.filter(~is_long), inference.encoded_essay(model, "essay_text")
        )
        return short_essays.select(*output_columns).union(
            explode_nested_contexts(essays.filter(is_long), key, model)
        )
    entry_slices = (
        with_struct_fields(essays, inference.encoded_essay(model, "essay_text"))
        .withColumn(
            "_start",
            explode_outer(
                sequence(lit(1), array_size("entries"), lit(ENTRIES_PER_RUN))
            ),
        )
        .select(
            *passthrough_columns,
            "context",
            "_start",
            F.slice("entries", "_start", ENTRIES_PER_RUN).alias("entries"),
        )
        .repartition(tasks_for(essays), *key, "_start")
    )
    return entry_slices.select(*output_columns)


def score_nested(
    essays: DataFrame, key: Sequence[str], model: Model, *, in_place: bool = False
) -> DataFrame:
    """Flatten nested essays with ``explode_nested_contexts`` and score each entry."""
    return with_scores(
        explode_nested_contexts(essays, key, model, in_place=in_place), model
    )


def score_documents(documents: DataFrame, model: Model) -> DataFrame:
    """Score each non-blank line of ``text`` with its whole document as context; ``line_no`` is 0-based."""
    lines = transform(
        split("text", "\n"),
        lambda line, index: struct(
            index.cast("long").alias("line_no"), line.alias("discourse_text")
        ),
    )
    essays = documents.filter(has_token("text")).select(
        "doc_id",
        col("text").alias("essay_text"),
        F.filter(lines, lambda line: has_token(line["discourse_text"])).alias(
            "entries"
        ),
    )
    return score_nested(essays, ["doc_id"], model)


def with_cascade_scores(
    rows: DataFrame, model: Model, sure_from: float = 0.6
) -> DataFrame:
    """Score with the first checkpoint, and run the others only on rows whose top score is below ``sure_from``.

    Adds the scores and ``n_models``, the number of checkpoints used for each row.
    """

    def score_cascade(model: Model, inputs: TokenBatch) -> pa.Array:
        primary, *fallbacks = model.checkpoints
        scores = primary.scores(inputs)
        is_uncertain = scores.max(axis=1) < sure_from
        uncertain_inputs = inputs.select(is_uncertain)
        predictions = [
            scores[is_uncertain],
            *(checkpoint.scores(uncertain_inputs) for checkpoint in fallbacks),
        ]
        scores[is_uncertain] = sum(
            weight * pred for weight, pred in zip(model.blend, predictions, strict=True)
        )
        n_models = np.where(is_uncertain, len(model.checkpoints), 1).astype(np.int32)
        return to_struct_array(
            n_models=n_models, **dict(zip(SCORES, scores.T, strict=True))
        )

    cascade_scores = inference.discourse_udf(
        model, score_cascade, f"n_models int, {SCORE_FIELDS}"
    )
    return with_struct_fields(rows, cascade_scores).drop("context")


def score_windows(
    discourses: DataFrame, essays: DataFrame, model: Model, min_window_tokens: int = 128
) -> DataFrame:
    """Score each discourse against its whole essay and return ``pos, n_windows`` and the scores.

    The essay is split into consecutive windows sized to the token budget left after the discourse, and the window
    scores are averaged, weighted by length. If the budget is below ``min_window_tokens``, the row is scored once,
    without windowing.

    Each discourse is replicated to every page of its essay, which avoids shuffling a page once per discourse.
    """
    pages = materialize_parquet(
        _split_into_pages(
            encode_essay_contexts(
                filter_referenced_essays(essays, discourses), model, whole=True
            ),
            model,
        ),
        "essay-pages",
    )
    texts = filter_with_text(discourses).select("pos", "essay_id", "discourse_text")
    later_pages = pages.filter(col("page_start") > 0).select("essay_id", "page_start")
    later_page_rows = join_essays(
        prune_by_keys(texts, later_pages), later_pages, "inner"
    )
    rows = union_tables(
        texts.withColumn("page_start", lit(0).cast("long")), later_page_rows
    )
    num_partitions = round_up_to_cores(
        rows.sparkSession, tasks_for(rows, WINDOW_BYTES_PER_TASK)
    )
    rows = salted_join(
        rows, pages, ["essay_id", "page_start"], "pos", tasks=num_partitions
    )
    rows = rows.withColumn(
        "room", model.max_length - 3 - inference.discourse_length(model)
    )

    # A row scored without windowing gets one window spanning its essay. An empty essay counts as one token.
    essay_length = greatest("essay_tokens", lit(1))
    stride = when(col("room") >= max(min_window_tokens, 1), col("room")).otherwise(
        essay_length
    )
    min_start = col("page_start") + pmod(-col("page_start"), stride)
    max_start = least(col("page_start") + PAGE_TOKENS, essay_length) - 1
    windows = rows.filter(min_start <= max_start).withColumn(
        "start", explode(sequence(min_start, max_start, stride))
    )
    windows = windows.select(
        "pos",
        "discourse_text",
        _slice_tokens(col("start") - col("page_start"), model.max_length, model).alias(
            "context"
        ),
        least(stride, essay_length - col("start")).alias("weight"),
    )
    weighted_means = [
        (F.sum(col(name) * col("weight")) / F.sum("weight")).alias(name)
        for name in SCORES
    ]
    return (
        with_scores(windows, model)
        .groupBy("pos")
        .agg(F.count("*").alias("n_windows"), *weighted_means)
    )


def _split_into_pages(contexts: DataFrame, model: Model) -> DataFrame:
    """Split untruncated contexts into overlapping pages, so each window fits in the page where it starts."""
    page_starts = sequence(
        lit(0), greatest(col("essay_tokens") - 1, lit(0)), lit(PAGE_TOKENS)
    )
    page_context = _slice_tokens(
        col("page_start"), PAGE_TOKENS + model.max_length, model
    )
    pages = contexts.withColumn("page_start", explode(page_starts))
    return pages.select(
        "essay_id", "essay_tokens", "page_start", page_context.alias("context")
    )


def _slice_tokens(start: Column, count: int, model: Model) -> Column:
    bytes_per_token = model.tokenizer.dtype.itemsize
    return substring(
        "context", (start * bytes_per_token + 1).cast("int"), count * bytes_per_token
    )
