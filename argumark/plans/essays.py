"""Jobs that import essay texts, rebuild missing essays and store user-submitted ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, length, lit

from argumark.functions.text import model_text
from argumark.operators.essays import (
    assemble_essays,
    join_essays,
    essays_from_files,
    missing_essays,
    filter_referenced_essays,
    find_orphan_discourses,
    filter_with_text,
)
from argumark.operators.ordering import last_per_key
from argumark.operators.submissions import (
    parse_submissions,
    submission_essays,
    without_redeliveries,
)
from argumark.operators.uploads import (
    DEFAULT_RULES,
    UploadRules,
    upload_essays,
    validate_uploads,
)
from argumark.schemas import ESSAY_SUFFIX, SEPARATOR
from argumark.session import materialize, tasks_for
from argumark.sources.bucketed import BucketedTable, bucketed_table, stored_buckets
from argumark.sources.folders import write_text_files
from argumark.sources.outputs import Output

_ESSAYS_SCHEMA = (
    "essay_id string, essay_text string, n_chars bigint, modified_at timestamp"
)
_WRITES_SCHEMA = "essay_id string, origin string, origin_id bigint"
_VERSIONS_SCHEMA = f"{_WRITES_SCHEMA}, essay_text string, received_at timestamp"
# Timestamp ties are broken in favor of uploads, which sort last, and then by the highest id.
_WRITE_ORDER = ("received_at", "origin", "origin_id")


def import_essay_files(files: DataFrame, output: Output) -> BucketedTable:
    """Compact many small essay files into a single ``essays`` table, bucketed by id with one bucket per task.

    This is the only time the essays are shuffled; see ``read_stored_essays``.
    """
    essays = essays_from_files(files).withColumn(
        "n_chars", length("essay_text").cast("long")
    )

    def get_table(directory: str) -> BucketedTable:
        return bucketed_table(
            output.spark,
            f"{directory}/texts",
            "essay_id",
            _ESSAYS_SCHEMA,
            tasks_for(files),
        )

    return get_table(
        (output / "essays").commit(
            lambda directory: get_table(directory).append(essays)
        )
    )


def read_stored_essays(discourses: DataFrame, directory: str) -> DataFrame | None:
    """Read the essays needed by ``discourses`` from a version of imported essays or from an essay store.

    Returns None if ``directory`` contains neither. Joining or grouping by ``essay_id`` does not shuffle the essays,
    and bucket pruning applies when only a few are needed.
    """
    spark = discourses.sparkSession
    path = f"{directory}/texts"
    if not stored_buckets(spark, path):
        return None
    essays = bucketed_table(spark, path, "essay_id").read(discourses)
    return _get_latest_versions(essays) if "received_at" in essays.columns else essays


def export_essays(essays: DataFrame, output: Output, *, full: bool = True) -> str:
    """Write one ``<essay_id>.txt`` per essay and return the directory. Unsafe ids are escaped by ``file_stem``."""
    return write_text_files(
        essays, "essay_id", "essay_text", ESSAY_SUFFIX, output, full=full
    )


def export_assembled_essays(discourses: DataFrame, output: Output) -> str:
    """Like ``export_essays``, but write each essay's non-null texts, LF-terminated, in ``pos`` order, at any size."""
    line = concat("discourse_text", lit("\n"))
    return write_text_files(
        filter_with_text(discourses),
        "essay_id",
        line,
        ESSAY_SUFFIX,
        output,
        order=["pos"],
    )


def rebuild_missing_essays(
    discourses: DataFrame, essays: DataFrame, output: Output
) -> DataFrame:
    """Rebuild essays with missing files from their discourses, and write them to ``essay_files``.

    The files can be any size. The returned DataFrame is lazy; each essay must fit in a single column value only if
    it is evaluated.
    """
    orphans = materialize(
        find_orphan_discourses(
            discourses.select("pos", "essay_id", "discourse_text"), essays
        )
    )
    export_assembled_essays(orphans, output / "essay_files")
    return assemble_essays(orphans)


def build_model_text(
    discourses: DataFrame, essays: DataFrame, output: Output, separator: str = SEPARATOR
) -> DataFrame:
    """Build the full model input string for each discourse, for use by external models.

    Every row repeats its essay, so the result is many times the corpus size. Also writes the ``missing_essays`` report.
    """
    (output / "missing_essays").replace(missing_essays(discourses, essays))
    return join_essays(discourses, essays).select(
        "pos",
        "essay_id",
        col("essay_text").isNotNull().alias("has_essay"),
        model_text("discourse_text", "essay_text", separator).alias("model_text"),
    )


def upsert_essay_store(
    submissions: DataFrame,
    uploads: DataFrame,
    output: Output,
    rules: UploadRules = DEFAULT_RULES,
    num_buckets: int | None = None,
) -> DataFrame:
    """Upsert essays from valid submissions and accepted uploads into ``store``, and return ``read_essay_store``.

    The store only appends each batch's write records and latest texts, so batches can arrive out of order, overlap,
    be interrupted or be replayed. Stored texts are never shuffled, and ``essay_files`` is updated with the current
    text of only the essays in the batch.
    """

    def to_versions(essays: DataFrame, origin: str) -> DataFrame:
        origin_id = col(f"{origin}_id").alias("origin_id")
        return essays.select(
            "essay_id",
            "essay_text",
            lit(origin).alias("origin"),
            origin_id,
            "received_at",
        )

    submitted = to_versions(
        submission_essays(parse_submissions(without_redeliveries(submissions))),
        "submission",
    )
    updates = materialize(
        submitted.union(
            to_versions(upload_essays(validate_uploads(uploads, rules)), "upload")
        )
    )
    texts, write_log = _get_store_tables(output, num_buckets or tasks_for(updates))
    texts.append(_get_latest_versions(updates))
    write_log.append(updates)
    export_essays(
        _get_latest_versions(filter_referenced_essays(texts.read(updates), updates)),
        output / "essay_files",
        full=False,
    )
    return read_essay_store(output)


def read_essay_store(output: Output) -> DataFrame:
    """Return each essay's latest version and its ``n_writes``. Ties prefer uploads, then the highest id."""
    texts, write_log = _get_store_tables(output)
    write_counts = (
        write_log.read()
        .distinct()
        .groupBy("essay_id")
        .agg(count("*").alias("n_writes"))
    )
    latest = _get_latest_versions(texts.read()).join(
        write_counts.hint("merge"), "essay_id"
    )
    return latest.select(
        "essay_id", "essay_text", "origin", "origin_id", "received_at", "n_writes"
    )


def _get_store_tables(
    output: Output, num_buckets: int | None = None
) -> tuple[BucketedTable, BucketedTable]:
    """Return the texts and write log tables. The log is bucketed by ``origin_id`` to avoid skew from hot essays."""
    return (
        bucketed_table(
            output.spark,
            f"{output.path}/store/texts",
            "essay_id",
            _VERSIONS_SCHEMA,
            num_buckets,
        ),
        bucketed_table(
            output.spark,
            f"{output.path}/store/writes",
            "origin_id",
            _WRITES_SCHEMA,
            num_buckets,
        ),
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return last_per_key(versions, ["essay_id"], _WRITE_ORDER)
