"""Queries that prepare and export discourses and essays."""

from pyspark.sql import DataFrame, SparkSession

from argumark.operators import identifiers, templates
from argumark.operators.essays import (
    assemble_essays,
    join_bucketed_essays,
    build_essay_manifest,
)
from argumark.plans import essays, exports, ingest
from argumark.queries.data import DataFolder
from argumark.schemas import DISCOURSE_COLUMNS, LABEL
from argumark.sources.csv_files import read_csv
from argumark.sources.folders import read_essay_files


def ingest_corpus_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploads as one corpus, returning each record's position and fields, or its error and raw text."""
    data = DataFolder(spark, data_dir)
    records = ingest.ingest_corpus_csv(data["uploads"], data.output())
    return records.withColumnsRenamed({"file": "upload_id", "pos": "out_pos"})


def scan_essay_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the essay files into one table bucketed by essay id."""
    data = DataFolder(spark, data_dir)
    return essays.import_essay_files(data["essay_files"], data.output()).read()


def attach_essay_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each discourse to its full essay text from the imported table; the text is null if there is no match."""
    data = DataFolder(spark, data_dir)
    essay_table = essays.import_essay_files(data["essay_files"], data.output())
    discourses = data["discourses"]
    joined = join_bucketed_essays(discourses, essay_table.read(discourses))
    return joined.select("pos", *DISCOURSE_COLUMNS, "essay_text")


def build_model_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input string for each discourse."""
    data = DataFolder(spark, data_dir)
    return essays.build_model_text(*data.corpus(), data.output())


def group_by_essay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per essay with the count and positions of its discourses."""
    return build_essay_manifest(DataFolder(spark, data_dir)["discourses"])


def assemble_essay_separated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each essay's discourses with LF separators, matching the context format for submissions."""
    return assemble_essays(DataFolder(spark, data_dir)["discourses"]).drop(
        "text_terminated"
    )


def assemble_essay_terminated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each essay's discourses with LF after each one, matching the context format for uploads."""
    return assemble_essays(DataFolder(spark, data_dir)["discourses"]).drop(
        "text_separated"
    )


def write_essay_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each assembled essay to its own text file and read the files back."""
    data = DataFolder(spark, data_dir)
    output_dir = essays.export_assembled_essays(data["discourses"], data.output())
    return read_essay_files(spark, output_dir).select("file_name", "content")


def rebuild_missing_essays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild essays that have no file by assembling their discourses."""
    data = DataFolder(spark, data_dir)
    return essays.rebuild_missing_essays(*data.corpus(), data.output())


def split_corpus_by_essay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus as one ordered chunk per essay with an empty template, and read it back."""
    data = DataFolder(spark, data_dir)
    return exports.split_corpus_by_essay(data["discourses"], data.output())


def write_essay_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one chunk per essay and return the manifest of chunk offsets and lengths."""
    data = DataFolder(spark, data_dir)
    output = data.output()
    exports.split_corpus_by_essay(data["discourses"], output)
    return exports.read_manifest(output)


def export_discourse_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the labelled table as CSV and read it back, preserving text and row order."""
    data = DataFolder(spark, data_dir)
    rows = read_csv(spark, exports.export_csv(data["rated_discourses"], data.output()))
    return rows.withColumnRenamed("pos", "row_no").select(
        "row_no", *DISCOURSE_COLUMNS, LABEL
    )


def build_load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a large unlabelled corpus and its zero-filled prediction template from the labelled and unlabelled tables."""
    data = DataFolder(spark, data_dir)
    output = data.output()
    tables = data["rated_discourses"], data["discourses"]
    return exports.build_load_corpus(*tables, output / "corpus", output / "template")


def drop_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the label column from the labelled table."""
    return templates.drop_label(DataFolder(spark, data_dir)["rated_discourses"])


def combine_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the labelled and unlabelled tables in that order, with null labels for the unlabelled rows."""
    data = DataFolder(spark, data_dir)
    return templates.combine_tables(
        {"rated": data["rated_discourses"], "unrated": data["discourses"]}
    )


def null_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a prediction template for the corpus with null scores."""
    return templates.null_template(
        DataFolder(spark, data_dir)["discourses"], keep=("pos", "discourse_id")
    )


def zero_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a prediction template for the corpus with all scores set to 0."""
    return templates.build_zero_template(
        DataFolder(spark, data_dir)["discourses"], keep=("pos", "discourse_id")
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a new, collision-free 12-character id to every discourse and essay."""
    return identifiers.assign_ids(DataFolder(spark, data_dir)["discourses"])
